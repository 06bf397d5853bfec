import random
import zlib
from functools import reduce

import numpy as np
import pytest

from geomarts.llm.packing import best_fit, pack_documents, piece_bounds
from geomarts.llm.token_counts import CountingTransducer, token_counts
from geomarts.llm.token_files import LEAST_USES, compress, read_token_files, write_token_files
from geomarts.llm.tokens import TokenEncoder
from odd_texts import ODD


@pytest.fixture(scope="module")
def library(tokenizer):
    from tokenizers import Tokenizer

    loaded = Tokenizer.from_file(tokenizer)
    return lambda text: np.array(loaded.encode(text or "", add_special_tokens=False).ids, "<u4")


def test_encoder_equals_library(tokenizer, library):
    encoder = TokenEncoder(tokenizer)
    for _, text in ODD * 2:
        assert encoder.encode(text) == library(text).tobytes()


def test_grammar_round_trip():
    rng = np.random.default_rng(1)
    for ids in (rng.integers(0, 5, 5000), np.zeros(999), np.zeros(1), np.zeros(0), rng.zipf(1.3, 20000) % 5000):
        ids = ids.astype(np.uint32)
        grammar = compress(ids, 5000)
        assert np.array_equal(grammar.ids(), ids)
        if len(ids) > 100:
            assert np.array_equal(grammar.ids(17, 93), ids[17:93])
            assert len(grammar.symbols) < len(ids)


def test_grammar_leaves_no_frequent_pair():
    rng = np.random.default_rng(2)
    phrases = [rng.integers(0, 5000, 40) for _ in range(50)]
    for ids in (np.concatenate([phrases[k] for k in rng.integers(0, 50, 2000)]), rng.zipf(1.3, 200000) % 5000):
        grammar = compress(ids.astype(np.uint32), 5000)
        assert np.array_equal(grammar.ids(), ids)
        left = grammar.symbols.astype(np.uint64)
        assert np.unique(left[:-1] << np.uint64(32) | left[1:], return_counts=True)[1].max() < LEAST_USES


def test_token_files_read_back(documents, spark, tokenizer, library, tmp_path):
    path = str(tmp_path / "files")
    write_token_files(documents(ODD), path, tokenizer)
    got = sorted(tuple(r) for r in read_token_files(spark, path).collect())
    expected, at = [], 0
    for doc_id, text in sorted((i, t or "") for i, t in ODD if i is not None):
        ids = np.append(library(text), 0).astype("<u4")
        expected.append((doc_id, at, len(ids), zlib.crc32(ids.tobytes())))
        at += len(ids)
    assert got == expected


def test_packing_is_gapless_and_whole(documents, tokenizer, library):
    rows = pack_documents(documents(ODD), tokenizer, capacity=64).collect()
    for doc_id, text in {(i, t) for i, t in ODD if i is not None and i != 5}:
        ids = np.append(library(text), 2).astype("<u4")
        pieces = sorted((r for r in rows if r.doc_id == doc_id), key=lambda r: r.piece)
        assert [r.piece for r in pieces] == list(range(len(pieces)))
        assert sum(r.length for r in pieces) == len(ids) and all(r.length == 64 for r in pieces[1:])
        assert all(r.ids_crc32 == zlib.crc32(ids[r.start : r.start + r.length].tobytes()) for r in pieces)
    ends: dict[int, int] = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= 64 and len(ends) <= sum(ends.values()) / 64 + 2
    assert pack_documents(documents(ODD[:1]).where("false"), tokenizer).count() == 0


def test_best_fit_fills_the_fullest_bin():
    sizes = np.array([5, 7, 3, 5, 10, 1])
    bins = best_fit(sizes, 10)
    assert sorted(sorted(sizes[b].tolist()) for b in bins) == [[1], [3, 7], [5, 5], [10]]
    assert piece_bounds(130, 64) == [(0, 2), (2, 64), (66, 64)] and piece_bounds(64, 64) == [(0, 64)]


def test_counts_equal_library(documents, tokenizer, library):
    got = token_counts(documents(ODD), tokenizer, chunk_chars=1000).collect()
    expected = [(i, len((t or "").encode()), len(library(t)), len(library(t)) > 512) for i, t in ODD]
    assert sorted(map(repr, map(tuple, got))) == sorted(map(repr, expected))
    assert token_counts(documents(ODD[:1]).where("false"), tokenizer).count() == 0


def test_count_is_right_after_every_character(tokenizer, library):
    machine, rng = CountingTransducer(tokenizer), random.Random(5)
    # Made-up strings of signs at which the tokenizer's split pattern and merges turn.
    alphabet = ["'", "s", "re", "ll", "v", "e", " ", "  ", "\n", "\t", "a", "aa", "the", "ing", "7", "00", "!", "--", "é", "　", "\x1c", "中", "😀"]
    for _ in range(3000):
        text = "".join(rng.choices(alphabet, k=rng.randrange(1, 14)))
        assert machine.count(text) == len(library(text)), text
    for text in ("they're 'really' we'll've ''s ''s 's", "a" * 70, "=" * 200, " " * 90 + "x", "x<|endoftext|>  <|endoftext|>'s"):
        for end in range(len(text) + 1):
            assert machine.count(text[:end]) == len(library(text[:end])), text[:end]


def test_counts_after_states_were_forgotten(tokenizer, library, monkeypatch):
    monkeypatch.setattr("geomarts.llm.token_counts.REMEMBERED_STATES", 20)
    machine = CountingTransducer(tokenizer)
    for _, text in ODD * 2:
        assert machine.count((text or "")[:3000]) == len(library((text or "")[:3000]))
    assert len(machine.states) <= 20


def test_chunk_maps_compose_at_any_cut(tokenizer):
    machine, rng = CountingTransducer(tokenizer), random.Random(3)
    for _, text in [(i, t[:300]) for i, t in ODD if t] * 10:
        cuts = sorted(rng.sample(range(1, len(text)), min(len(text) - 1, 8))) if len(text) > 1 else []
        maps = [machine.chunk(text[a:b]) for a, b in zip([0, *cuts], [*cuts, len(text)])]
        assert machine.total(maps) == machine.total([reduce(machine.compose, maps)]) == machine.count(text)
        if len(maps) > 3:  # any grouping gives the same
            left, right = reduce(machine.compose, maps[:2]), reduce(machine.compose, maps[2:])
            assert machine.total([machine.compose(left, right)]) == machine.count(text)
