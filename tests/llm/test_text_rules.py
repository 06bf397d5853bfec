import time
import hashlib
import random
import re
from collections import Counter
from itertools import combinations

import numpy as np

from geomarts.llm.decontamination import contaminated, seed_masks
from geomarts.llm.license_signatures import BASE_PHRASES, signatures
from geomarts.llm.licenses import license_notices
from geomarts.llm.quality_rules import longest_repeats, quality_rules
from geomarts.llm.substring_dedup import without_repeats
from odd_texts import ODD, PROSE


def key(rows):
    return sorted(rows, key=repr)


def test_longest_repeats_against_all_pairs():
    rng = np.random.default_rng(0)
    for _ in range(60):
        words = rng.integers(0, 3, rng.integers(0, 50))
        got = longest_repeats(words)
        for i in range(len(words)):
            best = 0
            for j in range(len(words)):
                k = 0
                while i != j and max(i, j) + k < len(words) and words[i + k] == words[j + k]:
                    k += 1
                best = max(best, k)
            assert got[i] == (best if best >= 5 else 0)


def counted(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
    inside = {i + k for i in range(len(words) - 4) if windows[tuple(words[i : i + 5])] > 1 for k in range(5)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(inside))


def test_quality_rules_count_and_keep(documents):
    clean = " ".join(f"w{i}" for i in range(400))
    rows = [*ODD, (20, clean), (21, clean + " " + " ".join(clean.split()[:120]) + " " + clean.replace("w", "v") * 3)]
    got = quality_rules(documents(rows)).collect()
    assert key((r.doc_id, *r[1:6]) for r in got) == key((i, *counted(t)) for i, t in rows)
    kept = {r.doc_id: r.kept for r in got}
    assert kept[20] and not kept[21] and not kept[1] and not kept[9]


def test_repeated_passages_fail_texts_that_repeat_few_words(documents):
    words = [f"w{i}" for i in range(300)]
    rows = [
        (1, " ".join(words + words[:20])),  # a passage of 20 words twice: 12.5 % of the text
        (2, " ".join(words + words[:8] + ["x"] + words[50:58] + ["y"] + words[90:98])),  # three short refrains: 14.7 %
        (3, " ".join(words * 5 + [f"v{i}" for i in range(9000)])),  # a fifth of a long text, in long repeats
        (4, " ".join(words + [f"v{i}" for i in range(900)] + words[:51])),  # one long passage: 8.2 %
        (5, " ".join(words + [f"v{i}" for i in range(900)] + words[:50])),
    ]
    got = {r.doc_id: r for r in quality_rules(documents(rows)).collect()}
    assert not any(r.base_failed for r in got.values())
    assert {i: r.kept for i, r in got.items()} == {1: False, 2: True, 3: False, 4: False, 5: True}
    assert (got[1].n_passage_words, got[2].n_passage_words, got[4].longest_repeat) == (40, 0, 51)
    assert quality_rules(documents(rows).where("false")).count() == 0


def phrases(text):
    lower = "".join(c.lower() if c.isascii() else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    hits = [(i, label) for phrase, label in BASE_PHRASES.items() for i in range(len(words))
            if words[i : i + phrase.count(" ") + 1] == phrase.split()]
    places = [i for i, _ in hits]
    return len(words), len(hits), min(places, default=None), max(places, default=None), ",".join(sorted({x for _, x in hits}))


def test_license_notices(documents):
    rows = [
        *ODD, (30, "CC BY cc-by! CC  BY"), (31, "All rights reserved."), (32, "ccby cc byx Éa"),
        (33, "Licensed under CC BY-NC 4.0. GNU general public LICENSE, version 3"), (34, "Released under the MIT License."),
        (35, "Licensed under the Apache License, Version 2.0"), (36, "the MIT licensed crowd"),
    ]
    got = license_notices(documents(rows)).collect()
    assert key((r.doc_id, *r[1:6]) for r in got) == key((i, *phrases(t)) for i, t in rows)
    labels = {r.doc_id: r.labels for r in got}
    assert labels[33] == "cc-by,cc-by-nc,gpl,gpl-3.0" and labels[34] == "mit" and labels[35] == "apache-2.0"
    assert labels[36] == "" and all(0 <= r.score <= 1 for r in got)
    assert license_notices(documents(ODD[:1]).where("false")).count() == 0


def test_signatures_are_valid_and_hold_their_keyword():
    rules = signatures()
    assert len(rules) > 190 and all(re.compile(r.regex) and 0 <= r.strength <= 2 for r in rules)
    assert not [r for r in rules if not any(w in r.regex.replace("[cs]", "c") for w in r.keyword.split())]


def test_decontamination_tolerates_substitutions(spark, documents):
    items = spark.createDataFrame(
        [(1, PROSE), (2, "short item"), (3, None), (None, PROSE), (4, "one two three four five six seven eight nine ten")],
        "item_id long, text string",
    )
    changed = PROSE.split()
    changed[6], changed[12] = "sleepy", "brew"
    rows = [
        (40, "intro " + " ".join(changed).title() + ", outro"), (41, " ".join(reversed(PROSE.split()))), (42, "short item"),
        (43, "the quick brown fox jumps over a fence and then runs home to sleep until the next morning comes"),
        (44, "well: one two three four FIVE six seven eight nine ten!"), *ODD,
    ]
    got = {(r.doc_id, r.item_id) for r in contaminated(documents(rows), items).collect()}
    assert got == {(40, 1), (42, 2), (44, 4), (4, 1), (5, 1), (6, 1)}
    assert contaminated(documents(rows), items.where("false")).count() == 0


def test_some_mask_fits_between_any_changes():
    for window, changes in [(13, 2), (12, 2), (11, 2), (10, 2), (9, 1), (8, 1), (7, 0), (1, 0), (13, 6), (30, 6), (4, 3)]:
        for changed in combinations(range(window), changes) if window < 30 else [range(2, 30, 5), range(12, 18)]:
            assert any(
                all(bit == "0" or start + k not in changed for k, bit in enumerate(mask))
                for mask in seed_masks(window, changes) for start in range(window - len(mask) + 1)
            )


def test_decontamination_finds_passages_with_any_allowed_change(spark, documents):
    allowed = {16: 2, 13: 2, 12: 2, 11: 2, 10: 2, 9: 1, 8: 1, 7: 0, 3: 0, 1: 0}
    for sizes in ([13], list(allowed)):
        items = spark.createDataFrame(
            [(n, " ".join(f"w{n}x{k}" for k in range(n))) for n in sizes] + [(99, ""), (98, "?!")], "item_id long, text string"
        )
        rows, expected = [(0, ""), (1, None), (2, "!")], set()
        for n in sizes:
            for changes in range(allowed[n] + 2):
                for changed in combinations(range(n), changes):
                    passage = ["other" if k in changed else f"w{n}x{k}" for k in range(n)]
                    # A stretch of 13 words decides, so a longer passage may have more changes outside it.
                    if any(sum(k in changed for k in range(s, s + min(n, 13))) <= allowed[n] for s in range(max(n - 12, 1))):
                        expected.add((len(rows), n))
                    rows.append((len(rows), " ".join(["before", *passage, "after"])))
        got = {(r.doc_id, r.item_id) for r in contaminated(documents(rows), items).collect()}
        assert got == expected


def cut(rows, window):
    texts = [(i, (t or "").encode()) for i, t in rows]
    starts = Counter(t[k : k + window] for _, t in texts for k in range(len(t) - window + 1))
    out = []
    for i, text in texts:
        gone = bytearray(len(text))
        for k in range(len(text) - window + 1):
            if starts[text[k : k + window]] > 1:
                gone[k : k + window] = b"\1" * window
        left = bytes(b for b, g in zip(text, gone) if not g)
        out.append((i, len(text), sum(gone), len(re.findall(b"\1+", bytes(gone))), hashlib.sha256(left).hexdigest()))
    return out


def test_decontamination_of_repetitive_texts(spark, documents):
    """Equal words on both sides meet at every pair of places; each alignment is compared once."""
    items = spark.createDataFrame([(1, "very " * 300), (2, "tick tock " * 100)], "item_id long, text string")
    rows = [(1, "very " * 2000), (2, "so tick " + "tock tick " * 900), (3, "one two " * 900)]
    began = time.monotonic()
    got = {(r.doc_id, r.item_id): (r.first_word, r.agreeing) for r in contaminated(documents(rows), items).collect()}
    assert got == {(1, 1): (0, 13), (2, 2): (0, 13)}
    assert time.monotonic() - began < 60


def test_repeated_text_against_all_windows(documents):
    rng = random.Random(5)
    sources = ["".join(rng.choice(["ab", "cd", "e ", "fgh", "é"]) for _ in range(700)) for _ in range(4)]
    rows = [(i, t) for i, t in ODD if i != 9] + [(50, "ab" * 200), (51, "y" * 100), (52, "y" * 101), (53, "x" * 99)]
    for k in range(60):
        text = rng.choice(sources)[rng.randrange(500) :][: rng.randrange(60, 500)]
        at = rng.randrange(len(text))
        rows.append((100 + k, rng.choice(["", "pre "]) + text[:at] + rng.choice(["", "#"]) + text[at:]))
    got = [(r.doc_id, r.n_bytes, r.n_removed, r.n_spans, hashlib.sha256(r.kept).hexdigest())
           for r in without_repeats(documents(rows), window=100, carried=("n",)).collect()]
    assert key(got) == key(cut(rows, 100))
    assert without_repeats(documents(rows).where("false")).count() == 0
