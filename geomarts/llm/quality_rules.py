"""Quality rules on the repetition inside a document, from a suffix array of its words.

Suffixes of all documents of a batch are sorted together by prefix doubling;
words of different documents never compare equal, so repeats stay inside a
document.  The longest common prefix of neighbours in suffix order gives, for
each word, the longest repeat that starts there.  Their spans are united, and a
document fails when repeats cover too much of it or a single one is too long.
Short repeats, such as a heading or a refrain, may cover more of a text than
passages longer than a usual sentence, which are rarely repeated on purpose.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LEAST_REPEAT = 5
PASSAGE_WORDS = 16
BATCH_WORDS = 150_000
SYMBOLS = b"#*$%&|<>"
SPACES = b" \t\n\x0b\x0c\r"


def longest_repeats(words: np.ndarray, least: int = LEAST_REPEAT) -> np.ndarray:
    """Per position, the length of the longest run of words starting there that also starts elsewhere.

    Lengths under ``least`` are given as 0.  ``words`` are numbers from 0.
    """
    size = len(words)
    out = np.zeros(size, np.int64)
    if size < 2:
        return out
    counts = np.bincount(words)
    # A rank is the place at which the group of equal prefixes starts in suffix order.
    rank = (np.cumsum(counts) - counts)[words]
    ranks, active, length = [rank], np.flatnonzero(counts[words] > 1), 1
    candidates = active
    while len(active):
        after = np.zeros(len(active), np.int64)
        inside = active + length < size
        after[inside] = rank[active[inside] + length] + 1
        order = np.lexsort((after, rank[active]))
        active, after = active[order], after[order]
        old = rank[active]
        fresh_old = np.append(True, old[1:] != old[:-1])
        fresh = fresh_old | np.append(True, after[1:] != after[:-1])
        at = np.arange(len(active))
        group, old_group = np.maximum.accumulate(at * fresh), np.maximum.accumulate(at * fresh_old)
        rank = rank.copy()
        rank[active] = old + group - old_group
        ranks.append(rank)
        alone = fresh & np.append(fresh[1:], True)
        active, length = active[~alone], length * 2
        if length <= least:
            candidates = active
    if len(candidates) < 2:
        return out
    suffixes = candidates[np.argsort(rank[candidates])]
    left, right = suffixes[:-1], suffixes[1:]
    common = np.zeros(len(left), np.int64)
    for level in reversed(range(len(ranks))):
        padded = np.append(ranks[level], -1)
        same = padded[np.minimum(left + common, size)] == padded[np.minimum(right + common, size)]
        common += same * (1 << level)
    common[common < least] = 0
    out[left] = common
    out[right] = np.maximum(out[right], common)
    return out


def covered(lengths: np.ndarray) -> np.ndarray:
    """True for words inside the union of the repeats that start at each position."""
    edges = np.zeros(len(lengths) + 1, np.int64)
    starts = np.flatnonzero(lengths)
    edges[starts] += 1
    np.subtract.at(edges, starts + lengths[starts], 1)
    return np.cumsum(edges)[:-1] > 0


def quality_rules(docs: DataFrame, max_covered: float = 0.1, max_repeat: int = 50) -> DataFrame:
    """Word, symbol and repetition counts of every document, and whether it is kept.

    Returns ``doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed, kept,
    n_passage_words, longest_repeat``.  ``base_failed`` marks texts under 10 words and those with over a fifth
    of their words in repeated five-word windows.  ``kept`` also asks that repeats of ``PASSAGE_WORDS`` words or
    more cover at most ``max_covered`` of the text (``n_passage_words``) and that none is longer than
    ``max_repeat`` words.  A null or empty text has no words and fails; texts of any length are read whole.
    Repeated rows and null ids each return a row; an empty table returns none; other columns are ignored.
    """

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, numbers, sizes, known = [], [], [], 0

            def with_repeats() -> Iterator[tuple[int, ...]]:
                lengths = longest_repeats(np.array(numbers, np.int64))
                inside, in_passages = covered(lengths), covered(np.where(lengths >= PASSAGE_WORDS, lengths, 0))
                ends = np.cumsum(sizes)
                for row, end, size in zip(rows, ends.tolist(), sizes):
                    part = slice(end - size, end)
                    yield (*row, int(inside[part].sum()), int(in_passages[part].sum()), int(lengths[part].max(initial=0)))

            done: list[tuple[int, ...]] = []
            for text in batch.column(1):
                data = text.as_py() or b""
                words = data.split()
                own: dict[bytes, int] = {}
                numbers += [own.setdefault(w, known + len(own)) for w in words]
                known += len(own)
                sizes.append(len(words))
                histogram = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
                lines = [line for line in data.split(b"\n") if line.strip()]
                rows.append((
                    len(words),
                    len(data) - int(histogram[128:192].sum()) - int(histogram[list(SPACES)].sum()),
                    int(histogram[list(SYMBOLS)].sum()),
                    len(lines) - len(set(lines)),
                ))
                if len(numbers) >= BATCH_WORDS:
                    done += with_repeats()
                    rows, numbers, sizes, known = [], [], [], 0
            done += with_repeats()
            columns = zip(*done) if done else [()] * 7
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, pa.int64()) for c in columns)],
                names=["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_passage_words",
                       "longest_repeat"],
            )

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string").cast("binary").alias("text"))
    counted = texts.mapInArrow(
        measured, "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, "
                  "n_repeat_words long, n_passage_words long, longest_repeat long"
    )
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    fine = (F.col("n_passage_words") <= max_covered * F.col("n_words")) & (F.col("longest_repeat") <= max_repeat)
    return counted.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & fine).alias("kept"), "n_passage_words", "longest_repeat",
    )
