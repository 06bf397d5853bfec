"""Removes every stretch of text that also occurs elsewhere in the corpus.

A byte goes when it lies in a ``window`` of bytes that starts at two or more
places.  Windows are grouped by hashes of ever longer stretches and never sorted;
a window is left out as soon as it stands alone, and what is still equal over its
whole length is exactly the repeated windows.  The passes are:

1. the gram at a window's anchor (see ``repeated_windows``), one row for each
   run of windows with a common anchor;
2. the whole text under such a run: an equal run elsewhere settles all its
   windows at once;
3. for runs that share the gram only, the bytes common to a block of windows;
4. for blocks that are left, each window itself.

Every pass groups by hashes, with partial counts before the shuffle, so a
passage in a third of all documents costs a task no more than any other.  Stretches
count as equal if they agree on the gram, on its place, on their length and on the
hash of all their bytes, so a hash decides only among texts that share a gram.
Tables and shuffle files are deleted as soon as the next pass has read them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geomarts.llm.repeated_windows import GRAM, LONGEST, HashedBytes, anchored_runs
from geomarts.runtime import Scratch, materialize, release_shuffles

WINDOW_BYTES = 200
BLOCK_WINDOWS = 32
BATCH_BYTES = 1 << 19
KEY = ["doc_id", "text_hash"]
RUN = ["gram", "content", "more", "anchor"]  # what equal runs have in common
NO_ID = -(1 << 63)  # stands for a null id, so that such rows join like any other


def keyed(docs: DataFrame, carried: tuple[str, ...] = ()) -> DataFrame:
    """``doc_id, text_hash, text`` (binary) and the ``carried`` columns: the id and a hash of the text name a row; equal rows share a name."""
    text = F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary")
    return docs.select(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id"), F.xxhash64(text).alias("text_hash"),
        text.alias("text"), *carried,
    )


def _pieces(batch: pa.RecordBatch, window: int) -> Iterator[tuple[list[int], list[int], bytes, np.ndarray]]:
    """Texts joined up to a bounded size: their rows, their offsets in the whole text, the bytes and the bounds."""
    rows, offsets, parts, size = [], [], [], 0
    for row, text in enumerate(batch.column(2)):
        data = text.as_py()
        # Pieces of a very long text overlap so that each window lies whole in exactly one.
        for at in range(0, max(len(data) - window + 1, 0), LONGEST):
            part = data[at : at + LONGEST + window - 1]
            rows.append(row)
            offsets.append(at)
            parts.append(part)
            size += len(part)
            if size >= BATCH_BYTES:
                yield rows, offsets, b"".join(parts), np.cumsum([0, *map(len, parts)])
                rows, offsets, parts, size = [], [], [], 0
    if parts:
        yield rows, offsets, b"".join(parts), np.cumsum([0, *map(len, parts)])


def window_runs(texts: DataFrame, window: int) -> DataFrame:
    """One row per run of windows with a common anchor: its place, its gram's hash and the hash of all its bytes."""

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc_id, text_hash = (batch.column(k).to_numpy(zero_copy_only=False) for k in (0, 1))
            for rows, offsets, data, bounds in _pieces(batch, window):
                hashed = HashedBytes(data)
                first, last, anchor, gram = anchored_runs(hashed, bounds, window)
                part = np.searchsorted(bounds, first, side="right") - 1
                row, shift = np.array(rows)[part], np.array(offsets)[part] - bounds[part]
                # The anchor's place is part of the content: equal runs also agree on it.
                content = hashed.at(first, last + window) + (anchor - first).astype(np.uint64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(doc_id[row]), pa.array(text_hash[row]), pa.array(first + shift),
                     pa.array((last - first).astype(np.int32)), pa.array((anchor - first).astype(np.int32)),
                     pa.array(gram.view(np.int64)), pa.array(content.view(np.int64))],
                    names=[*KEY, "first", "more", "anchor", "gram", "content"],
                )

    return texts.mapInArrow(
        runs, "doc_id long, text_hash long, first long, more int, anchor int, gram long, content long"
    )


def repeated_values(rows: DataFrame, columns: list[str], scratch: Scratch) -> DataFrame:
    """Values of some columns that occur more than once.

    They are written first: a join with a plain table lets Spark split a value that very many rows hold.
    """
    return scratch.keep(rows.groupBy(*columns).agg(F.count("*").alias("n")).where("n > 1").select(*columns))


def unsettled_windows(texts: DataFrame, runs: DataFrame, scratch: Scratch, window: int) -> DataFrame:
    """``doc_id, text_hash, start, stop`` of repeated windows in runs that share their gram but not all their bytes.

    ``runs`` holds one run per distinct content.
    """
    places = runs.groupBy(*KEY).agg(F.collect_list(F.struct("first", *RUN)).alias("runs"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, found in zip(batch.column(0), batch.column(1)):
                data = text.as_py()
                rows += [(r["gram"], r["content"], r["more"], r["anchor"], data[r["first"] : r["first"] + r["more"] + window])
                         for r in found.as_py()]
            gram, content, more, anchor, data = zip(*rows) if rows else ((), (), (), (), ())
            yield pa.RecordBatch.from_arrays(
                [pa.array(gram, pa.int64()), pa.array(content, pa.int64()), pa.array(more, pa.int32()),
                 pa.array(anchor, pa.int32()), pa.array(data, pa.binary())], names=[*RUN, "data"],
            )

    # The bytes under each run, so that the two passes below need no text.
    held = scratch.keep(texts.join(places, KEY).select("text", "runs").mapInArrow(
        cut, "gram long, content long, more int, anchor int, data binary"
    ))
    release_shuffles(texts.sparkSession)

    def digits(block: int, chosen: bool):
        """Hashes of the bytes that all windows of a block have in common; blocks count back from the anchor."""

        def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                size = batch.num_rows
                for at in range(0, size, 512):
                    part = batch.slice(at, 512)
                    more, anchor = (part.column(k).to_numpy(zero_copy_only=False).astype(np.int64) for k in (2, 3))
                    data = part.column(4).to_pylist()
                    base = np.cumsum([0, *map(len, data)])[:-1]
                    count = more + 1
                    owner = np.repeat(np.arange(len(data)), count)
                    start = np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)
                    back = anchor[owner] - start  # from the anchor back to the window's start
                    if chosen:
                        blocks = part.column(5).to_pylist()
                        alive = np.zeros((len(data), window // BLOCK_WINDOWS + 1), np.bool_)
                        for k, kept in enumerate(blocks):
                            alive[k, kept] = True
                        wanted = alive[owner, back // BLOCK_WINDOWS]
                        owner, start, back = owner[wanted], start[wanted], back[wanted]
                    group = back // block
                    if block > 1:
                        fresh = np.append(True, (owner[1:] != owner[:-1]) | (group[1:] != group[:-1]))[: len(owner)]
                        owner, group = owner[fresh], group[fresh]
                    low = base[owner] + anchor[owner] - group * block
                    digit = HashedBytes(b"".join(data)).at(low, low - (block - 1) + window) + group.astype(np.uint64)
                    yield pa.RecordBatch.from_arrays(
                        [*(part.column(k).take(pa.array(owner)) for k in range(4)),
                         pa.array(group.astype(np.int32)), pa.array(digit.view(np.int64))], names=[*RUN, "back", "digit"],
                    )

        return hashed

    schema = "gram long, content long, more int, anchor int, back int, digit long"
    same = ["gram", "back", "digit"]
    blocks = scratch.keep(held.mapInArrow(digits(BLOCK_WINDOWS, False), schema))
    alive = blocks.join(repeated_values(blocks, same, scratch), same).groupBy(*RUN).agg(F.collect_list("back").alias("blocks"))
    left = held.join(alive, RUN).select(*RUN, "data", "blocks")
    windows = scratch.keep(left.mapInArrow(digits(1, True), schema))
    scratch.drop(held)
    scratch.drop(blocks)
    release_shuffles(texts.sparkSession)
    found = windows.join(repeated_values(windows, same, scratch), same).groupBy(*RUN).agg(
        F.collect_list("back").alias("backs")  # at most the windows of one run
    )
    start = F.col("first") + F.col("anchor") - F.col("back")
    edges = scratch.keep(runs.join(found, RUN).select(*KEY, F.explode("backs").alias("back"), "first", "anchor").select(
        *KEY, start.alias("start"), (start + window).alias("stop")
    ))
    scratch.drop(windows)
    return edges


def repeated_spans(texts: DataFrame, window: int = WINDOW_BYTES) -> DataFrame:
    """``doc_id, text_hash, spans`` for the rows of :func:`keyed` that hold repeated windows.

    ``spans`` lists start and stop of stretches covered by repeated windows, in no order; they may overlap.
    """
    if window < GRAM + BLOCK_WINDOWS:
        raise ValueError(f"a window needs at least {GRAM + BLOCK_WINDOWS} bytes")
    with Scratch(texts.sparkSession, "repeats") as scratch:
        runs = scratch.keep(window_runs(texts, window))
        shared = scratch.keep(runs.join(repeated_values(runs, ["gram"], scratch), "gram"))
        scratch.drop(runs)
        contents = scratch.keep(shared.groupBy(*RUN).agg(F.count("*").alias("n"), F.min(F.struct(*KEY, "first")).alias("run")))
        repeated = scratch.keep(contents.where("n > 1").select(*RUN))
        settled = scratch.keep(shared.join(repeated, RUN).select(
            *KEY, F.col("first").alias("start"), (F.col("first") + F.col("more") + window).alias("stop")
        ))
        scratch.drop(shared)
        # One run per distinct content, where several contents share a gram: only these need finer digits.
        several = scratch.keep(contents.join(repeated_values(contents, ["gram"], scratch), "gram").select(*RUN, "run.*"))
        scratch.drop(contents)
        release_shuffles(texts.sparkSession)
        edges = unsettled_windows(texts, several, scratch, window)
        spans = settled.unionByName(edges).groupBy(*KEY).agg(F.collect_set(F.struct("start", "stop")).alias("spans"))
        result = materialize(spans, "repeated-spans")
    release_shuffles(texts.sparkSession)
    return result


def merged(starts: np.ndarray, stops: np.ndarray) -> list[tuple[int, int]]:
    """Overlapping or touching spans as one, in order."""
    order = np.argsort(starts, kind="stable")
    starts, reached = starts[order], np.maximum.accumulate(stops[order])
    fresh = np.append(True, starts[1:] > reached[:-1])[: len(starts)]
    last = np.append(fresh[1:], True)[: len(starts)]
    return list(zip(starts[fresh].tolist(), reached[last].tolist()))


def remaining(data: bytes, cuts: list[tuple[int, int]]) -> bytes:
    """The bytes outside the cuts."""
    edges = [0, *(edge for cut in cuts for edge in cut), len(data)]
    return b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2]))


def without_repeats(docs: DataFrame, window: int = WINDOW_BYTES, carried: tuple[str, ...] = ()) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept`` of every document, and the ``carried`` columns.

    ``kept`` (binary) is the text's UTF-8 bytes without those covered by a ``window``-byte string that
    starts at another place too, in this or another document; ``n_spans`` counts the stretches removed.
    A null text is empty.  Repeated rows count as occurrences and each return a row, as do null ids.
    """
    spans = repeated_spans(keyed(docs), window)
    found = keyed(docs, carried).join(spans, KEY, "left").select(
        F.nullif("doc_id", F.lit(NO_ID)).alias("doc_id"), *carried, "text",
        F.coalesce("spans", F.array().cast("array<struct<start:long,stop:long>>")).alias("spans"),
    )
    size = len(carried) + 1

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, lists = [], batch.column(size + 1)
            edges = lists.offsets.to_numpy()
            starts, stops = (lists.values.field(name).to_numpy() for name in ("start", "stop"))
            for text, a, b in zip(batch.column(size), edges[:-1], edges[1:]):
                data, cuts = text.as_py(), merged(starts[a:b], stops[a:b])
                rows.append((len(data), sum(b - a for a, b in cuts), len(cuts), remaining(data, cuts)))
            sizes, removed, counts, kept = zip(*rows) if rows else ((), (), (), ())
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:size], pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()),
                 pa.array(counts, pa.int64()), pa.array(kept, pa.binary())], names=schema.names,
            )

    schema = found.select("doc_id", *carried).schema
    for name, kind in (("n_bytes", "long"), ("n_removed", "long"), ("n_spans", "long"), ("kept", "binary")):
        schema = schema.add(name, kind)
    return found.mapInArrow(cut, schema)
