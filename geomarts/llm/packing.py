"""Packs tokenized documents into fixed-length training sequences by hierarchical best fit.

Documents longer than a sequence are cut; every other document stays whole.
Each task packs its own pieces best fit, largest first.  Sequences that are
nearly full are done.  The others become items of the next round, where fewer
tasks each merge the leftovers of several, up a tree.  Rounds end when one task
has seen all leftovers or when merging no longer helps.  A task's share of
leftovers is bounded, so the top of the tree stays wide on a large corpus.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geomarts.llm.tokens import encoder
from geomarts.runtime import Scratch, materialize

ITEMS_PER_TASK = 200_000
TREE_ARITY = 8
# What a sequence holds: rows of five 64-bit numbers.
MEMBER = np.dtype([("doc_id", "<i8"), ("piece", "<i8"), ("start", "<i8"), ("length", "<i8"), ("ids_crc32", "<i8")])


def piece_bounds(tokens: int, capacity: int) -> list[tuple[int, int]]:
    """``start, length`` of a document's pieces: full ones, after a shorter first piece if one is needed."""
    first = tokens % capacity or min(tokens, capacity)
    starts = [0, *range(first, tokens, capacity)]
    return list(zip(starts, np.diff([*starts, tokens]).tolist())) if tokens else []


def best_fit(sizes: np.ndarray, capacity: int) -> list[list[int]]:
    """Groups item numbers into bins: largest item first, each into the fullest bin with room for it."""
    bins: list[list[int]] = []
    with_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0  # bit r is set while some bin has room for exactly r more
    for item in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[item])
        fitting = rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            target = with_room[room].pop()
            if not with_room[room]:
                rooms &= ~(1 << room)
            bins[target].append(item)
        else:
            room, target = capacity, len(bins)
            bins.append([item])
        with_room[room - size].append(target)
        if room > size:
            rooms |= 1 << (room - size)
    return bins


def packed_round(items: DataFrame, capacity: int) -> DataFrame:
    """Best fit within each task over ``members, filled`` rows; returns the merged rows."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        members, sizes = [], []

        def merged() -> pa.RecordBatch:
            filled = np.array(sizes, np.int64)
            bins = best_fit(filled, capacity)
            return pa.RecordBatch.from_arrays(
                [pa.array([b"".join([members[i] for i in b]) for b in bins], pa.binary()),
                 pa.array([int(filled[b].sum()) for b in bins], pa.int64())],
                names=["members", "filled"],
            )

        for batch in batches:
            members += batch.column(0).to_pylist()
            sizes += batch.column(1).to_pylist()
            if len(sizes) >= ITEMS_PER_TASK:
                yield merged()
                members, sizes = [], []
        if sizes:
            yield merged()

    return items.select("members", "filled").mapInArrow(pack, "members binary, filled long")


def document_pieces(docs: DataFrame, tokenizer: str, capacity: int, end_id: int) -> DataFrame:
    """One ``members, filled`` row per piece of every document's ids, the end id included."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer).encode
        end = end_id.to_bytes(4, "little")
        for batch in batches:
            members, sizes = [], []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = encode(text.as_py()) + end
                for piece, (start, length) in enumerate(piece_bounds(len(ids) // 4, capacity)):
                    crc = zlib.crc32(ids[4 * start : 4 * (start + length)])
                    members.append(np.array([(doc_id, piece, start, length, crc)], MEMBER).tobytes())
                    sizes.append(length)
            yield pa.RecordBatch.from_arrays(
                [pa.array(members, pa.binary()), pa.array(sizes, pa.int64())], names=["members", "filled"]
            )

    texts = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return texts.mapInArrow(cut, "members binary, filled long")


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 1024, end_id: int = 2) -> DataFrame:
    """``doc_id, piece, start, length, ids_crc32, sequence_id, offset`` of every piece of every document.

    A document is its ids and ``end_id``; an empty or null text is the end id alone.  Pieces of a
    sequence follow each other without gaps from offset 0.  ``ids_crc32`` is the CRC-32 of the piece's
    ids as little-endian unsigned 32-bit integers.  Rows with a null ``doc_id`` are left out; repeated
    rows are packed each; other columns are ignored.
    """
    with Scratch(docs.sparkSession, "packing") as scratch:
        pieces = scratch.keep(document_pieces(docs, tokenizer, capacity, end_id))
        done, left = pieces.where(F.col("filled") == capacity), pieces.where(F.col("filled") < capacity)
        nearly_full = capacity - capacity // 128
        groups, before = left.rdd.getNumPartitions(), left.count()
        while before:
            merged = scratch.keep(packed_round(left, capacity))
            done = done.unionByName(merged.where(F.col("filled") >= nearly_full))
            left = merged.where(F.col("filled") < nearly_full)
            now = left.count()
            if groups == 1 or (now > 0.99 * before and now > ITEMS_PER_TASK):
                done = done.unionByName(left)
                break
            groups = max(ceil(min(groups, now) / TREE_ARITY), ceil(now / ITEMS_PER_TASK), 1)
            # Dealt by content, so leftovers of different tasks meet.
            left, before = left.repartition(groups, F.xxhash64("members")), now
        sequences = materialize(done.select("members", F.monotonically_increasing_id().alias("sequence_id")), "packed")

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = batch.column(0).to_pylist()
            rows = np.frombuffer(b"".join(packed), MEMBER)
            counts = np.array([len(m) // MEMBER.itemsize for m in packed], np.int64)
            before = np.cumsum(rows["length"]) - rows["length"]
            first = np.repeat(np.cumsum(counts) - counts, counts)
            columns = [pa.array(np.ascontiguousarray(rows[name])) for name in MEMBER.names]
            columns += [pa.array(np.repeat(batch.column(1).to_numpy(), counts)), pa.array(before - before[first])]
            columns[1] = columns[1].cast(pa.int32())
            yield pa.RecordBatch.from_arrays(columns, names=[*MEMBER.names, "sequence_id", "offset"])

    return sequences.mapInArrow(
        listed, "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"
    )
