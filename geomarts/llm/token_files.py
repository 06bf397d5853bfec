"""Token ids of a corpus in grammar-compressed files that decode from any position.

Each task turns a range of documents, in id order, into blocks.  A block holds
its ids as a Re-Pair grammar: frequent pairs of neighbouring symbols are
replaced by new symbols, again and again.  Beside each rule stands the number
of ids it expands to, so a reader finds the symbol that covers a position
without decoding what comes before.

Files are Parquet with one row per block:

========== ================ ===========================================================
column     type             content
========== ================ ===========================================================
shard      int              range of document ids the block belongs to, in id order
start      long             ids of the shard before the block
n_tokens   long             ids in the block
doc_ids    array<long>      documents of the block, in order
lengths    array<long>      ids of each document
first_rule int              symbols below are ids; symbol first_rule + k is rule k
rules      binary           pairs of symbols, little-endian unsigned 32-bit
spans      binary           ids each rule expands to, little-endian unsigned 32-bit
symbols    binary           the compressed ids, little-endian unsigned 32-bit
========== ================ ===========================================================
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geomarts.llm.tokens import encoder

BLOCK_IDS = 1 << 19
LEAST_USES = 6
THRESHOLD_STEP = 16
_SLOTS_BITS = 18
BLOCK_SCHEMA = (
    "shard int, start long, n_tokens long, doc_ids array<long>, lengths array<long>, "
    "first_rule int, rules binary, spans binary, symbols binary"
)


@dataclass
class Grammar:
    """Symbols and the rules that expand them; symbols below ``first_rule`` are ids."""

    first_rule: int
    rules: np.ndarray
    spans: np.ndarray
    symbols: np.ndarray

    def _widths(self, symbols: np.ndarray) -> np.ndarray:
        widths = np.ones(len(symbols), np.int64)
        composed = symbols >= self.first_rule
        widths[composed] = self.spans[symbols[composed] - self.first_rule]
        return widths

    def ids(self, start: int = 0, stop: int | None = None) -> np.ndarray:
        """The ids from ``start`` to before ``stop``, expanding only the symbols that cover them."""
        ends = np.cumsum(self._widths(self.symbols))
        stop = int(ends[-1]) if stop is None and len(ends) else stop or 0
        if stop <= start:
            return np.zeros(0, np.uint32)
        first, last = np.searchsorted(ends, [start, stop - 1], side="right")
        skipped = int(ends[first - 1]) if first else 0
        out = self.symbols[first : last + 1]
        while (composed := out >= self.first_rule).any():
            places = np.cumsum(1 + composed) - 1 - composed
            wider = np.empty(len(out) + int(composed.sum()), np.uint32)
            wider[places[~composed]] = out[~composed]
            pair = self.rules[out[composed] - self.first_rule]
            wider[places[composed]], wider[places[composed] + 1] = pair[:, 0], pair[:, 1]
            out = wider
        return out[start - skipped : stop - skipped]


def compress(ids: np.ndarray, first_rule: int) -> Grammar:
    """A Re-Pair grammar of the ids: pairs used most are replaced first, then rarer ones, round by round.

    A round replaces every pair that occurs at least as often as its threshold, left to right where
    pairs overlap.  Thresholds fall to ``LEAST_USES``, below which a new rule would cost more than it
    saves, and rounds go on until no pair of neighbours occurs that often.
    """
    symbols = ids.astype(np.uint32)
    rules, spans = [np.zeros((0, 2), np.uint32)], [np.zeros(0, np.uint32)]
    owner = np.zeros(1 << _SLOTS_BITS, np.uint64)
    rule_of = np.zeros(1 << _SLOTS_BITS, np.uint32)
    made, threshold = 0, None
    live = np.arange(len(symbols) - 1)  # where pairs start that may occur often enough
    while len(live):
        pairs = symbols[live].astype(np.uint64) << np.uint64(32) | symbols[live + 1]
        slots = ((pairs * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - _SLOTS_BITS)).astype(np.int64)
        owner[slots] = pairs  # one pair per slot is counted; a pair that lost its slot stays live for a later round
        owned = owner[slots] == pairs
        counts = np.bincount(slots[owned], minlength=1 << _SLOTS_BITS)
        uses = counts[slots]
        most = int(counts.max())
        threshold = max(min(threshold or most, most) // THRESHOLD_STEP, LEAST_USES)
        still = live[~owned | (uses >= LEAST_USES)]
        chosen = np.flatnonzero(owned & (uses >= threshold))
        if not len(chosen):
            live = still
            continue
        # Of chosen pairs that overlap in a row, every other one is replaced.
        fresh = np.append(True, np.diff(live[chosen]) > 1)
        run_start = np.maximum.accumulate(np.where(fresh, np.arange(len(chosen)), 0))
        chosen = chosen[(np.arange(len(chosen)) - run_start) % 2 == 0]
        at, slots = live[chosen], slots[chosen]
        taken = np.flatnonzero(np.bincount(slots, minlength=1 << _SLOTS_BITS))
        rule_of[taken] = first_rule + made + np.arange(len(taken), dtype=np.uint32)
        body = np.stack([owner[taken] >> np.uint64(32), owner[taken] & np.uint64(0xFFFFFFFF)], axis=1).astype(np.uint32)
        known = Grammar(first_rule, np.concatenate(rules), np.concatenate(spans), symbols)
        spans.append((known._widths(body[:, 0]) + known._widths(body[:, 1])).astype(np.uint32))
        rules.append(body)
        made += len(taken)
        symbols[at] = rule_of[slots]
        keep = np.ones(len(symbols), np.bool_)
        keep[at + 1] = False
        # Pairs with a new symbol are new; all others occur at most as often as before.
        again = np.zeros(len(symbols), np.bool_)
        again[still] = again[at] = again[np.maximum(at - 1, 0)] = True
        symbols = symbols[keep]
        live = np.flatnonzero(again[keep][:-1])
    return Grammar(first_rule, np.concatenate(rules), np.concatenate(spans), symbols)


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int = 0) -> None:
    """Writes the ids of every document, each followed by ``end_id``, in ascending ``doc_id`` order.

    A null text has the end id alone.  Rows with a null ``doc_id`` are left out; repeated ids are
    ordered by text.  Other columns are ignored.
    """

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = encoder(tokenizer)
        first_rule = max(words.library.get_vocab_size(), end_id + 1)
        end = end_id.to_bytes(4, "little")
        pending: list[bytes] = []
        owners: list[int] = []
        size = start = shard = 0

        def block() -> pa.RecordBatch:
            grammar = compress(np.frombuffer(b"".join(pending), np.uint32), first_rule)
            row = {
                "shard": shard, "start": start, "n_tokens": size, "doc_ids": owners,
                "lengths": [len(p) // 4 for p in pending], "first_rule": first_rule,
                "rules": grammar.rules.tobytes(), "spans": grammar.spans.tobytes(),
                "symbols": grammar.symbols.tobytes(),
            }
            return pa.RecordBatch.from_pylist([row], schema=_ARROW_BLOCK)

        for batch in batches:
            for owner, text, place in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2)):
                shard = place.as_py()
                pending.append(words.encode(text.as_py()) + end)
                owners.append(owner)
                size += len(pending[-1]) // 4
                if size >= BLOCK_IDS:
                    yield block()
                    start += size
                    pending, owners, size = [], [], 0
        if pending:
            yield block()

    ordered = (
        docs.where("doc_id is not null")
        .select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
        .withColumn("shard", F.spark_partition_id())
    )
    ordered.mapInArrow(blocks, BLOCK_SCHEMA).write.parquet(path)


_ARROW_BLOCK = pa.schema([
    ("shard", pa.int32()), ("start", pa.int64()), ("n_tokens", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
    ("lengths", pa.list_(pa.int64())), ("first_rule", pa.int32()), ("rules", pa.binary()), ("spans", pa.binary()),
    ("symbols", pa.binary()),
])


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` of every document, decoded from the files.

    ``start`` counts the ids of all documents before it; ``ids_crc32`` is the CRC-32 of its ids as
    little-endian unsigned 32-bit integers.
    """
    blocks = spark.read.schema(BLOCK_SCHEMA).parquet(path)
    totals = sorted(blocks.groupBy("shard").agg(F.sum("n_tokens").alias("n")).collect())  # one row per written range
    before, at = {}, 0
    for shard, n in totals:
        before[shard], at = at, at + n
    shared = spark.sparkContext.broadcast(before)

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                row = {name: batch.column(name)[k] for name in _ARROW_BLOCK.names}
                part = {name: np.frombuffer(row[name].as_py(), np.uint32) for name in ("rules", "spans", "symbols")}
                ids = Grammar(row["first_rule"].as_py(), part["rules"].reshape(-1, 2), part["spans"], part["symbols"]).ids()
                lengths = row["lengths"].values.to_numpy()
                ends = np.cumsum(lengths)
                starts = ends - lengths
                raw = memoryview(ids.astype("<u4").tobytes())
                crcs = [zlib.crc32(raw[4 * a : 4 * b]) for a, b in zip(starts.tolist(), ends.tolist())]
                base = shared.value[row["shard"].as_py()] + row["start"].as_py()
                yield pa.RecordBatch.from_arrays(
                    [row["doc_ids"].values, pa.array(starts + base), pa.array(lengths), pa.array(crcs, pa.int64())],
                    names=["doc_id", "start", "n_tokens", "ids_crc32"],
                )

    return blocks.mapInArrow(documents, "doc_id long, start long, n_tokens long, ids_crc32 long")
