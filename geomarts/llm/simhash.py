"""Near-duplicate documents by SimHash fingerprints within a small Hamming distance.

Candidates come from the generalised pigeonhole principle.  The 64 bits are
split into parts, correlated bits together.  If each fingerprint gets one
threshold per part, adding up to ``max_distance - parts + 1`` (-1 skips a
part), then any fingerprint within ``max_distance`` of it lies within the
threshold in some part.  A dynamic programme picks, per fingerprint, the
thresholds with the fewest probes and estimated candidates, so a fingerprint
avoids the parts in which its value is popular.

A probe only asks whether a part value has other owners; it never lists them.
Fingerprints with a candidate are then verified through shared midpoints: two
fingerprints are at most 2r bits apart exactly when some 64-bit value lies
within r bits of both.  A midpoint has a bounded number of neighbours, so a
group of any size is linked in linear work and no pair list is formed.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geomarts.operators.graph import connected_components, undirected_edges
from geomarts.runtime import Scratch, materialize

BITS = 64
HASH_SEED = 42
# Popular part values kept for the candidate estimate; they steer cost, never results.
POPULAR_VALUES = 256

_BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(np.int64)
_BYTE_SLOTS = np.arange(8, dtype=np.int64) * 256


def simhash(text: bytes | None, shingle_words: int) -> int:
    """The 64-bit fingerprint of one UTF-8 text, as an unsigned integer.

    ASCII letters are lower-cased and words are split at ASCII white space.
    A bit is set when more than half of all shingle hashes, repeats included,
    have it.  A text shorter than a shingle counts as one shingle; a text
    without words has fingerprint zero.
    """
    import xxhash

    words = (text or b"").lower().split()
    if not words:
        return 0
    if len(words) < shingle_words:
        shingles: Iterator[bytes] = iter([b" ".join(words)])
    else:
        shingles = map(b" ".join, zip(*(words[k:] for k in range(shingle_words))))
    hashes = np.frombuffer(b"".join(map(xxhash.xxh64_digest, shingles, repeat(HASH_SEED))), np.uint8).reshape(-1, 8)
    set_bits = np.zeros((8, 8), np.int64)
    for at in range(0, len(hashes), 1 << 16):  # bounded memory for very long texts
        part = hashes[at : at + (1 << 16)] + _BYTE_SLOTS
        counts = np.bincount(part.ravel(), minlength=2048).reshape(8, 256)
        set_bits += counts @ _BYTE_BITS
    bits = (2 * set_bits.ravel() > len(hashes)).astype(np.uint8)
    return int.from_bytes(np.packbits(bits).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``doc_id, text_hash, simhash`` (the 64 bits as a signed long) of every document; a null text counts as empty."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.array([simhash(t.as_py(), shingle_words) for t in batch.column(2)], np.uint64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(values.view(np.int64))], names=["doc_id", "text_hash", "simhash"]
            )

    texts = docs.select(F.col("doc_id").cast("long"), text_hash(F.col("text")).alias("text_hash"),
                        F.col("text").cast("binary").alias("text"))
    return texts.mapInArrow(hashed, "doc_id long, text_hash long, simhash long")


def text_hash(text: Column) -> Column:
    """Tells the texts under one ``doc_id`` apart; a null text counts as empty."""
    return F.xxhash64(F.coalesce(text.cast("binary"), F.lit(b"")))


def correlated_parts(together: np.ndarray, ones: np.ndarray, total: int, parts: int) -> list[list[int]]:
    """Splits the bits into ``parts`` groups of about equal size, correlated bits in the same group.

    ``together[i, j]`` counts fingerprints that have bits i and j, ``ones[i]`` those with bit i.
    """
    p = ones / max(total, 1)
    spread = np.sqrt(np.maximum(p * (1 - p), 1e-12))
    link = np.abs(together / max(total, 1) - np.outer(p, p)) / np.outer(spread, spread)
    np.fill_diagonal(link, 0)
    free, groups = set(range(BITS)), []
    for k in range(parts):
        size = BITS // parts + (k < BITS % parts)
        rest = sorted(free)
        group = [rest[int(np.argmax(link[np.ix_(rest, rest)].sum(axis=1)))]]
        free.discard(group[0])
        while len(group) < size:
            rest = sorted(free)
            group.append(rest[int(np.argmax(link[np.ix_(rest, group)].sum(axis=1)))])
            free.discard(group[-1])
        groups.append(sorted(group))
    return groups


def part_values(prints: np.ndarray, bits: list[int]) -> np.ndarray:
    """The given bits of each fingerprint, packed into the low bits of an integer."""
    out = np.zeros(len(prints), np.int64)
    for k, bit in enumerate(bits):
        out |= ((prints >> bit) & 1) << k
    return out


def allocate(costs: list[np.ndarray], max_distance: int) -> np.ndarray:
    """Cheapest thresholds per fingerprint by dynamic programming over the parts.

    ``costs[i][:, e + 1]`` is the cost of threshold ``e`` (from -1 to ``max_distance``) in part
    ``i``.  The thresholds of a row add up to ``max_distance - parts + 1``.
    """
    parts, rows = len(costs), len(costs[0])
    steps = max_distance + 1  # the thresholds, each one higher, add up to this
    best = np.full((rows, steps + 1), np.inf)
    best[:, 0] = 0
    choice = np.zeros((parts, rows, steps + 1), np.int64)
    for i, cost in enumerate(costs):
        options = np.full((steps + 1, rows, steps + 1), np.inf)
        for e in range(steps + 1):
            options[e, :, e:] = best[:, : steps + 1 - e] + cost[:, e : e + 1]
        choice[i] = options.argmin(axis=0)
        best = options.min(axis=0)
    out, left = np.empty((rows, parts), np.int64), np.full(rows, steps)
    for i in reversed(range(parts)):
        taken = choice[i][np.arange(rows), left]
        out[:, i] = taken - 1
        left = left - taken
    return out


def with_candidates(keys: DataFrame, scratch: Scratch, max_distance: int, parts: int) -> DataFrame:
    """The rows of ``keys`` (distinct ``simhash``) whose probes find another fingerprint.

    Every fingerprint within ``max_distance`` of another is kept; some without such a
    neighbour may be kept too.
    """

    def pair_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, together = 0, np.zeros((BITS, BITS), np.int64)
        for batch in batches:
            prints = batch.column(0).to_numpy(zero_copy_only=False)
            bits = np.stack([(prints >> b) & 1 for b in range(BITS)]).astype(np.float64)
            together += (bits @ bits.T).astype(np.int64)
            total += len(prints)
        i, j = np.divmod(np.arange(BITS * BITS + 1), BITS)
        yield pa.RecordBatch.from_arrays(
            [pa.array(i), pa.array(j), pa.array(np.append(together.ravel(), total))], names=["i", "j", "n"]
        )

    # 4,097 rows whatever the input: the joint counts and, last, the number of fingerprints.
    counted = keys.select("simhash").mapInArrow(pair_counts, "i long, j long, n long").groupBy("i", "j").agg(F.sum("n"))
    counts = np.zeros((BITS + 1, BITS), np.int64)
    for i, j, n in counted.collect():
        counts[i, j] = n
    together, total = counts[:BITS], int(counts[BITS, 0])
    groups = correlated_parts(together, np.diag(together), total, parts)

    bit = [F.shiftrightunsigned("simhash", b).bitwiseAND(F.lit(1)) for b in range(BITS)]
    valued = [
        F.struct(
            F.lit(i).alias("part"),
            sum((bit[b] * (1 << k) for k, b in enumerate(group)), F.lit(0)).cast("long").alias("value"),
        )
        for i, group in enumerate(groups)
    ]
    owners = scratch.keep(
        keys.select(F.explode(F.array(*valued)).alias("v")).groupBy("v.part", "v.value").agg(F.count("*").alias("owners"))
    )
    popular: list[tuple[np.ndarray, np.ndarray]] = []
    top = owners.where("owners > 1").orderBy(F.desc("owners"), "part", "value").limit(POPULAR_VALUES).collect()
    for i in range(parts):
        mine = [r for r in top if r.part == i]
        popular.append((np.array([r.value for r in mine], np.int64), np.array([r.owners for r in mine], np.float64)))

    def probes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            every = batch.column(0).to_numpy(zero_copy_only=False)
            for at in range(0, len(every), 4096):
                prints = every[at : at + 4096]
                values = [part_values(prints, group) for group in groups]
                costs = []
                for value, group, (known, n) in zip(values, groups, popular):
                    width = len(group)
                    apart = np.bitwise_count(value[:, None] ^ known[None, :])
                    cost = np.zeros((len(prints), max_distance + 2))
                    for e in range(max_distance + 1):
                        ball = sum(comb(width, d) for d in range(e + 1))
                        cost[:, e + 1] = ball + total * ball / 2.0**width + (apart <= e) @ n
                    costs.append(cost)
                thresholds = allocate(costs, max_distance)
                for i, (value, group) in enumerate(zip(values, groups)):
                    for distance in range(max_distance + 1):
                        chosen = thresholds[:, i] >= distance
                        if not chosen.any():
                            continue
                        flips = np.array([sum(1 << b for b in c) for c in combinations(range(len(group)), distance)])
                        near = (value[chosen][:, None] ^ flips[None, :]).ravel()
                        yield pa.RecordBatch.from_arrays(
                            [
                                pa.array(np.repeat(prints[chosen], len(flips))),
                                pa.array(np.full(len(near), i, np.int32)),
                                pa.array(near),
                                pa.array(np.full(len(near), int(distance == 0), np.int64)),
                            ],
                            names=["simhash", "part", "value", "own"],
                        )

    probed = keys.select("simhash").mapInArrow(probes, "simhash long, part int, value long, own long")
    # One fingerprint makes many probes.  Spark estimates their size by that of the fingerprints, so
    # without the hint it would broadcast all of them for a corpus of middling size.
    found = probed.hint("merge").join(owners, ["part", "value"]).where(F.col("owners") > F.col("own")).select("simhash").distinct()
    return keys.join(found.hint("merge"), "simhash")


def verified_links(keys: DataFrame, max_distance: int) -> DataFrame:
    """``a, b``: the ``node`` of fingerprints at most ``max_distance`` bits apart, enough to connect all that are.

    Each fingerprint is filed under every value within half the distance.  The owners of such
    a value are linked to the smallest of them, so links stay linear in the fingerprints.
    """
    radius = max_distance // 2
    masks = [sum(1 << b for b in c) for d in range(radius + 1) for c in combinations(range(BITS), d)]
    signed = [m - (1 << BITS) if m >> (BITS - 1) else m for m in masks]
    filed = keys.select(
        F.col("node"),
        F.explode(F.array(*[F.col("simhash").bitwiseXOR(F.lit(m).cast("long")) for m in signed])).alias("midpoint"),
    )
    # A midpoint has at most len(masks) owners, so its list is bounded whatever the corpus.
    shared = filed.groupBy("midpoint").agg(F.collect_list("node").alias("owners")).where(F.size("owners") > 1)
    hubs = shared.select(F.array_min("owners").alias("a"), F.explode("owners").alias("b"))
    return hubs.where("a != b").distinct()


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_distance: int = 2, parts: int = 2) -> DataFrame:
    """``doc_id, fingerprint, component_id`` of every document.

    Documents whose fingerprints differ in at most ``max_distance`` bits are linked;
    ``component_id`` is the smallest ``doc_id`` reachable over links, the document included.
    Different texts under one ``doc_id`` are not linked by it.
    ``max_distance`` must be even, because links are verified through midpoints.

    A null or blank text has fingerprint zero and links like any other.  Rows with a null
    ``doc_id`` are left out; repeated rows each return a row.  Other columns are ignored.
    """
    return near_duplicate_rows(docs, shingle_words, max_distance, parts).drop("text_hash", "is_first")


def near_duplicate_rows(docs: DataFrame, shingle_words: int = 3, max_distance: int = 2, parts: int = 2) -> DataFrame:
    """``near_duplicates`` with each row's ``text_hash`` and ``is_first``.

    ``is_first`` tells whether the row has the id and fingerprint that stand for its group.
    """
    if max_distance % 2 or max_distance < 0:
        raise ValueError("max_distance must be an even number of bits")
    prints = materialize(fingerprints(docs.where("doc_id is not null"), shingle_words), "simhash")
    with Scratch(prints.sparkSession, "simhash") as scratch:
        keys = scratch.keep(prints.groupBy("simhash").agg(F.min("doc_id").alias("doc_id")))
        # Ordered by id; the fingerprint keeps different texts under one id apart.
        node = F.struct("doc_id", "simhash")
        near = scratch.keep(with_candidates(keys, scratch, max_distance, parts))
        links = verified_links(near.withColumn("node", node), max_distance)
        components = connected_components(undirected_edges(links, "a", "b"))
        classes = materialize(
            # Sorted, as a broadcast table keyed by more than one number takes 64 MB of Spark's driver at least.
            keys.withColumn("user_id", node).join(components.hint("merge"), "user_id", "left").select(
                "simhash", F.coalesce("component_id", "user_id").alias("first")
            ),
            "simhash-classes",
        )
    # Sorted too: compressed on disk, the classes look small enough to broadcast when they are not.
    return prints.join(classes.hint("merge"), "simhash").select(
        "doc_id", "text_hash", F.lower(F.lpad(F.hex("simhash"), 16, "0")).alias("fingerprint"),
        F.col("first.doc_id").alias("component_id"),
        ((F.col("first.doc_id") == F.col("doc_id")) & (F.col("first.simhash") == F.col("simhash"))).alias("is_first"),
    )
