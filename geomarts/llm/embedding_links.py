"""Near-duplicate embeddings by cosine similarity, found with spherical-cap filters.

A filter is a direction; a vector passes it if it lies in the cap around it.  Directions
come from a structured random product code: the rotated space is cut into blocks, each
block has a small random code, and every choice of one code word per block is a filter.
The list of filters that a vector passes is decoded block by block, without trying all of
them.  Vectors that share a filter are compared exactly.  Two similar vectors share many
filters, so missing them all is very unlikely; unrelated vectors hardly ever meet.

A pair that shares several filters is counted in the first of them only.  A filter that very
many vectors pass is cut into parts, and every two parts are compared in a task of their own.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geomarts.operators.graph import connected_components, undirected_edges
from geomarts.runtime import Scratch, materialize

# Independent codes, and filters of one code that a vector passes on average.  Filters of one code have words in
# common, so a vector may pass few of them; several codes make up for each other.
CODES = 4
FILTERS_PER_CODE = 16
LEAST_PER_CODE = 8
# Unrelated vectors expected in a filter that a vector passes.
STRANGERS = 1 / 16
# Caps are never narrower than this cosine: similar vectors must fit into one.
NARROWEST_CAP = 0.62
# Vectors of one part of a filter; a task compares two parts at a time.
PART = 1024


def cap_share(cosine: np.ndarray | float, size: int) -> np.ndarray:
    """The share of all directions in ``size`` dimensions whose cosine to a given one is at least ``cosine``."""
    x = np.linspace(-1, 1, 200_001)
    density = np.maximum(1 - x * x, 0) ** max((size - 3) / 2, 0)
    above = np.cumsum(density[::-1])[::-1] / density.sum()
    return np.interp(cosine, x, above)


@cache
def product_code(size: int, vectors: int, seed: int) -> tuple[np.ndarray, list[np.ndarray], float]:
    """Rotation, code words per block and the cosine of the caps for so many vectors of ``size`` dimensions.

    The more vectors, the narrower the caps and the more filters, so that unrelated vectors stay apart.
    """
    grid = np.linspace(0, NARROWEST_CAP, 2000)
    cosine = float(grid[np.argmin(cap_share(grid, size) > STRANGERS / max(vectors, 1)) - 1]) if size > 1 else 0.0
    filters = FILTERS_PER_CODE / float(cap_share(cosine, size))
    rng = np.random.default_rng((seed, size))
    rotation = np.linalg.qr(rng.standard_normal((size, size)))[0]
    blocks = min(3, size)
    words = int(np.ceil(filters ** (1 / blocks)))
    codes = []
    for part in np.array_split(np.arange(size), blocks):
        code = rng.standard_normal((words, len(part)))
        codes.append(code / np.linalg.norm(code, axis=1, keepdims=True) / np.sqrt(blocks))
    return rotation, codes, cosine


def _decoded(scores: list[np.ndarray], caps: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, number and score of the filters whose score reaches the row's cap.

    A beginning is dropped as soon as the best words of the blocks still to come cannot lift it to the cap.
    """
    best_rest = np.cumsum([s.max(axis=1) for s in scores][::-1], axis=0)[::-1]
    row, number, score = np.arange(len(caps)), np.zeros(len(caps), np.int64), np.zeros(len(caps))
    for block, own in enumerate(scores):
        rest = best_rest[block + 1] if block + 1 < len(scores) else np.zeros(len(caps))
        total = score[:, None] + own[row]
        kept, word = np.nonzero(total >= (caps - rest)[row][:, None])
        row, number, score = row[kept], number[kept] * own.shape[1] + word, total[kept, word]
    return row, number, score


def passed_filters(unit: np.ndarray, vectors: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and filter number of every filter of one code that the rows of ``unit`` (of length 1) pass.

    A row in a thinly covered direction passes its LEAST_PER_CODE nearest filters, however far they are;
    similar vectors lie in equally thin places and share them.
    """
    rotation, codes, cosine = product_code(unit.shape[1], vectors, seed)
    turned = unit @ rotation
    cuts = np.cumsum([0, *[code.shape[1] for code in codes]])
    scores = [turned[:, a:b] @ code.T for a, b, code in zip(cuts, cuts[1:], codes)]
    row, number, score = _decoded(scores, np.full(len(unit), cosine))
    wanted = min(LEAST_PER_CODE, int(np.prod([s.shape[1] for s in scores])))
    thin = np.flatnonzero(np.bincount(row, minlength=len(unit)) < wanted)
    dense = ~np.isin(row, thin)
    rows, numbers = [row[dense]], [number[dense]]
    while len(thin):
        cosine -= 0.05
        row, number, score = _decoded([s[thin] for s in scores], np.full(len(thin), cosine))
        enough = np.bincount(row, minlength=len(thin)) >= wanted
        order = np.lexsort((number, -score, row))
        row, number = row[order], number[order]
        rank = np.arange(len(row)) - np.searchsorted(row, row)
        taken = enough[row] & (rank < wanted)
        rows.append(thin[row[taken]])
        numbers.append(number[taken])
        thin = thin[~enough]
    return np.concatenate(rows), np.concatenate(numbers)


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """``node, copies, vector`` of the distinct vectors that can be compared; ``node`` is their smallest id."""
    vector = F.col("embedding").cast("array<double>")
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    usable = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), vector.alias("vector")).where(
        F.col("vec_id").isNotNull() & finite & F.exists("vector", lambda x: x != 0)
    )
    return usable.groupBy("vector").agg(F.min("vec_id").alias("node"), F.count("*").alias("copies"))


def _unit(column: pa.Array) -> np.ndarray:
    """Lists of one length as rows of length 1; very large and very small numbers are scaled first."""
    flat = column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)
    flat = flat / np.abs(flat).max(axis=1, keepdims=True)
    return flat / np.linalg.norm(flat, axis=1, keepdims=True)


def filters_of(nodes: DataFrame, count: int) -> DataFrame:
    """``node, size, filter``: the filters that each vector passes, by its number of dimensions."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.diff(batch.column(1).offsets.to_numpy())
            for size in np.unique(sizes):
                rows = batch.take(pa.array(np.flatnonzero(sizes == size)))
                for at in range(0, rows.num_rows, 512):
                    part = rows.slice(at, 512)
                    unit = _unit(part.column(1))
                    for seed in range(CODES):
                        row, number = passed_filters(unit, count, seed)
                        yield pa.RecordBatch.from_arrays(
                            [part.column(0).take(pa.array(row)), pa.array(np.full(len(row), size, np.int32)),
                             pa.array(number * CODES + seed)], names=["node", "size", "filter"],
                        )

    return nodes.select("node", "vector").mapInArrow(decode, "node long, size int, filter long")


def _compared(rows: list[dict], least: float) -> tuple[np.ndarray, ...]:
    """Links within one pair of parts: per vector the copies linked to it, and the vector that stands for its group."""
    unit = _unit(pa.array([r["vector"] for r in rows]))
    side = np.array([r["side"] for r in rows])
    close = unit @ unit.T >= least
    np.fill_diagonal(close, False)
    if side.any():  # two parts: only pairs across them
        close &= side[:, None] != side[None, :]
    # Pairs that also share an earlier filter were counted there.
    earlier = [r["filters"][: r["filters"].index(r["filter"])] for r in rows]
    known = {f: k for k, f in enumerate(sorted({f for list_ in earlier for f in list_}))}
    if known and close.any():
        member = np.zeros((len(rows), len(known)), np.float32)
        for k, list_ in enumerate(earlier):
            member[k, [known[f] for f in list_]] = 1
        close &= member @ member.T == 0
    node = np.array([r["node"] for r in rows], np.int64)
    links = close @ np.array([r["copies"] for r in rows], np.int64)
    group = np.arange(len(rows))
    while True:  # the smallest position reachable within the part
        reached = np.minimum(group, np.where(close, group[None, :], len(rows)).min(axis=1, initial=len(rows)))
        reached = reached[reached]
        if (reached == group).all():
            return node, links, node[group]
        group = reached


def links_of(nodes: DataFrame, scratch: Scratch, least: float) -> DataFrame:
    """``node, links, hub``: copies linked to a vector as found in one task, and a vector it is connected with."""
    passed = scratch.keep(filters_of(nodes, nodes.count()))
    key = ["size", "filter"]
    shared = passed.groupBy(*key).agg(F.count("*").alias("n")).where("n > 1").select(
        *key, F.ceil(F.col("n") / PART).cast("int").alias("parts")
    )
    met = scratch.keep(passed.join(scratch.keep(shared), key))
    lists = met.groupBy("node").agg(F.sort_array(F.collect_list("filter")).alias("filters"))
    full = nodes.join(lists, "node")
    own = F.pmod(F.xxhash64("node"), F.col("parts")).cast("int")
    # Part p meets every part q; the pair is filed under the smaller one first.
    dealt = met.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).select(
        "node", *key, F.least("own", "other").alias("p"), F.greatest("own", "other").alias("q"),
        (F.col("own") > F.col("other")).alias("side"),
    )
    place = [*key, "p", "q"]
    rows = dealt.join(full, "node").repartition(*place).sortWithinPartitions(*place)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[dict] = []
        at = None

        def found() -> Iterator[pa.RecordBatch]:
            if len(held) > 1:
                node, links, hub = _compared(held, least)
                linked = links > 0
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x[linked]) for x in (node, links, hub)], names=["node", "links", "hub"])

        for batch in batches:
            for row in batch.to_pylist():
                if (now := (row["size"], row["filter"], row["p"], row["q"])) != at:
                    yield from found()
                    held, at = [], now
                held.append(row)
        yield from found()

    return rows.mapInArrow(compare, "node long, links long, hub long")


def embedding_links(vectors: DataFrame, least: float = 0.95) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` of every row of ``vec_id, embedding``.

    Vectors with a cosine of ``least`` or more, in double precision, are linked.  ``n_links`` counts the other
    rows linked to a row, ``component_id`` is the smallest ``vec_id`` reachable over links, and ``kept`` marks
    the row that bears that id.  Links are found with a very high probability, never certainly, except that
    equal vectors always link.

    Vectors that are null, empty, zero or hold a null or non-finite number link with nothing, as do vectors of
    different lengths with each other.  Rows with a null ``vec_id`` are left out; repeated rows link and each
    return a row.  Other columns are ignored.
    """
    spark = vectors.sparkSession
    with Scratch(spark, "embeddings") as scratch:
        nodes = scratch.keep(usable_vectors(vectors))
        found = scratch.keep(links_of(nodes, scratch, least))
        components = connected_components(undirected_edges(found, "node", "hub"))
        counts = found.groupBy("node").agg(F.sum("links").alias("links"))
        classes = materialize(nodes.join(counts, "node", "left").join(
            components.withColumnRenamed("user_id", "node"), "node", "left"
        ).select(
            "vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component_id", "node").alias("component_id"),
        ), "embedding-classes")
    rows = vectors.where("vec_id is not null").select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("vector")
    )
    return rows.join(classes, "vector", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"),
        (F.coalesce("component_id", "vec_id") == F.col("vec_id")).alias("kept"),
    )
