import numpy as np
import pytest
from pyspark.sql import functions as F

from geomarts.llm.simhash import allocate, near_duplicates, simhash, with_candidates
from geomarts.runtime import Scratch
from odd_texts import ODD, PROSE


def linked(prints: dict[int, int], distance: int) -> dict[int, int]:
    """Smallest reachable id by comparing all pairs."""
    label = {i: i for i in prints}
    moved = True
    while moved:
        moved = False
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= distance and label[a] < label[b]:
                    label[b], moved = label[a], True
    return label


def test_groups_equal_all_pairs(documents):
    rng = np.random.default_rng(3)
    words = PROSE.split()
    rows = [(i, t) for i, t in ODD if i is not None and i != 5]
    for k in range(150):
        own = [*words * 12]
        for at in rng.integers(0, len(own), int(rng.integers(0, 3))):
            own[at] = f"w{rng.integers(5)}"
        rows.append((100 + k, " ".join(own)))
    got = {r.doc_id: r for r in near_duplicates(documents(rows)).collect()}
    prints = {i: simhash(t.encode() if t else None, 3) for i, t in rows}
    assert {i: int(r.fingerprint, 16) for i, r in got.items()} == prints
    assert {i: r.component_id for i, r in got.items()} == linked(prints, 2)
    assert len(set(prints.values())) > 5


def test_shingle_hashes_are_sparks(spark):
    row = spark.sql("select conv(hex(xxhash64('a b c')), 16, 10) h").first()
    assert simhash(b"A\tb\n c", 3) == int(row.h)
    assert simhash(None, 3) == simhash(b" \n", 3) == 0


def test_repeated_rows_and_empty_table(documents):
    rows = near_duplicates(documents(ODD)).collect()
    assert len(rows) == sum(i is not None for i, _ in ODD)
    assert near_duplicates(documents(ODD[:1]).where("false")).count() == 0


def test_thresholds_add_up_and_cost_least():
    rng = np.random.default_rng(5)
    costs = [np.hstack([np.zeros((50, 1)), np.cumsum(rng.random((50, 3)), axis=1)]) for _ in range(3)]
    chosen = allocate(costs, 2)
    assert (chosen.sum(axis=1) == 0).all()
    options = [(a, b, -a - b) for a in range(-1, 3) for b in range(-1, 3) if -1 <= -a - b <= 2]
    for row in range(50):
        price = lambda t: sum(c[row, e + 1] for c, e in zip(costs, t))
        assert price(chosen[row]) == pytest.approx(min(map(price, options)))


def test_no_pairs_within_a_group(documents):
    docs = documents([(i, PROSE) for i in range(500)])
    assert near_duplicates(docs).agg(F.max("component_id")).first()[0] == 0


def test_probes_are_not_broadcast(spark):
    keys = spark.range(100).select(F.xxhash64("id").alias("simhash"), F.col("id").alias("doc_id"))
    with Scratch(spark, "probes") as scratch:
        plan = with_candidates(scratch.keep(keys), scratch, 2, 2)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin [part" in plan
