import numpy as np
import pytest

from geomarts.llm import embedding_links as links

SCHEMA = "vec_id long, embedding array<float>, node long, vector string"


def linked(vectors, least=0.95):
    """Links and smallest reachable id by comparing all pairs."""
    ids = sorted(vectors)
    x = np.array([vectors[i] for i in ids], np.float32).astype(float)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    close = x @ x.T >= least
    np.fill_diagonal(close, False)
    group = np.arange(len(ids))
    for _ in ids:
        group = np.minimum(group, np.where(close, group[None, :], len(ids)).min(axis=1))
    return {i: (int(n), ids[g]) for i, n, g in zip(ids, close.sum(axis=1), group)}


@pytest.mark.parametrize("size,part", [(64, 1024), (64, 40), (8, 1024), (3, 1024), (1, 1024)])
def test_links_equal_all_pairs(spark, monkeypatch, size, part):
    """Groups of near copies, exact copies and longer copies among unrelated vectors; big groups come in parts."""
    monkeypatch.setattr(links, "PART", part)
    rng = np.random.default_rng(size)
    vectors = {i: v for i, v in enumerate(rng.standard_normal((150, size)))}
    for i in range(150, 300):
        vectors[i] = vectors[i % 3] + rng.standard_normal(size) * 0.12 * np.linalg.norm(vectors[i % 3]) / size**0.5
    for i in range(300, 320):
        vectors[i] = vectors[7] * (1 + i % 2)
    df = spark.createDataFrame([(i, [float(x) for x in v], 1, "x") for i, v in vectors.items()], SCHEMA)
    got = {r.vec_id: (r.n_links, r.component_id) for r in links.embedding_links(df).collect()}
    assert got == linked(vectors)


def test_unusable_vectors_link_with_nothing(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, None), (2, []), (3, [0.0, 0.0]), (4, [1.0, None]), (5, [nan, 1.0]), (6, [inf, 1.0]), (7, [1.0, 2.0]),
            (8, [1.0, 2.0]), (8, [1.0, 2.0]), (9, [1.0, 2.0, 0.0]), (None, [1.0, 2.0]), (10, [0.0, 0.0]), (11, [1e-38, 2e-38])]
    df = spark.createDataFrame([(*r, 1, "x") for r in rows], SCHEMA)
    got = sorted(tuple(r) for r in links.embedding_links(df).collect())
    alone = [(i, 0, i, True) for i in (1, 2, 3, 4, 5, 6, 9, 10)]
    assert got == sorted([*alone, (7, 3, 7, True), (8, 3, 7, False), (8, 3, 7, False), (11, 3, 7, False)])
    assert links.embedding_links(df.where("false")).count() == 0
