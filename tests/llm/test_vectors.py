"""Vector search against brute force."""

import numpy as np

from saaslens.llm.vptree import nearest

SCHEMA = "vec_id long, embedding array<float>, score double"


def sample(n: int) -> list[tuple]:
    """Clustered vectors of different lengths, many of them equal, and odd rows."""
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(12, 8))
    x = (centres[rng.integers(0, 12, n)] + 0.3 * rng.normal(size=(n, 8))).astype(np.float32)
    x[100:300] = x[100]
    rows = [(i, v.tolist(), 0.0) for i, v in enumerate(x)]
    odd = [None, [], [0.0] * 8, [float("nan")] * 8, [float("inf")] + [1.0] * 7, [None] + [1.0] * 7]
    return rows + [(n + i, v, None) for i, v in enumerate(odd)]


def brute(rows, k):
    x = np.array([v for _, v, _ in rows[:-6]], np.float64)
    out = {}
    for q in range(0, len(x), 20):
        scores = (x * x[q]).sum(axis=1)
        out[q] = [i for i in np.lexsort((np.arange(len(x)), -scores)) if i != q][:k]
    return out


def test_factor_one_is_exact_and_a_larger_one_near_it(spark):
    rows = sample(3000)
    table = spark.createDataFrame(rows, SCHEMA)
    want = brute(rows, 20)
    for factor, least in ((1.0, 1.0), (1.5, 0.9)):
        got: dict = {}
        for r in nearest(table, table.where("vec_id % 20 = 0"), 20, factor).orderBy("query_id", "rank").collect():
            got.setdefault(r.query_id, []).append(r.vec_id)
            assert abs(r.score - np.dot(np.float64(rows[r.query_id][1]), np.float64(rows[r.vec_id][1]))) < 1e-9
        assert got.keys() == want.keys()
        assert np.mean([len(set(got[q]) & set(want[q])) / 20 for q in want]) >= least
        if factor == 1:
            assert got == want


def test_few_vectors(spark):
    table = spark.createDataFrame([(0, [1.0, 0.0], 0.0), (1, [2.0, 0.0], 0.0), (2, [1.0], 0.0)], SCHEMA)
    assert [tuple(r) for r in nearest(table, table, 5).orderBy("query_id").collect()] == [(0, 1, 1, 2.0), (1, 1, 0, 2.0)]
    assert nearest(table.limit(0), table, 5).collect() == []
