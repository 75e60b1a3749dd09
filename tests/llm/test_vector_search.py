"""The search equals a comparison of every query with every vector."""

import math

import numpy as np
import pytest

from dockscope.llm import vector_search


def every_product(vectors, queries, k):
    found = set()
    for q, a in queries:
        scores = sorted((-sum(x * y for x, y in zip(a, b)), v) for v, b in vectors if v != q)[:k]
        found |= {(q, rank, v, -s) for rank, (s, v) in enumerate(scores, 1)}
    return found


@pytest.mark.parametrize("tile, per_block, per_part", [(1 << 10, 1 << 13, 1 << 12), (16, 10, 50)])
def test_results_equal_all_products(spark, monkeypatch, tile, per_block, per_part):
    """Clustered vectors of several lengths with many ties and copies; small limits give many cells and tiles."""
    monkeypatch.setattr(vector_search, "TILE", tile)
    monkeypatch.setattr(vector_search, "QUERIES_PER_BLOCK", per_block)
    monkeypatch.setattr(vector_search, "MIN_VECTORS_PER_PART", per_part)
    rng = np.random.default_rng(1)
    centres = rng.integers(-20, 20, (5, 24))
    rows = [(i, (centres[i % 5] + rng.integers(-3, 3, 24))[: 24 - i % 3].tolist()) for i in range(300)]
    rows += [(1000 + i, rows[i][1]) for i in range(40)] + [(2000, [0] * 24), (2001, []), (2002, [10**6] * 24)]
    vectors = spark.createDataFrame([*rows, (3000, None), (3001, [1, None]), (None, [10**9] * 24)], "id long, values array<long>")
    found = vector_search.highest_products(vectors, vectors.filter("id % 7 = 0"), 6)
    expected = every_product(rows, [r for r in rows if r[0] % 7 == 0], 6)
    assert {tuple(r) for r in found.collect()} == expected and found.count() == len(expected)


def test_segment_statistics_bound_products():
    rng = np.random.default_rng(2)
    a, b = rng.normal(size=(2, 200, 32))
    exact = (a * b).sum(axis=1)
    bounds = [(vector_search.segment_statistics(a, n) * vector_search.segment_statistics(b, n)).sum(axis=1) for n in (4, 16, 32)]
    assert (bounds[0] >= bounds[1] - 1e-9).all() and (bounds[1] >= exact - 1e-9).all() and np.allclose(bounds[2], exact)


def test_job_over_a_table_with_odd_rows(spark, scratch):
    rng = np.random.default_rng(3)
    rows = [(i, rng.normal(size=64).astype(np.float32).tolist(), 0) for i in range(90)]
    odd = [(100, None, 1), (120, [None] * 64, 1), (140, [math.nan] * 64, 1), (160, [math.inf] + [0.0] * 63, None)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, rank int")
    table.write.parquet(f"{scratch}/embeddings.parquet")
    steps = [(i, [math.floor(64 * x) for x in v]) for i, v, _ in rows]
    found = vector_search.nearest_vectors(spark, scratch)
    assert {tuple(r) for r in found.collect()} == every_product(steps, [r for r in steps if r[0] % 20 == 0], 20)
    table.limit(0).write.parquet(f"{scratch}/none/embeddings.parquet")
    assert vector_search.nearest_vectors(spark, f"{scratch}/none").count() == 0
