"""Nearest neighbours against an exhaustive search on made-up vectors."""

from __future__ import annotations

import numpy as np

from carestar.llm import neighbours


def test_recall_and_scores(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK", 500)
    draw = np.random.default_rng(0)
    centres = draw.standard_normal((30, 16))
    vectors = (centres[draw.integers(0, 30, 3000)] + 0.3 * draw.standard_normal((3000, 16))).astype(np.float32)
    vectors[1000:1040] = vectors[1000]  # a group of equal vectors
    rows = [(k, v.tolist()) for k, v in enumerate(vectors)]
    odd = [(9000, None), (9020, [0.0] * 16), (9040, [float("nan")] * 16), (9060, [1.0, None] * 8), (9080, []), (9100, [1.0])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    got: dict[int, list] = {}
    for r in neighbours.nearest_neighbours(table, table.where("vec_id % 20 = 0")).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    assert set(got) == set(range(0, 3000, 20))
    exact, found = vectors.astype(float), 0
    for query, near in got.items():
        scores = (exact * exact[query]).sum(axis=1)
        assert all(abs(scores[v] - s) < 1e-9 for v, s in near)
        assert near == sorted(near, key=lambda x: (-x[1], x[0])) and len(near) == 20
        scores[query] = -np.inf
        found += len({v for v, _ in near} & set(np.lexsort((np.arange(3000), -scores))[:20].tolist()))
    assert found >= 0.9 * 20 * len(got)


def test_few_or_no_candidates(spark):
    few = spark.createDataFrame([(0, [1.0, 0.0]), (1, [1.0, 1.0]), (2, [1.0, 1.0])], "vec_id long, embedding array<float>")
    assert [(r.rank, r.vec_id) for r in neighbours.nearest_neighbours(few, few.where("vec_id = 0")).orderBy("rank").collect()] == [(1, 1), (2, 2)]
    assert neighbours.nearest_neighbours(few.limit(0), few.limit(0)).count() == 0
