"""Nearest neighbours among made-up vectors against exact search."""

import numpy as np

from quayside.llm.neighbours import nearest

SCHEMA = "vec_id long, embedding array<float>"


def test_recall_against_exact_search(spark):
    random = np.random.default_rng(2)
    vectors = (random.normal(size=(3000, 24)) * random.uniform(0.5, 2, (3000, 1))).astype(np.float32)
    df = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(vectors)], SCHEMA)
    found = nearest(df, df.where("vec_id % 50 = 0"), k=10).collect()
    exact, hits = vectors.astype(float) @ vectors.astype(float).T, 0
    np.fill_diagonal(exact, -np.inf)
    for r in found:
        assert abs(r.score - exact[r.query_id, r.vec_id]) < 1e-9
        hits += r.vec_id in np.argsort(-exact[r.query_id])[:10]
    assert len(found) == 600 and hits / 600 >= 0.9


def test_odd_vectors_take_no_part_and_ties_go_by_id(spark):
    rows = [(1, [1.0, 0.0]), (2, [1.0, 0.0]), (3, [1.0, 0.0]), (3, [1.0, 0.0]), (4, None), (5, [0.0, 0.0]),
            (6, [None, 1.0]), (7, [float("nan"), 1.0]), (8, [float("inf"), 1.0]), (9, [1.0]), (10, [-1.0, 0.5])]
    df = spark.createDataFrame(rows, SCHEMA)
    found = nearest(df, df.where("vec_id in (1, 4)")).orderBy("rank").collect()
    assert [(r.query_id, r["rank"], r.vec_id, r.score) for r in found] == [(1, 1, 2, 1.0), (1, 2, 3, 1.0), (1, 3, 10, -1.0)]
    assert nearest(df.limit(0), df).count() == 0
