"""Graph search against brute force."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from ridelake.llm.neighbours import nearest_neighbours

SCHEMA = "vec_id long, embedding array<float>"


def _expected(vectors, query, k):
    scores = {i: float(np.dot(np.float64(v), np.float64(vectors[query]))) for i, v in vectors.items() if i != query}
    return sorted(scores.items(), key=lambda x: (-x[1], x[0]))[:k]


@pytest.mark.parametrize(("shortest", "longest"), [(1.0, 1.0), (0.25, 1.0), (1.0, 10_000.0)])
def test_recall_with_copies(spark, shortest, longest):
    draw = np.random.default_rng(2)
    centres = draw.normal(size=(12, 16))
    points = centres[draw.integers(0, 12, 1_500)] + draw.normal(size=(1_500, 16))
    points *= draw.uniform(shortest, 1, (1_500, 1)) / np.linalg.norm(points, axis=1, keepdims=True)
    points[7] *= longest
    points[300:800] = points[300]  # a third of all rows are one vector
    vectors = {i: np.float32(p) for i, p in enumerate(points)}
    frame = spark.createDataFrame([(i, v.tolist()) for i, v in vectors.items()], SCHEMA)
    found = nearest_neighbours(frame, frame.where("vec_id % 20 = 0")).collect()
    hits, queries = 0, range(0, 1_500, 20)
    for query in queries:
        rows = sorted((r.rank, r.vec_id, r.score) for r in found if r.query_id == query)
        assert [r[0] for r in rows] == list(range(1, 21))
        assert all(math.isclose(s, float(np.dot(np.float64(vectors[i]), np.float64(vectors[query]))), rel_tol=1e-9) for _, i, s in rows)
        hits += len({i for _, i, _ in rows} & {i for i, _ in _expected(vectors, query, 20)})
    assert hits / (20 * len(queries)) >= 0.9


def test_few_and_odd_vectors(spark):
    rows = [(0, [1.0, 0.0]), (1, [2.0, 0.0]), (2, [1.0, 0.0]), (2, [1.0, 0.0]), (3, None), (4, [0.0, 0.0]), (5, [float("nan"), 1.0]),
            (6, [float("inf"), 1.0]), (7, [None, 1.0]), (None, [1.0, 1.0]), (8, [-1.0, 0.5]), (9, [1.0]), (10, [])]
    frame = spark.createDataFrame(rows, SCHEMA).withColumn("score", F.lit("mine")).withColumn("node", F.lit("mine"))
    found = nearest_neighbours(frame, frame).orderBy("query_id", "rank").collect()
    assert [(r.vec_id, r.score) for r in found if r.query_id == 0] == [(1, 2.0), (2, 1.0), (8, -1.0)]
    assert {r.query_id for r in found} == {0, 1, 2, 8}
    assert nearest_neighbours(frame.limit(0), frame).collect() == []
    assert nearest_neighbours(frame.limit(1), frame).collect() == []
