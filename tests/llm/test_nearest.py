"""Nearest vectors against all products, on vectors made up for these tests."""

import numpy as np
import pytest

from roadstar.llm.nearest import nearest_vectors


@pytest.mark.parametrize("query_rows,vector_rows", [(8192, 4096), (7, 2)])
def test_neighbours_equal_those_of_all_products(spark, query_rows, vector_rows):
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(160, 24)) * rng.choice([1e-6, 1.0, 1e6], (160, 1))
    vectors[40:60] = vectors[39]  # ties go to the smaller id
    rows = [(i * 3, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(900, None), (901, []), (902, [0.0] * 24), (903, [float("nan")] + [1.0] * 23), (904, [None] + [1.0] * 23), (905, [float("inf")] * 24), (906, [1.0, 2.0]), (None, [1.0] * 24)]
    table = spark.createDataFrame([(*r, "clash") for r in rows + odd], "vec_id long, embedding array<double>, score string")
    got = {}
    for r in sorted(nearest_vectors(table.where("vec_id % 2 = 0 or vec_id is null"), table, 5, query_rows, vector_rows).collect()):
        got.setdefault(r.query_id, []).append((r.rank, r.vec_id, r.score))
    assert set(got) == {i for i, _ in rows if i % 2 == 0}  # the short vector has none to be compared with
    for query, vector in rows:
        if query % 2 == 0:
            scores = [(-(np.array(vector) * v).sum(), i) for i, v in zip((i for i, _ in rows), vectors) if i != query]
            assert got[query] == [(n + 1, i, -far) for n, (far, i) in enumerate(sorted(scores)[:5])]


def test_few_and_repeated_vectors(spark):
    table = spark.createDataFrame([(1, [1.0, 0.0]), (1, [1.0, 0.0]), (2, [0.5, 1.0]), (2, [0.5, 1.0])], "vec_id long, embedding array<float>")
    assert sorted(map(tuple, nearest_vectors(table, table).collect())) == [(1, 1, 2, 0.5), (1, 2, 2, 0.5), (2, 1, 1, 0.5), (2, 2, 1, 0.5)]
    assert nearest_vectors(table, table.limit(0)).count() == nearest_vectors(table.limit(0), table).count() == 0
