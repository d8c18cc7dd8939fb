"""Vector search against brute force on small made-up vectors, odd ones included."""

import numpy as np
from pyspark.sql import functions as F

from remarksift.llm import vector_search


def test_nearest_neighbours_equal_brute_force(spark):
    rng = np.random.default_rng(2)
    vectors = rng.standard_normal((300, 12)).astype(np.float32)
    vectors[50:80] = vectors[10]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(900, None), (901, []), (902, [0.0] * 12), (903, [float("nan")] * 12), (904, [None] * 12), (None, [1.0] * 12), (905, [1.0])]
    table = spark.createDataFrame([*rows, *odd, rows[3]], "vec_id long, embedding array<float>")
    got = {}
    for r in vector_search.nearest_neighbours(table, F.col("vec_id") % 10 == 0, recall=1.0).orderBy("query_id", "rank").collect():
        got.setdefault(r["query_id"], []).append(r["vec_id"])
    assert sorted(got) == list(range(0, 300, 10))
    hits = 0
    for query, found in got.items():
        far = np.sqrt(((vectors.astype(float) - vectors[query].astype(float)) ** 2).sum(axis=1))
        far[query] = np.inf
        hits += len(set(found) & set(np.lexsort((np.arange(300), far))[:10].tolist()))
        assert len(found) == 10 and query not in found
    assert hits >= 0.95 * 10 * len(got)


def test_no_usable_vector_gives_no_answer(spark):
    table = spark.createDataFrame([(1, None)], "vec_id long, embedding array<float>")
    assert vector_search.nearest_neighbours(table, F.lit(True)).count() == 0
