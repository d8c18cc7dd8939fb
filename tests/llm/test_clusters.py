"""Clusters against Lloyd's rounds in plain whole numbers, on made-up vectors."""

import hashlib
import math

import numpy as np
import pytest

from remarksift.llm import centroid_clusters as cc


def _plain(vectors, clusters, rounds):
    """Lloyd's rounds without any approximation."""
    whole = {i: [math.floor(1024 * float(x)) for x in v] for i, v in vectors}
    first = sorted(whole, key=lambda i: hashlib.sha256(f"3:{i}".encode()).hexdigest())[:clusters]
    centroids = [whole[i] for i in first]
    far = lambda v, c: sum((a - b) ** 2 for a, b in zip(v, c))
    nearest = lambda v: min(range(len(centroids)), key=lambda k: (far(v, centroids[k]), k))
    for _ in range(rounds):
        own = {i: nearest(v) for i, v in whole.items()}
        for k in range(len(centroids)):
            if members := [whole[i] for i in own if own[i] == k]:
                centroids[k] = [sum(x) // len(members) for x in zip(*members)]
    placed = {i: (nearest(v), far(v, centroids[nearest(v)])) for i, v in whole.items()}
    return placed, centroids


@pytest.fixture(scope="module")
def vectors():
    rng = np.random.default_rng(8)
    centres = rng.normal(size=(5, 64))
    found = (centres[rng.integers(0, 5, 400)] + rng.normal(scale=0.4, size=(400, 64))).astype(np.float32)
    found[50:90] = found[7]
    found[100:110] *= 300
    return [(i, [float(x) for x in v]) for i, v in enumerate(found)]


def test_clusters_equal_plain_rounds(spark, vectors, scratch):
    one = [0.5] * 63
    odd = [(900, None), (901, []), (902, one), (903, [*one, None]), (904, [*one, math.nan]), (905, [*one, -math.inf]), (906, [*one, 1.0, 2.0])]
    table = spark.createDataFrame([(*v, 3) for v in [*vectors, *odd]], "vec_id long, embedding array<float>, cluster int")
    table.repartition(5).write.parquet(f"{scratch}/embeddings.parquet")
    placed, centroids = _plain(vectors, 8, 10)
    total = sum(d for _, d in placed.values())
    got = {r["vec_id"]: tuple(r)[1:] for r in cc.vector_clusters(spark, scratch).collect()}
    assert got == {
        i: (k, d, sum(e for j, e in placed.values() if j == k), total, hashlib.sha256(",".join(map(str, centroids[k])).encode()).hexdigest())
        for i, (k, d) in placed.items()
    }


def test_most_vectors_are_placed_by_their_cells(vectors):
    values = np.array([v for _, v in vectors[:100]]) * 1024 // 1
    values = values.astype(np.int64)
    bounds = np.sort(np.column_stack([values.min(axis=0), np.quantile(values, np.arange(1, 128) / 128, axis=0).T.astype(int), values.max(axis=0) + 1]), axis=1)
    cells = cc.to_cells(values, bounds)
    assert (cc.unpack(cc.pack(cells, 7), 64, 7) == cells).all()
    centroids = values[[0, 3, 5, 11]]
    nearest, fetched = cc.DistanceTables(centroids, bounds).nearest(cells, values)
    assert (nearest == ((values[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)).all()
    assert fetched < 50


def test_tables_without_usable_or_with_huge_vectors(spark):
    schema = "vec_id long, embedding array<double>"
    assert cc.cluster_vectors(spark.createDataFrame([(1, None), (2, [1.0])], schema))[0].count() == 0
    huge = spark.createDataFrame([(1, [1e300] * 64), (2, [-1e300] * 64), (2, [-1e300] * 64), (None, [0.0] * 64)], schema)
    placed = cc.cluster_vectors(huge)[0].collect()
    assert len(placed) == 4 and {r["distance"] for r in placed} == {0}
