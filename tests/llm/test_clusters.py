"""Clustering against plain Python on vectors that the tests make up."""

import hashlib
import math
import random

import pytest

from apportion.llm import clusters

INF, NAN = float("inf"), float("nan")
# Extra columns with names that the operator uses itself.
COLUMNS = "vec_id long, embedding array<float>, point string, cluster string, distance string"


def frame(spark, vectors):
    return spark.createDataFrame([(i, v, "a", None, "b") for i, v in vectors], COLUMNS)


def expected(vectors, count, rounds, components, scale):
    points = {}
    for i, v in vectors:
        if v is not None and len(v) == components and all(x is not None and math.isfinite(x) for x in v):
            points[i] = [math.floor(scale * x) for x in v]
    order = sorted(points, key=lambda i: hashlib.sha256(f"1:{i}".encode()).hexdigest())
    centroids = [points[i] for i in order[:count]]

    def assign():
        return {
            i: min((sum((x - y) ** 2 for x, y in zip(p, c)), n) for n, c in enumerate(centroids))
            for i, p in points.items()
        }

    for _ in range(rounds):
        found = assign()
        for n in range(len(centroids)):
            members = [points[i] for i, (_, cluster) in found.items() if cluster == n]
            if members:
                centroids[n] = [sum(column) // len(members) for column in zip(*members)]
    return {i: (cluster, distance) for i, (distance, cluster) in assign().items()}, centroids


@pytest.mark.parametrize("count,rounds", [(5, 3), (3, 1), (200, 2)])
def test_clusters_match_plain_python(spark, count, rounds):
    draw = random.Random(count)
    # Multiples of 1/8 are exact floats and give many ties.
    vectors = [(i, [draw.randint(-20, 20) / 8 for _ in range(4)]) for i in range(120)]
    vectors += [(900 + i, [0.25, -0.25, 0.0, 1.0]) for i in range(40)]
    vectors += [(990, None), (991, []), (992, [1.0, 2.0, 3.0]), (993, [1.0, None, 1.0, 1.0])]
    vectors += [(994, [NAN, 0.0, 0.0, 0.0]), (995, [INF, 0.0, 0.0, 0.0]), (996, [0.0, 0.0, 0.0, -INF])]
    found, centroids = clusters.cluster_vectors(frame(spark, vectors).repartition(5), count, rounds, 4, 4)
    rows, means = expected(vectors, count, rounds, 4, 4)
    assert centroids == means
    assert {r.vec_id: (r.cluster, r.distance) for r in found.collect()} == rows


def test_null_ids_and_repeated_rows_are_clustered_too(spark):
    vectors = [(None, [9.0, 9.0]), (1, [0.0, 0.0]), (1, [0.0, 0.0]), (2, [9.0, 8.0])]
    found, centroids = clusters.cluster_vectors(frame(spark, vectors), 3, 1, 2, 1)
    rows = [(r.vec_id, r.distance) for r in found.collect()]
    # Ids 1, 1 and 2 start the centroids; the null one joins the nearest.
    assert len(rows) == 4 and len(centroids) == 3
    assert sorted(d for _, d in rows) == [0, 0, 0, 1]


def test_an_empty_table_has_no_clusters(spark):
    found, centroids = clusters.cluster_vectors(frame(spark, []))
    assert found.count() == 0 and centroids == []


def test_query_adds_inertia_and_checksums(spark, scratch):
    draw = random.Random(3)
    vectors = [(i, [draw.randint(-64, 64) / 64 for _ in range(64)]) for i in range(60)]
    frame(spark, vectors).write.parquet(f"{scratch}/embeddings.parquet")
    rows, centroids = expected(vectors, 16, 3, 64, 64)
    found = clusters.embedding_clusters(spark, scratch).collect()
    assert {r.vec_id: (r.cluster, r.distance) for r in found} == rows
    for r in found:
        assert r.inertia == sum(d for _, d in rows.values())
        assert r.cluster_inertia == sum(d for c, d in rows.values() if c == r.cluster)
        assert r.centroid_sha256 == hashlib.sha256(",".join(map(str, centroids[r.cluster])).encode()).hexdigest()
