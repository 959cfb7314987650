"""Clustering embeddings around integer centroids with Spark's own expressions.

Vectors become arrays of integers, so that distances, sums and means are exact
and the result doesn't depend on how rows are spread over tasks. In each round
the few centroids are literal arrays in the plan: zip_with and aggregate give
the squared distance to each, array_min over (distance, number) structs picks
the nearest, and one grouped sum per component moves the centroids. Only one
row per centroid reaches the driver.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from apportion.llm.corpus import read_table, stored

COMPONENTS = 64
SCALE = 64
CENTROIDS = 16
ROUNDS = 3


def integer_points(vectors: DataFrame, components: int = COMPONENTS, scale: int = SCALE) -> DataFrame:
    """vec_id, point (floor(scale * x) of every component x) and norm, its
    squared length. Vectors of another length, or with a null or non-finite
    component, are left out."""
    finite = F.forall("embedding", lambda x: F.abs(x.cast("double")) < F.lit(float("inf")))
    whole = vectors.filter((F.size("embedding") == components) & finite)
    points = whole.select("vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)).alias("point"))
    return points.withColumn("norm", F.aggregate("point", F.lit(0).cast("long"), lambda total, x: total + x * x))


def first_centroids(points: DataFrame, count: int, seed: int) -> list[list[int]]:
    """The points whose ids have the smallest SHA-256 of `<seed>:<vec_id>`."""
    draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    return [row.point for row in points.orderBy(draw.asc_nulls_last(), "point").limit(count).collect()]


def nearest(centroids: list[list[int]]) -> Column:
    """The struct (distance, cluster) of the centroid nearest to point; of
    equally near ones the smaller number.

    The squared distance is |point|^2 - 2 * point . centroid + |centroid|^2,
    so each component costs one product and one sum.
    """
    each = []
    for i, centroid in enumerate(centroids):
        factors = ", ".join(f"{-2 * c}L" for c in centroid)
        products = f"zip_with(point, array({factors}), (x, factor) -> x * factor)"
        start = f"norm + {sum(c * c for c in centroid)}L"
        each.append(f"struct(aggregate({products}, {start}, (total, x) -> total + x) AS distance, {i} AS cluster)")
    return F.expr(f"array_min(array({', '.join(each)}))")


def moved_centroids(points: DataFrame, centroids: list[list[int]]) -> list[list[int]]:
    """Each centroid replaced by the floored mean of its points, if it has any."""
    sums = [F.sum(F.get("point", F.lit(i))).alias(f"sum_{i}") for i in range(len(centroids[0]))]
    grouped = points.select("point", nearest(centroids).getField("cluster").alias("cluster")).groupBy("cluster")
    moved = list(centroids)
    for cluster, rows, *totals in grouped.agg(F.count(F.lit(1)), *sums).collect():
        moved[cluster] = [total // rows for total in totals]
    return moved


def cluster_vectors(
    vectors: DataFrame,
    count: int = CENTROIDS,
    rounds: int = ROUNDS,
    components: int = COMPONENTS,
    scale: int = SCALE,
    seed: int = 1,
) -> tuple[DataFrame, list[list[int]]]:
    """One row per usable vector (vec_id, cluster, distance: squared, to its
    centroid), and the final centroids.

    vectors has the columns vec_id and embedding; others are ignored. Equal
    vectors share a cluster, and a repeated row counts each time. With fewer
    vectors than centroids each one starts a centroid; an empty table gives no
    rows and no centroids. Components may reach 2**21 in magnitude at the
    default scale; squared distances beyond a long raise an error.
    """
    points = stored(integer_points(vectors, components, scale), "points")
    centroids = first_centroids(points, count, seed)
    if not centroids:
        return points.select("vec_id", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")), []
    for _ in range(rounds):
        centroids = moved_centroids(points, centroids)
    assigned = points.select("vec_id", nearest(centroids).alias("nearest"))
    return assigned.select("vec_id", "nearest.cluster", "nearest.distance"), centroids


def embedding_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All usable vectors of a corpus folder with their cluster, the summed
    distances of that cluster and of all, and a checksum of its centroid."""
    found, centroids = cluster_vectors(read_table(spark, sf_dir, "embeddings"))
    assigned = stored(found, "assigned-vectors")
    inertia = dict(assigned.groupBy("cluster").agg(F.sum("distance")).collect())
    clusters = [
        (i, inertia.get(i, 0), sum(inertia.values()), hashlib.sha256(",".join(map(str, c)).encode()).hexdigest())
        for i, c in enumerate(centroids)
    ]
    columns = "cluster int, cluster_inertia long, inertia long, centroid_sha256 string"
    return assigned.join(F.broadcast(spark.createDataFrame(clusters, columns)), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )
