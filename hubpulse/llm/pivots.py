"""K-means over integer vectors, with a LAESA table of pivot distances.

The distances of every vector to a few fixed pivots are measured once and
stored beside it.  In each round the distances of the centroids to the same
pivots give, by the triangle inequality, a lower bound on every distance
between vector and centroid:

    |d(vector, pivot) - d(centroid, pivot)| <= d(vector, centroid)

Only centroids whose bound does not exceed the best distance found so far are
measured, in exact integers.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from hubpulse.llm.vectors import matrix, usable
from hubpulse.session import checkpoint_root

PIVOTS = 8
# With components below this, the squared distance of vectors of up to 128 components fits a long.
LARGEST = 2**27
# Slack for the rounding of square roots.
SLACK = 1e-6


def lattice(vectors: DataFrame, dimensions: int, scale: int) -> DataFrame:
    """(vec_id, point): whole numbers floor(scale * component) of every usable vector."""
    point = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    small = F.forall("embedding", lambda x: F.abs(x.cast("double") * scale) < LARGEST)
    return vectors.where(usable(F.col("embedding"), dimensions)).where(small).select(
        "vec_id", point.cast("array<int>").alias("point"))


def first_centroids(points: DataFrame, clusters: int, seed: int) -> np.ndarray:
    """The points whose ``seed:vec_id`` has the smallest SHA-256, in its order."""
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = points.select(order.alias("order"), "point").orderBy(F.asc_nulls_last("order"), "point").limit(clusters).collect()
    return np.array([r.point for r in first], np.int64)


def squared(points: np.ndarray, centre: np.ndarray) -> np.ndarray:
    apart = points - centre
    return np.einsum("ij,ij->i", apart, apart)


def nearest(points: np.ndarray, table: np.ndarray, centroids: np.ndarray,
            pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest centroid of each point, ties to the smaller one, and the squared distance.

    ``table`` holds the distances of the points to the pivots.
    """
    to_pivots = np.sqrt(np.stack([squared(centroids, p) for p in pivots], 1))
    bounds = np.zeros((len(points), len(centroids)))
    for column, distances in zip(table.T, to_pivots.T):
        np.maximum(bounds, np.abs(column[:, None] - distances), bounds)
    bounds = np.maximum(bounds - SLACK * (1 + bounds), 0) ** 2
    # The most promising centroid of each point is measured first, which lets the bounds rule out most others.
    cluster = bounds.argmin(1)
    best = squared(points, centroids[cluster])
    for number, centre in enumerate(centroids):
        open_ = np.flatnonzero((bounds[:, number] <= best) & (cluster != number))
        found = squared(points[open_], centre)
        closer = (found < best[open_]) | ((found == best[open_]) & (number < cluster[open_]))
        cluster[open_[closer]], best[open_[closer]] = number, found[closer]
    return cluster, best


def assign(rows: DataFrame, centroids: np.ndarray, pivots: np.ndarray) -> DataFrame:
    """(vec_id, cluster, distance) of every row of the pivot table."""
    kind = rows.schema["vec_id"].dataType.simpleString()

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            points = matrix(part["point"], centroids.shape[1], np.int64)
            cluster, distance = nearest(points, matrix(part["table"], len(pivots), np.float64), centroids, pivots)
            yield pa.RecordBatch.from_arrays(
                [part["vec_id"], pa.array(cluster, pa.int32()), pa.array(distance, pa.int64())],
                ["vec_id", "cluster", "distance"])

    return rows.mapInArrow(batches, f"vec_id {kind}, cluster int, distance long")


def moved(rows: DataFrame, centroids: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """The centroids after one round: the floor of each cluster's mean; those without a point stay."""
    clusters, dimensions = centroids.shape

    def partial(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, sizes = np.zeros((clusters, dimensions), np.int64), np.zeros(clusters, np.int64)
        for part in parts:
            points = matrix(part["point"], dimensions, np.int64)
            cluster, _ = nearest(points, matrix(part["table"], len(pivots), np.float64), centroids, pivots)
            order = np.argsort(cluster, kind="stable")
            present, starts = np.unique(cluster[order], return_index=True)
            if len(present):
                sums[present] += np.add.reduceat(points[order], starts, axis=0)
            sizes += np.bincount(cluster, minlength=clusters)
        yield pa.RecordBatch.from_arrays(
            [pa.array(range(clusters), pa.int32()), pa.array(sizes), pa.array(sums.tolist(), pa.list_(pa.int64()))],
            ["cluster", "size", "sums"])

    parts = rows.mapInArrow(partial, "cluster int, size long, sums array<long>")
    totals = parts.groupBy("cluster").agg(
        F.sum("size").alias("size"),
        F.array(*(F.sum(F.col("sums")[i].cast("decimal(38,0)")) for i in range(dimensions))).alias("sums"))
    out = centroids.copy()
    for row in totals.where("size > 0").collect():
        out[row.cluster] = [int(s) // row["size"] for s in row.sums]
    return out


def cluster(vectors: DataFrame, dimensions: int = 64, clusters: int = 16, rounds: int = 3, scale: int = 64,
            seed: int = 1) -> DataFrame:
    """Every usable vector with its cluster after ``rounds`` rounds of k-means on whole numbers.

    Needs ``vec_id`` and ``embedding``; other columns are ignored.  Returns
    ``vec_id``, ``cluster``, ``distance`` (squared), ``cluster_inertia`` and
    ``inertia`` (distances summed over the cluster and over all), and
    ``centroid_sha256`` of the final centroid's components.

    Vectors that are NULL, of another length, or hold a NULL or non-finite
    component take no part; nor do those whose scaled components reach 2^27,
    as their distances would not fit a long.  Copies count as often as they
    occur.  With fewer vectors than ``clusters`` each starts its own cluster;
    without any the result is empty.
    """
    spark = vectors.sparkSession
    checkpoint_root(spark)
    points = lattice(vectors, dimensions, scale)
    centroids = first_centroids(points, clusters, seed)
    if not len(centroids):
        return points.selectExpr("vec_id", "0 cluster", "0L distance", "0L cluster_inertia", "0L inertia",
                                 "'' centroid_sha256").limit(0)
    pivots = centroids[:PIVOTS]
    table = F.array(*(
        F.sqrt(F.aggregate(F.zip_with("point", F.array(*map(F.lit, p.tolist())), lambda a, b: (a - b).cast("double") ** 2),
                           F.lit(0.0), lambda total, x: total + x))
        for p in pivots))
    rows = points.withColumn("table", table).checkpoint()
    for _ in range(rounds):
        centroids = moved(rows, centroids, pivots)
    assigned = assign(rows, centroids, pivots).checkpoint()

    sums = assigned.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("inertia")).collect()
    inertia = {r.cluster: int(r.inertia) for r in sums}
    marks = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    facts = spark.createDataFrame(
        [(c, n, sum(inertia.values()), marks[c]) for c, n in inertia.items()],
        "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return assigned.join(F.broadcast(facts), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
