"""k-means over whole numbers, with distances ruled out by Ptolemy's inequality.

For four points x, c, p and q, d(x,c) * d(p,q) >= |d(x,p) * d(c,q) - d(x,q) * d(c,p)|.
With p and q fixed, the distances of every vector to them are measured once
and kept, and those of the centroids once a round. That bounds how near a centroid can be; only centroids
that may still be the nearest are measured. All distances are exact: vectors are
taken as whole numbers of ``1 / scale``.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnflow.llm.storage import stored
from txnflow.llm.vectors import is_measurable, to_lists, to_matrix

# Pairs of pivots; each costs two numbers a vector.
PIVOT_PAIRS = 8
# Share by which a bound is lowered, far above what rounding can add to it.
SLACK = 1e-9
STEP = 4096


def _squared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact squared distance of each row of ``a`` to the same row of ``b``."""
    apart = a - b
    return np.einsum("ij,ij->i", apart, apart)


def _all_squared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.stack([_squared(a, row) for row in b], axis=1) if len(b) else np.zeros((len(a), 0), np.int64)


def choose_pivots(points: np.ndarray, pairs: int = PIVOT_PAIRS) -> np.ndarray:
    """Up to ``pairs`` pairs of different ``points``, the furthest apart first; no point is used twice."""
    far, chosen = _all_squared(points, points), []
    while len(chosen) < 2 * pairs and far.size and far.max() > 0:
        pair = np.unravel_index(far.argmax(), far.shape)
        chosen += pair
        far[pair, :] = far[:, pair] = 0
    return points[chosen]


def _nearest(points: np.ndarray, to_pivots: np.ndarray, centroids: np.ndarray, pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """The nearest centroid of each point, the first of equals, its squared distance, and how many distances that took."""
    low = np.zeros((len(points), len(centroids)))
    x, c = np.sqrt(to_pivots.astype(float)), np.sqrt(_all_squared(centroids, pivots).astype(float))
    for p in range(0, len(pivots), 2):
        one, other = np.outer(x[:, p], c[:, p + 1]), np.outer(x[:, p + 1], c[:, p])
        apart = np.sqrt(float(_squared(pivots[p:p + 1], pivots[p + 1:p + 2])[0]))
        np.maximum(low, (np.abs(one - other) - SLACK * (one + other)) / apart, out=low)
    guess = low.argmin(axis=1)
    best = _squared(points, centroids[guess])
    row, centroid = np.nonzero(low ** 2 * (1 - SLACK) <= best[:, None])
    far = np.full(low.shape, np.iinfo(np.int64).max)
    far[row, centroid] = _squared(points[row], centroids[centroid])
    nearest = far.argmin(axis=1)
    return nearest, far[np.arange(len(points)), nearest], len(row)


def _parts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, STEP):
            yield batch.slice(at, STEP)


def _measure_pivots(batches: Iterable[pa.RecordBatch], pivots: np.ndarray) -> Iterator[pa.RecordBatch]:
    for part in _parts(batches):
        points = to_matrix(part["point"], pivots.shape[1], np.int64)
        yield pa.RecordBatch.from_arrays([part["vec_id"], part["point"], to_lists(_all_squared(points, pivots))],
                                         names=["vec_id", "point", "pivots"])


def _assign(batches: Iterable[pa.RecordBatch], centroids: np.ndarray, pivots: np.ndarray) -> Iterator[tuple]:
    for part in _parts(batches):
        points = to_matrix(part["point"], centroids.shape[1], np.int64)
        yield part, points, *_nearest(points, to_matrix(part["pivots"], len(pivots), np.int64), centroids, pivots)


def _sum_clusters(batches: Iterable[pa.RecordBatch], centroids: np.ndarray, pivots: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Size and component sums of every cluster, one row each for the whole task."""
    n, total = np.zeros(len(centroids), np.int64), np.zeros_like(centroids)
    for _, points, cluster, _, _ in _assign(batches, centroids, pivots):
        n += np.bincount(cluster, minlength=len(n))
        np.add.at(total, cluster, points)
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(n))), pa.array(n), to_lists(total)], names=["cluster", "n", "total"])


def _label(batches: Iterable[pa.RecordBatch], centroids: np.ndarray, pivots: np.ndarray) -> Iterator[pa.RecordBatch]:
    for part, _, cluster, distance, _ in _assign(batches, centroids, pivots):
        yield pa.RecordBatch.from_arrays([part["vec_id"], pa.array(cluster.astype(np.int32)), pa.array(distance)],
                                         names=["vec_id", "cluster", "distance"])


def cluster_vectors(vectors: DataFrame, k: int = 40, rounds: int = 5, dims: int = 64, scale: int = 256, seed: int = 2,
                    vector: str = "embedding") -> DataFrame:
    """Assigns each of ``vectors`` (vec_id and a column of vectors) to the nearest of ``k`` centroids.

    Components x become floor(scale * x). The centroids start as the ``k`` vectors whose
    "seed:vec_id" has the smallest SHA-256, and are ``rounds`` times replaced by the floored mean of their
    vectors; one without vectors stays. Equal distances go to the smaller number.

    Returns vec_id, cluster (int), distance (squared, in whole numbers), cluster_inertia and
    inertia (distance summed over the cluster and over all vectors) and centroid_sha256 (of the centroid's components, joined by commas).

    Vectors that are null, have not ``dims`` components, or hold a null, NaN or infinite
    one are left out. Repeated rows count each time. Rows without vec_id are assigned but never start a
    centroid; if fewer than ``k`` vectors can, there are fewer centroids, and without any the result is empty.
    Other columns are ignored. A component too large for exact 64-bit distances raises an error.
    """
    largest = int((2 ** 62 / dims) ** 0.5 / 2)
    whole = F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    too_large = F.exists(vector, lambda x: F.abs(x.cast("double") * scale) >= largest)
    points = vectors.where(is_measurable(vector) & (F.size(vector) == dims)).select(
        F.col("vec_id").cast("long").alias("vec_id"),
        F.when(too_large, F.raise_error(F.lit("a vector component is too large to cluster")).cast("array<long>"))
        .otherwise(whole).alias("point"))
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    start = points.where("vec_id is not null").orderBy(order, "vec_id", "point").limit(k).select("point").toArrow()["point"].combine_chunks()
    centroids = to_matrix(start, dims, np.int64)
    if not len(centroids):
        return points.select("vec_id", *(F.lit(0).cast(t).alias(c) for c, t in (
            ("cluster", "int"), ("distance", "long"), ("cluster_inertia", "long"), ("inertia", "long"), ("centroid_sha256", "string")))).limit(0)
    pivots = choose_pivots(centroids)
    points = stored(points.mapInArrow(lambda b: _measure_pivots(b, pivots), "vec_id long, point array<long>, pivots array<long>"), "points")

    for _ in range(rounds):
        sums = points.mapInArrow(lambda b, c=centroids: _sum_clusters(b, c, pivots), "cluster long, n long, total array<long>") \
            .groupBy("cluster").agg(F.sum("n").alias("n"), F.array(*(F.sum(F.col("total")[i]) for i in range(dims))).alias("total"))
        centroids = centroids.copy()
        for cluster, n, total in sums.where("n > 0").collect():  # a row for each centroid at most
            centroids[cluster] = [t // n for t in total]

    assigned = stored(points.mapInArrow(lambda b: _label(b, centroids, pivots), "vec_id long, cluster int, distance long"), "clusters")
    inertia = dict(assigned.groupBy("cluster").agg(F.sum("distance")).collect())
    names = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    return assigned.select(
        "vec_id", "cluster", "distance",
        F.get(F.lit([inertia.get(i, 0) for i in range(len(names))]).cast("array<long>"), "cluster").alias("cluster_inertia"),
        F.lit(sum(inertia.values())).cast("long").alias("inertia"), F.get(F.lit(names), "cluster").alias("centroid_sha256"))


def cluster_vectors_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every embedding with its cluster."""
    return cluster_vectors(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))
