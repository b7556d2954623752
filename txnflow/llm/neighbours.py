"""Approximate nearest neighbours by cross-polytope hashing.

A table of the index turns every vector by a pseudo-rotation (random signs and a
fast Hadamard transform, three times over) and files it under the signed axis
it comes closest to, followed by the same for the first few axes after another turn.
A query looks into the buckets of the axes that it comes close to itself, in
every table, and measures the exact distance to all vectors found there.

How many buckets a query opens is not guessed: a sample of queries is answered
exactly first, and as many buckets are opened as would have shown the wanted share
of those neighbours.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructField, StructType

from txnflow.llm.storage import shared_path, stored
from txnflow.llm.vectors import is_measurable, to_lists, to_matrix

TABLES = 16
# Axes that the second half of a hash tells apart.
SHORT_AXES = 16
# Queries that are answered exactly to find how many buckets to open, and the share of their neighbours to be found.
SAMPLE = 200
RECALL = 0.95
# Queries that a pass over all vectors answers at once: what each task holds.
BLOCK = 4096
# Vectors compared with a block of queries at a time.
STEP = 1024
# Pairs of vectors measured at a time.
PAIRS = 1 << 16


@dataclass(frozen=True)
class Hashes:
    """The hash functions for vectors of ``dims`` components; the same in every process."""

    dims: int
    tables: int = TABLES

    @property
    def width(self) -> int:
        return 1 << max(self.dims - 1, 1).bit_length()

    @property
    def short(self) -> int:
        return min(SHORT_AXES, self.width)

    @property
    def buckets(self) -> int:
        return 4 * self.width * self.short

    def _turned(self, vectors: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each table, the vectors after the first and after the second rotation."""
        signs = np.random.default_rng(17).choice([-1.0, 1.0], (self.tables, 2, 3, self.width))
        unit = np.zeros((len(vectors), self.width))
        unit[:, :self.dims] = vectors / np.abs(vectors).max(axis=1, keepdims=True)  # no square can overflow then
        unit /= np.linalg.norm(unit, axis=1, keepdims=True)
        for first, second in signs:
            turned = _rotate(unit, first)
            yield turned, _rotate(turned, second)[:, :self.short]

    def of(self, vectors: np.ndarray) -> np.ndarray:
        """The bucket of every vector in each table."""
        return np.stack([_nearest_axis(a) * 2 * self.short + _nearest_axis(b) for a, b in self._turned(vectors)], axis=1)

    def shortfalls(self, vectors: np.ndarray) -> Iterator[np.ndarray]:
        """For each table and vector, how far the axes of each bucket are from being the nearest; the least come first."""
        for a, b in self._turned(vectors):
            yield (_shortfall(a)[:, :, None] + _shortfall(b)[:, None, :]).reshape(len(vectors), -1)


def _rotate(x: np.ndarray, signs: np.ndarray) -> np.ndarray:
    n, width = x.shape
    for flips in signs:
        x, half = x * flips, 1
        while half < width:
            x = x.reshape(n, width // (2 * half), 2, half)
            x = np.stack([x[:, :, 0] + x[:, :, 1], x[:, :, 0] - x[:, :, 1]], axis=2)
            half *= 2
        x = x.reshape(n, width) / np.sqrt(width)
    return x


def _nearest_axis(x: np.ndarray) -> np.ndarray:
    """Twice the number of the axis, plus 1 on its negative side."""
    axis = np.abs(x).argmax(axis=1)
    return 2 * axis + (x[np.arange(len(x)), axis] < 0)


def _shortfall(x: np.ndarray) -> np.ndarray:
    """By how much each signed axis is further away than the nearest one, squared."""
    sides = np.stack([x, -x], axis=2).reshape(len(x), -1)
    return (sides.max(axis=1, keepdims=True) - sides) ** 2


@dataclass
class Queries:
    """A block of queries and, unless they look everywhere, which of them open each bucket of each table."""

    ids: np.ndarray
    vectors: np.ndarray
    opened: list[tuple[np.ndarray, np.ndarray]] | None = None  # bounds of each bucket, and the queries in them

    def meet(self, buckets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The pairs (row, query) that share an opened bucket, each once."""
        if self.opened is None:
            return tuple(np.indices((len(buckets), len(self.ids))).reshape(2, -1))
        met = np.zeros((len(buckets), len(self.ids)), dtype=bool)
        for bucket, (bounds, queries) in zip(buckets.T, self.opened, strict=True):
            n = bounds[bucket + 1] - bounds[bucket]
            start = np.repeat(bounds[bucket] - np.cumsum(n) + n, n)
            met[np.repeat(np.arange(len(n)), n), queries[start + np.arange(len(start))]] = True
        return np.nonzero(met)


def _closest(found: np.ndarray, k: int) -> np.ndarray:
    """The ``k`` closest rows of each query; a vector id that comes twice counts once."""
    found = found[np.lexsort((found["distance"], found["vec_id"], found["query"]))]
    again = (found["query"][1:] == found["query"][:-1]) & (found["vec_id"][1:] == found["vec_id"][:-1])
    found = found[np.concatenate([[True], ~again])] if len(found) else found
    found = found[np.lexsort((found["vec_id"], found["distance"], found["query"]))]
    return found[np.arange(len(found)) - np.searchsorted(found["query"], found["query"]) < k]


_FOUND = np.dtype([("query", np.int64), ("vec_id", np.int64), ("distance", np.float64), ("row", np.int64)])


def _search(batches: Iterable[pa.RecordBatch], queries: Queries, k: int, hashes: Hashes, ranked: bool) -> Iterator[pa.RecordBatch]:
    """The ``k`` nearest vectors of this task for each query.

    With ``ranked``, probe is the number of buckets that the query has to open in each table to find the vector.
    """
    best, codes = np.zeros(0, _FOUND), np.zeros((0, hashes.tables), np.int64)
    limit = np.full(len(queries.ids), np.inf)
    for batch in batches:
        for at in range(0, batch.num_rows, STEP):
            part = batch.slice(at, STEP)
            ids, vectors = part["vec_id"].to_numpy(), to_matrix(part["vector"], hashes.dims)
            buckets = to_matrix(part["buckets"], hashes.tables, np.int64)
            rows, asked = queries.meet(buckets)
            new = [best]
            for a in range(0, len(rows), PAIRS):
                row, query = rows[a:a + PAIRS], asked[a:a + PAIRS]
                far = np.sqrt(((vectors[row] - queries.vectors[query]) ** 2).sum(axis=1))
                keep = (far <= limit[query]) & (ids[row] != queries.ids[query])
                near = np.zeros(int(keep.sum()), _FOUND)
                near["query"], near["vec_id"], near["distance"] = query[keep], ids[row[keep]], far[keep]
                near["row"] = row[keep] + len(codes)
                new.append(near)
            best = _closest(np.concatenate(new), k)
            last = np.flatnonzero(np.bincount(best["query"], minlength=len(limit)) == k)
            limit[last] = best["distance"][np.searchsorted(best["query"], last, side="right") - 1]
            codes = np.concatenate([codes, buckets])[best["row"]]
            best["row"] = np.arange(len(best))
    probe = np.zeros(len(best), np.int64)
    if ranked and len(best):
        probe += hashes.buckets
        for table, far in enumerate(hashes.shortfalls(queries.vectors)):
            rank = np.argsort(np.argsort(far, axis=1), axis=1)
            probe = np.minimum(probe, rank[best["query"], codes[:, table]] + 1)
    yield pa.RecordBatch.from_arrays(
        [pa.array(queries.ids[best["query"]]), pa.array(best["vec_id"]), pa.array(best["distance"]), pa.array(probe)],
        names=["query_id", "vec_id", "score", "probe"])


def _nearest(index: DataFrame, queries: Queries, k: int, hashes: Hashes, ranked: bool = False) -> DataFrame:
    found = index.mapInArrow(lambda b: _search(b, queries, k, hashes, ranked), "query_id long, vec_id long, score double, probe long")
    once = found.groupBy("query_id", "vec_id").agg(F.min_by("probe", "score").alias("probe"), F.min("score").alias("score"))
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return once.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k) \
        .select("query_id", "rank", "vec_id", "score", "probe")


def _block(chosen: DataFrame, hashes: Hashes, probes: int | None = None) -> Queries:
    """The queries in ``chosen`` (query_id, vector), about ``BLOCK`` at most, so that the driver can hold them.

    They open ``probes`` buckets in each table (opened), or look everywhere.
    """
    rows = chosen.toArrow()
    column = {c: rows[c].combine_chunks() for c in rows.column_names}
    queries = Queries(column["query_id"].to_numpy(), to_matrix(column["vector"], hashes.dims))
    if probes:
        opened = to_matrix(column["opened"], hashes.tables * probes, np.int32).reshape(-1, hashes.tables, probes)
        queries.opened = []
        for bucket in np.moveaxis(opened, 1, 0).reshape(hashes.tables, -1):
            bounds = np.concatenate([[0], np.cumsum(np.bincount(bucket, minlength=hashes.buckets))])
            queries.opened.append((bounds, (np.argsort(bucket, kind="stable") // probes).astype(np.int32)))
    return queries


def _with_buckets(batches: Iterable[pa.RecordBatch], hashes: Hashes, probes: int | None = None) -> Iterator[pa.RecordBatch]:
    """Adds the buckets that each vector is filed under, or with ``probes`` those that it opens as a query."""
    for batch in batches:
        for at in range(0, batch.num_rows, STEP if probes is None else 64):
            part = batch.slice(at, STEP if probes is None else 64)
            vectors = to_matrix(part["vector"], hashes.dims)
            if probes is None:
                buckets = hashes.of(vectors)
            else:
                buckets = np.concatenate([np.argpartition(far, probes - 1, axis=1)[:, :probes] for far in hashes.shortfalls(vectors)], axis=1)
            yield pa.RecordBatch.from_arrays([*part.columns, to_lists(buckets.astype(np.int32))],
                                             names=[*part.schema.names, "opened" if probes else "buckets"])


def _answer(index: DataFrame, asked: DataFrame, k: int, hashes: Hashes, probes: int | None = None) -> DataFrame:
    """The neighbours of all queries, found a block at a time and kept in storage."""
    path = shared_path(index.sparkSession, "neighbours")
    blocks = max(1, -(-asked.count() // BLOCK))
    for block in range(blocks):
        chosen = asked.where(F.pmod(F.xxhash64("query_id"), F.lit(blocks)) == block)
        _nearest(index, _block(chosen, hashes, probes), k, hashes).write.mode("append").parquet(path)
    return index.sparkSession.read.parquet(path).select("query_id", "rank", "vec_id", "score")


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 10, recall: float = RECALL,
                       vector: str = "embedding", tables: int = TABLES) -> DataFrame:
    """For each of ``queries`` the ``k`` rows of ``vectors`` found nearest by Euclidean distance.

    Both have vec_id and a column of vectors. Returns query_id, rank (from 1), vec_id
    and score, the distance in double precision; ties go to the smaller vec_id. A
    query never finds its own id. About ``recall`` of the true neighbours are found. A
    query that finds fewer than ``k`` rows is compared with all vectors.

    Vectors that are null, empty, all zero or hold a null, NaN or infinite component take
    no part, nor do rows without vec_id. Of vectors of different lengths, the shorter
    count as filled up with zeros. An id that comes more than once is found once, at its
    smallest distance; of repeated queries one is answered. Without vectors or queries
    the result is empty. Other columns are ignored.

    Each pass over the vectors answers about ``BLOCK`` queries, so the work grows with the number of queries times that of vectors.
    """
    fit = is_measurable(vector) & F.exists(vector, lambda x: x != 0) & F.col("vec_id").isNotNull()
    sides = [df.where(fit).select(F.col("vec_id").cast("long").alias("vec_id"), F.col(vector).alias("vector")) for df in (vectors, queries)]
    dims = sides[0].unionAll(sides[1]).agg(F.max(F.size("vector"))).first()[0] or 1
    hashes = Hashes(dims, tables)
    filled = F.slice(F.concat("vector", F.array_repeat(F.lit(0).cast("float"), dims)), 1, dims).alias("vector")
    vectors, queries = (df.select("vec_id", filled) for df in sides)
    index = stored(vectors.mapInArrow(lambda b: _with_buckets(b, hashes), _also(vectors, "buckets")), "index")
    asked = stored(queries.groupBy(F.col("vec_id").alias("query_id")).agg(F.min("vector").alias("vector")), "queries")

    sample = _block(asked.orderBy(F.xxhash64("query_id"), "query_id").limit(SAMPLE), hashes)
    needed = _nearest(index, sample, k, hashes, ranked=True).agg(F.percentile("probe", recall)).first()[0]
    probes = int(np.ceil(needed or 1))

    opened = stored(asked.mapInArrow(lambda b: _with_buckets(b, hashes, probes), _also(asked, "opened")), "opened")
    found = _answer(index, opened, k, hashes, probes)
    few = stored(asked.join(found.where(F.col("rank") == k), "query_id", "left_anti"), "few")
    if few.isEmpty():
        return found
    return found.join(few, "query_id", "left_anti").unionByName(_answer(index, few, k, hashes))


def _also(df: DataFrame, name: str) -> StructType:
    return StructType([*df.schema.fields, StructField(name, ArrayType(IntegerType()))])


def nearest_neighbours_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one."""
    vectors = spark.read.parquet(f"{sf_dir}/embeddings.parquet")
    return nearest_neighbours(vectors, vectors.where("vec_id % 100 = 0"))
