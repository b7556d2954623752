"""Shards of near-equal size, cut from an ordered sequence of text groups.

Rows with equal texts form a group that is never split. Groups stand in the order
of a hash of their text, and shards are runs of that order. The smallest possible
size of the largest shard is found by binary search: a capacity is feasible if
filling one shard after the other, each as far as it goes, needs no more than are
allowed. A group too large for an even share sets that size, so the cuts are then
placed where they make all shards as even as possible within it.

The search sees sums over ranges of the order, not groups. Only ranges in which a
cut may fall are split further, until every one of them holds a single group, so
the answer is exact and the driver never sees more than a few thousand sums.
"""

from __future__ import annotations

from bisect import bisect_right
from itertools import accumulate

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txnflow.llm.storage import stored

SHARDS = 8
# Each split of a range looks at this many further bits of the hash.
SPLIT_BITS = 10
# Ranges of several groups are split until this many make up an even shard.
RANGES_PER_SHARD = 32
# Rows of a shard are numbered within cells: hash ranges times a salt, which spreads the rows of a large group.
CELL_BITS, SALTS = 10, 32


def _fill(prefix: list[int], capacity: int) -> list[int] | None:
    """Where shards of at most ``capacity`` end if each is filled as far as it goes; None if an item is too large."""
    cuts, at = [], 0
    while at < len(prefix) - 1:
        end = bisect_right(prefix, prefix[at] + capacity) - 1
        if end == at:
            return None
        cuts.append(at := end)
    return cuts


def smallest_capacity(sizes: list[int], shards: int, low: int = 0) -> int:
    """The smallest capacity at which ``sizes``, kept in order, fit into ``shards``."""
    prefix = [0, *accumulate(sizes)]
    low, high = max(low, -(-prefix[-1] // shards)), prefix[-1]
    while low < high:
        middle = (low + high) // 2
        cuts = _fill(prefix, middle)
        if cuts is not None and len(cuts) <= shards:
            high = middle
        else:
            low = middle + 1
    return low


def even_cuts(sizes: list[int], shards: int, capacity: int) -> list[int]:
    """Where shards of at most ``capacity`` end if their sizes have the least sum of squares; none is empty if ``sizes`` suffice."""
    prefix = np.array([0, *accumulate(sizes)])
    share = prefix / prefix[-1]
    first = np.searchsorted(prefix, prefix - capacity)
    best, chosen = np.where(prefix == 0, 0.0, np.inf), []
    for _ in range(min(shards, len(sizes))):
        total, start = np.full(len(prefix), np.inf), np.zeros(len(prefix), int)
        for end in range(1, len(prefix)):
            low = first[end]
            cost = best[low:end] + (share[end] - share[low:end]) ** 2
            start[end] = low + int(cost.argmin())
            total[end] = cost[start[end] - low]
        best = total
        chosen.append(start)
    cuts = [len(sizes)]
    for start in chosen[:0:-1]:
        cuts.append(int(start[cuts[-1]]))
    return cuts[::-1]


def _may_be_cut(prefix: list[int], low: int, high: int, shards: int) -> set[int]:
    """Ranges that a cut can fall in at some capacity from ``low`` to ``high``."""
    touched: set[int] = set()
    first = last = 0
    for _ in range(shards):
        first = prefix[bisect_right(prefix, first + low) - 1]
        last = min(last + high, prefix[-1])
        touched.update(range(max(bisect_right(prefix, first) - 1, 0), min(bisect_right(prefix, last), len(prefix) - 1)))
    return touched


def cut_points(groups: DataFrame, shards: int) -> list[int]:
    """Hashes at which a new shard begins, from ``groups`` (place long, size long), one row a group."""
    def sums(bits: int, within: list[int]) -> list[tuple[int, int, int, int]]:
        """``(start, bits, size, groups)`` of the ranges of ``bits`` leading bits inside those of ``SPLIT_BITS`` fewer."""
        head = F.shiftright("place", 64 - bits)
        rows = groups if not within else groups.where(F.shiftright("place", 64 - bits + min(SPLIT_BITS, bits - done)).isin(within))
        found = rows.groupBy(head.alias("head")).agg(F.sum("size"), F.count("*")).collect()
        return [(r[0] << (64 - bits), bits, r[1], r[2]) for r in found]

    done = 0
    ranges = sorted(sums(SPLIT_BITS, []))
    while ranges:
        sizes = [r[2] for r in ranges]
        prefix = [0, *accumulate(sizes)]
        largest = max((r[2] for r in ranges if r[3] == 1), default=0)
        high = smallest_capacity(sizes, shards)
        low = min(high, max(-(-prefix[-1] // shards), largest))
        coarse = {i for i, size in enumerate(sizes) if size * shards * RANGES_PER_SHARD > prefix[-1]}
        open_ = [i for i in _may_be_cut(prefix, low, high, shards) | coarse if ranges[i][3] > 1 and ranges[i][1] < 64]
        if not open_:
            return [ranges[i][0] for i in even_cuts(sizes, shards, high)[:-1]]
        done = min(ranges[i][1] for i in open_)
        now = [i for i in open_ if ranges[i][1] == done]
        finer = sums(min(done + SPLIT_BITS, 64), [ranges[i][0] >> (64 - done) for i in now])
        ranges = sorted([r for i, r in enumerate(ranges) if i not in set(now)] + finer)
    return []


def _number_rows(rows: DataFrame) -> DataFrame:
    """``rows`` with slot, which numbers each shard from 0 without gaps."""
    cells = rows.withColumns({"_cell": F.shiftright("_place", 64 - CELL_BITS),
                              "_salt": F.pmod(F.xxhash64("doc_id", "size"), F.lit(SALTS))})
    keys = ["shard", "_cell", "_salt"]
    before = Window.partitionBy("shard").orderBy("_cell", "_salt").rowsBetween(Window.unboundedPreceding, -1)
    starts = cells.groupBy(keys).count().select(*keys, F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start"))
    within = F.row_number().over(Window.partitionBy(keys).orderBy("_place", "doc_id"))
    # At most (2 ** CELL_BITS + SHARDS) * SALTS cells.
    return cells.withColumn("_within", within).join(F.broadcast(starts), keys) \
        .withColumn("slot", F.col("_start") + F.col("_within") - 1).drop("_cell", "_salt", "_within", "_start")


def assign_shards(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Every row of ``docs`` (doc_id, text) with its shard, under the law that shards are near equal in bytes.

    A row weighs the UTF-8 bytes of its text (none for null) plus 1. Equal texts
    share a shard, null counting as empty, so one text repeated in over a ``shards``-th of all bytes makes
    its shard larger than the rest, which stay even.

    Returns doc_id, size, text_crc32 (of the UTF-8 bytes, 0 for null), law, shard,
    slot (its number within the shard, from 0) and grown_shard (null: the law does
    not promise what one more shard would move). Other columns are ignored.
    """
    text = F.encode(F.coalesce("text", F.lit("")), "UTF-8")
    rows = stored(docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"), F.xxhash64(F.coalesce("text", F.lit(""))).alias("_place")), "sizes")
    return _sharded(rows, rows, shards).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def _sharded(rows: DataFrame, sizes: DataFrame, shards: int) -> DataFrame:
    """``rows`` with shard and slot; ``sizes`` has _place and size of the same rows."""
    groups = sizes.groupBy(F.col("_place").alias("place")).agg(F.sum("size").alias("size"))
    shard = F.lit(0)
    for cut in cut_points(groups, shards):
        shard = shard + (F.col("_place") >= cut).cast("int")
    return _number_rows(rows.withColumn("shard", shard))


def add_shards(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """``docs`` with all their columns and shard and slot, as :func:`assign_shards` gives them.

    Columns of ``docs`` that are called shard or slot are replaced.
    """
    docs = docs.drop("shard", "slot")
    rows = docs.select(F.struct("*").alias("row"), "doc_id", F.xxhash64(F.coalesce("text", F.lit(""))).alias("_place"),
                       (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"))
    sizes = stored(rows.select("_place", "size"), "sizes")
    return _sharded(rows, sizes, shards).select("row.*", "shard", "slot")


def assign_shards_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with its place in one of eight shards."""
    return assign_shards(spark.read.parquet(f"{sf_dir}/documents.parquet"))
