"""Erasure of customers on request, from every stored table that names them."""

from __future__ import annotations

import re
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnflow.functions import payload as P
from txnflow.operators import parsing
from txnflow.plans.passes import materialise
from txnflow.session import prepare
from txnflow.sources.warehouse import PARTITIONING, Warehouse

# Layers that keep users in a column, and those that keep whole messages.
TYPED, MESSAGES = ("typed_bronze", "silver"), ("bronze", "quarantine")
GONE = "_gone"


def mark_messages(messages: DataFrame, user_ids: Sequence[str]) -> DataFrame:
    """``messages`` with a column that tells which of them are about one of the users.

    The payload's user_id decides, compared as exact text. A payload without a readable one, such as a message
    cut off on its way, counts if an id stands anywhere in it as a word of its own. Null payloads name nobody.
    """
    raw, data = F.col(parsing.RAW), F.col("data")
    unreadable = P.is_malformed(data, raw) | P.is_missing(data, raw, "user_id")
    word = "(?<![A-Za-z0-9_])(" + "|".join(re.escape(u) for u in user_ids) + ")(?![A-Za-z0-9_])"
    named = F.when(unreadable, data.rlike(word)).otherwise(raw["user_id"].isin(list(user_ids)))
    marked = parsing.computed_once(parsing.with_payload(messages.withColumnRenamed("reason", "_reason")
                                                        if "reason" in messages.columns else messages),
                                   {GONE: F.coalesce(named, F.lit(False))}).drop(parsing.RAW, parsing.REASON)
    return marked.withColumnRenamed("_reason", "reason")


def _mark(wh: Warehouse, layer: str, user_ids: Sequence[str]) -> DataFrame:
    rows = wh.read(layer, with_partition=True)
    if layer in MESSAGES:
        return mark_messages(rows, user_ids)
    return rows.withColumn(GONE, F.coalesce(F.col("user_id").isin(list(user_ids)), F.lit(False)))


def erase_users(spark: SparkSession, wh: Warehouse, user_ids: Sequence[str]) -> DataFrame:
    """Remove every stored row about the given users; all other rows stay as they are.

    Returns layer, day, rows_removed and rows_kept for each UTC day that lost rows. Days without
    such rows are not rewritten. A second run returns nothing. Gold tables name no user and are left alone.
    Pause the streams first: those that feed gold take rewritten days of silver for new rows. The folders in which streams
    keep messages and batches of their own (``silver_rejects``, ``_live``) are no tables and have to be emptied by hand.
    """
    prepare(spark)
    reports = []
    for layer in (*MESSAGES, *TYPED):
        day, _ = PARTITIONING[layer]
        rows = _mark(wh, layer, user_ids)
        report = materialise(rows.groupBy(F.col(day).alias("day")).agg(
            F.count_if(GONE).alias("rows_removed"), F.count_if(~F.col(GONE)).alias("rows_kept")).where("rows_removed > 0"))
        days = [d for d, in report.select("day").collect()]  # one row a day
        if days:
            kept = rows.where(F.col(day).isin(days) & ~F.col(GONE)).drop(GONE, day)
            wh.overwrite_days(materialise(kept), layer, days)
        reports.append(report.select(F.lit(layer).alias("layer"), "day", "rows_removed", "rows_kept"))
    return reduce(DataFrame.unionAll, reports)
