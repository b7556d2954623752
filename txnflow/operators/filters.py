"""Row filters on run time, event time and risk.

Time filters compare the bare timestamp column against a literal resolved once
on the driver, so Parquet receives them as pushed filters. When the table is
stored in day partitions, a matching predicate on the partition column is
added so that whole days are pruned before any file is opened.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnflow.functions.columns import parse_instant, parse_interval
from txnflow.functions.rules import HIGH_RISK_THRESHOLD


def _cutoff(as_of, lookback) -> dt.datetime:
    return parse_instant(as_of) - parse_interval(lookback)


def _with_partition_bound(df: DataFrame, partition_col: str | None, cutoff: dt.datetime) -> DataFrame:
    if partition_col and partition_col in df.columns:
        df = df.where(F.col(partition_col) >= F.lit(cutoff.astimezone(dt.timezone.utc).date()))
    return df


def published_since(
    bronze: DataFrame, as_of=None, lookback="1 hour", partition_col: str | None = "publish_date"
) -> DataFrame:
    """Messages published strictly after ``as_of - lookback``; no upper bound."""
    cutoff = _cutoff(as_of, lookback)
    df = _with_partition_bound(bronze, partition_col, cutoff)
    return df.where(F.col("publish_time") > F.lit(cutoff))


def occurred_since(
    silver: DataFrame, as_of=None, lookback="24 hours", partition_col: str | None = "event_date",
    column: str = "transaction_timestamp",
) -> DataFrame:
    """Transactions whose event time is at or after ``as_of - lookback`` (inclusive); no upper bound."""
    cutoff = _cutoff(as_of, lookback)
    df = _with_partition_bound(silver, partition_col, cutoff)
    return df.where(F.col(column) >= F.lit(cutoff))


def high_risk_only(silver: DataFrame, threshold: float = HIGH_RISK_THRESHOLD) -> DataFrame:
    """Transactions whose risk score is at or above ``threshold``; null scores are out."""
    return silver.where(F.col("risk_score") >= F.lit(float(threshold)))


def apply_retention(bronze: DataFrame, as_of=None, keep="1 day") -> DataFrame:
    """Bronze rows whose UTC publish day has not expired: a day expires once its end is more than ``keep`` before ``as_of``."""
    from txnflow.sources.warehouse import retained

    return retained(bronze, as_of, keep, ts="publish_time")
