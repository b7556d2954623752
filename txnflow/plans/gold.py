"""Gold loads: hourly risk metrics and hourly merchant metrics from silver, and the late-data merge rules.

Both tables are keyed by hour (and merchant). Under the default ``first_write``
rule a stored row is final: a load only appends keys the table lacks, so an
hour frozen while partial stays partial. The ``refresh`` rule recomputes
recent hours and replaces what is stored for them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnflow.functions.columns import parse_instant, parse_interval
from txnflow.functions.rules import HIGH_RISK_THRESHOLD
from txnflow.functions.timefeatures import hour_start
from txnflow.operators.aggregates import hourly_fraud_metrics, merchant_hourly_stats
from txnflow.operators.filters import occurred_since
from txnflow.schemas import FRAUD_METRICS, MERCHANT_ANALYTICS

FRAUD_KEYS = ("metric_timestamp",)
MERCHANT_KEYS = ("merchant", "metric_timestamp")
POLICIES = ("first_write", "refresh")


def _recent(silver: DataFrame, as_of, lookback) -> DataFrame:
    return occurred_since(silver, as_of, lookback) if lookback else silver


def _stored_keys(existing: DataFrame, keys, as_of, lookback) -> DataFrame:
    """Keys that the stored table has in the hours a load can reach."""
    if lookback:
        existing = existing.where(F.col("metric_timestamp") >= F.lit(refresh_cutoff(as_of, lookback)))
    return existing.select(*keys).distinct()


def build_fraud_metrics(
    silver: DataFrame,
    existing: DataFrame | None = None,
    as_of=None,
    lookback: str | None = "24 hours",
    threshold: float = HIGH_RISK_THRESHOLD,
) -> DataFrame:
    """New hourly risk rows: silver events at or after ``as_of - lookback``, for hours ``existing`` lacks.

    The cutoff is not aligned to the hour, so the oldest hour may be partial.
    Silver is scanned once, and events of stored hours drop out before anything is summed.
    """
    events = _recent(silver, as_of, lookback)
    if existing is not None:
        # One row an hour: a century has under a million.
        stored = F.broadcast(_stored_keys(existing, FRAUD_KEYS, as_of, lookback))
        events = events.join(stored, hour_start("transaction_timestamp") == stored["metric_timestamp"], "left_anti")
    return hourly_fraud_metrics(events, threshold).select(FRAUD_METRICS.fieldNames())


def rebuild_fraud_metrics(silver: DataFrame, threshold: float = HIGH_RISK_THRESHOLD) -> DataFrame:
    """Hourly risk rows over all of silver, from scratch."""
    return build_fraud_metrics(silver, None, lookback=None, threshold=threshold)


def build_merchant_analytics(
    silver: DataFrame,
    existing: DataFrame | None = None,
    as_of=None,
    lookback: str | None = "24 hours",
) -> DataFrame:
    """New merchant-hour rows for (merchant, hour) pairs ``existing`` lacks, whatever their stored category."""
    new = merchant_hourly_stats(_recent(silver, as_of, lookback)).select(MERCHANT_ANALYTICS.fieldNames())
    if existing is None:
        return new
    return _without(new, _stored_keys(existing, MERCHANT_KEYS, as_of, lookback), MERCHANT_KEYS)


def rebuild_merchant_analytics(silver: DataFrame) -> DataFrame:
    """Merchant-hour rows over all of silver, from scratch."""
    return build_merchant_analytics(silver, None, lookback=None)


def _without(rows: DataFrame, other: DataFrame, keys) -> DataFrame:
    """``rows`` whose keys ``other`` lacks; the planner picks the join."""
    return rows.join(other.select(*keys), list(keys), "left_anti").select(rows.columns)


def merge_gold(new: DataFrame, existing: DataFrame, keys=FRAUD_KEYS, policy: str = "first_write") -> DataFrame:
    """The table after merging ``new`` into ``existing``.

    ``first_write``: every stored row, plus new rows for keys not stored.
    ``refresh``: every new row, plus stored rows for keys not recomputed.
    """
    if policy not in POLICIES:
        raise ValueError(f"policy must be one of {POLICIES}")
    keys = list(keys)
    cols = existing.columns
    if policy == "first_write":
        return existing.unionByName(_without(new.select(cols), existing, keys))
    return new.select(cols).unionByName(_without(existing, new, keys))


def refresh_cutoff(as_of=None, lookback="24 hours") -> dt.datetime:
    """``as_of - lookback`` rounded down to the hour, so a refresh never replaces a full hour with a partial one."""
    cutoff = parse_instant(as_of) - parse_interval(lookback)
    return cutoff.replace(minute=0, second=0, microsecond=0)


def refreshed_days(new: DataFrame, existing: DataFrame, day_col: str = "metric_date",
                   keys=FRAUD_KEYS) -> DataFrame:
    """All rows of every day ``new`` touches after a refresh merge: new rows, plus stored rows of those days
    that were not recomputed. ``existing`` must carry the day partition column."""
    from txnflow.functions.timefeatures import utc_date

    keys = list(keys)
    touched = new.select(utc_date("metric_timestamp").alias(day_col)).distinct()
    kept = existing.join(F.broadcast(touched), day_col, "left_semi").drop(day_col)
    kept = _without(kept, new, keys)
    return new.select(kept.columns).unionByName(kept)
