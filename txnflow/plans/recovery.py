"""Repairs of stored tables: deliveries that silver missed, and transactions corrected after they were loaded.

Both find out which hours change, work those out anew from silver, and leave every other
hour of the gold tables as it is. Gold is written before silver: a repair that breaks off finds the
same work again, since silver still lacks its rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnflow.functions.timefeatures import hour_start, utc_date
from txnflow.operators import parsing
from txnflow.operators.aggregates import hourly_fraud_metrics, merchant_hourly_stats
from txnflow.operators.enrich import enrich
from txnflow.plans.passes import materialise, store_silver
from txnflow.plans.silver import backfill_silver
from txnflow.schemas import FRAUD_METRICS, MERCHANT_ANALYTICS, SILVER
from txnflow.session import prepare
from txnflow.sources.warehouse import PARTITIONING, Warehouse

HOUR = "metric_timestamp"
# What a correction can change.
VALUES = ["user_id", "amount", "merchant", "transaction_timestamp", "is_fraud_candidate"]


def days_of(rows: DataFrame, ts: str) -> list[dt.date]:
    """The UTC days of ``rows``: as many as there are days, however many rows."""
    return sorted(day for day, in rows.select(utc_date(ts)).distinct().collect())


def _hours(rows: DataFrame) -> DataFrame:
    return rows.select(hour_start("transaction_timestamp").alias(HOUR))


def of_days(wh: Warehouse, layer: str, days: list[dt.date]) -> DataFrame:
    """The rows of some days, read from their partitions alone."""
    day, _ = PARTITIONING[layer]
    return wh.read(layer, with_partition=True).where(F.col(day).isin(days)).drop(day)


def replace_hours(wh: Warehouse, silver: DataFrame, hours: DataFrame) -> DataFrame:
    """Work out the given gold hours anew in both tables; other hours stay. Returns the new hourly rows.

    ``silver`` holds at least every transaction of those hours; hours it has none for are removed.
    """
    hours = F.broadcast(materialise(hours.select(HOUR).distinct()))  # a century has under a million
    days = days_of(hours, HOUR)
    events = silver.join(hours, hour_start("transaction_timestamp") == hours[HOUR], "left_semi")
    new = {"fraud_metrics": hourly_fraud_metrics(events).select(FRAUD_METRICS.fieldNames()),
           "merchant_analytics": merchant_hourly_stats(events).select(MERCHANT_ANALYTICS.fieldNames())}
    for layer, rows in new.items():
        new[layer] = materialise(rows)
        kept = of_days(wh, layer, days).join(hours, HOUR, "left_anti")
        wh.overwrite_days(materialise(new[layer].unionByName(kept)), layer, days)
    return new["fraud_metrics"]


def recover_missed_hours(spark: SparkSession, wh: Warehouse, as_of=None) -> DataFrame:
    """Load every delivery that silver missed and bring the gold hours they fall in up to date.

    Returns those hours as now stored, with recovered_transactions, the rows
    recovered in each, and was_stored, whether gold had the hour before. A second run finds nothing.
    """
    prepare(spark)
    load = backfill_silver(wh.read("bronze"), wh.read("silver"), as_of, settle=True)
    recovered = _hours(load.rows).groupBy(HOUR).agg(F.count("*").alias("recovered_transactions"))
    stored = wh.read("fraud_metrics").select(HOUR, F.lit(True).alias("was_stored")).distinct()
    hours = materialise(recovered.join(stored, HOUR, "left").na.fill(False, ["was_stored"]))
    days = days_of(hours, HOUR)
    new = replace_hours(wh, of_days(wh, "silver", days).unionByName(load.rows), hours)
    store_silver(wh, load)
    return new.join(hours, HOUR)


def current_versions(bronze: DataFrame) -> DataFrame:
    """The current values of every transaction that bronze has a usable message for.

    Deliveries with equal values are one version, dated by the earliest of them, so
    that old values sent again do not undo a correction. The version with the latest date counts,
    of equal ones that whose message of that time has the greater id.
    """
    tx = parsing.parse_transactions(bronze, on_error="quarantine")
    # The greatest of these is the earliest message, and of several at that time the one with the greatest id.
    earliest = F.max(F.struct((-F.unix_micros("publish_time")).alias("before"), "message_id"))
    versions = tx.groupBy("transaction_id", *VALUES).agg(earliest.alias("first"))
    latest = F.max_by(F.struct(*VALUES), F.struct(-F.col("first.before"), F.col("first.message_id")))
    return versions.groupBy("transaction_id").agg(latest.alias("now")).select("transaction_id", "now")


def find_corrections(bronze: DataFrame, silver: DataFrame, as_of=None) -> DataFrame:
    """A silver row for every transaction of which ``silver`` holds other values than the current ones.

    replaced_rows counts the stored rows that it stands for, equal ones included.
    """
    stale = ~F.col("stored").eqNullSafe(F.col("now"))
    found = silver.select("transaction_id", F.struct(*VALUES).alias("stored")).join(current_versions(bronze), "transaction_id") \
        .groupBy("transaction_id", "now").agg(F.count("*").alias("replaced_rows"), F.max(stale).alias("stale")).where("stale")
    rows = enrich(found.select("transaction_id", "now.*"), as_of)
    return rows.join(found.select("transaction_id", "replaced_rows"), "transaction_id").select(*SILVER.fieldNames(), "replaced_rows")


def apply_corrections(spark: SparkSession, wh: Warehouse, as_of=None) -> DataFrame:
    """Replace the silver rows of corrected transactions, and work out the gold hours they left and came to.

    Returns the new rows; see :func:`find_corrections`. A second run finds nothing.
    """
    prepare(spark)
    corrected = materialise(find_corrections(wh.read("bronze"), wh.read("silver"), as_of))
    ids = corrected.select("transaction_id")
    old = materialise(wh.read("silver").select("transaction_id", "transaction_timestamp").join(ids, "transaction_id", "left_semi"))
    moved = old.select("transaction_timestamp").unionAll(corrected.select("transaction_timestamp"))
    days = days_of(moved, "transaction_timestamp")
    if days:
        silver = of_days(wh, "silver", days).join(ids, "transaction_id", "left_anti").unionByName(corrected.drop("replaced_rows"))
        silver = materialise(silver)
        replace_hours(wh, silver, _hours(moved))
        wh.overwrite_days(silver, "silver", days)
    return corrected
