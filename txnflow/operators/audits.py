"""Data-quality and reconciliation checks across the layers."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnflow.functions import payload as P
from txnflow.functions.timefeatures import utc_date
from txnflow.operators import parsing
from txnflow.operators.enrich import DERIVED, outdated, with_rules
from txnflow.operators.filters import published_since
from txnflow.operators.joins import broadcast_key_limit

OUTCOMES = ("loaded", "known", "no_id", "quarantined")


def bronze_accounting(
    bronze: DataFrame, silver: DataFrame, as_of=None, lookback: str | None = "1 hour",
    broadcast_limit: int | None = None,
) -> DataFrame:
    """One outcome per recently published delivery, counted: loaded, known, no_id or quarantined.

    ``known`` ids are found with the same semi-join reduction as the load's
    anti-join: the (small) set of recent ids is checked against silver's id
    column, and the hits are flagged with a broadcast left join.
    """
    recent = published_since(bronze, as_of, lookback) if lookback else bronze
    parsed = parsing.with_payload(recent)
    ided = parsed.withColumn(
        "transaction_id",
        F.when(~F.coalesce(F.col(parsing.REASON).isin("malformed_json", "missing_id"), F.lit(False)),
               F.col(parsing.RAW)["transaction_id"]),
    )
    ids = ided.select("transaction_id").where(F.col("transaction_id").isNotNull()).distinct()
    known_ids = silver.select("transaction_id")
    if ids.count() <= broadcast_key_limit(bronze, broadcast_limit):
        hits = known_ids.join(F.broadcast(ids), "transaction_id", "left_semi").distinct()
        hits = F.broadcast(hits.withColumn("_known", F.lit(True)))
    else:
        hits = known_ids.distinct().withColumn("_known", F.lit(True))
    flagged = ided.join(hits, "transaction_id", "left")
    outcome = (
        F.when(F.col("transaction_id").isNull(), F.lit("no_id"))
        .when(F.col("_known"), F.lit("known"))
        .when(F.col(parsing.REASON).isNotNull(), F.lit("quarantined"))
        .otherwise(F.lit("loaded"))
    )
    return flagged.groupBy(outcome.alias("outcome")).agg(F.count(F.lit(1)).cast("long").alias("message_count"))


def missing_from_silver(bronze: DataFrame, silver: DataFrame) -> DataFrame:
    """Valid transactions in bronze that silver never loaded: first publish time and delivery count per id.

    Bronze is first reduced to one row per id (map-side partial aggregation),
    so the anti-join against silver's ids shuffles distinct ids only.
    """
    tx = parsing.parse_transactions(bronze, on_error="quarantine")
    per_id = tx.groupBy("transaction_id").agg(
        F.min("publish_time").alias("first_publish_time"),
        F.count(F.lit(1)).cast("long").alias("deliveries"),
    )
    return per_id.join(silver.select("transaction_id"), "transaction_id", "left_anti")


def redelivered_transactions(bronze: DataFrame) -> DataFrame:
    """Ids carried by two or more deliveries: rows, distinct messages, distinct payloads, first and last publish."""
    ided = parsing.drop_missing_id(bronze)
    per = ided.groupBy("transaction_id").agg(
        F.count(F.lit(1)).cast("long").alias("rows"),
        F.count_distinct("message_id").cast("long").alias("messages"),
        F.count_distinct(F.sha2("data", 256)).cast("long").alias("payloads"),
        F.min("publish_time").alias("first_publish_time"),
        F.max("publish_time").alias("last_publish_time"),
    )
    return per.where(F.col("rows") >= 2)


def stale_gold_hours(stored: DataFrame, current: DataFrame) -> DataFrame:
    """Stored hours whose total or flagged count differs from ``current`` (0 where current lacks the hour)."""
    cur = current.select(
        "metric_timestamp",
        F.col("total_transactions").alias("current_total"),
        F.col("fraud_transactions").alias("current_fraud"),
    )
    joined = stored.select(
        "metric_timestamp",
        F.col("total_transactions").alias("stored_total"),
        F.col("fraud_transactions").alias("stored_fraud"),
    ).join(cur, "metric_timestamp", "left")
    out = joined.select(
        "metric_timestamp",
        F.col("stored_total").cast("long").alias("stored_total"),
        F.coalesce(F.col("current_total"), F.lit(0)).cast("long").alias("current_total"),
        F.col("stored_fraud").cast("long").alias("stored_fraud"),
        F.coalesce(F.col("current_fraud"), F.lit(0)).cast("long").alias("current_fraud"),
    )
    differs = ~F.col("stored_total").eqNullSafe(F.col("current_total")) | ~F.col("stored_fraud").eqNullSafe(
        F.col("current_fraud")
    )
    return out.where(differs)


def gold_reconciliation(fraud_metrics: DataFrame, merchant_analytics: DataFrame) -> DataFrame:
    """Hours where the hourly total and the summed merchant counts disagree; an hour missing on one side counts."""
    hourly = fraud_metrics.groupBy("metric_timestamp").agg(
        F.sum("total_transactions").cast("long").alias("hourly_total")
    )
    merchant = merchant_analytics.groupBy("metric_timestamp").agg(
        F.sum("transaction_count").cast("long").alias("merchant_total")
    )
    both = hourly.join(merchant, "metric_timestamp", "full_outer")
    return both.where(~F.col("hourly_total").eqNullSafe(F.col("merchant_total")) |
                      F.col("hourly_total").isNull() | F.col("merchant_total").isNull())


def quarantine_reason_counts(quarantined: DataFrame) -> DataFrame:
    """Quarantined messages per UTC publish date and reason."""
    return quarantined.groupBy(utc_date("publish_time").alias("publish_date"), "reason").agg(
        F.count(F.lit(1)).cast("long").alias("message_count")
    )



# Lateness bands of a delivery (publish time minus event time), upper bounds in seconds.
LATENESS_BANDS = (
    (60, "under_1_minute"),
    (3600, "under_1_hour"),
    (86400, "under_1_day"),
)


def late_deliveries(bronze: DataFrame) -> DataFrame:
    """Valid deliveries per UTC publish date and lateness band, with the largest delay in each.

    Lateness is publish time minus event time. Events stamped after their
    publish time fall in ``future``; beyond a day is ``over_1_day``. Silver
    loads by publish time and gold freezes hours by event time, so this profile
    shows how many rows reach silver after their hour was stored.
    """
    tx = parsing.parse_transactions(bronze, on_error="quarantine")
    delay = (F.unix_micros("publish_time") - F.unix_micros("transaction_timestamp")) / F.lit(1_000_000.0)
    band = F.when(delay < 0, F.lit("future"))
    for upper, label in LATENESS_BANDS:
        band = band.when(delay < F.lit(float(upper)), F.lit(label))
    band = band.otherwise(F.lit("over_1_day"))
    return tx.groupBy(utc_date("publish_time").alias("publish_date"), band.alias("lateness")).agg(
        F.count(F.lit(1)).cast("long").alias("message_count"),
        F.max(delay).alias("max_delay_seconds"),
    )


def quarantine_replay(
    bronze: DataFrame,
    silver: DataFrame,
    timestamp: Callable[[Column], Column] = P.lenient_timestamp_value,
) -> DataFrame:
    """What a changed rule for event times would do to every quarantined message; nothing is loaded.

    ``outcome`` is ``rejected`` (``new_reason`` says why), ``known`` (silver holds the
    id) or ``loads``. Several messages with one new id all load.
    """
    raw = F.col(parsing.RAW)
    held = parsing.with_payload(bronze).where(F.col(parsing.REASON).isNotNull())
    again = parsing.computed_once(held, {"new_reason": P.reject_reason("data", raw, timestamp)})
    passes = F.col("new_reason").isNull()
    again = again.select(
        "message_id", "publish_time", F.col(parsing.REASON).alias("old_reason"), "new_reason",
        F.when(passes, raw["transaction_id"]).alias("transaction_id"),
        F.when(passes, timestamp(raw["timestamp"])).alias("transaction_timestamp"),
    )
    known = silver.select("transaction_id").distinct().withColumn("known", F.lit(True))
    outcome = F.when(~passes, "rejected").when(F.col("known"), "known").otherwise("loads")
    return again.join(known, "transaction_id", "left").select(
        "message_id", "publish_time", "old_reason", "new_reason", outcome.alias("outcome"),
        "transaction_id", "transaction_timestamp")


def _checks(totals: DataFrame, table: str, checks: Sequence[str]) -> DataFrame:
    """One row per check from a single row with ``rows`` and a count of failed rows per check."""
    count = lambda c: F.coalesce(F.col(c), F.lit(0)).cast("long")
    return totals.select(F.inline(F.array(*[
        F.struct(F.lit(table).alias("table_name"), F.lit(c).alias("check_name"),
                 count("rows").alias("rows_checked"), count(c).alias("rows_failed")) for c in checks])))


def silver_quality(silver: DataFrame, table: str = "silver") -> DataFrame:
    """Silver rows that share an id with another row, or whose derived columns are not what the rules give today.

    Silver is read once: failures are counted per id, then added up.
    """
    now = with_rules(silver.select(*[F.col(c).alias(f"stored_{c}") for c in DERIVED], "transaction_id", "merchant",
                                   "is_fraud_candidate", "amount", "transaction_timestamp"))
    per_id = now.groupBy("transaction_id").agg(
        F.count(F.lit(1)).alias("rows"), *[F.count_if(outdated(f"stored_{c}", F.col(c))).alias(c) for c in DERIVED])
    repeated = F.when(F.col("transaction_id").isNotNull() & (F.col("rows") > 1), F.col("rows"))
    totals = per_id.agg(F.sum(repeated).alias("unique_id"), *[F.sum(c).alias(c) for c in ("rows", *DERIVED)])
    return _checks(totals, table, ("unique_id", *DERIVED))


def rate_quality(gold: DataFrame, flagged: str, total: str, table: str) -> DataFrame:
    """Gold rows whose stored fraud rate is not ``flagged`` / ``total``, to nine decimals, or whose total is 0."""
    rate = F.try_divide(F.col(flagged).cast("double"), F.col(total).cast("double"))
    right = F.coalesce(F.abs(F.col("fraud_rate") - rate) <= 1e-9, F.lit(False))
    return _checks(gold.agg(F.count(F.lit(1)).alias("rows"), F.count_if(~right).alias("fraud_rate")),
                   table, ("fraud_rate",))
