"""What came before: each user's behaviour before a transaction, and merchants above their own usual level.

A user can hold a large share of all transactions, so no task sees a user's whole
history. Histories are cut by hour; every hour opens with a balance of the hours before it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnflow.functions.columns import parse_interval

MICROS = 1_000_000
HOUR_MICROS = 3600 * MICROS
# Amounts are summed to ten decimals, exactly, since a running sum also has to take amounts out again.
_AMOUNT = "decimal(28,10)"
_BALANCE = ("recent", "recent_volume", "earlier", "earlier_volume")


def _before(sums: list[str]) -> list[Column]:
    return [F.sum(c).alias(c) for c in sums] + [F.max("last").alias("last")]


def user_history_signals(silver: DataFrame, recent: str = "24 hours") -> DataFrame:
    """Every row of ``silver`` with what its user had done at strictly earlier instants.

    transactions_24h and volume_24h cover earlier rows at most ``recent`` older (0 if none);
    seconds_since_previous and average_before are null for a user's first instant;
    is_new_merchant tells that no earlier row has the merchant. Repeated rows count each time.
    Users and merchants compare as exact text. Silver requires all columns read here.
    """
    span = int(parse_interval(recent).total_seconds() * MICROS)
    rows = silver.select("transaction_id", "user_id", "merchant", "transaction_timestamp",
                         F.unix_micros("transaction_timestamp").alias("at"), F.col("amount").cast(_AMOUNT).alias("amount"))
    first = rows.groupBy("user_id", "merchant").agg(F.min("at").alias("first_at"))
    rows = rows.join(first, ["user_id", "merchant"]).withColumn("is_new_merchant", F.col("at") == F.col("first_at"))

    # A row enters the running sums when it happens and leaves the recent ones once it is too old.
    zero, none = F.lit(0).cast(_AMOUNT), F.lit(None)
    row = F.struct("transaction_id", "transaction_timestamp", "is_new_merchant")
    entry = F.struct(F.col("at"), F.lit(1).alias("recent"), F.col("amount").alias("recent_volume"), F.lit(1).alias("earlier"),
                     F.col("amount").alias("earlier_volume"), F.col("at").alias("last"), row.alias("row"))
    leaving = F.struct((F.col("at") + span).alias("at"), F.lit(-1).alias("recent"), (-F.col("amount")).alias("recent_volume"),
                       F.lit(0).alias("earlier"), zero.alias("earlier_volume"), none.cast("long").alias("last"),
                       none.cast(_row_type(rows, row)).alias("row"))
    events = rows.select("user_id", F.inline(F.array(entry, leaving))) \
        .withColumn("hour", F.floor(F.col("at") / HOUR_MICROS))

    hours = events.groupBy("user_id", "hour").agg(*_before(list(_BALANCE)), F.count("row").alias("rows"))
    earlier_hours = Window.partitionBy("user_id").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    opening = hours.select(
        "user_id", "hour", "rows", (F.col("hour") * HOUR_MICROS - 1).alias("at"),
        *[F.sum(c).over(earlier_hours).alias(c) for c in _BALANCE], F.max("last").over(earlier_hours).alias("last"),
    ).where("rows > 0 and earlier is not null").drop("rows")

    so_far = Window.partitionBy("user_id", "hour").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    known = events.unionByName(opening, allowMissingColumns=True).select(
        "user_id", "row", "at", *[F.sum(c).over(so_far).alias(c) for c in _BALANCE], F.max("last").over(so_far).alias("last"),
    ).where("row is not null")
    return known.select(
        "row.transaction_id", "user_id", "row.transaction_timestamp",
        F.coalesce("recent", F.lit(0)).cast("long").alias("transactions_24h"),
        F.coalesce(F.col("recent_volume").cast("double"), F.lit(0.0)).alias("volume_24h"),
        ((F.col("at") - F.col("last")) / MICROS).alias("seconds_since_previous"),
        F.try_divide(F.col("earlier_volume").cast("double"), F.col("earlier").cast("double")).alias("average_before"),
        "row.is_new_merchant",
    )


def _row_type(rows: DataFrame, column: Column) -> str:
    """The type of ``column`` over ``rows``, as text."""
    return rows.select(column.alias("c")).schema["c"].dataType.simpleString()


def merchant_fraud_alerts(hours: DataFrame, baseline: str = "7 days", factor: int = 3, least: int = 3) -> DataFrame:
    """Merchant-hours with a flagged share of at least ``factor`` times the merchant's own before that hour.

    ``hours`` is the merchant gold table. The usual level is taken over the stored
    hours of the same merchant in the ``baseline`` before, whatever their category; a merchant without
    any, or without transactions in them, never alerts. Nor do hours with fewer than ``least`` flagged
    transactions. Shares compare as whole numbers, so exact equality alerts. Later hours change no alert.
    """
    span = int(parse_interval(baseline).total_seconds() * MICROS)
    # A merchant has one row an hour and category, so a window stays small however many transactions there are.
    before = Window.partitionBy("merchant").orderBy(F.unix_micros("metric_timestamp")).rangeBetween(-span, -1)
    rows = hours.select(
        "merchant", "metric_timestamp", "transaction_count", "fraud_count",
        F.sum("transaction_count").over(before).alias("usual_count"), F.sum("fraud_count").over(before).alias("usual_flagged"))
    whole = lambda c: F.col(c).cast("decimal(18,0)")
    high = whole("fraud_count") * whole("usual_count") >= whole("usual_flagged") * whole("transaction_count") * factor
    return rows.where((F.col("fraud_count") >= least) & (F.col("transaction_count") > 0) & (F.col("usual_count") > 0) & high).select(
        "merchant", "metric_timestamp", "transaction_count", "fraud_count",
        (F.col("fraud_count") / F.col("transaction_count")).alias("fraud_rate"),
        (F.col("usual_flagged") / F.col("usual_count")).alias("baseline_rate"))
