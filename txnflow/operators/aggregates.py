"""Hourly aggregations over silver: totals, fraud counts and amounts, top merchant, high-risk users.

All groupings are by the UTC hour of the event time. Every aggregate here is
algebraic (counts and sums), so Spark combines rows map-side before the
shuffle: a hot hour, merchant or user sends at most one partial row per task
across the network, whatever its share of the input.

:func:`hourly_fraud_metrics` computes every hourly column from one scan. It
aggregates once over two grouping sets, (hour, merchant) and (hour, high-risk
user), and then folds those partial rows per hour. The top merchant and the
exact distinct user count thereby come from small per-key rows instead of a
per-hour map or set, so no single task ever holds all merchants or users of
an hour.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnflow.functions.money import merge_money_parts, money_columns, money_parts, money_total
from txnflow.functions.rules import HIGH_RISK_THRESHOLD
from txnflow.functions.timefeatures import hour_start

HOUR = "metric_timestamp"


def with_hour(silver: DataFrame, ts: str = "transaction_timestamp") -> DataFrame:
    """Adds ``metric_timestamp``, the UTC hour of the event time."""
    return silver.withColumn(HOUR, hour_start(ts))


def _flagged() -> Column:
    return F.col("is_fraud_candidate")


def _ratio(num: Column, den: Column) -> Column:
    return F.try_divide(num.cast("double"), den.cast("double"))


def _flagged_amount() -> Column:
    return F.when(_flagged(), F.col("amount"))


def _volume_parts() -> list[Column]:
    """Exact sums of all amounts and of flagged amounts, with the counts their means divide by."""
    return [
        *money_parts(F.col("amount"), "volume"),
        F.count("amount").alias("n_amount"),
        *money_parts(_flagged_amount(), "flagged"),
        F.count(_flagged_amount()).alias("n_flagged_amount"),
    ]


def _drop_parts(df: DataFrame) -> DataFrame:
    return df.drop(*money_columns("volume"), *money_columns("flagged"), "n_amount", "n_flagged_amount")


def hourly_totals(silver: DataFrame) -> DataFrame:
    """Per hour: ``total_transactions`` (rows), ``total_volume`` (sum of amount), ``avg_transaction_amount``."""
    agg = with_hour(silver).groupBy(HOUR).agg(F.count(F.lit(1)).alias("total_transactions"), *_volume_parts())
    return _drop_parts(agg.select(
        "*",
        money_total("volume").alias("total_volume"),
        _ratio(money_total("volume"), F.col("n_amount")).alias("avg_transaction_amount"),
    ))


def hourly_fraud_rate(silver: DataFrame) -> DataFrame:
    """Per hour: ``total_transactions``, flagged ``fraud_transactions`` and their ratio ``fraud_rate``."""
    agg = with_hour(silver).groupBy(HOUR).agg(
        F.count(F.lit(1)).alias("total_transactions"),
        F.count_if(_flagged()).alias("fraud_transactions"),
    )
    return agg.withColumn("fraud_rate", _ratio(F.col("fraud_transactions"), F.col("total_transactions")))


def hourly_fraud_amounts(silver: DataFrame) -> DataFrame:
    """Per hour: ``fraud_volume`` (0 when nothing is flagged) and ``avg_fraud_amount`` (null then)."""
    agg = with_hour(silver).groupBy(HOUR).agg(*_volume_parts())
    return _drop_parts(agg.select(
        "*",
        F.coalesce(money_total("flagged"), F.lit(0.0)).alias("fraud_volume"),
        _ratio(money_total("flagged"), F.col("n_flagged_amount")).alias("avg_fraud_amount"),
    ))


def hourly_merchant_counts(silver: DataFrame) -> DataFrame:
    """Transactions per hour and exact merchant text."""
    return with_hour(silver).groupBy(HOUR, "merchant").agg(F.count(F.lit(1)).alias("transaction_count"))


def _top_by_count(counts: DataFrame, key: str, count_col: str, out: str) -> DataFrame:
    """Per hour, the ``key`` with the largest ``count_col``; ties go to the smallest key by code point."""
    # min_by over (-count, key): the smallest pair is the largest count, then the smallest key.
    order = F.struct((-F.col(count_col)).alias("neg"), F.col(key).alias("k"))
    return counts.groupBy(HOUR).agg(F.min_by(F.col(key), order).alias(out))


def top_merchant_per_hour(silver: DataFrame) -> DataFrame:
    """The merchant with the most rows in each hour; ties go to the smallest name by code point."""
    counts = hourly_merchant_counts(silver).where(F.col("merchant").isNotNull())
    return _top_by_count(counts, "merchant", "transaction_count", "top_merchant")


def hourly_high_risk_users(silver: DataFrame, threshold: float = HIGH_RISK_THRESHOLD) -> DataFrame:
    """Exact distinct users per hour among rows at or above the risk threshold; hours without any are absent.

    Deduplicated first on (hour, user), which partial aggregation does map-side,
    then counted per hour, so a crowded hour never gathers its users in one set.
    """
    risky = with_hour(silver).where(F.col("risk_score") >= F.lit(float(threshold)))
    pairs = risky.select(HOUR, "user_id").distinct()
    # count(user_id) skips the null-user pair, which only keeps its hour present.
    return pairs.groupBy(HOUR).agg(F.count("user_id").cast("long").alias("high_risk_users_count"))


def hourly_high_risk_users_approx(silver: DataFrame, threshold: float = HIGH_RISK_THRESHOLD) -> DataFrame:
    """Distinct high-risk users per hour, estimated with HyperLogLog sketches.

    A sketch has a fixed size, so memory does not grow with the user base. It
    lists small numbers of users one by one, so those are exact.
    """
    risky = with_hour(silver).where(F.col("risk_score") >= F.lit(float(threshold)))
    users = F.hll_sketch_estimate(F.hll_sketch_agg("user_id", F.lit(14)))
    return risky.groupBy(HOUR).agg(users.cast("long").alias("high_risk_users_count"))


def fraud_parts(silver: DataFrame, threshold: float = HIGH_RISK_THRESHOLD) -> DataFrame:
    """What the hourly risk columns are made of, in one aggregation over two grouping sets.

    Rows with ``gid`` 1 stand for an hour and merchant, those with 2 for an hour and
    high-risk user. Parts of separate loads add up; see :func:`merge_fraud_parts`.
    """
    base = with_hour(silver).select(
        HOUR,
        "merchant",
        F.when(F.col("risk_score") >= F.lit(float(threshold)), F.col("user_id")).alias("risky_user"),
        F.col("amount"),
        _flagged(),
    )
    return base.groupingSets([[HOUR, "merchant"], [HOUR, "risky_user"]], HOUR, "merchant", "risky_user").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(_flagged()).alias("n_flagged"),
        *_volume_parts(),
        F.grouping_id().alias("gid"),
    )


def merge_fraud_parts(parts: DataFrame) -> DataFrame:
    """Parts of several loads as if their transactions had come in one: a merchant or user of an hour counts once."""
    counts = ("n", "n_flagged", "n_amount", "n_flagged_amount")
    return parts.groupBy(HOUR, "merchant", "risky_user", "gid").agg(
        *[F.sum(c).alias(c) for c in counts], *merge_money_parts("volume"), *merge_money_parts("flagged"))


def hourly_fraud_metrics(silver: DataFrame, threshold: float = HIGH_RISK_THRESHOLD) -> DataFrame:
    """Every hourly risk column in one pass over silver.

    Columns: ``metric_timestamp``, ``total_transactions``, ``fraud_transactions``,
    ``fraud_rate``, ``total_volume``, ``fraud_volume``, ``avg_transaction_amount``,
    ``avg_fraud_amount``, ``top_merchant``, ``high_risk_users_count``.
    """
    return fold_fraud_parts(fraud_parts(silver, threshold))


def fold_fraud_parts(parts: DataFrame) -> DataFrame:
    """The hourly risk columns from parts in which each merchant and user of an hour has one row."""
    by_merchant = F.col("gid") == 1
    by_user = (F.col("gid") == 2) & F.col("risky_user").isNotNull()

    def m(c: str) -> Column:
        return F.when(by_merchant, F.col(c))

    top_order = F.when(by_merchant & F.col("merchant").isNotNull(),
                       F.struct((-F.col("n")).alias("neg"), F.col("merchant").alias("k")))
    hourly = parts.groupBy(HOUR).agg(
        F.sum(m("n")).alias("total_transactions"),
        F.sum(m("n_flagged")).alias("fraud_transactions"),
        *merge_money_parts("volume", by_merchant),
        F.sum(m("n_amount")).alias("n_amount"),
        *merge_money_parts("flagged", by_merchant),
        F.sum(m("n_flagged_amount")).alias("n_flagged_amount"),
        F.min_by(F.col("merchant"), top_order).alias("top_merchant"),
        F.count_if(by_user).alias("high_risk_users_count"),
    )
    total, flagged_total = money_total("volume"), money_total("flagged")
    return hourly.select(
        HOUR,
        F.col("total_transactions").cast("long").alias("total_transactions"),
        F.col("fraud_transactions").cast("long").alias("fraud_transactions"),
        _ratio(F.col("fraud_transactions"), F.col("total_transactions")).alias("fraud_rate"),
        total.alias("total_volume"),
        F.coalesce(flagged_total, F.lit(0.0)).alias("fraud_volume"),
        _ratio(total, F.col("n_amount")).alias("avg_transaction_amount"),
        _ratio(flagged_total, F.col("n_flagged_amount")).alias("avg_fraud_amount"),
        F.col("top_merchant"),
        F.col("high_risk_users_count").cast("long").alias("high_risk_users_count"),
    )


def hourly_fraud_metrics_joined(silver: DataFrame, threshold: float = HIGH_RISK_THRESHOLD) -> DataFrame:
    """The same columns as :func:`hourly_fraud_metrics`, built as separate aggregates joined on the hour.

    This is the literal form of the metric definitions: totals, rate and amounts
    per hour, then the top merchant and the high-risk user count left-joined on.
    It scans silver three times and serves as the cross-check of the fused form.
    """
    from txnflow.operators.joins import attach_high_risk_users, attach_top_merchant

    totals = hourly_totals(silver).join(hourly_fraud_rate(silver).drop("total_transactions"), HOUR)
    totals = totals.join(hourly_fraud_amounts(silver), HOUR)
    out = attach_high_risk_users(attach_top_merchant(totals, top_merchant_per_hour(silver)),
                                 hourly_high_risk_users(silver, threshold))
    return out.select(
        HOUR, "total_transactions", "fraud_transactions", "fraud_rate", "total_volume", "fraud_volume",
        "avg_transaction_amount", "avg_fraud_amount", "top_merchant", "high_risk_users_count",
    )


def merchant_hourly_stats(silver: DataFrame) -> DataFrame:
    """Per merchant, category and hour: counts, flagged count and share, volume and mean amount.

    A null category is its own group, and a merchant stored under two
    categories gives two rows.
    """
    agg = with_hour(silver).groupBy("merchant", "merchant_category", HOUR).agg(
        F.count(F.lit(1)).alias("transaction_count"),
        F.count_if(_flagged()).alias("fraud_count"),
        *money_parts(F.col("amount"), "volume"),
        F.count("amount").alias("n_amount"),
    )
    return agg.select(
        "merchant", "merchant_category", HOUR, "transaction_count", "fraud_count",
        _ratio(F.col("fraud_count"), F.col("transaction_count")).alias("fraud_rate"),
        money_total("volume").alias("total_volume"),
        _ratio(money_total("volume"), F.col("n_amount")).alias("avg_transaction_amount"),
    )


def category_hourly_stats(silver: DataFrame) -> DataFrame:
    """Per merchant category and hour: counts, flagged count and share, volume and mean amount.

    The category rollup of :func:`merchant_hourly_stats`; a null category is its own group.
    """
    agg = with_hour(silver).groupBy("merchant_category", HOUR).agg(
        F.count(F.lit(1)).alias("transaction_count"),
        F.count_if(_flagged()).alias("fraud_count"),
        *money_parts(F.col("amount"), "volume"),
        F.count("amount").alias("n_amount"),
    )
    return agg.select(
        "merchant_category", HOUR, "transaction_count", "fraud_count",
        _ratio(F.col("fraud_count"), F.col("transaction_count")).alias("fraud_rate"),
        money_total("volume").alias("total_volume"),
        _ratio(money_total("volume"), F.col("n_amount")).alias("avg_transaction_amount"),
    )


def user_hourly_velocity(silver: DataFrame, threshold: int = 2) -> DataFrame:
    """Users with more than ``threshold`` transactions in an hour, with count and volume.

    Ids compare as exact text, and repeated rows count each time.
    """
    agg = with_hour(silver).groupBy("user_id", HOUR).agg(
        F.count(F.lit(1)).alias("transaction_count"), *money_parts(F.col("amount"), "volume"))
    return agg.where(F.col("transaction_count") > threshold).select(
        "user_id", HOUR, "transaction_count", money_total("volume").alias("total_volume"))


def ingest_throughput(bronze: DataFrame, every: str = "1 minute", ts: str = "publish_time") -> DataFrame:
    """Messages per time window of publish time and the rate per second, for windows with any message."""
    from txnflow.functions.columns import parse_interval

    seconds = parse_interval(every).total_seconds()
    agg = bronze.groupBy(F.window(ts, every).alias("w")).agg(F.count(F.lit(1)).alias("message_count"))
    return agg.select(
        F.col("w.start").alias("window_start"),
        F.col("message_count"),
        (F.col("message_count") / F.lit(seconds)).alias("messages_per_second"),
    )
