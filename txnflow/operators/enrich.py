"""Silver enrichment: merchant category, risk score, amount band, time features and run stamp."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnflow.functions import rules as R
from txnflow.functions import timefeatures as TF
from txnflow.functions.columns import instant_literal
from txnflow.schemas import SILVER


def add_time_features(df: DataFrame, ts: str = "transaction_timestamp") -> DataFrame:
    """Adds ``hour_of_day`` (0-23) and ``day_of_week`` (full English name) of the event time, in UTC."""
    return df.withColumns({"hour_of_day": TF.hour_of_day(ts), "day_of_week": TF.day_of_week(ts)})


def stamp_ingestion(df: DataFrame, as_of=None) -> DataFrame:
    """Adds the run time as ``ingestion_timestamp``, the same literal for every row of the run."""
    return df.withColumn("ingestion_timestamp", instant_literal(as_of))


def with_rules(
    tx: DataFrame,
    categories: Sequence[tuple[str, Sequence[str]]] = R.MERCHANT_CATEGORIES,
    risk_rules=R.RISK_RULES,
    buckets=R.AMOUNT_BUCKETS,
) -> DataFrame:
    """``tx`` with every column that the rules derive, replacing those it has."""
    return add_time_features(tx.withColumns(
        {
            "merchant_category": R.categorize_merchant("merchant", categories),
            "risk_score": R.score_risk("is_fraud_candidate", "amount", risk_rules),
            "amount_bucket": R.bucket_amount("amount", buckets),
        }
    ))


def enrich(
    tx: DataFrame,
    as_of=None,
    categories: Sequence[tuple[str, Sequence[str]]] = R.MERCHANT_CATEGORIES,
    risk_rules=R.RISK_RULES,
    buckets=R.AMOUNT_BUCKETS,
) -> DataFrame:
    """Typed transactions to silver rows, in silver column order."""
    return stamp_ingestion(with_rules(tx, categories, risk_rules, buckets), as_of).select(SILVER.fieldNames())


# Silver columns that the rules derive from the others.
DERIVED = ("merchant_category", "risk_score", "amount_bucket", "hour_of_day", "day_of_week")


def outdated(column: str, current: Column) -> Column:
    """The stored derived ``column`` is null or differs from what the rules give today."""
    return F.col(column).isNull() | ~F.col(column).eqNullSafe(current)


def distinct_categories(df: DataFrame, categories=R.MERCHANT_CATEGORIES) -> DataFrame:
    """One row per distinct non-null merchant text with its category."""
    return (
        df.select("merchant").where(F.col("merchant").isNotNull()).distinct()
        .withColumn("merchant_category", R.categorize_merchant("merchant", categories))
    )
