"""Fraud probabilities learned from past flags, for transactions whose own flag is not to be trusted.

What gives fraud away is an amount far above what the merchant usually takes. The model keeps each
merchant's usual amount and a rising curve from the distance to it to the share of flagged transactions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txnflow.functions import payload as P
from txnflow.operators import parsing

# Merchants with few transactions lean towards the usual amount of all: it counts as much as this many.
PRIOR_ROWS = 5
# Steps of the curve, in logarithms of the amount. They bound its size, however many rows it is learned from.
STEP = 0.05


def _log_amount() -> Column:
    return F.log1p(F.greatest(F.col("amount"), F.lit(0.0)))


def _merchant() -> Column:
    return F.lower(F.trim("merchant"))


@dataclass
class FraudModel:
    """Usual amounts (merchant_key, usual; the null key stands for merchants not seen before) and the curve."""

    usual: DataFrame
    curve: IsotonicRegressionModel

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "FraudModel":
        return cls(spark.read.parquet(f"{path}/usual"), IsotonicRegressionModel.load(f"{path}/curve"))

    def score(self, rows: DataFrame) -> DataFrame:
        """``rows`` with fraud_probability, which depends on their merchant and amount alone."""
        scored = self.curve.transform(_distance(rows, self.usual))
        return scored.select(*rows.columns, F.greatest(F.lit(0.0), F.least(F.lit(1.0), "fraud_probability")).alias("fraud_probability"))


def _distance(rows: DataFrame, usual: DataFrame) -> DataFrame:
    anyone = F.broadcast(usual.where("merchant_key is null").select(F.col("usual").alias("anyone")))  # one row
    known = usual.where("merchant_key is not null")
    return rows.withColumn("merchant_key", _merchant()).join(known, "merchant_key", "left").join(anyone) \
        .withColumn("distance", _log_amount() - F.coalesce("usual", "anyone"))


def learn_fraud_model(silver: DataFrame, path: str) -> FraudModel:
    """Learn from all of ``silver``, whose flags count as true, and store the model at ``path`` for later runs."""
    spark = silver.sparkSession
    ordinary = silver.where("not is_fraud_candidate").select(_merchant().alias("merchant_key"), _log_amount().alias("x"))
    sums = ordinary.groupBy("merchant_key").agg(F.sum("x").alias("s"), F.count("x").alias("n"))
    every = sums.agg((F.coalesce(F.sum("s"), F.lit(0.0)) / F.greatest(F.sum("n"), F.lit(1))).alias("anyone"))
    usual = sums.where("merchant_key is not null").join(F.broadcast(every)).select(
        "merchant_key", ((F.col("s") + PRIOR_ROWS * F.col("anyone")) / (F.col("n") + PRIOR_ROWS)).alias("usual"))
    usual.unionByName(every.select(F.lit(None).cast("string").alias("merchant_key"), F.coalesce("anyone", F.lit(0.0)).alias("usual"))) \
        .write.parquet(f"{path}/usual")
    usual = spark.read.parquet(f"{path}/usual")
    steps = _distance(silver, usual).groupBy(F.round(F.col("distance") / STEP).alias("step")).agg(
        F.avg("distance").alias("distance"), F.avg(F.col("is_fraud_candidate").cast("double")).alias("share"),
        F.count("*").cast("double").alias("rows"))
    curve = IsotonicRegression(featuresCol="distance", labelCol="share", weightCol="rows", predictionCol="fraud_probability").fit(steps)
    curve.save(f"{path}/curve")
    return FraudModel(usual, curve)


def unflagged_transactions(messages: DataFrame) -> DataFrame:
    """The typed transactions of ``messages`` without their flag, whatever that holds; it may be missing."""
    believed = F.col(parsing.RAW).withField("is_fraud_candidate", F.lit("true"))
    parsed = parsing.with_payload(messages).drop(parsing.REASON).withColumn(parsing.RAW, believed)
    checked = parsing.computed_once(parsed, {parsing.REASON: P.reject_reason(F.col("data"), F.col(parsing.RAW))})
    return parsing.valid_transactions(checked).drop("is_fraud_candidate")
