"""Exact money sums: order-independent, exact on the fixed-point grid, floating otherwise."""

import math

from pyspark.sql import functions as F

from txnflow.functions.money import money_parts, money_total


def total(spark, values, partitions=1):
    df = spark.createDataFrame([(v,) for v in values], "amount double").repartition(partitions)
    return df.agg(*money_parts(F.col("amount"), "v")).select(money_total("v").alias("t")).collect()[0].t


def test_sum_is_exact_and_order_independent(spark):
    values = [0.1] * 10 + [0.2] * 10 + [999.995, 1000.01, -5.25, 49.99]
    # 10 x 0.1 + 10 x 0.2 + 999.995 + 1000.01 - 5.25 + 49.99, in ten-thousandths.
    exact = (10_000 + 20_000 + 9_999_950 + 10_000_100 - 52_500 + 499_900) / 10_000
    assert total(spark, values) == total(spark, list(reversed(values)), 4) == exact == 2047.745
    assert total(spark, [1575.2025] * 4) == 6300.81


def test_half_cent_amounts_stay_exact(spark):
    assert total(spark, [999.995, 999.995]) == 1999.99


def test_finer_amounts_fall_back_to_floating_sum(spark):
    assert total(spark, [0.123456, 1.0]) == 0.123456 + 1.0


def test_nan_and_nulls(spark):
    assert math.isnan(total(spark, [1.0, float("nan")]))
    assert total(spark, [None, 2.5]) == 2.5
    assert total(spark, [None]) is None
