"""Laws that hold between operators, checked on the stored tables and on small built inputs."""

import pytest
from pyspark.sql import functions as F

from helpers import bag, utc
from txnflow import jobs
from txnflow.operators import aggregates as A
from txnflow.operators import parsing
from txnflow.operators.joins import exclude_known
from txnflow.plans.gold import rebuild_fraud_metrics
from txnflow.schemas import TYPED_BRONZE


@pytest.fixture(scope="module")
def sf(data_dir):
    return f"{data_dir}/sf0.01"


def test_fused_hourly_equals_joined_form(spark, sf):
    silver = jobs.table(spark, sf, "silver_history")
    assert bag(A.hourly_fraud_metrics(silver).collect()) == bag(A.hourly_fraud_metrics_joined(silver).collect())


def test_merchant_counts_sum_to_hourly_count(spark, sf):
    silver = jobs.table(spark, sf, "silver_history")
    per_hour = A.hourly_merchant_counts(silver).groupBy("metric_timestamp").agg(F.sum("transaction_count").alias("n"))
    totals = A.hourly_totals(silver).select("metric_timestamp", F.col("total_transactions").alias("n"))
    assert per_hour.exceptAll(totals).count() == 0 and totals.exceptAll(per_hour).count() == 0


def test_parsed_plus_quarantine_is_every_row(spark, data_dir):
    bronze = jobs.table(spark, f"{data_dir}/odd", "bronze_messages")
    parsed = parsing.parse_transactions(bronze, on_error="quarantine").count()
    rejected = parsing.quarantine_bronze(bronze).count()
    assert parsed + rejected == bronze.count()


def test_load_accounts_for_every_recent_row(spark, sf):
    counts = {r.outcome: r.message_count for r in jobs.bronze_accounting_job(spark, sf).collect()}
    bronze = jobs.table(spark, sf, "bronze_messages")
    recent = bronze.where(F.col("publish_time") > F.lit(utc(2026, 3, 30, 23))).count()
    assert sum(counts.values()) == recent
    assert counts.get("loaded", 0) == jobs.build_silver_job(spark, sf).count()


@pytest.mark.parametrize("limit", [0, 10**9])
def test_anti_join_strategies_agree(spark, sf, limit):
    tx = parsing.parse_transactions(jobs.table(spark, sf, "bronze_messages"), on_error="quarantine")
    silver = jobs.table(spark, sf, "silver_history")
    expected = tx.join(silver.select("transaction_id"), "transaction_id", "left_anti")
    got = exclude_known(tx, silver, ["transaction_id"], broadcast_limit=limit)
    assert bag(got.collect()) == bag(expected.select(tx.columns).collect())


def test_approx_high_risk_users_accuracy(spark, data_dir):
    silver = jobs.table(spark, f"{data_dir}/sf0.1", "silver_history")
    exact = {r.metric_timestamp: r.high_risk_users_count for r in A.hourly_high_risk_users(silver).collect()}
    approx = {r.metric_timestamp: r.high_risk_users_count for r in A.hourly_high_risk_users_approx(silver).collect()}
    assert exact.keys() == approx.keys()
    small = [h for h, n in exact.items() if n < 100]
    assert all(approx[h] == exact[h] for h in small)
    close = [h for h, n in exact.items() if abs(approx[h] - n) <= 0.05 * n]
    assert len(close) >= 0.95 * len(exact)


def test_rebuild_counts_every_repeated_row(spark):
    rows = [("x", "u", 5.0, "Amazon", "E-commerce", utc(2024, 1, 1, 10, 5), False, 0.1, "Small (<$50)", 10,
             "Monday", utc(2024, 1, 2))] * 3
    from txnflow.schemas import SILVER

    out = rebuild_fraud_metrics(spark.createDataFrame(rows, SILVER)).collect()
    assert out[0].total_transactions == 3 and out[0].total_volume == 15.0
