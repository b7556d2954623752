"""Incremental passes: reruns, redeliveries, look-back edges, frozen hours, refresh and empty input."""

import tempfile

import pytest
from pyspark.sql import functions as F

from helpers import BOUNDARY, boundary_bronze, bronze_frame, payload, utc
from txnflow.plans import passes
from txnflow.plans.gold import build_fraud_metrics, merge_gold
from txnflow.schemas import FRAUD_METRICS, MERCHANT_ANALYTICS, SILVER
from txnflow.sources.warehouse import Warehouse

AS_OF = utc(2024, 1, 16, 0, 0, 0)


def warehouse(spark):
    return Warehouse.create(spark, tempfile.mkdtemp(prefix="wh-") + "/wh")


def appended(df):
    return {r.layer: r.rows_appended for r in df.collect()}


def test_rerun_appends_nothing(spark):
    wh = warehouse(spark)
    wh.append(boundary_bronze(spark), "bronze")
    first = appended(passes.run_incremental_pass(spark, wh, AS_OF, silver_lookback="2 days"))
    assert first == {"silver": 10, "fraud_metrics": 2, "merchant_analytics": 8}
    again = appended(passes.run_incremental_pass(spark, wh, AS_OF, silver_lookback="2 days"))
    assert again == {"silver": 0, "fraud_metrics": 0, "merchant_analytics": 0}
    assert wh.read("silver").count() == 10


def test_redelivery_across_runs(spark):
    wh = warehouse(spark)
    wh.append(boundary_bronze(spark, {"t01"}), "bronze")
    passes.run_incremental_pass(spark, wh, AS_OF, silver_lookback="2 days")
    t01 = [b for b in BOUNDARY if b[0] == "t01"][0]
    redelivered = bronze_frame(spark, [(payload(*t01[:6]), "m-t01-again", utc(2024, 1, 15, 20))])
    wh.append(redelivered, "bronze")
    assert appended(passes.run_incremental_pass(spark, wh, AS_OF, silver_lookback="2 days"))["silver"] == 0
    assert wh.read("silver").count() == 1


def test_frozen_hour_and_refresh(spark):
    wh = warehouse(spark)
    wh.append(boundary_bronze(spark, {"t01", "t02", "t03"}), "bronze")
    passes.run_incremental_pass(spark, wh, AS_OF, silver_lookback="2 days", gold_lookback="2 days")
    wh.append(boundary_bronze(spark, {b[0] for b in BOUNDARY} - {"t01", "t02", "t03"}), "bronze")
    passes.run_incremental_pass(spark, wh, AS_OF, silver_lookback="2 days", gold_lookback="2 days")
    hour14 = wh.read("fraud_metrics").where(F.hour("metric_timestamp") == 14).collect()
    assert [r.total_transactions for r in hour14] == [3]
    merchants14 = wh.read("merchant_analytics").where(F.hour("metric_timestamp") == 14)
    assert merchants14.agg(F.sum("transaction_count")).collect()[0][0] == 7

    table = passes.run_refresh_pass(spark, wh, AS_OF, "2 days")
    assert [r.total_transactions for r in table.where(F.hour("metric_timestamp") == 14).collect()] == [7]
    assert table.count() == 2


def test_empty_input_creates_tables(spark):
    wh = warehouse(spark)
    assert appended(passes.run_incremental_pass(spark, wh, AS_OF)) == {
        "silver": 0, "fraud_metrics": 0, "merchant_analytics": 0}
    assert wh.read("silver").schema == SILVER
    assert wh.read("fraud_metrics").schema == FRAUD_METRICS
    assert wh.read("merchant_analytics").schema == MERCHANT_ANALYTICS
    assert wh.read("silver").count() == 0


def test_quarantine_layer_holds_rejected(spark):
    wh = warehouse(spark)
    ts = utc(2024, 1, 15, 14)
    bad = bronze_frame(spark, [(payload("b1", "u", "abc", "Amazon", ts, False), "mb", ts)])
    wh.append(boundary_bronze(spark).unionByName(bad), "bronze")
    passes.run_incremental_pass(spark, wh, AS_OF, silver_lookback="2 days")
    assert [r.reason for r in wh.read("quarantine").collect()] == ["bad_amount"]


def test_retention_removes_only_expired_days(spark):
    wh = warehouse(spark)
    rows = [(payload(f"r{d}", "u", 1.0, "Amazon", utc(2024, 1, d, 12), False), f"m{d}", utc(2024, 1, d, 12))
            for d in (10, 11, 12, 13)]
    wh.append(bronze_frame(spark, rows), "bronze")
    expired = wh.expire_days("bronze", utc(2024, 1, 13, 12), "1 day")
    assert [d.day for d in expired] == [10, 11]
    assert sorted(d.day for d in wh.day_partitions("bronze")) == [12, 13]
    assert wh.read("bronze").count() == 2


def test_backfill_rerun_appends_nothing(spark):
    wh = warehouse(spark)
    ts = utc(2024, 1, 15, 14)
    bad = bronze_frame(spark, [(payload("b1", "u", "abc", "Amazon", ts, False), "mb", ts)])
    wh.append(boundary_bronze(spark).unionByName(bad), "bronze")
    first = appended(passes.run_incremental_pass(spark, wh, utc(2024, 3, 1), silver_lookback=None,
                                                 gold_lookback=None))
    assert first == {"silver": 10, "fraud_metrics": 2, "merchant_analytics": 8}
    again = appended(passes.run_incremental_pass(spark, wh, utc(2024, 3, 1), silver_lookback=None,
                                                 gold_lookback=None))
    assert again == {"silver": 0, "fraud_metrics": 0, "merchant_analytics": 0}
    # The rejected message is set aside once, with its reason, and never reaches silver.
    assert [r.reason for r in wh.read("quarantine").collect()] == ["bad_amount"]
    assert wh.read("silver").where(F.col("transaction_id") == "b1").count() == 0
