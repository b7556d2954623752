"""Cases that ordinary data rarely shows: huge sums, text after a payload, bare ids, crowded hours, half-done loads."""

import json

import pytest
from helpers import utc
from pyspark.sql import functions as F

from txnflow import jobs
from txnflow.plans.gold import build_fraud_metrics
from txnflow.operators import aggregates, parsing
from txnflow.plans import passes
from txnflow.schemas import BRONZE, SILVER
from txnflow.sources.warehouse import Warehouse

GOOD = {"transaction_id": "t1", "user_id": "u", "amount": 12.5, "merchant": "m",
        "timestamp": "2026-03-01T10:00:00Z", "is_fraud_candidate": False}


def silver_rows(spark, amounts, merchant="m"):
    at = utc(2026, 3, 1, 10)
    rows = [(f"t{i}", f"u{i}", float(a), merchant, "Retail", at, False, 0.9, "small", 10, "Sunday", at)
            for i, a in enumerate(amounts)]
    return spark.createDataFrame(rows, SILVER)


def test_sums_beyond_64_bits_are_exact(spark):
    silver = silver_rows(spark, [9e10] * 20_000).unionByName(silver_rows(spark, [10.0], "other"))
    for metrics in (aggregates.hourly_fraud_metrics, aggregates.hourly_totals):
        assert metrics(silver).first()["total_volume"] == 20_000 * 9e10 + 10
    assert aggregates.hourly_totals(silver_rows(spark, [-0.07, -3e9, 0.01])).first()["total_volume"] == -3000000000.06


@pytest.mark.parametrize(("data", "reason"), [
    (json.dumps(GOOD), None),
    (f" {json.dumps(GOOD)}\n", None),
    (json.dumps(GOOD) + " garbage", "malformed_json"),
    (json.dumps(GOOD) * 2, "malformed_json"),
    (f"{json.dumps(GOOD)}, {json.dumps(GOOD)}", "malformed_json"),
    (json.dumps(GOOD) + "]", "malformed_json"),
    (json.dumps(GOOD) + "] garbage", "malformed_json"),
    (json.dumps(GOOD) + ",{}]", "malformed_json"),
    (json.dumps(GOOD) + ',{"user_id":"1"}', "malformed_json"),
    ("", "malformed_json"),
    (json.dumps(GOOD | {"transaction_id": 123, "amount": float("nan")}), "missing_id"),
    (json.dumps(GOOD | {"transaction_id": "123", "amount": float("nan")}), "bad_amount"),
    (json.dumps(GOOD | {"transaction_id": float("nan")}), "missing_id"),
    (json.dumps(GOOD | {"transaction_id": "NaN"}), None),
    (json.dumps(GOOD | {"transaction_id": "true", "extra": 10 ** 30}), None),
    (json.dumps(GOOD | {"transaction_id": 123}), "missing_id"),
    (json.dumps(GOOD | {"transaction_id": True}), "missing_id"),
    (json.dumps(GOOD | {"transaction_id": "123"}), None),
    (json.dumps(GOOD | {"amount": "12.5\n"}), "bad_amount"),
    (json.dumps(GOOD | {"timestamp": GOOD["timestamp"] + "\n"}), "bad_timestamp"),
])
def test_payloads_with_something_extra(spark, data, reason):
    row = {"data": data, "message_id": "1", "publish_time": utc(2026, 3, 1, 10)}
    bronze = spark.createDataFrame([tuple(row.get(c) for c in BRONZE.fieldNames())], BRONZE)
    assert [r.reason for r in parsing.quarantine_bronze(bronze).collect()] == ([reason] if reason else [])


def test_estimates_below_100_users_are_exact(spark):
    pairs = spark.range(400).select(F.col("id").alias("h"), F.explode(F.sequence(F.lit(1), 50 + F.col("id") % 50)).alias("u"))
    silver = pairs.select(F.timestamp_seconds(F.col("h") * 3600).alias("transaction_timestamp"), F.lit(0.9).alias("risk_score"),
                          F.concat_ws("-", "h", "u").alias("user_id"))
    exact = aggregates.hourly_high_risk_users(silver)
    assert aggregates.hourly_high_risk_users_approx(silver).exceptAll(exact).count() == 0


def test_gold_load_reads_silver_once(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    frame = build_fraud_metrics(jobs.table(spark, root, "silver_history"), jobs.table(spark, root, "fraud_hours_prior"), jobs.MONTH_END_RUN)
    plan = frame._jdf.queryExecution().executedPlan().toString()
    assert plan.count("silver_history.parquet") == 1


def test_refresh_reaches_both_gold_tables(spark, tmp_path):
    wh = Warehouse.create(spark, str(tmp_path / "wh"))
    at = utc(2026, 3, 1, 12)
    for layer in ("bronze", "silver", "quarantine"):
        wh.ensure(layer)
    wh.append(silver_rows(spark, [1.0]), "silver")
    passes.run_pass(spark, wh, at)
    wh.append(silver_rows(spark, [2.0, 3.0]), "silver")
    passes.run_pass(spark, wh, at, policy="refresh")
    assert wh.read("fraud_metrics").first()["total_transactions"] == 3
    assert [r.transaction_count for r in wh.read("merchant_analytics").collect()] == [3]
