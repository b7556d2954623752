"""Outage recovery and corrections: what changes, what stays, and that a second run finds nothing."""

import tempfile

import pytest
from pyspark.sql import functions as F

from helpers import bag, boundary_bronze, bronze_frame, payload, utc
from txnflow import jobs
from txnflow.plans import gold, recovery
from txnflow.plans.passes import run_incremental_pass
from txnflow.schemas import FRAUD_METRICS
from txnflow.sources.warehouse import Warehouse

AS_OF = utc(2024, 1, 16)
TABLES = ("silver", "fraud_metrics", "merchant_analytics", "quarantine")


@pytest.fixture(params=["stored", "continued"])
def loaded(spark, request):
    """A loaded warehouse, and one that only continues its tables."""
    wh = Warehouse.create(spark, tempfile.mkdtemp(prefix="wh-") + "/wh")
    wh.append(boundary_bronze(spark), "bronze")
    run_incremental_pass(spark, wh, AS_OF, silver_lookback="2 days", gold_lookback="2 days")
    if request.param == "continued":
        wh = Warehouse.create(spark, tempfile.mkdtemp(prefix="wh-") + "/wh", {t: wh.read(t) for t in ("bronze", *TABLES)})
    return wh


def contents(wh):
    return {t: bag(wh.read(t).collect()) for t in TABLES}


def gold_matches_silver(wh):
    silver = wh.read("silver")
    return bag(wh.read("fraud_metrics").collect()) == bag(gold.rebuild_fraud_metrics(silver).collect()) \
        and bag(wh.read("merchant_analytics").collect()) == bag(gold.rebuild_merchant_analytics(silver).collect())


def test_recovery_touches_only_hours_that_got_rows_back(spark, loaded):
    late, bad = utc(2024, 1, 15, 15, 20), utc(2024, 1, 12, 9)
    loaded.append(bronze_frame(spark, [
        (payload("n1", "u9", 10.0, "Apple", late, True), "m1", late), (payload("n1", "u9", 10.0, "Apple", late, True), "m2", late),
        (payload("n2", "u9", 5.0, "Apple", bad, False), "m3", bad), (payload("n3", "u9", "x", "Apple", bad, False), "m4", bad)]), "bronze")
    before = contents(loaded)
    got = {r.metric_timestamp.hour: r for r in recovery.recover_missed_hours(spark, loaded, AS_OF).collect()}
    assert {h: (r.total_transactions, r.recovered_transactions, r.was_stored) for h, r in got.items()} == {15: (5, 2, True), 9: (1, 1, False)}
    after = contents(loaded)
    assert gold_matches_silver(loaded) and loaded.read("silver").count() == 13
    kept = [r for r in before["fraud_metrics"] if r[0].hour == 14]
    assert kept and all(r in after["fraud_metrics"] for r in kept)
    assert [r.message_id for r in loaded.read("quarantine").collect()] == ["m4"]
    assert recovery.recover_missed_hours(spark, loaded, AS_OF).count() == 0
    assert contents(loaded) == after


def test_correction_moves_a_transaction_to_another_day(spark, loaded):
    others = bag(loaded.read("silver").where("transaction_id <> 't08'").collect())
    moved, sent = utc(2024, 1, 17, 3), utc(2024, 1, 17, 4)
    old = [r for r in loaded.read("bronze").where("message_id = 'm-t08'").collect()][0]
    loaded.append(bronze_frame(spark, [(payload("t08", "u1", 16.5, "Steam", moved, True), "m5", sent),
                                       (old.data, "m6", utc(2024, 1, 18)),  # the old values again: no new version
                                       (payload("unknown", "u1", 1.0, "Steam", moved, True), "m7", sent)]), "bronze")
    got = recovery.apply_corrections(spark, loaded, AS_OF).collect()
    assert [(r.transaction_id, r.amount, r.merchant_category, r.replaced_rows) for r in got] == [("t08", 16.5, "E-commerce", 1)]
    silver = loaded.read("silver")
    assert bag(silver.where("transaction_id <> 't08'").collect()) == others and silver.count() == 10
    assert gold_matches_silver(loaded)
    after = contents(loaded)
    assert recovery.apply_corrections(spark, loaded, AS_OF).count() == 0
    assert contents(loaded) == after


def test_day_that_a_correction_empties_stays_empty(spark, loaded):
    day = utc(2024, 1, 9, 8)
    loaded.append(bronze_frame(spark, [(payload("e1", "u1", 1.0, "Steam", day, False), "m1", day)]), "bronze")
    recovery.recover_missed_hours(spark, loaded, AS_OF)
    assert loaded.read("silver").count() == 11 and loaded.read("fraud_metrics").count() == 3
    loaded.append(bronze_frame(spark, [(payload("e1", "u1", 1.0, "Steam", utc(2024, 1, 15, 14), False), "m2", AS_OF)]), "bronze")
    assert recovery.apply_corrections(spark, loaded, AS_OF).count() == 1
    assert loaded.read("silver").count() == 11 and loaded.read("fraud_metrics").count() == 2 and gold_matches_silver(loaded)


def test_repairs_of_the_stored_tables_are_complete(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    wh = jobs.continued_warehouse(spark, root, "repairs")
    frozen = bag(wh.read("fraud_metrics").collect())
    hours = recovery.recover_missed_hours(spark, wh, jobs.MONTH_END_RUN).cache()
    assert hours.agg(F.sum("recovered_transactions")).first()[0] == wh.written("silver").count() > 0
    touched = {r.metric_timestamp for r in hours.collect()}
    now = wh.read("fraud_metrics")
    untouched = now.where(~F.col("metric_timestamp").isin(list(touched)))
    assert bag(untouched.collect()) <= frozen
    assert bag(now.join(hours, "metric_timestamp", "left_semi").collect()) == bag(hours.select(FRAUD_METRICS.fieldNames()).collect())
    corrected = recovery.apply_corrections(spark, wh, jobs.MONTH_END_RUN)
    assert corrected.count() > 0 and recovery.apply_corrections(spark, wh, jobs.MONTH_END_RUN).count() == 0
    assert recovery.recover_missed_hours(spark, wh, jobs.MONTH_END_RUN).count() == 0
