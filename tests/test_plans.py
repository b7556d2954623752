"""Physical plan checks: no Python in the hot path, filters reach the scan, one scan of silver."""

import pytest

from txnflow import jobs
from txnflow.operators.joins import exclude_known
from txnflow.operators.parsing import quarantine_bronze
from txnflow.plans.gold import build_fraud_metrics


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def sf(data_dir):
    return f"{data_dir}/sf0.01"


@pytest.mark.parametrize("frame", [
    jobs.parse_transactions_job, jobs.merchant_hourly_stats_job, jobs.rebuild_fraud_metrics_job,
    lambda spark, sf: quarantine_bronze(jobs.table(spark, sf, "bronze_messages")),
    lambda spark, sf: build_fraud_metrics(jobs.table(spark, sf, "silver_history"), jobs.table(spark, sf, "fraud_hours_prior"), jobs.MONTH_END_RUN),
])
def test_no_python_udf(spark, sf, frame):
    text = plan(frame(spark, sf))
    assert "FileScan parquet" in text and "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_time_filter_reaches_scan(spark, sf):
    df = build_fraud_metrics(jobs.table(spark, sf, "silver_history"), None, jobs.MONTH_END_RUN)
    text = plan(df)
    assert "PushedFilters: [IsNotNull(transaction_timestamp), GreaterThanOrEqual(transaction_timestamp" in text


def test_flagship_scans_silver_once(spark, sf):
    df = build_fraud_metrics(jobs.table(spark, sf, "silver_history"), None, jobs.MONTH_END_RUN)
    assert plan(df).count("FileScan parquet") == 1


def test_scan_reads_only_needed_columns(spark, sf):
    df = build_fraud_metrics(jobs.table(spark, sf, "silver_history"), None, jobs.MONTH_END_RUN)
    text = plan(df)
    read_schema = text[text.index("ReadSchema: struct<"):].split(">", 1)[0]
    assert "ingestion_timestamp" not in read_schema and "amount_bucket" not in read_schema


def test_lookback_prunes_day_partitions(spark, sf):
    import tempfile

    from txnflow.operators.filters import published_since
    from txnflow.sources.warehouse import Warehouse

    wh = Warehouse.create(spark, tempfile.mkdtemp(prefix="wh-") + "/wh")
    wh.import_table(jobs.table(spark, sf, "bronze_messages"), "bronze")
    text = plan(published_since(wh.read("bronze", with_partition=True), jobs.MIDDAY_RUN, "1 hour"))
    assert "PartitionFilters: [isnotnull(publish_date" in text and "publish_date#" in text
    assert "PushedFilters: [IsNotNull(publish_time), GreaterThan(publish_time" in text


def test_aggregates_combine_before_the_shuffle(spark, sf):
    from txnflow.operators.aggregates import merchant_hourly_stats

    for df in (build_fraud_metrics(jobs.table(spark, sf, "silver_history"), None, jobs.MONTH_END_RUN),
               merchant_hourly_stats(jobs.table(spark, sf, "silver_history"))):
        text = plan(df)
        first_exchange = text.index("Exchange hashpartitioning")
        assert "partial_count" in text[first_exchange:], "a partial aggregate must run below the first shuffle"


def test_large_anti_join_gathers_no_keys(spark):
    new, known = (spark.range(n).selectExpr("cast(id as string) as transaction_id") for n in (300_000, 10))
    text = plan(exclude_known(new, known.hint("merge"), ["transaction_id"]))
    assert "SortMergeJoin" in text and "Broadcast" not in text
