"""Job entry points over a folder of stored tables.

Each job takes a session and the folder that holds the tables as
``<name>.parquet`` (``bronze_messages``, ``inbound_messages``, ``bronze_typed``,
``silver_history``, ``fraud_hours_prior``, ``merchant_hours_prior``), and
returns its result as a DataFrame. Jobs that write (the passes, the streams,
retention) work in a fresh warehouse under the session's checkpoint folder,
loaded from those tables, and return what they wrote.

Run times are explicit: the jobs replay the month-end close pass at
:data:`MONTH_END_RUN` and the midday checks at :data:`MIDDAY_RUN`, so their
results do not depend on the wall clock.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from txnflow import schemas as S
from txnflow.functions import rules as R
from txnflow.functions import timefeatures as TF
from txnflow.functions.columns import instant_literal
from txnflow.operators import aggregates as A
from txnflow.operators import audits, history, parsing, reports
from txnflow.operators import filters as FL
from txnflow.operators import joins as J
from txnflow.operators.enrich import distinct_categories
from txnflow.plans import gold as G
from txnflow.plans import erasure, passes, recovery, scoring, upgrade
from txnflow.plans import silver as SV
from txnflow.session import fresh_folder, prepare
from txnflow.sources import messages as M
from txnflow.sources.warehouse import Warehouse, read_table

# Run time of the month-end close pass the jobs replay.
MONTH_END_RUN = "2026-03-31T00:00:00Z"
# Run time of the midday checks on the day before.
MIDDAY_RUN = "2026-03-30T12:00:00Z"
# Customer whose erasure is replayed.
ERASED_USER = "cust_0000000001"
# Subscription that lands the current broker backlog.
LANDING_SUBSCRIPTION = "projects/ledgerline-sbx/subscriptions/txn-landing-v2"

TABLES = {
    "bronze_messages": S.BRONZE,
    "inbound_messages": S.INBOUND,
    "bronze_typed": S.TYPED_BRONZE,
    "silver_history": S.SILVER,
    "fraud_hours_prior": S.FRAUD_METRICS,
    "merchant_hours_prior": S.MERCHANT_ANALYTICS,
}


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A stored table of ``root`` with its declared schema (empty when absent)."""
    prepare(spark)
    return read_table(spark, f"{root.rstrip('/')}/{name}.parquet", TABLES[name])


def _silver(spark, root):
    return table(spark, root, "silver_history")


def _bronze(spark, root):
    return table(spark, root, "bronze_messages")


def _typed(spark, root):
    return table(spark, root, "bronze_typed")


# Warehouse layer -> the stored table that continues it.
LAYERS = {"bronze": "bronze_messages", "typed_bronze": "bronze_typed", "silver": "silver_history", "fraud_metrics": "fraud_hours_prior",
          "merchant_analytics": "merchant_hours_prior"}


def continued_warehouse(spark: SparkSession, root: str, label: str) -> Warehouse:
    """A fresh warehouse on top of the stored tables, which are read in place and not changed."""
    return Warehouse.create(spark, fresh_folder(spark, label), {layer: table(spark, root, name) for layer, name in LAYERS.items()})


def _appended(spark: SparkSession, root: str, rows: DataFrame, layer: str) -> DataFrame:
    """``rows`` appended to a layer on top of the stored tables, as they were stored."""
    wh = continued_warehouse(spark, root, layer)
    wh.append(rows, layer)
    return wh.written(layer)


def _loaded_silver(spark: SparkSession, root: str, load: SV.SilverLoad) -> DataFrame:
    """The silver rows of a load, stored together with the messages it set aside."""
    wh = continued_warehouse(spark, root, "silver-load")
    passes.store_silver(wh, load)
    return wh.written("silver")


# ---- hourly aggregates over silver -------------------------------------------------------


def hourly_totals_job(spark: SparkSession, root: str) -> DataFrame:
    """Count, volume and mean amount per hour of silver."""
    return A.hourly_totals(_silver(spark, root))


def hourly_fraud_rate_job(spark: SparkSession, root: str) -> DataFrame:
    """Flagged count and share per hour of silver."""
    return A.hourly_fraud_rate(_silver(spark, root))


def hourly_fraud_amounts_job(spark: SparkSession, root: str) -> DataFrame:
    """Flagged volume and mean per hour of silver."""
    return A.hourly_fraud_amounts(_silver(spark, root))


def hourly_merchant_counts_job(spark: SparkSession, root: str) -> DataFrame:
    """Transactions per hour and merchant."""
    return A.hourly_merchant_counts(_silver(spark, root))


def hourly_high_risk_users_job(spark: SparkSession, root: str) -> DataFrame:
    """Exact distinct high-risk users per hour."""
    return A.hourly_high_risk_users(_silver(spark, root))


def high_risk_users_approx_job(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct high-risk users per hour (HyperLogLog++)."""
    return A.hourly_high_risk_users_approx(_silver(spark, root))


def merchant_hourly_stats_job(spark: SparkSession, root: str) -> DataFrame:
    """Per merchant, category and hour metrics."""
    return A.merchant_hourly_stats(_silver(spark, root))


def hourly_category_metrics_job(spark: SparkSession, root: str) -> DataFrame:
    """Per merchant category and hour metrics."""
    return A.category_hourly_stats(_silver(spark, root))


def user_hourly_velocity_job(spark: SparkSession, root: str) -> DataFrame:
    """Users with more than two transactions in an hour."""
    return A.user_hourly_velocity(_silver(spark, root), 2)


def user_history_signals_job(spark: SparkSession, root: str) -> DataFrame:
    """What each user had done before each of their transactions."""
    return history.user_history_signals(_silver(spark, root))


def merchant_fraud_alerts_job(spark: SparkSession, root: str) -> DataFrame:
    """Merchant-hours with a flagged share far above the merchant's own usual level."""
    return history.merchant_fraud_alerts(table(spark, root, "merchant_hours_prior"))


def top_merchant_per_hour_job(spark: SparkSession, root: str) -> DataFrame:
    """Busiest merchant of each hour."""
    return A.top_merchant_per_hour(_silver(spark, root))


def attach_top_merchant_job(spark: SparkSession, root: str) -> DataFrame:
    """Hourly totals with the top merchant joined on."""
    silver = _silver(spark, root)
    return J.attach_top_merchant(A.hourly_totals(silver), A.top_merchant_per_hour(silver))


def attach_high_risk_users_job(spark: SparkSession, root: str) -> DataFrame:
    """Hourly transaction counts with the high-risk user count joined on (0 where none)."""
    silver = _silver(spark, root)
    totals = A.hourly_totals(silver).select(A.HOUR, "total_transactions")
    return J.attach_high_risk_users(totals, A.hourly_high_risk_users(silver))


# ---- gold loads --------------------------------------------------------------------------


def build_fraud_metrics_job(spark: SparkSession, root: str) -> DataFrame:
    """New hourly risk rows for the last day before the month-end run, for hours not yet stored."""
    new = G.build_fraud_metrics(_silver(spark, root), table(spark, root, "fraud_hours_prior"), MONTH_END_RUN)
    return _appended(spark, root, new, "fraud_metrics")


def build_merchant_analytics_job(spark: SparkSession, root: str) -> DataFrame:
    """New merchant-hour rows for the last day before the month-end run, for pairs not yet stored."""
    new = G.build_merchant_analytics(_silver(spark, root), table(spark, root, "merchant_hours_prior"), MONTH_END_RUN)
    return _appended(spark, root, new, "merchant_analytics")


def rebuild_fraud_metrics_job(spark: SparkSession, root: str) -> DataFrame:
    """Hourly risk rows over all of silver."""
    return G.rebuild_fraud_metrics(_silver(spark, root))


def rebuild_merchant_analytics_job(spark: SparkSession, root: str) -> DataFrame:
    """Merchant-hour rows over all of silver."""
    return G.rebuild_merchant_analytics(_silver(spark, root))


def exclude_known_hours_job(spark: SparkSession, root: str) -> DataFrame:
    """Rebuilt hourly rows for hours the stored table lacks."""
    return J.exclude_known_hours(G.rebuild_fraud_metrics(_silver(spark, root)),
                                 table(spark, root, "fraud_hours_prior"))


def exclude_known_merchant_hours_job(spark: SparkSession, root: str) -> DataFrame:
    """Rebuilt merchant-hour rows for (merchant, hour) pairs the stored table lacks."""
    return J.exclude_known_merchant_hours(G.rebuild_merchant_analytics(_silver(spark, root)),
                                          table(spark, root, "merchant_hours_prior"))


def merge_gold_job(spark: SparkSession, root: str) -> DataFrame:
    """First-write merge of rebuilt hourly rows into the stored table."""
    return G.merge_gold(G.rebuild_fraud_metrics(_silver(spark, root)), table(spark, root, "fraud_hours_prior"))


def merge_gold_refresh_job(spark: SparkSession, root: str) -> DataFrame:
    """Refresh merge: rebuilt hourly rows replace stored ones."""
    return G.merge_gold(G.rebuild_fraud_metrics(_silver(spark, root)), table(spark, root, "fraud_hours_prior"),
                        policy="refresh")


# ---- filters -----------------------------------------------------------------------------


def published_since_job(spark: SparkSession, root: str) -> DataFrame:
    """Bronze published in the hour before the midday run."""
    return FL.published_since(_bronze(spark, root), MIDDAY_RUN, "1 hour")


def occurred_since_job(spark: SparkSession, root: str) -> DataFrame:
    """Silver events in the day before the midday run."""
    return FL.occurred_since(_silver(spark, root), MIDDAY_RUN, "24 hours")


def high_risk_only_job(spark: SparkSession, root: str) -> DataFrame:
    """Silver rows at or above the high-risk threshold."""
    return FL.high_risk_only(_silver(spark, root))


def drop_missing_id_job(spark: SparkSession, root: str) -> DataFrame:
    """Bronze messages whose payload carries an id, with the id."""
    return parsing.drop_missing_id(_bronze(spark, root))


def apply_retention_job(spark: SparkSession, root: str) -> DataFrame:
    """Bronze after expiring day partitions older than one day at the midday run.

    Bronze is loaded into a fresh warehouse in day partitions; the expired
    partition folders are removed there and the remaining rows are returned.
    """
    wh = Warehouse.create(spark, fresh_folder(spark, "retention"))
    wh.import_table(_bronze(spark, root), "bronze")
    wh.expire_days("bronze", MIDDAY_RUN, "1 day")
    return wh.read("bronze")


# ---- parsing and silver ------------------------------------------------------------------


def parse_transactions_job(spark: SparkSession, root: str) -> DataFrame:
    """Typed transactions of every usable bronze message."""
    return parsing.parse_transactions(_bronze(spark, root), on_error="quarantine")


def quarantine_bronze_job(spark: SparkSession, root: str) -> DataFrame:
    """Every unusable bronze message with its reason."""
    return _appended(spark, root, parsing.quarantine_bronze(_bronze(spark, root)), "quarantine")


def quarantine_reason_counts_job(spark: SparkSession, root: str) -> DataFrame:
    """Quarantined messages per publish date and reason."""
    return audits.quarantine_reason_counts(parsing.quarantine_bronze(_bronze(spark, root)))


def exclude_known_transactions_job(spark: SparkSession, root: str) -> DataFrame:
    """Parsed deliveries whose id silver does not hold.

    The input is all of bronze, so the join sort-merges without first counting
    the new ids (counting would parse every payload twice).
    """
    tx = parsing.parse_transactions(_bronze(spark, root), on_error="quarantine")
    return J.exclude_known_transactions(tx, _silver(spark, root).select("transaction_id"), broadcast_limit=0)


def build_silver_job(spark: SparkSession, root: str) -> DataFrame:
    """New silver rows of the month-end run (1-hour look-back, invalid rows set aside)."""
    return _loaded_silver(spark, root, SV.build_silver(
        _bronze(spark, root), _silver(spark, root), MONTH_END_RUN, "1 hour", on_error="quarantine", settle=True))


def build_silver_dedupe_batch_job(spark: SparkSession, root: str) -> DataFrame:
    """As the month-end silver load, keeping one delivery per new id."""
    return _loaded_silver(spark, root, SV.build_silver(
        _bronze(spark, root), _silver(spark, root), MONTH_END_RUN, "1 hour", dedupe_batch=True, on_error="quarantine", settle=True))


def backfill_silver_job(spark: SparkSession, root: str) -> DataFrame:
    """Catch-up silver rows over all of bronze."""
    return _loaded_silver(spark, root, SV.backfill_silver(_bronze(spark, root), _silver(spark, root), MONTH_END_RUN, settle=True))


def build_silver_typed_job(spark: SparkSession, root: str) -> DataFrame:
    """Silver rows from typed bronze under the older category rules."""
    return _loaded_silver(spark, root, SV.build_silver_typed(_typed(spark, root), _silver(spark, root), MONTH_END_RUN))


def check_silver_required_job(spark: SparkSession, root: str) -> DataFrame:
    """Silver rows with a null required column, naming the first such column."""
    return S.required_violations(_silver(spark, root), "silver")


def bronze_accounting_job(spark: SparkSession, root: str) -> DataFrame:
    """Outcome counts of the deliveries in the month-end run's look-back."""
    return audits.bronze_accounting(_bronze(spark, root), _silver(spark, root), MONTH_END_RUN, "1 hour")


def missing_from_silver_job(spark: SparkSession, root: str) -> DataFrame:
    """Valid bronze transactions silver never loaded."""
    return audits.missing_from_silver(_bronze(spark, root), _silver(spark, root))


def redelivered_transactions_job(spark: SparkSession, root: str) -> DataFrame:
    """Ids delivered more than once."""
    return audits.redelivered_transactions(_bronze(spark, root))


def late_deliveries_job(spark: SparkSession, root: str) -> DataFrame:
    """How late valid bronze deliveries arrive, per publish date and lateness band."""
    return audits.late_deliveries(_bronze(spark, root))


def stale_gold_hours_job(spark: SparkSession, root: str) -> DataFrame:
    """Stored hours whose counts differ from silver today."""
    return audits.stale_gold_hours(table(spark, root, "fraud_hours_prior"),
                                   A.hourly_fraud_rate(_silver(spark, root)))


def gold_reconciliation_job(spark: SparkSession, root: str) -> DataFrame:
    """Hours where the stored hourly and merchant tables disagree on counts."""
    return audits.gold_reconciliation(table(spark, root, "fraud_hours_prior"),
                                      table(spark, root, "merchant_hours_prior"))


def quarantine_replay_job(spark: SparkSession, root: str) -> DataFrame:
    """Quarantined messages under a rule that reads more forms of event times."""
    return audits.quarantine_replay(_bronze(spark, root), _silver(spark, root))


def data_quality_report_job(spark: SparkSession, root: str) -> DataFrame:
    """Rows of stored silver and gold that break a rule the loads should have kept."""
    return audits.silver_quality(_silver(spark, root), "silver_history").unionAll(
        audits.rate_quality(table(spark, root, "fraud_hours_prior"), "fraud_transactions", "total_transactions",
                            "fraud_hours_prior")
    ).unionAll(
        audits.rate_quality(table(spark, root, "merchant_hours_prior"), "fraud_count", "transaction_count",
                            "merchant_hours_prior"))


# ---- wire format and landing -------------------------------------------------------------


def to_bronze_job(spark: SparkSession, root: str) -> DataFrame:
    """The broker backlog as bronze rows of the current landing subscription."""
    return M.to_bronze(table(spark, root, "inbound_messages"), LANDING_SUBSCRIPTION)


def to_typed_bronze_job(spark: SparkSession, root: str) -> DataFrame:
    """Bronze in the older typed form."""
    return M.to_typed_bronze(_bronze(spark, root))


def encode_messages_job(spark: SparkSession, root: str) -> DataFrame:
    """Typed bronze rows serialised to the wire format."""
    return M.encode_messages(_typed(spark, root))


# ---- column rules over typed bronze ------------------------------------------------------


def categorize_merchant_job(spark: SparkSession, root: str) -> DataFrame:
    """Category of each distinct merchant text among parsed bronze transactions."""
    return distinct_categories(parsing.parse_transactions(_bronze(spark, root), on_error="quarantine"))


def categorize_merchant_legacy_job(spark: SparkSession, root: str) -> DataFrame:
    """Category of each distinct merchant in typed bronze under the older rules."""
    return distinct_categories(_typed(spark, root), R.LEGACY_MERCHANT_CATEGORIES)


def score_risk_job(spark: SparkSession, root: str) -> DataFrame:
    """Risk score of each typed bronze row."""
    t = _typed(spark, root)
    return t.select("message_id", "transaction_id", "amount", "is_fraud_candidate",
                    R.score_risk("is_fraud_candidate", "amount").alias("risk_score"))


def bucket_amount_job(spark: SparkSession, root: str) -> DataFrame:
    """Amount band of each typed bronze row."""
    t = _typed(spark, root)
    return t.select("message_id", "transaction_id", "amount", R.bucket_amount("amount").alias("amount_bucket"))


def add_time_features_job(spark: SparkSession, root: str) -> DataFrame:
    """UTC hour of day and weekday of each typed bronze row's event time."""
    t = _typed(spark, root)
    return t.select("message_id", "transaction_id", "timestamp",
                    TF.hour_of_day("timestamp").alias("hour_of_day"), TF.day_of_week("timestamp").alias("day_of_week"))


def stamp_ingestion_job(spark: SparkSession, root: str) -> DataFrame:
    """Each typed bronze row stamped with the month-end run time."""
    t = _typed(spark, root)
    return t.select("message_id", "transaction_id", instant_literal(MONTH_END_RUN).alias("ingestion_timestamp"))


# ---- reports -----------------------------------------------------------------------------


def layer_row_counts_job(spark: SparkSession, root: str) -> DataFrame:
    """Row count of each stored layer."""
    return reports.layer_row_counts(spark, {
        "bronze": _bronze(spark, root),
        "silver": _silver(spark, root),
        "fraud_metrics": table(spark, root, "fraud_hours_prior"),
        "merchant_analytics": table(spark, root, "merchant_hours_prior"),
    })


def ingest_throughput_job(spark: SparkSession, root: str) -> DataFrame:
    """Bronze messages per minute of publish time."""
    return A.ingest_throughput(_bronze(spark, root), "1 minute")


def preview_job(spark: SparkSession, root: str) -> DataFrame:
    """The first five silver rows by event time, then id."""
    return reports.preview(_silver(spark, root), 5, ["transaction_timestamp", "transaction_id"])


def fraud_rate_series_job(spark: SparkSession, root: str) -> DataFrame:
    """Stored fraud rate by hour, oldest first."""
    return reports.fraud_rate_series(table(spark, root, "fraud_hours_prior"))


def volume_scorecard_job(spark: SparkSession, root: str) -> DataFrame:
    """Summed transactions and volume of the stored hourly table."""
    return reports.volume_scorecard(table(spark, root, "fraud_hours_prior"))


def top_merchants_by_volume_job(spark: SparkSession, root: str) -> DataFrame:
    """The ten merchants with the largest stored volume."""
    return reports.top_merchants_by_volume(table(spark, root, "merchant_hours_prior"), 10)


def fraud_distribution_job(spark: SparkSession, root: str) -> DataFrame:
    """Flagged against legitimate transactions in the stored hourly table."""
    return reports.fraud_distribution(table(spark, root, "fraud_hours_prior"))


def hourly_metrics_table_job(spark: SparkSession, root: str) -> DataFrame:
    """The 24 latest stored hourly rows, newest first."""
    return reports.hourly_metrics_table(table(spark, root, "fraud_hours_prior"), 24)


# ---- passes ------------------------------------------------------------------------------


def run_incremental_pass_job(spark: SparkSession, root: str) -> DataFrame:
    """The month-end pass over the stored tables; rows appended per layer."""
    wh = continued_warehouse(spark, root, "incremental-pass")
    return passes.run_incremental_pass(spark, wh, MONTH_END_RUN)


def run_refresh_pass_job(spark: SparkSession, root: str) -> DataFrame:
    """The month-end refresh of the hourly table; the whole table after the pass."""
    wh = continued_warehouse(spark, root, "refresh-pass")
    return passes.run_refresh_pass(spark, wh, MONTH_END_RUN)


def refresh_merchant_analytics_job(spark: SparkSession, root: str) -> DataFrame:
    """The month-end refresh of the merchant table; the whole table after the pass."""
    wh = continued_warehouse(spark, root, "merchant-refresh")
    return passes.refresh_merchant_analytics(spark, wh, MONTH_END_RUN)


def reenrich_silver_job(spark: SparkSession, root: str) -> DataFrame:
    """Stored silver brought up to the current rules; the whole table after it."""
    wh = continued_warehouse(spark, root, "reenrich")
    return passes.reenrich_silver(spark, wh)


def recover_missed_hours_job(spark: SparkSession, root: str) -> DataFrame:
    """Hours that got back transactions which silver had missed, as now stored."""
    return recovery.recover_missed_hours(spark, continued_warehouse(spark, root, "recovery"), MONTH_END_RUN)


def apply_corrections_job(spark: SparkSession, root: str) -> DataFrame:
    """Silver rows of transactions that were sent again with other values."""
    return recovery.apply_corrections(spark, continued_warehouse(spark, root, "corrections"), MONTH_END_RUN)


def upgrade_warehouse_job(spark: SparkSession, root: str) -> DataFrame:
    """The hourly risk table after both landing forms and stored silver were brought into one silver table."""
    return upgrade.upgrade_warehouse(spark, continued_warehouse(spark, root, "upgrade"), MONTH_END_RUN)


def erase_user_job(spark: SparkSession, root: str) -> DataFrame:
    """Rows removed and kept per table and day when the busiest customer asks to be forgotten."""
    wh = continued_warehouse(spark, root, "erasure")
    wh.append(parsing.quarantine_bronze(_bronze(spark, root)), "quarantine")
    removed = erasure.erase_users(spark, wh, [ERASED_USER]).where("layer <> 'quarantine'")
    return removed.replace(LAYERS, subset="layer").withColumnRenamed("layer", "table_name")


def learned_fraud_scores_job(spark: SparkSession, root: str) -> DataFrame:
    """Fraud probability of every usable message of the broker backlog, whatever flag it carries."""
    model = scoring.learn_fraud_model(_silver(spark, root), f"{fresh_folder(spark, 'fraud-model')}/model")
    backlog = M.to_bronze(table(spark, root, "inbound_messages"), LANDING_SUBSCRIPTION)
    return model.score(scoring.unflagged_transactions(backlog)).select("message_id", "transaction_id", "fraud_probability")
