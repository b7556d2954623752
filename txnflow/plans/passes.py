"""Scheduled passes over a warehouse: bronze to silver to both gold tables, and the gold refresh.

A pass resolves its run time once and runs its loads in order, so gold always
sees the silver rows appended by the same pass. Every load result is
checkpointed to the shared checkpoint folder before it is counted and written:
the count and the write then read the same materialised rows instead of
recomputing the load, and a lost executor cannot make them disagree.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txnflow.functions.columns import parse_instant
from txnflow.plans.gold import (
    FRAUD_KEYS,
    MERCHANT_KEYS,
    POLICIES,
    build_fraud_metrics,
    build_merchant_analytics,
    refresh_cutoff,
    refreshed_days,
)
from txnflow.plans.silver import SilverLoad, build_silver
from txnflow.session import checkpoint_root, prepare
from txnflow.sources.idindex import append_ids, catch_up, id_index
from txnflow.sources.warehouse import PARTITIONING, Warehouse
from txnflow.operators.aggregates import hourly_fraud_metrics, merchant_hourly_stats
from txnflow.operators.enrich import DERIVED, outdated, with_rules
from txnflow.operators.filters import occurred_since
from txnflow.operators.joins import exclude_known
from txnflow.schemas import FRAUD_METRICS, MERCHANT_ANALYTICS, SILVER

APPENDED = T.StructType([T.StructField("layer", T.StringType()), T.StructField("rows_appended", T.LongType())])


def materialise(df: DataFrame) -> DataFrame:
    """A reliable checkpoint of ``df`` in the shared checkpoint folder (lineage cut, survives executor loss)."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def _append_counted(wh: Warehouse, df: DataFrame, layer: str) -> int:
    rows = materialise(df)
    n = rows.count()
    if n:
        wh.append(rows, layer)
    return n


def store_silver(wh: Warehouse, load: SilverLoad) -> None:
    """Append a load's rows to silver, and to quarantine the messages it set aside, each message id once."""
    wh.append(exclude_known(load.quarantine, wh.read("quarantine"), ["message_id"]), "quarantine")
    wh.append(load.rows, "silver")


def run_incremental_pass(
    spark: SparkSession,
    wh: Warehouse,
    as_of=None,
    silver_lookback: str = "1 hour",
    gold_lookback: str = "24 hours",
    on_error: str = "quarantine",
    dedupe_batch: bool = False,
    id_table: str | None = None,
) -> DataFrame:
    """One pass under the first-write rule; returns rows appended per layer (silver, fraud_metrics, merchant_analytics).

    Missing tables are created empty with their schemas first, so a pass over
    an empty bronze leaves every table present and reports zeros. Rejected
    messages go to the quarantine layer, once per message id. ``id_table`` names
    a bucketed index of silver's ids (:mod:`txnflow.sources.idindex`); the load
    checks new ids against it and adds the ids it loads.
    """
    prepare(spark)
    as_of = parse_instant(as_of)
    for layer in ("bronze", "silver", "fraud_metrics", "merchant_analytics", "quarantine"):
        wh.ensure(layer)

    if id_table:
        checkpoint_root(spark)
        catch_up(wh.read("silver"), id_table)
    known = id_index(spark, id_table) if id_table else wh.read("silver")
    load = build_silver(
        wh.read("bronze", with_partition=True), known, as_of, silver_lookback,
        dedupe_batch=dedupe_batch, on_error=on_error, persist=True,
    )
    try:
        rows = materialise(load.rows)
        n_silver = rows.count()
        if n_silver:
            wh.append(rows, "silver")
            if id_table:
                append_ids(rows, id_table)
        if on_error == "quarantine":
            # A message already set aside by an earlier pass is not set aside again.
            rejects = exclude_known(load.quarantine, wh.read("quarantine"), ["message_id"])
            _append_counted(wh, rejects, "quarantine")
    finally:
        load.release()

    silver = wh.read("silver", with_partition=True)
    n_fraud = _append_counted(wh, build_fraud_metrics(silver, wh.read("fraud_metrics"), as_of, gold_lookback),
                              "fraud_metrics")
    n_merchant = _append_counted(
        wh, build_merchant_analytics(silver, wh.read("merchant_analytics"), as_of, gold_lookback),
        "merchant_analytics",
    )
    counts = [("silver", n_silver), ("fraud_metrics", n_fraud), ("merchant_analytics", n_merchant)]
    return spark.createDataFrame(counts, APPENDED)


def run_refresh_pass(spark: SparkSession, wh: Warehouse, as_of=None, lookback: str = "24 hours") -> DataFrame:
    """Recompute hours from ``as_of - lookback`` (rounded down to the hour) and replace their stored rows.

    Only the day partitions holding recomputed hours are rewritten, each with all
    of its rows; the new content is checkpointed before the overwrite because it
    is computed from the files being replaced. Both gold tables are refreshed; returns the hourly one after the pass.
    """
    prepare(spark)
    silver = _refreshed_silver(wh, as_of, lookback)
    _refresh(wh, "fraud_metrics", hourly_fraud_metrics(silver).select(FRAUD_METRICS.fieldNames()), FRAUD_KEYS)
    refresh_merchant_analytics(spark, wh, as_of, lookback)
    return wh.read("fraud_metrics")


def refresh_merchant_analytics(spark: SparkSession, wh: Warehouse, as_of=None, lookback: str = "24 hours") -> DataFrame:
    """The merchant half of a refresh pass; the whole merchant table after it.

    A recomputed merchant-hour replaces the stored rows of that merchant and hour, whatever their category.
    """
    prepare(spark)
    recomputed = merchant_hourly_stats(_refreshed_silver(wh, as_of, lookback))
    _refresh(wh, "merchant_analytics", recomputed.select(MERCHANT_ANALYTICS.fieldNames()), MERCHANT_KEYS)
    return wh.read("merchant_analytics")


def _refreshed_silver(wh: Warehouse, as_of, lookback: str) -> DataFrame:
    return occurred_since(wh.read("silver", with_partition=True), refresh_cutoff(as_of, lookback), "0 seconds")


def reenrich_silver(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """Derive silver's rule columns anew and store what changed; the whole silver table after it.

    Only day partitions with a changed row are rewritten, each with all of its
    rows and every other column as stored. A second run finds nothing to change.
    """
    prepare(spark)
    day, _ = PARTITIONING["silver"]
    stored = wh.read("silver", with_partition=True)
    now = with_rules(stored.withColumnsRenamed({c: f"stored_{c}" for c in DERIVED}))
    changed = reduce(or_, [outdated(f"stored_{c}", F.col(c)) for c in DERIVED])
    days = materialise(now.where(changed).select(day).distinct())
    if not days.isEmpty():
        # One row a day at most.
        rows = with_rules(stored.join(F.broadcast(days), day, "left_semi"))
        wh.overwrite_days(materialise(rows.select(SILVER.fieldNames())), "silver")
    return wh.read("silver")


def _refresh(wh: Warehouse, layer: str, recomputed: DataFrame, keys: tuple[str, ...]) -> None:
    wh.ensure(layer)
    new = materialise(recomputed)
    if not new.isEmpty():
        wh.overwrite_days(materialise(refreshed_days(new, wh.read(layer, with_partition=True), keys=keys)), layer)


def run_pass(spark: SparkSession, wh: Warehouse, as_of=None, policy: str = "first_write", **kw) -> DataFrame:
    """An incremental pass; under ``refresh`` both gold tables are then refreshed over the gold look-back."""
    if policy not in POLICIES:
        raise ValueError(f"policy must be one of {POLICIES}")
    appended = run_incremental_pass(spark, wh, as_of, **kw)
    if policy == "refresh":
        run_refresh_pass(spark, wh, as_of, kw.get("gold_lookback", "24 hours"))
    return appended

