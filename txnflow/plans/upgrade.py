"""Upgrade of an older deployment: both landing forms and stored silver become one silver table, and gold follows it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnflow.functions.timefeatures import utc_date
from txnflow.operators import parsing
from txnflow.operators.enrich import enrich
from txnflow.operators.joins import exclude_known
from txnflow.plans.gold import rebuild_fraud_metrics, rebuild_merchant_analytics
from txnflow.plans.passes import materialise, reenrich_silver, store_silver
from txnflow.plans.silver import SilverLoad, first_delivery, typed_deliveries
from txnflow.session import prepare
from txnflow.sources.warehouse import Warehouse


def missed_deliveries(bronze: DataFrame, typed_bronze: DataFrame, silver: DataFrame, as_of=None) -> SilverLoad:
    """Silver rows, under the current rules, for ids that ``silver`` lacks in either landing form.

    Of several valid deliveries of an id the earliest counts, then that with the smaller
    message id, then the message with a payload. Every unusable delivery is set aside.
    """
    parsed = parsing.with_payload(bronze)
    typed, rejected = typed_deliveries(typed_bronze)
    both = parsing.valid_transactions(parsed).withColumn("form", F.lit(0)).unionByName(typed.withColumn("form", F.lit(1)))
    new = exclude_known(both, silver.select("transaction_id"), ["transaction_id"], 0)
    new = first_delivery(new, order=("publish_time", "message_id", "form"))
    return SilverLoad(enrich(new, as_of), parsing.quarantine_rows(parsed).unionByName(rejected))


def upgrade_warehouse(spark: SparkSession, wh: Warehouse, as_of=None) -> DataFrame:
    """Bring ``wh`` under the current rules and return its new hourly risk table.

    Stored silver rows all stay, with their rule columns worked out anew; deliveries
    that silver lacks are added. Both gold tables are then replaced as a whole. A second run
    adds nothing and gives the same tables; one that broke off is finished by running it again.
    """
    prepare(spark)
    silver = reenrich_silver(spark, wh)
    load = missed_deliveries(wh.read("bronze"), wh.read("typed_bronze"), silver, as_of)
    store_silver(wh, SilverLoad(materialise(load.rows), load.quarantine))
    silver = wh.read("silver")
    for layer, rows in (("fraud_metrics", rebuild_fraud_metrics(silver)), ("merchant_analytics", rebuild_merchant_analytics(silver))):
        old = wh.read(layer).select(utc_date("metric_timestamp")).distinct().collect()  # one row a day
        wh.overwrite_days(materialise(rows), layer, [day for day, in old])
    return wh.read("fraud_metrics")
