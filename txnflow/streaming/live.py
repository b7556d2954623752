"""Gold hours kept current while transactions arrive, by adding new rows to what is known of each hour.

The warehouse keeps the parts that hourly risk metrics are made of: a row for each merchant and
each high-risk user of an hour. Every micro-batch appends the parts of its own
transactions and folds those of the hours it touches. Silver is not read for that, and no hour ever closes.
"""

from __future__ import annotations

import datetime as dt
import json
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from txnflow.functions.timefeatures import hour_start
from txnflow.operators.aggregates import fold_fraud_parts, fraud_parts, merge_fraud_parts
from txnflow.plans.passes import materialise
from txnflow.plans.recovery import HOUR, days_of, of_days
from txnflow.plans.silver import build_silver
from txnflow.schemas import BRONZE, FRAUD_METRICS, FRAUD_PARTS
from txnflow.session import prepare
from txnflow.sources.warehouse import Warehouse, stored_once
from txnflow.streaming.streams import Trigger, restartable, spread

STAGED = "_live"


def add_parts(wh: Warehouse, silver: DataFrame, load: str) -> None:
    """Add the transactions of a load to the stored parts, once however often it is tried."""
    # Stored first, so that a second try appends the very rows that the first one began with.
    parts = stored_once(fraud_parts(silver).select(FRAUD_PARTS.fieldNames()), f"{wh.root}/{STAGED}/{load}/parts")
    wh.append_once(parts, "fraud_parts", load)


def fold_hours(wh: Warehouse, hours: DataFrame) -> None:
    """Replace the given hours of the risk table by what their parts add up to; other hours stay."""
    hours = F.broadcast(materialise(hours.select(HOUR).distinct()))  # a century has under a million
    days = days_of(hours, HOUR)
    if not days:
        return
    parts = of_days(wh, "fraud_parts", days).join(hours, HOUR, "left_semi")
    new = fold_fraud_parts(merge_fraud_parts(parts)).select(FRAUD_METRICS.fieldNames())
    kept = of_days(wh, "fraud_metrics", days).join(hours, HOUR, "left_anti")
    wh.overwrite_days(materialise(new.unionByName(kept)), "fraud_metrics", days)


def stream_live_metrics(bronze: DataFrame, wh: Warehouse, checkpoint: str, trigger: Trigger | None = None,
                        clock: Callable[[], dt.datetime] | None = None) -> StreamingQuery:
    """Load a bronze stream into silver and bring the hours of its new transactions up to date after each micro-batch.

    Late transactions count in their own hour, however old. Ids that silver holds are
    skipped, and unusable messages with an id go to quarantine. What silver held before the first start is taken in once; from then on
    this query must be the only one that adds to silver. A batch that broke off is finished when the query starts again.
    """
    clock = clock or (lambda: dt.datetime.now(dt.timezone.utc))
    checkpoint = restartable(wh.spark, checkpoint)
    add_parts(wh, wh.read("silver"), "start")

    def write(batch: DataFrame, batch_id: int) -> None:
        prepare(batch.sparkSession)
        # A query that starts over on a new checkpoint numbers its batches anew.
        query = json.loads(batch.sparkSession.read.text(f"{checkpoint}/metadata").first()[0])["id"]
        name = f"{query}-{batch_id}"
        load = build_silver(spread(batch.select(BRONZE.fieldNames())), wh.read("silver"), clock(), lookback=None,
                            dedupe_batch=True, on_error="quarantine", persist=True)
        try:
            # A batch tried again finds its own rows in silver, so it goes on with those it stored at first.
            rows = stored_once(load.rows, f"{wh.root}/{STAGED}/{name}/silver")
            wh.append_once(load.quarantine, "quarantine", name)
        finally:
            load.release()
        wh.append_once(rows, "silver", name)
        add_parts(wh, rows, name)
        fold_hours(wh, rows.select(hour_start("transaction_timestamp").alias(HOUR)))

    return bronze.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint) \
        .trigger(**(trigger or {"availableNow": True})).start()
