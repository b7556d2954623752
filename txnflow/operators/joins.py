"""Key-difference joins that keep only what a stored table does not hold yet, and the hourly attach joins.

The stored side of an incremental load (every id silver ever loaded, every
hour gold ever stored) grows without bound while the new side is one run's
worth of rows. :func:`exclude_known` therefore never shuffles the stored table
when the new side is small: it counts the new keys, and under
``broadcast_limit`` it broadcasts them to a semi-join over the stored key
column (a scan with no exchange), then broadcasts the few hits back into an
anti-join. Above the limit both sides are hash-partitioned on the key and
sort-merged, which is safe at any size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest number of distinct new keys that is broadcast to the executors. The driver
# gathers them first, so the limit has to suit its memory: a transaction id takes 100
# to 200 bytes in a hashed relation. A session can lower or raise it with the setting below.
BROADCAST_KEY_LIMIT = 250_000
BROADCAST_KEY_LIMIT_SETTING = "txnflow.join.broadcastKeyLimit"


def broadcast_key_limit(df: DataFrame, given: int | None = None) -> int:
    """``given`` when set, else the session setting, else :data:`BROADCAST_KEY_LIMIT`."""
    if given is not None:
        return int(given)
    return int(df.sparkSession.conf.get(BROADCAST_KEY_LIMIT_SETTING, str(BROADCAST_KEY_LIMIT)))


def exclude_known(
    new: DataFrame,
    known: DataFrame,
    keys: Sequence[str],
    broadcast_limit: int | None = None,
) -> DataFrame:
    """Rows of ``new`` whose key tuple does not occur in ``known``; null keys never match.

    Duplicate rows of ``new`` are all kept. The result is the same whichever
    join strategy the key count selects. A limit of 0 skips the count and
    sort-merges directly, for inputs known to be large.
    """
    keys = list(keys)
    limit = broadcast_key_limit(new, broadcast_limit)
    new_keys = new.select(*keys).where(_all_not_null(keys)).distinct()
    if limit > 0 and new_keys.count() <= limit:
        hits = known.select(*keys).join(F.broadcast(new_keys), keys, "left_semi").distinct()
        return new.join(F.broadcast(hits), keys, "left_anti").select(new.columns)
    return new.join(known.select(*keys).where(_all_not_null(keys)), keys, "left_anti").select(new.columns)


def _all_not_null(keys: Sequence[str]):
    cond = F.col(keys[0]).isNotNull()
    for k in keys[1:]:
        cond = cond & F.col(k).isNotNull()
    return cond


def exclude_known_transactions(new: DataFrame, silver: DataFrame, **kw) -> DataFrame:
    """New deliveries whose ``transaction_id`` silver does not hold (exact text match)."""
    return exclude_known(new, silver, ["transaction_id"], **kw)


def exclude_known_hours(new: DataFrame, gold: DataFrame, **kw) -> DataFrame:
    """Computed hourly rows for hours the stored hourly table lacks."""
    return exclude_known(new, gold, ["metric_timestamp"], **kw)


def exclude_known_merchant_hours(new: DataFrame, gold: DataFrame, **kw) -> DataFrame:
    """Computed merchant-hour rows whose (merchant, hour) the stored table lacks, whatever the category."""
    return exclude_known(new, gold, ["merchant", "metric_timestamp"], **kw)


def attach_top_merchant(hourly: DataFrame, top: DataFrame) -> DataFrame:
    """Hourly rows with the busiest merchant of each hour (left outer join on the hour)."""
    return hourly.join(top.select("metric_timestamp", "top_merchant"), "metric_timestamp", "left")


def attach_high_risk_users(hourly: DataFrame, users: DataFrame) -> DataFrame:
    """Hourly rows with the distinct high-risk user count of each hour, 0 where the hour has none."""
    joined = hourly.join(users.select("metric_timestamp", "high_risk_users_count"), "metric_timestamp", "left")
    return joined.withColumn(
        "high_risk_users_count", F.coalesce(F.col("high_risk_users_count"), F.lit(0)).cast("long")
    )
