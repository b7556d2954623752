"""Layer storage: one Parquet directory per layer, in UTC day partitions, read with fixed schemas.

Bronze and quarantine are partitioned by publish date, silver by event date and
both gold tables by metric date. The partition column is a storage detail: it
is added on write and dropped on read, but it stays available to filters so that
look-back predicates prune whole days.

Plain Parquet has no transactions, so each layer assumes a single writer.
Appends add files; a refresh overwrites whole day partitions (dynamic
partition overwrite) and therefore always writes every row of each day it
touches, from a materialised copy rather than from the files being replaced.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txnflow.functions.columns import parse_instant, parse_interval
from txnflow.functions.timefeatures import utc_date
from txnflow.schemas import SCHEMAS, cast_to, conform
from txnflow.session import checkpoint_root

# Layer name -> (partition column, timestamp column it is derived from).
PARTITIONING: dict[str, tuple[str, str]] = {
    "bronze": ("publish_date", "publish_time"),
    "quarantine": ("publish_date", "publish_time"),
    "typed_bronze": ("publish_date", "publish_time"),
    "silver": ("event_date", "transaction_timestamp"),
    "fraud_metrics": ("metric_date", "metric_timestamp"),
    "merchant_analytics": ("metric_date", "metric_timestamp"),
    "fraud_parts": ("metric_date", "metric_timestamp"),
}

LAYERS = tuple(PARTITIONING)

# Extra column of rows stored by :meth:`Warehouse.append_once`: the load that brought them. Reads leave it out.
LOAD = "load_id"


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    p, fs = _hadoop_path(spark, path)
    return bool(fs.exists(p))


def names_in(spark: SparkSession, path: str) -> list[str]:
    """The names directly below a folder; none when it does not exist."""
    p, fs = _hadoop_path(spark, path)
    return [status.getPath().getName() for status in fs.listStatus(p)] if fs.exists(p) else []


def stored_once(df: DataFrame, path: str) -> DataFrame:
    """``df`` as stored at ``path``: written there unless an earlier try has finished that, then read back."""
    if not path_exists(df.sparkSession, f"{path}/_SUCCESS"):
        df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _make_folder(spark: SparkSession, path: str) -> None:
    p, fs = _hadoop_path(spark, path)
    fs.mkdirs(p)


def read_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A stored table with a fixed schema; an empty frame with that schema when the path does not exist."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return cast_to(spark.read.schema(schema).parquet(path), schema)


@dataclass
class Warehouse:
    """The layer tables under one root folder.

    ``owned`` marks a warehouse created by this process (see :meth:`create`);
    only such a warehouse lets :meth:`expire_days` remove partition folders.

    ``base`` holds tables of another place that this warehouse continues. They are read in place and
    never written: appended rows and replaced days are stored here alone. That rehearses a load
    on live tables without copying or changing them.
    """

    spark: SparkSession
    root: str
    owned: bool = False
    base: Mapping[str, DataFrame] = field(default_factory=dict)
    _replaced: dict[str, set[dt.date]] = field(default_factory=dict)

    @classmethod
    def create(cls, spark: SparkSession, root: str, base: Mapping[str, DataFrame] | None = None) -> "Warehouse":
        """A new warehouse in a folder that does not exist yet, on top of the ``base`` tables."""
        if names_in(spark, root):
            raise FileExistsError(f"warehouse root {root} is not empty")
        return cls(spark, root, owned=True, base=base or {})

    def path(self, layer: str) -> str:
        return f"{self.root.rstrip('/')}/{layer}"

    def exists(self, layer: str) -> bool:
        return path_exists(self.spark, self.path(layer))

    def read(self, layer: str, with_partition: bool = False) -> DataFrame:
        """The layer's rows in schema order; empty with the schema when the table does not exist yet.

        With ``with_partition`` the day partition column is kept as the last column,
        so callers can filter on it and prune partitions.
        """
        df = self.written(layer, with_partition)
        if layer not in self.base:
            return df
        part_col, ts_col = PARTITIONING[layer]
        old = cast_to(self.base[layer], SCHEMAS[layer])
        if self._replaced.get(layer):
            old = old.where(~utc_date(ts_col).isin(sorted(self._replaced[layer])))
        if with_partition:
            old = old.withColumn(part_col, utc_date(ts_col))
        return old.unionByName(df) if self.exists(layer) else old

    def written(self, layer: str, with_partition: bool = False) -> DataFrame:
        """As :meth:`read`, but only what is stored here, without the base tables."""
        schema = SCHEMAS[layer]
        part_col, _ = PARTITIONING[layer]
        full = T.StructType(schema.fields + [T.StructField(part_col, T.DateType(), True)])
        if not self.exists(layer):
            df = self.spark.createDataFrame([], full)
        else:
            df = self.spark.read.schema(full).parquet(self.path(layer))
        cols = schema.fieldNames() + ([part_col] if with_partition else [])
        return df.select(cols)

    def _partitioned(self, df: DataFrame, layer: str) -> DataFrame:
        """Rows conformed to the layer schema, with the day column, rebalanced for writing.

        The ``rebalance`` hint shuffles rows by day and lets adaptive execution
        merge small days and split a crowded one across several tasks, so each
        day gets a few well-sized files instead of one file per writing task.
        """
        part_col, ts_col = PARTITIONING[layer]
        return conform(df, layer).withColumn(part_col, utc_date(ts_col)).hint("rebalance", part_col)

    def ensure(self, layer: str) -> None:
        """Create the layer as an empty table with its schema when it does not exist."""
        if not self.exists(layer):
            empty = self.spark.createDataFrame([], SCHEMAS[layer])
            self._partitioned(empty, layer).write.mode("append").partitionBy(PARTITIONING[layer][0]).parquet(
                self.path(layer)
            )

    def append(self, df: DataFrame, layer: str) -> None:
        """Append rows, conformed to the layer schema (required columns checked in the write tasks)."""
        part_col, _ = PARTITIONING[layer]
        self._partitioned(df, layer).write.mode("append").partitionBy(part_col).parquet(self.path(layer))

    def append_once(self, df: DataFrame, layer: str, load: str) -> None:
        """Append the rows of the load named ``load``, however often it is tried.

        A finished load is not written again. After a try that broke off, only the
        rows it did not get to store are added. So a stream can write to a
        table that batch loads write to and expiry deletes from.
        """
        marks = f"{self.root.rstrip('/')}/_loads/{layer}/{load}"
        if path_exists(self.spark, f"{marks}/done"):
            return
        rows = conform(df, layer)
        if path_exists(self.spark, f"{marks}/started") and self.exists(layer):
            schema = T.StructType([*SCHEMAS[layer].fields, T.StructField(LOAD, T.StringType())])
            stored = self.spark.read.schema(schema).parquet(self.path(layer)).where(F.col(LOAD) == load)
            checkpoint_root(self.spark)  # stored rows are read before any new ones are written next to them
            rows = rows.exceptAll(stored.select(rows.columns)).checkpoint()
        _make_folder(self.spark, f"{marks}/started")
        self._partitioned(rows, layer).withColumn(LOAD, F.lit(load)).write.mode("append") \
            .partitionBy(PARTITIONING[layer][0]).parquet(self.path(layer))
        _make_folder(self.spark, f"{marks}/done")

    def overwrite_days(self, df: DataFrame, layer: str, days: Iterable[dt.date] = ()) -> None:
        """Replace every day partition that ``df`` has rows for; other days stay as stored.

        Of the given ``days``, those without rows are left empty.
        ``df`` must hold all rows of each day it touches and must not be computed
        from the files it replaces; pass a checkpointed frame.
        """
        part_col, ts_col = PARTITIONING[layer]
        days = set(days)
        if layer in self.base or days:
            filled = {day for day, in df.select(utc_date(ts_col)).distinct().collect()}
            self._replaced[layer] = self._replaced.get(layer, set()) | filled | days
            for day in (days - filled) & set(self.day_partitions(layer)):
                self.spark.createDataFrame([], SCHEMAS[layer]).write.mode("overwrite").parquet(
                    f"{self.path(layer)}/{part_col}={day.isoformat()}")
        (
            self._partitioned(df, layer).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
            .partitionBy(part_col).parquet(self.path(layer))
        )

    def import_table(self, source: DataFrame, layer: str) -> None:
        """Load an existing table (any column order, same names) into this warehouse's layout."""
        self.append(cast_to(source, SCHEMAS[layer]), layer)

    def day_partitions(self, layer: str) -> list[dt.date]:
        """The day partitions currently stored for a layer (a listing of folder names, not a data scan)."""
        if not self.exists(layer):
            return []
        part_col, _ = PARTITIONING[layer]
        p, fs = _hadoop_path(self.spark, self.path(layer))
        days = []
        for status in fs.listStatus(p):
            name = status.getPath().getName()
            if status.isDirectory() and name.startswith(part_col + "="):
                days.append(dt.date.fromisoformat(name.split("=", 1)[1]))
        return sorted(days)

    def expire_days(self, layer: str, as_of=None, keep="1 day") -> list[dt.date]:
        """Remove day partitions whose end (next midnight) is more than ``keep`` before ``as_of``.

        Returns the expired days. Folders are removed only in a warehouse this
        process created; elsewhere the expired days are returned for the
        operator to drop, and reads should apply :func:`retained`.
        """
        expired = [d for d in self.day_partitions(layer) if day_expired(d, as_of, keep)]
        if self.owned:
            part_col, _ = PARTITIONING[layer]
            for d in expired:
                p, fs = _hadoop_path(self.spark, f"{self.path(layer)}/{part_col}={d.isoformat()}")
                fs.delete(p, True)
        return expired


def day_expired(day: dt.date, as_of=None, keep="1 day") -> bool:
    """A day has expired once its end (the next UTC midnight) is more than ``keep`` before ``as_of``."""
    end = dt.datetime.combine(day + dt.timedelta(days=1), dt.time(0), tzinfo=dt.timezone.utc)
    return end < parse_instant(as_of) - parse_interval(keep)


def first_retained_day(as_of=None, keep="1 day") -> dt.date:
    """The earliest UTC day that has not expired at ``as_of``."""
    limit = parse_instant(as_of) - parse_interval(keep)
    # Day d survives when d + 1 day >= limit, i.e. d >= limit - 1 day (as a date, rounded up).
    first = (limit - dt.timedelta(days=1))
    day = first.astimezone(dt.timezone.utc).date()
    if dt.datetime.combine(day, dt.time(0), tzinfo=dt.timezone.utc) < first:
        day = day + dt.timedelta(days=1)
    return day


def retained(df: DataFrame, as_of=None, keep="1 day", ts: str = "publish_time") -> DataFrame:
    """Rows whose UTC day has not expired at ``as_of``."""
    return df.where(utc_date(ts) >= F.lit(first_retained_day(as_of, keep)))


def read_layer(spark: SparkSession, root: str, layer: str) -> DataFrame:
    """The rows of one layer of the warehouse at ``root``; empty with its schema when absent."""
    return Warehouse(spark, root).read(layer)


def append_layer(df: DataFrame, root: str, layer: str) -> None:
    """Append rows to one layer of the warehouse at ``root``, conformed to the layer schema."""
    Warehouse(df.sparkSession, root).append(df, layer)
