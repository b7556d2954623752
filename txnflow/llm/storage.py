"""Intermediate tables kept in the folder that the whole cluster shares."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark.sql import DataFrame, SparkSession

from txnflow.session import checkpoint_root


# Texts go to Python in batches of at most these rows and bytes. A batch is held several times
# over, by the JVM and by Python, for each core of an executor.
TEXT_BATCHES = {
    "spark.sql.execution.arrow.maxRecordsPerBatch": "2000",
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}


def use_text_batches(spark: SparkSession) -> None:
    """Set the session's Arrow batches to a size that suits rows with whole texts."""
    for key, value in TEXT_BATCHES.items():
        spark.conf.set(key, value)


@contextmanager
def shuffles_dropped(spark: SparkSession) -> Iterator[None]:
    """Queries built and run in here drop their shuffle files when they end, not when the driver next collects garbage.

    For queries that run once and whose rows are then read from storage.
    """
    key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, "true")
    try:
        yield
    finally:
        spark.conf.set(key, before)


def shared_path(spark: SparkSession, label: str) -> str:
    """A new path under the checkpoint folder; nothing is created."""
    return f"{checkpoint_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once and read back, so that later steps and retries all see the same rows."""
    path = shared_path(df.sparkSession, label)
    with shuffles_dropped(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def full_uri(spark: SparkSession, path: str) -> str:
    """``path`` with the scheme of the file system that Spark would look it up in."""
    hadoop = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(hadoop).toString()


def open_store(uri: str) -> tuple[FileSystem, str]:
    """The file system and path behind ``uri``, for reads and writes by tasks."""
    if uri.startswith("file:"):
        return LocalFileSystem(), "/" + uri.removeprefix("file:").lstrip("/")
    return FileSystem.from_uri(uri)
