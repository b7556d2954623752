"""A training corpus from raw documents: clean, deduplicated, free of benchmarks, balanced and sharded."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from txnflow.llm.decontaminate import without_matches
from txnflow.llm.jaccard import without_near_copies
from txnflow.llm.mixing import LANGUAGE_TARGETS, labelled_languages, repeat_documents
from txnflow.llm.sharding import add_shards
from txnflow.llm.storage import stored
from txnflow.llm.toxicity import without_toxic


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return without_toxic(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return without_near_copies(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return without_matches(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def balance_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    return repeat_documents(docs, labelled_languages(docs, labels), LANGUAGE_TARGETS)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return add_shards(docs)


# Each stage takes the rows that the one before it kept.
STAGES = [
    ("toxicity", drop_toxic),
    ("near_copies", drop_near_copies),
    ("decontamination", drop_benchmark_passages),
    ("mixing", balance_languages),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The documents below ``sf_dir`` after all stages, with shard and slot."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
