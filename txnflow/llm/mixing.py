"""Document rates that bring a corpus to target shares of its domains.

Documents belong to domains by degrees. A classifier learnt from labelled texts
gives each document a probability for every domain. Rates are then sought at
which the expected tokens of each domain meet its target: a least-squares problem
with one unknown a document, solved by projected gradient descent. A step is the
same few numbers for all documents, so each task works out the rates of its own
rows from the steps so far, and only the domains' totals come back.
"""

from __future__ import annotations

import warnings
from collections.abc import Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StructField, StructType

from txnflow.llm.storage import stored
from txnflow.llm.words import LATIN_CASE, MARKS, word_blocks

# Labelled texts that the classifier learns from, taken in hash order.
MAX_LABELLED = 20_000
HASH_BITS = 16
# A text counts as this many words of evidence, however long: its words are far from independent.
EVIDENCE_WORDS = 8
MAX_STEPS = 50
TOLERANCE = 1e-4


def _buckets(batch: pa.RecordBatch) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    for a, b, words in word_blocks(batch["text"], fold=LATIN_CASE, separators=MARKS):
        yield a, b, (words.hashes >> np.uint64(64 - HASH_BITS)).astype(np.int64), words.counts


def _count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        domain = batch["domain"].to_numpy()
        for a, b, bucket, n in _buckets(batch):
            key, count = np.unique((np.repeat(domain[a:b], n) << HASH_BITS) + bucket, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(key), pa.array(count)], names=["key", "n"])


def _classify(batches: Iterable[pa.RecordBatch], weights: np.ndarray, prior: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        tokens, shares = [np.zeros(0, np.int64)], [np.zeros((0, len(prior)))]
        for _, _, bucket, n in _buckets(batch):
            total = np.concatenate([np.zeros((1, len(prior))), np.cumsum(weights[bucket], axis=0)])
            ends = np.concatenate([[0], np.cumsum(n)])
            score = prior + EVIDENCE_WORDS * (total[ends[1:]] - total[ends[:-1]]) / np.maximum(n, 1)[:, None]
            score = np.exp(score - score.max(1, keepdims=True))
            tokens.append(n)
            shares.append(score / score.sum(1, keepdims=True))
        values = np.concatenate(shares)
        ends = np.arange(len(values) + 1, dtype=np.int32) * len(prior)
        rest = [c for c in batch.schema.names if c != "text"]
        yield pa.RecordBatch.from_arrays(
            [*(batch[c] for c in rest), pa.array(np.concatenate(tokens)), pa.ListArray.from_arrays(ends, values.ravel())],
            names=[*rest, "n_tokens", "posterior"])


def learn_domains(labelled: DataFrame, domains: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Word weights and prior of each domain, from at most ``MAX_LABELLED`` rows of ``labelled`` (text, domain).

    Rows with another domain than ``domains`` are left out.
    """
    own = F.array_position(F.array(*map(F.lit, domains)), F.col("domain")) - 1
    sample = stored(labelled.withColumn("domain", own).where("domain >= 0").select("domain", "text")
                    .orderBy(F.xxhash64("text")).limit(MAX_LABELLED), "labelled")
    counts = np.full((len(domains), 1 << HASH_BITS), 0.5)
    for key, n in sample.mapInArrow(_count, "key long, n long").groupBy("key").agg(F.sum("n")).toPandas().to_numpy():
        counts[key >> HASH_BITS, key & ((1 << HASH_BITS) - 1)] += n
    texts = np.ones(len(domains))
    for domain, n in sample.groupBy("domain").count().collect():
        texts[domain] += n
    return np.ascontiguousarray(np.log(counts / counts.sum(1, keepdims=True)).T), np.log(texts / texts.sum())


def classify_domains(docs: DataFrame, model: tuple[np.ndarray, np.ndarray]) -> DataFrame:
    """``docs`` with n_tokens and posterior (a probability for each domain) in place of text.

    A text without words gets the domains' shares of the labelled texts.
    """
    schema = docs.drop("text").schema.add("n_tokens", LongType()).add("posterior", ArrayType(DoubleType()))
    return docs.mapInArrow(lambda b: _classify(b, *model), schema)


def _rates(posterior: np.ndarray, steps: list[np.ndarray], least: float) -> np.ndarray:
    rate = np.ones(len(posterior))
    for step in steps:
        rate = np.maximum(least, rate - posterior @ step)
    return rate


def _posteriors(batch: pa.RecordBatch, n: int) -> np.ndarray:
    return batch["posterior"].flatten().to_numpy().reshape(-1, n)


def _totals(batches: Iterable[pa.RecordBatch], steps: list[np.ndarray], least: float, n: int) -> Iterator[pa.RecordBatch]:
    """Expected tokens of each domain and, for the size of a step, of each pair of domains."""
    total = np.zeros((n, n + 1))
    for batch in batches:
        p, tokens = _posteriors(batch, n), batch["n_tokens"].to_numpy()
        total[:, 0] += p.T @ (_rates(p, steps, least) * tokens)
        total[:, 1:] += (p * tokens[:, None]).T @ p
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], names=["at", "value"])


def _with_rates(batches: Iterable[pa.RecordBatch], steps: list[np.ndarray], least: float, n: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield batch.append_column("rate", pa.array(_rates(_posteriors(batch, n), steps, least)))


def fit_steps(classified: DataFrame, targets: Mapping[str, float], least: float = 0.0) -> list[np.ndarray]:
    """The descent steps after which the domains of ``classified`` (n_tokens, posterior) meet ``targets``.

    Targets are shares of all tokens, in the order of posterior. Their total is
    the smallest at which no domain has to shrink. No rate falls below ``least``.
    Warns if targets are still missed after ``MAX_STEPS``, as where a domain has no texts.
    """
    n, share = len(targets), np.array(list(targets.values()), dtype=float)
    share /= share.sum()
    steps: list[np.ndarray] = []
    goal = None
    for _ in range(MAX_STEPS):
        found = classified.select("n_tokens", "posterior") \
            .mapInArrow(lambda b, s=tuple(steps): _totals(b, s, least, n), "at long, value double") \
            .groupBy("at").agg(F.sum("value")).collect()
        total = np.zeros(n * (n + 1))
        for at, value in found:
            total[at] = value
        total = total.reshape(n, n + 1)
        now, pairs = total[:, 0], total[:, 1:]
        goal = share * (now / share).max() if goal is None else goal
        if np.abs(now - goal).max() <= TOLERANCE * max(goal.sum(), 1):
            break
        # The inverse weighs the domains' errors so that a full step cannot overshoot.
        steps.append(np.linalg.solve(pairs + np.eye(n) * 1e-9 * np.trace(pairs), now - goal))
    else:
        warnings.warn(f"the rates may miss their targets: no fit within {MAX_STEPS} steps", stacklevel=2)
    return steps


def with_rates(classified: DataFrame, steps: list[np.ndarray], n: int, least: float = 0.0) -> DataFrame:
    """``classified`` with rate, how often to use each document."""
    schema = StructType([*classified.schema.fields, StructField("rate", DoubleType())])
    return classified.mapInArrow(lambda b: _with_rates(b, steps, least, n), schema)


def mix_domains(docs: DataFrame, labelled: DataFrame, targets: Mapping[str, float], least: float = 0.0) -> DataFrame:
    """Every row of ``docs`` (doc_id, text) with the rate that brings the domains to their ``targets``.

    Returns doc_id, n_tokens, domain (the likeliest), posterior, rate, and copies:
    the rate rounded up or down by a hash of doc_id, so that copies add up to the
    rates. Rows without words have no tokens and get a rate like any other.
    Repeated rows are rated alike. Other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    classified = stored(classify_domains(docs, learn_domains(labelled, list(targets))), "classified")
    rated = with_rates(classified, fit_steps(classified, targets, least), len(targets), least)
    names = F.array(*map(F.lit, targets))
    likeliest = F.array_position("posterior", F.array_max("posterior")).cast("int") - 1
    return rated.select("doc_id", "n_tokens", F.get(names, likeliest).alias("domain"), "posterior", "rate",
                        copies(F.col("rate"), F.col("doc_id")).alias("copies"))


def repeat_documents(docs: DataFrame, labelled: DataFrame, targets: Mapping[str, float]) -> DataFrame:
    """``docs`` with documents of scarce domains repeated until ``targets`` are met; every row stays at least once."""
    model, n = learn_domains(labelled, list(targets)), len(targets)
    steps = fit_steps(stored(classify_domains(docs.select("text"), model), "classified"), targets, least=1.0)
    rows = classify_domains(docs.select(F.struct("*").alias("row"), "text"), model)
    times = copies(F.col("rate"), F.col("row.doc_id"))
    return with_rates(rows, steps, n, least=1.0) \
        .select("row", F.explode(F.sequence(F.lit(1), times))).select("row.*")


def copies(rate: Column, key: Column) -> Column:
    """``rate`` as a whole number whose mean over many keys is the rate."""
    chance = F.pmod(F.xxhash64(key, F.lit("copies")), F.lit(1 << 20)) / float(1 << 20)
    return (F.floor(rate) + (chance < rate - F.floor(rate)).cast("int")).cast("int")


# Shares of the languages in the mixed corpus.
LANGUAGE_TARGETS = {"en": 0.5, "fr": 0.18, "de": 0.18, "es": 0.14}


def labelled_languages(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Text and language of at most ``MAX_LABELLED`` documents that the labels table covers."""
    chosen = stored(labels.select("doc_id").distinct().orderBy(F.xxhash64("doc_id")).limit(MAX_LABELLED), "chosen")
    return docs.join(F.broadcast(chosen), "doc_id").select("text", F.col("lang").alias("domain"))


def mix_languages_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rates that bring the documents to the target shares of their languages."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return mix_domains(docs, labelled_languages(docs, spark.read.parquet(f"{sf_dir}/labels.parquet")), LANGUAGE_TARGETS)
