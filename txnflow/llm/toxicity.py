"""Toxicity scores from two class-conditional Kneser-Ney language models.

One model is learnt from texts labelled toxic and one from ordinary texts. Each
gives a word its probability after the word before it. What the discount frees
goes to how many different words it follows, then to the same count for its
first letters, so that a new form of a known word still carries evidence. At the
end of this chain are the counts of all words in all texts, labelled or not.

A text is judged by its log-likelihood under one model less that under the
other, per word: over the whole text and over its most toxic passages of a few
lengths, since a few insults vanish in the mean of a long text. A logistic
curve, fitted on labelled texts that the models have not seen, turns these
values into a score.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from txnflow.llm.storage import stored, use_text_batches
from txnflow.llm.words import LATIN_CASE, MARKS, Words, mix, word_blocks

# Labelled texts to learn from, taken in hash order: bounds the models and what each task loads of them.
MAX_LABELLED = 200_000
# Leading bytes of a word that its spelling is judged by, each a backoff of the one before.
STEM_BYTES = (6, 4)
DISCOUNT = 3.0
SPANS = (1, 4, 16)
HIGHEST = 3
FEATURES = [f"per_word_{n}" for n in SPANS] + ["per_word_all", "highest"]
THRESHOLD = 0.7
# No word speaks for or against a text by more than odds of 100 to 1, so that insults seen often do not set the scale for rarer ones.
MAX_RATIO = float(np.log(100))
CLASSES = ("toxic", "ordinary")
# A word's key names its root in the first bits, its stem in the next, and the word itself in the last.
LEVELS = {"root": np.uint64(-1 << 38 & 2**64 - 1), "stem": np.uint64(-1 << 19 & 2**64 - 1), "word": np.uint64(2**64 - 1)}
# Words gathered before their contexts are handed on, and the most rows handed on at a time.
HELD_WORDS = 1 << 21
ROWS = 1 << 15
# The words before a word are told apart by 16 bits, so a set of them takes two bytes each and 128 KB at most.
SLOTS = 1 << 16
# Words that make up more than this share of all labelled ones. Their contexts are counted in pieces of so many slots.
FREQUENT = 1e-4
PIECE = 1 << 10


def _blocks(batch: pa.RecordBatch) -> Iterator[tuple[int, int, Words]]:
    for a, b, words in word_blocks(batch["text"], fold=LATIN_CASE, separators=MARKS, stems=STEM_BYTES):
        stem, root = words.stems
        keys = root & LEVELS["root"] | stem & ~LEVELS["root"] & LEVELS["stem"] | words.hashes & ~LEVELS["stem"]
        yield a, b, Words(keys, words.bounds)


def _before(words: Words) -> np.ndarray:
    """The word before each word, 0 at the start of a text."""
    before = np.concatenate([np.zeros(1, np.uint64), words.hashes])[:-1]
    before[words.bounds[:-1][words.counts > 0]] = 0
    return before


def _pair(before: np.ndarray, word: np.ndarray) -> np.ndarray:
    return mix(before * np.uint64(3) + word)


def _count_classes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences of each word after each other in toxic and in ordinary texts, summed within a block."""
    for batch in batches:
        toxic = batch["toxic"].to_numpy(zero_copy_only=False)
        for a, b, words in _blocks(batch):
            before = _before(words)
            _, first, at = np.unique(_pair(before, words.hashes), return_index=True, return_inverse=True)
            bad = np.bincount(at, weights=np.repeat(toxic[a:b], words.counts), minlength=len(first)).astype(np.int64)
            columns = before[first].view(np.int64), words.hashes[first].view(np.int64), bad, np.bincount(at, minlength=len(first)) - bad
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], names=["before", "word", *CLASSES])


def _list_contexts(batches: Iterable[pa.RecordBatch], frequent: np.ndarray) -> Iterator[pa.RecordBatch]:
    """For each word in many texts, the slots of the words before it, as 16-bit numbers in rising order."""
    def rows(words: list[np.ndarray], slots: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        held = np.concatenate(words)
        words.clear()
        word, pairs = np.unique(held, return_inverse=True)
        del held
        pairs <<= 16
        pairs |= np.concatenate(slots)
        slots.clear()
        pairs = np.unique(pairs)
        at, slot = pairs >> 16, pairs & SLOTS - 1
        piece = np.where(np.isin(word, frequent)[at], slot // PIECE, 0)
        start = np.flatnonzero(np.diff(at * SLOTS + piece, prepend=-1))
        ends, slot = np.append(start, len(at)) * 2, slot.astype("<u2")
        for a in range(0, len(start), ROWS):
            first, cut = start[a:a + ROWS], ends[a:a + ROWS + 1]
            slots = pa.BinaryArray.from_buffers(pa.binary(), len(first), [
                None, pa.py_buffer((cut - cut[0]).astype(np.int32)), pa.py_buffer(slot[cut[0] // 2:cut[-1] // 2])])
            yield pa.RecordBatch.from_arrays([pa.array(word[at[first]].view(np.int64)), pa.array(piece[first].astype(np.int32)), slots],
                                             names=["word", "piece", "slots"])

    held, slots, n = [], [], 0
    for batch in batches:
        for _, _, words in _blocks(batch):
            held.append(words.hashes)
            slots.append((mix(_before(words)) % np.uint64(SLOTS)).astype(np.uint16))
            n += len(words.hashes)
            if n >= HELD_WORDS:
                yield from rows(held, slots)
                n = 0
    if n:
        yield from rows(held, slots)


def _count_contexts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The number of different slots of every word and piece, from rows sorted by both; holds one batch."""
    open_, seen = None, np.zeros(0, np.int64)  # the last word and piece, which may go on in the next batch
    for batch in batches:
        if not batch.num_rows:
            continue
        word, piece = batch["word"].to_numpy(), batch["piece"].to_numpy()
        row = np.cumsum(np.concatenate([[(word[0], piece[0]) != open_], (word[1:] != word[:-1]) | (piece[1:] != piece[:-1])]))
        _, offsets, data = batch["slots"].buffers()
        at = np.frombuffer(offsets, np.int32)[batch["slots"].offset:][:len(row) + 1].astype(np.int64)
        slots = np.frombuffer(data, np.uint8)[at[0]:at[-1]].view("<u2")
        pairs = np.unique(np.concatenate([seen, np.repeat(row, np.diff(at) // 2) * SLOTS + slots]))
        n = np.bincount(pairs // SLOTS, minlength=row[-1] + 1)
        first = np.searchsorted(row, np.arange(1, row[-1] + 1))
        keys = [*([open_] if open_ else [(0, 0)]), *zip(word[first].tolist(), piece[first].tolist(), strict=True)]
        begin = 0 if open_ else 1
        yield _counted(keys[begin:-1], n[begin:-1])
        open_, seen = keys[-1], pairs[pairs >= row[-1] * SLOTS] - row[-1] * SLOTS
    if open_:
        yield _counted([open_], np.array([len(seen)]))


def _counted(keys: list[tuple[int, int]], n: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([k[0] for k in keys], pa.int64()), pa.array(n.astype(np.int64))], names=["word", "n"])


def corpus_words(texts: DataFrame, frequent: np.ndarray) -> DataFrame:
    """Every word of ``texts`` (text) with n, the number of different words it follows.

    From some thousand on, n is an estimate: words before it that share a slot count as one, which
    is corrected by how full the slots are. ``frequent`` words are counted in pieces by several tasks.
    """
    slots = texts.select("text").mapInArrow(lambda b: _list_contexts(b, frequent), "word long, piece int, slots binary")
    counted = slots.repartition("word", "piece").sortWithinPartitions("word", "piece").mapInArrow(_count_contexts, "word long, n long")
    left = 1 - F.least("n", F.lit(SLOTS - 1)) / SLOTS
    return counted.groupBy("word").agg(F.sum("n").alias("n")).withColumn("n", F.greatest("n", F.round(-SLOTS * F.log(left))).cast("long"))


def _find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of ``wanted`` in the sorted ``keys``, and which of them are there."""
    at = np.minimum(np.searchsorted(keys, wanted), max(len(keys) - 1, 0))
    return at, keys[at] == wanted if len(keys) else np.zeros(len(wanted), dtype=bool)


class Places:
    """Where each of many sorted keys stands, looked up by hash: far fewer steps than a binary search."""

    def __init__(self, keys: np.ndarray) -> None:
        self.keys = keys
        self._shift = np.uint64(64 - min(max(len(keys), 1).bit_length() + 2, 24))
        at = self._slot(keys)
        self._place = np.zeros(1 << (64 - int(self._shift)), np.int32)
        self._place[at] = np.arange(len(keys))
        self._crowded = np.bincount(at, minlength=len(self._place)) > 1

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return (keys * np.uint64(0x9E3779B97F4A7C15) >> self._shift).astype(np.int64)

    def find(self, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """As :func:`_find`."""
        if not len(self.keys):
            return np.zeros(len(wanted), np.int64), np.zeros(len(wanted), dtype=bool)
        slot = self._slot(wanted)
        at = self._place[slot]
        there = self.keys[at] == wanted
        again = np.flatnonzero(~there & self._crowded[slot])
        at[again], there[again] = _find(self.keys, wanted[again])
        return at, there


def _table(df: DataFrame) -> dict[str, np.ndarray]:
    """Columns of a small table, sorted by its first column as unsigned numbers."""
    columns = {c: v.to_numpy() for c, v in zip(df.columns, df.toArrow().columns, strict=True)}
    key = columns[df.columns[0]].view(np.uint64)
    order = np.argsort(key)
    return {c: v[order] for c, v in columns.items()} | {df.columns[0]: key[order]}


def _freed(column: str) -> Column:
    return F.least(F.col(column), F.lit(DISCOUNT))


def learn_ratios(labelled: DataFrame, texts: DataFrame) -> dict[str, tuple]:
    """Log-likelihood ratios, from ``labelled`` (text, toxic 0 or 1) and the words of all ``texts``.

    Holds sorted keys and their values for pairs of words, for words, stems and
    roots without a known pair, and for what a word before adds to these. Keys that no class has more often than the
    discount are left out: their own counts are discounted to nothing, and the share that all texts give them is
    the same in both models, so that their ratio is that of the next shorter key.
    """
    pairs = stored(
        labelled.mapInArrow(_count_classes, "before long, word long, toxic long, ordinary long")
        .groupBy("before", "word").agg(*(F.sum(c).alias(c) for c in CLASSES)), "pairs")
    seen = stored(pairs.groupBy("word").agg(*(F.count_if(F.col(c) > 0).alias(c) for c in CLASSES),
                                            F.greatest(*(F.sum(c) for c in CLASSES)).alias("seen")), "seen")
    often = seen.agg(F.sum("seen")).first()[0] or 0
    frequent = _table(seen.where(F.col("seen") > often * FREQUENT).select("word"))["word"]  # 1 / FREQUENT rows at most
    corpus = stored(corpus_words(texts, frequent), "corpus")
    model, longer = {}, None
    for key, bits in LEVELS.items():
        prefix = F.col("word").bitwiseAND(F.lit(int(bits.view(np.int64)))).alias(key)
        level = seen.groupBy(prefix).agg(*(F.sum(c).alias(c) for c in CLASSES), F.max("seen").alias("seen"))
        total = level.agg(*(F.sum(c).alias(c) for c in CLASSES), *(F.sum(_freed(c)).alias(f"{c}_freed") for c in CLASSES)).first().asDict()
        if not total["toxic"] or not total["ordinary"]:
            return {}
        known = level.where(F.greatest(*CLASSES, "seen") > DISCOUNT)
        own = _table(known.join(corpus.groupBy(prefix).agg(F.sum("n").alias("n")), key))
        if longer:
            parent, held = longer
            at, _ = _find(held[parent], own[key] & LEVELS[parent])
            share = {c: held[f"p_{c}"][at] * own["n"] / held["n"][at] for c in CLASSES}
        else:
            share = dict.fromkeys(CLASSES, own["n"] / corpus.agg(F.sum("n")).first()[0])
        for c in CLASSES:
            own[f"p_{c}"] = (np.maximum(own[c] - DISCOUNT, 0) + total[f"{c}_freed"] * share[c]) / total[c]
        new = np.log(total["toxic_freed"] / total["toxic"] * total["ordinary"] / total["ordinary_freed"])
        model[key] = own[key], np.log(own["p_toxic"] / own["p_ordinary"]), new
        longer = key, own
    longer = longer[1]
    contexts = _table(pairs.groupBy("before").agg(*(F.sum(c).alias(c) for c in CLASSES),
                                                  *(F.sum(_freed(c)).alias(f"{c}_freed") for c in CLASSES))
                      .where(" or ".join(f"{c} > {c}_freed" for c in CLASSES)))
    # A class that never has the word before leaves everything to the word itself.
    left = {c: np.where(contexts[c] > 0, contexts[f"{c}_freed"] / np.maximum(contexts[c], 1), 1.0) for c in CLASSES}
    known = _table(pairs.where(F.greatest(*CLASSES) > DISCOUNT))
    before, (word, _) = _find(contexts["before"], known["before"])[0], _find(longer["word"], known["word"].view(np.uint64))
    p = [np.maximum(known[c] - DISCOUNT, 0) / np.maximum(contexts[c][before], 1) + left[c][before] * longer[f"p_{c}"][word]
         for c in CLASSES]
    keys = _pair(known["before"], known["word"].view(np.uint64))
    order = np.argsort(keys)
    model["pair"] = keys[order], np.log(p[0] / p[1])[order]
    model["before"] = contexts["before"], np.log(left["toxic"] / left["ordinary"])
    return model


def _word_ratios(model: dict[str, tuple], words: Words) -> np.ndarray:
    """The log-likelihood ratio of each word after the one before it; the model's keys are :class:`Places`."""
    ratio, open_ = np.zeros(len(words.hashes)), np.arange(len(words.hashes))
    for key in reversed(LEVELS):
        places, values, new = model[key]
        at, there = places.find(words.hashes[open_] & LEVELS[key])
        ratio[open_[there]] += values[at[there]]
        open_ = open_[~there]
        ratio[open_] += new
    before = _before(words)
    at, there = model["before"][0].find(before)
    ratio[there] += model["before"][1][at[there]]
    after = np.flatnonzero(there)  # a known pair has a known word before
    at, there = model["pair"][0].find(_pair(before[after], words.hashes[after]))
    ratio[after[there]] = model["pair"][1][at[there]]
    return np.clip(ratio, -MAX_RATIO, MAX_RATIO)


def _text_features(ratio: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Mean log ratio per word: the highest over runs of each length in ``SPANS``, that of the whole text, and that
    of its ``HIGHEST`` most toxic words, wherever they stand."""
    out = np.zeros((len(bounds) - 1, len(FEATURES)))
    total = np.concatenate([[0.0], np.cumsum(ratio, dtype=np.float64)])
    n = np.diff(bounds)
    for k, span in enumerate(SPANS):
        rows = np.flatnonzero(n >= span)
        if len(rows):
            mean = np.append((total[span:] - total[:-span]) / span, -np.inf)
            edges = np.stack([bounds[rows], bounds[rows + 1] - span + 1], axis=1).ravel()
            out[rows, k] = np.maximum.reduceat(mean, edges)[::2]
    whole = (total[bounds[1:]] - total[bounds[:-1]]) / np.maximum(n, 1)
    for k, span in enumerate(SPANS):
        out[n < span, k] = whole[n < span]
    out[:, -2] = whole
    place = np.flatnonzero(ratio > 0)
    row = np.searchsorted(bounds, place, side="right") - 1
    order = np.lexsort((-ratio[place], row))
    rank = np.arange(len(place)) - np.searchsorted(row, row)
    top = rank < HIGHEST
    out[:, -1] = np.bincount(row[top], weights=ratio[place[order[top]]], minlength=len(n)) / HIGHEST
    return out


def _features(batches: Iterable[pa.RecordBatch], model: dict[str, tuple], keep_text: bool) -> Iterator[pa.RecordBatch]:
    model = {key: (Places(keys), *rest) for key, (keys, *rest) in model.items()}
    for batch in batches:
        values = []
        for _, _, words in _blocks(batch):
            values.append(_text_features(_word_ratios(model, words), words.bounds))
        values = np.concatenate(values) if values else np.zeros((0, len(FEATURES)))
        rest = [c for c in batch.schema.names if keep_text or c != "text"]
        yield pa.RecordBatch.from_arrays([*(batch[c] for c in rest), *(pa.array(v) for v in values.T)],
                                         names=[*rest, *FEATURES])


def _fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1.0) -> np.ndarray:
    """Weights, then the intercept, by Newton's method."""
    scale = x.std(0) + 1e-9
    z, w = np.column_stack([x / scale, np.ones(len(x))]), np.zeros(x.shape[1] + 1)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(z @ w, -30, 30)))
        pull = ridge * np.append(w[:-1], 0)
        curve = (z.T * (p * (1 - p))) @ z + np.diag(np.append(np.full(x.shape[1], ridge), 1e-6))
        w -= np.linalg.solve(curve, z.T @ (p - y) + pull)
    return w / np.append(scale, 1)


def training_labels(labels: DataFrame, max_labelled: int) -> DataFrame:
    """doc_id and toxic of at most ``max_labelled`` labelled documents outside the held-out third."""
    return (
        labels.where("toxic is not null and crc32(cast(doc_id as string)) % 3 <> 1")
        .groupBy("doc_id").agg(F.max(F.when(F.col("toxic") > 0, 1).otherwise(0)).alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled)
    )


def learn_toxicity(docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> tuple | None:
    """The language models and the curve from their values to a score; None unless both classes are labelled.

    Three quarters of the labelled texts make the models, the rest fit the curve.
    """
    use_text_batches(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    labels = labels.select(F.col("doc_id").cast("long").alias("doc_id"), "toxic")
    chosen = stored(training_labels(labels, max_labelled), "labels")
    labelled = docs.join(F.broadcast(chosen), "doc_id").select("doc_id", "toxic", "text")
    fit = F.pmod(F.xxhash64("doc_id", F.lit("fit")), F.lit(4)) == 0
    model = learn_ratios(labelled.where(~fit), docs)
    if not model:
        return None
    seen = with_features(labelled.where(fit).select("toxic", "text"), model).toPandas().to_numpy()
    if len(set(seen[:, 0])) < 2:
        return None
    return model, _fit_logistic(seen[:, 1:], seen[:, 0])


def with_features(docs: DataFrame, model: dict[str, tuple], keep_text: bool = False) -> DataFrame:
    """``docs`` with the values in ``FEATURES`` in place of text, or beside it."""
    kept = docs if keep_text else docs.drop("text")
    schema = StructType([*kept.schema.fields, *(StructField(c, DoubleType()) for c in FEATURES)])
    return docs.mapInArrow(lambda b: _features(b, model, keep_text), schema)


def _score(weights: np.ndarray) -> Column:
    total = F.lit(float(weights[-1]))
    for c, w in zip(FEATURES, weights, strict=False):
        total = total + F.col(c) * float(w)
    return 1 / (1 + F.exp(-total))


def toxicity_scores(docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> DataFrame:
    """Every row of ``docs`` (doc_id, text) with its toxicity, learnt from ``labels`` (doc_id, toxic).

    Only labels whose crc32(doc_id as text) mod 3 is not 1 are learnt from.

    Returns doc_id, held_out (that remainder is 1; false for a null doc_id), score
    (0 to 1) and predicted (1 from 0.7 on), then the values behind the score, all 0
    for a text without words. Without labelled texts of both classes, every score
    is 0. Repeated rows are scored alike; a doc_id labelled more than once is toxic
    if any of its labels says so. Other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False)).alias("held_out")
    learnt = learn_toxicity(docs, labels, max_labelled)
    if learnt:
        scored = with_features(docs, learnt[0]).withColumn("score", _score(learnt[1]))
    else:
        scored = docs.withColumns({c: F.lit(0.0) for c in ["score", *FEATURES]})
    return scored.select("doc_id", held_out, "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"), *FEATURES)


def without_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose score stays below the threshold."""
    learnt = learn_toxicity(docs, labels)
    if not learnt:
        return docs
    kept = with_features(docs.select(F.struct(*(c for c in docs.columns if c != "text")).alias("row"), "text"), learnt[0], keep_text=True)
    return kept.where(_score(learnt[1]) < THRESHOLD).select("row.*", "text").select(docs.columns)


def toxicity_scores_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document."""
    return toxicity_scores(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/labels.parquet"))
