"""Benchmark passages inside documents, found by windows of each item's own length.

Every run of words as long as a benchmark item is a window. Windows and items get
SimHash fingerprints, in which shingles vote by weight and those that no item has
do not vote. Fingerprints are cut into blocks: two within the radius agree in at
least one block up to a few bits, so an index of blocks finds all of them. The
items found are then compared with the document's windows by the exact weighted
similarity of their shingles.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnflow.llm.storage import stored
from txnflow.llm.words import LATIN_CASE, MARKS, Words, distinct, shingles, word_blocks

SHINGLE_WORDS = 3
SIMILARITY = 0.5
# Items searched for in one pass over the documents; a larger benchmark takes several passes.
PASS_ITEMS = 10_000
PASS_BYTES = 32 << 20
# Bits of a fingerprint in each block. Of two fingerprints within the radius, some block differs in at most
# NEAR_ITEM + NEAR_WINDOW bits: so many are flipped in the index and in the search.
BLOCK_BITS = (13, 13, 13, 13, 12)
NEAR_ITEM, NEAR_WINDOW = 2, 1
RADIUS = len(BLOCK_BITS) * (NEAR_ITEM + NEAR_WINDOW + 1) - 1
# Shingles of a document whose fingerprints are worked out at once.
STRETCH = 20_000
_HITS = "doc_id long, item_id long, similarity double, first_word long, n_words long"


@dataclass
class Items:
    """A block of benchmark items with the index over their fingerprints."""

    ids: list[int | None]
    sizes: np.ndarray
    sets: list[np.ndarray]
    keys: np.ndarray
    weights: np.ndarray
    totals: np.ndarray
    prints: np.ndarray
    lengths: np.ndarray  # distinct sizes, and the smallest total of each
    least: np.ndarray
    blocks: np.ndarray  # sorted block keys; blocks[k] belongs to item owners[k]
    owners: np.ndarray


def _votes(hashes: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Running sums of what each shingle adds to or takes from each bit of a fingerprint."""
    bits = np.unpackbits(hashes.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    return np.concatenate([np.zeros((1, 64)), np.cumsum((bits * 2.0 - 1) * weights[:, None], axis=0)])


def _prints(votes: np.ndarray) -> np.ndarray:
    return np.packbits(votes > 1e-9, axis=1, bitorder="little").view("<u8").ravel()


def _block_keys(prints: np.ndarray, length: np.ndarray, flips: int) -> np.ndarray:
    """A row of keys for each fingerprint: its length and every block with up to ``flips`` bits changed."""
    keys, at = [], 0
    for b, bits in enumerate(BLOCK_BITS):
        masks = [sum(1 << i for i in chosen) for n in range(flips + 1) for chosen in combinations(range(bits), n)]
        value = (prints >> np.uint64(at)).astype(np.int64) & ((1 << bits) - 1)
        keys.append(((length * len(BLOCK_BITS) + b) << max(BLOCK_BITS))[:, None] + (value[:, None] ^ np.array(masks)))
        at += bits
    return np.concatenate(keys, axis=1)


def _item_shingles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distinct shingles of each text, beside a number that texts with the same shingles share."""
    for batch in batches:
        for _, _, block in word_blocks(batch["text"], fold=LATIN_CASE, separators=MARKS):
            parts = distinct(shingles(block, SHINGLE_WORDS))
            sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(parts.hashes, dtype=np.uint64)])[parts.bounds]
            columns = np.repeat(np.diff(sums), parts.counts).view(np.int64), parts.hashes.view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["item", "shingle"])


def index_items(rows: list[tuple[int, str]], shingle: np.ndarray, count: np.ndarray) -> Items | None:
    """Items of at least ``SHINGLE_WORDS`` words; shorter ones would match nearly any text and are left out.

    ``count`` tells how many different texts of the whole benchmark have each ``shingle`` of these items.
    """
    texts = pa.array([text for _, text in rows], pa.string())
    ids, words = [], []
    for a, b, block in word_blocks(texts, fold=LATIN_CASE, separators=MARKS):
        for i in range(a, b):
            own = block.hashes[block.bounds[i - a]:block.bounds[i - a + 1]]
            if len(own) >= SHINGLE_WORDS:
                ids.append(rows[i][0])
                words.append(own)
    if not ids:
        return None
    sizes = np.array([len(w) for w in words])
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    parts = shingles(Words(np.concatenate(words), bounds), SHINGLE_WORDS)
    sets = [np.unique(parts.hashes[a:b]) for a, b in zip(parts.bounds[:-1], parts.bounds[1:], strict=True)]
    # A shingle that many items share says little about any one of them.
    keys, order = np.unique(np.concatenate(sets)), np.argsort(shingle)
    weights = 1 / count[order[np.searchsorted(shingle, keys, sorter=order)]]
    totals = np.array([weights[np.searchsorted(keys, s)].sum() for s in sets])
    prints = _prints(np.array([_votes(own, weights[np.searchsorted(keys, own)])[-1] for own in sets]))
    lengths, length = np.unique(sizes, return_inverse=True)
    least = np.full(len(lengths), np.inf)
    np.minimum.at(least, length, totals)
    blocks = _block_keys(prints, length, NEAR_ITEM)
    order = np.argsort(blocks, axis=None, kind="stable")
    return Items(ids, sizes, sets, keys, weights, totals, prints, lengths, least,
                 blocks.ravel()[order], (order // blocks.shape[1]).astype(np.int32))


def _candidates(items: Items, n_words: int, parts: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Items whose fingerprint lies within the radius of that of a window of their length."""
    found = [np.zeros(0, np.int32)]
    for first in range(0, len(parts), STRETCH):
        own = slice(first, first + STRETCH + int(items.sizes.max()))
        known = np.flatnonzero(weight[own])
        votes = _votes(parts[own][known], weight[own][known])
        total = np.concatenate([[0.0], np.cumsum(weight[own][known])])
        prints, lengths = [], []
        for i, size in enumerate(items.lengths):
            n = min(int(size), n_words) - SHINGLE_WORDS + 1  # a document shorter than the item is one window
            # A window moved on to its next known shingle loses none, so only these starts count.
            start = np.minimum(known, len(weight[own]) - n)
            low, high = np.searchsorted(known, start), np.searchsorted(known, start + n)
            enough = total[high] - total[low] >= SIMILARITY * items.least[i] - 1e-9
            if enough.any():
                prints.append(np.unique(_prints(votes[high[enough]] - votes[low[enough]])))
                lengths.append(np.full(len(prints[-1]), i))
        if prints:
            found.append(_within_radius(items, np.concatenate(prints), np.concatenate(lengths)))
    return np.unique(np.concatenate(found))


def _within_radius(items: Items, prints: np.ndarray, length: np.ndarray) -> np.ndarray:
    keys = _block_keys(prints, length, NEAR_WINDOW)
    low = np.searchsorted(items.blocks, keys.ravel())
    n = np.searchsorted(items.blocks, keys.ravel(), side="right") - low
    owner = items.owners[np.arange(n.sum()) + np.repeat(low - np.cumsum(n) + n, n)]
    differ = np.bitwise_count(items.prints[owner] ^ np.repeat(np.repeat(prints, keys.shape[1]), n))
    return np.unique(owner[differ <= RADIUS])


def _search(items: Items, n_words: int, parts: np.ndarray, weight: np.ndarray) -> dict[int | None, tuple]:
    """The best match of each item in one document, by item id: similarity, first word and length."""
    best: dict[int | None, tuple] = {}
    for i in _candidates(items, n_words, parts, weight):
        length = min(int(items.sizes[i]), n_words)
        start = np.arange(n_words - length + 1)
        if found := _closest(items, i, parts, weight, start, start + length):
            best[items.ids[i]] = max(best.get(items.ids[i], found), found)
    return best


def _closest(items: Items, i: int, parts: np.ndarray, weight: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple | None:
    """Similarity, negated first word and length of the window most similar to item ``i``; None below ``SIMILARITY``."""
    at, own_set = np.minimum(np.searchsorted(items.sets[i], parts), len(items.sets[i]) - 1), items.sets[i]
    shared_weight = np.where(own_set[at] == parts, weight, 0.0)
    total = np.concatenate([[0.0], np.cumsum(shared_weight)])
    # What a window shares with the item, repeats included, bounds their similarity.
    bound = (total[end - SHINGLE_WORDS + 1] - total[start]) / items.totals[i] + 1e-9
    best = None
    near = np.flatnonzero(bound >= SIMILARITY)
    for w in near[np.argsort(-bound[near], kind="stable")]:
        if bound[w] < (best[0] if best else SIMILARITY):
            break
        a, b = int(start[w]), int(end[w])
        _, first = np.unique(parts[a:b - SHINGLE_WORDS + 1], return_index=True)
        shared = shared_weight[a + first].sum()
        # Shingles that the item lacks weigh as much as its own do on average.
        foreign = np.count_nonzero(shared_weight[a + first] == 0)
        union = items.totals[i] * (1 + foreign / len(items.sets[i]))
        if shared >= SIMILARITY * union:
            found = (float(shared / union), -a, b - a)
            best = max(best, found) if best else found
    return best


def _matches(batch: pa.RecordBatch, items: Items) -> Iterator[tuple[int, dict[int | None, tuple]]]:
    """Row number and matches of the documents that hold an item."""
    for a, _, block in word_blocks(batch["text"], fold=LATIN_CASE, separators=MARKS):
        parts = shingles(block, SHINGLE_WORDS)
        at = np.minimum(np.searchsorted(items.keys, parts.hashes), len(items.keys) - 1)
        weight = np.where(items.keys[at] == parts.hashes, items.weights[at], 0.0)
        total = np.concatenate([[0.0], np.cumsum(weight)])
        # A window that matches lies in one of the longest item's length, which then weighs at least as much.
        n = parts.counts
        end = np.minimum(np.arange(len(weight)) + items.sizes.max(), np.repeat(parts.bounds[1:], n))
        enough = total[end] - total[:-1] >= SIMILARITY * items.totals.min() - 1e-9
        rows = np.unique(np.repeat(np.arange(len(n)), n)[enough])
        for row in rows[block.counts[rows] >= SHINGLE_WORDS]:
            own = slice(parts.bounds[row], parts.bounds[row + 1])
            if found := _search(items, int(block.counts[row]), parts.hashes[own], weight[own]):
                yield a + int(row), found


def _hits(batches: Iterable[pa.RecordBatch], items: Items) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch["doc_id"]
        rows = [(ids[row].as_py(), item, s, -first, n) for row, found in _matches(batch, items)
                for item, (s, first, n) in found.items()]
        columns = list(zip(*rows, strict=True)) or [[]] * 5
        kinds = [pa.int64(), pa.int64(), pa.float64(), pa.int64(), pa.int64()]
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
                                         names=["doc_id", "item_id", "similarity", "first_word", "n_words"])


def _without_hits(batches: Iterable[pa.RecordBatch], items: Items) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keep = np.ones(len(batch), dtype=bool)
        keep[[row for row, _ in _matches(batch, items)]] = False
        yield batch.filter(pa.array(keep))


def _passes(benchmark: DataFrame) -> Iterator[Items]:
    """The benchmark in blocks of bounded size."""
    own = benchmark.where("text is not null").select(F.col("item_id").cast("long"), "text")
    n, size = own.agg(F.count("*"), F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()
    passes = max(1, -(-n // PASS_ITEMS), -(-size // PASS_BYTES))
    kind = "item long, shingle long"
    counts = stored(own.select("text").mapInArrow(_item_shingles, kind).distinct().groupBy("shingle").count(), "shingles")
    for i in range(passes):
        part = own.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == i)
        known = part.select("text").mapInArrow(_item_shingles, kind).select("shingle").distinct().join(counts, "shingle").toArrow()
        shingle, count = (known[c].to_numpy() for c in ("shingle", "count"))
        if items := index_items([tuple(r) for r in part.collect()], shingle.view(np.uint64), count):
            yield items


def benchmark_matches(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Pairs of a document (doc_id, text) and a benchmark item (item_id, text) that it contains.

    Returns doc_id, item_id, similarity (weighted Jaccard of three-word shingles,
    0.5 or more), and first_word and n_words of the best matching window. Case,
    punctuation and spacing do not matter. Documents without a match have no row;
    null and empty texts match nothing, nor do items of fewer than three words.
    Items without an id are searched for too and reported with a null item_id, the
    best match of them all. Repeated documents each give their rows. Other columns
    are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    found = [docs.mapInArrow(lambda b, items=items: _hits(b, items), _HITS) for items in _passes(benchmark)]
    return reduce(DataFrame.union, found) if found else docs.sparkSession.createDataFrame([], _HITS)


def without_matches(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs``, with all their columns, that contain no benchmark item.

    ``docs`` needs a text and may have any other columns. Null and empty texts stay,
    repeated rows are judged alike, and without items every row stays.
    """
    for items in _passes(benchmark):
        docs = docs.mapInArrow(lambda b, items=items: _without_hits(b, items), docs.schema)
    return docs


def benchmark_matches_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents that hold a benchmark item."""
    return benchmark_matches(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
