"""The trie of all conversations: which openings they share, and what storing each only once saves.

Every sequence of first turns that some conversation starts with is a node. Each task
puts the conversations it reads into a :class:`~txnflow.llm.ztrie.ZTrie` and
hands on one row for each of its nodes, not one for each conversation, so an opening that a large part
of all conversations shares is not gathered anywhere. Nodes meet by a 128-bit hash of their turns.
"""

from __future__ import annotations

import hashlib
import operator
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txnflow.llm.storage import stored
from txnflow.llm.ztrie import ZTrie

# Turns of one conversation that are summed up in one piece; longer conversations are cut.
PIECE = 1024
# Turns that a task puts into its tries before it hands on their nodes.
TRIE_TURNS = 200_000
KEY, PARENT = ["a", "b"], ["parent_a", "parent_b"]


def numbered(turns: DataFrame, *columns: str | Column) -> DataFrame:
    """conv_id, place (from 1 by turn, null first, then role and text) and ``columns`` of ``turns``.

    Turns are sorted across tasks, so that a very long conversation is numbered by several.
    """
    order = ["conv_id", "turn", "role", "text"]
    placed = stored(turns.repartitionByRange(*order).sortWithinPartitions(*order)
                    .select("conv_id", F.monotonically_increasing_id().alias("at"), *columns), "placed") \
        .withColumn("part", F.shiftright("at", 33))
    earlier = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    runs = placed.groupBy("conv_id", "part").agg(F.min("at").alias("first"), F.count("*").alias("n")) \
        .select("conv_id", "part", (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first") + 1).alias("shift"))
    return placed.join(runs, ["conv_id", "part"]).withColumn("place", F.col("at") + F.col("shift")).drop("at", "part", "shift")


def _running(rows: DataFrame, columns: list[str], total: Callable[[str], Column], join: Callable[[Column, Column], Column],
             upwards: bool = False) -> DataFrame:
    """``rows`` with each of ``columns`` totalled over a conversation's turns up to each depth, or ``upwards`` from its end."""
    rows = rows.withColumn("piece", F.expr(f"depth div {PIECE}"))
    by = F.desc if upwards else F.asc
    pieces = rows.groupBy("conv_id", "piece").agg(*(total(c).alias(c) for c in columns))
    earlier = Window.partitionBy("conv_id").orderBy(by("piece")).rowsBetween(Window.unboundedPreceding, -1)
    pieces = pieces.select("conv_id", "piece", *(F.coalesce(total(c).over(earlier), F.lit(0)).alias(f"earlier_{c}") for c in columns))
    inside = Window.partitionBy("conv_id", "piece").orderBy(by("depth")).rowsBetween(Window.unboundedPreceding, 0)
    return rows.withColumns({c: total(c).over(inside) for c in columns}).join(pieces, ["conv_id", "piece"]) \
        .withColumns({c: join(F.col(c), F.col(f"earlier_{c}")) for c in columns}) \
        .drop("piece", *(f"earlier_{c}" for c in columns))


def _paths(turns: DataFrame) -> DataFrame:
    """Every turn with its depth, the key of all turns up to it, the key up to the one before, and its length."""
    hashed = numbered(turns, F.xxhash64("role", "text").alias("one"), F.xxhash64(F.lit(1), "role", "text").alias("other"),
                      F.char_length("text").alias("chars"))
    own = hashed.select("conv_id", F.col("place").alias("depth"), F.col("chars").cast("long").alias("chars"),
                        F.xxhash64("one", "place").alias("a"), F.xxhash64("other", "place").alias("b")) \
        .withColumns({"parent_a": F.col("a"), "parent_b": F.col("b")})
    keys = _running(own, KEY, F.bit_xor, Column.bitwiseXOR)
    return keys.withColumns({p: F.col(p).bitwiseXOR(F.col(k)) for p, k in zip(PARENT, KEY, strict=True)})


def _merge_paths(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each node of the tries that the turns make, with the number of conversations and the lowest id."""
    names = [*KEY, *PARENT, "depth", "chars", "n_convs", "conv_id"]

    def nodes() -> pa.RecordBatch:
        rows = []
        for root, trie in tries.items():
            for path, at, n, lowest in trie.expanded():
                a, b, depth, chars = path[at - 1]
                rows.append((a, b, *(path[at - 2][:2] if at > 1 else root), depth, chars, n, lowest))
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (zip(*rows) if rows else [[]] * len(names))], names=names)

    tries, held = {}, 0
    for batch in batches:
        columns = [batch[c].to_pylist() for c in ("conv_id", *PARENT, *KEY, "depth", "chars")]
        path, root, owner = [], None, None
        for conv_id, parent_a, parent_b, *key in zip(*columns, strict=True):
            if conv_id != owner or path[-1][:2] != (parent_a, parent_b):
                if path:
                    tries.setdefault(root, ZTrie()).insert(path, owner)
                path, root, owner = [], (parent_a, parent_b), conv_id
            path.append(tuple(key))
        if path:
            tries.setdefault(root, ZTrie()).insert(path, owner)
        held += batch.num_rows
        if held >= TRIE_TURNS:
            yield nodes()
            tries, held = {}, 0
    yield nodes()


def _digest_ids(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of the comma-joined ids of each key, from rows sorted by key and id; no list of ids is held."""
    key, digest, done = None, None, []
    for batch in batches:
        for *new, conv_id in zip(*(batch[c].to_pylist() for c in (*KEY, "conv_id")), strict=True):
            if new != key:
                if key:
                    done.append((*key, digest.hexdigest()))
                key, digest = new, hashlib.sha256(str(conv_id).encode())
            else:
                digest.update(f",{conv_id}".encode())
        yield _digests(done)
        done = []
    yield _digests([(*key, digest.hexdigest())] if key else [])


def _digests(rows: list[tuple]) -> pa.RecordBatch:
    a, b, digest = zip(*rows, strict=True) if rows else ([], [], [])
    return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64()), pa.array(digest, pa.string())], names=[*KEY, "ends_sha256"])


def conversation_prefixes(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each distinct sequence of first turns, the empty one (depth 0) included.

    ``turns`` has conv_id, turn, role and text; ``conversations`` (conv_id) can name further ones without turns.
    Turns are taken by turn (null first), equal ones by role and text. A null role
    or text counts as empty, repeated rows as turns of their own. Rows without
    conv_id are left out, other columns ignored. Without conversations there are no rows.

    Returns, beside depth and ends_sha256, longs:

    * conv_id, the lowest of the conversations that start this way; n_convs, their number.
    * parent_conv_id, that of the sequence one turn shorter (null at depth 0); n_children, how many go on from here.
    * n_leaves, the sequences from here on (or this one) that no conversation continues.
    * saved_tokens, the code points saved from here on by storing the last turn of every sequence once, not once a conversation.
    * ends_sha256, of the ids of the conversations that end here, in rising order, joined by commas: a list to compare by.
      One task digests the list of one sequence, as SHA-256 allows no other way, but holds only one batch of it.
    """
    turns = turns.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id"), "turn",
                                                      *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")))
    paths = stored(_paths(turns), "paths")
    last = paths.groupBy("conv_id").agg(F.max(F.struct("depth", *KEY)).alias("last"))
    ends = last.select("conv_id", *(f"last.{k}" for k in KEY))
    if conversations is not None:
        ids = conversations.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id")).distinct()
        ends = ends.join(ids, "conv_id", "full").na.fill(0, KEY)
    ends = stored(ends, "ends")
    whole = ends.agg(F.min("conv_id"), F.count("*")).first()
    digests = ends.repartition(*KEY).sortWithinPartitions(*KEY, "conv_id").mapInArrow(_digest_ids, "a long, b long, ends_sha256 string")

    nodes = paths.mapInArrow(_merge_paths, "a long, b long, parent_a long, parent_b long, depth long, chars long, n_convs long, conv_id long") \
        .groupBy(*KEY, *PARENT, "depth", "chars").agg(F.sum("n_convs").alias("n_convs"), F.min("conv_id").alias("conv_id"))
    nodes = stored(nodes, "nodes")
    children = nodes.groupBy(*(F.col(p).alias(k) for p, k in zip(PARENT, KEY, strict=True))).agg(F.count("*").alias("n_children"))
    nodes = stored(nodes.join(children, KEY, "left").na.fill(0, ["n_children"]).withColumns({
        "n_leaves": (F.col("n_children") == 0).cast("long"), "saved_tokens": (F.col("n_convs") - 1) * F.col("chars")}), "counted")

    # A conversation is the lowest from some depth on. What its nodes there add up to counts for all nodes above them too.
    sums = ["n_leaves", "saved_tokens"]
    tops = stored(nodes.groupBy("conv_id").agg(F.min_by(F.struct("depth", *PARENT), "depth").alias("top"), *(F.sum(c).alias(c) for c in sums))
                  .select("conv_id", F.col("top.depth").alias("top"), *(f"top.{p}" for p in PARENT), *sums), "tops")
    above = paths.select("conv_id", "depth", *KEY).join(tops.select("conv_id", "top", *sums), "conv_id").where("depth < top") \
        .groupBy(*KEY).agg(*(F.sum(c).alias(f"more_{c}") for c in sums))
    parents = tops.join(nodes.select(*(F.col(k).alias(p) for p, k in zip(PARENT, KEY, strict=True)), F.col("conv_id").alias("parent_conv_id")), PARENT) \
        .select("conv_id", F.col("top").alias("depth"), "parent_conv_id")
    below = _running(nodes, sums, F.sum, operator.add, upwards=True).join(above, KEY, "left").join(parents, ["conv_id", "depth"], "left") \
        .withColumns({c: F.col(c) + F.coalesce(f"more_{c}", F.lit(0)) for c in sums}) \
        .withColumn("parent_conv_id", F.when(F.col("depth") == 1, F.lit(whole[0])).otherwise(F.coalesce("parent_conv_id", "conv_id")))
    root = nodes.agg(F.count_if(F.col("depth") == 1).alias("n_children"), *(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in sums)).select(
        F.lit(whole[0]).cast("long").alias("conv_id"), F.lit(0).cast("long").alias("depth"), F.lit(None).cast("long").alias("parent_conv_id"),
        F.lit(whole[1]).cast("long").alias("n_convs"), "n_children", F.greatest("n_leaves", F.lit(1)).alias("n_leaves"), "saved_tokens",
        *(F.lit(0).cast("long").alias(k) for k in KEY)).where("n_convs > 0")
    none = F.lit(hashlib.sha256(b"").hexdigest())
    return below.select(root.columns).unionAll(root).join(digests, KEY, "left") \
        .select(*root.columns[:-2], F.coalesce("ends_sha256", none).alias("ends_sha256"))
