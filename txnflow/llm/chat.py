"""Conversations rendered once for every participant, who then speaks as the assistant.

A model learns from a dialogue what any of its speakers would say. For each of
them the whole dialogue is rendered with that speaker's turns under the assistant
tag and everyone else as a named user; only the former are to be learnt from.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Turns rendered into one text. Longer conversations continue in further parts.
PART_TURNS = 128
# Turns of the part before that a further part repeats, so that its first replies have something to answer.
CONTEXT_TURNS = 8
# Turn numbers of a long conversation that one task puts in order.
BLOCK_TURNS = 1024
START, END = "<|im_start|>", "<|im_end|>"


def _numbered(rows: DataFrame) -> DataFrame:
    """``rows`` with at, their place in the conversation from 0.

    Places are counted within blocks of turn numbers, so that no task orders a whole conversation.
    """
    keys = ["conv_id", "block"]
    # Rows without a number come first; they have no order, so a hash spreads them over blocks of their own.
    blocks = rows.withColumn("block", F.coalesce(
        F.floor(F.col("turn") / BLOCK_TURNS), F.shiftright(F.xxhash64("role", "text"), 48) - (1 << 60)))
    before = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = blocks.groupBy(keys).count().select(*keys, F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    within = F.row_number().over(Window.partitionBy(keys).orderBy("turn", "role", "text"))
    return blocks.withColumn("within", within).alias("b").join(
        starts.alias("s"), F.col("b.conv_id").eqNullSafe(F.col("s.conv_id")) & (F.col("b.block") == F.col("s.block"))) \
        .select("b.conv_id", "turn", "role", "text", (F.col("start") + F.col("within") - 1).alias("at"))


def _parts(rows: DataFrame) -> DataFrame:
    """conv_id, part, n_turns and turns of every part; turns that it only repeats are marked as context."""
    long = rows.groupBy("conv_id").count().where(F.col("count") > PART_TURNS)
    same = F.col("r.conv_id").eqNullSafe(F.col("l.conv_id"))
    short = rows.alias("r").join(long.alias("l"), same, "left_anti").withColumn("at", F.lit(0).cast("long"))
    cut = _numbered(rows.alias("r").join(long.alias("l"), same, "left_semi"))
    part = F.floor(F.col("at") / PART_TURNS)
    repeated = cut.where(F.col("at") % PART_TURNS >= PART_TURNS - CONTEXT_TURNS)
    placed = short.unionByName(cut).withColumns({"part": part, "context": F.lit(False)}) \
        .unionByName(repeated.withColumns({"part": part + 1, "context": F.lit(True)}))
    parts = placed.groupBy("conv_id", "part").agg(
        F.count_if(~F.col("context")).alias("n_turns"),
        F.array_sort(F.collect_list(F.struct("at", "turn", "role", "text", "context"))).alias("turns")).where("n_turns > 0")
    # Every further part opens with the first system turn, unless it comes later or is repeated anyway.
    opening = cut.where("role = 'system'").groupBy("conv_id").agg(
        F.min(F.struct("at", "turn", "role", "text", F.lit(True).alias("context"))).alias("opening"))
    return parts.alias("r").join(opening.alias("l"), same, "left").select(
        "r.conv_id", "part", "n_turns", F.when(F.col("opening.at") < F.get("turns", F.lit(0))["at"],
                                               F.array_prepend("turns", F.col("opening"))).otherwise(F.col("turns")).alias("turns"))


def rotate_perspectives(turns: DataFrame) -> DataFrame:
    """A text for each participant and part of every conversation in ``turns`` (conv_id, turn, role, text).

    Participants are the roles other than system; a null role is one named
    "unknown". Turns stand in the order of their number, then role and text; those
    without a number come first. Repeated rows are repeated in the text. Null texts
    count as empty, and rows without conv_id as one conversation. Marks like "<|"
    inside a text get a space, so that no text can close its own turn. Other columns
    are ignored.

    A conversation of more than ``PART_TURNS`` turns continues in further parts. Each
    opens with the first system turn and the last turns of the part before, as
    context that is not learnt from again.

    Returns conv_id, speaker, part, n_turns (without the repeated ones), text and
    learn: start and length, in characters of text, of what the speaker says, its
    closing mark included. A conversation of system turns alone has no rows.
    """
    rows = turns.select(
        "conv_id", F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit("unknown")).alias("role"),
        F.replace(F.coalesce("text", F.lit("")), F.lit("<|"), F.lit("< |")).alias("text"))
    speakers = rows.where("role <> 'system'").select("conv_id", F.col("role").alias("speaker")).distinct()
    own = F.col("speaker")

    def head(t):
        return F.when(t["role"] == own, f"{START}assistant\n").when(t["role"] == "system", f"{START}system\n") \
            .otherwise(F.concat(F.lit(f"{START}user name="), t["role"], F.lit("\n")))

    said = F.transform("turns", lambda t: F.struct(
        head(t).alias("head"), F.concat(t["text"], F.lit(END)).alias("body"), ((t["role"] == own) & ~t["context"]).alias("own")))
    spans = F.expr("""aggregate(said, named_struct('at', 0L, 'spans', cast(array() AS array<struct<start: bigint, length: bigint>>)),
        (a, t) -> named_struct('at', a.at + length(t.head) + length(t.body) + 1, 'spans', CASE WHEN t.own
            THEN array_append(a.spans, named_struct('start', a.at + length(t.head), 'length', cast(length(t.body) AS bigint)))
            ELSE a.spans END), a -> a.spans)""")
    return (
        _parts(rows).alias("p").join(speakers.alias("s"), F.col("p.conv_id").eqNullSafe(F.col("s.conv_id")))
        .select("p.*", "speaker").withColumn("said", said)
        .select("conv_id", "speaker", "part", "n_turns",
                F.array_join(F.transform("said", lambda t: F.concat(t["head"], t["body"], F.lit("\n"))), "").alias("text"),
                spans.alias("learn"))
    )


def rotate_perspectives_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every conversation from the perspective of each participant."""
    return rotate_perspectives(spark.read.parquet(f"{sf_dir}/conversations.parquet"))
