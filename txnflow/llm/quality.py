"""Quality rules whose cutoffs come with a guarantee on how many good texts they reject.

Every rule compares one ratio of a text with a cutoff. For each stratum, labelled
texts decide which cutoffs are safe: a cutoff passes if the exact binomial
probability of seeing so few good texts rejected, were the true share at the
limit, is below the error level. The level is divided among all strata and
rules. Within a rule, cutoffs are tried from the mildest on and only up to the
first that fails, so trying many costs nothing. Of the safe cutoffs, the one that
parts bad from good texts best is taken; a rule without any rejects nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txnflow.llm.storage import stored

SPACE = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
# Share of good texts that each rule may reject in each stratum, and the chance that any of these limits is broken.
MAX_REJECTED = 0.01
ERROR_LEVEL = 0.05
# Cutoffs are the multiples of 1 / STEPS up to 2.
STEPS = 50
RULES = {
    "symbols": "n_symbols / word_chars",
    "dup_lines": "n_dup_lines / n_lines",
    "repeats": "n_repeat_words / n_words",
    "shouts": "n_shouts / n_words",
}
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50


def _count(text: str, characters: str) -> Column:
    return (F.length(text) - F.length(F.translate(text, characters, ""))).cast("long")


def text_measures(docs: DataFrame) -> DataFrame:
    """``docs`` with n_words, word_chars, n_symbols, n_shouts, n_lines, n_dup_lines and n_repeat_words in place of text.

    Words are runs of characters other than space and 0x09-0x0D; lines without a
    word do not count. n_repeat_words counts the words in 3-word windows that a
    text has at least twice. A null text has no words.
    """
    rest = [c for c in docs.columns if c != "text"]
    sizes = ["n_words", "word_chars", "n_symbols", "n_shouts", "n_lines", "n_dup_lines"]
    # Every 3-word window becomes its hash and its position: once sorted, equal windows are neighbours.
    windows = """CASE WHEN n_words > 3 THEN sort_array(transform(sequence(0L, n_words - 3),
        i -> struct(xxhash64(words[i], words[i + 1], words[i + 2]) AS hash, i AS at)))
        ELSE cast(array() AS array<struct<hash: bigint, at: bigint>>) END"""
    repeated = """sort_array(transform(filter(windows, (x, k) ->
        coalesce(x.hash = get(windows, k - 1).hash, false) OR
        coalesce(x.hash = get(windows, k + 1).hash, false)), x -> x.at))"""
    covered = "aggregate(transform(at, (x, k) -> least(3L, coalesce(get(at, k + 1) - x, 3L))), 0L, (a, b) -> a + b)"
    return (
        docs.withColumn("text", F.coalesce("text", F.lit("")))
        .select(*rest, F.array_remove(F.split("text", r"[\x20\x09-\x0D]+"), "").alias("words"),
                F.filter(F.split("text", "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")).alias("lines"),
                F.length(F.translate("text", SPACE, "")).cast("long").alias("word_chars"),
                _count("text", SYMBOLS).alias("n_symbols"), _count("text", "!").alias("n_shouts"))
        .withColumns({"n_words": F.size("words").cast("long"), "n_lines": F.size("lines").cast("long")})
        .withColumn("n_dup_lines", F.col("n_lines") - F.size(F.array_distinct("lines")))
        .select(*rest, *sizes, F.expr(windows).alias("windows"))
        .select(*rest, *sizes, F.expr(repeated).alias("at"))
        .select(*rest, *sizes, F.expr(covered).alias("n_repeat_words"))
    )


def _rule_steps() -> Column:
    """Each rule with the step that a text's ratio reaches; a cutoff at this step or below rejects it."""
    return F.array(*(
        F.struct(F.lit(name).alias("rule"),
                 F.least(F.lit(2 * STEPS), F.floor(F.coalesce(F.expr(f"try_divide({r.replace(' / ', ', ')})"), F.lit(0.0)) * STEPS))
                 .cast("int").alias("step"))
        for name, r in RULES.items()))


def binomial_tail(k: str, n: str, share: float) -> Column:
    """Log probability of at most ``k`` successes in ``n`` trials; 0 where ``k`` is no less than expected."""
    odds = share / (1 - share)
    return F.expr(f"""
        CASE WHEN {k} >= {n} * {share} THEN 0D WHEN {k} = 0 THEN {n} * ln(1 - {share}D) ELSE aggregate(
            sequence(1L, {k}),
            named_struct('term', {n} * ln(1 - {share}D), 'total', {n} * ln(1 - {share}D)),
            (a, i) -> named_struct(
                'term', a.term + ln(({n} - i + 1) / i * {odds}D),
                'total', a.total + log1p(exp(a.term + ln(({n} - i + 1) / i * {odds}D) - a.total))),
            a -> a.total) END""")


def safe_cutoffs(measured: DataFrame) -> DataFrame:
    """``(stratum, cutoffs)`` from labelled texts (stratum, good boolean and the measures); cutoffs maps rule to step."""
    counts = measured.select("stratum", "good", F.inline(_rule_steps())).groupBy("stratum", "rule", "step") \
        .agg(F.count_if("good").alias("good"), F.count_if(~F.col("good")).alias("bad"))
    family = Window.partitionBy("stratum", "rule")
    above = family.orderBy(F.desc("step"))
    tried = (
        counts.withColumns({f"{c}_out": F.sum(c).over(above) for c in ("good", "bad")}
                           | {f"{c}_all": F.sum(c).over(family) for c in ("good", "bad")})
        .where("step > 0").withColumn("tail", binomial_tail("good_out", "good_all", MAX_REJECTED))
    )
    families = counts.select("stratum").distinct().agg(F.count("*").alias("strata"))
    gain = F.col("bad_out") / F.greatest("bad_all", F.lit(1)) - F.col("good_out") / F.greatest("good_all", F.lit(1))
    return (
        tried.crossJoin(F.broadcast(families))  # one row
        .withColumn("safe", F.exp("tail") * F.col("strata") * len(RULES) <= ERROR_LEVEL)
        .withColumn("safe", F.min("safe").over(above)).where("safe").withColumn("gain", gain).where("gain > 0")
        .groupBy("stratum", "rule").agg(F.max_by("step", F.struct("gain", "step")).alias("step"))
        .groupBy("stratum").agg(F.map_from_entries(F.collect_list(F.struct("rule", "step"))).alias("cutoffs"))
    )


def quality_verdicts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Every row of ``docs`` (doc_id, text, lang) with its measures and whether it is kept.

    ``labels`` (doc_id, quality 0 or 1) says which texts are good; strata are
    languages, those without one forming their own. base_failed marks texts of
    fewer than 50 words and those with over half of their words in repeated
    3-word windows; they are never kept. Without enough labels nothing else is
    rejected. Repeated rows are judged alike. Other columns are ignored.

    Returns doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    base_failed, kept, and failed_rules, the names of the rules that a text broke.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("lang", F.lit("")).alias("stratum"), "text")
    measured = stored(text_measures(docs), "measures")
    labels = labels.where("quality is not null").groupBy("doc_id").agg((F.min("quality") > 0).alias("good"))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    cutoffs = safe_cutoffs(measured.where(~failed).join(labels, "doc_id"))
    broken = F.filter(_rule_steps(), lambda r: F.coalesce(r["step"] >= F.try_element_at("cutoffs", r["rule"]), F.lit(False)))
    return (
        measured.join(cutoffs, "stratum", "left").withColumn("base_failed", failed)
        .withColumn("failed_rules", F.array_join(F.transform(broken, lambda r: r["rule"]), ","))
        .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                (~F.col("base_failed") & (F.col("failed_rules") == "")).alias("kept"), "failed_rules")
    )


def quality_verdicts_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality verdict on every document."""
    return quality_verdicts(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/labels.parquet"))
