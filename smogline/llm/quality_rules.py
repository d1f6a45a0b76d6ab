"""Quality rules kept as a ledger of failure bits.

Every rule is evaluated once per text.  The ledger keeps the measurements and
one bit for each rule that failed.  A policy is a versioned set of rules; it is
applied by masking the bits, and the effect of leaving a rule out is counted
from the bits alone, without reading a text again.

Null texts have no words, lines or symbols.  The ledger has one row per input
row, so repeated rows stay repeated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from smogline.llm.common import SPACED_WORD, corpus_table, words_of

SYMBOLS = r"[#*$%&|<>]"


def _repeated_words(placed: Column) -> Column:
    """Words that lie in a three-word window standing twice or more.

    ``placed`` holds the hash ``h`` and position ``i`` of each window, sorted,
    so that equal windows are neighbours."""
    near = F.arrays_zip(
        placed.alias("here"),
        F.concat(F.array(F.lit(None).cast("struct<h:bigint,i:int>")), placed).alias("before"),
        F.slice(placed, F.lit(2), F.size(placed)).alias("after"),
    )
    twice = F.filter(near, lambda x: x["here"].isNotNull() & (
        F.coalesce(x["here"]["h"] == x["before"]["h"], F.lit(False))
        | F.coalesce(x["here"]["h"] == x["after"]["h"], F.lit(False))))
    starts = F.sort_array(F.transform(twice, lambda x: x["here"]["i"]))
    # Each window adds its three words, less those of the window before it.
    return F.aggregate(
        starts, F.struct(F.lit(0).cast("long").alias("n"), F.lit(-3).alias("last")),
        lambda s, i: F.struct((s["n"] + F.least(F.lit(3), i - s["last"])).alias("n"), i.alias("last")),
        lambda s: s["n"],
    )


def measure(docs: DataFrame) -> DataFrame:
    """Measurements of ``docs`` (``id``, ``text``), one row per row."""
    text = F.coalesce("text", F.lit(""))
    split = docs.select(
        "id", text.alias("text"), words_of(F.col("text")).alias("w"),
        F.filter(F.split(text, "\n", -1), lambda line: line.rlike(SPACED_WORD)).alias("lines"),
    )
    triples = F.arrays_zip(
        F.col("w").alias("a"),
        F.slice("w", F.lit(2), F.greatest(F.size("w"), F.lit(1))).alias("b"),
        F.slice("w", F.lit(3), F.greatest(F.size("w"), F.lit(1))).alias("c"),
    )
    windows = F.slice(F.transform(triples, lambda t: F.xxhash64(t["a"], t["b"], t["c"])),
                      F.lit(1), F.greatest(F.size("w") - 2, F.lit(0)))
    hashed = split.withColumn("windows", windows)
    # Most texts repeat no window and need no sorting.
    hashed = hashed.withColumn("placed", F.when(
        F.size(F.array_distinct("windows")) < F.size("windows"),
        F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i")))),
    ))
    return hashed.select(
        "id",
        F.size("w").cast("long").alias("n_words"),
        F.char_length(F.array_join("w", "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.when(F.col("placed").isNotNull(), _repeated_words(F.col("placed"))).otherwise(F.lit(0)).cast("long")
        .alias("n_repeat_words"),
        F.size("lines").cast("long").alias("n_lines"),
        F.regexp_count("text", F.lit("!")).cast("long").alias("n_exclaims"),
    )


def rules() -> dict[str, Column]:
    """Failure conditions over the measurements; a rule's bit is its place."""
    n_words = F.greatest("n_words", F.lit(1))
    return {
        "few_words": F.col("n_words") < 50,
        "repeated_words": 100 * F.col("n_repeat_words") > 50 * F.col("n_words"),
        "symbols": F.col("n_symbols") > 0.25 * n_words,
        "shouting": F.col("n_exclaims") > 0.5 * n_words,
        "duplicate_lines": (F.col("n_dup_lines") > 0.5 * F.col("n_lines")) & (F.col("n_lines") >= 4),
        "endless_words": F.col("word_chars") > 200 * n_words,
    }


# Policy versions and the rules each applies.
POLICIES = {
    "base": ("few_words", "repeated_words"),
    "v1": ("few_words", "repeated_words", "symbols", "shouting", "duplicate_lines", "endless_words"),
}


def mask_of(policy: str) -> int:
    names = list(rules())
    return sum(1 << names.index(name) for name in POLICIES[policy])


def rule_ledger(docs: DataFrame) -> DataFrame:
    """Measurements and ``failed_bits`` of ``docs`` (``id``, ``text``)."""
    measured = measure(docs)
    bits = F.lit(0).cast("long")
    for place, failed in enumerate(rules().values()):
        bits = bits + F.when(failed, F.lit(1 << place)).otherwise(F.lit(0)).cast("long")
    return measured.withColumn("failed_bits", bits)


def passes(policy: str) -> Column:
    """True when a ledger row fails no rule of the policy."""
    return F.col("failed_bits").bitwiseAND(F.lit(mask_of(policy)).cast("long")) == 0


def ablations(ledger: DataFrame, policy: str) -> DataFrame:
    """Per rule of a policy: ``failed`` rows, and ``regained`` rows that would
    pass if only this rule were left out."""
    names, mask = list(rules()), mask_of(policy)
    counts = ledger.groupBy(F.col("failed_bits").bitwiseAND(F.lit(mask).cast("long")).alias("bits")).agg(F.count("*").alias("n"))
    each = F.explode(F.array(*[
        F.struct(F.lit(name).alias("rule"), F.lit(1 << names.index(name)).cast("long").alias("bit"))
        for name in POLICIES[policy]
    ]))
    return (
        counts.select("bits", "n", each.alias("r"))
        .groupBy("r.rule")
        .agg(
            F.sum(F.when(F.col("bits").bitwiseAND(F.col("r.bit")) != 0, F.col("n")).otherwise(0)).alias("failed"),
            F.sum(F.when(F.col("bits") == F.col("r.bit"), F.col("n")).otherwise(0)).alias("regained"),
        )
    )


def quality_rule_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, the measurements, the base verdict and the verdict of the
    current policy."""
    ledger = rule_ledger(corpus_table(spark, tables_dir).select(F.col("doc_id").alias("id"), "text"))
    return ledger.select(
        F.col("id").alias("doc_id"), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~passes("base")).alias("base_failed"), passes("v1").alias("kept"), "failed_bits",
    )
