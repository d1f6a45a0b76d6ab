"""Mixing sources to target weights by systematic sampling.

Every source gets a target share of all words.  Each of its documents is
expected to appear ``target / size of the source`` times.  These expected
copies are summed up in order of document size, one random offset is added, and
a document appears once for each whole number its step crosses.  Documents of
all sizes are thus taken evenly.  Large documents are drawn first and the
others adjusted to what is left, which keeps the words taken near the target.

The offset and the order derive from a seed and the ids, so a rerun gives the
same mix.  Null texts have size 0; null sources form one source; repeated rows are
mixed as documents of their own; an empty table gives no rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from smogline.llm.common import broadcast_if_small, corpus_table, stored, words_of

WEIGHTS = (1, 2, 3)
MAX_REPEATS = 3
# Documents of one source and size are ranked in this many slices of their hash;
# the ranks are the same for any number.
SLICES = 1024
# Sources (one narrow row each) whose targets may be broadcast.
BROADCAST_ROWS = 100_000
# Documents above this share of their source's target count as large.
LARGE_SHARE = 0.02


def targets(sources: DataFrame, weights: tuple[float, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """``sources`` (``source``, ``source_size``) with ``target``, the words to
    take from each.

    Sources in order of code points, null last, take the ``weights`` in turn and
    share all words in proportion to them.  A target above ``max_repeats`` times
    its source stops there, and the excess is shared among the others until none
    is above.  Each round of this is one aggregation, so there may be any number
    of sources."""
    # Sorted parts are numbered within themselves, after the sources of earlier parts.
    parts = stored(
        sources.select("source", "source_size").repartitionByRange(F.col("source").asc_nulls_last())
        .withColumn("part", F.spark_partition_id()), "mix-sources",
    )
    before = parts.groupBy("part").agg(F.count("*").alias("n")).select(
        "part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("earlier"))
    place = F.col("earlier") + F.row_number().over(Window.partitionBy("part").orderBy(F.col("source").asc_nulls_last())) - 1
    turn = F.pmod(place, F.lit(len(weights))).cast("int") + 1
    weighed = stored(parts.join(before, "part").select(
        "source", "source_size", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn).alias("weight")), "mix-weights")
    limit = F.col("source_size") * max_repeats
    all_words, shares = weighed.agg(F.sum("source_size"), F.sum("weight")).first()
    left, at_limit = all_words, 0
    while True:
        target = F.lit(float(left or 0)) * F.col("weight") / F.lit(shares or 1.0)
        above = target > limit
        n, limited, open_shares = weighed.agg(
            F.count_if(above), F.sum(F.when(above, limit)), F.sum(F.when(~above, F.col("weight")))
        ).first()
        if n <= at_limit:
            return weighed.select("source", "source_size", F.least(target, limit.cast("double")).alias("target"))
        at_limit, left, shares = n, all_words - limited, open_shares


def mix(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS, seed: int = 42) -> DataFrame:
    """How often each row of ``docs`` (``id``, ``source``, ``text``) appears.

    Sources in order of code points, null last, take the ``weights`` in turn.
    Returns ``id``, ``text_hash``, ``source``, ``size``, ``source_size``,
    ``target`` and ``copies``."""
    sized = stored(
        docs.select("id", F.xxhash64("text").alias("text_hash"), "source",
                    F.size(words_of(F.col("text"))).cast("long").alias("size"))
        .withColumn("tie", F.shiftrightunsigned(F.xxhash64(F.lit(seed), "id", "text_hash"), 1)),
        "mix-sizes",
    ).withColumn("slice", F.shiftright(F.shiftright("tie", 32) * SLICES, 31).cast("int"))
    cells = stored(sized.groupBy("source", "size", "slice").agg(F.count("*").alias("n")), "mix-cells")
    sources = cells.groupBy("source").agg(F.sum(F.col("size") * F.col("n")).alias("source_size"))
    plan = stored(targets(sources, weights, max_repeats).withColumnRenamed("source", "plan_source"), "mix-targets")
    # Rank of a document in its source = smaller sizes + earlier slices + rank in the slice.
    by_size = cells.groupBy("source", "size").agg(F.sum("n").alias("n")).withColumn(
        "smaller", F.sum("n").over(Window.partitionBy("source").orderBy("size")) - F.col("n")
    )
    earlier = F.sum("n").over(Window.partitionBy("source", "size").orderBy("slice")) - F.col("n")
    before = (
        cells.withColumn("earlier", earlier)
        .join(by_size.select(F.col("source").alias("s"), F.col("size").alias("z"), "smaller"),
              F.col("source").eqNullSafe(F.col("s")) & (F.col("size") == F.col("z")))
        .select(F.col("source").alias("s"), F.col("size").alias("z"), F.col("slice").alias("l"),
                (F.col("smaller") + F.col("earlier")).alias("before"))
    )
    in_slice = F.row_number().over(Window.partitionBy("source", "size", "slice").orderBy("tie", "id"))
    ranked = sized.withColumn("in_slice", in_slice).join(
        before, F.col("source").eqNullSafe(F.col("s")) & (F.col("size") == F.col("z")) & (F.col("slice") == F.col("l"))
    ).withColumn("rank", F.col("before") + F.col("in_slice"))
    placed = ranked.join(broadcast_if_small(plan, BROADCAST_ROWS), F.col("source").eqNullSafe(F.col("plan_source"))).select(
        "id", "text_hash", "source", "size", "rank", "source_size", "target",
        (F.col("size") > LARGE_SHARE * F.col("target")).alias("large"),
    )
    offset = (F.pmod(F.xxhash64(F.lit(seed), "source"), F.lit(1_000_000)) / F.lit(1_000_000)).cast("decimal(7,6)")

    def copies(words: Column, size: Column) -> Column:
        """Whole numbers that the running sum crosses at this row when a part
        of the source of ``size`` words gives ``words``.  Decimals keep the
        sum exact over any number of documents."""
        rate = F.coalesce(F.try_divide(words, size), F.lit(0.0))
        rate = F.greatest(F.lit(0.0), F.least(rate, F.lit(float(max_repeats)))).cast("decimal(20,17)")
        upto, before = (F.floor((F.col("rank") - k).cast("decimal(16,0)") * rate + offset) for k in (0, 1))
        return (upto - before).cast("long")

    # A large document moves the total by much, so large ones are drawn first
    # and the others make up what is then missing.
    drawn = stored(placed.withColumn("copies", copies(F.col("target"), F.col("source_size"))), "mix-drawn")
    taken = drawn.groupBy(F.col("source").alias("taken_source")).agg(
        F.sum(F.when(F.col("large"), F.col("copies") * F.col("size")).otherwise(0)).alias("taken"),
        F.sum(F.when(F.col("large"), 0).otherwise(F.col("size"))).alias("other_size"),
    )
    rest = copies(F.col("target") - F.col("taken"), F.col("other_size"))
    return drawn.join(taken, F.col("source").eqNullSafe(F.col("taken_source"))).select(
        "id", "text_hash", "source", "size", "source_size", "target",
        F.when(F.col("large"), F.col("copies")).otherwise(rest).alias("copies"),
    )


def mix_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, its size, its source's size and target, and the words taken."""
    docs = corpus_table(spark, tables_dir).select(F.col("doc_id").alias("id"), "source", "text")
    return mix(docs).select(
        F.col("id").alias("doc_id"), "size", "source_size", "target",
        (F.col("copies") * F.col("size")).alias("taken"), "copies",
    )
