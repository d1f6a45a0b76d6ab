"""Helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from smogline.session import apply_adaptive_defaults, work_folder
from smogline.sources.landed import read_table

# Words between ASCII white space, and words of letters and digits (every
# character beyond ASCII counts as a letter).
SPACED_WORD = r"[^\x20\x09-\x0D]+"
PLAIN_WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def corpus_table(spark: SparkSession, tables_dir: str, name: str = "documents") -> DataFrame:
    apply_adaptive_defaults(spark)
    return read_table(spark, tables_dir, name)


def words_of(text: Column, pattern: str = SPACED_WORD) -> Column:
    """The words of a text in order; none for a null text."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(pattern), F.lit(0))


def stored(df: DataFrame, name: str, compression: str | None = None) -> DataFrame:
    """The rows written to the cluster's shared folder and read back, so that
    later steps neither recompute them nor lose them with an executor."""
    path = work_folder(df.sparkSession, name)
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def broadcast_if_small(table: DataFrame, max_rows: int) -> DataFrame:
    """A stored table of narrow rows, marked for broadcast when it has at most
    ``max_rows`` rows; a larger one is joined by shuffling both sides."""
    return F.broadcast(table) if table.count() <= max_rows else table


def running_totals(lengths: Column, block: int = 256) -> Column:
    """For each number of an array, the sum of those before it.

    Sums run within blocks first and blocks are then shifted by their total,
    so the work stays near-linear for texts with very many matches."""
    def within(values: Column) -> Column:
        return F.aggregate(
            values, F.array(F.lit(0).cast("long")),
            lambda sums, x: F.concat(sums, F.array(F.element_at(sums, -1) + x)),
        )

    n_blocks = F.ceil(F.size(lengths) / F.lit(block)).cast("int")
    blocks = F.transform(
        F.sequence(F.lit(0), F.greatest(n_blocks, F.lit(1)) - 1),
        lambda b: within(F.slice(lengths, b * block + 1, F.lit(block))),
    )
    start = F.struct(F.lit(0).cast("long").alias("base"), F.array().cast("array<array<bigint>>").alias("parts"))

    def shift(state: Column, sums: Column) -> Column:
        moved = F.transform(F.slice(sums, F.lit(1), F.size(sums) - 1), lambda x: x + state["base"])
        return F.struct(
            (state["base"] + F.element_at(sums, -1)).alias("base"),
            F.concat(state["parts"], F.array(moved)).alias("parts"),
        )

    return F.flatten(F.aggregate(blocks, start, shift, lambda state: state["parts"]))


def count_kind(spans: Column, kind: str) -> Column:
    """Number of spans of one kind."""
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def spans_as_text(spans: Column) -> Column:
    """``kind:start:end`` of each span, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
