"""Turning series blocks (parallel arrays aligned with ``time``) into rows.

``arrays_zip`` + ``posexplode`` emits one small struct per position, so a
document of n positions costs O(n); the other columns of the document are
not copied per position.  Guards run before the explosion: a strict reader
fails the job on a missing block, a missing variable or ragged arrays, a
lenient one emits one row per position of ``time`` with nulls where an
array is absent or short.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from smogline.sources.landed import describe, require


def series_problem(block: Column, variables: list[str], required: list[str]) -> Column:
    """Text naming what is wrong with a series block, null when it is sound.

    ``required`` variables must be present; any present array must have the
    length of ``time``."""
    checks = [(block.isNull(), F.lit("lacks its block")), (block["time"].isNull(), F.lit("lacks time"))]
    for v in required:
        checks.append((block[v].isNull(), F.lit(f"lacks variable {v}")))
    n = F.size(block["time"])
    for v in variables:
        checks.append(
            (block[v].isNotNull() & (F.size(block[v]) != n), F.lit(f"has {v} of another length than time"))
        )
    expr = None
    for cond, text in reversed(checks):
        expr = F.when(cond, text) if expr is None else F.when(cond, text).otherwise(expr)
    return expr


def guarded_block(docs: DataFrame, block: str, variables: list[str], required: list[str]) -> Column:
    """The block of each document, failing the job if a document is
    unreadable or its block is unsound."""
    b = F.col("doc")[block]
    problem = F.when(~F.col("readable"), F.lit("is not valid JSON")).otherwise(
        series_problem(b, variables, required)
    )
    return require(problem.isNull(), F.concat_ws(" ", describe("document"), problem), b)


def explode_series(
    docs: DataFrame,
    block: Column,
    variables: list[str],
    names: list[str] | None = None,
    keep: list[str] | None = None,
) -> DataFrame:
    """One row per position of ``block.time``: ``keep`` columns, ``pos``
    (0-based), ``time_text`` and each variable under its name.

    An absent variable gives nulls; positions beyond a short array give null;
    positions beyond ``time`` are not emitted."""
    names = names or variables
    keep = keep or []
    # The block is evaluated once into its own column; its checks are not
    # repeated for every array taken from it.
    blocks = docs.select(*keep, block.alias("_blk"))
    b = F.col("_blk")
    arrays = [b["time"].alias("time_text")]
    for v, name in zip(variables, names):
        arrays.append(F.coalesce(b[v], F.array().cast(T.ArrayType(T.DoubleType()))).alias(name))
    staged = blocks.select(*keep, F.coalesce(F.size(b["time"]), F.lit(0)).alias("_n"), F.arrays_zip(*arrays).alias("_z"))
    # The outer form keeps the optimizer from inferring a non-empty filter,
    # which would copy the block's checks below this projection; the position
    # filter drops the null row it emits for an empty series.
    exploded = staged.select(*keep, "_n", F.posexplode_outer("_z").alias("pos", "_e"))
    return exploded.where(F.col("pos") < F.col("_n")).select(
        *keep,
        F.col("pos").cast("int").alias("pos"),
        F.col("_e.time_text").alias("time_text"),
        *[F.col("_e")[name].alias(name) for name in names],
    )
