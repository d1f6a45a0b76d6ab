"""Nearest-in-time (as-of) join of readings of the same key.

Each left row takes the right row of the same key whose time is nearest,
within a tolerance (inclusive).  The backward candidate is the right row with
the greatest time at or before the left time, the forward one the least time
at or after it; the nearer wins and a tie goes to the backward one.  Among
right rows of equal time a tie column decides: the greatest wins backward,
the least forward.  The match is a whole row, and a null time on either side
fails the job.

Plan: left and right rows are unioned and both running "last non-null"
windows are evaluated in one shuffle.  To keep a hot key from landing in one
task, partitions are (key, time bucket) with buckets as wide as the
tolerance; each right row is copied into its own and both neighbouring
buckets, so every candidate within the tolerance is present in the left
row's bucket.  Task size is bounded by the rows of one key within three
tolerance widths, however many rows the key has overall.  Equivalent to a
range join, without comparing all pairs of rows of a key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from smogline.sources.landed import require


def asof_nearest(
    left: DataFrame,
    right: DataFrame,
    *,
    by: str,
    on: str,
    right_tie: str,
    right_values: list[str],
    tolerance_seconds: int,
) -> DataFrame:
    """``left`` with ``right_values`` of the nearest right row, null when none
    lies within ``tolerance_seconds``.

    ``on`` names a timestamp column present on both sides; ``right_tie`` a
    right column ordering right rows of equal time."""
    width = int(tolerance_seconds) * 1_000_000
    left_cols = left.columns

    def micros(df: DataFrame, side: str):
        ts = F.col(on)
        return require(ts.isNotNull(), F.lit(f"as-of join: null {on} on the {side} side"), F.unix_micros(ts))

    lhs = left.select(
        F.col(by).alias("_key"),
        micros(left, "left").alias("_t"),
        F.lit(1).alias("_side"),
        F.struct(*[F.col(c) for c in left_cols]).alias("_l"),
    ).withColumn("_bucket", F.floor(F.col("_t") / F.lit(width)))

    packed = F.struct(
        F.col("_t").alias("t"), F.col(right_tie).alias("tie"), *[F.col(c) for c in right_values]
    )
    rhs = (
        right.select(F.col(by).alias("_key"), micros(right, "right").alias("_t"), F.col(right_tie), *right_values)
        .select("_key", "_t", F.lit(0).alias("_side"), packed.alias("_m"))
        .withColumn("_home", F.floor(F.col("_t") / F.lit(width)))
        .select(
            "_key",
            "_t",
            "_side",
            "_m",
            F.explode(F.array(F.col("_home") - 1, F.col("_home"), F.col("_home") + 1)).alias("_bucket"),
        )
    )

    both = lhs.select("_key", "_bucket", "_t", "_side", "_l", F.lit(None).cast(rhs.schema["_m"].dataType).alias("_m")).unionByName(
        rhs.select("_key", "_bucket", "_t", "_side", F.lit(None).cast(lhs.schema["_l"].dataType).alias("_l"), "_m")
    )
    tie = F.col("_m.tie")
    part = Window.partitionBy("_key", "_bucket")
    running = (Window.unboundedPreceding, Window.currentRow)
    backward = part.orderBy(F.col("_t").asc(), F.col("_side").asc(), tie.asc_nulls_first()).rowsBetween(*running)
    forward = part.orderBy(F.col("_t").desc(), F.col("_side").asc(), tie.desc_nulls_last()).rowsBetween(*running)
    matched = (
        both.withColumn("_back", F.last("_m", ignorenulls=True).over(backward))
        .withColumn("_fwd", F.last("_m", ignorenulls=True).over(forward))
        .where(F.col("_side") == 1)
    )
    back_gap = F.col("_t") - F.col("_back.t")
    fwd_gap = F.col("_fwd.t") - F.col("_t")
    winner = (
        F.when(F.col("_back").isNull(), F.col("_fwd"))
        .when(F.col("_fwd").isNull(), F.col("_back"))
        .when(back_gap <= fwd_gap, F.col("_back"))
        .otherwise(F.col("_fwd"))
    )
    within = F.abs(F.col("_w.t") - F.col("_t")) <= F.lit(width)
    out = matched.select("_t", "_l", winner.alias("_w")).select(
        *[F.col("_l")[c].alias(c) for c in left_cols],
        *[F.when(within, F.col("_w")[c]).alias(c) for c in right_values],
    )
    return out
