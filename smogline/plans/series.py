"""Each location's hourly air series made whole, summed up and searched for breaks.

Windows by location run over hours or days of the requested range, however often
a location is polled.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from smogline.functions import times
from smogline.plans.history import hourly_latest_per_hour, valid
from smogline.schemas import AIR_VARIABLES, DAILY_AIR_COLUMNS
from smogline.session import path_exists
from smogline.sources import warehouse
from smogline.sources.landed import answered, of_source

MAX_GAP_HOURS = 24
WEEK = 7 * 24
# Size of the quantile sketches: values rank at most about half a percent off.
SKETCH_SIZE = 1600
# A break compares this many days on both sides, and the levels there must differ
# by this share of the lower one and this many standard errors.
SHIFT_DAYS, MIN_SHARE, MIN_ERRORS = 28, 0.3, 8.0


# Short gaps -----------------------------------------------------------------------

def observed_hours(hourly: DataFrame) -> DataFrame:
    """Mean valid value of each pollutant per location and clock hour."""
    hour = F.date_trunc("hour", F.col("time")).cast("timestamp_ntz")
    # With the day as a key, rows that already lie together by day need not move.
    return hourly.where(F.col("time").isNotNull()).groupBy("location_id", times.day_of(F.col("time")).alias("_day"), hour.alias("_hour")).agg(
        *[F.avg(valid(F.col(v))).alias(v) for v in AIR_VARIABLES]).select("location_id", F.col("_hour").alias("time"), *AIR_VARIABLES)


def fill_hourly_gaps(observed: DataFrame, max_gap_hours: int = MAX_GAP_HOURS) -> DataFrame:
    """Every hour between a location's first and last one.  Gaps of a pollutant of
    at most ``max_gap_hours`` get the mean of its observed values at the same hour
    one and two weeks earlier and later; ``filled`` names these pollutants."""
    hour = F.expr("INTERVAL '1' HOUR")
    at = Window.partitionBy("location_id").orderBy("time")
    # Both look back in their own order, as a frame that only grows is cheap.
    before, after = (Window.partitionBy("location_id").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
                     for order in (F.col("time"), F.col("time").desc()))
    # Each observed hour brings the missing ones up to the next, so the series moves once.
    until = F.coalesce(F.lead("time").over(at) - hour, F.col("time"))
    grid = observed.withColumn("_until", until).withColumn("_at", F.explode(F.sequence("time", "_until", hour)))
    rows = grid.select("location_id", F.col("_at").alias("time"), *[
        F.when(F.col("_at") == F.col("time"), F.col(v)).alias(v) for v in AIR_VARIABLES]).withColumn("no", F.row_number().over(at))
    rows = rows.withColumn("hours", F.count(F.lit(1)).over(Window.partitionBy("location_id")))

    def filling(name: str) -> Column:
        seen = F.when(F.col(name).isNotNull(), F.col("no"))
        gap = F.coalesce(F.min(seen).over(after), F.col("hours") + 1) - F.coalesce(F.max(seen).over(before), F.lit(0)) - 1
        near = F.array_compact(F.array(*[F.lag(name, weeks * WEEK).over(at) for weeks in (-2, -1, 1, 2)]))
        mean = F.aggregate(near, F.lit(0.0), lambda total, x: total + x) / F.nullif(F.size(near), F.lit(0))
        return F.when(F.col(name).isNull() & (gap <= max_gap_hours), mean)

    # The hours form an unbroken grid, so a week is a fixed number of rows.
    filled = rows.select("location_id", "time", *AIR_VARIABLES, *[filling(v).alias(f"_{v}") for v in AIR_VARIABLES])
    names = F.array_compact(F.array(*[F.when(F.col(f"_{v}").isNotNull(), F.lit(v)) for v in sorted(AIR_VARIABLES)]))
    return filled.select("location_id", "time", *[F.coalesce(v, f"_{v}").alias(v) for v in AIR_VARIABLES], names.alias("filled"))


def filling_error(observed: DataFrame, one_in: int = 50) -> DataFrame:
    """How far filled values are off: one hour in ``one_in`` is hidden, filled and
    compared.  Per pollutant, the hours compared, their mean level and mean error."""
    hidden = F.pmod(F.xxhash64("location_id", "time"), F.lit(one_in)) == 0
    kept = observed.select("location_id", "time", *[F.when(~hidden, F.col(v)).alias(v) for v in AIR_VARIABLES])
    filled = fill_hourly_gaps(kept).select("location_id", "time", F.struct(*AIR_VARIABLES).alias("filled"))
    pairs = F.explode(F.array(*[
        F.struct(F.lit(v).alias("pollutant"), F.col(v).alias("value"), F.col("filled")[v].alias("filled")) for v in AIR_VARIABLES]))
    return observed.where(hidden).join(filled, ["location_id", "time"]).select(pairs.alias("p")).select("p.*").where(
        "value IS NOT NULL AND filled IS NOT NULL"
    ).groupBy("pollutant").agg(F.count(F.lit(1)).alias("hours"), F.avg("value").alias("mean_level"),
                               F.avg(F.abs(F.col("filled") - F.col("value"))).alias("mean_error"))


# Stored daily summaries ---------------------------------------------------------------

def _covered_days(landed: DataFrame) -> DataFrame:
    """Days that landed backfill chunks cover, with what tells whether they
    changed: the latest run and the number of chunks."""
    chunks = answered(of_source(landed, "air_history")).select("location_id", "run_stamp", "start_date", "end_date").distinct()
    # A chunk may hold a few hours beside its days.
    days = F.sequence(F.date_sub("start_date", 1), F.date_add("end_date", 1), F.expr("INTERVAL '1' DAY"))
    return chunks.where("start_date <= end_date").select("location_id", "run_stamp", F.explode(days).alias("day")).groupBy(
        "location_id", "day").agg(F.max("run_stamp").alias("latest_run"), F.count(F.lit(1)).alias("chunks"))


def summarised(hourly: DataFrame) -> DataFrame:
    """One summary per location, day and pollutant of hourly rows."""
    values = F.explode(F.array(*[F.struct(F.lit(v).alias("pollutant"), valid(F.col(v)).alias("value")) for v in AIR_VARIABLES]))
    rows = hourly.select("location_id", times.day_of(F.col("time")).alias("day"), values.alias("v")).select("location_id", "day", "v.*")
    return rows.where("day IS NOT NULL AND value IS NOT NULL").groupBy("location_id", "day", "pollutant").agg(
        F.count(F.lit(1)).alias("hours"), F.sum("value").alias("total"), F.min("value").alias("minimum"), F.max("value").alias("maximum"),
        F.kll_sketch_agg_double("value", SKETCH_SIZE).alias("sketch"))


def refresh_summaries(spark: SparkSession, landed: DataFrame, table: str) -> DataFrame:
    """Bring the stored summaries up to date; returns the days that were rebuilt.
    Only chunks that cover a day with new responses are parsed."""
    covered = _covered_days(landed)
    source = of_source(landed, "air_history").where("start_date <= end_date")
    new = not path_exists(spark, table)
    if not new:
        known = warehouse.read_parts(spark, table).select("location_id", "day", "latest_run", "chunks").distinct()
        covered = covered.join(known, covered.columns, "left_anti")
    stale = covered.checkpoint()
    if not new:
        near = F.sequence(F.date_sub("start_date", 1), F.date_add("end_date", 1), F.expr("INTERVAL '1' DAY"))
        chunk = ["location_id", "run_stamp", "start_date"]
        needed = source.select(*chunk, F.explode(near).alias("day")).join(stale, ["location_id", "day"], "left_semi").select(*chunk).distinct()
        source = source.join(needed, chunk, "left_semi")
    sums = summarised(hourly_latest_per_hour(source))
    # A day without values keeps a row, so that it is not taken for new next time.
    rows = stale.join(sums, ["location_id", "day"], "left")
    warehouse.upsert_parts(spark, rows, table, ["location_id", "day"], F.trunc("day", "month"))
    return stale.select("location_id", "day")


def range_statistics(summaries: DataFrame, first_day: dt.date | None = None, last_day: dt.date | None = None) -> DataFrame:
    """Mean, extremes, median and 95th percentile of hourly levels over a range
    of local days, from daily summaries alone."""
    rows = summaries.where("pollutant IS NOT NULL")
    if first_day is not None:
        rows = rows.where(F.col("day") >= F.lit(first_day))
    if last_day is not None:
        rows = rows.where(F.col("day") <= F.lit(last_day))
    merged = rows.groupBy("location_id", "pollutant").agg(
        F.sum("hours").alias("hours"), (F.sum("total") / F.sum("hours")).alias("mean"), F.min("minimum").alias("minimum"),
        F.max("maximum").alias("maximum"), F.kll_merge_agg_double("sketch", SKETCH_SIZE).alias("sketch"))
    quantiles = [F.kll_sketch_get_quantile_double("sketch", F.lit(q)).alias(name) for q, name in ((0.5, "p50"), (0.95, "p95"))]
    return merged.select("location_id", "pollutant", "hours", "mean", "minimum", "maximum", *quantiles)


# Breaks in the level ------------------------------------------------------------------

def level_shifts(daily: DataFrame, days: int = SHIFT_DAYS, min_share: float = MIN_SHARE, min_errors: float = MIN_ERRORS) -> DataFrame:
    """Days on which a pollutant's daily level at a location changed for good.

    The ``days`` days from a day on are compared with those before it.  Where they
    differ clearly, the day on which they differ most is reported, once within
    that distance: ``before`` and ``after`` are the mean levels, ``shift`` their
    difference and ``score`` the same in standard errors.  A few days of high
    levels or a slow change with the season are no break."""
    levels = F.explode(F.array(*[F.struct(F.lit(v).alias("pollutant"), F.col(v).alias("level")) for v in DAILY_AIR_COLUMNS]))
    rows = daily.select("location_id", "date", levels.alias("v")).select("location_id", "date", "v.*").where("level IS NOT NULL")
    at = Window.partitionBy("location_id", "pollutant").orderBy(F.unix_date("date"))
    sides = {"before": at.rangeBetween(-days, -1), "after": at.rangeBetween(0, days - 1)}
    for name, side in sides.items():
        rows = rows.withColumn(name, F.avg("level").over(side)).withColumn(f"{name}_spread", F.variance("level").over(side)).withColumn(
            f"{name}_days", F.count("level").over(side)).withColumn(f"{name}_median", F.percentile_approx("level", 0.5).over(side))
    shift = F.col("after") - F.col("before")
    error = F.sqrt(F.col("before_spread") / F.col("before_days") + F.col("after_spread") / F.col("after_days"))
    lasting = F.abs(F.col("after_median") - F.col("before_median")) >= min_share * F.least("after_median", "before_median")
    scored = rows.withColumn("shift", shift).withColumn("score", F.abs(shift) / F.greatest(error, 1e-6 + F.abs("before") * 1e-6))
    scored = scored.withColumn("clear", lasting & (F.col("score") >= min_errors) & (F.least("before_days", "after_days") >= days / 2)
                               & (F.abs("shift") >= min_share * F.least(F.abs("before"), F.abs("after"))))
    around = at.rangeBetween(-days, days)
    rank = F.when(F.col("clear"), F.struct("score", -F.unix_date("date")))
    best = scored.withColumn("rank", rank).withColumn("best", F.max("rank").over(around)).where("clear AND rank = best")
    return best.select("location_id", "pollutant", "date", "before", "after", "shift", "score")
