"""Rebuilding the warehouse table run by run.

Each run adds its air readings with the weather that was known when it ran: that
of the location's latest weather run up to then.  The table takes each run once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from smogline.functions.records import JSON_OPTIONS, for_clean_output
from smogline.plans.readings import air_snapshot, weather_snapshot
from smogline.plans.snapshot import SIX_HOURS, WEATHER_VALUES, _within
from smogline.sources.batches import lacking_batches, load_batches

WEATHER = ["timestamp", *WEATHER_VALUES]


def runs_with_weather(landed: DataFrame) -> DataFrame:
    """The air readings of all runs, each with the weather columns of the latest
    weather run not after its own if that lies within six hours, else nulls."""
    air = air_snapshot(landed).where(F.col("timestamp").isNotNull())
    weather = weather_snapshot(landed).select("location_id", "run_stamp", F.struct(*WEATHER).alias("w"))
    day = F.substring("run_stamp", 1, 10)
    both = air.select("location_id", "run_stamp", F.struct(*air.columns[2:]).alias("a")).unionByName(
        weather, allowMissingColumns=True).withColumn("day", day)
    # A busy location is read day by day; of earlier days only the last weather is needed.
    last_of_day = weather.groupBy("location_id", day.alias("day")).agg(F.max_by("w", "run_stamp").alias("w"))
    days = air.select("location_id", day.alias("day")).distinct().join(last_of_day, ["location_id", "day"], "full_outer")
    earlier = Window.partitionBy("location_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select("location_id", "day", F.last("w", ignorenulls=True).over(earlier).alias("before"))
    upto = Window.partitionBy("location_id", "day").orderBy("run_stamp").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    known = both.withColumn("w", F.last("w", ignorenulls=True).over(upto)).where(F.col("a").isNotNull()).join(
        days, ["location_id", "day"], "left").withColumn("w", F.coalesce("w", "before"))
    near = _within(F.col("a.timestamp"), F.col("w.timestamp"), SIX_HOURS)
    return known.select("location_id", "run_stamp", "a.*", *[F.when(near, F.col("w")[c]).alias(c) for c in WEATHER_VALUES])


def replay_runs(landed: DataFrame, table: str, clean_dir: str) -> None:
    """Write the clean files of every run that the table lacks below ``clean_dir``,
    one folder per run, and load these runs into the table."""
    rows = lacking_batches(runs_with_weather(landed), table, "run_stamp").checkpoint()
    # Files take the time here, not bytes: with a fixed number, small partitions are
    # not put together, and all cores write files.
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (for_clean_output(rows).repartition(tasks, "run_stamp").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("run_stamp").options(**JSON_OPTIONS).json(clean_dir))
    load_batches(rows, table, "run_stamp")
