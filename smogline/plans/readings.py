"""Flattening landed documents into typed reading rows.

Each function takes the landed responses (table or landing area) and returns
one row per readable document, or per array position for series blocks.
Documents are deduplicated by request and parsed with the declared schema of
their feed; an absent key gives null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smogline.functions import times
from smogline.operators.latest import latest_runs
from smogline.operators.series import explode_series, guarded_block
from smogline.schemas import (
    AIR_SHORT_NAMES,
    AIR_VARIABLES,
    STATION_POLLUTANTS,
    WEATHER_DAILY_NAMES,
    WEATHER_HISTORY_NAMES,
)
from smogline.sources.landed import documents


def whole(col: Column) -> Column:
    """A whole-number measure as ``bigint`` (NaN and infinities give null)."""
    return F.when(F.isnan(col) | (F.abs(col) == F.lit(float("inf"))), None).otherwise(col).try_cast("long")


def air_columns(current: Column) -> list[Column]:
    """Snapshot columns of a current air block."""
    return [
        times.wall_clock_as_utc(current["time"]).alias("timestamp"),
        *[current[src].alias(short) for short, src in AIR_SHORT_NAMES],
        whole(current["european_aqi"]).alias("aqi_eu"),
    ]


def weather_columns(current: Column) -> list[Column]:
    """Snapshot columns of a current weather block."""
    return [
        times.wall_clock_as_utc(current["time"]).alias("timestamp"),
        current["temperature"].alias("temperature"),
        current["windspeed"].alias("windspeed"),
        whole(current["winddirection"]).alias("winddirection"),
        whole(current["weathercode"]).alias("weathercode"),
    ]


def station_value(data: Column, name: str) -> Column:
    """Index value of one pollutant of a station document (null when absent
    or not a number)."""
    return data["iaqi"][name]["v"].try_cast("double")


def station_columns(data: Column) -> list[Column]:
    """Older snapshot layout columns of a station document."""
    return [
        data["city"]["name"].alias("city"),
        times.instant(data["time"]["iso"]).alias("timestamp"),
        whole(data["aqi"].try_cast("double")).alias("aqi"),
        *[station_value(data, p).alias(p) for p in STATION_POLLUTANTS],
    ]


def air_snapshot(landed: DataFrame) -> DataFrame:
    """One reading row per readable current air document."""
    docs = documents(landed, "air_current")
    return docs.select("location_id", "run_stamp", *air_columns(F.col("doc.current")))


def weather_snapshot(landed: DataFrame) -> DataFrame:
    """One reading row per readable current weather document."""
    docs = documents(landed, "weather_current")
    return docs.select("location_id", "run_stamp", *weather_columns(F.col("doc.current_weather")))


def station_snapshot(landed: DataFrame) -> DataFrame:
    """City, UTC instant, index and per-pollutant index values per readable
    station document."""
    docs = documents(landed, "station")
    return docs.select("location_id", "run_stamp", *station_columns(F.col("doc.data")))


def station_pollutants_long(landed: DataFrame) -> DataFrame:
    """One row per station document and key of its index map, pollutant and
    weather keys alike, with the key as written."""
    docs = documents(landed, "station")
    return docs.select(
        "location_id",
        "run_stamp",
        times.instant(F.col("doc.data.time.iso")).alias("timestamp"),
        F.explode(F.col("doc.data.iaqi")).alias("name", "_v"),
    ).select("location_id", "run_stamp", "timestamp", "name", F.col("_v.v").try_cast("double").alias("value"))


def station_forecast_rows(landed: DataFrame) -> DataFrame:
    """Daily forecast rows of the latest readable station document of each
    location."""
    docs = latest_runs(documents(landed, "station"), ["location_id"])
    per_pollutant = docs.select("location_id", F.explode(F.col("doc.data.forecast.daily")).alias("pollutant", "_days"))
    return per_pollutant.select("location_id", "pollutant", F.explode("_days").alias("_d")).select(
        "location_id",
        "pollutant",
        F.col("_d.day").try_cast("date").alias("day"),
        F.col("_d.avg").try_cast("double").alias("avg"),
        F.col("_d.max").try_cast("double").alias("max"),
        F.col("_d.min").try_cast("double").alias("min"),
    )


def _daily_feed_rows(landed: DataFrame, source: str, names: list[tuple[str, str]]) -> DataFrame:
    docs = documents(landed, source).where(F.col("doc.daily").isNotNull())
    rows = explode_series(
        docs,
        F.col("doc.daily"),
        [src for _, src in names],
        [name for name, _ in names],
        keep=["location_id", "run_stamp"],
    )
    return rows.select(
        "location_id", "run_stamp", F.col("time_text").try_cast("date").alias("date"), *[n for n, _ in names]
    )


def air_daily_feed_rows(landed: DataFrame) -> DataFrame:
    """Rows of the one-day daily air blocks landed by the daily extract."""
    return _daily_feed_rows(landed, "air_daily", [(v, v) for v in AIR_VARIABLES])


def weather_daily_feed_rows(landed: DataFrame) -> DataFrame:
    """Rows of the one-day daily weather blocks landed by the daily extract."""
    return _daily_feed_rows(landed, "weather_daily", WEATHER_DAILY_NAMES)


def weather_daily_rows(landed: DataFrame) -> DataFrame:
    """One row per day of every readable weather history document.

    Fails the job on a document without a daily block or with an array of
    another length than ``time``; an absent variable gives nulls."""
    docs = documents(landed, "weather_history")
    return weather_history_rows(docs)


def weather_history_rows(docs: DataFrame) -> DataFrame:
    """Day rows of parsed weather history documents, with the strict guards."""
    variables = [src for _, src in WEATHER_HISTORY_NAMES]
    block = guarded_block(docs, "daily", variables, required=[])
    rows = explode_series(
        docs, block, variables, [n for n, _ in WEATHER_HISTORY_NAMES], keep=["location_id", "run_stamp"]
    )
    return rows.select(
        "location_id",
        "run_stamp",
        F.col("time_text").try_cast("date").alias("date"),
        *[n for n, _ in WEATHER_HISTORY_NAMES],
    )


def station_index_trend(landed: DataFrame) -> DataFrame:
    """Per location, UTC month and index key of the station documents:
    readings, mean and highest index value (nulls and NaN skipped).  Station
    values are index points and stay apart from concentrations."""
    rows = station_pollutants_long(landed)
    value = F.nanvl(F.col("value"), F.lit(None).cast("double"))
    month = F.trunc(times.utc_date(F.col("timestamp")), "month")
    staged = rows.select("location_id", "name", value.alias("value"), month.alias("month"))
    return staged.where(F.col("month").isNotNull()).groupBy("location_id", "month", "name").agg(
        F.count("value").alias("readings"), F.avg("value").alias("mean_index"), F.max("value").alias("max_index")
    )
