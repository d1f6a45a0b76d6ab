"""The snapshot products and the current-reading queries around them.

The snapshot pairs, per location, the latest current air document with the
latest current weather document when their reading times lie within six
hours.  The greatest run stamp per location is found from keys alone, the
documents of that stamp are kept with a semi-join, and only those selected
bodies are parsed, so a broken latest document fails the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smogline.functions import times
from smogline.operators.asof import asof_nearest
from smogline.operators.latest import latest_row, latest_runs
from smogline.plans.readings import (
    air_columns,
    air_snapshot,
    station_columns,
    weather_columns,
    weather_snapshot,
)
from smogline.schemas import SNAPSHOT_COLUMNS, SOURCE_SCHEMAS
from smogline.sources.landed import answered, documents, of_source, parsed, readable, require

SIX_HOURS = 6 * 3600
WEATHER_VALUES = ["temperature", "windspeed", "winddirection", "weathercode"]


def latest_documents(landed: DataFrame, source: str) -> DataFrame:
    """The document with the greatest run stamp per location, parsed.

    Columns: ``location_id``, ``run_stamp``, ``doc``, ``readable``."""
    rows = answered(of_source(landed, source)).select("location_id", "run_stamp", "start_date", "body")
    # The greatest stamp comes from keys alone; only the documents of that
    # stamp (one per location, or a few on ties) reach the tie-break, so no
    # body is sorted or shuffled before selection.
    best = latest_row(latest_runs(rows, ["location_id"]), ["location_id"], ["run_stamp"], ["start_date", "body"])
    schema = SOURCE_SCHEMAS[source][0]
    return best.select(
        "location_id", "run_stamp", parsed(F.col("body"), schema).alias("doc")
    ).withColumn("readable", readable(F.col("doc")))


def _checked(docs: DataFrame, source: str, block: str, time_field: str | None) -> DataFrame:
    """Documents whose block (and time) is checked; any failure ends the job."""
    what = F.concat_ws(" ", F.lit(source), F.lit("document"), F.col("run_stamp"), F.lit("of location"),
                       F.col("location_id").cast("string"))
    b = F.col("doc")[block]
    problem = F.when(~F.col("readable"), F.lit("is not valid JSON"))
    if time_field is not None:
        problem = problem.when(b.isNull(), F.lit(f"lacks {block}")).when(
            b[time_field].isNull(), F.lit("has a null time")
        )
    checked = require(problem.isNull(), F.concat_ws(" ", what, problem), F.col("doc"))
    return docs.select("location_id", "run_stamp", checked.alias("doc"))


def _within(a: Column, b: Column, seconds: int) -> Column:
    return F.abs(F.unix_micros(a) - F.unix_micros(b)) <= F.lit(seconds * 1_000_000)


def pair_within(left: DataFrame, weather: DataFrame, seconds: int = SIX_HOURS) -> DataFrame:
    """Left rows with the weather columns of their location's weather row
    when the two times lie within ``seconds`` (inclusive), else nulls."""
    w = weather.select("location_id", F.col("timestamp").alias("_wt"), *WEATHER_VALUES)
    joined = left.join(w, on="location_id", how="left")
    near = _within(F.col("timestamp"), F.col("_wt"), seconds)
    return joined.select(
        *[c for c in left.columns], *[F.when(near, F.col(c)).alias(c) for c in WEATHER_VALUES]
    )


def snapshot_transform(landed: DataFrame) -> DataFrame:
    """Per location, the latest current air reading with the latest current
    weather reading when within six hours; times are wall clocks labelled UTC."""
    air = _checked(latest_documents(landed, "air_current"), "air_current", "current", "time")
    weather = _checked(latest_documents(landed, "weather_current"), "weather_current", "current_weather", "time")
    air_rows = air.select("location_id", *air_columns(F.col("doc.current")))
    weather_rows = weather.select("location_id", *weather_columns(F.col("doc.current_weather")))
    return pair_within(air_rows, weather_rows).select(*SNAPSHOT_COLUMNS)


def snapshot_true_utc(landed: DataFrame) -> DataFrame:
    """The snapshot with true UTC instants: each document's wall clock minus
    its UTC offset; the six-hour window applies to these instants."""
    air = _checked(latest_documents(landed, "air_current"), "air_current", "current", "time")
    weather = _checked(latest_documents(landed, "weather_current"), "weather_current", "current_weather", "time")
    air_rows = air.select(
        "location_id",
        times.shifted_by_offset(F.col("doc.current.time"), F.col("doc.utc_offset_seconds")).alias("timestamp"),
        *air_columns(F.col("doc.current"))[1:],
    )
    weather_rows = weather.select(
        "location_id",
        times.shifted_by_offset(F.col("doc.current_weather.time"), F.col("doc.utc_offset_seconds")).alias(
            "timestamp"
        ),
        *weather_columns(F.col("doc.current_weather"))[1:],
    )
    return pair_within(air_rows, weather_rows).select(*SNAPSHOT_COLUMNS)


STATION_SNAPSHOT_COLUMNS = [
    "location_id",
    "city",
    "timestamp",
    "aqi",
    "pm25",
    "pm10",
    "no2",
    "o3",
    "so2",
    "co",
] + WEATHER_VALUES


def station_snapshot_job(landed: DataFrame) -> DataFrame:
    """The older snapshot layout: per location, the latest station document
    (index points, not concentrations) with the latest current weather
    reading when within six hours of the station's UTC instant."""
    station = _checked(latest_documents(landed, "station"), "station", "data", None)
    weather = _checked(latest_documents(landed, "weather_current"), "weather_current", "current_weather", None)
    station_rows = station.select("location_id", *station_columns(F.col("doc.data")))
    weather_rows = weather.select("location_id", *weather_columns(F.col("doc.current_weather")))
    return pair_within(station_rows, weather_rows).select(*STATION_SNAPSHOT_COLUMNS)


def asof_readings(landed: DataFrame) -> DataFrame:
    """Every current air reading with the nearest current weather reading of
    its location within six hours inclusive, the earlier winning ties."""
    air = air_snapshot(landed)
    weather = weather_snapshot(landed)
    return asof_nearest(
        air,
        weather,
        by="location_id",
        on="timestamp",
        right_tie="run_stamp",
        right_values=WEATHER_VALUES,
        tolerance_seconds=SIX_HOURS,
    )


def sort_by_time(readings: DataFrame) -> DataFrame:
    """Readings ordered by location, then reading time (nulls last), then run."""
    return readings.orderBy(
        F.col("location_id").asc(), F.col("timestamp").asc_nulls_last(), F.col("run_stamp").asc()
    )


def day_of(landed: DataFrame) -> DataFrame:
    """Calendar day and midnight of each current air reading's wall clock."""
    docs = documents(landed, "air_current")
    local = times.wall_clock(F.col("doc.current.time"))
    return docs.where(local.isNotNull()).select(
        "location_id",
        "run_stamp",
        times.day_of(local).alias("day"),
        times.midnight(times.day_of(local)).alias("midnight"),
    )


def parse_utc(landed: DataFrame) -> DataFrame:
    """Reading-time texts of current air, current weather and station
    documents with their UTC instants."""
    texts = [
        ("air_current", F.col("doc.current.time")),
        ("weather_current", F.col("doc.current_weather.time")),
        ("station", F.col("doc.data.time.iso")),
    ]
    parts = []
    for source, text in texts:
        docs = documents(landed, source)
        parts.append(
            docs.select("source", "run_stamp", "location_id", text.alias("text")).where(F.col("text").isNotNull())
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("instant", times.instant(F.col("text")))


def parse_local(landed: DataFrame) -> DataFrame:
    """Every element of the hourly time arrays of air history documents as a
    wall-clock timestamp."""
    docs = documents(landed, "air_history")
    elements = docs.select(
        "run_stamp", "location_id", "start_date", F.posexplode(F.col("doc.hourly.time")).alias("pos", "text")
    )
    return elements.select(
        "run_stamp", "location_id", "start_date", F.col("pos").cast("int").alias("pos"),
        times.wall_clock(F.col("text")).alias("local"),
    )
