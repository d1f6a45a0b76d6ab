"""Runnable jobs: each takes a session and the folder holding the tables
(``landed``, ``locations``, ``feeds``, ``snapshot_log``, ``clean_lines`` as
``<name>.parquet``) and returns the job's result as a DataFrame.

Jobs that write (clean files, landing area, warehouse tables) write below a
fresh folder inside the cluster's shared folder (``spark.checkpoint.dir``)
and return what they wrote, read back from storage.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from smogline.functions.records import json_record as record_of
from smogline.functions.times import format_run_stamp
from smogline.plans import analytics, etl, extract, history, instants, model, monitoring, readings, replay, series, snapshot, stations
from smogline.plans.feed_schema import feed_schema as schema_report
from smogline.schemas import HISTORY_COLUMNS, WAREHOUSE_SCHEMA
from smogline.session import apply_adaptive_defaults, shared_dir, work_folder
from smogline.sources import batches, clean_files, compaction, warehouse
from smogline.sources.feed_source import due_requests as daily_requests
from smogline.sources.fetch import request_window as window_of
from smogline.sources.fetch import Transport, http_transport, request_plan
from smogline.sources.files import landed_from_files
from smogline.sources.landed import of_source, read_table
from smogline.sources.landing import land, read_landing
from smogline.sources.salvage import salvage


LOG = logging.getLogger("smogline")


def _landed(spark: SparkSession, tables_dir: str) -> DataFrame:
    apply_adaptive_defaults(spark)
    return read_table(spark, tables_dir, "landed")


def _responses(spark: SparkSession, responses_dir: str, *sources: str, latest_only: bool = False) -> DataFrame:
    """Response files of the given sources as landed rows; each must have one."""
    apply_adaptive_defaults(spark)
    return landed_from_files(spark, responses_dir, source=list(sources), latest_only=latest_only)


def _now_stamp() -> str:
    return format_run_stamp(dt.datetime.now(dt.timezone.utc))


SNAPSHOT_SCHEMA = T.StructType([f for f in WAREHOUSE_SCHEMA.fields if f.name not in ("city", "aqi")])

HISTORY_SCHEMA = T.StructType(
    [T.StructField("location_id", T.LongType()), T.StructField("date", T.DateType())]
    + [T.StructField(c, T.DoubleType()) for c in HISTORY_COLUMNS[2:]]
)

STATION_SNAPSHOT_SCHEMA = T.StructType(
    [
        T.StructField("location_id", T.LongType()),
        T.StructField("city", T.StringType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("aqi", T.LongType()),
    ]
    + [T.StructField(p, T.DoubleType()) for p in ["pm25", "pm10", "no2", "o3", "so2", "co"]]
    + [
        T.StructField("temperature", T.DoubleType()),
        T.StructField("windspeed", T.DoubleType()),
        T.StructField("winddirection", T.LongType()),
        T.StructField("weathercode", T.LongType()),
    ]
)


def _written(spark: SparkSession, df: DataFrame, product: str, schema: T.StructType) -> DataFrame:
    path = clean_files.write_clean(df, work_folder(spark, "clean"), product, _now_stamp())
    return clean_files.read_clean(spark, path, schema)


# Readings -----------------------------------------------------------------

def air_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every current air document as one reading row."""
    return readings.air_snapshot(_landed(spark, tables_dir))


def weather_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every current weather document as one reading row."""
    return readings.weather_snapshot(_landed(spark, tables_dir))


def station_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every station document as city, instant, index and index values."""
    return readings.station_snapshot(_landed(spark, tables_dir))


def station_pollutants_long(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every key of every station document's index map as one row."""
    return readings.station_pollutants_long(_landed(spark, tables_dir))


def station_forecast_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily forecasts of the latest station document per location."""
    return readings.station_forecast_rows(_landed(spark, tables_dir))


def air_daily_feed_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of the daily air blocks of the daily extract."""
    return readings.air_daily_feed_rows(_landed(spark, tables_dir))


def weather_daily_feed_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of the daily weather blocks of the daily extract."""
    return readings.weather_daily_feed_rows(_landed(spark, tables_dir))


def weather_daily_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Day rows of every weather history document."""
    return readings.weather_daily_rows(_landed(spark, tables_dir))


def day_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calendar day and midnight of each current air reading."""
    return snapshot.day_of(_landed(spark, tables_dir))


def parse_utc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reading-time texts of current and station documents as UTC instants."""
    return snapshot.parse_utc(_landed(spark, tables_dir))


def parse_local(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly time texts of air history documents as wall-clock timestamps."""
    return snapshot.parse_local(_landed(spark, tables_dir))


def sort_by_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current air readings in location and time order."""
    return snapshot.sort_by_time(readings.air_snapshot(_landed(spark, tables_dir)))


# History ------------------------------------------------------------------

def air_hourly_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly rows of the latest air backfill run per location."""
    return history.air_hourly_rows(_landed(spark, tables_dir))


def air_daily_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily pollutant means of the latest air backfill run per location."""
    return history.air_daily_mean(_landed(spark, tables_dir))


def daily_inner_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily air means joined to the latest weather backfill's day rows."""
    landed = _landed(spark, tables_dir)
    return history.daily_inner_join(history.air_daily_mean(landed), history.latest_run_weather_days(landed))


def history_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily history product, computed (not written)."""
    return history.history_transform(_landed(spark, tables_dir))


def history_transform(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily history product written as JSON lines under its name and a
    run stamp, read back from the written files.  The weather days, air days
    and days in common are observed during the write and logged."""
    return _history_written(spark, _landed(spark, tables_dir))


def history_from_files(spark: SparkSession, responses_dir: str) -> DataFrame:
    """The daily history of the raw response files below a folder, from each
    location's latest air and weather run by file name, written and read back."""
    return _history_written(spark, _responses(spark, responses_dir, "air_history", "weather_history"))


def _history_written(spark: SparkSession, landed: DataFrame) -> DataFrame:
    rows, observations = history.observed_history(landed)
    written = _written(spark, rows, "history", HISTORY_SCHEMA)
    counts = {name: obs.get.get("rows") for name, obs in observations.items()}
    LOG.info("daily history: %s weather days, %s air days, %s days in common",
             counts["weather_days"], counts["air_days"], counts["common_days"])
    return written


def stage_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per location: weather days, air days and days in common."""
    landed = _landed(spark, tables_dir)
    air_days = history.air_daily_mean(landed)
    weather_days = history.latest_run_weather_days(landed)
    return history.stage_counts(air_days, weather_days)


def preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first five rows of the daily history in key order."""
    return history.preview(history_rows(spark, tables_dir))


def json_record(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each daily history row rendered as its clean-file JSON record."""
    rows = history_rows(spark, tables_dir)
    return rows.select("location_id", "date", record_of(rows.schema).alias("record"))


def hourly_latest_per_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One hourly series per location from all backfill runs, newest run per hour."""
    return history.hourly_latest_per_hour(_landed(spark, tables_dir))


def history_daily_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily history built per day from the newest run that delivered it,
    upserted into a history table by location and date."""
    rows = history.history_daily_merge(_landed(spark, tables_dir))
    table = work_folder(spark, "history_table")
    batch = warehouse.aligned(rows, HISTORY_SCHEMA)
    warehouse.upsert_parts(spark, batch, table, ["location_id", "date"], F.trunc("date", "month"))
    return warehouse.read_parts(spark, table)


def history_extend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily history continued with the days of the daily extract, written
    as JSON lines and read back."""
    schema = T.StructType([*HISTORY_SCHEMA.fields, T.StructField("origin", T.StringType())])
    return _written(spark, history.history_extend(_landed(spark, tables_dir)), "history_extended", schema)


def history_load(spark: SparkSession, tables_dir: str, dataset: str = "air_quality", table: str = "historical_data",
                 warehouse_dir: str | None = None) -> DataFrame:
    """The daily history written as clean files and appended from there to the
    table ``<warehouse_dir>/<dataset>/<table>``, which is created if absent;
    returns the table.  Without ``warehouse_dir`` the table is a new one."""
    path = f"{warehouse_dir or work_folder(spark, 'warehouse')}/{dataset}/{table}"
    warehouse.load(history_transform(spark, tables_dir), path)
    return spark.read.parquet(path)


def backfill_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per location, month and pollutant, how far the latest backfill run
    changed the values of the run before it."""
    return history.backfill_revisions(_landed(spark, tables_dir))


def daily_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per location and day: hourly rows and rows carrying each pollutant."""
    return history.daily_coverage(history.air_hourly_rows(_landed(spark, tables_dir)))


def hourly_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing stretches of the latest hourly air series per location."""
    return history.hourly_gaps(history.air_hourly_rows(_landed(spark, tables_dir)))


# Snapshot -----------------------------------------------------------------

def snapshot_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The snapshot product, computed (not written)."""
    return snapshot.snapshot_transform(_landed(spark, tables_dir))


def snapshot_transform(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The snapshot written as JSON lines under a run stamp, read back."""
    return _written(spark, snapshot_rows(spark, tables_dir), "snapshot", SNAPSHOT_SCHEMA)


def snapshot_from_files(spark: SparkSession, responses_dir: str) -> DataFrame:
    """The snapshot of the raw response files below a folder, from each
    location's latest air and weather file by name, written and read back."""
    shared_dir(spark)
    # Each use of the files would go through all their names again, so the few chosen responses are kept.
    landed = _responses(spark, responses_dir, "air_current", "weather_current", latest_only=True).checkpoint()
    return _written(spark, snapshot.snapshot_transform(landed), "snapshot", SNAPSHOT_SCHEMA)


def snapshot_true_utc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The snapshot in true UTC instants, written and read back."""
    rows = snapshot.snapshot_true_utc(_landed(spark, tables_dir))
    return _written(spark, rows, "snapshot_utc", SNAPSHOT_SCHEMA)


def station_snapshot_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The older station snapshot layout, written and read back."""
    rows = snapshot.station_snapshot_job(_landed(spark, tables_dir))
    return _written(spark, rows, "station_snapshot", STATION_SNAPSHOT_SCHEMA)


def asof_nearest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every current air reading with its nearest weather reading."""
    return snapshot.asof_readings(_landed(spark, tables_dir))


def write_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The snapshot written as clean files, read back as record lines."""
    rows = snapshot_rows(spark, tables_dir)
    path = clean_files.write_clean(rows, work_folder(spark, "clean"), "snapshot", _now_stamp())
    lines = clean_files.read_clean_text(spark, path)
    return lines.select(F.get_json_object("line", "$.location_id").cast("long").alias("location_id"), "line")


# Monitoring ---------------------------------------------------------------

def run_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per source and run: request outcomes and usability."""
    return monitoring.run_health(_landed(spark, tables_dir))


def failed_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests whose latest attempt still failed."""
    return monitoring.failed_requests(_landed(spark, tables_dir))


def duplicate_landings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests landed more than once."""
    return monitoring.duplicate_landings(_landed(spark, tables_dir))


def late_landings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Responses landed over an hour after their run, per source and day."""
    return monitoring.late_landings(_landed(spark, tables_dir))


def shared_coordinates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registry entries sharing the same coordinates."""
    return monitoring.shared_coordinates(read_table(spark, tables_dir, "locations"))


def silent_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active locations without any usable current air document."""
    return monitoring.silent_locations(read_table(spark, tables_dir, "locations"), _landed(spark, tables_dir))


def latest_document(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents of the latest run per source and location."""
    return monitoring.latest_document(_landed(spark, tables_dir))


def json_field(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Envelope and block names of every readable document."""
    return monitoring.json_field(_landed(spark, tables_dir))


def run_stamp_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run time and file name of every landed run stamp."""
    return monitoring.run_stamp_parse(_landed(spark, tables_dir))


def scan_raw(spark: SparkSession, tables_dir: str, source: str = "air_current") -> DataFrame:
    """Envelope records of one source's readable documents; the number of
    unreadable bodies is logged."""
    scan = monitoring.scan_raw(_landed(spark, tables_dir), source)
    LOG.warning("%s: %d unreadable bodies", source, scan.unreadable.first()["unreadable"])
    return scan.documents


def filter_source(spark: SparkSession, tables_dir: str, source: str = "air_current") -> DataFrame:
    """Landed rows of exactly one source."""
    return of_source(_landed(spark, tables_dir), source)


def quarantine_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantined landed rows with their reason, written apart from the
    usable documents; returns the quarantined rows read back."""
    folder = work_folder(spark, "quarantine")
    monitoring.write_quarantine(_landed(spark, tables_dir), folder)
    # The declared schema also reads a folder without any quarantined row.
    schema = "source string, run_stamp string, location_id long, start_date date, reason string, verdict string"
    rows = spark.read.schema(schema).parquet(folder)
    return rows.where(F.col("verdict") == "quarantined").drop("verdict")


# Extract ---------------------------------------------------------------------

def _registry(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    apply_adaptive_defaults(spark)
    return read_table(spark, tables_dir, "locations"), read_table(spark, tables_dir, "feeds")


def daily_extract(spark: SparkSession, tables_dir: str, transport: Transport = http_transport,
                  run_time: dt.datetime | None = None, landing_dir: str | None = None) -> DataFrame:
    """Yesterday's daily blocks, fetched for every active location and landed."""
    run_time = run_time or dt.datetime.now(dt.timezone.utc)
    return extract.daily_extract(*_registry(spark, tables_dir), run_time, landing_dir or work_folder(spark, "landing"), transport)


def history_backfill(spark: SparkSession, tables_dir: str, transport: Transport = http_transport,
                     run_time: dt.datetime | None = None, landing_dir: str | None = None) -> DataFrame:
    """The whole history, fetched in chunks for every active location and landed."""
    run_time = run_time or dt.datetime.now(dt.timezone.utc)
    return extract.history_backfill(*_registry(spark, tables_dir), run_time, landing_dir or work_folder(spark, "landing"), transport)


def daily_etl(spark: SparkSession, tables_dir: str, transport: Transport = http_transport,
              run_time: dt.datetime | None = None, table: str | None = None, landing_dir: str | None = None,
              clean_dir: str | None = None) -> DataFrame:
    """Current readings fetched, turned into the snapshot and appended to the
    warehouse ``table``, by default a copy of the logged snapshots; returns the
    status row."""
    return etl.daily_etl(spark, *_registry(spark, tables_dir), table or _warehouse_copy(spark, tables_dir),
                         landing_dir or work_folder(spark, "landing"), clean_dir or work_folder(spark, "clean"), run_time, transport)


# Landing and warehouse -------------------------------------------------------

def land_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landed batch stored in a landing area, read back."""
    folder = work_folder(spark, "landing")
    land(_landed(spark, tables_dir), folder)
    return read_landing(spark, folder)


def compact_landing(spark: SparkSession, tables_dir: str, landing_dir: str | None = None,
                    target_bytes: int = compaction.TARGET_BYTES) -> DataFrame:
    """The landed batch stored in a landing area whose small files are then merged;
    rows, locations and body bytes of each run, read back.  Without ``landing_dir``
    the area is a new one."""
    folder = landing_dir or work_folder(spark, "landing")
    land(_landed(spark, tables_dir), folder)
    LOG.warning("%s: %d merged files", folder, compaction.compact(spark, folder, target_bytes))
    return compaction.run_sizes(compaction.read_landing(spark, folder))


def replay_runs(spark: SparkSession, tables_dir: str, table: str | None = None, clean_dir: str | None = None) -> DataFrame:
    """The warehouse table rebuilt from all landed runs, each run loaded once, with
    its clean files below ``clean_dir``.  Runs that ``table`` already has are
    skipped; without ``table`` and ``clean_dir`` both are new folders."""
    table = table or work_folder(spark, "warehouse_runs")
    replay.replay_runs(_landed(spark, tables_dir), table, clean_dir or work_folder(spark, "clean"))
    return batches.read_batches(spark, table)


def _warehouse_copy(spark: SparkSession, tables_dir: str) -> str:
    table = work_folder(spark, "warehouse")
    warehouse.create_table(read_table(spark, tables_dir, "snapshot_log"), table)
    return table


def append_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The warehouse table after appending the snapshot batch."""
    table = _warehouse_copy(spark, tables_dir)
    warehouse.append(snapshot_rows(spark, tables_dir), table)
    return warehouse.read_warehouse(spark, table)


def snapshot_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The warehouse table after merging all current readings with their
    weather by location and reading time."""
    table = _warehouse_copy(spark, tables_dir)
    batch = warehouse.latest_per_reading(asof_nearest(spark, tables_dir)).drop("run_stamp")
    warehouse.upsert(spark, batch, table, ["location_id", "timestamp"])
    return warehouse.read_warehouse(spark, table)


def catch_up_load(spark: SparkSession, tables_dir: str, table: str | None = None) -> DataFrame:
    """Current readings that the warehouse table lacks, appended to it and
    returned.  Without ``table`` they go to a copy of the logged snapshots."""
    table = table or _warehouse_copy(spark, tables_dir)
    readings_now = warehouse.latest_per_reading(asof_nearest(spark, tables_dir)).drop("run_stamp")
    missing = warehouse.lacking(readings_now, warehouse.read_warehouse(spark, table), ["location_id", "timestamp"])
    # Kept apart from the table, which no longer lacks them after the append.
    rows = warehouse.aligned(missing, WAREHOUSE_SCHEMA).checkpoint(eager=True)
    warehouse.append(rows, table)
    return rows


def warehouse_dedupe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct warehouse rows with their copy counts; the table is then
    rewritten without repeats."""
    table = _warehouse_copy(spark, tables_dir)
    counted = warehouse.counted_rows(warehouse.read_warehouse(spark, table)).checkpoint(eager=True)
    warehouse.dedupe(spark, table)
    return counted


def reload_clean_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records of earlier clean files of both layouts appended to a fresh
    warehouse table, read back."""
    records = clean_files.reload_records(read_table(spark, tables_dir, "clean_lines"))
    table = work_folder(spark, "warehouse_rebuild")
    warehouse.create_table(records.limit(0), table)
    warehouse.append(records, table)
    return warehouse.read_warehouse(spark, table)


def scan_ndjson(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records of earlier clean files read line by line; the number of corrupt
    lines is logged."""
    scan = clean_files.scan_ndjson(read_table(spark, tables_dir, "clean_lines"))
    LOG.warning("clean files: %d corrupt lines", scan.corrupt_lines.first()["corrupt_lines"])
    return scan.records


def clean_file_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Format and layout of every earlier clean file."""
    return clean_files.clean_file_report(read_table(spark, tables_dir, "clean_lines"))


def salvage_clean_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every complete record of earlier clean files, also of cut-off arrays, with
    its lines; the files in which text was lost are logged by number and can be
    listed with ``damaged_clean_files``."""
    found = salvage(read_table(spark, tables_dir, "clean_lines"))
    LOG.warning("clean files: text lost in %d files", found.files.where("lost_from IS NOT NULL").count())
    return found.records


def damaged_clean_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Earlier clean files in which text was lost, with the first such line."""
    files = salvage(read_table(spark, tables_dir, "clean_lines")).files
    return files.where("lost_from IS NOT NULL").select("file_name", "lost_from")


def etl_entry(spark: SparkSession, tables_dir: str, table: str | None = None, clean_dir: str | None = None) -> DataFrame:
    """The daily entry point on landed data: snapshot, clean files, read
    back, append to the warehouse; one status row."""
    from smogline.plans.etl import run_etl

    table = table or _warehouse_copy(spark, tables_dir)
    return run_etl(spark, _landed(spark, tables_dir), table, clean_dir or work_folder(spark, "clean"), _now_stamp())


# Extract planning -----------------------------------------------------------

def _today() -> dt.date:
    return dt.datetime.now(dt.timezone.utc).date()


def request_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per dated feed, the range of today's requests."""
    return window_of(read_table(spark, tables_dir, "feeds"), _today())


def request_url(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per active location and daily feed, today's request URL."""
    run_time = dt.datetime.now(dt.timezone.utc)
    plan = request_plan(read_table(spark, tables_dir, "locations"), read_table(spark, tables_dir, "feeds"),
                        "yesterday", run_time)
    return plan.select("location_id", "source", "url")


def latest_backfill_time(landed: DataFrame) -> dt.datetime:
    """Run time of the latest history backfill in the landed data (now, if
    there is none): one aggregated value read by Spark's driver, as epoch
    microseconds so that no time zone applies."""
    from smogline.functions.times import run_time as stamp_time

    micros = landed.where(F.col("source").isin("air_history", "weather_history")).agg(
        F.max(F.unix_micros(stamp_time(F.col("run_stamp")))).alias("t")
    ).collect()[0]["t"]
    if micros is None:
        return dt.datetime.now(dt.timezone.utc)
    return dt.datetime.fromtimestamp(micros / 1_000_000, tz=dt.timezone.utc)


def backfill_resume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """History chunks of the latest planned backfill that still lack a
    successful response from any run."""
    from smogline.plans.extract import backfill_resume as resume

    landed = _landed(spark, tables_dir)
    run_time = latest_backfill_time(landed)
    return resume(landed, read_table(spark, tables_dir, "locations"), read_table(spark, tables_dir, "feeds"), run_time)


def due_requests(spark: SparkSession, tables_dir: str, first_day: dt.date | None = None, last_day: dt.date | None = None) -> DataFrame:
    """Daily requests that no landed response answers, to be planned for the
    ``feed`` data source."""
    return daily_requests(*_registry(spark, tables_dir), _landed(spark, tables_dir), first_day, last_day)


# Analytics ----------------------------------------------------------------

def rolling_week_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trailing seven-day means of pm2_5 and maximum temperature."""
    return analytics.rolling_week_mean(history_rows(spark, tables_dir))


def exceedance_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days with mean pm2_5 above 15 µg/m³, with their weather."""
    return analytics.exceedance_days(history_rows(spark, tables_dir))


def pollution_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of consecutive days above 15 µg/m³ of pm2_5."""
    return analytics.pollution_episodes(analytics.exceedance_days(history_rows(spark, tables_dir)))


def location_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten locations with the highest mean daily pm2_5."""
    return analytics.location_ranking(history_rows(spark, tables_dir), read_table(spark, tables_dir, "locations"))


def monthly_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly means of the daily history per location."""
    return analytics.monthly_means(history_rows(spark, tables_dir))


def approx_distinct_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct locations with documents per source and month."""
    return analytics.approx_distinct_locations(_landed(spark, tables_dir))


def approx_pm25_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 95th percentile of hourly pm2_5 per location."""
    return analytics.approx_pm25_quantiles(history.air_hourly_rows(_landed(spark, tables_dir)))


def approx_busiest_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten locations with the most landed responses."""
    return analytics.busiest_locations(_landed(spark, tables_dir))


def pm25_weather_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predictions of daily pm2_5 from weather, with held-out days flagged."""
    return model.pm25_weather_model(history_rows(spark, tables_dir))


def pollution_by_wind(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per location and wind direction, how often fine particulates are high."""
    return analytics.pollution_by_wind(asof_nearest(spark, tables_dir))


def neighbour_weather(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every current air reading with weather of its own or the nearest location."""
    return instants.neighbour_weather(_landed(spark, tables_dir), read_table(spark, tables_dir, "locations"))


def source_agreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rank correlation of station index values with the air service's levels."""
    return instants.source_agreement(_landed(spark, tables_dir))


def fill_hourly_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Complete hourly air series with short gaps filled; the mean error on hidden
    hours can be had from ``filling_error``."""
    return series.fill_hourly_gaps(series.observed_hours(hourly_latest_per_hour(spark, tables_dir)))


def filling_error(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per pollutant, how far filled hourly values are from hidden known ones."""
    return series.filling_error(series.observed_hours(hourly_latest_per_hour(spark, tables_dir)))


def range_statistics(spark: SparkSession, tables_dir: str, table: str | None = None, first_day: dt.date | None = None,
                     last_day: dt.date | None = None) -> DataFrame:
    """Statistics of hourly air levels over a range of days, from the daily
    summaries in ``table``, which are first brought up to date.  Without
    ``table`` they are built anew."""
    table = table or work_folder(spark, "daily_summaries")
    series.refresh_summaries(spark, _landed(spark, tables_dir), table)
    return series.range_statistics(warehouse.read_parts(spark, table), first_day, last_day)


def level_shifts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lasting breaks in the daily pollutant levels of each location."""
    return series.level_shifts(history.daily_means(hourly_latest_per_hour(spark, tables_dir).withColumn("date", F.to_date("time"))))


# Further reports -----------------------------------------------------------

def feed_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per source and UTC hour of run: requests and landing delays."""
    return monitoring.feed_latency(_landed(spark, tables_dir))


def weather_gap_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest-backfill air days without a weather row, to fetch again."""
    return history.weather_gap_days(_landed(spark, tables_dir))


def station_index_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly station index per location and index key."""
    return readings.station_index_trend(_landed(spark, tables_dir))


def exceedance_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per location and day, hours with pm2_5 above 15 µg/m³."""
    return analytics.exceedance_hours(history.air_hourly_rows(_landed(spark, tables_dir)))


def run_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per backfill run and location: planned, landed and usable chunks."""
    from smogline.plans.extract import run_completeness as completeness

    return completeness(_landed(spark, tables_dir), read_table(spark, tables_dir, "feeds"))


def location_freshness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per active location and feed, the latest usable run and its age."""
    return monitoring.location_freshness(read_table(spark, tables_dir, "locations"), _landed(spark, tables_dir),
                                         read_table(spark, tables_dir, "feeds"))


def station_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly share of current air runs that also delivered a station document."""
    return stations.station_coverage(_landed(spark, tables_dir))


def station_forecast_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Station forecasts against the levels the stations later reported."""
    return stations.station_forecast_accuracy(_landed(spark, tables_dir))


def weather_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Correlation of daily pollutant levels with that day's weather."""
    return analytics.weather_correlation(history_rows(spark, tables_dir))


def feed_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fields and value types of each feed's responses, and when they occurred."""
    return schema_report(_landed(spark, tables_dir))
