"""End-to-end entry points.

``run_etl`` runs on landed data: snapshot, clean files for the run stamp,
those files read back as newline-delimited JSON, appended to the warehouse
table.  It reports one status row: 200 and ``ok`` with the rows appended, or
500 with the first error's text and nothing appended.  ``daily_etl`` first
fetches and lands the current feeds, then runs ``run_etl`` on that run.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smogline.functions.times import format_run_stamp
from smogline.plans.snapshot import snapshot_transform
from smogline.sources import clean_files, warehouse
from smogline.sources.fetch import Transport, http_transport
from smogline.sources.landing import read_landing

STATUS_SCHEMA = "status int, message string, rows_appended bigint"


def run_etl(spark: SparkSession, landed: DataFrame, table_path: str, clean_root: str, run_stamp: str) -> DataFrame:
    """Snapshot -> clean files for ``run_stamp`` -> read back -> append to the
    warehouse table at ``table_path``; one status row."""
    try:
        rows = snapshot_transform(landed)
        path = clean_files.write_clean(rows, clean_root, "snapshot", run_stamp)
        batch = clean_files.read_clean(spark, path, clean_files_schema())
        appended = batch.count()
        warehouse.append(batch, table_path)
        return spark.createDataFrame([(200, "ok", appended)], STATUS_SCHEMA)
    except Exception as exc:
        message = str(exc).strip().splitlines()[0] if str(exc).strip() else type(exc).__name__
        return spark.createDataFrame([(500, message, 0)], STATUS_SCHEMA)


def clean_files_schema():
    """Schema of the snapshot's clean records."""
    from pyspark.sql import types as T

    from smogline.schemas import WAREHOUSE_SCHEMA

    return T.StructType([f for f in WAREHOUSE_SCHEMA.fields if f.name not in ("city", "aqi")])


def daily_etl(spark: SparkSession, locations: DataFrame, feeds: DataFrame, table_path: str, landing_dir: str,
              clean_root: str, run_time: dt.datetime | None = None,
              transport: Transport = http_transport) -> DataFrame:
    """Fetch current air and weather for every active location, land them,
    build the snapshot of that run, write clean files and append them to the
    warehouse table; one status row."""
    from smogline.plans.extract import current_extract

    run_time = run_time or dt.datetime.now(dt.timezone.utc)
    stamp = format_run_stamp(run_time)
    try:
        current_extract(locations, feeds, run_time, landing_dir, transport,
                        sources=["air_current", "weather_current"])
    except Exception as exc:
        return spark.createDataFrame([(500, str(exc).splitlines()[0], 0)], STATUS_SCHEMA)
    landed = read_landing(spark, landing_dir).where(F.col("run_stamp") == stamp)
    return run_etl(spark, landed, table_path, clean_root, stamp)
