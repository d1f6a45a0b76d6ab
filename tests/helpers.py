"""Builders of small landed tables for tests.

Every body built here is made up for the tests: it imitates the shape of the
feed responses, not any real reading.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import DataFrame, SparkSession

from smogline.sources.landing import LANDED_SCHEMA


def landed(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """A landed table from partial rows; a dict body is rendered as JSON."""
    out = []
    for i, r in enumerate(rows):
        body = r.get("body")
        if isinstance(body, (dict, list)):
            body = json.dumps(body)
        day = r.get("start_date", dt.date(2024, 1, 1))
        out.append((
            r.get("source", "air_current"),
            r.get("run_stamp", "2024-01-01_10-00"),
            r.get("location_id", 1),
            day,
            r.get("end_date", day),
            r.get("url", f"https://feed.test/{i}"),
            r.get("status", 200),
            r.get("error"),
            body,
            r.get("landed_at", dt.datetime(2024, 1, 1, 10, 0, 30)),
        ))
    return spark.createDataFrame(out, LANDED_SCHEMA)


def air_current(time: str | None, offset: int = 0, **values) -> dict:
    current = {"time": time, "interval": 3600}
    current.update(values)
    doc = {"latitude": 1.0, "longitude": 2.0, "generationtime_ms": 0.1, "utc_offset_seconds": offset,
           "timezone": "Europe/Paris", "timezone_abbreviation": "CET", "elevation": 10.0,
           "current_units": {"time": "iso8601"}, "current": current}
    if time is None and not values:
        del doc["current"]
    return doc


def weather_current(time: str, offset: int = 0, **values) -> dict:
    current = {"time": time, "interval": 900}
    current.update(values)
    return {"latitude": 1.0, "longitude": 2.0, "utc_offset_seconds": offset, "timezone": "Europe/Paris",
            "elevation": 10.0, "current_weather": current}


def hourly(times: list[str], **series) -> dict:
    block = {"time": times}
    block.update(series)
    return {"latitude": 1.0, "longitude": 2.0, "utc_offset_seconds": 3600, "timezone": "Europe/Paris",
            "elevation": 10.0, "hourly": block}


def daily(times: list[str], **series) -> dict:
    block = {"time": times}
    block.update(series)
    return {"latitude": 1.0, "longitude": 2.0, "utc_offset_seconds": 3600, "timezone": "Europe/Paris",
            "elevation": 10.0, "daily": block}


AIR7 = ["pm10", "pm2_5", "carbon_monoxide", "nitrogen_dioxide", "ozone", "sulphur_dioxide", "european_aqi"]
