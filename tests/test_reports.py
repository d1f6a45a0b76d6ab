"""Quality reports: quarantine reasons, run health, duplicates, clean-file
formats and the line reader."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import types as T

from smogline.plans import monitoring
from tests.helpers import AIR7, air_current, daily, hourly, landed


def test_quarantine_reasons(spark):
    air_series = {v: [1.0] for v in AIR7}
    rows = [
        {"source": "air_current", "location_id": 1, "status": 500, "body": None},
        {"source": "air_current", "location_id": 2, "body": "{\"current\": {"},
        {"source": "air_current", "location_id": 3, "body": {"latitude": 1.0}},
        {"source": "air_current", "location_id": 4, "body": {"current": {"pm10": 1.0}}},
        {"source": "air_current", "location_id": 5, "body": air_current("2024-01-01T10:00", pm10=1.0)},
        {"source": "station", "location_id": 6, "body": {"status": "ok", "data": {"aqi": "-"}}},
        {"source": "air_history", "location_id": 7, "body": hourly(["2024-01-01T00:00", "2024-01-01T01:00"], **air_series)},
        {"source": "air_history", "location_id": 8,
         "body": hourly(["2024-01-01T00:00"], **{v: [1.0] for v in AIR7 if v != "ozone"})},
        {"source": "weather_history", "location_id": 9, "body": daily(["2024-01-01"], temperature_2m_max=[1.0])},
        {"source": "air_history", "location_id": 10, "body": '{"hourly":{"time":["2024-01-01T00:00"],"pm10":[NaN],'
         '"pm2_5":[1],"carbon_monoxide":[1],"nitrogen_dioxide":[1],"ozone":[1],"sulphur_dioxide":[1],"european_aqi":[1]}}'},
    ]
    got = {r["location_id"]: r["reason"] for r in monitoring.quarantine_documents(landed(spark, rows)).collect()}
    assert got == {1: "failed", 2: "unreadable", 3: "no_block", 4: "no_time", 6: "no_time", 7: "ragged",
                   8: "no_variable"}


def test_run_health_counts_each_request_once(spark):
    rows = [
        {"location_id": 1, "url": "u", "body": air_current("2024-01-01T10:00")},
        {"location_id": 1, "url": "u", "body": air_current("2024-01-01T10:00")},
        {"location_id": 2, "status": None, "error": "timeout", "body": None},
        {"location_id": 3, "body": "{\"cur"},
    ]
    r = monitoring.run_health(landed(spark, rows)).collect()[0]
    assert (r["requests"], r["ok"], r["failed"], r["unreadable"], r["locations"], r["usable"]) == (3, 1, 1, 1, 3, False)


def test_duplicate_landings_tell_identical_copies(spark):
    rows = [{"location_id": 1, "url": "u", "body": "{}"}, {"location_id": 1, "url": "u", "body": "{}"},
            {"location_id": 2, "url": "u", "body": "{}"}, {"location_id": 2, "url": "v", "body": "{}"},
            {"location_id": 3, "body": "{}"}]
    got = {r["location_id"]: (r["copies"], r["identical"]) for r in monitoring.duplicate_landings(landed(spark, rows)).collect()}
    assert got == {1: (2, True), 2: (2, False)}


def test_late_landings_use_the_run_minute(spark):
    rows = [{"location_id": 1, "run_stamp": "2024-01-01_10-00", "landed_at": dt.datetime(2024, 1, 1, 11, 0, 1)},
            {"location_id": 2, "run_stamp": "2024-01-01_10-00", "landed_at": dt.datetime(2024, 1, 1, 11, 0, 0)}]
    r = monitoring.late_landings(landed(spark, rows)).collect()[0]
    assert (r["run_day"], r["late_rows"], r["rows"], r["max_delay_s"]) == (dt.date(2024, 1, 1), 1, 2, 3601)


def clean_lines(spark, files: dict[str, list[str]]):
    rows = [(name, i + 1, line) for name, lines in files.items() for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, T.StructType([T.StructField("file_name", T.StringType()),
                                                     T.StructField("line_no", T.IntegerType()),
                                                     T.StructField("line", T.StringType())]))


FILES = {
    "new.json": ['{"location_id": 1, "timestamp": "2025-01-01T10:00:00.000Z", "pm25": 1.5, "aqi_eu": 21.0}', "  "],
    "old.json": ["[", "  {", '    "city": "Paris",', '    "timestamp": "2025-01-01T10:00:00.000Z",',
                 '    "aqi": 29', "  }", "]"],
    "cut.json": ['{"location_id": 2, "pm25": 3.0}', '{"location_id": 3, "pm2'],
}


def test_scan_raw_needs_the_source_and_counts_unreadable(spark):
    import pytest

    rows = [{"source": "air_current", "location_id": 1, "body": air_current("2024-01-01T10:00")},
            {"source": "air_current", "location_id": 2, "body": "{\"latitude\": 1"},
            {"source": "air_current_v2", "location_id": 3, "body": air_current("2024-01-01T10:00")}]
    scan = monitoring.scan_raw(landed(spark, rows), "air_current")
    assert [r["location_id"] for r in scan.documents.collect()] == [1]
    assert scan.documents.first()["file_name"] == "air_current_2024-01-01_10-00.json"
    assert scan.unreadable.first()["unreadable"] == 1
    with pytest.raises(FileNotFoundError):
        monitoring.scan_raw(landed(spark, rows), "air")


def test_source_match_is_exact(spark):
    from smogline.sources.landed import of_source

    rows = [{"source": "air_current"}, {"source": "air_history"}, {"source": "Air_current"}, {"source": "air_current"}]
    frame = landed(spark, rows)
    assert of_source(frame, "air").count() == 0
    assert of_source(frame, "air_current").count() == 2
