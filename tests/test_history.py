"""Hourly rows, daily means and the daily history: latest-run selection,
strict document checks, NaN and null handling, local days."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from smogline.plans import history, readings
from tests.helpers import AIR7, daily, hourly, landed


def air_doc(times, **overrides):
    series = {v: [1.0] * len(times) for v in AIR7}
    series.update(overrides)
    return hourly(times, **series)


def air_row(body, run="2024-02-01_00-00", start=dt.date(2024, 1, 1), loc=1):
    return {"source": "air_history", "run_stamp": run, "location_id": loc, "start_date": start, "body": body}


def test_latest_run_only_and_every_chunk(spark):
    rows = [
        air_row(air_doc(["2024-01-01T00:00"], pm10=[50.0]), run="2024-01-15_00-00"),
        air_row(air_doc(["2024-01-01T00:00"], pm10=[2.0]), run="2024-02-01_00-00"),
        air_row(air_doc(["2024-01-31T00:00"], pm10=[4.0]), run="2024-02-01_00-00", start=dt.date(2024, 1, 31)),
    ]
    got = {(r["date"], r["pm10"]) for r in history.air_daily_mean(landed(spark, rows)).collect()}
    assert got == {(dt.date(2024, 1, 1), 2.0), (dt.date(2024, 1, 31), 4.0)}


def test_nulls_and_nan_are_skipped_and_repeats_count_twice(spark):
    body = '{"hourly":{"time":["2024-01-01T01:00","2024-01-01T02:00","2024-01-01T02:00","2024-01-01T03:00"],' \
           '"pm10":[1,null,NaN,3],"pm2_5":[1,1,4,1],"carbon_monoxide":[null,null,null,null],' \
           '"nitrogen_dioxide":[1,1,1,1],"ozone":[1,1,1,1],"sulphur_dioxide":[1,1,1,1],"european_aqi":[1,2,2,1]}}'
    row = history.air_daily_mean(landed(spark, [air_row(body)])).collect()[0]
    assert row["pm10"] == 2.0
    assert row["pm2_5"] == pytest.approx(7 / 4)
    assert row["carbon_monoxide"] is None
    assert row["european_aqi"] == 1.5
    hours = history.air_hourly_rows(landed(spark, [air_row(body)])).orderBy("pos").collect()
    assert [h["pos"] for h in hours] == [0, 1, 2, 3]
    assert hours[1]["pm10"] is None and math.isnan(hours[2]["pm10"])


def test_local_days_ignore_session_zone(spark):
    body = air_doc(["2024-01-01T23:00", "2024-01-02T00:00"])
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Pacific/Kiritimati")
        days = sorted(r["date"] for r in history.air_daily_mean(landed(spark, [air_row(body)])).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert days == [dt.date(2024, 1, 1), dt.date(2024, 1, 2)]


@pytest.mark.parametrize(
    "body,message",
    [
        (air_doc(["2024-01-01T00:00", "2024-01-01T01:00"], pm10=[1.0]), "another length"),
        ({k: v for k, v in air_doc(["2024-01-01T00:00"]).items() if k != "hourly"}, "lacks its block"),
        (hourly(["2024-01-01T00:00"], **{v: [1.0] for v in AIR7 if v != "ozone"}), "lacks variable ozone"),
        ('{"hourly": {"time": ["2024-01-01T00:00"], "pm10": [1', "not valid JSON"),
    ],
    ids=["ragged", "no block", "no variable", "truncated"],
)
def test_bad_latest_document_fails(spark, body, message):
    rows = [air_row(air_doc(["2024-01-01T00:00"]), run="2024-01-01_00-00"), air_row(body)]
    with pytest.raises(Exception, match=message):
        history.air_hourly_rows(landed(spark, rows)).collect()


def test_bad_older_document_is_not_read(spark):
    rows = [air_row('{"hourly": {"time": [', run="2024-01-01_00-00"), air_row(air_doc(["2024-01-01T00:00"]))]
    assert history.air_hourly_rows(landed(spark, rows)).count() == 1


def weather_row(body, run="2024-02-01_00-00", loc=1):
    return {"source": "weather_history", "run_stamp": run, "location_id": loc, "body": body}


def test_weather_missing_variable_keeps_rows(spark):
    body = daily(["2024-01-01", "2024-01-02"], temperature_2m_max=[5.0, 6.0], temperature_2m_min=[1.0, None])
    rows = readings.weather_daily_rows(landed(spark, [weather_row(body)])).orderBy("date").collect()
    assert [(r["temp_max"], r["temp_min"], r["precipitation"]) for r in rows] == [(5.0, 1.0, None), (6.0, None, None)]


def test_weather_ragged_fails(spark):
    body = daily(["2024-01-01", "2024-01-02"], temperature_2m_max=[5.0])
    with pytest.raises(Exception, match="another length"):
        readings.weather_daily_rows(landed(spark, [weather_row(body)])).collect()


def test_daily_join_drops_one_sided_days_and_repeats_weather_dates(spark):
    air = air_row(air_doc(["2024-01-01T00:00", "2024-01-02T00:00"]))
    weather = weather_row(daily(["2024-01-01", "2024-01-01", "2024-01-03"], temperature_2m_max=[1.0, 2.0, 3.0],
                                temperature_2m_min=[0.0, 0.0, 0.0], precipitation_sum=[0.0, 0.0, 0.0]))
    out = history.history_transform(landed(spark, [air, weather])).collect()
    assert sorted(r["temp_max"] for r in out) == [1.0, 2.0]
    assert {r["date"] for r in out} == {dt.date(2024, 1, 1)}


def test_hourly_latest_per_hour_merges_runs(spark):
    old = air_row(air_doc(["2024-01-01T00:00", "2024-01-01T01:00"], pm10=[1.0, 1.0]), run="2024-01-05_00-00")
    new = air_row(air_doc(["2024-01-01T01:00"], pm10=[9.0]), run="2024-01-06_00-00")
    broken = air_row(air_doc(["2024-01-01T00:00", "2024-01-01T01:00"], pm10=[7.0]), run="2024-01-07_00-00")
    out = sorted((str(r["time"]), r["pm10"]) for r in history.hourly_latest_per_hour(landed(spark, [old, new, broken])).collect())
    assert out == [("2024-01-01 00:00:00", 1.0), ("2024-01-01 01:00:00", 9.0)]


def test_hourly_gaps_between_first_and_last_hour(spark):
    times = ["2024-01-01T00:00", "2024-01-01T01:00", "2024-01-01T04:00", "2024-01-01T06:00"]
    gaps = history.hourly_gaps(history.air_hourly_rows(landed(spark, [air_row(air_doc(times))]))).orderBy("gap_start").collect()
    assert [(str(g["gap_start"]), str(g["gap_end"]), g["missing_hours"]) for g in gaps] == [
        ("2024-01-01 02:00:00", "2024-01-01 03:00:00", 2),
        ("2024-01-01 05:00:00", "2024-01-01 05:00:00", 1),
    ]
