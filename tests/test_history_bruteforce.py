"""The per-hour merge of backfill runs and the daily history built from it,
against a brute-force computation with Python and pandas on sf0.01."""

from __future__ import annotations

import datetime as dt
import json
import math
import os

import pandas as pd
import pytest

from smogline import jobs

AIR7 = ["pm10", "pm2_5", "carbon_monoxide", "nitrogen_dioxide", "ozone", "sulphur_dioxide", "european_aqi"]
KEY = ["source", "run_stamp", "location_id", "start_date"]


def docs(landed, source):
    rows = landed[(landed.source == source) & (landed.status == 200) & landed.body.notna()]
    for row in rows.itertuples(index=False):
        try:
            doc = json.loads(row.body)
        except ValueError:
            continue
        if isinstance(doc, dict):
            yield row, doc


def sound(block, required):
    if not isinstance(block, dict) or block.get("time") is None:
        return False
    if any(block.get(v) is None for v in required):
        return False
    n = len(block["time"])
    return all(len(v) == n for k, v in block.items() if isinstance(v, list))


@pytest.fixture(scope="module")
def landed():
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    return folder, pd.read_parquet(os.path.join(folder, "landed.parquet")).drop_duplicates(KEY)


def expected_hours(landed):
    rows = []
    for row, doc in docs(landed, "air_history"):
        block = doc.get("hourly")
        if not sound(block, AIR7):
            continue
        for i, t in enumerate(block["time"]):
            rows.append((row.location_id, t, row.run_stamp, *[block[v][i] for v in AIR7]))
    frame = pd.DataFrame(rows, columns=["location_id", "time", "run_stamp", *AIR7])
    newest = frame.groupby(["location_id", "time"]).run_stamp.transform("max")
    return frame[frame.run_stamp == newest]


def test_hourly_latest_per_hour(spark, landed):
    folder, frame = landed
    expected = expected_hours(frame)
    got = jobs.hourly_latest_per_hour(spark, folder).toPandas()
    assert len(got) == len(expected)
    got_keys = sorted(zip(got.location_id, got.time.dt.strftime("%Y-%m-%dT%H:%M"), got.run_stamp))
    assert got_keys == sorted(zip(expected.location_id, expected.time, expected.run_stamp))


def test_history_daily_merge(spark, landed):
    folder, frame = landed
    hours = expected_hours(frame).copy()
    hours["date"] = hours.time.str[:10]
    for v in AIR7:
        hours[v] = pd.to_numeric(hours[v], errors="coerce")
    air = hours.groupby(["location_id", "date"])[AIR7].mean().reset_index()
    wrows = []
    for row, doc in docs(frame, "weather_history"):
        block = doc.get("daily")
        if not sound(block, []):
            continue
        for i, t in enumerate(block["time"]):
            wrows.append((row.location_id, t, row.run_stamp,
                          *[(block.get(v) or [None] * len(block["time"]))[i]
                            for v in ["temperature_2m_max", "temperature_2m_min", "precipitation_sum"]]))
    weather = pd.DataFrame(wrows, columns=["location_id", "date", "run_stamp", "temp_max", "temp_min", "precipitation"])
    weather = weather[weather.run_stamp == weather.groupby(["location_id", "date"]).run_stamp.transform("max")]
    expected = air.merge(weather.drop(columns="run_stamp"), on=["location_id", "date"])
    got = jobs.history_daily_merge(spark, folder).toPandas()
    assert len(got) == len(expected)
    got["date"] = got.date.astype(str)
    merged = got.merge(expected, on=["location_id", "date", "temp_max"], suffixes=("", "_x"))
    assert len(merged) >= len(expected)
    for v in AIR7:
        a, b = merged[v], merged[v + "_x"]
        assert all((math.isnan(x) and math.isnan(y)) or math.isclose(x, y, rel_tol=1e-9) for x, y in zip(a, b))
