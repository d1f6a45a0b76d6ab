"""Readings matched at true UTC instants, against comparing everything."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest
from smogline.plans import analytics
from tests.helpers import air_current

KM = 6371.0


def distance(a, b) -> float:
    (lat, lon), (lat2, lon2) = (tuple(map(math.radians, p)) for p in (a, b))
    h = math.sin((lat2 - lat) / 2) ** 2 + math.cos(lat) * math.cos(lat2) * math.sin((lon2 - lon) / 2) ** 2
    return 2 * KM * math.asin(min(1.0, math.sqrt(h)))


def test_wind_sectors(spark):
    names = {0: "N", 22: "N", 23: "NE", 67: "NE", 68: "E", 180: "S", 337: "NW", 338: "N", 360: "N", 383: "NE"}
    rows = [(d, 20.0, d) for d in names] + [(-1, float("nan"), 5), (-1, None, 5), (-1, 3.0, None)]
    got = analytics.pollution_by_wind(spark.createDataFrame(rows, "location_id long, pm25 double, winddirection long")).collect()
    assert {r["location_id"]: r["sector"] for r in got} == names
    share = analytics.pollution_by_wind(spark.createDataFrame([(1, 15.0, 90), (1, 15.1, 91)], "location_id long, pm25 double, winddirection long"))
    assert [tuple(r)[2:5] for r in share.collect()] == [(2, 1, 0.5)]


FEEDS = [("air_current", "current"), ("air_daily", "yesterday"), ("air_history", "history")]
