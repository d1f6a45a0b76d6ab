"""Property tests: the as-of join against pandas' merge_asof semantics (a
brute-force search), and the daily means against pandas, on generated rows."""

from __future__ import annotations

import datetime as dt
import math

import pandas as pd
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from smogline.operators.asof import asof_nearest
from smogline.plans.history import daily_means
from tests.test_asof import brute_force

BASE = dt.datetime(2024, 3, 1)
SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

quarter_hours = st.integers(min_value=0, max_value=4 * 48)


@SETTINGS
@given(
    left=st.lists(st.tuples(st.integers(1, 3), quarter_hours), min_size=1, max_size=25),
    right=st.lists(st.tuples(st.integers(1, 3), quarter_hours), min_size=0, max_size=25),
    tolerance_hours=st.sampled_from([1, 3, 6]),
)
def test_asof_matches_brute_force(spark, left, right, tolerance_hours):
    lrows = [(k, BASE + dt.timedelta(minutes=15 * q), f"l{i}") for i, (k, q) in enumerate(left)]
    rrows = [(k, BASE + dt.timedelta(minutes=15 * q), i, float(i)) for i, (k, q) in enumerate(right)]
    ldf = spark.createDataFrame(lrows, "k long, ts timestamp, lid string")
    rdf = spark.createDataFrame(rrows, "k long, ts timestamp, seq long, v double")
    out = asof_nearest(ldf, rdf, by="k", on="ts", right_tie="seq", right_values=["seq", "v"],
                       tolerance_seconds=tolerance_hours * 3600)
    got = {r["lid"]: (r["seq"], r["v"]) for r in out.collect()}
    assert got == brute_force(lrows, rrows, tolerance_hours * 3600)


values = st.one_of(st.none(), st.just(float("nan")), st.floats(min_value=-50, max_value=500, allow_nan=False))


@SETTINGS
@given(rows=st.lists(st.tuples(st.integers(1, 2), st.integers(0, 71), values), min_size=1, max_size=40))
def test_daily_means_match_pandas(spark, rows):
    hourly = [(loc, BASE + dt.timedelta(hours=h), (BASE + dt.timedelta(hours=h)).date(), v) for loc, h, v in rows]
    cols = ["pm10", "pm2_5", "nitrogen_dioxide", "ozone", "sulphur_dioxide", "carbon_monoxide", "european_aqi"]
    df = spark.createDataFrame(
        [(loc, t, d, *[v] * len(cols)) for loc, t, d, v in hourly],
        "location_id long, time timestamp_ntz, date date, " + ", ".join(f"{c} double" for c in cols),
    )
    got = {(r["location_id"], r["date"]): r["pm10"] for r in daily_means(df).collect()}
    frame = pd.DataFrame(hourly, columns=["location_id", "time", "date", "v"])
    expected = frame.groupby(["location_id", "date"]).v.mean().to_dict()
    assert got.keys() == expected.keys()
    for key, value in expected.items():
        if value is None or (isinstance(value, float) and math.isnan(value)):
            assert got[key] is None
        else:
            assert math.isclose(got[key], value, rel_tol=1e-9, abs_tol=1e-9)
