"""The nearest-in-time join: tie rules, tolerance, whole-row matches, null
times, and agreement with a brute-force search on random rows."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from smogline.operators.asof import asof_nearest

BASE = dt.datetime(2024, 3, 1)


def at(h: float) -> dt.datetime:
    return BASE + dt.timedelta(hours=h)


def run(spark, left_rows, right_rows, tolerance=6 * 3600):
    left = spark.createDataFrame(left_rows, "k long, ts timestamp, lid string")
    right = spark.createDataFrame(right_rows, "k long, ts timestamp, seq long, v double")
    out = asof_nearest(left, right, by="k", on="ts", right_tie="seq", right_values=["seq", "v"],
                       tolerance_seconds=tolerance)
    return {r["lid"]: (r["seq"], r["v"]) for r in out.collect()}


CASES = [
    ("middle", [11, 12, 13], 2),
    ("forward nearer", [9, 13], 2),
    ("tie goes backward", [10, 14], 1),
    ("at tolerance before", [6], 1),
    ("at tolerance after", [18], 1),
    ("outside both", [5 + 59 / 60, 18 + 1 / 60], None),
    ("equal before: last", [11, 11], 2),
    ("equal exact: last", [12, 12], 2),
    ("equal after: first", [13, 13], 1),
]


@pytest.mark.parametrize("name,hours,expected", CASES, ids=[c[0] for c in CASES])
def test_edge_cases(spark, name, hours, expected):
    right = [(1, at(h), i + 1, float(i + 1)) for i, h in enumerate(hours)]
    got = run(spark, [(1, at(12), "x")], right)
    assert got["x"][0] == expected


def test_match_is_a_whole_row(spark):
    right = [(1, at(11), 1, 5.0), (1, at(11.5), 2, None)]
    assert run(spark, [(1, at(12), "x")], right)["x"] == (2, None)


def test_other_key_never_matches(spark):
    assert run(spark, [(1, at(12), "x")], [(2, at(12), 1, 1.0)])["x"] == (None, None)


def test_null_time_fails(spark):
    with pytest.raises(Exception, match="null ts"):
        run(spark, [(1, None, "x")], [(1, at(12), 1, 1.0)])
    with pytest.raises(Exception, match="null ts"):
        run(spark, [(1, at(12), "x")], [(1, None, 1, 1.0)])


def brute_force(left, right, tol):
    out = {}
    for k, ts, lid in left:
        cands = [r for r in right if r[0] == k]
        back = [r for r in cands if r[1] <= ts]
        fwd = [r for r in cands if r[1] >= ts]
        b = max(back, key=lambda r: (r[1], r[2])) if back else None
        f = min(fwd, key=lambda r: (r[1], r[2])) if fwd else None
        if b is None and f is None:
            win = None
        elif f is None or (b is not None and (ts - b[1]) <= (f[1] - ts)):
            win = b
        else:
            win = f
        if win is None or abs((win[1] - ts).total_seconds()) > tol:
            out[lid] = (None, None)
        else:
            out[lid] = (win[2], win[3])
    return out


def test_random_rows_match_brute_force(spark):
    rng = random.Random(7)
    # Key 1 is hot (most rows), exercising the time-bucketed partitions.
    left = [(rng.choice([1, 1, 1, 2, 3]), at(rng.randint(0, 96) / 4), f"l{i}") for i in range(400)]
    right = [(rng.choice([1, 1, 1, 2, 3, 4]), at(rng.randint(0, 96) / 4), i, float(i)) for i in range(300)]
    assert run(spark, left, right, tolerance=3 * 3600) == brute_force(left, right, 3 * 3600)
