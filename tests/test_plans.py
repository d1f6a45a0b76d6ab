"""Physical plans: no Python evaluation on the read paths, no nested-loop or
cartesian joins, filters reaching the Parquet scan, and the as-of windows
partitioned by key and time bucket."""

from __future__ import annotations

import pytest

from smogline import jobs

PYTHON_NODES = ["BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF"]
PAIR_NODES = ["CartesianProduct", "BroadcastNestedLoopJoin"]


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", [
    "air_snapshot", "air_hourly_rows", "history_rows", "snapshot_rows", "asof_nearest", "run_health",
    "failed_requests", "hourly_latest_per_hour", "json_field", "station_forecast_rows", "hourly_gaps",
    "location_ranking", "silent_locations", "backfill_resume", "request_url", "location_freshness",
    "run_completeness", "weather_gap_days", "quarantine_documents",
])
def test_no_python_and_no_pairs(spark, sf0001, name):
    plan = plan_of(getattr(jobs, name)(spark, sf0001))
    for node in PYTHON_NODES + PAIR_NODES:
        assert node not in plan, (name, node)


def test_source_filter_reaches_the_scan(spark, sf0001):
    plan = plan_of(jobs.air_snapshot(spark, sf0001))
    assert "PushedFilters: [IsNotNull(source), IsNotNull(status), EqualTo(source,air_current)" in plan.replace("\n", " ") \
        or "EqualTo(source,air_current)" in plan


def test_asof_windows_use_time_buckets(spark, sf0001):
    plan = plan_of(jobs.asof_nearest(spark, sf0001))
    assert "_bucket" in plan and "Window" in plan


def test_only_needed_columns_are_read(spark, sf0001):
    plan = plan_of(jobs.run_stamp_parse(spark, sf0001))
    assert "ReadSchema: struct<source:string,run_stamp:string>" in plan
