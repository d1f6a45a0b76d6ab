"""Landing area, clean files and warehouse table: round trips, idempotence
and failures that leave the target unchanged."""

from __future__ import annotations

import datetime as dt
import json
import shutil

import pytest
from pyspark.sql import functions as F
from smogline.plans.etl import run_etl
from smogline.sources import  warehouse
from smogline.sources.landing import land, read_landing, rows_to_land
from tests.helpers import landed


def test_land_twice_replaces_partitions_and_keeps_others(spark, scratch):
    first = landed(spark, [
        {"source": "air_current", "run_stamp": "2024-01-01_10-00", "url": "u", "body": "{\"a\": 1}"},
        {"source": "air_current", "run_stamp": "2024-01-01_10-00", "url": "u", "body": "{\"a\": 1}"},
        {"source": "station", "run_stamp": "2024-01-01_10-00", "body": "{\"b\": \"é\"}"},
    ])
    land(first, scratch)
    land(first, scratch)
    assert read_landing(spark, scratch).count() == 2
    second = landed(spark, [{"source": "station", "run_stamp": "2024-01-01_10-00", "location_id": 7, "body": "{}"}])
    land(second, scratch)
    got = {(r["source"], r["location_id"], r["body"]) for r in read_landing(spark, scratch).collect()}
    assert got == {("air_current", 1, "{\"a\": 1}"), ("station", 7, "{}")}


def test_a_run_lands_in_one_file_unless_it_is_large(spark, scratch):
    # Made-up bodies of text that hardly compresses.
    rows = [{"source": source, "location_id": i, "body": "".join(f"{hash((i, k)):x}" for k in range(n))}
            for source, n in (("station", 2), ("air_history", 400)) for i in range(200)]
    settings = {"spark.sql.adaptive.coalescePartitions.enabled": "false",
                "spark.sql.adaptive.advisoryPartitionSizeInBytes": "200k"}
    before = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        land(landed(spark, rows), scratch)
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    files = spark.read.parquet(scratch).inputFiles()
    assert sum("source=station" in f for f in files) == 1
    assert sum("source=air_history" in f for f in files) > 1
    assert read_landing(spark, scratch).count() == 400


@pytest.mark.parametrize("read", [read_landing])
def test_tasks_share_the_folders_to_list(spark, tmp_path, read):
    land(landed(spark, [{"run_stamp": "run 0"}]), str(tmp_path))
    (first,) = tmp_path.glob("source=*/run_stamp=*")
    runs = 450
    for i in range(1, runs):
        shutil.copytree(first, first.with_name(f"run_stamp=run {i}"))
    sc = spark.sparkContext
    sc.setJobGroup(group := str(tmp_path), "list the runs")
    try:
        rows = read(spark, str(tmp_path))
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    tracker = sc.statusTracker()
    stages = [s for j in tracker.getJobIdsForGroup(group) for s in tracker.getJobInfo(j).stageIds]
    assert 0 < sum(tracker.getStageInfo(s).numTasks for s in stages) < runs
    assert rows.select("run_stamp").distinct().count() == runs


def test_fetched_bodies_move_once(spark):
    batch = landed(spark, [{"location_id": i, "body": "{}"} for i in range(3)])

    def shuffles(rows):
        return rows._jdf.queryExecution().executedPlan().toString().count("Exchange ")

    assert shuffles(rows_to_land(batch, fetched=True)) == 1
    assert shuffles(rows_to_land(batch)) == 2
    assert rows_to_land(batch, fetched=True).count() == 3
    assert shuffles(rows_to_land(batch, fetched=True, gather=False)) == 0


def snapshot_batch(spark, loc=1, pm25=1.0):
    return spark.createDataFrame([(loc, dt.datetime(2025, 1, 1, 10), pm25)], "location_id long, timestamp timestamp, pm25 double")


def test_append_twice_doubles_and_unknown_column_fails(spark, scratch):
    table = f"{scratch}/table"
    warehouse.create_table(snapshot_batch(spark).limit(0), table)
    warehouse.append(snapshot_batch(spark), table)
    warehouse.append(snapshot_batch(spark), table)
    rows = warehouse.read_warehouse(spark, table).collect()
    assert len(rows) == 2 and rows[0]["city"] is None and rows[0]["aqi_eu"] is None
    with pytest.raises(warehouse.UnknownColumnError):
        warehouse.append(snapshot_batch(spark).withColumn("humidity", F.lit(1.0)), table)
    assert warehouse.read_warehouse(spark, table).count() == 2


def test_upsert_replaces_every_copy_and_is_idempotent(spark, scratch):
    table = f"{scratch}/table"
    old = snapshot_batch(spark, 1, 1.0).unionByName(snapshot_batch(spark, 1, 1.0)).unionByName(snapshot_batch(spark, 2, 5.0))
    warehouse.create_table(old, table)
    for _ in range(2):
        warehouse.upsert(spark, snapshot_batch(spark, 1, 9.0), table, ["location_id", "timestamp"])
        got = sorted((r["location_id"], r["pm25"]) for r in warehouse.read_warehouse(spark, table).collect())
        assert got == [(1, 9.0), (2, 5.0)]


def test_counted_rows_and_dedupe(spark, scratch):
    table = f"{scratch}/table"
    nan = snapshot_batch(spark, 1, float("nan"))
    warehouse.create_table(nan.unionByName(nan).unionByName(snapshot_batch(spark, 1, None)), table)
    counted = sorted(r["copies"] for r in warehouse.counted_rows(warehouse.read_warehouse(spark, table)).collect())
    assert counted == [1, 2]
    warehouse.dedupe(spark, table)
    assert warehouse.read_warehouse(spark, table).count() == 2


def test_catalog_table_append(spark):
    name = "snapshot_log_catalog_test"
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    warehouse.aligned(snapshot_batch(spark).limit(0), warehouse.WAREHOUSE_SCHEMA).write.saveAsTable(name)
    warehouse.append_to_catalog_table(snapshot_batch(spark), name)
    warehouse.append_to_catalog_table(snapshot_batch(spark), name)
    assert spark.table(name).count() == 2
    with pytest.raises(warehouse.UnknownColumnError):
        warehouse.append_to_catalog_table(snapshot_batch(spark).withColumn("x", F.lit(1)), name)
    assert spark.table(name).count() == 2
    spark.sql(f"DROP TABLE {name}")


@pytest.mark.parametrize("stop_at", ["before the copy", "during the copy"])
def test_stopped_upsert_loses_nothing(spark, scratch, monkeypatch, stop_at):
    table = f"{scratch}/table"
    old = snapshot_batch(spark, 1, 1.0).unionByName(snapshot_batch(spark, 1, 2.0).withColumn("location_id", F.lit(99).cast("long")))
    warehouse.create_table(old, table)
    new = snapshot_batch(spark, 1, 9.0)

    def stopped(session, path):
        if stop_at == "during the copy":
            old.limit(0).write.mode("overwrite").parquet(path)
        raise RuntimeError("stopped")

    def rows():
        return sorted((r["location_id"], r["pm25"]) for r in warehouse.read_warehouse(spark, table).collect())

    with monkeypatch.context() as patched:
        patched.setattr(warehouse, "_copy_next_version", stopped)
        with pytest.raises(RuntimeError, match="stopped"):
            warehouse.upsert(spark, new, table, ["location_id", "timestamp"])
    expected = sorted([(new.first()["location_id"], 9.0), (99, 2.0)])
    assert rows() == expected
    warehouse.upsert(spark, new, table, ["location_id", "timestamp"])
    assert rows() == expected
    assert spark.read.parquet(table).count() == 2


@pytest.mark.parametrize("stop_at", ["never", "before the copy", "during the copy"])
def test_merge_by_day_rewrites_only_touched_days(spark, scratch, monkeypatch, stop_at):
    table = f"{scratch}/parts"

    def merge(*rows):
        batch = spark.createDataFrame(rows, "location_id long, day string, pm10 double")
        warehouse.upsert_parts(spark, batch, table, ["location_id", "day"], F.col("day").try_cast("date"))

    def rows():
        return sorted(tuple(r) for r in warehouse.read_parts(spark, table).collect())

    merge()
    assert rows() == []
    merge((1, "2025-01-01", 1.0), (2, "2025-01-01", 2.0), (1, "2025-01-02", 3.0), (1, "unknown", 4.0))
    untouched = [f for f in spark.read.parquet(table).inputFiles() if "2025-01-01" not in f]
    new = [(1, "2025-01-01", 9.0), (3, "2025-01-03", 5.0)]

    def stopped(session, path):
        if stop_at == "during the copy":
            # One of the two days is already in place.
            part = session.read.parquet(f"{path}.next").where("day = '2025-01-03'")
            part.drop(warehouse.PART).write.parquet(f"{path}/{warehouse.PART}=2025-01-03")
        raise RuntimeError("stopped")

    expected = [(1, "2025-01-01", 9.0), (1, "2025-01-02", 3.0), (1, "unknown", 4.0), (2, "2025-01-01", 2.0),
                (3, "2025-01-03", 5.0)]
    if stop_at != "never":
        with monkeypatch.context() as patched:
            patched.setattr(warehouse, "_copy_next_version", stopped)
            with pytest.raises(RuntimeError, match="stopped"):
                merge(*new)
        assert rows() == expected
    merge(*new)
    assert rows() == expected
    assert set(untouched) <= set(spark.read.parquet(table).inputFiles())


def test_failed_load_reports_and_leaves_the_table(spark, scratch):
    table = f"{scratch}/log"
    warehouse.create_table(snapshot_batch(spark), table)
    before = sorted(warehouse.read_warehouse(spark, table).collect())
    # A made-up response that was cut off.
    cut = landed(spark, [{"body": '{"current": {"time": "2024'}])
    status = run_etl(spark, cut, table, f"{scratch}/clean", "2024-01-01_10-00").first()
    assert status["status"] == 500 and status["message"] and status["rows_appended"] == 0
    assert sorted(warehouse.read_warehouse(spark, table).collect()) == before
