"""Time expressions give the same instants and days whatever the session
time zone; run stamps and plain decimals."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from smogline.plans.history import hourly_gaps
from smogline.functions import times

TEXTS = ["2024-01-04T20:00", "2024-03-31T02:30", "2024-01-04T20:00:00+01:00", "2024-01-04T20:00:00Z", "bad", None]


def evaluate(spark, zone):
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = spark.createDataFrame([(t,) for t in TEXTS], "t string")
        out = df.select(
            F.unix_micros(times.wall_clock_as_utc(F.col("t"))).alias("labelled"),
            F.unix_micros(times.instant(F.col("t"))).alias("instant"),
            F.date_format(times.wall_clock(F.col("t")), "yyyy-MM-dd HH:mm").alias("wall"),
            times.day_of(times.wall_clock(F.col("t"))).cast("string").alias("day"),
            F.unix_micros(times.run_time(F.lit("2024-01-04_19-40"))).alias("stamp"),
            F.unix_micros(times.shifted_by_offset(F.col("t"), F.lit(3600))).alias("shifted"),
        )
        return [tuple(r) for r in out.collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


def test_independent_of_session_zone(spark):
    assert evaluate(spark, "UTC") == evaluate(spark, "America/New_York") == evaluate(spark, "Asia/Kolkata")


def test_values(spark):
    rows = evaluate(spark, "UTC")
    epoch = dt.datetime(1970, 1, 1)

    def us(d):
        return int((d - epoch).total_seconds() * 1_000_000)

    assert rows[0][0] == us(dt.datetime(2024, 1, 4, 20)) == rows[0][1]
    assert rows[2][1] == us(dt.datetime(2024, 1, 4, 19))
    assert rows[3][1] == us(dt.datetime(2024, 1, 4, 20))
    assert rows[0][5] == us(dt.datetime(2024, 1, 4, 19))
    assert rows[1][2] == "2024-03-31 02:30" and rows[1][3] == "2024-03-31"
    assert rows[0][4] == us(dt.datetime(2024, 1, 4, 19, 40))
    assert rows[4][:4] == (None, None, None, None) and rows[5][:4] == (None, None, None, None)


@pytest.mark.parametrize("stamp,ok", [("2024-01-04_19-40", True), ("2024-1-4_19-40", False), ("latest", False)])
def test_run_stamps(spark, stamp, ok):
    row = spark.range(1).select(times.run_time(F.lit(stamp)).alias("t"), times.run_day(F.lit(stamp)).alias("d")).first()
    assert (row["t"] is not None) == ok


@pytest.mark.parametrize("zone", ["UTC", "Europe/Paris", "America/New_York"])
def test_skipped_hours_of_the_session_zone_change_nothing(spark, zone):
    """02:30 does not exist on these days in Paris and New York."""
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        rows = spark.createDataFrame([("2024-03-31T02:30",), ("2024-03-10T02:30",)], "t string")
        got = rows.select(F.unix_micros(times.wall_clock_as_utc(F.col("t")))).collect()
        assert [r[0] for r in got] == [1711852200000000, 1710037800000000]
        hours = spark.sql("""
            SELECT 1L AS location_id, explode(sequence(timestamp_ntz'2024-03-09 20:00', timestamp_ntz'2024-04-01 05:00',
                                                       interval 1 hour)) AS time""")
        assert hourly_gaps(hours).count() == 0
        gap = hourly_gaps(hours.where("time NOT BETWEEN timestamp_ntz'2024-03-10 01:00' AND timestamp_ntz'2024-03-11 02:00'"))
        assert [r["missing_hours"] for r in gap.collect()] == [26]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
