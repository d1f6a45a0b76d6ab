"""Daily requests as a data source.  The service is made up for the tests: it
notes every request it gets in a file."""

from __future__ import annotations

import datetime as dt
import os

from smogline.sources.feed_source import FeedDataSource, due_requests, plan_requests
from tests.helpers import landed

FEEDS = ("source string, endpoint string, block string, variables array<string>, range_kind string, timeout_s int, chunk_days int")


def noting_transport(url: str, timeout_s: int) -> tuple:
    with open(os.path.join(url.split("|")[0], "sent.txt"), "a") as log:
        log.write(f"{url} {timeout_s}\n")
    return (503, "busy", None) if "2024-01-03" in url else (200, None, '{"daily": {}}')


def plan(spark, folder: str, last_day: dt.date):
    locations = spark.createDataFrame([(i, i + 0.5, 2.5, "Europe/Paris", i != 3) for i in (1, 2, 3)],
                                      "location_id long, latitude double, longitude double, timezone string, active boolean")
    feeds = spark.createDataFrame([("air_daily", f"{folder}|", "daily", ["pm10"], "yesterday", 30, None),
                                   ("air_history", "x", "hourly", ["pm10"], "history", 60, 30)], FEEDS)
    day = dt.date(2024, 1, 1)
    rows = landed(spark, [{"source": "air_daily", "location_id": 1, "start_date": day, "body": {"a": 1}},
                          {"source": "air_daily", "location_id": 2, "start_date": day, "body": '{"a": 1'},
                          {"source": "air_history", "location_id": 2, "start_date": day, "body": {"a": 1}}])
    return due_requests(locations, feeds, rows, last_day=last_day)


def sent(folder: str) -> list[str]:
    path = os.path.join(folder, "sent.txt")
    return open(path).read().splitlines() if os.path.exists(path) else []


def test_due_requests_and_batch(spark, scratch):
    due = plan(spark, scratch, dt.date(2024, 1, 3))
    assert {(r["location_id"], str(r["start_date"])) for r in due.collect()} == {
        (2, "2024-01-01"), (1, "2024-01-02"), (2, "2024-01-02"), (1, "2024-01-03"), (2, "2024-01-03")}
    plan_requests(due, f"{scratch}/plan")
    spark.dataSource.register(FeedDataSource)
    rows = spark.read.format("feed").option("plan", f"{scratch}/plan").option("transport", "tests.test_feed_source:noting_transport").load()
    got = rows.collect()
    assert {(r["location_id"], str(r["start_date"]), r["status"], r["error"], r["body"]) for r in got} == {
        (i, f"2024-01-0{d}", *((503, "busy", None) if d == 3 else (200, None, '{"daily": {}}')))
        for i, d in ((2, 1), (1, 2), (2, 2), (1, 3), (2, 3))}
    assert len(sent(scratch)) == 5 and all(line.endswith(" 30") for line in sent(scratch))


def test_stream_goes_on_where_it_stopped(spark, scratch):
    spark.dataSource.register(FeedDataSource)

    def run() -> int:
        stream = spark.readStream.format("feed").option("plan", f"{scratch}/plan").option(
            "transport", "tests.test_feed_source:noting_transport").load()
        query = stream.writeStream.format("parquet").option("path", f"{scratch}/out").option(
            "checkpointLocation", f"{scratch}/checkpoint").start()
        query.processAllAvailable()
        query.stop()
        return spark.read.parquet(f"{scratch}/out").count()

    plan_requests(plan(spark, scratch, dt.date(2024, 1, 2)), f"{scratch}/plan")
    assert run() == 3 == len(sent(scratch))
    assert run() == 3 == len(sent(scratch))
    # Planning again adds only the days that are new.
    plan_requests(plan(spark, scratch, dt.date(2024, 1, 4)), f"{scratch}/plan")
    assert run() == 7 == len(sent(scratch)) == len(set(sent(scratch)))
