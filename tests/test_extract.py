"""Request planning, the distributed fetch and the extract jobs, with a
made-up transport standing in for the feed services (no network)."""

from __future__ import annotations

import datetime as dt
import json
import os
from urllib.parse import parse_qs, urlsplit

import pytest

from smogline.plans import extract
from smogline.sources.landing import read_landing

RUN = dt.datetime(2024, 3, 1, 6, 30, tzinfo=dt.timezone.utc)


def registry(spark):
    return spark.createDataFrame(
        [(1, 0.0001, 10.5, "Europe/Paris", True), (2, 48.8566, 2.3522, None, True), (3, 1.0, 1.0, "UTC", False)],
        "location_id long, latitude double, longitude double, timezone string, active boolean",
    )


def feeds(spark):
    return spark.createDataFrame(
        [("air_daily", "https://air.test/v1", "daily", ["pm10", "pm2_5"], "yesterday", 30, 1),
         ("air_history", "https://air.test/v1", "hourly", ["pm10"], "history", 60, 30),
         ("weather_current", "https://wx.test/v1", "current_weather", [], "current", 30, None)],
        "source string, endpoint string, block string, variables array<string>, range_kind string, "
        "timeout_s int, chunk_days int",
    )


def made_up_service(url: str, timeout_s: int):
    # Made-up service for the tests: answers with a tiny daily block, and
    # fails for location latitude 48.8566 when asked for 2024-02-29.
    q = {k: v[0] for k, v in parse_qs(urlsplit(url).query, keep_blank_values=True).items()}
    if q.get("latitude") == "48.8566" and q.get("start_date") == "2024-02-29":
        return 500, "HTTPError: 500 Server Error", None
    return 200, None, json.dumps({"daily": {"time": [q["start_date"]], "pm10": [1.0]}})


def test_failed_request_is_landed_and_fails_the_run(spark, scratch):
    with pytest.raises(extract.ExtractFailed):
        extract.daily_extract(registry(spark), feeds(spark), RUN, scratch, made_up_service)
    rows = {r["location_id"]: (r["status"], r["error"], r["body"]) for r in read_landing(spark, scratch).collect()}
    assert rows[2] == (500, "HTTPError: 500 Server Error", None)
    assert rows[1][0] == 200 and json.loads(rows[1][2])["daily"]["time"] == ["2024-02-29"]


def test_resume_lists_only_missing_chunks(spark, scratch):
    landed = spark.createDataFrame(
        [("air_history", "2024-03-01_06-30", 1, dt.date(2024, 1, 1), dt.date(2024, 1, 30), "u", 200, None, "{}", None),
         ("air_history", "2024-03-01_06-30", 1, dt.date(2024, 1, 31), dt.date(2024, 2, 29), "u", 500, "e", None, None),
         ("air_history", "2024-03-01_06-30", 1, dt.date(2024, 1, 31), dt.date(2024, 2, 29), "u", 500, "e", None, None),
         ("air_history", "2024-03-01_06-31", 1, dt.date(2024, 3, 1), dt.date(2024, 3, 1), "u", 200, None, "{\"a\":", None)],
        "source string, run_stamp string, location_id long, start_date date, end_date date, url string, "
        "status int, error string, body string, landed_at timestamp",
    )
    todo = extract.backfill_resume(landed, registry(spark), feeds(spark), RUN)
    got = sorted((r["location_id"], r["start_date"], r["attempts"]) for r in todo.collect())
    assert got == [(1, dt.date(2024, 1, 31), 1), (1, dt.date(2024, 3, 1), 1),
                   (2, dt.date(2024, 1, 1), 0), (2, dt.date(2024, 1, 31), 0), (2, dt.date(2024, 3, 1), 0)]
    assert sorted(todo.collect()) == sorted(extract.backfill_resume(landed, registry(spark), feeds(spark), RUN).collect())


def flaky_service(url: str, timeout_s: int):
    # Made-up service for the tests: every URL fails on its first request and
    # answers afterwards; attempts are remembered as marker files.
    marker = os.path.join(os.environ["SMOGLINE_TEST_MARKERS"], str(abs(hash(url))))
    if not os.path.exists(marker):
        open(marker, "w").close()
        return None, "ConnectionError: made up", None
    return 200, None, "{\"hourly\": {}}"


def service_failing_twelve_times(url: str, timeout_s: int):
    # Made-up service for the tests: every URL fails twelve times and answers
    # afterwards; attempts are counted by the size of a marker file.
    marker = os.path.join(os.environ["SMOGLINE_TEST_MARKERS"], "calls-" + str(abs(hash(url))))
    with open(marker, "a") as calls:
        calls.write("x")
    if os.path.getsize(marker) <= 12:
        return 503, "HTTPError: 503 made up", None
    return 200, None, "{\"hourly\": {}}"


def test_backfill_goes_on_until_the_service_answers(spark, scratch, tmp_path_factory, monkeypatch):
    markers = tmp_path_factory.mktemp("markers")
    monkeypatch.setenv("SMOGLINE_TEST_MARKERS", str(markers))
    spark.sparkContext.environment["SMOGLINE_TEST_MARKERS"] = str(markers)
    one = registry(spark).where("location_id = 1")
    landed = spark.createDataFrame(
        [("air_history", "2024-02-01_00-00", 1, dt.date(2024, 1, 1), dt.date(2024, 1, 30), 200, "{}")],
        "source string, run_stamp string, location_id long, start_date date, end_date date, status int, body string")
    report = extract.backfill_until_complete(one, feeds(spark), RUN, scratch, service_failing_twelve_times, landed,
                                             pause_s=0).orderBy("round").collect()
    assert len(report) == 13 and report[-1]["complete"]
    # The chunk that an earlier run landed is never requested.
    assert {r["requested"] for r in report} == {2}


def refusing_service(url: str, timeout_s: int):
    return 404, "HTTPError: 404 made up", None


def test_backfill_ends_when_a_request_is_refused(spark, scratch):
    with pytest.raises(extract.ExtractFailed, match="404"):
        extract.backfill_until_complete(registry(spark), feeds(spark), RUN, scratch, refusing_service, pause_s=0)


def test_backfill_until_complete_retries_missing_chunks(spark, scratch, tmp_path_factory, monkeypatch):
    markers = tmp_path_factory.mktemp("markers")
    monkeypatch.setenv("SMOGLINE_TEST_MARKERS", str(markers))
    spark.sparkContext.environment["SMOGLINE_TEST_MARKERS"] = str(markers)
    clock = iter([dt.datetime(2024, 3, 1, 7, m, tzinfo=dt.timezone.utc) for m in range(10)])
    report = extract.backfill_until_complete(registry(spark), feeds(spark), RUN, scratch, flaky_service,
                                             pause_s=0, clock=lambda: next(clock)).orderBy("round").collect()
    assert [(r["requested"], r["missing"], r["complete"]) for r in report] == [(6, 6, False), (6, 0, True)]
