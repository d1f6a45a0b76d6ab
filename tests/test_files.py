"""Raw response files and clean files read from storage flow through the
same readers as the tables: golden snapshot from files, exact source names,
clean files of both formats."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from smogline import jobs
from smogline.plans import snapshot
from tests.helpers import AIR7, air_current, daily, hourly, weather_current


def write(folder, name, text):
    (folder / name).write_text(text, encoding="utf-8")


def test_jobs_read_a_folder_of_files_per_location(spark, tmp_path):
    # Made-up responses; the newest file by name wins although its reading is older.
    for location, newest in ((7, "2025-11-06T09:00"), (8, "2025-11-06T08:00")):
        folder = tmp_path / f"location_id={location}"
        folder.mkdir()
        write(folder, "air_current_2025-11-06_09-12.json", json.dumps(air_current(newest, pm10=float(location))))
        write(folder, "air_current_2025-11-05_09-12.json", json.dumps(air_current("2025-11-07T10:00", pm10=1.0)))
    with pytest.raises(FileNotFoundError, match="weather_current"):
        jobs.snapshot_from_files(spark, str(tmp_path))
    write(tmp_path / "location_id=7", "weather_current_2025-11-06_09-12.json",
          json.dumps(weather_current("2025-11-06T15:00", temperature=14.5)))
    rows = sorted(jobs.snapshot_from_files(spark, str(tmp_path)).collect())
    assert [(r["location_id"], r["timestamp"].hour, r["pm10"], r["temperature"]) for r in rows] == [
        (7, 9, 7.0, 14.5), (8, 8, 8.0, None)]
    # A response that was cut off, made up for the test.
    write(tmp_path / "location_id=8", "air_current_2025-11-08_09-12.json", '{"current": {"time": "2025')
    with pytest.raises(Exception, match="is not valid JSON"):
        jobs.snapshot_from_files(spark, str(tmp_path)).collect()


def test_history_job_keeps_all_chunks_of_the_latest_run(spark, tmp_path):
    def chunk(day, run, value):
        folder = tmp_path / "location_id=7" / f"start_date={day}"
        folder.mkdir(parents=True, exist_ok=True)
        write(folder, f"air_history_{run}.json", json.dumps(hourly([f"{day}T00:00", f"{day}T01:00"], **{v: [value, None] for v in AIR7})))
        write(folder, f"weather_history_{run}.json", json.dumps(daily([day], temperature_2m_max=[value])))

    chunk("2024-01-01", "2024-03-01_10-00", 2.0)
    chunk("2024-01-31", "2024-03-01_10-00", 3.0)
    chunk("2024-01-31", "2024-02-01_10-00", 9.0)
    rows = sorted(jobs.history_from_files(spark, str(tmp_path)).collect())
    assert [(r["location_id"], str(r["date"]), r["pm10"], r["temp_max"]) for r in rows] == [
        (7, "2024-01-01", 2.0, 2.0), (7, "2024-01-31", 3.0, 3.0)]
