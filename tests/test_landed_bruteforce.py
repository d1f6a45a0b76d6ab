"""Quarantine reasons and document envelopes against a brute-force reading of
the landed bodies with Python's json module, on the sf0.01 and odd tables."""

from __future__ import annotations

import json
import os

import pandas as pd
import pytest

from smogline import jobs

AIR7 = ["pm10", "pm2_5", "carbon_monoxide", "nitrogen_dioxide", "ozone", "sulphur_dioxide", "european_aqi"]
KEY = ["source", "run_stamp", "location_id", "start_date"]


def tables(name):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], name)
    if not os.path.isdir(folder):
        pytest.skip(f"no {name} tables")
    landed = pd.read_parquet(os.path.join(folder, "landed.parquet")).drop_duplicates(KEY)
    feeds = pd.read_parquet(os.path.join(folder, "feeds.parquet"))
    return folder, landed, dict(zip(feeds.source, feeds.block))


def load(body):
    try:
        value = json.loads(body)
    except (ValueError, TypeError):
        return None
    return value if isinstance(value, dict) else None


def reason(row, blocks):
    if pd.isna(row.status) or row.status != 200 or row.body is None:
        return "failed"
    doc = load(row.body)
    if doc is None:
        return "unreadable"
    block = doc.get(blocks[row.source])
    if block is None:
        return "no_block"
    if row.source == "station":
        return None if (block.get("time") or {}).get("iso") is not None else "no_time"
    if blocks[row.source] in ("current", "current_weather"):
        return None if block.get("time") is not None else "no_time"
    n = len(block.get("time") or [])
    if any(isinstance(v, list) and len(v) != n for k, v in block.items() if k != "time"):
        return "ragged"
    if row.source == "air_history" and any(block.get(v) is None for v in AIR7):
        return "no_variable"
    return None


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_quarantine(spark, name):
    folder, landed, blocks = tables(name)
    expected = {}
    for row in landed.itertuples(index=False):
        r = reason(row, blocks)
        if r is not None:
            expected[(row.source, row.run_stamp, row.location_id, row.start_date)] = r
    got = {(r["source"], r["run_stamp"], r["location_id"], r["start_date"]): r["reason"]
           for r in jobs.quarantine_documents(spark, folder).collect()}
    assert got == expected


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_json_field(spark, name):
    folder, landed, _ = tables(name)
    expected = {}
    for row in landed.itertuples(index=False):
        if pd.isna(row.status) or row.status != 200 or row.body is None:
            continue
        doc = load(row.body)
        if doc is None:
            continue
        offset = doc.get("utc_offset_seconds")
        expected[(row.source, row.run_stamp, row.location_id, row.start_date)] = (
            doc.get("latitude"), doc.get("longitude"), None if offset is None else int(offset),
            doc.get("timezone"), doc.get("elevation"),
            tuple(sorted(k for k, v in doc.items() if isinstance(v, dict))),
        )
    got = {(r["source"], r["run_stamp"], r["location_id"], r["start_date"]):
           (r["grid_latitude"], r["grid_longitude"], r["utc_offset_seconds"], r["timezone"], r["elevation"],
            tuple(r["blocks"])) for r in jobs.json_field(spark, folder).collect()}
    assert got == expected
