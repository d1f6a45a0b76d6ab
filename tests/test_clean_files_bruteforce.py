"""The clean-file readers against a brute-force reading of the same lines
with Python's json module, on the sf0.01 and odd tables."""

from __future__ import annotations

import json
import os

import pandas as pd
import pytest

from smogline import jobs


def brute_force(lines_by_file: dict[str, list[str]]):
    report, line_records, array_records, ndjson = {}, 0, 0, 0
    for name, lines in lines_by_file.items():
        fmt, records = None, []
        try:
            value = json.loads("\n".join(lines))
            if isinstance(value, list):
                fmt, records = "array", [x for x in value if isinstance(x, dict)]
        except ValueError:
            pass
        objects, all_objects = [], True
        for line in lines:
            text = line.strip()
            if not text:
                continue
            try:
                value = json.loads(text)
            except ValueError:
                all_objects = False
                continue
            if isinstance(value, dict) and text.startswith("{"):
                objects.append(value)
            else:
                all_objects = False
        ndjson += len(objects)
        if fmt is None:
            fmt, records = ("lines" if all_objects else "broken"), objects
        if not "\n".join(lines).lstrip().startswith("["):
            line_records += len(objects)
        if fmt == "array":
            array_records += len(records)
        old = any("city" in r for r in records)
        new = any("location_id" in r for r in records)
        layout = "mixed" if old and new else "old" if old else "new" if new else None
        report[name] = (len(lines), fmt, len(records), layout, sum(1 for x in lines if not x.strip()))
    return report, line_records + array_records, ndjson


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_clean_file_readers(spark, tables):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], tables)
    if not os.path.isdir(folder):
        pytest.skip(f"no {tables} tables")
    lines = pd.read_parquet(os.path.join(folder, "clean_lines.parquet")).sort_values(["file_name", "line_no"])
    by_file = {name: list(group.line) for name, group in lines.groupby("file_name")}
    report, reloaded, ndjson = brute_force(by_file)
    got = {r["file_name"]: (r["lines"], r["format"], r["records"], r["layout"], r["blank_lines"])
           for r in jobs.clean_file_report(spark, folder).collect()}
    assert got == report
    assert jobs.reload_clean_files(spark, folder).count() == reloaded
    assert jobs.scan_ndjson(spark, folder).count() == ndjson
