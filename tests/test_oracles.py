"""Each query that has a SQL statement beside its code returns what the
statement returns on the same tables (DuckDB)."""

from __future__ import annotations

import os
from pathlib import Path

import duckdb
import pytest

import smogline.plans
from smogline import jobs
from tests.frames import assert_same_rows, duck_views

SQL_DIR = Path(smogline.plans.__file__).parent / "sql"
QUERIES = sorted(p.stem for p in SQL_DIR.glob("*.sql"))


@pytest.mark.parametrize("name", QUERIES)
@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_matches_its_sql(spark, name, tables):
    tables_dir = os.path.join(os.environ["TEST_DATA_DIR"], tables)
    if not os.path.isdir(tables_dir):
        tables_dir = os.path.join(os.path.dirname(os.environ["TEST_DATA_DIR"].rstrip("/")), tables)
    if not os.path.isdir(tables_dir):
        pytest.skip(f"no {tables} tables")
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    duck_views(con, tables_dir)
    expected = con.sql((SQL_DIR / f"{name}.sql").read_text())
    actual = getattr(jobs, name)(spark, tables_dir)
    assert_same_rows(actual, expected)
