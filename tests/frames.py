"""Comparison helpers for test results."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pandas as pd


def _normal(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, (pd.Timestamp, dt.datetime)):
        ts = pd.Timestamp(v)
        if ts.tzinfo is not None:
            ts = ts.tz_convert("UTC").tz_localize(None)
        return ts.to_pydatetime()
    if isinstance(v, dt.date):
        return dt.datetime.combine(v, dt.time())
    if isinstance(v, (np.ndarray, list, tuple)):
        return tuple(_normal(x) for x in v)
    if isinstance(v, np.generic):
        return v.item()
    if v is pd.NaT:
        return None
    return v


def rows_of(rows) -> list[tuple]:
    return [tuple(_normal(v) for v in row) for row in rows]


def _key(row):
    return tuple(
        (0, 0.0, "") if v is None else (1, round(v, 6), "") if isinstance(v, float) else (2, 0.0, str(v)) for v in row
    )


def assert_same_rows(actual, expected, rel: float = 1e-9) -> None:
    """Equal as multisets of rows; floats compared with a relative tolerance.

    ``actual`` is a Spark DataFrame, ``expected`` a DuckDB relation."""
    a_cols, e_cols = list(actual.columns), list(expected.columns)
    assert a_cols == e_cols, (a_cols, e_cols)
    a = sorted(rows_of(actual.collect()), key=_key)
    e = sorted(rows_of(expected.fetchall()), key=_key)
    assert len(a) == len(e), f"{len(a)} rows, expected {len(e)}"
    for ra, re_ in zip(a, e):
        for i, (x, y) in enumerate(zip(ra, re_)):
            if isinstance(x, float) and isinstance(y, (float, int)) and not isinstance(y, bool):
                assert math.isclose(x, y, rel_tol=rel, abs_tol=1e-9), (a_cols[i], ra, re_)
            else:
                assert x == y, (a_cols[i], ra, re_)


def duck_views(con, tables_dir: str, names=("landed", "locations", "feeds", "snapshot_log", "clean_lines")):
    for name in names:
        con.sql(f"CREATE OR REPLACE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
