"""Selecting the latest run of each series.

Runs are ordered by their stamp, never by landing or reading time.  The
selection reads keys only: the greatest stamp per group is a partially
aggregated ``groupBy`` (map-side combine keeps a hot location cheap), and
the documents of that run are kept with a semi-join on the small result,
which adaptive execution broadcasts when its runtime size allows and
otherwise joins with skew splitting.  Bodies are parsed only afterwards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_runs(df: DataFrame, by: list[str], order: str = "run_stamp") -> DataFrame:
    """Rows whose ``order`` value is the greatest within their ``by`` group;
    all rows of that value survive (every chunk of a backfill run)."""
    latest = df.groupBy(*by).agg(F.max(order).alias(order))
    return df.join(latest, on=by + [order], how="left_semi")


def latest_row(df: DataFrame, by: list[str], order: list[str], payload: list[str]) -> DataFrame:
    """Exactly one row per ``by`` group: the one greatest in ``order``, then in
    ``payload`` (a deterministic choice among rows equal in ``order``).

    Implemented as a single aggregation of a struct, so each partition keeps
    one candidate per group before the shuffle."""
    packed = F.struct(*[F.col(c) for c in order + payload])
    best = df.groupBy(*by).agg(F.max(packed).alias("_best"))
    return best.select(*by, *[F.col("_best")[c].alias(c) for c in order + payload])
