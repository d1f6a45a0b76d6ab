"""Running totals over very long groups.

A window over a whole group puts the group into one task.  Here each group is
cut into blocks of its order column; only one total per block passes through a
window of the whole group, and rows are summed within their block.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK = 20_000


def with_totals_before(rows: DataFrame, by: str, order: str, counts: list[str], block: int = BLOCK) -> DataFrame:
    """``rows`` with ``<name>_before`` for each of ``counts``: its sum over the
    rows of the same ``by`` value that come earlier in ``order``.

    ``order`` is a whole number that is unique within a group; ``block`` is the
    width of a block in it."""
    blocks = rows.withColumn("_block", F.floor(F.col(order) / F.lit(block)))
    totals = blocks.groupBy(by, "_block").agg(*[F.sum(c).alias(c) for c in counts])

    def before(name: str, window) -> Column:
        earlier = window.rowsBetween(Window.unboundedPreceding, -1)
        return F.coalesce(F.sum(name).over(earlier), F.lit(0).cast("long"))

    whole = Window.partitionBy(by).orderBy("_block")
    bases = totals.select(by, "_block", *[before(c, whole).alias(f"_base_{c}") for c in counts])
    within = Window.partitionBy(by, "_block").orderBy(order)
    return blocks.join(bases, [by, "_block"]).select(
        *rows.columns, *[(F.col(f"_base_{c}") + before(c, within)).alias(f"{c}_before") for c in counts]
    )
