"""A table that takes each batch exactly once.

Rows carry the id of their batch.  A load writes all batches that the table lacks
to a folder of their own and then makes it valid with one commit.  A load that
stops before leaves nothing that readers see; repeating one adds nothing.  A new
batch adds its rows even if they equal those of an older one.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smogline.sources.versions import commit, commits


def read_batches(spark: SparkSession, table: str) -> DataFrame | None:
    """The rows of all loaded batches; None before the first load."""
    parts = [f"{table.rstrip('/')}/{c.content}" for c in commits(spark, table)]
    return spark.read.parquet(*parts) if parts else None


def lacking_batches(rows: DataFrame, table: str, batch: str) -> DataFrame:
    """The rows whose batch the table has not loaded."""
    known = read_batches(rows.sparkSession, table)
    return rows if known is None else rows.join(known.select(batch).distinct(), batch, "left_anti").select(*rows.columns)


def load_batches(rows: DataFrame, table: str, batch: str) -> None:
    """Add the rows of every batch that the table lacks, each batch whole.
    ``batch`` names the column of their ids; rows without an id are left out."""
    spark = rows.sparkSession
    number = len(commits(spark, table))
    part = f"part-{uuid.uuid4().hex}"
    lacking_batches(rows.where(F.col(batch).isNotNull()), table, batch).write.parquet(f"{table.rstrip('/')}/{part}")
    commit(spark, table, number, part)
