"""The warehouse table of snapshot rows: append, merge and rewrite.

The table is a Parquet folder with the warehouse schema.  Appends align a
batch to the table's columns by name (missing columns become typed nulls, an
unknown column fails before anything is written) and never remove
duplicates.  Merges and rewrites first write the new contents in full to a
folder beside the table, and then copy them over it.  Until that copy is marked
as done, readers and writers take the complete new contents from there, so a
job that stops at any point loses no row.

Tables that keep growing can be kept in parts, one folder for each day that a
key stands for; a merge then reads and rewrites only the days of its batch.
A catalog table can be appended to by name with the same alignment.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from smogline.operators.latest import latest_row
from smogline.schemas import WAREHOUSE_SCHEMA
from smogline.session import path_exists


# Column that names the part of a row, and the part of rows without a day.
PART = "part_day"
NO_DAY = dt.date(1970, 1, 1)


class UnknownColumnError(ValueError):
    """A batch carries a column that the target table does not have."""


def read_warehouse(spark: SparkSession, table_path: str, schema: T.StructType = WAREHOUSE_SCHEMA) -> DataFrame:
    """The rows of the warehouse table."""
    return spark.read.schema(schema).parquet(_next_version(table_path) if _unfinished(spark, table_path) else table_path)


def _next_version(table_path: str) -> str:
    return f"{table_path.rstrip('/')}.next"


def _unfinished(spark: SparkSession, table_path: str) -> bool:
    """True when new contents are complete but not yet known to be copied."""
    folder = _next_version(table_path)
    return path_exists(spark, f"{folder}/_SUCCESS") and not path_exists(spark, f"{folder}/_COPIED")


def _copy_next_version(spark: SparkSession, table_path: str) -> None:
    folder = _next_version(table_path)
    rows = spark.read.parquet(folder)
    writer = rows.write.mode("overwrite")
    if PART in rows.columns:
        writer = writer.option("partitionOverwriteMode", "dynamic").partitionBy(PART)
    writer.parquet(table_path)
    mark = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{folder}/_COPIED")
    mark.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(mark).close()


def finish_rewrite(spark: SparkSession, table_path: str) -> None:
    """Complete a rewrite that stopped before its copy was done."""
    if _unfinished(spark, table_path):
        _copy_next_version(spark, table_path)


def create_table(df: DataFrame, table_path: str, schema: T.StructType = WAREHOUSE_SCHEMA) -> None:
    """Create (or replace) a warehouse table holding ``df``'s rows."""
    aligned(df, schema).write.mode("overwrite").parquet(table_path)


def aligned(batch: DataFrame, schema: T.StructType) -> DataFrame:
    """The batch with the target's columns in order: missing columns as typed
    nulls; an unknown column raises ``UnknownColumnError``."""
    target = {f.name for f in schema.fields}
    unknown = [c for c in batch.columns if c not in target]
    if unknown:
        raise UnknownColumnError(f"columns unknown to the target table: {', '.join(unknown)}")
    cols = []
    for f in schema.fields:
        if f.name in batch.columns:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return batch.select(*cols)


def append(batch: DataFrame, table_path: str, schema: T.StructType = WAREHOUSE_SCHEMA) -> None:
    """Append a batch to the table; duplicates are kept, an unknown column
    fails without changing the table."""
    rows = aligned(batch, schema)
    finish_rewrite(batch.sparkSession, table_path)
    rows.write.mode("append").parquet(table_path)


def load(batch: DataFrame, table_path: str) -> None:
    """Append a batch to the table as in ``append``, by the columns the table
    has; an absent table is created with those of the batch."""
    spark = batch.sparkSession
    schema = spark.read.parquet(table_path).schema if path_exists(spark, table_path) else batch.schema
    append(batch, table_path, schema)


def lacking(batch: DataFrame, table: DataFrame, keys: list[str]) -> DataFrame:
    """Batch rows whose key no row of the table has; null keys equal each other."""
    known = table.select(*[F.col(k).alias(f"_known_{k}") for k in keys]).distinct()
    same = [F.col(k).eqNullSafe(F.col(f"_known_{k}")) for k in keys]
    return batch.join(known, same, "left_anti")


def _replace(spark: SparkSession, rows: DataFrame, table_path: str) -> None:
    rows.write.mode("overwrite").parquet(_next_version(table_path))
    _copy_next_version(spark, table_path)


def merged_rows(target: DataFrame, batch: DataFrame, keys: list[str], schema: T.StructType) -> DataFrame:
    """Target rows whose key is not in the batch, plus the batch rows."""
    batch = aligned(batch, schema)
    keep = target.join(batch.select(*keys).distinct(), on=keys, how="left_anti")
    return keep.select(*[f.name for f in schema.fields]).unionByName(batch)


def upsert(spark: SparkSession, batch: DataFrame, table_path: str, keys: list[str],
           schema: T.StructType = WAREHOUSE_SCHEMA) -> None:
    """Merge a batch into the table by ``keys``: every target row with a key
    present in the batch is replaced by the batch rows of that key.  Repeating
    an upsert that stopped part-way gives the same table."""
    finish_rewrite(spark, table_path)
    target = read_warehouse(spark, table_path, schema)
    _replace(spark, merged_rows(target, batch, keys, schema), table_path)


def read_parts(spark: SparkSession, table_path: str) -> DataFrame:
    """The rows of a table kept in parts."""
    if not _unfinished(spark, table_path):
        return spark.read.parquet(table_path).drop(PART)
    newer = spark.read.parquet(_next_version(table_path))
    if not path_exists(spark, table_path):
        return newer.drop(PART)
    table = spark.read.schema(newer.schema).parquet(table_path)
    older = table.join(newer.select(PART).distinct(), PART, "left_anti")
    return older.unionByName(newer).drop(PART)


def _create_parts(spark: SparkSession, rows: DataFrame, table_path: str) -> None:
    """Write the first rows of a table kept in parts.  They are written once, beside
    the table, and the complete folder then gets the table's name."""
    folder = _next_version(table_path)
    rows.write.mode("overwrite").partitionBy(PART).parquet(folder)
    # An empty part gives an empty table its columns.
    rows.limit(0).drop(PART).write.mode("append").parquet(f"{folder}/{PART}={NO_DAY}")
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    if not path(folder).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).rename(path(folder), path(table_path)):
        _copy_next_version(spark, table_path)


def upsert_parts(spark: SparkSession, batch: DataFrame, table_path: str, keys: list[str], day: Column,
                 gather: bool = False) -> None:
    """Merge a batch as ``upsert`` does into a table kept in parts by ``day``,
    which must follow from the keys; an absent table is created.  Parts of days
    that the batch lacks are neither read nor written.  ``gather`` writes each
    part from one task, for many small parts: else every task adds a file to each."""
    finish_rewrite(spark, table_path)
    rows = batch.withColumn(PART, F.coalesce(day, F.lit(NO_DAY)))
    if not path_exists(spark, table_path):
        _create_parts(spark, rows.repartition(PART) if gather else rows, table_path)
        return
    rows = rows.persist()
    try:
        days = [r[PART] for r in rows.select(PART).distinct().collect()]
        if days:
            old = spark.read.parquet(table_path).where(F.col(PART).isin(days))
            merged = merged_rows(old, rows, keys, rows.schema)
            _replace(spark, merged.repartition(PART) if gather else merged, table_path)
    finally:
        rows.unpersist()


def latest_per_reading(batch: DataFrame) -> DataFrame:
    """One row per location and reading time: the one of the greatest run."""
    payload = [c for c in batch.columns if c not in ("location_id", "timestamp", "run_stamp")]
    return latest_row(batch, ["location_id", "timestamp"], ["run_stamp"], payload)


def counted_rows(table: DataFrame) -> DataFrame:
    """Distinct rows of the table with how often each occurred; rows are
    compared on every column, nulls equal to nulls and NaN to NaN."""
    return table.groupBy(*table.columns).agg(F.count(F.lit(1)).alias("copies"))


def dedupe(spark: SparkSession, table_path: str, schema: T.StructType = WAREHOUSE_SCHEMA) -> None:
    """Rewrite the table without exact repeats."""
    finish_rewrite(spark, table_path)
    table = read_warehouse(spark, table_path, schema)
    _replace(spark, table.distinct(), table_path)


def append_to_catalog_table(batch: DataFrame, table_name: str) -> None:
    """Append a batch to a catalog table by name, aligned to its columns as
    in ``append``; an unknown column fails before anything is written."""
    spark = batch.sparkSession
    target = spark.table(table_name).schema
    aligned(batch, target).write.mode("append").saveAsTable(table_name)
