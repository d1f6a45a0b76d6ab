"""The landing area: responses stored unchanged, partitioned by source and
run stamp.

A batch replaces exactly the (source, run stamp) partitions it holds
(dynamic partition overwrite) and leaves every other partition untouched, so
re-landing a run is idempotent.  Exact repeats in a batch are stored once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from smogline.schemas import LANDED_COLUMNS
from smogline.session import apply_adaptive_defaults

LANDED_SCHEMA = T.StructType(
    [
        T.StructField("source", T.StringType()),
        T.StructField("run_stamp", T.StringType()),
        T.StructField("location_id", T.LongType()),
        T.StructField("start_date", T.DateType()),
        T.StructField("end_date", T.DateType()),
        T.StructField("url", T.StringType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("error", T.StringType()),
        T.StructField("body", T.StringType()),
        T.StructField("landed_at", T.TimestampType()),
    ]
)


def rows_to_land(batch: DataFrame, fetched: bool = False, gather: bool = True) -> DataFrame:
    """The rows of a batch as ``land`` stores them, gathered by run.

    Removing exact repeats moves all bodies once more.  Responses that come right
    from ``fetch`` hold none, as each has its own arrival time.
    Without ``gather`` the rows stay in the tasks that hold them, each of which then
    writes a file: for responses so large that moving them costs more than files do."""
    rows = batch.select(*LANDED_COLUMNS)
    rows = rows if fetched else rows.distinct()
    if not gather:
        return rows
    # Rebalancing gives each run to one task, and so one file to its folder;
    # adaptive execution splits a run that is larger than a partition should be.
    return rows.hint("rebalance", "source", "run_stamp")


def land(batch: DataFrame, landing_dir: str, fetched: bool = False, gather: bool = True) -> None:
    """Store a batch of responses, replacing the partitions it touches;
    ``fetched`` tells that it comes right from ``fetch``; ``gather`` as in ``rows_to_land``."""
    rows = rows_to_land(batch, fetched, gather)
    (
        rows.sortWithinPartitions("source", "run_stamp", "location_id", "start_date")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("source", "run_stamp")
        .parquet(landing_dir)
    )


def read_landing(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The stored responses, with the landed columns in their usual order.

    The schema is declared so that run stamps stay text whatever a partition
    value looks like."""
    apply_adaptive_defaults(spark)
    return spark.read.schema(LANDED_SCHEMA).parquet(landing_dir).select(*LANDED_COLUMNS)
