"""Session-level helpers: shared storage folders and execution defaults."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Adaptive execution settings the jobs rely on: runtime broadcast of small
# join sides (sized from real shuffle statistics), skew-join splitting of hot
# location partitions and coalescing of small shuffle partitions.
ADAPTIVE_DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
}

# A landing area has a folder for each run.  By itself Spark lists up to 10,000
# folders with a task for each, which takes far longer than the listing does.
LISTING_DEFAULTS = {"spark.sql.sources.parallelPartitionDiscovery.parallelism": "200"}


def apply_adaptive_defaults(spark: SparkSession) -> None:
    """Turn on adaptive execution, and let tasks share the folders to list, where
    the session leaves it unset."""
    for key, value in (ADAPTIVE_DEFAULTS | LISTING_DEFAULTS).items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder, as named by ``spark.checkpoint.dir``.

    Jobs cut lineage with ``checkpoint()`` and write their working tables
    below this folder, so that lost executors never take needed state with
    them.  A local session without the setting gets a fresh folder of its
    own; a cluster session without it is a configuration error.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    sc = spark.sparkContext
    if configured:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a folder shared by all executors"
        )
    # spark.checkpoint.dir cannot change in a running session; the
    # context's checkpoint folder is set instead and read back from there.
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="smogline-"))
    return sc.getCheckpointDir().rstrip("/")


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when a file or folder exists on the path's own file system."""
    location = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return location.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(location)


def work_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder below the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/smogline/{name}-{uuid.uuid4().hex[:12]}"
