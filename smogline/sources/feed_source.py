"""The feed services as a Spark data source, ``feed``.

``plan_requests`` writes the requests of each due day to a folder of that day;
days that are answered have none.  The source sends what the plan holds, as a batch
or as a stream, and returns the responses unchanged.  A stream's offset is the last
day that it has read, so after a stop it goes on with the next one, and
days planned later arrive as new data.

    plan_requests(locations, feeds, landed, "/data/plan", first_day, last_day)
    spark.dataSource.register(FeedDataSource)
    spark.readStream.format("feed").option("plan", "/data/plan").load()

Options: ``plan``, the folder, on any file system that Arrow opens, and
``transport``, ``module:function`` of a transport as ``smogline.sources.fetch``
describes, by default its HTTP one.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator
from importlib import import_module

import pyarrow.parquet as pq
from pyarrow.fs import FileSelector, FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, DataSourceStreamReader, InputPartition

from smogline.functions import times
from smogline.plans.monitoring import OUTCOME_OK, outcome
from smogline.session import path_exists
from smogline.sources.fetch import FEED_FIELDS, RESPONSE_SCHEMA, feed_literals, request_url

REQUEST = ["source", "location_id", "start_date"]
DAY = "day="
# Requests in one file of the plan, and partitions that a read is dealt over: as
# many requests are under way at once.
FILE_REQUESTS, PARTITIONS = 1000, 64


def due_requests(locations: DataFrame, feeds: DataFrame, landed: DataFrame, first_day: dt.date | None = None,
                 last_day: dt.date | None = None) -> DataFrame:
    """One request per active location, daily feed and day that no landed
    response answers.

    By default the days run from the first that was ever requested of these feeds
    to the day before the latest run."""
    daily = feeds.where("range_kind = 'yesterday'")
    rows = landed.join(daily.select("source"), "source", "left_semi")
    if first_day is None:
        first_day = rows.agg(F.min("start_date")).first()[0]
    if last_day is None:
        last_day = landed.agg(F.date_sub(F.max(times.run_day(F.col("run_stamp"))), 1)).first()[0]
    if first_day is None or last_day is None or first_day > last_day:
        days = F.array().cast("array<date>")
    else:
        days = F.sequence(F.lit(first_day), F.lit(last_day), F.expr("INTERVAL '1' DAY"))
    active = locations.where("active").select("location_id", "latitude", "longitude", "timezone", F.explode(feed_literals(daily)).alias("f"))
    wanted = active.select("location_id", "latitude", "longitude", "timezone", *[F.col("f")[c].alias(c) for c in FEED_FIELDS],
                           F.explode(days).alias("start_date"))
    answered = rows.where(outcome(F.col("status"), F.col("body")) == OUTCOME_OK).select(*REQUEST).distinct()
    url = request_url(F.col("endpoint"), F.col("latitude"), F.col("longitude"), F.col("start_date"), F.col("start_date"),
                      F.col("block"), F.col("variables"), F.col("timezone"))
    return wanted.join(answered, REQUEST, "left_anti").select(
        *REQUEST, F.col("start_date").alias("end_date"), url.alias("url"), "timeout_s")


def plan_requests(requests: DataFrame, plan_dir: str) -> None:
    """Add the days of ``requests`` that come after the last planned one."""
    spark = requests.sparkSession
    days = requests.withColumn("day", F.col("start_date").cast("string"))
    if path_exists(spark, plan_dir):
        planned = spark.read.parquet(plan_dir).agg(F.max("start_date")).first()[0]
        if planned is not None:
            days = days.where(F.col("start_date") > F.lit(planned))
    days.repartition("day").write.mode("append").option("maxRecordsPerFile", FILE_REQUESTS).partitionBy("day").parquet(plan_dir)


class PlanFiles(InputPartition):
    def __init__(self, paths: list[str]):
        self.paths = paths


class _Plan:
    def __init__(self, options: dict):
        self.system, self.root = FileSystem.from_uri(options["plan"])
        self.transport = options.get("transport", "smogline.sources.fetch:http_transport")

    def days(self) -> list[str]:
        entries = self.system.get_file_info(FileSelector(self.root))
        return sorted(e.base_name.removeprefix(DAY) for e in entries if e.base_name.startswith(DAY))

    def files(self, after: str = "", upto: str = "9999") -> list[PlanFiles]:
        found = []
        for day in self.days():
            if after < day <= upto:
                folder = self.system.get_file_info(FileSelector(f"{self.root}/{DAY}{day}"))
                found += [e.path for e in folder if e.base_name.endswith(".parquet")]
        return [PlanFiles(found[i::PARTITIONS]) for i in range(min(PARTITIONS, len(found)))]

    def responses(self, part: PlanFiles) -> Iterator[tuple]:
        module, name = self.transport.split(":")
        send = getattr(import_module(module), name)
        requests = []
        for path in part.paths:
            with self.system.open_input_file(path) as file:
                requests += pq.ParquetFile(file).read().to_pylist()
        for r in requests:
            now = dt.datetime.now(dt.timezone.utc)
            try:
                status, error, body = send(r["url"], r["timeout_s"])
            except Exception as failure:
                status, error, body = None, f"{type(failure).__name__}: {failure}", None
            yield (r["source"], times.format_run_stamp(now), r["location_id"], r["start_date"], r["end_date"], r["url"],
                   status, error, body, now)


class FeedReader(DataSourceReader):
    def __init__(self, options: dict):
        self.options = dict(options)

    def partitions(self) -> list[PlanFiles]:
        return _Plan(self.options).files()

    def read(self, partition: PlanFiles) -> Iterator[tuple]:
        return _Plan(self.options).responses(partition)


class FeedStreamReader(DataSourceStreamReader):
    def __init__(self, options: dict):
        self.options = dict(options)

    def initialOffset(self) -> dict:
        return {"day": ""}

    def latestOffset(self) -> dict:
        return {"day": max(_Plan(self.options).days(), default="")}

    def partitions(self, start: dict, end: dict) -> list[PlanFiles]:
        return _Plan(self.options).files(start["day"], end["day"])

    def read(self, partition: PlanFiles) -> Iterator[tuple]:
        return _Plan(self.options).responses(partition)


class FeedDataSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "feed"

    def schema(self):
        return RESPONSE_SCHEMA

    def reader(self, schema) -> FeedReader:
        return FeedReader(self.options)

    def streamReader(self, schema) -> FeedStreamReader:
        return FeedStreamReader(self.options)
