"""Extract jobs: request, land, verify.

A run plans its requests from the registry and the feed definitions, fetches
them on the executors, lands every response unchanged in the landing area
(replacing the partitions of its own source and run stamp), and reads the
run back from there.  A run in which any request failed lands everything it
got and then fails, so the transforms never run on a partial day; the
resume and retry jobs request only the chunks still missing.
"""

from __future__ import annotations

import datetime as dt
import time
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smogline.functions.times import format_run_stamp
from smogline.plans.monitoring import OUTCOME_OK, outcome
from smogline.session import path_exists, shared_dir
from smogline.sources.fetch import Transport, fetch, http_transport, request_plan
from smogline.sources.landing import land, read_landing


class ExtractFailed(RuntimeError):
    """Some requests of a run failed; their responses are landed anyway."""


def fetch_feed(locations: DataFrame, feeds: DataFrame, source: str, run_time: dt.datetime,
               transport: Transport = http_transport) -> DataFrame:
    """Responses of one feed for every active location (not landed)."""
    kind_row = feeds.where(F.col("source") == source).select("range_kind").limit(1).collect()
    if not kind_row:
        raise KeyError(f"no feed definition for source {source!r}")
    plan = request_plan(locations, feeds, kind_row[0]["range_kind"], run_time, sources=[source])
    return fetch(plan, transport)


def _run(locations: DataFrame, feeds: DataFrame, range_kind: str, run_time: dt.datetime,
         landing_dir: str, transport: Transport, sources: list[str] | None = None) -> DataFrame:
    spark = locations.sparkSession
    plan = request_plan(locations, feeds, range_kind, run_time, sources)
    land(fetch(plan, transport), landing_dir, fetched=True, gather=range_kind != "history")
    stamp = format_run_stamp(run_time)
    kinds = feeds.where(F.col("range_kind") == range_kind).select("source")
    if sources is not None:
        kinds = kinds.where(F.col("source").isin(sources))
    landed = read_landing(spark, landing_dir).where(F.col("run_stamp") == stamp).join(
        kinds, "source", "left_semi"
    )
    failures = landed.where(outcome(F.col("status"), F.col("body")) != OUTCOME_OK).limit(1).count()
    if failures:
        raise ExtractFailed(f"run {stamp}: some requests failed; see the landed rows of this run")
    return landed


def daily_extract(locations: DataFrame, feeds: DataFrame, run_time: dt.datetime, landing_dir: str,
                  transport: Transport = http_transport) -> DataFrame:
    """Fetch yesterday's daily blocks of every feed for every active location
    and land them under the run stamp; fails if any request failed."""
    return _run(locations, feeds, "yesterday", run_time, landing_dir, transport)


def history_backfill(locations: DataFrame, feeds: DataFrame, run_time: dt.datetime, landing_dir: str,
                     transport: Transport = http_transport) -> DataFrame:
    """Fetch the history from 2024-01-01 to the run date in chunks for every
    active location and land them; fails if any chunk failed."""
    return _run(locations, feeds, "history", run_time, landing_dir, transport)


def current_extract(locations: DataFrame, feeds: DataFrame, run_time: dt.datetime, landing_dir: str,
                    transport: Transport = http_transport, sources: list[str] | None = None) -> DataFrame:
    """Fetch the current-reading feeds for every active location and land them."""
    return _run(locations, feeds, "current", run_time, landing_dir, transport, sources)


CHUNK = ["source", "location_id", "start_date", "end_date"]


def backfill_resume(landed: DataFrame, locations: DataFrame, feeds: DataFrame, run_time: dt.datetime) -> DataFrame:
    """History chunks planned for ``run_time`` that have no successful landed
    response from any run, with the number of landed attempts for each."""
    plan = request_plan(locations, feeds, "history", run_time).select(*CHUNK)
    # Only landed rows of planned chunks are classified (and their bodies
    # checked); the plan is small and joins by broadcast at runtime.
    relevant = landed.join(plan, on=CHUNK, how="left_semi")
    attempts = relevant.select(
        "source", "run_stamp", *CHUNK, outcome(F.col("status"), F.col("body")).alias("outcome")
    ).dropDuplicates(["source", "run_stamp", "location_id", "start_date"])
    per_chunk = attempts.groupBy(*CHUNK).agg(
        F.count(F.lit(1)).alias("attempts"),
        F.max(F.col("outcome") == OUTCOME_OK).alias("done"),
    )
    missing = plan.join(per_chunk, on=CHUNK, how="left").where(~F.coalesce(F.col("done"), F.lit(False)))
    return missing.select(*CHUNK, F.coalesce(F.col("attempts"), F.lit(0)).cast("long").alias("attempts"))


# Client errors that a later request may still overcome.
TRANSIENT_CLIENT_ERRORS = [408, 425, 429]


def backfill_until_complete(locations: DataFrame, feeds: DataFrame, run_time: dt.datetime, landing_dir: str,
                            transport: Transport = http_transport, landed: DataFrame | None = None,
                            pause_s: float = 60, clock=None) -> DataFrame:
    """Repeat fetch rounds for the chunks of a backfill planned at
    ``run_time`` that still lack a successful response, until none is missing.

    Chunks answered in ``landed``, the responses of earlier runs, are not
    requested again.  Each round lands under its own run stamp; ``pause_s``
    seconds pass between rounds.  A request that the service refuses for good
    (a client error) ends the job with ``ExtractFailed``.

    Returns one row per round: its stamp, the chunks requested, those still
    missing after it, and whether the backfill is complete."""
    spark = locations.sparkSession
    clock = clock or (lambda: dt.datetime.now(dt.timezone.utc))
    columns = [*CHUNK, "run_stamp", "status", "body"]
    plan = request_plan(locations, feeds, "history", run_time)
    report, last_stamp = [], ""

    def missing() -> DataFrame:
        known = [] if landed is None else [landed.select(*columns)]
        if path_exists(spark, landing_dir):
            known.append(read_landing(spark, landing_dir).select(*columns))
        if not known:
            return plan.select(*CHUNK).checkpoint()
        return backfill_resume(reduce(DataFrame.unionByName, known), locations, feeds, run_time).select(*CHUNK).checkpoint()

    shared_dir(spark)
    todo = missing()
    n_todo = todo.count()
    while n_todo:
        if report:
            time.sleep(pause_s)
        when = clock()
        while format_run_stamp(when) <= last_stamp:
            when += dt.timedelta(minutes=1)
        last_stamp = format_run_stamp(when)
        batch = plan.join(todo, on=CHUNK, how="left_semi").withColumn("run_stamp", F.lit(last_stamp))
        land(fetch(batch, transport), landing_dir, fetched=True, gather=False)
        refused = read_landing(spark, landing_dir).where(
            (F.col("run_stamp") == last_stamp) & F.col("status").between(400, 499)
            & ~F.col("status").isin(TRANSIENT_CLIENT_ERRORS)
        ).select("url", "status").first()
        if refused:
            raise ExtractFailed(f"run {last_stamp}: status {refused['status']} for {refused['url']}")
        todo = missing()
        n_missing = todo.count()
        report.append((len(report) + 1, last_stamp, n_todo, n_missing, n_missing == 0))
        n_todo = n_missing
    if not report:
        report.append((1, None, 0, 0, True))
    return spark.createDataFrame(
        report, "round int, run_stamp string, requested long, missing long, complete boolean"
    )


def run_completeness(landed: DataFrame, feeds: DataFrame) -> DataFrame:
    """Per history source, location and run: chunks the run had to request
    (2024-01-01 to the run's UTC date in chunks of the feed's size), chunks
    it landed, chunks landed with a usable response, and whether it is
    complete; runs that stopped part-way show here."""
    from smogline.functions.times import run_day
    from smogline.sources.fetch import HISTORY_START

    history_feeds = feeds.where(F.col("range_kind") == "history").select("source", "chunk_days")
    rows = landed.join(history_feeds.select("source"), "source", "left_semi").select(
        "source", "run_stamp", "location_id", "start_date",
        (outcome(F.col("status"), F.col("body")) == OUTCOME_OK).alias("ok"),
    )
    per_chunk = rows.groupBy("source", "run_stamp", "location_id", "start_date").agg(F.max("ok").alias("ok"))
    per_run = per_chunk.groupBy("source", "run_stamp", "location_id").agg(
        F.count(F.lit(1)).alias("landed_chunks"),
        F.count(F.when(F.col("ok"), 1)).alias("usable_chunks"),
    )
    days = F.datediff(run_day(F.col("run_stamp")), F.lit(HISTORY_START)) + 1
    planned = F.ceil(days / F.col("chunk_days")).cast("long")
    out = per_run.join(history_feeds, "source", "inner").select(
        "source", "location_id", "run_stamp", planned.alias("planned_chunks"), "landed_chunks", "usable_chunks",
    )
    return out.withColumn("complete", F.col("usable_chunks") >= F.col("planned_chunks"))
