"""Data-quality and operations reports over the landed responses and the
location registry.

Every report classifies rows map-side (status, body validity) and drops the
body before its first shuffle, so only keys and small flags move.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smogline.functions import times
from smogline.operators.latest import latest_runs
from smogline.operators.series import series_problem
from smogline.schemas import AIR_VARIABLES, ENVELOPE, REQUEST_KEY, SOURCE_SCHEMAS
from smogline.sources.landed import (
    answered,
    distinct_requests,
    documents,
    is_valid_json,
    of_source,
    parsed,
    readable,
)

OUTCOME_OK, OUTCOME_FAILED, OUTCOME_UNREADABLE = "ok", "failed", "unreadable"


def outcome(status: Column, body: Column) -> Column:
    """``failed`` (no status, a status other than 200, or no body),
    ``unreadable`` (200 with a body that is not valid JSON) or ``ok``."""
    return (
        F.when(status.isNull() | (status != 200) | body.isNull(), F.lit(OUTCOME_FAILED))
        .when(~is_valid_json(body), F.lit(OUTCOME_UNREADABLE))
        .otherwise(F.lit(OUTCOME_OK))
    )


def classified_requests(landed: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """One row per landed request with its ``outcome``; bodies dropped."""
    extra = extra or []
    rows = landed.select(
        *REQUEST_KEY, *extra, outcome(F.col("status"), F.col("body")).alias("outcome")
    )
    return distinct_requests(rows)


def _count(cond: Column) -> Column:
    return F.sum(F.when(cond, 1).otherwise(0)).cast("long")


def run_health(landed: DataFrame) -> DataFrame:
    """Per source and run stamp: requests, outcomes, locations, landing span,
    and whether the run may feed the transforms."""
    rows = classified_requests(landed, ["landed_at"])
    return health_from_requests(rows)


def health_from_requests(rows: DataFrame) -> DataFrame:
    """The run health roll-up of classified request rows."""
    o = F.col("outcome")
    agg = rows.groupBy("source", "run_stamp").agg(
        F.count(F.lit(1)).alias("requests"),
        _count(o == OUTCOME_OK).alias("ok"),
        _count(o == OUTCOME_FAILED).alias("failed"),
        _count(o == OUTCOME_UNREADABLE).alias("unreadable"),
        F.count_distinct("location_id").alias("locations"),
        F.min("landed_at").alias("first_landed"),
        F.max("landed_at").alias("last_landed"),
    )
    return agg.withColumn("usable", (F.col("failed") == 0) & (F.col("unreadable") == 0))


def failed_requests(landed: DataFrame) -> DataFrame:
    """Requests whose most recent attempt still failed, with the number of
    failed attempts; the retry list of the extract jobs."""
    request = ["source", "location_id", "start_date", "end_date"]
    rows = classified_requests(landed, ["end_date", "status", "error", "landed_at"]).withColumn(
        "_failed", F.col("outcome") != OUTCOME_OK
    )
    per_run = rows.groupBy(*request, "run_stamp").agg(
        F.max("_failed").alias("any_failed"),
        _count(F.col("_failed")).alias("failed_attempts"),
        F.max(F.struct("landed_at", "status", "error")).alias("last"),
    )
    per_request = per_run.groupBy(*request).agg(
        F.max(F.struct("run_stamp", "any_failed", "last")).alias("latest"),
        F.sum("failed_attempts").cast("long").alias("failures"),
    )
    return per_request.where(F.col("latest.any_failed")).select(
        *request,
        F.col("latest.run_stamp").alias("last_stamp"),
        F.col("latest.last.status").alias("last_status"),
        F.col("latest.last.error").alias("last_error"),
        "failures",
    )


def duplicate_landings(landed: DataFrame) -> DataFrame:
    """Requests landed more than once, and whether all copies are identical
    in every column (nulls equal)."""
    # Repeated keys are found from keys alone; only the rows of those keys
    # (a small set, broadcast at runtime) are compared column by column, so
    # bodies of requests landed once never enter a shuffle.
    repeated = landed.groupBy(*REQUEST_KEY).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1)
    rows = landed.join(repeated.select(*REQUEST_KEY), on=REQUEST_KEY, how="left_semi")
    variants = rows.groupBy(*landed.columns).agg(F.count(F.lit(1)).alias("_n"))
    per_key = variants.groupBy(*REQUEST_KEY).agg(F.count(F.lit(1)).alias("_variants"))
    return repeated.join(per_key, on=REQUEST_KEY, how="inner").select(
        *REQUEST_KEY, F.col("copies").cast("long").alias("copies"), (F.col("_variants") == 1).alias("identical")
    )


def late_landings(landed: DataFrame, threshold_hours: float = 1.0) -> DataFrame:
    """Per source and UTC day of run, rows that landed more than
    ``threshold_hours`` after their run started, and the worst delay."""
    rows = distinct_requests(landed.select(*REQUEST_KEY, "landed_at"))
    delay = F.floor(
        (F.unix_micros(F.col("landed_at")) - F.unix_micros(times.run_time(F.col("run_stamp")))) / F.lit(1_000_000)
    ).cast("long")
    staged = rows.select("source", times.run_day(F.col("run_stamp")).alias("run_day"), delay.alias("delay"))
    late = F.col("delay") > F.lit(threshold_hours * 3600)
    agg = staged.groupBy("source", "run_day").agg(
        _count(late).alias("late_rows"),
        F.count(F.lit(1)).alias("rows"),
        F.max("delay").alias("max_delay_s"),
    )
    return agg.where(F.col("late_rows") > 0)


def shared_coordinates(locations: DataFrame) -> DataFrame:
    """Registry entries sharing exactly the same coordinates."""
    clean_name = F.lower(F.trim(F.col("name")))
    agg = locations.groupBy("latitude", "longitude").agg(
        F.count(F.lit(1)).alias("_n"),
        F.array_sort(F.collect_list("location_id")).alias("ids"),
        F.array_sort(F.collect_set(clean_name)).alias("names"),
        _count(F.col("active")).alias("active_ids"),
    )
    return agg.where(F.col("_n") >= 2).drop("_n")


def silent_locations(locations: DataFrame, landed: DataFrame) -> DataFrame:
    """Active registry locations with no usable current air document."""
    rows = classified_requests(of_source(landed, "air_current"))
    per_location = rows.groupBy("location_id").agg(
        F.count(F.lit(1)).alias("attempts"), _count(F.col("outcome") == OUTCOME_OK).alias("usable")
    )
    registry = locations.where(F.col("active")).select(
        "location_id", F.trim(F.col("name")).alias("name"), "timezone"
    )
    joined = registry.join(per_location, "location_id", "left")
    return joined.where(F.coalesce(F.col("usable"), F.lit(0)) == 0).select(
        "location_id", "name", "timezone", F.coalesce(F.col("attempts"), F.lit(0)).cast("long").alias("attempts")
    )


def latest_document(landed: DataFrame) -> DataFrame:
    """Per source and location, the answered documents of the run with the
    greatest stamp; bodies are not inspected."""
    rows = distinct_requests(
        answered(landed).select(*REQUEST_KEY, "end_date", "landed_at")
    )
    return latest_runs(rows, ["source", "location_id"]).select(
        "source", "location_id", "run_stamp", "start_date", "end_date", "landed_at"
    )


def json_field(landed: DataFrame) -> DataFrame:
    """Envelope of every readable document and the names of its top-level
    object blocks, sorted."""
    rows = answered(landed).select(*REQUEST_KEY, "body")
    docs = rows.select(
        *REQUEST_KEY,
        parsed(F.col("body"), ENVELOPE).alias("env"),
        F.from_json(F.col("body"), "map<string,variant>").alias("_top"),
    )
    # Deduplicate first: a filter on the parse result placed before the
    # aggregate would be pushed below the parse and evaluate it twice.
    docs = distinct_requests(docs).where(readable(F.col("env")))
    blocks = F.array_sort(
        F.filter(F.map_keys("_top"), lambda k: F.schema_of_variant(F.col("_top")[k]).startswith("OBJECT"))
    )
    return docs.select(
        *REQUEST_KEY,
        F.col("env.latitude").alias("grid_latitude"),
        F.col("env.longitude").alias("grid_longitude"),
        F.col("env.utc_offset_seconds").try_cast("int").alias("utc_offset_seconds"),
        F.col("env.timezone").alias("timezone"),
        F.col("env.elevation").alias("elevation"),
        blocks.alias("blocks"),
    )


def run_stamp_parse(landed: DataFrame) -> DataFrame:
    """Run time of every distinct source and run stamp, and the file name a
    document of that run had in the file layout."""
    runs = landed.select("source", "run_stamp").distinct()
    return runs.select(
        "source",
        "run_stamp",
        times.run_time(F.col("run_stamp")).alias("run_time"),
        F.concat(F.col("source"), F.lit("_"), F.col("run_stamp"), F.lit(".json")).alias("file_name"),
    )


@dataclass
class RawScan:
    """Readable documents of one source and the count of unreadable bodies."""

    documents: DataFrame
    unreadable: DataFrame


def scan_raw(landed: DataFrame, source: str) -> RawScan:
    """Documents of exactly one source as typed envelope records with their
    origin; fails when the source has no landed row at all."""
    if of_source(landed, source).limit(1).count() == 0:
        raise FileNotFoundError(f"no landed document for source {source!r}")
    docs = documents(landed, source, ENVELOPE, only_readable=False)
    readable_docs = docs.where(F.col("readable")).select(
        "location_id",
        "run_stamp",
        "start_date",
        F.concat(F.lit(source + "_"), F.col("run_stamp"), F.lit(".json")).alias("file_name"),
        F.col("doc.latitude").alias("latitude"),
        F.col("doc.longitude").alias("longitude"),
        F.col("doc.utc_offset_seconds").try_cast("int").alias("utc_offset_seconds"),
        F.col("doc.timezone").alias("timezone"),
        F.col("doc.elevation").alias("elevation"),
    )
    unreadable = docs.where(~F.col("readable")).agg(F.count(F.lit(1)).alias("unreadable"))
    return RawScan(readable_docs, unreadable)


QUARANTINE_REASONS = ["failed", "unreadable", "no_block", "no_time", "ragged", "no_variable"]


def _reason(source: str, doc: Column, block: str) -> Column:
    b = doc[block]
    reason = F.when(b.isNull(), F.lit("no_block"))
    if source == "station":
        return reason.when(b["time"]["iso"].isNull(), F.lit("no_time"))
    if block in ("current", "current_weather"):
        return reason.when(b["time"].isNull(), F.lit("no_time"))
    schema = SOURCE_SCHEMAS[source][0]
    variables = [f.name for f in schema[block].dataType.fields if f.name != "time"]
    ragged = series_problem(b, variables, []).isNotNull()
    reason = reason.when(ragged, F.lit("ragged"))
    if source == "air_history":
        missing = None
        for v in AIR_VARIABLES:
            cond = b[v].isNull()
            missing = cond if missing is None else (missing | cond)
        reason = reason.when(missing, F.lit("no_variable"))
    return reason


def _doc_column(name: str) -> str:
    return f"_doc_{name}"


def with_quarantine_reason(rows: DataFrame) -> DataFrame:
    """Rows (with ``source``, ``status`` and ``body``) plus ``reason``: the
    first reason the row cannot be used by its feed's reader, null when it
    is usable.

    Each body is parsed once, with the schema of its own source, into a
    column of its own; the checks then read that column.  A single scan
    serves every source."""
    source, status, body = F.col("source"), F.col("status"), F.col("body")
    docs = [F.when(source == name, parsed(body, schema)).alias(_doc_column(name))
            for name, (schema, _) in SOURCE_SCHEMAS.items()]
    staged = rows.select("*", *docs)
    reason = F.when(status.isNull() | (status != 200) | body.isNull(), F.lit("failed"))
    for name, (_, block) in SOURCE_SCHEMAS.items():
        doc = F.col(_doc_column(name))
        reason = reason.when(
            source == name,
            F.when(~F.coalesce(readable(doc), F.lit(False)), F.lit("unreadable")).otherwise(_reason(name, doc, block)),
        )
    reason = reason.otherwise(F.when(~is_valid_json(body), F.lit("unreadable")))
    return staged.select(*rows.columns, reason.alias("reason"))


def classified_documents(landed: DataFrame) -> DataFrame:
    """Landed rows with ``reason`` (null for usable rows), one per request."""
    return distinct_requests(with_quarantine_reason(landed))


def quarantine_documents(landed: DataFrame) -> DataFrame:
    """Landed requests that no feed reader can use, with the first reason:
    failed, unreadable, no_block, no_time, ragged or no_variable.

    Each source is checked against the block of its feed definition."""
    rows = with_quarantine_reason(landed.select(*REQUEST_KEY, "status", "body")).select(*REQUEST_KEY, "reason")
    # Filtering after the deduplicating aggregate keeps the optimizer from
    # copying the parsing expressions below it into the filter.
    return distinct_requests(rows).where(F.col("reason").isNotNull())


def write_quarantine(landed: DataFrame, folder: str) -> None:
    """Write usable documents and quarantined rows (with their reason) apart,
    in one pass: ``<folder>/verdict=usable`` and ``<folder>/verdict=quarantined``."""
    classified = classified_documents(landed).withColumn(
        "verdict", F.when(F.col("reason").isNull(), F.lit("usable")).otherwise(F.lit("quarantined"))
    )
    classified.write.mode("overwrite").partitionBy("verdict").parquet(folder)


def feed_latency(landed: DataFrame) -> DataFrame:
    """Per source and UTC hour of run: requests, mean and worst delay between
    run start and landing, and rows over an hour late; for scheduling runs
    where the services answer quickly."""
    rows = distinct_requests(landed.select(*REQUEST_KEY, "landed_at"))
    delay = F.floor(
        (F.unix_micros(F.col("landed_at")) - F.unix_micros(times.run_time(F.col("run_stamp")))) / F.lit(1_000_000)
    ).cast("long")
    staged = rows.select(
        "source",
        F.when(times.run_time(F.col("run_stamp")).isNotNull(), F.substring("run_stamp", 12, 2).cast("int")).alias("run_hour"),
        delay.alias("delay"),
    ).where(F.col("run_hour").isNotNull())
    return staged.groupBy("source", "run_hour").agg(
        F.count(F.lit(1)).alias("requests"),
        F.avg("delay").alias("mean_delay_s"),
        F.max("delay").alias("max_delay_s"),
        _count(F.col("delay") > 3600).alias("late_rows"),
    )


def location_freshness(locations: DataFrame, landed: DataFrame, feeds: DataFrame, as_of=None) -> DataFrame:
    """Per active location and feed: the latest run stamp with a usable
    document (status 200, valid JSON) and its age in hours at ``as_of``.

    ``as_of`` (an aware datetime) defaults to the latest landing in the
    data, so the report is reproducible; a location that never delivered a feed has no stamp and no
    age.  Feed definitions are a handful of rows, paired with locations by
    exploding a literal (see ``smogline.sources.fetch.feed_literals``)."""
    from smogline.sources.fetch import feed_literals

    usable = classified_requests(landed).where(F.col("outcome") == OUTCOME_OK)
    latest = usable.groupBy("location_id", "source").agg(F.max("run_stamp").alias("last_usable_stamp"))
    pairs = locations.where(F.col("active")).select(
        "location_id", F.explode(feed_literals(feeds)).alias("_feed")
    ).select("location_id", F.col("_feed.source").alias("source"))
    if as_of is None:
        # One aggregated value, read as epoch microseconds (no time zone).
        as_of_us = landed.agg(F.max(F.unix_micros("landed_at"))).collect()[0][0]
    else:
        as_of_us = int(as_of.timestamp() * 1_000_000)
    joined = pairs.join(latest, ["location_id", "source"], "left")
    age = (F.lit(as_of_us) - F.unix_micros(times.run_time(F.col("last_usable_stamp")))) / F.lit(3_600_000_000)
    return joined.select("location_id", "source", "last_usable_stamp", age.alias("age_hours"))
