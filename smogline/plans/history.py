"""The daily history product and the hourly series it is built from.

Per location, the documents of the latest air backfill run are exploded into
hourly rows (local wall clock, local calendar day), averaged per day, and
inner-joined to the day rows of the latest weather backfill run.  The latest
run is chosen from keys before any body is parsed, so a broken document of
the latest run fails the job instead of letting an older run through.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from smogline.functions import times
from smogline.operators.latest import latest_row, latest_runs
from smogline.operators.series import explode_series, guarded_block, series_problem
from smogline.plans.readings import air_daily_feed_rows, weather_daily_feed_rows, weather_history_rows
from smogline.schemas import (
    AIR_HOURLY,
    AIR_VARIABLES,
    DAILY_AIR_COLUMNS,
    HISTORY_COLUMNS,
    WEATHER_HISTORY,
    WEATHER_HISTORY_NAMES,
)
from smogline.sources.landed import answered, distinct_requests, documents, of_source, parsed, readable

WEATHER_VALUES = [name for name, _ in WEATHER_HISTORY_NAMES]


def latest_run_documents(landed: DataFrame, source: str, schema) -> DataFrame:
    """Parsed documents of the latest run of ``source`` per location.

    The run is chosen from keys, then the kept rows are deduplicated and
    parsed; unreadable bodies stay, flagged by ``readable``."""
    rows = answered(of_source(landed, source)).select(
        "source", "run_stamp", "location_id", "start_date", "end_date", "body"
    )
    kept = distinct_requests(latest_runs(rows, ["location_id"]))
    return kept.select(
        "source", "location_id", "run_stamp", "start_date", "end_date", parsed(F.col("body"), schema).alias("doc")
    ).withColumn("readable", readable(F.col("doc")))


def hourly_rows(docs: DataFrame, keep: list[str]) -> DataFrame:
    """Hourly rows of strictly checked air history documents."""
    block = guarded_block(docs, "hourly", AIR_VARIABLES, required=AIR_VARIABLES)
    rows = explode_series(docs, block, AIR_VARIABLES, keep=keep)
    local = times.wall_clock(F.col("time_text"))
    return rows.select(*keep, "pos", local.alias("time"), times.day_of(local).alias("date"), *AIR_VARIABLES)


def air_hourly_rows(landed: DataFrame) -> DataFrame:
    """One row per hour of the latest air backfill run of each location.

    Fails the job if a kept document is unreadable, lacks the hourly block or
    one of the seven pollutants, or has arrays of unequal length."""
    docs = latest_run_documents(landed, "air_history", AIR_HOURLY)
    return hourly_rows(docs, ["location_id", "start_date"])


def valid(col: Column) -> Column:
    """The value, with NaN as null, so that aggregates skip both."""
    return F.nanvl(col, F.lit(None).cast("double"))


def daily_means(hourly: DataFrame) -> DataFrame:
    """Unweighted mean per location and local day of each pollutant, over
    values that are neither null nor NaN; a day of only nulls keeps its row."""
    return (
        hourly.where(F.col("date").isNotNull())
        .groupBy("location_id", "date")
        .agg(*[F.avg(valid(F.col(c))).alias(c) for c in DAILY_AIR_COLUMNS])
    )


def air_daily_mean(landed: DataFrame) -> DataFrame:
    """Daily means of the latest air backfill run per location."""
    return daily_means(air_hourly_rows(landed))


def latest_weather_rows(landed: DataFrame) -> DataFrame:
    """Day rows of the latest weather backfill run of each location."""
    docs = latest_run_documents(landed, "weather_history", WEATHER_HISTORY)
    return weather_history_rows(docs).select("location_id", "date", *WEATHER_VALUES)


def latest_run_weather_days(landed: DataFrame) -> DataFrame:
    """Day rows of each location's greatest run stamp among its readable
    weather history documents, strictly checked.

    The run is chosen among whole documents, of which a location has a few for
    each backfill run, so every body is parsed once."""
    newest = F.max("run_stamp").over(Window.partitionBy("location_id"))
    docs = documents(landed, "weather_history").withColumn("_newest", newest)
    kept = docs.where(F.col("run_stamp") == F.col("_newest")).drop("_newest")
    return weather_history_rows(kept).select("location_id", "date", *WEATHER_VALUES)


def daily_inner_join(air_days: DataFrame, weather_days: DataFrame) -> DataFrame:
    """Daily air means joined to weather day rows on location and date; a day
    on one side only is dropped, a repeated weather date repeats the day."""
    joined = air_days.join(weather_days, on=["location_id", "date"], how="inner")
    return joined.select(*HISTORY_COLUMNS)


def history_transform(landed: DataFrame) -> DataFrame:
    """The daily history product: per location and local day, mean pollutant
    levels of the latest air backfill joined to the latest weather backfill."""
    return daily_inner_join(air_daily_mean(landed), latest_weather_rows(landed))


def observed_history(landed: DataFrame):
    """The daily history with its stage counts observed while it runs.

    Returns the rows and a dict of ``Observation`` objects (``air_days``,
    ``weather_days``, ``common_days``); their values are filled by whatever
    action first runs the rows (for example the write of the clean files),
    without any extra job."""
    from pyspark.sql import Observation

    observations = {name: Observation(name) for name in ("air_days", "weather_days", "common_days")}
    air = air_daily_mean(landed).observe(observations["air_days"], F.count(F.lit(1)).alias("rows"))
    weather = latest_weather_rows(landed).observe(observations["weather_days"], F.count(F.lit(1)).alias("rows"))
    rows = daily_inner_join(air, weather).observe(observations["common_days"], F.count(F.lit(1)).alias("rows"))
    return rows, observations


def stage_counts(air_days: DataFrame, weather_days: DataFrame) -> DataFrame:
    """Per location, weather day rows, air days and the rows of their join."""
    key = ["location_id", "date"]
    weather = weather_days.groupBy(*key).agg(F.count(F.lit(1)).alias("_rows"))
    days = air_days.select(*key, F.lit(1).alias("_air")).join(weather, key, "full_outer")
    return days.groupBy("location_id").agg(
        F.coalesce(F.sum("_rows"), F.lit(0)).alias("weather_days"),
        F.count("_air").alias("air_days"),
        F.coalesce(F.sum(F.when(F.col("_air").isNotNull(), F.col("_rows"))), F.lit(0)).alias("common_days"),
    )


def preview(history: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` rows of the daily history in key order."""
    return history.orderBy("location_id", "date").limit(n)


def _sound_history_docs(landed: DataFrame, source: str, schema, block: str, variables, required) -> DataFrame:
    """Documents of every run; ``doc`` is null unless it is readable and its block
    is sound.  Repeated landings of a response are still in."""
    # The lambda reads the parse through its variable, so a body is parsed once.
    sound = F.filter(F.array(parsed(F.col("body"), schema)),
                     lambda doc: readable(doc) & series_problem(doc[block], variables, required).isNull())
    return answered(of_source(landed, source)).select("source", "location_id", "run_stamp", "start_date", F.get(sound, F.lit(0)).alias("doc"))


def _rows_once(rows: DataFrame, day: Column, time: str) -> tuple[DataFrame, WindowSpec]:
    """Series rows of all runs, each position of a response once, and the window
    that holds a location's rows of one ``time``, newest run first.

    Rows are far smaller than the bodies they come from, so repeated landings are
    dropped here.  All rows of a location's day lie together, which also serves
    later sums by day."""
    newest_first = Window.partitionBy("location_id", day, time).orderBy(F.col("run_stamp").desc(), "start_date", "pos")
    place = F.struct("run_stamp", "start_date", "pos")
    marked = rows.repartition("location_id", day).withColumn("_repeat", F.lag(place).over(newest_first).eqNullSafe(place))
    return marked.where(~F.col("_repeat")).drop("_repeat"), newest_first


def _hourly_rows_of_all_runs(landed: DataFrame) -> tuple[DataFrame, WindowSpec]:
    """Hourly rows of the sound documents of every air backfill run, as ``_rows_once`` has them."""
    docs = _sound_history_docs(landed, "air_history", AIR_HOURLY, "hourly", AIR_VARIABLES, AIR_VARIABLES)
    rows = explode_series(docs, F.col("doc.hourly"), AIR_VARIABLES, keep=["location_id", "run_stamp", "start_date"])
    rows = rows.select("location_id", times.wall_clock(F.col("time_text")).alias("time"), "run_stamp", "start_date", "pos", *AIR_VARIABLES)
    return _rows_once(rows, times.day_of(F.col("time")), "time")


def _of_newest_run(rows: DataFrame, newest_first: WindowSpec) -> DataFrame:
    newest = F.first("run_stamp").over(newest_first)
    return rows.withColumn("_newest", newest).where(F.col("run_stamp") == F.col("_newest"))


def hourly_latest_per_hour(landed: DataFrame) -> DataFrame:
    """One hourly series per location merged from all backfill runs: for every
    local hour the most recent run that delivered it wins.

    The rows are dealt out by location and day, a fine-grained key that no busy
    location can skew."""
    return _of_newest_run(*_hourly_rows_of_all_runs(landed)).select("location_id", "time", "run_stamp", *AIR_VARIABLES)


def backfill_revisions(landed: DataFrame) -> DataFrame:
    """How far the latest backfill run changed the hourly values of the run
    before it, per location, month and pollutant.

    Each local hour compares the two latest runs that delivered it.  An hour
    that a run lists more than once is left out for that run."""
    # One shuffle serves all windows, as all runs of an hour lie together.
    rows, newest_first = _hourly_rows_of_all_runs(landed)
    listed = F.count(F.lit(1)).over(Window.partitionBy("location_id", times.day_of(F.col("time")), "time", "run_stamp"))
    once = rows.where(F.col("time").isNotNull()).withColumn("_listed", listed).where(F.col("_listed") == 1)
    values = F.struct(*[valid(F.col(v)).alias(v) for v in AIR_VARIABLES])
    compared = (
        once.select("location_id", "time", "run_stamp", "start_date", "pos", values.alias("new"))
        .withColumn("old", F.lead("new").over(newest_first))
        .withColumn("_place", F.row_number().over(newest_first))
        .where((F.col("_place") == 1) & F.col("old").isNotNull())
    )
    pairs = F.explode(F.array(*[
        F.struct(F.lit(v).alias("pollutant"), F.col("old")[v].alias("old"), F.col("new")[v].alias("new"))
        for v in AIR_VARIABLES
    ]))
    month = F.trunc(F.col("time").cast("date"), "month")
    old, new = F.col("p.old"), F.col("p.new")
    return compared.select("location_id", month.alias("month"), pairs.alias("p")).groupBy(
        "location_id", "month", "p.pollutant"
    ).agg(
        F.count(F.lit(1)).alias("hours"),
        F.count_if(old != new).alias("changed"),
        F.count_if(old.isNull() & new.isNotNull()).alias("appeared"),
        F.count_if(old.isNotNull() & new.isNull()).alias("vanished"),
        F.avg(F.abs(new - old)).alias("mean_abs_change"),
    )


def history_extend(landed: DataFrame) -> DataFrame:
    """The daily history, continued with the days that the daily extract has
    delivered since.  ``origin`` tells ``backfill`` from ``daily`` rows; a day
    of the backfill is never replaced."""
    key = ["location_id", "date"]

    def newest(rows: DataFrame, values: list[str]) -> DataFrame:
        rows = rows.where(F.col("date").isNotNull())
        return latest_row(rows, key, ["run_stamp"], values).select(*key, *values)

    backfill = history_transform(landed)
    daily = daily_inner_join(
        newest(air_daily_feed_rows(landed), DAILY_AIR_COLUMNS), newest(weather_daily_feed_rows(landed), WEATHER_VALUES)
    )
    added = daily.join(backfill.select(*key).distinct(), key, "left_anti").select(*HISTORY_COLUMNS)
    return backfill.withColumn("origin", F.lit("backfill")).unionByName(added.withColumn("origin", F.lit("daily")))


def history_daily_merge(landed: DataFrame) -> DataFrame:
    """Daily history where each day comes from the most recent backfill run
    that delivered it, on both the air and the weather side."""
    hourly = hourly_latest_per_hour(landed).withColumn("date", times.day_of(F.col("time")))
    air_days = daily_means(hourly)
    variables = [src for _, src in WEATHER_HISTORY_NAMES]
    docs = _sound_history_docs(landed, "weather_history", WEATHER_HISTORY, "daily", variables, [])
    rows = explode_series(docs, F.col("doc.daily"), variables, WEATHER_VALUES, keep=["location_id", "run_stamp", "start_date"])
    rows = rows.select("location_id", "run_stamp", "start_date", "pos", F.col("time_text").try_cast("date").alias("date"), *WEATHER_VALUES)
    weather_days = _of_newest_run(*_rows_once(rows, F.col("date"), "date"))
    return daily_inner_join(air_days, weather_days.select("location_id", "date", *WEATHER_VALUES))


def _usable(col: Column) -> Column:
    return F.count(valid(col))


def daily_coverage(hourly: DataFrame) -> DataFrame:
    """Per location and local day: hourly rows and rows carrying each pollutant."""
    counts = [
        ("n_pm10", "pm10"),
        ("n_pm2_5", "pm2_5"),
        ("n_no2", "nitrogen_dioxide"),
        ("n_o3", "ozone"),
        ("n_so2", "sulphur_dioxide"),
        ("n_co", "carbon_monoxide"),
        ("n_aqi", "european_aqi"),
    ]
    agg = hourly.groupBy("location_id", "date").agg(
        F.count(F.lit(1)).alias("hours"), *[_usable(F.col(src)).alias(name) for name, src in counts]
    )
    complete = F.col("hours") >= 24
    for name, _ in counts:
        complete = complete & (F.col(name) == F.col("hours"))
    return agg.withColumn("complete", complete)


def hourly_gaps(hourly: DataFrame) -> DataFrame:
    """Per location, the missing stretches between its first and last hour.

    The window per location holds one backfill series, bounded by the hours of
    the requested range however often the location is polled."""
    distinct = hourly.where(F.col("time").isNotNull()).select("location_id", "time").distinct()
    nxt = F.lead("time").over(Window.partitionBy("location_id").orderBy("time"))
    pairs = distinct.withColumn("_next", nxt).where(F.col("_next").isNotNull())
    one_hour = F.expr("INTERVAL '1' HOUR")
    # Differences of wall clocks do not depend on any zone.
    gaps = pairs.where(F.col("_next") - F.col("time") > one_hour)
    start = F.col("time") + one_hour
    end = F.col("_next") - one_hour
    return gaps.select(
        "location_id",
        start.alias("gap_start"),
        end.alias("gap_end"),
        (F.extract(F.lit("DAY"), end - start) * 24 + F.extract(F.lit("HOUR"), end - start) + 1)
        .cast("long").alias("missing_hours"),
    )


def weather_gap_days(landed: DataFrame) -> DataFrame:
    """Days of the latest air backfill that have no weather row in the latest
    weather backfill of their location: the days the daily history loses,
    to be fetched again."""
    air_days = air_daily_mean(landed).select("location_id", "date")
    weather_days = latest_run_weather_days(landed).select("location_id", "date")
    return air_days.join(weather_days, on=["location_id", "date"], how="left_anti")
