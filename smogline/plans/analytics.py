"""Analytics over the daily history and the landed responses.

Windows here are partitioned by location over the daily history, whose rows
per location are bounded by the days of the requested range (one row per
day), not by how often a location is polled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from smogline.functions import times
from smogline.schemas import DAILY_AIR_COLUMNS, WEATHER_HISTORY_NAMES

DEFAULT_LIMIT = 15.0


def rolling_week_mean(history: DataFrame) -> DataFrame:
    """Per location and day, the trailing seven-day mean of pm2_5 and of the
    maximum temperature (nulls ignored) and the rows in that window."""
    day_number = F.unix_date(F.col("date"))
    week = Window.partitionBy("location_id").orderBy(day_number).rangeBetween(-6, 0)
    return history.select(
        "location_id",
        "date",
        F.avg("pm2_5").over(week).alias("pm2_5_7d"),
        F.avg("temp_max").over(week).alias("temp_max_7d"),
        F.count(F.lit(1)).over(week).alias("days_7d"),
    )


def exceedance_days(history: DataFrame, limit: float = DEFAULT_LIMIT) -> DataFrame:
    """Days whose mean pm2_5 is strictly above ``limit``, with their weather."""
    return history.where(F.col("pm2_5") > F.lit(limit)).select(
        "location_id", "date", "pm2_5", "temp_max", "temp_min", "precipitation"
    )


def pollution_episodes(exceedances: DataFrame) -> DataFrame:
    """Maximal runs of consecutive calendar days of exceedance per location.

    Consecutive dates share ``day number - row number``, which labels each
    run without comparing pairs of days."""
    order = Window.partitionBy("location_id").orderBy("date")
    labelled = exceedances.withColumn(
        "_run", F.unix_date(F.col("date")) - F.dense_rank().over(order)
    )
    return labelled.groupBy("location_id", "_run").agg(
        F.min("date").alias("first_day"),
        F.max("date").alias("last_day"),
        F.count_distinct("date").alias("days"),
        F.max("pm2_5").alias("peak"),
        F.avg("pm2_5").alias("mean_pm2_5"),
    ).drop("_run")


def location_ranking(history: DataFrame, locations: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` locations with the highest mean daily pm2_5, ties in id
    order, with the registry name trimmed."""
    per_location = history.where(F.col("pm2_5").isNotNull()).groupBy("location_id").agg(
        F.avg("pm2_5").alias("mean_pm2_5"), F.count(F.lit(1)).alias("days")
    )
    top = per_location.orderBy(F.col("mean_pm2_5").desc(), F.col("location_id").asc()).limit(k)
    names = locations.select("location_id", F.trim(F.col("name")).alias("name"))
    named = top.join(names, "location_id", "left")
    # The window runs over the k rows of the limited result only.
    rank = F.row_number().over(Window.orderBy(F.col("mean_pm2_5").desc(), F.col("location_id").asc()))
    return named.select(rank.cast("int").alias("rank"), "location_id", "name", "mean_pm2_5", "days")


def monthly_means(history: DataFrame) -> DataFrame:
    """Per location and calendar month: days, means of daily pollutant means
    and maximum temperature, and total precipitation."""
    return history.groupBy("location_id", F.trunc(F.col("date"), "month").alias("month")).agg(
        F.count(F.lit(1)).alias("days"),
        *[F.avg(c).alias(c) for c in ["pm2_5", "pm10", "nitrogen_dioxide", "ozone", "european_aqi"]],
        F.avg("temp_max").alias("temp_max_mean"),
        F.sum("precipitation").alias("precipitation_total"),
    )


def approx_distinct_locations(landed: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per source and UTC month of run, an estimate of the distinct locations
    with a document (HyperLogLog++, relative standard deviation ``rsd``)."""
    docs = landed.where((F.col("status") == 200) & F.col("body").isNotNull())
    month = F.trunc(times.run_day(F.col("run_stamp")), "month")
    return docs.groupBy("source", month.alias("month")).agg(
        F.approx_count_distinct("location_id", rsd).alias("locations")
    )


def approx_pm25_quantiles(hourly: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per location, the exact count and approximate median and 95th
    percentile of hourly pm2_5 (values present in the input; rank error at
    most n/accuracy)."""
    values = hourly.where(F.col("pm2_5").isNotNull() & ~F.isnan(F.col("pm2_5")))
    agg = values.groupBy("location_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("pm2_5", [0.5, 0.95], accuracy).alias("_q"),
    )
    return agg.select("location_id", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95"))


def busiest_locations(landed: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` locations with the most landed rows and their counts.

    Counts come from a partially aggregated ``groupBy`` (exact, one row per
    location after the map-side combine) and the top ``k`` from a
    distributed take-ordered; exact counts satisfy any approximation bound."""
    counts = landed.groupBy("location_id").agg(F.count(F.lit(1)).alias("rows"))
    return counts.orderBy(F.col("rows").desc(), F.col("location_id").asc()).limit(k)


def exceedance_hours(hourly: DataFrame, limit: float = DEFAULT_LIMIT) -> DataFrame:
    """Per location and local day of the latest air backfill: hourly
    readings, readings with pm2_5 (not null, not NaN) and those strictly
    above ``limit``, so short episodes hidden by a daily mean show."""
    value = F.nanvl(F.col("pm2_5"), F.lit(None).cast("double"))
    return hourly.where(F.col("date").isNotNull()).groupBy("location_id", "date").agg(
        F.count(F.lit(1)).alias("hours"),
        F.count(value).alias("measured_hours"),
        F.count(F.when(value > F.lit(limit), 1)).alias("exceedance_hours"),
    )


def weather_correlation(history: DataFrame) -> DataFrame:
    """Per location, the Pearson correlation of each pollutant's daily mean with
    each weather column, over the days that have both.  It is null when there
    are fewer than two such days or a column never changes."""
    pairs = F.explode(F.array(*[
        F.struct(F.lit(p).alias("pollutant"), F.lit(w).alias("weather"), F.col(p).alias("a"), F.col(w).alias("b"))
        for p in DAILY_AIR_COLUMNS for w, _ in WEATHER_HISTORY_NAMES
    ]))
    rows = history.select("location_id", pairs.alias("p")).select("location_id", "p.*")
    both = ~F.isnan("a") & ~F.isnan("b") & F.col("a").isNotNull() & F.col("b").isNotNull()
    a, b = F.when(both, F.col("a")), F.when(both, F.col("b"))
    varied = (F.min(a) < F.max(a)) & (F.min(b) < F.max(b))
    # ``corr`` fails on a constant column.  Rounding can carry a perfect
    # correlation just past one.
    ratio = F.try_divide(F.covar_pop(a, b), F.stddev_pop(a) * F.stddev_pop(b))
    correlation = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), ratio))
    return rows.groupBy("location_id", "pollutant", "weather").agg(
        F.count(a).alias("days"), F.when(varied, correlation).alias("correlation")
    )


SECTORS = ["N", "NE", "E", "SE", "S", "SW", "W", "NW"]


def pollution_by_wind(readings: DataFrame, limit: float = DEFAULT_LIMIT) -> DataFrame:
    """Per location and wind sector, air readings (``pm25``, ``winddirection``),
    those with pm25 strictly above ``limit``, their share and the mean level."""
    # Sectors are 45 degrees wide around their direction, so north begins at 337.5.
    number = F.floor((F.pmod("winddirection", F.lit(360)) + 22.5) / 45) % len(SECTORS)
    rows = readings.where(~F.isnan("pm25") & F.col("pm25").isNotNull() & F.col("winddirection").isNotNull())
    sector = F.element_at(F.lit(SECTORS), (number + 1).cast("int"))
    high = F.count_if(F.col("pm25") > limit)
    return rows.groupBy("location_id", sector.alias("sector")).agg(
        F.count(F.lit(1)).alias("readings"), high.alias("high"), (high / F.count(F.lit(1))).alias("share"), F.avg("pm25").alias("mean_pm25"))
