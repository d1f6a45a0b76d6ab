"""Reports on the station feed: how often it accompanies the air feed, and how
far its forecasts can be trusted."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smogline.functions import times
from smogline.sources.landed import answered, distinct_requests, documents, is_valid_json


def station_coverage(landed: DataFrame) -> DataFrame:
    """Per location and UTC month, the current air runs and the share of them
    with a usable station document in the same clock hour."""
    feeds = answered(landed.where(F.col("source").isin("air_current", "station")))
    usable = feeds.where(is_valid_json(F.col("body"))).select("source", "run_stamp", "location_id", "start_date")
    # Runs meet in their clock hour, so two aggregations replace a join.
    by_hour = distinct_requests(usable).groupBy(
        "location_id", F.substring("run_stamp", 1, len("yyyy-MM-dd_HH")).alias("_hour"),
        F.trunc(times.run_day(F.col("run_stamp")), "month").alias("month"),
    ).agg(
        F.count_if(F.col("source") == "air_current").alias("_runs"),
        F.bool_or(F.col("source") == "station").alias("_station"),
    )
    return by_hour.where(F.col("_runs") > 0).groupBy("location_id", "month").agg(
        F.sum("_runs").alias("runs"),
        F.sum(F.when(F.col("_station"), F.col("_runs")).otherwise(0)).alias("with_station"),
    ).withColumn("share", F.col("with_station") / F.col("runs"))


def station_forecast_accuracy(landed: DataFrame) -> DataFrame:
    """Per location, pollutant and days ahead, the forecasts of the station
    documents against the mean level that the station reported for that day."""
    iso = F.col("doc.data.time.iso")
    docs = documents(landed, "station").where(iso.isNotNull()).select(
        "location_id", F.substring(iso, 1, 10).try_cast("date").alias("_day"), F.col("doc.data").alias("_data")
    )

    def number(text: Column) -> Column:
        return F.nanvl(text.try_cast("double"), F.lit(None).cast("double"))

    observed = (
        docs.select("location_id", F.col("_day").alias("day"), F.explode("_data.iaqi").alias("pollutant", "_v"))
        .groupBy("location_id", "pollutant", "day").agg(F.avg(number(F.col("_v.v"))).alias("_level"))
        .where(F.col("_level").isNotNull())
    )
    forecasts = (
        docs.select("location_id", "_day", F.explode("_data.forecast.daily").alias("pollutant", "_days"))
        .select("location_id", "_day", "pollutant", F.explode("_days").alias("_f"))
        .select("location_id", "pollutant", F.col("_f.day").try_cast("date").alias("day"), "_day",
                number(F.col("_f.avg")).alias("_avg"))
        .withColumn("days_ahead", F.date_diff("day", "_day"))
        .where((F.col("days_ahead") >= 1) & F.col("_avg").isNotNull())
    )
    return forecasts.join(observed, ["location_id", "pollutant", "day"]).groupBy(
        "location_id", "pollutant", "days_ahead"
    ).agg(
        F.count(F.lit(1)).alias("forecasts"),
        F.avg("_avg").alias("forecast_mean"),
        F.avg("_level").alias("observed_mean"),
        F.avg(F.abs(F.col("_avg") - F.col("_level"))).alias("mean_abs_error"),
    )
