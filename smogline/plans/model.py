"""Learning a location's daily fine particulate level from the day's weather.

A linear model over the daily history: how far a day's level is from the
location's usual one follows from how far its weather (maximum and minimum
temperature, precipitation) and season (month as sine and cosine) are from the
usual.  This gives the same model as one constant per location, but it stays
small for any number of locations.  It is trained with Spark ML on a
deterministic split of the days, so that held-out accuracy can be measured on
days the model never saw.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smogline.session import shared_dir

FEATURES = ["temp_max", "temp_min", "precipitation", "season_sin", "season_cos"]


def model_rows(history: DataFrame, held_out_share: float = 0.2) -> DataFrame:
    """Training rows: days with pm2_5 and complete weather, features, and a
    ``held_out`` flag from a hash of location and date."""
    month = F.month(F.col("date")).cast("double")
    rows = history.where(
        F.col("pm2_5").isNotNull() & F.col("temp_max").isNotNull() & F.col("temp_min").isNotNull()
        & F.col("precipitation").isNotNull()
    ).select(
        "location_id",
        "date",
        "pm2_5",
        "temp_max",
        "temp_min",
        "precipitation",
        F.sin(month * F.lit(2 * math.pi / 12)).alias("season_sin"),
        F.cos(month * F.lit(2 * math.pi / 12)).alias("season_cos"),
    )
    bucket = F.pmod(F.xxhash64("location_id", "date"), F.lit(1000))
    return rows.withColumn("held_out", bucket < F.lit(int(held_out_share * 1000)))


def pm25_weather_model(history: DataFrame, held_out_share: float = 0.2) -> DataFrame:
    """Predictions for every usable day of the daily history from a model
    trained on the days not held out.  A location without training days counts as
    an average one; without any training day there are no predictions.

    Columns: location_id, date, pm2_5, prediction, held_out."""
    from pyspark.ml import Pipeline
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.regression import LinearRegression

    shared_dir(history.sparkSession)
    columns = ["location_id", "date", "pm2_5", "prediction", "held_out"]
    # Kept, as training and scoring read the rows several times.
    rows = model_rows(history, held_out_share).checkpoint()
    training = rows.where(~F.col("held_out"))
    means = [F.avg(c).alias(f"usual_{c}") for c in ["pm2_5", *FEATURES]]
    overall = training.agg(*means).first().asDict()
    if overall["usual_pm2_5"] is None:
        return rows.withColumn("prediction", F.lit(None).cast("double")).select(columns)
    rows = rows.join(training.groupBy("location_id").agg(*means), "location_id", "left").fillna(overall)
    compared = rows.select("location_id", "date", "pm2_5", "held_out", "usual_pm2_5", *[
        (F.col(c) - F.col(f"usual_{c}")).alias(f"{c}_change") for c in ["pm2_5", *FEATURES]])
    assembler = VectorAssembler(inputCols=[f"{c}_change" for c in FEATURES], outputCol="features")
    regression = LinearRegression(featuresCol="features", labelCol="pm2_5_change", predictionCol="change", regParam=0.01)
    fitted = Pipeline(stages=[assembler, regression]).fit(compared.where(~F.col("held_out")))
    return fitted.transform(compared).withColumn("prediction", F.col("usual_pm2_5") + F.col("change")).select(columns)


def held_out_accuracy(predictions: DataFrame) -> DataFrame:
    """Root mean squared error of the model and of the mean-of-training
    baseline on the held-out days, in one aggregation.

    The baseline error uses E[(m - y)^2] = E[y^2] - 2 m E[y] + m^2 over the
    held-out days, with m the training mean."""
    y = F.col("pm2_5")
    test = F.col("held_out")
    agg = predictions.agg(
        F.count(F.when(test, 1)).alias("days"),
        F.sqrt(F.avg(F.when(test, (F.col("prediction") - y) ** 2))).alias("rmse"),
        F.avg(F.when(~test, y)).alias("_m"),
        F.avg(F.when(test, y)).alias("_ey"),
        F.avg(F.when(test, y * y)).alias("_ey2"),
    )
    m = F.col("_m")
    baseline = F.sqrt(F.greatest(F.col("_ey2") - 2 * m * F.col("_ey") + m * m, F.lit(0.0)))
    return agg.select("days", "rmse", baseline.alias("baseline_rmse"))
