"""Learning from clean trips: a fare model and an hourly demand forecast.

Both run on Spark: the fare model is a Spark ML pipeline trained with
distributed L-BFGS, and the forecast is a seasonal average computed with
group-bys over the hourly history, so neither pulls trips to the driver.
"""

from __future__ import annotations

import math
from datetime import date

from pyspark.ml import Pipeline
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Share of trips held out for evaluation (chosen by a hash of the message key).
TEST_SHARE = 0.2
#: Weeks after which an hour's history counts half as much in the forecast.
HALF_LIFE_WEEKS = 4


def fare_features(trips: DataFrame) -> DataFrame:
    """Model inputs: distance, squashed duration, cyclic hour and locations."""
    duration = F.col("trip_duration_mins").cast("double")
    # Nearly linear for ordinary trips and levelling off beyond, without a cut-off;
    # durations below zero, which are clock errors, stay close to zero.
    minutes = F.when(duration >= 0, 1 + duration / (1 + duration / 300)).otherwise(F.exp(duration))
    angle = F.col("pickup_hour") * (2 * math.pi / 24)
    return trips.select(
        "partition_id", "msg_offset",
        F.col("fare_amount").cast("double").alias("label"),
        F.col("trip_distance").cast("double").alias("distance"),
        minutes.alias("minutes"), F.sin(angle).alias("hour_sin"), F.cos(angle).alias("hour_cos"),
        F.col("pickup_location").cast("int").cast("string").alias("pickup_zone"),
        F.col("dropoff_location").cast("int").cast("string").alias("dropoff_zone"),
        (F.abs(F.xxhash64("partition_id", "msg_offset")) % 1000 < TEST_SHARE * 1000).alias("held_out"))


def fare_pipeline() -> Pipeline:
    """Location one-hot encodings plus numeric features into a linear model."""
    index = StringIndexer(inputCols=["pickup_zone", "dropoff_zone"],
                          outputCols=["pickup_idx", "dropoff_idx"], handleInvalid="keep")
    onehot = OneHotEncoder(inputCols=["pickup_idx", "dropoff_idx"],
                           outputCols=["pickup_vec", "dropoff_vec"], handleInvalid="keep")
    assemble = VectorAssembler(inputCols=["distance", "minutes", "hour_sin", "hour_cos",
                                          "pickup_vec", "dropoff_vec"], outputCol="features")
    model = LinearRegression(featuresCol="features", labelCol="label", regParam=0.01,
                             elasticNetParam=0.0, maxIter=50)
    return Pipeline(stages=[index, onehot, assemble, model])


def train_fare_model(trips: DataFrame):
    """Fit the fare model on the trips not held out; returns (model, features)."""
    features = fare_features(trips).persist()
    model = fare_pipeline().fit(features.where(~F.col("held_out")))
    return model, features


def evaluate_fare_model(model, features: DataFrame) -> DataFrame:
    """Held-out accuracy against always predicting the training mean."""
    spark = features.sparkSession
    train = features.where(~F.col("held_out"))
    test = model.transform(features.where(F.col("held_out")))
    mean = train.agg(F.avg("label")).first()[0]
    ev = RegressionEvaluator(labelCol="label", predictionCol="prediction")
    baseline = test.select(F.sqrt(F.avg((F.col("label") - F.lit(mean)) ** 2))).first()[0]
    row = (train.count(), test.count(), ev.evaluate(test, {ev.metricName: "rmse"}),
           ev.evaluate(test, {ev.metricName: "mae"}), ev.evaluate(test, {ev.metricName: "r2"}),
           baseline)
    return spark.createDataFrame(
        [row], "train_trips bigint, test_trips bigint, rmse double, mae double, r2 double, "
               "baseline_rmse double")


def hourly_history(log_hourly: DataFrame, stored_latest: DataFrame) -> DataFrame:
    """Trips per date and hour: the log's counts, completed by stored hours it lacks."""
    fresh = log_hourly.select("pickup_date", "pickup_hour", "trip_count")
    older = (stored_latest.select("pickup_date", "pickup_hour", "trip_count")
             .join(fresh, ["pickup_date", "pickup_hour"], "left_anti"))
    return fresh.unionByName(older)


def seasonal_forecast(history: DataFrame, origin: date | None, days: int = 7) -> DataFrame:
    """Forecast each hour of the ``days`` days after ``origin``.

    A forecast is the mean count of the same weekday and hour over the whole
    history up to ``origin``, an hour without trips counting as zero.  Recent
    weeks weigh more: a week's weight halves every ``HALF_LIFE_WEEKS``, so
    stray pickups of long ago hardly matter.  Without an origin or history the
    result is empty.
    """
    spark = history.sparkSession
    past = history.where(F.col("pickup_date") <= F.lit(origin))
    start = past.agg(F.min("pickup_date")).first()[0]
    if start is None:
        return spark.createDataFrame([], "forecast_date date, pickup_hour int, "
                                         "weekday int, predicted_trips double, history_days bigint")

    def weight(day: str) -> Column:
        weeks = F.floor(F.date_diff(F.lit(origin), F.col(day)) / 7)
        return F.pow(F.lit(0.5), weeks / HALF_LIFE_WEEKS)

    days_per_weekday = (spark.range((origin - start).days + 1)
                        .select(F.date_add(F.lit(start), F.col("id").cast("int")).alias("d"))
                        .groupBy((F.weekday("d") + 1).alias("weekday"))
                        .agg(F.count(F.lit(1)).alias("history_days"), F.sum(weight("d")).alias("weights")))
    sums = (past.withColumn("weekday", F.weekday("pickup_date") + 1)
            .groupBy("weekday", "pickup_hour").agg(F.sum(F.col("trip_count") * weight("pickup_date")).alias("total")))
    slot = F.col("id").cast("int")
    targets = (spark.range(days * 24)
               .select(F.date_add(F.lit(origin), F.floor(slot / 24).cast("int") + 1)
                       .alias("forecast_date"), (slot % 24).alias("pickup_hour"))
               .withColumn("weekday", F.weekday("forecast_date") + 1))
    return (targets.join(days_per_weekday, "weekday", "left")
            .join(sums, ["weekday", "pickup_hour"], "left")
            .select("forecast_date", "pickup_hour", "weekday",
                    F.coalesce(F.col("total") / F.col("weights"), F.lit(0.0)).alias("predicted_trips"),
                    F.coalesce("history_days", F.lit(0)).alias("history_days")))
