"""Forecast hourly bike usage with weather features, alongside a time-of-day baseline."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dockcast.defaults import VALID_WEATHER_RANGES, LOCAL_ZONE
from dockcast.functions.times import local_hour, is_local_weekend
from dockcast.models.scoring import (
    WEATHER_INPUTS,
    Ranges,
    fit_ridge_regression,
    with_weather_inputs,
)
from dockcast.operators.series import compute_hourly_usage
from dockcast.storage.scratch import materialize

# Prior weight, in days, for shrinking weekday and weekend means towards the all-week mean.
_PRIOR_DAYS = 3


def predict_usage(
    updates: DataFrame,
    hourly_weather: DataFrame,
    cutoff: datetime,
    zone: str = LOCAL_ZONE,
    valid_ranges: Ranges = VALID_WEATHER_RANGES,
) -> DataFrame:
    """Return actual and forecast departures per station for each hour from ``cutoff`` onwards.

    ``baseline`` is the training mean for the same local hour. ``predicted`` also distinguishes
    weekdays from weekends and scales that seasonal mean by the weather.
    """
    rate = F.col("usage_rate")
    is_training = F.col("hour_start") < cutoff
    training_rate = F.when(is_training, rate)
    hour_window = Window.partitionBy("local_hour")
    seasonal_window = Window.partitionBy("local_hour", "weekend")
    seasonal_sum = F.coalesce(F.sum(training_rate).over(seasonal_window), F.lit(0.0))
    seasonal_mean = (seasonal_sum + _PRIOR_DAYS * F.col("baseline")) / (
        F.count(training_rate).over(seasonal_window) + _PRIOR_DAYS
    )
    usage = (
        compute_hourly_usage(updates)
        .select(
            "hour_start",
            (F.col("departures") / F.col("stations")).alias("usage_rate"),
            local_hour("hour_start", zone).alias("local_hour"),
            is_local_weekend("hour_start", zone).alias("weekend"),
        )
        .withColumn("baseline", F.avg(training_rate).over(hour_window))
        .withColumn("rhythm", seasonal_mean)
    )
    usage = materialize(
        with_weather_inputs(usage, hourly_weather, cutoff, valid_ranges)
    )
    usage = usage.fillna(usage.agg(F.avg(training_rate)).first()[0] or 0.0, ["rhythm"])

    expected = F.col("rhythm")
    features = [expected * F.col(name) for name in WEATHER_INPUTS]
    predicted = expected + fit_ridge_regression(
        usage.filter(is_training), features, rate - expected, ridge=0.01
    )
    return usage.filter(~is_training).select(
        "hour_start",
        "usage_rate",
        "baseline",
        F.greatest(predicted, F.lit(0.0)).alias("predicted"),
    )
