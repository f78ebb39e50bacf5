"""Models trained on historical data: station clusters and forecasts with a time-based holdout."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from dockcast.defaults import LOCAL_ZONE, STUDY_CUTOFF
from dockcast.models.clusters import cluster_profiles, build_daily_profiles
from dockcast.models.station_forecast import (
    build_forecast_examples,
    predict_bikes,
    predict_empty_risk,
)
from dockcast.models.usage_forecast import predict_usage
from dockcast.plans.inputs import load_hourly_weather, load_updates


def station_profile_clusters(
    spark: SparkSession, data_dir: str, count: int = 4, zone: str = LOCAL_ZONE
) -> DataFrame:
    """Cluster stations by daily profile, e.g. into residential and office areas."""
    return cluster_profiles(
        build_daily_profiles(load_updates(spark, data_dir), zone), count
    )


def availability_forecast(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = STUDY_CUTOFF,
    zone: str = LOCAL_ZONE,
) -> DataFrame:
    """Predict each station's bike count three hours ahead, for every hour from ``cutoff`` on."""
    updates = load_updates(spark, data_dir)
    hourly_weather = load_hourly_weather(spark, data_dir)
    return predict_bikes(
        build_forecast_examples(updates, hourly_weather, cutoff, zone=zone)
    )


def empty_station_risk(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = STUDY_CUTOFF,
    zone: str = LOCAL_ZONE,
) -> DataFrame:
    """Predict the probability that a station is empty in three hours, hourly from ``cutoff`` on."""
    updates = load_updates(spark, data_dir)
    hourly_weather = load_hourly_weather(spark, data_dir)
    return predict_empty_risk(
        build_forecast_examples(updates, hourly_weather, cutoff, zone=zone)
    )


def usage_forecast_from_weather(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = STUDY_CUTOFF,
    zone: str = LOCAL_ZONE,
) -> DataFrame:
    """Predict hourly bike usage from ``cutoff`` on, with and without weather features."""
    return predict_usage(
        load_updates(spark, data_dir),
        load_hourly_weather(spark, data_dir),
        cutoff,
        zone,
    )
