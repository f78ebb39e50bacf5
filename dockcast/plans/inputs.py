"""Loaders for the two inputs shared by most plans."""

from pyspark.sql import DataFrame, SparkSession

from dockcast.functions.measures import in_municipality
from dockcast.operators.updates import get_hourly_weather, deduplicate_station_readings
from dockcast.sources import tables


def load_updates(
    spark: SparkSession, data_dir: str, municipality: str | None = None
) -> DataFrame:
    """Load deduplicated station updates, optionally filtered to one municipality."""
    predicate = None if municipality is None else in_municipality(municipality)
    return deduplicate_station_readings(
        tables.station_readings(spark, data_dir), predicate
    )


def load_hourly_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the last weather reading received for each hour."""
    return get_hourly_weather(tables.weather_readings(spark, data_dir))
