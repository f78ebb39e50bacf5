"""Deduplicate polled readings to one row per station update and one per hour of weather.

Both feeds are polled far more often than they change, and a later poll may correct an earlier
one. Most analyses therefore start from the last row received for each key.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockcast.functions.times import hour_start
from dockcast.operators.ordered import get_first_per_key, latest_arrival_order
from dockcast.schemas import BIKES, DOCKS

# The timestamp comes first so that most sort comparisons are resolved by the first column alone.
UPDATE_KEY = ("duedate", "stationcode")
COUNT_COLUMNS = (BIKES, DOCKS, "capacity")


def deduplicate_station_readings(
    readings: DataFrame, predicate: Column | None = None, id_column: str = "reading_id"
) -> DataFrame:
    """Return the last row received per station and ``duedate``, if it satisfies ``predicate``.

    The filter must be applied after deduplication, since a correction may stop an update from
    matching. The predicate is still evaluated beforehand, so only its result needs to be shuffled.
    """
    valid = readings.filter(F.isnotnull("duedate") & F.isnotnull("stationcode"))
    if predicate is None:
        return get_first_per_key(valid, UPDATE_KEY, latest_arrival_order(id_column))
    flagged = valid.withColumn("selected", predicate)
    return (
        deduplicate_station_readings(flagged, id_column=id_column)
        .filter("selected")
        .drop("selected")
    )


def deduplicate_with_duplicate_stats(readings: DataFrame) -> DataFrame:
    """Return each update's latest counts, number of copies and whether its bike counts conflict."""
    value_columns = ("reading_id", *COUNT_COLUMNS)
    return (
        readings.filter(F.isnotnull("duedate") & F.isnotnull("stationcode"))
        .groupBy(*UPDATE_KEY)
        .agg(
            F.max(F.struct("received_at", *value_columns)).alias("last"),
            F.count("*").alias("copies"),
            F.min("received_at").alias("first_received_at"),
            F.coalesce(F.min(BIKES) < F.max(BIKES), F.lit(False)).alias("conflicting"),
        )
        .select(
            "stationcode",
            "duedate",
            *(f"last.{name}" for name in value_columns),
            "copies",
            "first_received_at",
            "conflicting",
        )
    )


def deduplicate_weather_observations(weather: DataFrame) -> DataFrame:
    """Return the last weather row received for each observation time."""
    valid = weather.filter(F.isnotnull("date"))
    return get_first_per_key(valid, ["date"], latest_arrival_order("observation_id"))


def get_hourly_weather(weather: DataFrame) -> DataFrame:
    """Return the last weather row received for each UTC hour, keyed by ``hour_start``."""
    valid = weather.filter(F.isnotnull("date")).withColumn(
        "hour_start", hour_start("date")
    )
    return get_first_per_key(
        valid, ["hour_start"], latest_arrival_order("observation_id")
    ).select("hour_start", "observation_id", "temperature", "wind", "humidity", "sky")
