"""Readers for the six tables in a data folder, each a ``<name>.parquet`` file or folder."""

import posixpath

from pyspark.sql import DataFrame, SparkSession

from dockcast.schemas import STATION_READING, WEATHER_READING
from dockcast.sources.responses import read_responses
from dockcast.sources.topics import FolderTopic


def _table_path(data_dir: str, table_name: str) -> str:
    return posixpath.join(data_dir, f"{table_name}.parquet")


def station_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the station history, including duplicates from repeated polls."""
    return spark.read.schema(STATION_READING).parquet(
        _table_path(data_dir, "station_readings")
    )


def weather_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the weather observations, which apply to all municipalities."""
    return spark.read.schema(WEATHER_READING).parquet(
        _table_path(data_dir, "weather_readings")
    )


def station_responses(
    spark: SparkSession, data_dir: str, streaming: bool = False
) -> DataFrame:
    """Read the landed API responses of the station feed."""
    return read_responses(
        spark, _table_path(data_dir, "station_snapshots"), streaming=streaming
    )


def weather_responses(
    spark: SparkSession, data_dir: str, streaming: bool = False
) -> DataFrame:
    """Read the landed API responses of the weather feed."""
    return read_responses(
        spark, _table_path(data_dir, "weather_snapshots"), streaming=streaming
    )


def station_topic(data_dir: str) -> FolderTopic:
    """Return a file-backed topic of the captured station messages."""
    return FolderTopic(_table_path(data_dir, "station_messages"))


def weather_topic(data_dir: str) -> FolderTopic:
    """Return a file-backed topic of the captured weather messages."""
    return FolderTopic(_table_path(data_dir, "weather_messages"))
