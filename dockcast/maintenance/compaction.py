"""Compact an append-only log of running bike totals to the latest row per key."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockcast.operators.windows import with_window_bounds
from dockcast.sinks.exports import export_table
from dockcast.sinks.result_log import ResultLog
from dockcast.streaming.bike_totals import TOTALS_SCHEMA

_KEY = ("window_start", "window_end", "date")


def compact_bike_totals(log_entries: DataFrame) -> DataFrame:
    """Return each total's latest and first value, number of ``versions`` and ``last_batch``.

    ``log_entries`` holds totals with the ``batch`` that logged them. Duplicate entries count once.
    """
    return (
        with_window_bounds(log_entries)
        .groupBy(*_KEY, "batch")
        .agg(F.max("num_bikes_available").alias("total"))
        .groupBy(*_KEY)
        .agg(
            F.max_by("total", "batch").alias("num_bikes_available"),
            F.min_by("total", "batch").alias("first_total"),
            F.count("*").alias("versions"),
            F.max("batch").alias("last_batch"),
        )
    )


def compact_log(spark: SparkSession, log_path: str, output_path: str) -> DataFrame:
    """Export a compacted copy of the JSON Lines log at ``log_path``, leaving the log unchanged."""
    return export_table(
        compact_bike_totals(ResultLog(log_path, TOTALS_SCHEMA).read(spark)), output_path
    )
