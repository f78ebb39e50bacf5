"""The station feed's query options, implemented over the stored history."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dockcast.defaults import FEED_PAGE_SIZE, LOCAL_ZONE, MUNICIPALITY
from dockcast.functions.measures import in_municipality, is_installed
from dockcast.functions.times import (
    format_local_timestamp,
    local_day,
    utc_offset_minutes,
)
from dockcast.schemas import COMMUNE, FLAGS

FACETS = ("name", *FLAGS, COMMUNE, "duedate")


def filter_installed_in_municipality(
    readings_df: DataFrame, municipality: str = MUNICIPALITY
) -> DataFrame:
    """Filter readings to installed stations in the given municipality."""
    return readings_df.filter(in_municipality(municipality) & is_installed())


def with_local_time(readings_df: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """Add ``local_time`` (``duedate`` in the given time zone) and ``utc_offset_minutes``."""
    return readings_df.withColumns(
        {
            "local_time": format_local_timestamp("duedate", zone),
            "utc_offset_minutes": utc_offset_minutes("duedate", zone),
        }
    )


def get_latest_readings(readings_df: DataFrame, n: int = FEED_PAGE_SIZE) -> DataFrame:
    """Return the ``n`` most recently updated readings, with a 1-based row number in ``place``.

    Ties are broken by ascending station code, then reading ID. Each task emits only its local top
    ``n`` rows, and row numbers are assigned after the global limit.
    """
    order_by = [F.desc("duedate"), F.asc_nulls_last("stationcode"), F.asc("reading_id")]
    latest_df = readings_df.filter(F.isnotnull("duedate")).orderBy(*order_by).limit(n)
    return latest_df.select(
        F.row_number().over(Window.orderBy(*order_by)).alias("place"), "*"
    )


def count_by_facet(
    readings_df: DataFrame, facets: Sequence[str] = FACETS, zone: str = LOCAL_ZONE
) -> DataFrame:
    """Count readings per non-null facet value in one scan. ``duedate`` is grouped by local day."""
    facet_columns = [
        (local_day(name, zone) if name == "duedate" else F.col(name))
        .cast("string")
        .alias(name)
        for name in facets
    ]
    return (
        readings_df.select(*facet_columns)
        .unpivot([], list(facets), "facet", "facet_value")
        .groupBy("facet", "facet_value")
        .agg(F.count("*").alias("readings"))
        .filter(F.isnotnull("facet_value"))
    )
