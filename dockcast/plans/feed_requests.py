"""Apply the station feed's query options (filter, sort, limit and facets) to stored data."""

from pyspark.sql import DataFrame, SparkSession

from dockcast.defaults import FEED_PAGE_SIZE, LOCAL_ZONE, MUNICIPALITY
from dockcast.operators import selections
from dockcast.operators.snapshots import get_latest_records_per_response
from dockcast.operators.updates import COUNT_COLUMNS
from dockcast.sources import tables

_ID_COLUMNS = ("reading_id", "stationcode", "duedate")


def installed_paris_readings(
    spark: SparkSession,
    data_dir: str,
    municipality: str = MUNICIPALITY,
    zone: str = LOCAL_ZONE,
) -> DataFrame:
    """Return readings for the municipality's installed stations, with local timestamps."""
    installed = selections.filter_installed_in_municipality(
        tables.station_readings(spark, data_dir), municipality
    )
    return selections.with_local_time(installed, zone).select(
        *_ID_COLUMNS, "local_time", "utc_offset_minutes", *COUNT_COLUMNS
    )


def newest_readings(
    spark: SparkSession,
    data_dir: str,
    municipality: str = MUNICIPALITY,
    count: int = FEED_PAGE_SIZE,
) -> DataFrame:
    """Return the most recently updated readings for the municipality's installed stations."""
    installed = selections.filter_installed_in_municipality(
        tables.station_readings(spark, data_dir), municipality
    )
    return selections.get_latest_readings(
        installed.select(*_ID_COLUMNS, *COUNT_COLUMNS), count
    )


def newest_records_per_snapshot(
    spark: SparkSession,
    data_dir: str,
    municipality: str = MUNICIPALITY,
    count: int = FEED_PAGE_SIZE,
) -> DataFrame:
    """Return each raw response's latest records for the municipality's installed stations."""
    return get_latest_records_per_response(
        tables.station_responses(spark, data_dir), municipality, count
    )


def station_facet_counts(
    spark: SparkSession, data_dir: str, zone: str = LOCAL_ZONE
) -> DataFrame:
    """Count station readings by facet: name, flag, municipality and local day."""
    return selections.count_by_facet(
        tables.station_readings(spark, data_dir), zone=zone
    )
