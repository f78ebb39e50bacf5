"""Dashboard tables that relate bike availability to weather."""

from pyspark.sql import DataFrame, SparkSession

from dockcast.defaults import LOCAL_ZONE, MUNICIPALITY
from dockcast.functions.measures import in_municipality
from dockcast.operators import availability
from dockcast.operators.sketches import estimate_bike_quantiles_by_temperature
from dockcast.plans.inputs import load_hourly_weather, load_updates
from dockcast.sinks.exports import export_table
from dockcast.sources import tables
from dockcast.storage.scratch import resolve_work_folder


def availability_by_weather_band(
    spark: SparkSession, data_dir: str, municipality: str = MUNICIPALITY
) -> DataFrame:
    """Aggregate bike availability by temperature, wind and humidity band."""
    updates = load_updates(spark, data_dir, municipality)
    return availability.aggregate_by_weather_band(
        updates, load_hourly_weather(spark, data_dir)
    )


def availability_by_sky(
    spark: SparkSession, data_dir: str, municipality: str = MUNICIPALITY
) -> DataFrame:
    """Aggregate bike availability and the share of electric bikes by sky condition."""
    updates = load_updates(spark, data_dir, municipality)
    return availability.aggregate_by_sky(updates, load_hourly_weather(spark, data_dir))


def approx_bike_quantiles_by_temperature(
    spark: SparkSession, data_dir: str, municipality: str = MUNICIPALITY
) -> DataFrame:
    """Estimate quantiles of available bikes per temperature band, including duplicate readings."""
    readings = tables.station_readings(spark, data_dir).filter(
        in_municipality(municipality)
    )
    return estimate_bike_quantiles_by_temperature(
        readings, load_hourly_weather(spark, data_dir)
    )


def usage_by_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate bike usage, inferred from decreases in counts, by temperature band and rain."""
    updates = load_updates(spark, data_dir)
    return availability.compute_usage_by_rain_and_temperature(
        updates, load_hourly_weather(spark, data_dir)
    )


def rain_onset_response(
    spark: SparkSession, data_dir: str, zone: str = LOCAL_ZONE
) -> DataFrame:
    """Measure the change in bike usage in the hours around the onset of rain or snow."""
    updates = load_updates(spark, data_dir)
    return availability.compute_usage_around_rain(
        updates, load_hourly_weather(spark, data_dir), zone=zone
    )


def availability_cube(
    spark: SparkSession,
    data_dir: str,
    zone: str = LOCAL_ZONE,
    output: str | None = None,
    file_format: str = "parquet",
) -> DataFrame:
    """Export availability by municipality, local day and sky condition, with all subtotals."""
    cube = availability.cube(
        load_updates(spark, data_dir), load_hourly_weather(spark, data_dir), zone
    )
    return export_table(
        cube, resolve_work_folder(spark, "cube", output), file_format=file_format
    )


def daily_dashboard_table(
    spark: SparkSession,
    data_dir: str,
    municipality: str = MUNICIPALITY,
    zone: str = LOCAL_ZONE,
    output: str | None = None,
    file_format: str = "parquet",
) -> DataFrame:
    """Export a summary of bike availability and weather, with one row per local day."""
    updates = load_updates(spark, data_dir, municipality)
    daily_summary = availability.build_daily_summary(
        updates, load_hourly_weather(spark, data_dir), zone
    )
    return export_table(
        daily_summary,
        resolve_work_folder(spark, "daily-table", output),
        file_format=file_format,
    )


def dashboard_weather_sample(
    spark: SparkSession,
    data_dir: str,
    municipality: str = MUNICIPALITY,
    count: int = 200,
) -> DataFrame:
    """Return a weighted sample of ``count`` updates per sky condition, so rare ones are covered."""
    updates = load_updates(spark, data_dir, municipality)
    return availability.sample_by_sky(
        updates, load_hourly_weather(spark, data_dir), count
    )
