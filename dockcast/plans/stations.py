"""Per-station time series, built from the stored history and the station topic."""

from posixpath import join

from pyspark.sql import DataFrame, SparkSession

from dockcast.defaults import LOCAL_ZONE, MUNICIPALITY
from dockcast.maintenance.history import get_history_table, load_history, merge_messages
from dockcast.operators import demand, episodes, series
from dockcast.operators.messages import STATION_FEED, decode
from dockcast.operators.selections import filter_installed_in_municipality
from dockcast.operators.smoothing import smooth_occupancy
from dockcast.operators.updates import COUNT_COLUMNS, deduplicate_with_duplicate_stats
from dockcast.plans.inputs import load_hourly_weather, load_updates
from dockcast.sinks.exports import export_table
from dockcast.sources import tables
from dockcast.storage.scratch import resolve_work_folder
from dockcast.streaming import stations
from dockcast.streaming.runner import Run


def station_readings_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate readings to the latest version of each station update, with duplicate stats."""
    return deduplicate_with_duplicate_stats(tables.station_readings(spark, data_dir))


def station_history_merge(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge the station topic into the history table and return the table.

    If the table does not exist, it is first initialized from the stored readings.
    """
    table = get_history_table(
        join(resolve_work_folder(spark, "station-history", output), "table")
    )
    if not table.exists(spark):
        load_history(table, tables.station_readings(spark, data_dir))
    merge_messages(
        table, decode(tables.station_topic(data_dir).read(spark), STATION_FEED)
    )
    return table.read(spark)


def station_attribute_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the version history of each station's name, municipality and capacity."""
    versions = episodes.build_attribute_history(load_updates(spark, data_dir))
    return export_table(
        versions, resolve_work_folder(spark, "station-directory", output)
    )


def station_hourly_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each station's counts hourly, forward-filling gaps of less than three hours."""
    states = series.resample_hourly_states(load_updates(spark, data_dir))
    return states.select("stationcode", "hour_start", "duedate", *COUNT_COLUMNS)


def network_hourly_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum docked bikes per municipality at the start of each hour, counting each station once."""
    return series.compute_network_stock(load_updates(spark, data_dir))


def station_daily_flows(
    spark: SparkSession, data_dir: str, zone: str = LOCAL_ZONE
) -> DataFrame:
    """Infer each station's daily departures and arrivals from changes in its bike count."""
    return series.compute_daily_flows(load_updates(spark, data_dir), zone=zone)


def station_weekly_profile(
    spark: SparkSession, data_dir: str, zone: str = LOCAL_ZONE
) -> DataFrame:
    """Compute typical occupancy and stockout probability per station, local weekday and hour."""
    return series.build_weekly_profile(load_updates(spark, data_dir), zone)


def station_service_time(
    spark: SparkSession, data_dir: str, zone: str = LOCAL_ZONE
) -> DataFrame:
    """Compute the seconds each station was empty, full or out of service per local day."""
    return series.compute_service_time(load_updates(spark, data_dir), zone=zone)


def station_unmet_demand(
    spark: SparkSession, data_dir: str, zone: str = LOCAL_ZONE
) -> DataFrame:
    """Estimate the rides each station loses while empty, in wet and dry weather."""
    updates = load_updates(spark, data_dir)
    hourly_weather = load_hourly_weather(spark, data_dir)
    return demand.estimate_unmet_demand(updates, hourly_weather, zone=zone)


def station_target_stock(
    spark: SparkSession, data_dir: str, zone: str = LOCAL_ZONE
) -> DataFrame:
    """Compute the nightly stock level that would have minimized each station's unmet demand."""
    return demand.compute_target_stock(load_updates(spark, data_dir), zone=zone)


def station_empty_full_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the periods in which a station had no bikes or no free docks."""
    return episodes.find_empty_full_episodes(load_updates(spark, data_dir))


def station_occupancy_smoothing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exponentially smooth each station's occupancy with a half-life of one hour."""
    return smooth_occupancy(load_updates(spark, data_dir))


def emptiest_stations_daily(
    spark: SparkSession,
    data_dir: str,
    municipality: str = MUNICIPALITY,
    count: int = 10,
    zone: str = LOCAL_ZONE,
) -> DataFrame:
    """Return each day's top installed stations by number of hours without bikes."""
    installed = filter_installed_in_municipality(
        load_updates(spark, data_dir), municipality
    )
    return series.rank_emptiest_stations(installed, count, zone)


def stream_station_latest_state(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain and return a table of each station's latest bike and dock counts from the topic."""
    folder = resolve_work_folder(spark, "station-states", output)
    topic = tables.station_topic(data_dir)
    table_path = join(folder, "table")
    stations.start_latest_state(
        spark, topic, table_path, Run.inside(folder)
    ).awaitTermination()
    return stations.get_latest_state_table(table_path).read(spark)


def stream_station_alerts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Log an alert when a station runs out of bikes or docks, or recovers; return the log."""
    folder = resolve_work_folder(spark, "station-alerts", output)
    topic = tables.station_topic(data_dir)
    log_path = join(folder, "log")
    stations.start_alerts(spark, topic, log_path, Run.inside(folder)).awaitTermination()
    return stations.get_alert_log(log_path).read(spark).drop("batch")


def stream_station_sessions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain and return a table of each station's activity sessions on the topic."""
    folder = resolve_work_folder(spark, "station-sessions", output)
    topic = tables.station_topic(data_dir)
    table_path = join(folder, "table")
    stations.start_sessions(
        spark, topic, table_path, Run.inside(folder)
    ).awaitTermination()
    return stations.get_sessions_table(table_path).read(spark)
