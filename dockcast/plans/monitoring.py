"""Feed health monitoring: failed polls, invalid readings, delays, duplicates and station faults."""

from posixpath import join

from pyspark.sql import DataFrame, SparkSession

from dockcast.defaults import MUNICIPALITY, PUBLISHED_POSITION
from dockcast.functions.measures import in_municipality
from dockcast.operators import quality, sketches
from dockcast.operators.drift import detect_schema_drift
from dockcast.operators.episodes import detect_feed_faults
from dockcast.operators.messages import STATION_FEED, WEATHER_FEED, decode
from dockcast.operators.snapshots import summarize_poll_health, flatten_station_records
from dockcast.plans.inputs import load_updates
from dockcast.sources import tables
from dockcast.storage.scratch import resolve_work_folder
from dockcast.streaming.combined import get_monitor_table, start_monitor
from dockcast.streaming.runner import Run


def snapshot_health(
    spark: SparkSession, data_dir: str, position: int = PUBLISHED_POSITION
) -> DataFrame:
    """Count failed, empty, too-short and successful polls per feed and day."""
    stations = tables.station_responses(spark, data_dir)
    return summarize_poll_health(
        stations, tables.weather_responses(spark, data_dir), position
    )


def station_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incomplete, invalid and inconsistent station readings per day."""
    return quality.count_daily_rule_violations(tables.station_readings(spark, data_dir))


def station_feed_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods when a station stopped reporting or its bike count stuck for a day or more."""
    return detect_feed_faults(load_updates(spark, data_dir))


def feed_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report present and missing message fields and their JSON types per topic and day."""
    station_drift = detect_schema_drift(
        tables.station_topic(data_dir).read(spark), STATION_FEED
    )
    return station_drift.union(
        detect_schema_drift(tables.weather_topic(data_dir).read(spark), WEATHER_FEED)
    )


def late_message_audit(
    spark: SparkSession, data_dir: str, municipality: str = MUNICIPALITY
) -> DataFrame:
    """Measure the lateness of out-of-order station messages per day."""
    messages = decode(tables.station_topic(data_dir).read(spark), STATION_FEED)
    return quality.compute_daily_lateness(
        messages.filter(in_municipality(municipality))
    )


def topic_history_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing or mismatched station updates between the topic and the history, per day."""
    messages = decode(tables.station_topic(data_dir).read(spark), STATION_FEED)
    return quality.reconcile(tables.station_readings(spark, data_dir), messages)


def published_record_coverage(
    spark: SparkSession, data_dir: str, position: int = PUBLISHED_POSITION
) -> DataFrame:
    """Measure daily coverage of the landed station data when one record per poll is published."""
    records = flatten_station_records(tables.station_responses(spark, data_dir))
    return quality.compute_publishing_loss(records, position)


def stream_feed_monitor(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain and return a table of hourly volume, invalid messages and freshness per topic."""
    folder = resolve_work_folder(spark, "feed-monitor", output)
    table_path = join(folder, "table")
    topics = tables.station_topic(data_dir), tables.weather_topic(data_dir)
    start_monitor(spark, *topics, table_path, Run.inside(folder)).awaitTermination()
    return get_monitor_table(table_path).read(spark)


def approx_distinct_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct station and update counts across repeated polls, per day and overall."""
    return sketches.estimate_distinct_updates(tables.station_readings(spark, data_dir))


def approx_arrival_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily percentiles of the delay between a station update and its arrival."""
    return sketches.estimate_arrival_delays(tables.station_readings(spark, data_dir))


def approx_heavy_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter stations: all with at least 2% of a day's rows, and none with under 1%."""
    return sketches.find_heavy_hitter_stations(tables.station_readings(spark, data_dir))
