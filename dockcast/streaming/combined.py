"""Consumers that join bike and weather data, and a monitoring job for both topics."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from dockcast.defaults import JOIN_LATENESS, MUNICIPALITY
from dockcast.functions.literals import create_empty_df
from dockcast.functions.measures import in_municipality
from dockcast.functions.times import hour_start, utc_day, utc_month
from dockcast.operators.joins import aggregate_matched_windows, flush_open_windows
from dockcast.operators.latest import with_weather_hour
from dockcast.operators.messages import STATION_FEED, WEATHER_FEED
from dockcast.operators.ordered import latest_arrival_order
from dockcast.operators.quality import compute_hourly_traffic
from dockcast.operators.relation import (
    compute_hourly_bike_sums,
    fit_regressions_from_sums,
)
from dockcast.operators.updates import get_hourly_weather
from dockcast.operators.windows import DEFAULT_WINDOWS, SlidingWindows
from dockcast.schemas import BIKES, COMMUNE
from dockcast.sinks import Sink
from dockcast.sinks.keyed_table import KeyedTable
from dockcast.sources.topics import Topic
from dockcast.streaming.distinct import make_deduplicating_sink
from dockcast.streaming.runner import (
    LARGE_STATE_SETTINGS,
    Run,
    consume,
    has_state,
    read_state,
    start,
)

PAIRED_WINDOWS_SCHEMA = (
    "window STRUCT<start: TIMESTAMP, end: TIMESTAMP>, date STRING, pairs BIGINT,"
    " total_bikes_available BIGINT, avg_temperature DOUBLE, avg_wind DOUBLE"
)


@dataclass(frozen=True)
class BikesWithWeather:
    """Jobs that join one municipality's station messages with the weather topic."""

    station_topic: Topic
    weather_topic: Topic
    municipality: str = MUNICIPALITY
    windows: SlidingWindows = DEFAULT_WINDOWS
    lateness: timedelta = JOIN_LATENESS

    def start_windows(
        self, spark: SparkSession, sink: Sink, run: Run
    ) -> StreamingQuery:
        """Emit totals and averages of messages joined on event time, once per closed window.

        A window closes when the watermarks of both topics have passed its end.
        """
        weather = consume(
            spark, self.weather_topic, WEATHER_FEED.only("temperature", "wind"), run
        )
        stations = self._stations(spark, run)
        results = aggregate_matched_windows(
            stations, weather, self.windows, self.lateness
        )
        return start(results, sink, "append", run, LARGE_STATE_SETTINGS)

    def open_windows(self, spark: SparkSession, run: Run) -> DataFrame:
        """Return partial results for windows left open by a stopped :meth:`start_windows` query.

        The run can be resumed and will emit them when they close, including any later matches.
        """
        if not has_state(spark, run):
            return create_empty_df(spark, PAIRED_WINDOWS_SCHEMA)
        window_state = read_state(spark, run, 0)
        event_time_state = read_state(spark, run, 1)
        return flush_open_windows(event_time_state, window_state, self.windows)

    def start_hours(self, spark: SparkSession, output: str, run: Run) -> StreamingQuery:
        """Maintain the average of deduplicated readings and the latest weather per UTC hour.

        The two sides may arrive in any order and with any delay; an hour is written once both have.
        """
        reading_cols = ["stationcode", "duedate", BIKES]
        readings = (
            self._stations(spark, run, "stationcode")
            .dropna(subset=reading_cols)
            .select(hour_start("duedate").alias("hour_start"), *reading_cols)
        )
        weather = with_weather_hour(
            consume(spark, self.weather_topic, WEATHER_FEED, run)
        ).select("hour_start", "received_at", "message_id", "temperature", "wind")
        # Weather rows have null reading columns, so they deduplicate to the latest row per hour.
        state_table = KeyedTable(
            run.part("hour-members").progress,
            f"hour_start TIMESTAMP, stationcode STRING, duedate TIMESTAMP, {BIKES} INT,"
            " received_at TIMESTAMP, message_id BIGINT, temperature INT, wind INT",
            ["hour_start", *reading_cols],
            "day",
            utc_day("hour_start"),
        )
        sink = make_deduplicating_sink(
            state_table,
            latest_arrival_order("message_id"),
            _aggregate_affected_hours,
            get_hourly_join_table(output).amend,
        )
        return start(
            readings.unionByName(weather, allowMissingColumns=True), sink, "append", run
        )

    def _stations(self, spark: SparkSession, run: Run, *extra_cols: str) -> DataFrame:
        messages = consume(
            spark,
            self.station_topic,
            STATION_FEED.only(BIKES, COMMUNE, *extra_cols),
            run,
        )
        return messages.filter(in_municipality(self.municipality))


def _aggregate_affected_hours(members: DataFrame, batch: DataFrame) -> DataFrame:
    return (
        members.join(batch.select("hour_start").distinct(), "hour_start", "left_semi")
        .groupBy("hour_start")
        .agg(
            F.count(BIKES).alias("readings"),
            F.avg(BIKES).alias("avg_bikes"),
            F.max("temperature").alias("temperature"),
            F.max("wind").alias("wind"),
            F.count("message_id").alias("forecasts"),
        )
        .filter((F.col("readings") > 0) & (F.col("forecasts") > 0))
        .drop("forecasts")
    )


def get_hourly_join_table(path: str) -> KeyedTable:
    """Return the output table of :meth:`BikesWithWeather.start_hours`."""
    schema = "hour_start TIMESTAMP, readings BIGINT, avg_bikes DOUBLE, temperature INT, wind INT"
    return KeyedTable(path, schema, ["hour_start"], "month", utc_month("hour_start"))


def get_relation_table(path: str) -> KeyedTable:
    """Return the output table of :func:`start_relation`."""
    schema = (
        "municipality STRING, factor STRING, pairs BIGINT, pearson_r DOUBLE, slope DOUBLE,"
        " intercept DOUBLE"
    )
    return KeyedTable(path, schema, ["municipality", "factor"], "part", F.lit(0))


def start_relation(
    spark: SparkSession,
    topic: Topic,
    output: str,
    run: Run,
    read_weather: Callable[[SparkSession], DataFrame],
    factors: Sequence[str] = ("temperature", "wind"),
) -> StreamingQuery:
    """Maintain per-municipality regressions of bike availability on weather factors.

    The streaming state holds sums per municipality and hour. Weather is reloaded and joined to
    them after each batch, so late-arriving or corrected weather data is still included.
    """
    table = get_relation_table(output)
    group_cols = ["municipality"]

    def refit_regressions(sums: DataFrame, batch: str) -> None:
        hourly_weather = get_hourly_weather(read_weather(sums.sparkSession))
        table.replace(
            fit_regressions_from_sums(sums, hourly_weather, group_cols, factors), batch
        )

    messages = consume(spark, topic, STATION_FEED.only(BIKES, COMMUNE), run)
    sums = compute_hourly_bike_sums(
        messages.withColumnRenamed(COMMUNE, *group_cols).dropna(subset=group_cols),
        group_cols,
    )
    return start(sums, refit_regressions, "complete", run, LARGE_STATE_SETTINGS)


def get_monitor_table(path: str) -> KeyedTable:
    """Return the output table of :func:`start_monitor`."""
    schema = (
        "feed STRING, hour_start TIMESTAMP, messages BIGINT, payload_bytes BIGINT,"
        " without_time BIGINT, newest_time TIMESTAMP"
    )
    return KeyedTable(
        path, schema, ["feed", "hour_start"], "month", utc_month("hour_start")
    )


def start_monitor(
    spark: SparkSession,
    station_topic: Topic,
    weather_topic: Topic,
    output: str,
    run: Run,
) -> StreamingQuery:
    """Track hourly volume, invalid message counts and freshness for both topics."""
    traffic = compute_hourly_traffic(
        station_topic.subscribe(spark, run.progress),
        weather_topic.subscribe(spark, run.progress),
    )
    return start(traffic, get_monitor_table(output).amend, "update", run)
