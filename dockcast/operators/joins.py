"""Join station readings to weather by exact event time, by hour, or with an as-of join.

None of these joins uses a broadcast hint. Spark broadcasts the weather when its measured size is
below the session's threshold; otherwise it shuffles and splits skewed hours across tasks.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockcast.functions.times import (
    HOUR,
    MICROSECOND,
    hour_start,
    to_interval_string,
    period_index,
    shift_timestamp,
    utc_day,
)
from dockcast.operators.ordered import with_next_time
from dockcast.operators.updates import deduplicate_weather_observations
from dockcast.operators.windows import (
    DEFAULT_WINDOWS,
    WATERMARK_CLOCK,
    SlidingWindows,
    restore_window_bounds,
)
from dockcast.schemas import BIKES


def with_hourly_weather(
    df: DataFrame, hourly_weather: DataFrame, how: str = "inner", time: str = "duedate"
) -> DataFrame:
    """Add ``hour_start``, the UTC hour containing ``time``, and join ``hourly_weather`` on it."""
    return df.withColumn("hour_start", hour_start(time)).join(
        hourly_weather, "hour_start", how
    )


def with_latest_weather(
    updates: DataFrame, weather: DataFrame, max_age: timedelta = timedelta(hours=3)
) -> DataFrame:
    """As-of join each update to the latest weather observation at most ``max_age`` old.

    Adds ``observed_at``, ``temperature`` and ``wind``. Each observation's validity interval is
    exploded into hourly buckets, so an equi-join on the hour finds each update's single match.
    """
    observations = deduplicate_weather_observations(weather).select(
        "date", "temperature", "wind"
    )
    valid_until = F.least(
        shift_timestamp("next_at", -MICROSECOND), shift_timestamp("date", max_age)
    )
    hour_buckets = F.sequence(
        period_index("date", HOUR), period_index(valid_until, HOUR)
    )
    intervals = with_next_time(observations, [], "date", max_age).select(
        F.explode(hour_buckets).alias("span_hour"),
        F.col("date").alias("observed_at"),
        valid_until.alias("valid_until"),
        "temperature",
        "wind",
    )
    join_condition = (period_index("duedate", HOUR) == F.col("span_hour")) & F.col(
        "duedate"
    ).between(F.col("observed_at"), F.col("valid_until"))
    return updates.join(intervals, join_condition, "left").drop(
        "span_hour", "valid_until"
    )


def join_on_event_time(
    readings: DataFrame, weather: DataFrame, watermark_delay: timedelta | None = None
) -> DataFrame:
    """Inner join readings and weather on exact event time. Duplicate timestamps fan out.

    Also supports stream-stream joins. With ``watermark_delay``, join state is evicted once the
    watermarks of both streams have passed its event time.
    """
    if watermark_delay is not None:
        readings = readings.withWatermark(
            "duedate", to_interval_string(watermark_delay)
        )
        weather = weather.withWatermark("date", to_interval_string(watermark_delay))
    return readings.join(weather, F.col("duedate") == F.col("date")).drop("date")


def aggregate_matched_windows(
    readings: DataFrame,
    weather: DataFrame,
    windows: SlidingWindows = DEFAULT_WINDOWS,
    watermark_delay: timedelta | None = None,
) -> DataFrame:
    """Compute bike totals and weather means over event-time matches per window and UTC ``date``.

    To avoid many-to-many join fan-out, the matched pairs are never materialized. Both sides are
    pre-aggregated by event time, and each side's sums are weighted by the other side's row count.

    In streaming mode, each side has its own watermark, and a window closes once both have passed it.
    """
    group_keys = ["instant"]
    inputs = [
        readings.select(
            F.col("duedate").alias("instant"), F.lit(1).alias("reading"), BIKES
        ),
        weather.select(
            F.col("date").alias("instant"),
            F.lit(1).alias("observation"),
            "temperature",
            "wind",
        ),
    ]
    inputs = [df.filter(F.isnotnull("instant")) for df in inputs]
    if watermark_delay is not None:
        inputs = [windows.watermarked(df, "instant", watermark_delay) for df in inputs]
        group_keys.append(WATERMARK_CLOCK)

    combined = inputs[0].unionByName(inputs[1], allowMissingColumns=True)
    event_time_sums = combined.groupBy(*group_keys).agg(
        *_named(_event_time_aggregates())
    )
    return _with_weather_means(_sum_pairs_by_window(event_time_sums, windows))


def flush_open_windows(
    event_time_state: DataFrame,
    window_state: DataFrame,
    windows: SlidingWindows = DEFAULT_WINDOWS,
) -> DataFrame:
    """Return the pending output of an :func:`aggregate_matched_windows` stream as if it ended now.

    Each state DataFrame holds the grouping keys followed by the sums of one of the two
    aggregations. An event time is evicted from the first state as it is added to the second, so
    every pair is counted exactly once.
    """
    event_time_sums = event_time_state.toDF(
        "instant", WATERMARK_CLOCK, *_event_time_aggregates()
    )
    partial_sums = restore_window_bounds(
        window_state.toDF("window", "moved", "date", *_window_aggregates())
    )
    pending_sums = _sum_pairs_by_window(event_time_sums.drop(WATERMARK_CLOCK), windows)
    totals = {name: F.sum(name) for name in _window_aggregates()}
    return _with_weather_means(
        partial_sums.unionByName(pending_sums)
        .groupBy("window", "date")
        .agg(*_named(totals))
    )


def _named(columns: dict[str, Column]) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]


def _event_time_aggregates() -> dict[str, Column]:
    return {
        "readings": F.count("reading"),
        "observations": F.count("observation"),
        "bikes": F.sum(BIKES),
        "temperature_sum": F.sum("temperature"),
        "temperature_count": F.count("temperature"),
        "wind_sum": F.sum("wind"),
        "wind_count": F.count("wind"),
    }


def _window_aggregates() -> dict[str, Column]:
    weather_columns = ("temperature_sum", "temperature_count", "wind_sum", "wind_count")
    return {
        "pairs": F.sum(F.col("readings") * F.col("observations")),
        "total_bikes_available": F.sum(F.col("bikes") * F.col("observations")),
        **{
            name: F.sum(F.col("readings").cast("double") * F.col(name))
            for name in weather_columns
        },
    }


def _sum_pairs_by_window(
    event_time_sums: DataFrame, windows: SlidingWindows
) -> DataFrame:
    matched = event_time_sums.filter(
        (F.col("readings") > 0) & (F.col("observations") > 0)
    )
    day = utc_day("instant").alias("date")
    return windows.aggregate(matched, "instant", [day], _named(_window_aggregates()))


def _with_weather_means(sums: DataFrame) -> DataFrame:
    return sums.select(
        "window",
        F.col("date").cast("string"),
        "pairs",
        "total_bikes_available",
        F.try_divide("temperature_sum", "temperature_count").alias("avg_temperature"),
        F.try_divide("wind_sum", "wind_count").alias("avg_wind"),
    )


def compute_join_coverage(readings: DataFrame, weather: DataFrame) -> DataFrame:
    """Count the readings per UTC day that match weather by exact event time and by hour."""
    event_time_counts = weather.groupBy(F.col("date").alias("duedate")).agg(
        F.count("*").alias("partners")
    )
    hourly_counts = weather.groupBy(hour_start("date").alias("hour_start")).agg(
        F.count("*").alias("partners_in_hour")
    )
    reading_times = readings.filter(F.isnotnull("duedate")).select("duedate")
    return (
        with_hourly_weather(
            reading_times.join(event_time_counts, "duedate", "left"),
            hourly_counts,
            "left",
        )
        .groupBy(utc_day("duedate").alias("day"))
        .agg(
            F.count("*").alias("readings"),
            F.count("partners").alias("exact_matched"),
            F.coalesce(F.sum("partners"), F.lit(0)).alias("exact_pairs"),
            F.count("partners_in_hour").alias("hour_matched"),
        )
    )
