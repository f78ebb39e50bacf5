"""Single-pass approximate aggregates. Tasks shuffle one fixed-size sketch per group, not rows."""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockcast.functions.measures import BIN_WIDTHS, bin_start
from dockcast.functions.times import SECOND, to_micros, micros_between, utc_day
from dockcast.operators.joins import with_hourly_weather
from dockcast.schemas import BIKES

# A theta sketch with 2**14 entries is exact up to that many distinct values and within 0.8% (one
# standard error) above that. Input order and duplicates do not affect the result.
_DISTINCT_SKETCH_BITS = 14

# With this many counters, the frequent-items sketch error is below 0.1% of the row count.
_MAX_TRACKED_STATIONS = 4000


def _quantile_aggregates(
    value: Column, quantiles: Mapping[str, float], rank_error: float
) -> list[Column]:
    """Build one aggregate column per named quantile, all sharing a single sketch."""
    percentiles = F.approx_percentile(
        value, list(quantiles.values()), math.ceil(1 / rank_error)
    )
    return [
        percentiles[index].cast("double").alias(name)
        for index, name in enumerate(quantiles)
    ]


def estimate_distinct_updates(readings_df: DataFrame) -> DataFrame:
    """Count rows and estimate distinct stations and updates per ``period`` (UTC day or ``all``)."""

    def estimate_cardinality(sketch_column: str) -> Column:
        return F.theta_sketch_estimate(
            F.theta_union_agg(sketch_column, _DISTINCT_SKETCH_BITS)
        )

    def build_sketch(*key_columns: str) -> Column:
        return F.theta_sketch_agg(F.xxhash64(*key_columns), _DISTINCT_SKETCH_BITS)

    daily_sketches_df = (
        readings_df.filter(F.isnotnull("duedate") & F.isnotnull("stationcode"))
        .groupBy(utc_day("duedate").alias("day"))
        .agg(
            F.count("*").alias("rows"),
            build_sketch("stationcode").alias("stations"),
            build_sketch("stationcode", "duedate").alias("updates"),
        )
    )
    periods = F.explode(F.array(F.col("day").cast("string"), F.lit("all")))
    return (
        daily_sketches_df.withColumn("period", periods)
        .groupBy("period")
        .agg(
            F.sum("rows").alias("readings"),
            estimate_cardinality("stations").alias("approx_stations"),
            estimate_cardinality("updates").alias("approx_updates"),
        )
    )


def find_heavy_hitter_stations(
    readings_df: DataFrame, min_fraction: float = 0.015
) -> DataFrame:
    """Find stations estimated to account for at least ``min_fraction`` of a UTC arrival day's rows."""
    frequent_items = F.call_function(
        "approx_top_k",
        F.col("stationcode"),
        F.lit(math.ceil(2 / min_fraction)),
        F.lit(max(_MAX_TRACKED_STATIONS, math.ceil(50 / min_fraction))),
    )
    return (
        readings_df.filter(F.isnotnull("stationcode"))
        .groupBy(utc_day("received_at").alias("day"))
        .agg(frequent_items.alias("frequent"), F.count("*").alias("day_readings"))
        .select(
            "day",
            F.inline("frequent").alias("stationcode", "approx_readings"),
            "day_readings",
        )
        .filter(F.col("approx_readings") >= F.col("day_readings") * min_fraction)
    )


def estimate_arrival_delays(
    readings_df: DataFrame, rank_error: float = 0.0002
) -> DataFrame:
    """Compute approximate percentiles and max of arrival delay in seconds, per UTC arrival day."""
    delay = micros_between("duedate", "received_at") / to_micros(SECOND)
    return (
        readings_df.filter(F.isnotnull("duedate"))
        .groupBy(utc_day("received_at").alias("day"))
        .agg(
            F.count("*").alias("readings"),
            F.max(delay).alias("max_delay"),
            *_quantile_aggregates(
                delay, {"p50": 0.5, "p90": 0.9, "p99": 0.99}, rank_error
            ),
        )
    )


def estimate_bike_quantiles_by_temperature(
    readings_df: DataFrame,
    weather_df: DataFrame,
    bin_width: int = BIN_WIDTHS["temperature"],
    rank_error: float = 0.001,
) -> DataFrame:
    """Estimate the 10th, 50th and 90th percentiles of bike counts per temperature bin."""
    valid_weather_df = weather_df.filter(F.isnotnull("temperature"))
    return (
        with_hourly_weather(readings_df.filter(F.isnotnull(BIKES)), valid_weather_df)
        .groupBy(bin_start("temperature", bin_width).alias("temperature_band"))
        .agg(
            F.count("*").alias("readings"),
            *_quantile_aggregates(
                F.col(BIKES), {"p10": 0.1, "p50": 0.5, "p90": 0.9}, rank_error
            ),
        )
    )
