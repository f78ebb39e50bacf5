"""Per-station time series operations: resampling, flows, service time and weekly profiles.

All functions take the output of :func:`dockcast.operators.updates.deduplicate_station_readings`.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockcast.defaults import LOCAL_ZONE
from dockcast.functions.measures import (
    NO,
    empty_fraction,
    has_plausible_bikes,
    occupancy,
)
from dockcast.functions.times import (
    HOUR,
    MICROSECOND,
    SECOND,
    hour_start,
    local_day,
    local_hour,
    local_midnight,
    local_weekday,
    to_micros,
    micros_between,
    period_index,
    period_start,
    shift_timestamp,
)
from dockcast.operators.ordered import get_top_n_per_key, with_next_time, with_previous
from dockcast.schemas import BIKES, COMMUNE, DOCKS, FLAGS

STATION_KEY = ("stationcode",)

# Stations report roughly hourly. Nothing is inferred between updates beyond CONTINUITY_GAP, and a
# station is considered stale after SILENCE_GAP without an update.
CONTINUITY_GAP = timedelta(hours=2)
SILENCE_GAP = timedelta(hours=3)


def with_occupancy(updates_df: DataFrame) -> DataFrame:
    """Add ``occupancy`` and drop updates where it is null."""
    return updates_df.withColumn("occupancy", occupancy()).filter(
        F.isnotnull("occupancy")
    )


def _with_held_until(updates_df: DataFrame, max_age: timedelta) -> DataFrame:
    """Add ``held_until``, the station's next update time, capped at ``duedate + max_age``."""
    held_until = F.coalesce("next_at", shift_timestamp("duedate", max_age))
    return with_next_time(updates_df, STATION_KEY, "duedate", max_age).withColumn(
        "held_until", held_until
    )


def resample_hourly_states(
    updates_df: DataFrame, max_age: timedelta = SILENCE_GAP
) -> DataFrame:
    """Forward-fill station counts to each UTC ``hour_start`` while less than ``max_age`` old."""
    intervals_df = _with_held_until(updates_df.filter(F.isnotnull(BIKES)), max_age)
    first_hour = period_index(shift_timestamp("duedate", -MICROSECOND), HOUR) + 1
    last_hour = period_index(shift_timestamp("held_until", -MICROSECOND), HOUR)
    return (
        intervals_df.withColumn(
            "hour",
            F.explode(
                F.when(first_hour <= last_hour, F.sequence(first_hour, last_hour))
            ),
        )
        .withColumn("hour_start", period_start(F.col("hour"), HOUR))
        .drop("hour", "next_at", "held_until")
    )


def compute_network_stock(
    updates_df: DataFrame, max_age: timedelta = SILENCE_GAP
) -> DataFrame:
    """Sum bikes and docks per municipality at each hour boundary, counting each station once."""
    return (
        resample_hourly_states(updates_df, max_age)
        .filter(F.isnotnull(COMMUNE))
        .groupBy(F.col(COMMUNE).alias("municipality"), "hour_start")
        .agg(
            F.count("*").alias("stations"),
            F.sum(BIKES).alias("bikes"),
            F.sum("ebike").alias("ebikes"),
            F.sum(DOCKS).alias("free_docks"),
            F.sum("capacity").alias("capacity"),
        )
    )


def steps(updates_df: DataFrame, max_gap: timedelta = CONTINUITY_GAP) -> DataFrame:
    """Derive ``departures`` and ``arrivals`` from consecutive plausible counts, at the later time.

    These are net changes: a departure and an arrival between the same two updates cancel out.
    """
    counts_df = updates_df.filter(has_plausible_bikes()).select(
        *STATION_KEY, "duedate", BIKES
    )
    delta = F.col(BIKES) - F.col(f"previous_{BIKES}")
    return (
        with_previous(counts_df, STATION_KEY, "duedate", [BIKES], max_gap)
        .filter(delta.isNotNull())
        .select(
            *STATION_KEY,
            "duedate",
            F.greatest(-delta, F.lit(0)).alias("departures"),
            F.greatest(delta, F.lit(0)).alias("arrivals"),
        )
    )


def compute_daily_flows(
    updates_df: DataFrame, max_gap: timedelta = CONTINUITY_GAP, zone: str = LOCAL_ZONE
) -> DataFrame:
    """Aggregate steps, departures, arrivals and net change per station and local day."""
    return (
        steps(updates_df, max_gap)
        .groupBy(*STATION_KEY, local_day("duedate", zone).alias("local_day"))
        .agg(
            F.count("*").alias("steps"),
            F.sum("departures").alias("departures"),
            F.sum("arrivals").alias("arrivals"),
        )
        .withColumn("net_change", F.col("arrivals") - F.col("departures"))
    )


def compute_hourly_usage(
    updates_df: DataFrame, max_gap: timedelta = CONTINUITY_GAP
) -> DataFrame:
    """Aggregate :func:`steps` into total ``departures`` and distinct ``stations`` per UTC hour."""
    return (
        steps(updates_df, max_gap)
        .groupBy(hour_start("duedate").alias("hour_start"))
        .agg(
            F.count_distinct(*STATION_KEY).alias("stations"),
            F.sum("departures").alias("departures"),
        )
    )


def compute_service_time(
    updates_df: DataFrame, max_age: timedelta = CONTINUITY_GAP, zone: str = LOCAL_ZONE
) -> DataFrame:
    """Compute seconds covered by updates, empty, full and closed, per station and local day.

    Each update is valid until the next one, up to ``max_age``, so stations that report frequently
    are not overweighted.
    """
    first_day = F.unix_date(local_day("duedate", zone))
    last_day = F.unix_date(local_day(shift_timestamp("held_until", -MICROSECOND), zone))
    day = F.date_from_unix_date("day_number")
    start = F.greatest("duedate", local_midnight(day, zone))
    end = F.least("held_until", local_midnight(F.date_add(day, 1), zone))
    daily_intervals_df = (
        _with_held_until(updates_df, max_age)
        .withColumn("day_number", F.explode(F.sequence(first_day, last_day)))
        .withColumns({"local_day": day, "elapsed": micros_between(start, end)})
    )

    def sum_seconds_if(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("elapsed")).otherwise(0)) / to_micros(
            SECOND
        )

    return daily_intervals_df.groupBy(*STATION_KEY, "local_day").agg(
        sum_seconds_if(F.lit(True)).alias("covered_seconds"),
        sum_seconds_if(F.col(BIKES) == 0).alias("empty_seconds"),
        sum_seconds_if(F.col(DOCKS) == 0).alias("full_seconds"),
        sum_seconds_if(F.lit(NO).isin(*map(F.col, FLAGS))).alias("closed_seconds"),
    )


def build_weekly_profile(updates_df: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """Compute mean occupancy, median bikes and empty fraction per station, local weekday and hour.

    The median is exact. Spark stores a count per distinct value rather than buffering every value.
    """
    return (
        with_occupancy(updates_df)
        .groupBy(
            *STATION_KEY,
            local_weekday("duedate", zone).alias("weekday"),
            local_hour("duedate", zone).alias("local_hour"),
        )
        .agg(
            F.count("*").alias("updates"),
            F.avg("occupancy").alias("avg_occupancy"),
            F.median(BIKES).alias("median_bikes"),
            empty_fraction().alias("empty_share"),
        )
    )


def rank_emptiest_stations(
    updates_df: DataFrame, n: int = 10, zone: str = LOCAL_ZONE
) -> DataFrame:
    """Return the top ``n`` stations per local day by distinct UTC hours with a zero bike count."""
    empty_hours_df = (
        updates_df.filter(F.col(BIKES) == 0)
        .groupBy(local_day("duedate", zone).alias("local_day"), *STATION_KEY)
        .agg(F.count_distinct(period_index("duedate", HOUR)).alias("empty_hours"))
    )
    ranked_df = get_top_n_per_key(
        empty_hours_df, ["local_day"], [F.desc("empty_hours"), *STATION_KEY], n
    )
    return ranked_df.select("local_day", "place", *STATION_KEY, "empty_hours")
