"""Estimate each station's unmet demand and the starting stock that minimizes it.

``updates`` and ``hourly_weather`` are the station updates and hourly weather produced by
:mod:`dockcast.operators.updates`.
"""

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockcast.defaults import LOCAL_ZONE
from dockcast.functions.measures import YES, has_plausible_bikes, is_wet
from dockcast.functions.times import (
    HOUR,
    hour_start,
    local_day,
    local_hour,
    to_micros,
    micros_between,
)
from dockcast.operators.ordered import with_previous
from dockcast.operators.series import CONTINUITY_GAP, STATION_KEY
from dockcast.schemas import BIKES
from dockcast.storage.scratch import materialize


def _compute_bike_deltas(
    updates: DataFrame, extra_column: str, max_gap: timedelta
) -> DataFrame:
    """Compute the ``change`` in bikes between consecutive plausible updates within ``max_gap``."""
    columns = ["duedate", BIKES, extra_column]
    counts = updates.filter(has_plausible_bikes()).select(*STATION_KEY, *columns)
    return (
        with_previous(counts, STATION_KEY, "duedate", columns, max_gap)
        .withColumn("change", F.col(BIKES) - F.col(f"previous_{BIKES}"))
        .filter(F.isnotnull("change"))
    )


def _clip_at_zero(value: Column) -> Column:
    return F.greatest(value, F.lit(0))


def estimate_unmet_demand(
    updates: DataFrame,
    hourly_weather: DataFrame,
    max_gap: timedelta = CONTINUITY_GAP,
    zone: str = LOCAL_ZONE,
) -> DataFrame:
    """Estimate the departures each renting station loses while empty, in wet and dry weather.

    Empty time is multiplied by the station's departure rate when stocked, for the same local hour
    and weather. ``unrated_hours`` is the empty time for which no such rate is available.
    """
    was_empty = F.col(f"previous_{BIKES}") == 0
    duration = micros_between("previous_duedate", "duedate")
    metrics = {
        "departures": _clip_at_zero(-F.col("change")),
        "empty": F.when(was_empty, duration).otherwise(0),
        "stocked": F.when(~was_empty, duration),
    }
    strata = (
        _compute_bike_deltas(updates, "is_renting", max_gap)
        .filter(F.col("previous_is_renting") == YES)
        .withColumns(
            {"hour_start": hour_start("duedate"), "hour": local_hour("duedate", zone)}
        )
        .groupBy(*STATION_KEY, "hour_start", "hour")
        .agg(*(F.sum(value).alias(name) for name, value in metrics.items()))
        .join(hourly_weather.select("hour_start", is_wet().alias("wet")), "hour_start")
        .groupBy(*STATION_KEY, "wet", "hour")
        .agg(*(F.sum(name).alias(name) for name in metrics))
    )
    unrated_duration = F.when(F.isnull("stocked"), F.col("empty")).otherwise(0)
    lost_departures = F.zeroifnull(
        F.col("empty") / F.col("stocked") * F.col("departures")
    )
    return strata.groupBy(*STATION_KEY, "wet").agg(
        F.sum("departures").alias("departures"),
        (F.sum("empty") / to_micros(HOUR)).alias("empty_hours"),
        (F.sum(unrated_duration) / to_micros(HOUR)).alias("unrated_hours"),
        F.sum(lost_departures).alias("lost_departures"),
    )


def _simulate_day(deltas: Column, capacity: Column) -> Column:
    """Simulate one day's bike deltas for every starting stock in a single pass.

    The optimal starting stocks range from ``low`` to ``high`` and all miss the same number of
    ``departures`` and ``returns``. Each bike below that range adds one missed departure, and each
    bike above it adds one missed return. ``shift`` is the net stock change from an optimal start.
    """

    def apply_delta(state: Column, delta: Column) -> Column:
        shift = state["shift"] + delta
        low = F.least(F.greatest(state["low"], -shift), state["high"])
        high = F.greatest(F.least(state["high"], capacity - shift), low)
        deficit = _clip_at_zero(-low - shift)
        excess = _clip_at_zero(high + shift - capacity)
        return F.struct(
            low.alias("low"),
            high.alias("high"),
            (shift + deficit - excess).alias("shift"),
            (state["departures"] + deficit).alias("departures"),
            (state["returns"] + excess).alias("returns"),
        )

    zero = F.lit(0)
    fields = "low: LONG, high: LONG, shift: LONG, departures: LONG, returns: LONG"
    initial_state = F.struct(zero, capacity, zero, zero, zero).cast(f"STRUCT<{fields}>")
    return F.aggregate(deltas, initial_state, apply_delta)


def compute_target_stock(
    updates: DataFrame, max_gap: timedelta = CONTINUITY_GAP, zone: str = LOCAL_ZONE
) -> DataFrame:
    """Find each station's smallest daily starting stock that minimizes unmet demand.

    Each local day is simulated using the station's latest capacity. Missed departures and returns
    grow linearly with the distance from the day's optimal range, so the overall optimum is the
    lower median of the daily range endpoints. This avoids a search over candidate stocks, and a
    task holds only one day of deltas at a time.
    """
    daily_deltas = materialize(
        _compute_bike_deltas(updates, "capacity", max_gap)
        .groupBy(*STATION_KEY, local_day("duedate", zone).alias("day"))
        .agg(
            F.sort_array(F.collect_list(F.struct("duedate", "change")))["change"].alias(
                "changes"
            ),
            F.max_by("capacity", "duedate").alias("docks"),
        )
    )
    capacities = daily_deltas.groupBy(*STATION_KEY).agg(
        F.max_by("docks", "day").alias("capacity")
    )
    target = F.col("target_bikes")
    ranges = F.col("ranges")

    def sum_over_days(count_missed: Callable[[Column], Column]) -> Column:
        return F.aggregate(
            ranges, F.lit(0).cast("long"), lambda acc, day: acc + count_missed(day)
        )

    endpoints = F.sort_array(F.concat(ranges["low"], ranges["high"]))
    missed_departures = sum_over_days(
        lambda day: day["departures"] + _clip_at_zero(day["low"] - target)
    )
    missed_returns = sum_over_days(
        lambda day: day["returns"] + _clip_at_zero(target - day["high"])
    )
    return (
        daily_deltas.join(capacities, list(STATION_KEY))
        .groupBy(*STATION_KEY, "capacity")
        .agg(
            F.collect_list(_simulate_day(F.col("changes"), F.col("capacity"))).alias(
                "ranges"
            )
        )
        .withColumn("days", F.size(ranges).cast("long"))
        .withColumn("target_bikes", F.element_at(endpoints, F.size(ranges)).cast("int"))
        .withColumns(
            {"missed_departures": missed_departures, "missed_returns": missed_returns}
        )
        .drop("ranges")
    )
