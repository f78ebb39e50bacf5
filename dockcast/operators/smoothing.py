"""Exponential smoothing of irregular time series without a sequential scan of station history.

The recurrence is ``s = w * previous s + (1 - w) * x``, where ``w`` halves with every half-life
since the previous update. Because it is linear, it can be computed per time slice. Each slice is
first smoothed independently, as if the series started there. The exact value differs only by a
correction at the slice's start, which decays with the same half-life.
"""

import math
import sys
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dockcast.functions.times import (
    HOUR,
    TimeColumn,
    to_micros,
    micros_between,
    period_index,
)
from dockcast.operators.series import STATION_KEY, with_occupancy

_HALF_LIVES_PER_SLICE = 24

# The weight of any older slice underflows to exactly zero in double precision.
_MAX_LOOKBACK_SLICES = 1 + math.ceil(
    (sys.float_info.mant_dig - sys.float_info.min_exp) / _HALF_LIVES_PER_SLICE
)


def smooth_occupancy(updates_df: DataFrame, half_life: timedelta = HOUR) -> DataFrame:
    """Return each update's ``occupancy`` and ``smoothed`` value over the station's full history."""
    series_df = with_occupancy(updates_df).select(*STATION_KEY, "duedate", "occupancy")
    # Both sides of the join reuse the same shuffle, so the slices are not repartitioned.
    local_smoothed_df = _smooth_each_slice(series_df, half_life)
    correction = F.col("mismatch") * _decay_factor("mismatch_at", "duedate", half_life)
    smoothed = F.col("local") + F.coalesce(correction, F.lit(0.0))
    return local_smoothed_df.join(
        _compute_boundary_corrections(local_smoothed_df, half_life),
        [*STATION_KEY, "slice"],
        "left",
    ).select(
        *STATION_KEY,
        "duedate",
        "occupancy",
        F.least(F.greatest(smoothed, F.lit(0.0)), F.lit(1.0)).alias("smoothed"),
    )


def _decay_factor(start: TimeColumn, end: TimeColumn, half_life: timedelta) -> Column:
    return F.pow(0.5, micros_between(start, end) / to_micros(half_life))


def _smooth_each_slice(series_df: DataFrame, half_life: timedelta) -> DataFrame:
    """Add ``slice`` and ``local``, the smoothed value computed independently within each slice.

    Scaling by a weight that doubles every half-life turns the recurrence into a running sum.
    """
    window = Window.partitionBy(*STATION_KEY, "slice").orderBy("duedate")
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    slice_width = half_life * _HALF_LIVES_PER_SLICE

    def compute_weight(timestamp: TimeColumn) -> Column:
        return F.pow(
            2.0,
            F.pmod(F.unix_micros(timestamp), F.lit(to_micros(slice_width)))
            / to_micros(half_life),
        )

    weight_delta = compute_weight("duedate") - F.coalesce(
        compute_weight(F.lag("duedate").over(window)), F.lit(0.0)
    )
    return (
        series_df.withColumn("slice", period_index("duedate", slice_width))
        .withColumn("share", weight_delta * F.col("occupancy"))
        .withColumn(
            "local", F.sum("share").over(cumulative_window) / compute_weight("duedate")
        )
        .drop("share")
    )


def _compute_boundary_corrections(
    local_smoothed_df: DataFrame, half_life: timedelta
) -> DataFrame:
    """Compute the boundary correction for each slice.

    ``mismatch`` is the last exact smoothed value before the slice minus the slice's first
    occupancy, and ``mismatch_at`` is the timestamp of that smoothed value.
    """
    slice_summaries_df = local_smoothed_df.groupBy(*STATION_KEY, "slice").agg(
        F.min_by("occupancy", "duedate").alias("opening"),
        F.max_by("local", "duedate").alias("closing"),
        F.max("duedate").alias("closed_at"),
    )

    def update_state(state: Column, summary: Column) -> Column:
        decay = _decay_factor(state["at"], summary["closed_at"], half_life)
        correction = F.coalesce(
            (state["value"] - summary["opening"]) * decay, F.lit(0.0)
        )
        value = summary["closing"] + correction
        return F.struct(value.alias("value"), summary["closed_at"].alias("at"))

    lookback_window = (
        Window.partitionBy(*STATION_KEY)
        .orderBy("slice")
        .rowsBetween(-_MAX_LOOKBACK_SLICES, -1)
    )
    preceding_summaries = F.collect_list(
        F.struct("opening", "closing", "closed_at")
    ).over(lookback_window)
    initial_state = F.lit(None).cast("struct<value: double, at: timestamp>")
    return slice_summaries_df.withColumn(
        "state", F.aggregate(preceding_summaries, initial_state, update_state)
    ).select(
        *STATION_KEY,
        "slice",
        (F.col("state.value") - F.col("opening")).alias("mismatch"),
        F.col("state.at").alias("mismatch_at"),
    )
