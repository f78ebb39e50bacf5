"""Skew-resistant window operations.

A plain ``Window.partitionBy(key)`` sends all rows of a key to one task. These operators instead
split each key into slices (ranges of the ordering column). State crosses slice boundaries through
a small overlap or one summary row per slice, so the results are exact.

Feed timestamps have one-second resolution, so a one-day slice holds at most 86,400 updates per
station regardless of history size. Use a smaller ``slice_width`` for higher-resolution timestamps.
"""

from collections.abc import Callable, Sequence
from datetime import timedelta
from functools import reduce
from operator import and_
from typing import Literal

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from dockcast.functions.times import (
    DAY,
    floor_div,
    period_index,
    shift_timestamp,
    is_within_gap,
)

_EXTREMES = {"max": (F.max, F.greatest), "min": (F.min, F.least)}


def get_top_n_per_key(
    df: DataFrame, key_columns: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the top ``n`` rows per key, with a 1-based row number in ``place``.

    Spark applies rank limits of up to 1,000 both before and after the shuffle, so each input task
    shuffles at most ``n`` rows per key, even for skewed keys.
    """
    row_number = F.row_number().over(
        Window.partitionBy(*key_columns).orderBy(*order_by)
    )
    return df.withColumn("place", row_number).filter(F.col("place") <= n)


def get_first_per_key(
    df: DataFrame, key_columns: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate by key, keeping the first row according to ``order_by``."""
    return get_top_n_per_key(df, key_columns, order_by, 1).drop("place")


def latest_arrival_order(id_column: str) -> list[Column]:
    """Return sort columns that put the latest correction first, by arrival time and then ID."""
    return [F.desc("received_at"), F.desc(id_column)]


def with_previous(
    df: DataFrame,
    key_columns: Sequence[str],
    time_column: str,
    value_columns: Sequence[str],
    max_gap: timedelta,
    slice_width: timedelta = DAY,
) -> DataFrame:
    """Add ``previous_<column>`` from the key's preceding row, or null if beyond ``max_gap``.

    Timestamps must be non-null and unique within a key.
    """
    window = _slice_window_spec(key_columns, time_column)
    within_gap = is_within_gap(F.lag(time_column).over(window), time_column, max_gap)
    new_columns = {
        f"previous_{name}": F.when(within_gap, F.lag(name).over(window))
        for name in value_columns
    }
    return _apply_over_overlapping_slices(
        df,
        time_column,
        (time_column, shift_timestamp(time_column, max_gap)),
        slice_width,
        new_columns,
    )


def with_next_time(
    df: DataFrame,
    key_columns: Sequence[str],
    time_column: str,
    max_gap: timedelta,
    slice_width: timedelta = DAY,
) -> DataFrame:
    """Add ``next_at``, the timestamp of the key's next row, or null if beyond ``max_gap``.

    Timestamps must be non-null and unique within a key.
    """
    new_columns = {
        "next_at": F.lead(time_column).over(
            _slice_window_spec(key_columns, time_column)
        )
    }
    lead_df = _apply_over_overlapping_slices(
        df,
        time_column,
        (shift_timestamp(time_column, -max_gap), time_column),
        slice_width,
        new_columns,
    )
    return lead_df.withColumn(
        "next_at",
        F.when(is_within_gap(time_column, "next_at", max_gap), F.col("next_at")),
    )


def _slice_window_spec(key_columns: Sequence[str], time_column: str) -> WindowSpec:
    return Window.partitionBy(*key_columns, "slice").orderBy(time_column)


def _apply_over_overlapping_slices(
    df: DataFrame,
    time_column: str,
    time_range: tuple[Column | str, Column | str],
    slice_width: timedelta,
    new_columns: dict[str, Column],
) -> DataFrame:
    """Replicate rows to each slice overlapping ``time_range``, add columns, and drop the copies."""
    first_slice, last_slice = (period_index(bound, slice_width) for bound in time_range)
    return (
        df.withColumn("slice", F.explode_outer(F.sequence(first_slice, last_slice)))
        .withColumns(new_columns)
        .filter(F.col("slice") == period_index(time_column, slice_width))
        .drop("slice")
    )


def find_runs(
    df: DataFrame,
    key_columns: Sequence[str],
    time_column: str,
    value_columns: Sequence[str],
    max_gap: timedelta | None = None,
    slice_width: timedelta = DAY,
    wanted: Column | None = None,
) -> DataFrame:
    """Find each key's maximal runs of equal values with no gap over ``max_gap`` (gaps and islands).

    Returns the key and value columns, ``first_at``, ``last_at``, ``length`` (row count) and
    ``next_at`` (timestamp of the key's next row). Timestamps must be non-null and unique per key.

    Runs are detected per slice. Only a slice's first and last runs can cross a boundary, so only
    those are merged across slices. Pass result filters as ``wanted`` so that non-matching interior
    runs are dropped before that second shuffle.
    """
    wanted = F.lit(True) if wanted is None else wanted
    window = _slice_window_spec(key_columns, "first_at")
    next_start = F.lead("first_at").over(window)

    single_row_runs_df = df.select(
        *key_columns,
        *value_columns,
        period_index(time_column, slice_width).alias("slice"),
        F.col(time_column).alias("first_at"),
    ).withColumns(
        {
            "continues": _continues_previous_run(
                window, value_columns, "first_at", max_gap
            ),
            "last_at": F.col("first_at"),
            "length": F.lit(1),
            "next_at": next_start,
        }
    )
    partial_runs_df = _merge_adjacent_runs(
        single_row_runs_df, key_columns, value_columns
    )

    is_interior = (F.col("run") > 1) & F.isnotnull("next_at")
    # Group each key's boundary runs in a null slice. Within it, the previous run is adjacent
    # only if it was the last run of its original slice.
    is_adjacent = F.lag("next_at").over(window).isNull()
    regrouped_df = (
        partial_runs_df.filter(~is_interior | wanted)
        .withColumn("slice", F.when(is_interior, F.col("slice")))
        .withColumns(
            {
                "continues": is_adjacent
                & _continues_previous_run(window, value_columns, "last_at", max_gap),
                "next_at": F.coalesce("next_at", next_start),
            }
        )
    )
    return (
        _merge_adjacent_runs(regrouped_df, key_columns, value_columns)
        .filter(wanted)
        .drop("slice", "run")
    )


def _continues_previous_run(
    window: WindowSpec,
    value_columns: Sequence[str],
    end_column: str,
    max_gap: timedelta | None,
) -> Column:
    """Check that a run has the previous run's values and starts within ``max_gap`` of its end."""
    previous_end = F.lag(end_column).over(window)
    within_gap = (
        previous_end.isNotNull()
        if max_gap is None
        else is_within_gap(previous_end, "first_at", max_gap)
    )
    equality_checks = (
        F.lag(name).over(window).eqNullSafe(F.col(name)) for name in value_columns
    )
    return reduce(and_, equality_checks, within_gap)


def _merge_adjacent_runs(
    partial_runs_df: DataFrame, key_columns: Sequence[str], value_columns: Sequence[str]
) -> DataFrame:
    """Merge runs flagged ``continues`` into their predecessors and number runs from 1 per slice.

    Uses a window to emit each run from its last partial run. There can be nearly as many runs as
    rows, and a ``groupBy`` would hold all of a task's runs in a hash table.
    """
    window = _slice_window_spec(key_columns, "first_at")
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    is_run_start = ~F.col("continues").eqNullSafe(True)
    run_ends_df = partial_runs_df.withColumns(
        {
            "run": F.sum(is_run_start.cast("int")).over(cumulative_window),
            "run_start": F.max(F.when(is_run_start, F.col("first_at"))).over(
                cumulative_window
            ),
            "rows_so_far": F.sum("length").over(cumulative_window),
            "ends_run": F.lead(is_run_start, 1, True).over(window),
        }
    ).filter("ends_run")
    return run_ends_df.select(
        *key_columns,
        "slice",
        "run",
        *value_columns,
        F.col("run_start").alias("first_at"),
        "last_at",
        (F.col("rows_so_far") - F.lag("rows_so_far", 1, 0).over(window)).alias(
            "length"
        ),
        "next_at",
    )


def with_preceding_extreme(
    df: DataFrame,
    key_columns: Sequence[str],
    position: Column,
    value_column: str,
    extreme: Literal["min", "max"],
    slice_widths: Sequence[int],
) -> DataFrame:
    """Add ``<value_column>_before``, the key's running min or max over strictly earlier positions.

    ``position`` must be an integer. ``slice_widths[0]`` is the slice width, and each later entry
    is the number of lower-level slices grouped at the next level. ``df`` is scanned more than once.
    """
    agg_fn, combine_fn = _EXTREMES[extreme]
    return _with_prefix_aggregate(
        df, key_columns, position, value_column, agg_fn, combine_fn, slice_widths
    )


def with_preceding_sum(
    df: DataFrame,
    key_columns: Sequence[str],
    position: Column,
    value_column: str,
    slice_widths: Sequence[int],
) -> DataFrame:
    """Add an exclusive running sum, 0 for a key's first rows. See :func:`with_preceding_extreme`."""

    def add_null_safe(a: Column, b: Column) -> Column:
        return F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0))

    return _with_prefix_aggregate(
        df, key_columns, position, value_column, F.sum, add_null_safe, slice_widths
    )


def _with_prefix_aggregate(
    df: DataFrame,
    key_columns: Sequence[str],
    position: Column,
    value_column: str,
    agg_fn: Callable[[str], Column],
    combine_fn: Callable[[Column, Column], Column],
    slice_widths: Sequence[int],
) -> DataFrame:
    """Run a parallel prefix scan within each slice, then recursively over per-slice aggregates."""
    output_column = f"{value_column}_before"

    def aggregate_preceding_rows(*partition_columns: str) -> Column:
        window = Window.partitionBy(*partition_columns).orderBy(position)
        return agg_fn(value_column).over(
            window.rangeBetween(Window.unboundedPreceding, -1)
        )

    if not slice_widths:
        return df.withColumn(output_column, aggregate_preceding_rows(*key_columns))

    slice_column = f"slice_{len(slice_widths)}"
    sliced_df = df.withColumn(slice_column, floor_div(position, slice_widths[0]))
    slice_aggregates_df = sliced_df.groupBy(*key_columns, slice_column).agg(
        agg_fn(value_column).alias(value_column)
    )
    slice_prefixes_df = _with_prefix_aggregate(
        slice_aggregates_df,
        key_columns,
        F.col(slice_column),
        value_column,
        agg_fn,
        combine_fn,
        slice_widths[1:],
    )
    return (
        sliced_df.withColumn(
            output_column, aggregate_preceding_rows(*key_columns, slice_column)
        )
        .join(
            slice_prefixes_df.select(
                *key_columns, slice_column, F.col(output_column).alias("carried")
            ),
            [*key_columns, slice_column],
        )
        .withColumn(output_column, combine_fn(F.col(output_column), F.col("carried")))
        .drop(slice_column, "carried")
    )
