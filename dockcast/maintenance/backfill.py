"""Incrementally update the bike totals table as new and late-arriving rows enter the history."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockcast.defaults import MUNICIPALITY
from dockcast.functions.measures import in_municipality
from dockcast.functions.times import (
    DAY,
    local_midnight,
    shift_timestamp,
    utc_day,
    format_utc_date,
)
from dockcast.operators.windows import (
    DEFAULT_WINDOWS,
    SlidingWindows,
    bike_totals,
    with_window_bounds,
)
from dockcast.sinks.keyed_table import KeyedTable
from dockcast.storage.scratch import materialize

_TOTALS_SCHEMA = "window_start TIMESTAMP, window_end TIMESTAMP, date STRING, num_bikes_available BIGINT"


def get_totals_table(path: str) -> KeyedTable:
    """Return the bike totals table, partitioned by date."""
    return KeyedTable(
        path,
        _TOTALS_SCHEMA,
        ["window_start", "window_end", "date"],
        "day",
        F.col("date"),
    )


def load_totals(
    table: KeyedTable,
    history: DataFrame,
    municipality: str = MUNICIPALITY,
    windows: SlidingWindows = DEFAULT_WINDOWS,
) -> None:
    """Load ``table`` with totals computed from the full ``history``."""
    table.replace_partitions(
        with_window_bounds(bike_totals(history, municipality, windows))
    )


def backfill_totals(
    table: KeyedTable,
    history: DataFrame,
    new_readings: DataFrame,
    municipality: str = MUNICIPALITY,
    windows: SlidingWindows = DEFAULT_WINDOWS,
) -> DataFrame:
    """Backfill ``table`` for ``new_readings``, the rows newly added to ``history``.

    Affected dates are recomputed from the history rather than incremented, so the backfill is
    idempotent. Only dates with a changed total are rewritten.

    Returns one row per total that was ``inserted`` or ``updated``, with its old and new value.
    """
    relevant = new_readings.filter(
        in_municipality(municipality) & F.isnotnull("duedate")
    )
    affected_dates = table.partitions_of(
        relevant.select(format_utc_date("duedate").alias("date"))
    )

    recomputed = with_window_bounds(
        bike_totals(_filter_by_days(history, affected_dates), municipality, windows)
    )
    existing = table.read(history.sparkSession, affected_dates).select(
        *table.key,
        F.col("num_bikes_available").alias("old_total"),
        F.lit(True).alias("known"),
    )
    change_type = F.when(F.isnull("known"), "inserted").when(
        ~F.col("old_total").eqNullSafe(F.col("num_bikes_available")), "updated"
    )
    compared = materialize(
        recomputed.join(existing, list(table.key), "left").withColumn(
            "change_type", change_type
        )
    )

    changes = compared.filter(F.isnotnull("change_type"))
    if changed_dates := table.partitions_of(changes):
        table.replace_partitions(
            compared.filter(F.col("date").isin(changed_dates)).select(
                *recomputed.columns
            )
        )
    return changes.select(
        "window_start",
        "date",
        "change_type",
        "old_total",
        F.col("num_bikes_available").alias("new_total"),
    )


def _filter_by_days(readings: DataFrame, dates: list[str]) -> DataFrame:
    """Filter readings to the given UTC dates, with a ``duedate`` range for predicate pushdown."""
    if not dates:
        return readings.limit(0)
    days = [F.lit(date).cast("date") for date in dates]
    first_day, last_day = (
        local_midnight(bound(F.array(*days)), "UTC")
        for bound in (F.array_min, F.array_max)
    )
    in_range = (F.col("duedate") >= first_day) & (
        F.col("duedate") < shift_timestamp(last_day, DAY)
    )
    return readings.filter(in_range & utc_day("duedate").isin(days))
