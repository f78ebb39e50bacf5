"""Find intervals in which a station's attributes, state or bike count stayed unchanged.

All functions take the output of :func:`dockcast.operators.updates.deduplicate_station_readings`.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockcast.functions.measures import station_state
from dockcast.functions.times import to_micros, micros_between, is_within_gap
from dockcast.operators.ordered import find_runs
from dockcast.operators.series import CONTINUITY_GAP, SILENCE_GAP, STATION_KEY
from dockcast.schemas import BIKES, COMMUNE, DOCKS

DIRECTORY_ATTRIBUTES = ("name", COMMUNE, "capacity")


def build_attribute_history(updates: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each station's name, municipality and capacity.

    ``valid_to`` is null for the current version. Reverting to earlier values starts a new version.
    """
    complete_updates = updates.dropna(subset=DIRECTORY_ATTRIBUTES)
    return find_runs(
        complete_updates, STATION_KEY, "duedate", DIRECTORY_ATTRIBUTES
    ).select(
        *STATION_KEY,
        F.col("first_at").alias("valid_from"),
        F.col("next_at").alias("valid_to"),
        *DIRECTORY_ATTRIBUTES,
        F.col("length").alias("updates"),
    )


def find_empty_full_episodes(
    updates: DataFrame, max_gap: timedelta = CONTINUITY_GAP
) -> DataFrame:
    """Find periods in which a station had no bikes or no free docks.

    ``ended_at`` is null if no update follows the episode within ``max_gap``.
    """
    states = updates.dropna(subset=[BIKES, DOCKS]).withColumn("state", station_state())
    is_empty_or_full = F.col("state") != "ok"
    return find_runs(
        states, STATION_KEY, "duedate", ["state"], max_gap, wanted=is_empty_or_full
    ).select(
        *STATION_KEY,
        F.col("first_at").alias("started_at"),
        "state",
        F.col("last_at").alias("last_seen_at"),
        F.when(is_within_gap("last_at", "next_at", max_gap), F.col("next_at")).alias(
            "ended_at"
        ),
        F.col("length").alias("updates"),
    )


def detect_feed_faults(
    updates: DataFrame,
    max_gap: timedelta = SILENCE_GAP,
    frozen_threshold: timedelta = timedelta(hours=24),
) -> DataFrame:
    """Detect reporting gaps and frozen bike counts for each station.

    A gap longer than ``max_gap`` is a ``silent`` fault. A count reported unchanged for at least
    ``frozen_threshold`` is a ``frozen`` fault. Both are found in a single pass by checking the
    duration of each run of equal counts and the gap that follows it.
    """

    def build_fault(
        name: str, condition: Column, start: str, end: str, update_count: Column
    ) -> Column:
        return F.struct(
            condition.alias("found"),
            F.lit(name).alias("fault"),
            F.col(start).alias("started_at"),
            F.col(end).alias("ended_at"),
            update_count.cast("long").alias("updates"),
        )

    is_frozen = micros_between("first_at", "last_at") >= to_micros(frozen_threshold)
    is_silent = ~is_within_gap("last_at", "next_at", max_gap)
    candidates = F.array(
        build_fault("frozen", is_frozen, "first_at", "last_at", F.col("length")),
        build_fault("silent", is_silent, "last_at", "next_at", F.lit(2)),
    )
    valid_updates = updates.filter(F.isnotnull(BIKES))
    runs = find_runs(
        valid_updates,
        STATION_KEY,
        "duedate",
        [BIKES],
        max_gap,
        wanted=is_frozen | is_silent,
    )
    return runs.select(*STATION_KEY, F.inline(candidates)).filter("found").drop("found")
