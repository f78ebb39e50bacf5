"""Derive latest states, activity sessions and state changes from topic messages.

Input messages must be decoded and include ``message_id`` and ``received_at``.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dockcast.functions.measures import station_state
from dockcast.functions.payloads import weather_event_time
from dockcast.functions.times import (
    DAY,
    hour_start,
    to_interval_string,
    to_micros,
    is_within_gap,
)
from dockcast.operators.ordered import get_first_per_key, with_preceding_extreme
from dockcast.operators.series import CONTINUITY_GAP, STATION_KEY
from dockcast.operators.updates import COUNT_COLUMNS, UPDATE_KEY
from dockcast.schemas import BIKES, COMMUNE, DOCKS

_MIN_ARRIVAL_SENTINEL = -(2**63)


def get_latest_per_station(messages: DataFrame) -> DataFrame:
    """Return each station's latest update and message count, breaking ties by latest arrival."""
    latest = F.max(
        F.struct("duedate", "received_at", "message_id", *COUNT_COLUMNS, COMMUNE)
    )
    return (
        messages.dropna(subset=UPDATE_KEY)
        .groupBy(*STATION_KEY)
        .agg(latest.alias("newest"), F.count("*").alias("messages"))
        .select(*STATION_KEY, "newest.*", "messages")
        .drop("received_at")
    )


def with_weather_hour(messages: DataFrame) -> DataFrame:
    """Add ``event_time`` and ``hour_start``, dropping weather messages without an event time."""
    timestamped = messages.withColumn("event_time", weather_event_time()).dropna(
        subset="event_time"
    )
    return timestamped.withColumn("hour_start", hour_start("event_time"))


def get_latest_per_hour(messages: DataFrame) -> DataFrame:
    """Return the last weather message received and the message count for each UTC hour."""
    latest = F.max(F.struct("received_at", "message_id", "temperature", "wind"))
    return (
        with_weather_hour(messages)
        .groupBy("hour_start")
        .agg(latest.alias("last"), F.count("*").alias("messages"))
        .select("hour_start", "last.*", "messages")
        .drop("received_at")
    )


def sessionize_updates(
    messages: DataFrame, max_gap: timedelta = CONTINUITY_GAP
) -> DataFrame:
    """Group each station's updates into session windows with an inactivity gap of ``max_gap``."""
    return (
        messages.dropna(subset=UPDATE_KEY)
        .groupBy(*STATION_KEY, F.session_window("duedate", to_interval_string(max_gap)))
        .agg(
            F.min("duedate").alias("first_duedate"),
            F.max("duedate").alias("last_duedate"),
            F.count("*").alias("messages"),
            F.min(BIKES).alias("min_bikes"),
            F.max(BIKES).alias("max_bikes"),
        )
        .drop("session_window")
    )


def compute_session_changes(
    stored: DataFrame, incoming: DataFrame, max_gap: timedelta = CONTINUITY_GAP
) -> DataFrame:
    """Compute the upserts and deletes needed to merge ``incoming`` sessions into ``stored``.

    Returns new and updated sessions. A stored session merged into one with a later end is flagged
    as ``removed``. Sessions are hours apart, so each station's window partition stays small.
    """
    incoming_bounds = incoming.groupBy(*STATION_KEY).agg(
        F.min("first_duedate").alias("since"), F.max("last_duedate").alias("until")
    )
    may_merge = is_within_gap("last_duedate", "since", max_gap) & is_within_gap(
        "until", "first_duedate", max_gap
    )
    candidates = (
        stored.join(incoming_bounds, list(STATION_KEY))
        .filter(may_merge)
        .select(*stored.columns)
    )
    sessions = candidates.withColumn("stored_end", F.col("last_duedate")).unionByName(
        incoming, allowMissingColumns=True
    )
    ordered_window = Window.partitionBy(*STATION_KEY).orderBy("first_duedate")
    max_previous_end = F.max("last_duedate").over(
        ordered_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    merged = (
        sessions.withColumn(
            "opens", ~is_within_gap(max_previous_end, "first_duedate", max_gap)
        )
        .withColumn("session", F.count_if("opens").over(ordered_window))
        .groupBy(*STATION_KEY, "session")
        .agg(
            F.min("first_duedate").alias("first_duedate"),
            F.max("last_duedate").alias("end"),
            F.sum("messages").alias("messages"),
            F.min("min_bikes").alias("min_bikes"),
            F.max("max_bikes").alias("max_bikes"),
            F.collect_list("stored_end").alias("stored_ends"),
            F.bool_or(F.isnull("stored_end")).alias("changed"),
        )
    )
    return (
        merged.filter("changed")
        .withColumn(
            "last_duedate", F.explode(F.array_union("stored_ends", F.array("end")))
        )
        .select(
            *stored.columns, (F.col("last_duedate") != F.col("end")).alias("removed")
        )
    )


def get_first_reports(messages: DataFrame) -> DataFrame:
    """Deduplicate by update key, keeping the first message with its ``state`` and ``arrival``."""
    reports = messages.dropna(subset=[*UPDATE_KEY, BIKES, DOCKS]).select(
        *UPDATE_KEY,
        station_state().alias("state"),
        F.unix_micros("received_at").alias("at"),
        "message_id",
    )
    return get_first_per_key(reports, UPDATE_KEY, ["at", "message_id"]).select(
        *UPDATE_KEY, "state", F.struct("at", "message_id").alias("arrival")
    )


def seed_with_known_states(reports: DataFrame, states: DataFrame) -> DataFrame:
    """Union each reporting station's known state with its newer :func:`get_first_reports` rows.

    Reports at or before the known ``duedate`` are dropped. Known states become seed rows with a
    null ``message_id`` and an ``arrival`` that sorts before all other reports.
    """
    known_states = states.join(
        reports.select(*STATION_KEY).distinct(), list(STATION_KEY), "left_semi"
    )
    newer_reports = reports.join(
        known_states.select(*STATION_KEY, F.col("duedate").alias("known")),
        list(STATION_KEY),
        "left",
    ).filter(F.isnull("known") | (F.col("duedate") > F.col("known")))
    seed_arrival = F.struct(
        F.lit(_MIN_ARRIVAL_SENTINEL).alias("at"),
        F.lit(None).cast("long").alias("message_id"),
    )
    return newer_reports.drop("known").unionByName(
        known_states.withColumn("arrival", seed_arrival)
    )


def drop_out_of_order_reports(reports: DataFrame) -> DataFrame:
    """Drop :func:`get_first_reports` rows that arrived after a newer update for the same station."""
    newest_first = -F.unix_micros("duedate")
    with_min_arrival = with_preceding_extreme(
        reports, STATION_KEY, newest_first, "arrival", "min", [to_micros(DAY)]
    )
    is_in_order = F.isnull("arrival_before") | (
        F.col("arrival") < F.col("arrival_before")
    )
    return with_min_arrival.filter(is_in_order).select(
        "arrival.message_id", *UPDATE_KEY, "state"
    )


def detect_state_changes(in_order_reports: DataFrame) -> DataFrame:
    """Return reports whose state differs from the station's previous state (initially ``ok``).

    Takes the output of :func:`drop_out_of_order_reports`.
    """
    reports = in_order_reports.withColumn("report", F.struct("duedate", "state"))
    oldest_first = F.unix_micros("duedate")
    return (
        with_preceding_extreme(
            reports, STATION_KEY, oldest_first, "report", "max", [to_micros(DAY)]
        )
        .withColumn("previous_state", F.coalesce("report_before.state", F.lit("ok")))
        .filter(F.isnotnull("message_id") & (F.col("state") != F.col("previous_state")))
        .select("message_id", *STATION_KEY, "duedate", "previous_state", "state")
    )


def get_final_states(in_order_reports: DataFrame) -> DataFrame:
    """Return the latest ``duedate`` and ``state`` for each station, ignoring seed rows.

    Takes the output of :func:`drop_out_of_order_reports`.
    """
    new_reports = in_order_reports.filter(F.isnotnull("message_id"))
    latest = F.max(F.struct("duedate", "state")).alias("newest")
    return (
        new_reports.groupBy(*STATION_KEY).agg(latest).select(*STATION_KEY, "newest.*")
    )
