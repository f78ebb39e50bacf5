"""Consumers of the station topic that track per-station state."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from dockcast.functions.times import DAY, period_index, shift_timestamp
from dockcast.operators import latest
from dockcast.operators.messages import STATION_FEED
from dockcast.operators.series import CONTINUITY_GAP, STATION_KEY
from dockcast.operators.updates import UPDATE_KEY
from dockcast.schemas import BIKES, COMMUNE, DOCKS
from dockcast.sinks.keyed_table import KeyedTable
from dockcast.sinks.result_log import ResultLog
from dockcast.sources.topics import Topic
from dockcast.storage.frames import cached
from dockcast.streaming.runner import (
    LARGE_STATE_SETTINGS,
    Run,
    consume,
    start,
    start_single_pass,
)

# Part of the storage layout. The number of write tasks per bucket scales with the bucket's size.
_STATION_BUCKETS = 8
_SESSION_PARTITION_PERIOD = 7 * DAY

# Merge sessions within each partition first, so a skewed station shuffles sessions, not messages.
_MERGE_SESSIONS_BEFORE_SHUFFLE = {
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true"
}


def _get_station_table(path: str, schema: str) -> KeyedTable:
    bucket = F.pmod(F.xxhash64(*STATION_KEY), F.lit(_STATION_BUCKETS))
    return KeyedTable(path, schema, STATION_KEY, "bucket", bucket)


def get_latest_state_table(path: str) -> KeyedTable:
    """Return the table maintained by :func:`start_latest_state`."""
    return _get_station_table(
        path,
        f"stationcode STRING, duedate TIMESTAMP, message_id BIGINT, {BIKES} INT, {DOCKS} INT,"
        f" capacity INT, {COMMUNE} STRING, messages BIGINT",
    )


def start_latest_state(
    spark: SparkSession, topic: Topic, output: str, run: Run
) -> StreamingQuery:
    """Upsert each station's latest bike and dock counts. Late data never overwrites newer state."""
    latest_df = latest.get_latest_per_station(consume(spark, topic, STATION_FEED, run))
    return start(
        latest_df,
        get_latest_state_table(output).amend,
        "update",
        run,
        LARGE_STATE_SETTINGS,
    )


def get_sessions_table(path: str) -> KeyedTable:
    """Return the table maintained by :func:`start_sessions`, partitioned by session end week."""
    schema = (
        "stationcode STRING, first_duedate TIMESTAMP, last_duedate TIMESTAMP, messages BIGINT,"
        " min_bikes INT, max_bikes INT"
    )
    week = period_index("last_duedate", _SESSION_PARTITION_PERIOD)
    return KeyedTable(path, schema, [*STATION_KEY, "last_duedate"], "week", week)


def start_sessions(
    spark: SparkSession,
    topic: Topic,
    output: str,
    run: Run,
    max_gap: timedelta = CONTINUITY_GAP,
) -> StreamingQuery:
    """Sessionize each station's messages and maintain the sessions table.

    Each batch's sessions are merged with stored sessions within ``max_gap``, and only the changes
    are written. A late message can merge two sessions of any age; on-time messages only require
    reading the latest week.
    """
    table = get_sessions_table(output)

    def merge_sessions(batch_df: DataFrame, batch_label: str) -> None:
        batch_spark = batch_df.sparkSession
        with cached(latest.sessionize_updates(batch_df, max_gap)) as new_sessions_df:
            min_week = period_index(
                shift_timestamp(F.min("first_duedate"), -max_gap),
                _SESSION_PARTITION_PERIOD,
            )
            stored_df = table.read_from(
                batch_spark, new_sessions_df.agg(min_week).first()[0]
            )
            table.amend(
                latest.compute_session_changes(stored_df, new_sessions_df, max_gap),
                batch_label,
            )

    messages_df = consume(spark, topic, STATION_FEED.only(*STATION_KEY, BIKES), run)
    updates_df = messages_df.dropna(subset=UPDATE_KEY).select(*UPDATE_KEY, BIKES)
    return start_single_pass(
        updates_df, merge_sessions, run, _MERGE_SESSIONS_BEFORE_SHUFFLE
    )


def get_alert_log(path: str) -> ResultLog:
    """Return the log that :func:`start_alerts` appends to."""
    schema = (
        "message_id BIGINT, stationcode STRING, duedate TIMESTAMP, previous_state STRING,"
        " state STRING"
    )
    return ResultLog(path, schema, "parquet")


def start_alerts(
    spark: SparkSession, topic: Topic, output: str, run: Run
) -> StreamingQuery:
    """Log an alert whenever a station becomes empty, full or ok. Stale messages are ignored.

    Each batch is processed in time slices rather than per station, so that a skewed station cannot
    cause a straggler task. Between batches, one state row per station is stored in the checkpoint
    directory.
    """
    alert_log = get_alert_log(output)
    state_table = _get_station_table(
        run.part("station-states").progress,
        "stationcode STRING, duedate TIMESTAMP, state STRING",
    )

    def emit_alerts(batch_df: DataFrame, batch_label: str) -> None:
        batch_spark = batch_df.sparkSession
        if state_table.has_applied(batch_spark, batch_label):
            return
        with cached(latest.get_first_reports(batch_df)) as reports_df:
            known_states_df = state_table.read(
                batch_spark, state_table.partitions_of(reports_df)
            )
            with cached(
                latest.drop_out_of_order_reports(
                    latest.seed_with_known_states(reports_df, known_states_df)
                )
            ) as in_order_df:
                in_order_df.count()
                reports_df.unpersist()
                # Update the state table last, so that a retried batch produces the same alerts.
                with cached(latest.detect_state_changes(in_order_df)) as alerts_df:
                    if alerts_df.count():
                        alert_log.append(alerts_df, batch_label)
                state_table.amend(latest.get_final_states(in_order_df), batch_label)

    required_cols = [*UPDATE_KEY, BIKES, DOCKS]
    messages_df = consume(spark, topic, STATION_FEED.only(*required_cols), run).dropna(
        subset=required_cols
    )
    return start_single_pass(messages_df.drop("value"), emit_alerts, run)
