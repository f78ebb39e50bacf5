"""Load the station history table (one row per update) and merge topic messages into it."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockcast.functions.times import utc_day
from dockcast.operators.updates import (
    COUNT_COLUMNS,
    UPDATE_KEY,
    deduplicate_station_readings,
)
from dockcast.schemas import BIKES, DOCKS
from dockcast.sinks.keyed_table import KeyedTable
from dockcast.storage.scratch import materialize

_VALUE_COLUMNS = ("received_at", *COUNT_COLUMNS)
_SCHEMA = (
    f"stationcode STRING, duedate TIMESTAMP, received_at TIMESTAMP, {BIKES} INT, {DOCKS} INT,"
    " capacity INT, merge_action STRING"
)


def get_history_table(path: str) -> KeyedTable:
    """Return the table of station updates, partitioned by UTC day.

    ``merge_action`` records the last merge action applied to a row: ``inserted``, ``updated``, or
    ``kept`` if the row is unchanged since it was loaded.
    """
    return KeyedTable(path, _SCHEMA, UPDATE_KEY, "day", utc_day("duedate"))


def load_history(table: KeyedTable, readings: DataFrame) -> None:
    """Overwrite the partitions covered by ``readings`` with the last row received per update."""
    updates = deduplicate_station_readings(readings).select(
        *UPDATE_KEY, *_VALUE_COLUMNS
    )
    table.replace_partitions(updates.withColumn("merge_action", F.lit("kept")))


def merge_messages(table: KeyedTable, messages: DataFrame) -> None:
    """Upsert ``messages``: insert new keys, and update rows when a later message changes the counts.

    Only changed day partitions are rewritten, in a single atomic commit. Merging the same messages
    again therefore writes nothing, and an interrupted merge leaves the table unchanged.
    """
    spark = messages.sparkSession
    join_keys = list(UPDATE_KEY)
    incoming = materialize(
        deduplicate_station_readings(messages, id_column="message_id").select(
            *join_keys, *_VALUE_COLUMNS
        )
    )
    existing = table.read(spark, table.partitions_of(incoming)).select(
        *join_keys,
        F.col("received_at").alias("stored_at"),
        F.struct(*COUNT_COLUMNS).alias("stored_counts"),
    )
    is_correction = (F.col("received_at") > F.col("stored_at")) & (
        F.struct(*COUNT_COLUMNS) != F.col("stored_counts")
    )
    action = F.when(F.isnull("stored_at"), "inserted").when(is_correction, "updated")
    changes = materialize(
        incoming.join(existing, join_keys, "left")
        .select(*join_keys, *_VALUE_COLUMNS, action.alias("merge_action"))
        .filter(F.isnotnull("merge_action"))
    )
    if not changes.isEmpty():
        table.upsert(changes)
