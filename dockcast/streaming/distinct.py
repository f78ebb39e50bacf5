"""Streaming deduplication that never drops late messages.

Without a watermark, ``dropDuplicates`` would keep every key in executor state indefinitely,
shuffle all duplicates of a key to one task, and retain an arbitrary row. This module stores keys
in a time-partitioned table, reduces duplicates before the shuffle, and lets the caller choose
which row to retain.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockcast.operators.ordered import get_first_per_key
from dockcast.sinks import Sink
from dockcast.sinks.keyed_table import KeyedTable
from dockcast.storage.frames import cached


def make_deduplicating_sink(
    state_table: KeyedTable,
    order_by: Sequence[Column | str],
    aggregate_fn: Callable[[DataFrame, DataFrame], DataFrame],
    sink: Sink,
) -> Sink:
    """Return a sink that stores the first row per key, ranked by ``order_by``, in ``state_table``.

    A row is written only if its key is new or it sorts before the stored row. ``aggregate_fn``
    receives the deduplicated rows of the affected partitions and the incoming batch. Its result is
    written to ``sink``. Each result row must therefore depend on only one partition.
    """

    def write_batch(df: DataFrame, batch: str) -> None:
        spark = df.sparkSession
        key = F.struct(*state_table.key)
        partitions = state_table.partitions_of(df)
        keys_df = df.select(key.alias("offered"))
        existing_df = state_table.read(spark, partitions).join(
            keys_df, key == F.col("offered"), "left_semi"
        )
        candidates_df = df.withColumn("new", F.lit(True)).unionByName(
            existing_df, allowMissingColumns=True
        )
        deduped_df = get_first_per_key(
            candidates_df, state_table.key, [*order_by, F.asc_nulls_first("new")]
        )
        state_table.amend(deduped_df.filter("new").drop("new"), batch)
        with cached(
            aggregate_fn(state_table.read(spark, partitions), df)
        ) as aggregated_df:
            if aggregated_df.count():
                sink(aggregated_df, batch)

    return write_batch
