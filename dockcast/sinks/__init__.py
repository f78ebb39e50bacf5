"""Output sinks: the console, JSON Lines logs, document collections, tables and exports.

A sink is any function that takes a DataFrame and a batch label of the form ``<run name>-<number>``.
The label is stable when a batch is retried after a failure, and sorts after the labels of earlier
batches in the same run. Durable sinks use it to write each batch exactly once.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame

Sink = Callable[[DataFrame, str], None]


def fan_out(*sinks: Sink) -> Sink:
    """Return a sink that writes each batch to all of ``sinks`` in order."""

    def write_batch(df: DataFrame, batch: str) -> None:
        for sink in sinks:
            sink(df, batch)

    return write_batch
