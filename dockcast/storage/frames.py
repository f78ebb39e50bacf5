"""Shared helpers for writing and caching DataFrames."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame

from dockcast.session import configured

# File creation dominates the cost of writing small files, so write small partitions in parallel
# instead of letting AQE coalesce them into one task.
PARALLEL_SMALL_WRITES = {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k"}


def write_partitioned(
    rows: DataFrame,
    partition_col: str,
    path: str,
    file_format: str = "parquet",
    **options: str
) -> None:
    """Write ``rows`` partitioned by ``partition_col``, with even file sizes regardless of skew."""
    with configured(rows.sparkSession, PARALLEL_SMALL_WRITES):
        rows.hint("rebalance", partition_col).write.save(
            path, file_format, partitionBy=partition_col, **options
        )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of the block. Lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
