"""API responses landed by a poller, read as ``snapshot_id``, ``fetched_at`` and ``body``."""

from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockcast.defaults import RESPONSE_BYTES_PER_BATCH
from dockcast.schemas import RESPONSE
from dockcast.sources.parquet import build_batch_limit_options, scan_payloads

Layout = Literal["table", "files"]


def read_responses(
    spark: SparkSession,
    path: str,
    layout: Layout = "table",
    streaming: bool = False,
    bytes_per_batch: int | None = RESPONSE_BYTES_PER_BATCH,
) -> DataFrame:
    """Read a Parquet ``table`` of responses, or a folder of ``files`` with one response each.

    In the ``files`` layout, each file becomes one row, even if it spans multiple lines. Its id is
    a hash of its path and its fetch time is its modification time. Streaming reads never split a
    file, so ``bytes_per_batch`` is an approximate limit.
    """
    limit_options = build_batch_limit_options(size=bytes_per_batch)
    if layout == "table":
        return scan_payloads(spark, path, RESPONSE, streaming, **limit_options)
    reader = spark.readStream.options(**limit_options) if streaming else spark.read
    return reader.text(path, wholetext=True, recursiveFileLookup=True).select(
        F.xxhash64("_metadata.file_path").alias("snapshot_id"),
        F.col("_metadata.file_modification_time").alias("fetched_at"),
        F.col("value").alias("body"),
    )
