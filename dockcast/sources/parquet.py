"""Batch and streaming readers for Parquet files that contain JSON payloads."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

PARTITIONS_SETTING = "spark.dockcast.payloads.partitions"


def build_batch_limit_options(
    max_files: int | None = None, size: int | None = None
) -> dict[str, int]:
    """Build file source options that limit each micro-batch by file count or size in bytes."""
    limits = {"maxFilesPerTrigger": max_files, "maxBytesPerTrigger": size}
    return {name: limit for name, limit in limits.items() if limit}


def scan_payloads(
    spark: SparkSession,
    path: str,
    schema: StructType,
    streaming: bool,
    **options: str | int
) -> DataFrame:
    """Read a Parquet file, or a folder recursively. The first column must be an id.

    Payloads are parsed in the task that reads them. JSON compresses so well that a single input
    split can take seconds to parse. To increase parallelism when reading a few small files, set
    :data:`PARTITIONS_SETTING` to repartition the rows by id into that many partitions.
    """
    reader = spark.readStream if streaming else spark.read
    df = (
        reader.schema(schema).options(recursiveFileLookup=True, **options).parquet(path)
    )
    num_partitions = spark.conf.get(PARTITIONS_SETTING, None)
    return (
        df.repartition(int(num_partitions), schema.names[0]) if num_partitions else df
    )
