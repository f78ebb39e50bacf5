"""Deterministic partitioning of training data, to make randomized algorithms reproducible."""

from pyspark.sql import DataFrame

from dockcast.storage.scratch import materialize


def repartition_deterministically(
    df: DataFrame, key: str, num_partitions: int
) -> DataFrame:
    """Repartition ``df`` and sort within partitions using only its unique ``key``.

    Spark's models generate random numbers per partition, so a seed gives reproducible results
    only if the layout is independent of the input files and the cluster size.
    """
    return materialize(df.repartition(num_partitions, key).sortWithinPartitions(key))
