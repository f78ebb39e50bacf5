"""DataFrame helpers shared across operators."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dockcast.session import configured
from dockcast.storage.scratch import resolve_work_folder

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_MAX_ID = 2**63 - 1
_WRITE_SETTINGS = {
    # Upstream shuffle files are no longer needed once the table is written.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}


def stored(rows: DataFrame, name: str) -> DataFrame:
    """Materialize ``rows`` as a new Parquet table in the shared work folder and read it back.

    This truncates the lineage in a way that survives executor loss. It also gives Spark size
    statistics, so the table is only broadcast if it is small.
    """
    spark = rows.sparkSession
    path = resolve_work_folder(spark, name)
    with configured(spark, _WRITE_SETTINGS):
        rows.write.parquet(path, compression="zstd")
    return spark.read.schema(rows.schema).parquet(path)


def unique_column_name(rows: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it does not collide with a column of ``rows``."""
    existing_names = {column.lower() for column in rows.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(rows: DataFrame, struct_column: Column) -> DataFrame:
    """Add a struct's fields as top-level columns, replacing columns of the same name."""
    temp_column = unique_column_name(rows, "record")
    struct_df = rows.withColumn(temp_column, struct_column)
    fields = struct_df.schema[temp_column].dataType.names
    return struct_df.withColumns(
        {field: F.col(temp_column)[field] for field in fields}
    ).drop(temp_column)


def to_utf8_bytes(text: str) -> Column:
    """Cast a text column to binary, treating null as empty."""
    return F.coalesce(F.col(text).cast("binary"), F.lit(b""))


def document_key(id_column: str, text_column: str) -> Column:
    """Build a non-null, sortable key that identifies a document.

    Keys sort by integer id, nulls last. A text hash distinguishes rows that share an id, so only
    rows with the same id and text have the same key.
    """
    return F.struct(
        F.coalesce(F.col(id_column).cast("long"), F.lit(_MAX_ID)).alias("id"),
        F.xxhash64(to_utf8_bytes(text_column)).alias("text_hash"),
    )


def deduplicate_by_key(rows: DataFrame, key: str, text_column: str) -> DataFrame:
    """Keep one row per ``key``, using the columns other than the text as tie-breakers.

    A subsequent join on ``key`` does not reshuffle the texts. To allow this, all key fields are
    made nullable to match a materialized table; otherwise the join would cast the key.
    """
    rows = rows.withColumn(
        key, F.col(key).cast(rows.schema[key].dataType.simpleString())
    )
    sort_columns = [
        f"`{name.replace('`', '``')}`" for name in rows.columns if name != text_column
    ]
    rank_column = unique_column_name(rows, "place")
    window = Window.partitionBy(key).orderBy(F.struct(*sort_columns).cast("string"))
    return (
        rows.withColumn(rank_column, F.row_number().over(window))
        .filter(F.col(rank_column) == 1)
        .drop(rank_column)
    )


def join_aggregate(
    rows: DataFrame, aggregate_df: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join an aggregate with one row per ``key`` to ``rows``, allowing skew join optimization.

    Spark only splits a skewed partition if both sides come directly from a shuffle, and it would
    reuse the aggregate's partitioning. Wrapping the join key in a struct forces both to shuffle.

    Neither side is broadcast. Spark estimates the size of exploded rows from their source table,
    so it would underestimate them and collect them all in one process.
    """
    join_key = unique_column_name(rows, "packed")
    aggregate_df = (
        aggregate_df.withColumn(join_key, F.struct(*key)).drop(*key).hint("merge")
    )
    return rows.join(aggregate_df, F.struct(*key) == F.col(join_key), how).drop(
        join_key
    )


def with_running_totals(
    rows: DataFrame,
    by: Sequence[str],
    order_by: Sequence[Column],
    totals: Mapping[str, Column],
) -> DataFrame:
    """Add a running sum of each of ``totals`` per ``by`` group, including the current row.

    A plain window would sort a whole group in one task. Instead, the rows are range-partitioned,
    each partition is summed independently, and the totals of the preceding partitions are added
    as an offset. The ``by`` columns must not be null.
    """
    partitioned_df = rows.repartitionByRange(*by, *order_by).withColumn(
        "range", F.spark_partition_id()
    )
    partitioned_df = stored(partitioned_df, "ranges")
    preceding_window = (
        Window.partitionBy(*by)
        .orderBy("range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    preceding_totals = F.struct(
        *(F.sum(name).over(preceding_window).alias(name) for name in totals)
    )
    offsets_df = (
        partitioned_df.groupBy(*by, "range")
        .agg(*(F.sum(value).alias(name) for name, value in totals.items()))
        .select(*by, "range", preceding_totals.alias("carried"))
    )
    running_window = (
        Window.partitionBy(*by, "range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_totals = {
        name: F.sum(value).over(running_window) + F.zeroifnull(F.col("carried")[name])
        for name, value in totals.items()
    }
    return (
        partitioned_df.join(offsets_df, [*by, "range"])
        .withColumns(running_totals)
        .drop("range", "carried")
    )


def exact_quantiles(
    rows: DataFrame, by: str, value: str, probabilities: Sequence[float]
) -> DataFrame:
    """Compute exact ``quantiles`` of ``value`` per ``by`` group, using linear interpolation.

    Spark's ``percentile`` collects a group's values in one task; this ranks them across range
    partitions instead. Neither column may be null.
    """
    counts_df = rows.groupBy(by, value).count()
    ranked_df = with_running_totals(
        counts_df, [by], [F.col(value)], {"up_to": F.col("count")}
    )
    group_sizes_df = rows.groupBy(by).agg(F.count("*").alias("group_size"))

    def interpolate_quantile(probability: float) -> Column:
        position = probability * (F.col("group_size") - 1)
        lower, upper = (
            F.min(F.when(F.col("up_to") > round_fn(position), F.col(value)))
            for round_fn in (F.floor, F.ceil)
        )
        return lower + (upper - lower) * F.max(position - F.floor(position))

    quantiles = F.array(*map(interpolate_quantile, probabilities)).alias("quantiles")
    return ranked_df.join(group_sizes_df, by).groupBy(by).agg(quantiles)
