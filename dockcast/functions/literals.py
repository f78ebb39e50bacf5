"""Literal columns and DataFrames for small constants such as model parameters.

Values are serialised to one JSON string that the optimizer constant-folds. This takes a single JVM
call instead of one per value and needs no Python workers.
"""

import json
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType


def matrix_literal(rows: Iterable[Iterable[float]]) -> Column:
    """Return ``rows`` as an ``ARRAY<ARRAY<DOUBLE>>`` literal."""
    rows_json = json.dumps([[float(value) for value in row] for row in rows])
    return F.from_json(F.lit(rows_json), "ARRAY<ARRAY<DOUBLE>>")


def struct_array_literal(rows: Iterable[Sequence], schema: str) -> Column:
    """Return ``rows`` as a literal array of structs with the given DDL schema."""
    struct_type = StructType.fromDDL(schema)
    rows_json = json.dumps(
        [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    )
    return F.from_json(F.lit(rows_json), ArrayType(struct_type))


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from ``rows`` with the given DDL schema."""
    return spark.range(0, 1, numPartitions=1).select(
        F.inline(struct_array_literal(rows, schema))
    )


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame that the optimizer treats as an empty relation."""
    return create_literal_df(spark, [], schema).limit(0)
