"""Console sink for printing results."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_COLUMN_SEPARATOR = " | "


def print_rows(rows: DataFrame) -> None:
    """Print a header and all rows in sorted order, without truncating values.

    Spark's console sink collects a whole batch in memory and then shows twenty rows. Here the
    executors format the lines, and the driver fetches them one partition at a time.
    """
    string_cols = [
        F.coalesce(F.col(name).cast("string"), F.lit("null")) for name in rows.columns
    ]
    print(_COLUMN_SEPARATOR.join(rows.columns))
    lines = rows.sort(*rows.columns).select(
        F.concat_ws(_COLUMN_SEPARATOR, *string_cols)
    )
    for (line,) in lines.toLocalIterator():
        print(line)


def print_batch(rows: DataFrame, batch: str) -> None:
    """Print the batch label followed by its rows. Can be used as a sink."""
    print(f"--- batch {batch} ---")
    print_rows(rows)
    print(flush=True)
