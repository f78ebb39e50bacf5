"""Export result tables to a fixed path for dashboards and other downstream consumers."""

from pyspark.sql import DataFrame

from dockcast.storage.files import Folder
from dockcast.storage.frames import write_partitioned

CURRENT_DIR = "current"

_TIMESTAMP_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}

# File format -> read and write options for a lossless round trip.
FORMAT_OPTIONS = {
    "parquet": {},
    "json": _TIMESTAMP_OPTIONS,
    "csv": {
        **_TIMESTAMP_OPTIONS,
        "header": "true",
        "escape": '"',
        "multiLine": "true",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    },
}

# Use a null sentinel absent from the data, or the CSV reader parses quoted empty strings as null.
_READ_OPTIONS = {"nullValue": "\0"}


def export_table(
    df: DataFrame,
    folder: str,
    partition_by: str | None = None,
    file_format: str = "parquet",
) -> DataFrame:
    """Write ``df`` to ``<folder>/current`` and return the data read back from that path.

    A rerun replaces the export only after the new one is fully written. The previous export is
    kept under ``<folder>/_previous``.
    """
    spark = df.sparkSession
    options = FORMAT_OPTIONS[file_format]

    def write(path: str) -> None:
        if partition_by:
            write_partitioned(df, partition_by, path, file_format, **options)
        else:
            df.write.save(path, file_format, **options)

    target = Folder(spark, folder)
    target.publish(CURRENT_DIR, write)
    reader = spark.read.options(**options, **_READ_OPTIONS)
    return reader.load(target.join(CURRENT_DIR), file_format, df.schema).select(
        *df.columns
    )
