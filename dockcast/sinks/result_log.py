"""An append-only log of results, stored as JSON Lines by default."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockcast.functions.literals import create_empty_df
from dockcast.operators.ordered import get_first_per_key
from dockcast.storage.files import Folder

_JSON_OPTIONS = {"timeZone": "UTC", "ignoreNullFields": "true"}


@dataclass(frozen=True)
class ResultLog:
    """A log with one ``batch=<label>`` partition per batch, written by the executors.

    ``schema`` is the record schema as DDL. JSON output omits null fields and uses UTC timestamps.
    """

    path: str
    schema: str
    file_format: str = "json"

    def append(self, df: DataFrame, batch: str) -> None:
        """Append ``df`` unless this batch is already in the log. Usable as an idempotent sink."""
        writer = df.write.format(self.file_format).options(**_JSON_OPTIONS)
        Folder(df.sparkSession, self.path).publish_once(f"batch={batch}", writer.save)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all records, including their ``batch`` label."""
        schema = f"{self.schema}, batch STRING"
        if not Folder(spark, self.path).exists():
            return create_empty_df(spark, schema)
        reader = spark.read.format(self.file_format).options(**_JSON_OPTIONS)
        return reader.schema(schema).load(self.path)

    def last_batch(self, spark: SparkSession) -> DataFrame:
        """Read the records of the latest batch without scanning older batches."""
        latest = Folder(spark, self.path).find_last("batch=*") or ""
        return (
            self.read(spark)
            .filter(F.col("batch") == latest.removeprefix("batch="))
            .drop("batch")
        )


def get_latest_versions(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return the row with the latest ``batch`` for each key of a log or collection."""
    return get_first_per_key(df, key_cols, [F.desc("batch")]).drop("batch")
