"""Document collections backed by MongoDB, the filesystem or a caller-provided store.

Connection details always come from the caller.
"""

import posixpath
from collections.abc import Sequence
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockcast.sinks import Sink
from dockcast.sinks.result_log import ResultLog


class Collection(Protocol):
    """Document store interface used by the jobs."""

    def insert(self, documents: DataFrame, batch: str) -> None:
        """Write a batch of documents. Rewriting an ``_id`` must not create a duplicate."""

    def read(self, spark: SparkSession, schema: str) -> DataFrame:
        """Return all documents with the fields in the DDL string ``schema``, plus ``batch``."""

    def last_batch(self, spark: SparkSession, schema: str) -> DataFrame:
        """Return the documents in the latest batch."""


@dataclass(frozen=True)
class MongoCollection:
    """A MongoDB collection. Requires the MongoDB Spark connector, version 10 or later."""

    uri: str = field(repr=False)
    database: str
    name: str

    def insert(self, documents: DataFrame, batch: str) -> None:
        writer = documents.withColumn("batch", F.lit(batch)).write.format("mongodb")
        upsert_options = {
            "operationType": "replace",
            "upsertDocument": "true",
            "idFieldList": "_id",
        }
        writer.options(**self._connection(), **upsert_options).mode("append").save()

    def read(self, spark: SparkSession, schema: str) -> DataFrame:
        reader = spark.read.format("mongodb").options(**self._connection())
        return reader.schema(f"{schema}, batch STRING").load()

    def last_batch(self, spark: SparkSession, schema: str) -> DataFrame:
        documents = self.read(spark, schema)
        latest_batch = documents.agg(F.max("batch")).first()[0]
        return documents.filter(F.col("batch") == latest_batch).drop("batch")

    def _connection(self) -> dict[str, str]:
        return {
            "connection.uri": self.uri,
            "database": self.database,
            "collection": self.name,
        }


@dataclass(frozen=True)
class FolderCollection:
    """JSON documents under ``<root>/<database>/<name>``, for running without a database."""

    root: str
    database: str
    name: str

    def insert(self, documents: DataFrame, batch: str) -> None:
        self._log(documents.schema.toDDL()).append(documents, batch)

    def read(self, spark: SparkSession, schema: str) -> DataFrame:
        return self._log(schema).read(spark)

    def last_batch(self, spark: SparkSession, schema: str) -> DataFrame:
        return self._log(schema).last_batch(spark)

    def _log(self, schema: str) -> ResultLog:
        return ResultLog(posixpath.join(self.root, self.database, self.name), schema)


def open_collection(connection: str, database: str, name: str) -> Collection:
    """Open a MongoDB collection if ``connection`` is a MongoDB URI, else a folder collection."""
    if connection.startswith(("mongodb://", "mongodb+srv://")):
        return MongoCollection(connection, database, name)
    return FolderCollection(connection, database, name)


def make_document_sink(collection: Collection, key_columns: Sequence[str]) -> Sink:
    """Return an append-only sink that inserts each row as a new document.

    The ``_id`` is derived from the batch label and ``key_columns``, so retrying a failed batch or
    task writes the same documents without creating duplicates.
    """

    def write_batch(df: DataFrame, batch: str) -> None:
        row_key = F.to_json(F.struct(*key_columns), {"timeZone": "UTC"})
        document_id = F.concat_ws("/", F.lit(batch), F.sha2(row_key, 256))
        collection.insert(df.select(document_id.alias("_id"), "*"), batch)

    return write_batch
