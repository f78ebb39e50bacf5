"""Message topics backed by Kafka, or by a folder when no broker is available.

Both read and write rows of ``message_id``, ``received_at`` and ``value``. A folder topic preserves
the supplied id and timestamp, whereas a broker assigns its own. Messages have no key.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Literal, Protocol
from zlib import crc32

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from dockcast.schemas import TOPIC_RECORD
from dockcast.sources.parquet import build_batch_limit_options, scan_payloads
from dockcast.storage.files import Folder

StartingPosition = Literal["earliest", "latest"]

KAFKA_FORMAT = "kafka"

# A message id packs the offset into the high bits and the partition into this many low bits.
_KAFKA_PARTITION_BITS = 16


class Topic(Protocol):
    """The topic interface used by producers and consumers."""

    def subscribe(self, spark: SparkSession, progress_dir: str) -> DataFrame:
        """Return a message stream for the consumer that tracks its progress in ``progress_dir``."""

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all messages currently in the topic as a batch."""

    def write(self, df: DataFrame, batch: str) -> None:
        """Publish each row as one message. Usable as a sink."""


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires Spark's Kafka connector on the classpath.

    ``options`` are passed through to the connector, for example ``kafka.security.protocol`` or
    ``maxOffsetsPerTrigger``. Delivery is at-least-once: a producer that fails mid-batch resends
    that batch on restart.
    """

    brokers: str
    name: str
    starting: StartingPosition = "earliest"
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def subscribe(self, spark: SparkSession, progress_dir: str) -> DataFrame:
        return self._load(spark.readStream.option("startingOffsets", self.starting))

    def read(self, spark: SparkSession) -> DataFrame:
        return self._load(spark.read)

    def write(self, df: DataFrame, batch: str) -> None:
        writer = df.select(F.col("value").cast("binary")).write.format(KAFKA_FORMAT)
        writer.options(**self._connection(), topic=self.name).mode("append").save()

    def _connection(self) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.brokers, **self.options}

    def _load(self, reader: DataFrameReader | DataStreamReader) -> DataFrame:
        records = reader.load(
            format=KAFKA_FORMAT, subscribe=self.name, **self._connection()
        )
        message_id = F.shiftleft("offset", _KAFKA_PARTITION_BITS) + F.col("partition")
        return records.select(
            message_id.alias("message_id"),
            F.col("timestamp").alias("received_at"),
            "value",
        )


@dataclass(frozen=True)
class FolderTopic:
    """A topic backed by a folder of Parquet files. Supports multiple producers.

    Each batch is published atomically and exactly once. ``files_per_batch`` or ``bytes_per_batch``
    limits a consumer's micro-batch size; without a limit, the whole backlog is read as one batch
    and none of it counts as late data. A consumer starting at ``latest`` skips the files that
    existed when it first started and reads all others, regardless of their message timestamps.
    """

    path: str
    starting: StartingPosition = "earliest"
    files_per_batch: int | None = None
    bytes_per_batch: int | None = None

    def create(self, spark: SparkSession) -> "FolderTopic":
        """Create the folder if it is missing, so that consumers can start before any producer."""
        Folder(spark, self.path).create()
        return self

    def subscribe(self, spark: SparkSession, progress_dir: str) -> DataFrame:
        limit_options = build_batch_limit_options(
            self.files_per_batch, self.bytes_per_batch
        )
        messages = scan_payloads(
            spark, self.path, TOPIC_RECORD, streaming=True, **limit_options
        )
        if self.starting == "earliest":
            return messages
        skipped_files = self._files_at_first_start(spark, progress_dir)
        return (
            messages.select("*", _normalized_file_path())
            .join(skipped_files, "file", "left_anti")
            .drop("file")
        )

    def read(self, spark: SparkSession) -> DataFrame:
        return scan_payloads(spark, self.path, TOPIC_RECORD, streaming=False)

    def write(self, df: DataFrame, batch: str) -> None:
        records = df.select("message_id", "received_at", F.col("value").cast("binary"))
        Folder(df.sparkSession, self.path).publish_once(batch, records.write.parquet)

    def _files_at_first_start(
        self, spark: SparkSession, progress_dir: str
    ) -> DataFrame:
        def write_file_list(path: str) -> None:
            self.read(spark).select(_normalized_file_path()).distinct().write.parquet(
                path
            )

        folder = Folder(spark, progress_dir)
        name = f"skipped-{crc32(self.path.encode()):08x}"
        folder.publish_once(name, write_file_list)
        return spark.read.schema("file STRING").parquet(folder.join(name))


def _normalized_file_path() -> Column:
    """Return a row's file path, normalized since batch and streaming differ on ``:/`` vs ``:///``."""
    return F.replace("_metadata.file_path", F.lit(":///"), F.lit(":/")).alias("file")
