"""Archival of the station topic to a typed history table.

The archive is partitioned by ``destination``: the UTC date of the update, or ``quarantine`` for
messages missing a station code or timestamp. Using a single table means one commit per batch, so
a failure cannot duplicate or lose a message.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StringType, StructField, StructType

from dockcast.functions.times import format_utc_date
from dockcast.operators.messages import STATION_FEED
from dockcast.schemas import STATION_MESSAGE, TOPIC_RECORD
from dockcast.sources.topics import Topic
from dockcast.storage.frames import PARALLEL_SMALL_WRITES
from dockcast.streaming.runner import Run, consume, launch_query

QUARANTINE = "quarantine"

_SCHEMA = StructType(
    [*TOPIC_RECORD, *STATION_MESSAGE, StructField("destination", StringType())]
)


def start_archive(
    spark: SparkSession, topic: Topic, output: str, run: Run
) -> StreamingQuery:
    """Archive each message exactly once. Only quarantined messages retain their raw ``value``."""
    is_valid = F.isnotnull("duedate") & F.isnotnull("stationcode")
    routed_df = consume(spark, topic, STATION_FEED, run).withColumns(
        {
            "destination": F.when(is_valid, format_utc_date("duedate")).otherwise(
                QUARANTINE
            ),
            "value": F.when(~is_valid, F.col("value")),
        }
    )
    writer = routed_df.hint("rebalance", "destination").writeStream.partitionBy(
        "destination"
    )
    writer = writer.format("parquet").option("path", output)
    return launch_query(spark, writer, run, PARALLEL_SMALL_WRITES)


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Read all committed rows of an archive. Filter on ``destination`` to prune partitions."""
    return spark.read.schema(_SCHEMA).parquet(path)
