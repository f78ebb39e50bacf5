"""Replay the stored history to a topic so that a consumer can be rebuilt from scratch."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockcast.defaults import LOCAL_ZONE
from dockcast.operators.messages import STATION_FEED, encode
from dockcast.sources.topics import Topic
from dockcast.storage.files import generate_unique_name


def republish_readings(
    readings: DataFrame, topic: Topic, zone: str = LOCAL_ZONE, batch: str | None = None
) -> None:
    """Publish one message per station reading, in the producers' format.

    A folder topic also stores each reading's id and arrival time with its message, which preserves
    the original precedence of corrections. Its writes are idempotent for a named ``batch``.
    """
    messages = encode(readings, STATION_FEED, zone).select(
        F.col("reading_id").alias("message_id"), "received_at", "value"
    )
    topic.write(messages, batch or generate_unique_name())
