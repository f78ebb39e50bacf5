"""Parse a topic's messages into typed rows and quarantine the invalid ones."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockcast.operators.messages import Feed, validate
from dockcast.sinks.exports import CURRENT_DIR
from dockcast.storage.files import Folder

ACCEPTED, REJECTED = "accepted", "rejected"


def quarantine_invalid_messages(
    records: DataFrame, feed: Feed, output_path: str
) -> DataFrame:
    """Write every message to ``<output>/current/verdict=accepted`` or ``verdict=rejected``.

    Rejected messages keep their ``reason`` and raw ``value``. Both parts come from one pass and
    one write, so they always add up to the input. Returns the rows as read back.
    """
    is_rejected = F.isnotnull("reason")
    validated = validate(records, feed).withColumns(
        {
            "value": F.when(is_rejected, F.col("value")),
            "verdict": F.when(is_rejected, REJECTED).otherwise(ACCEPTED),
        }
    )
    folder = Folder(records.sparkSession, output_path)
    folder.publish(CURRENT_DIR, validated.write.partitionBy("verdict").parquet)
    return records.sparkSession.read.schema(validated.schema).parquet(
        folder.join(CURRENT_DIR)
    )
