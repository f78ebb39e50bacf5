"""Daily schema drift detection for topic messages."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dockcast.functions.evaluation import pushdown_barrier
from dockcast.functions.payloads import JsonObject, decode_payload
from dockcast.functions.times import utc_day
from dockcast.operators.messages import Feed


def detect_schema_drift(records: DataFrame, feed: Feed) -> DataFrame:
    """Count messages by UTC arrival day, top-level field and JSON type.

    Declared fields absent from a message get the type ``missing``. ``is_new`` flags the first day
    a field appears with a given type. Payloads that are not a single JSON object are excluded.
    Messages with the same fields and types are pre-aggregated before the fields are exploded.
    """
    declared_fields = F.lit(feed.schema.names)
    field_types = F.col("types")

    def mark_missing(name: Column) -> Column:
        return F.struct(name.alias("key"), F.lit("missing").alias("value"))

    all_fields = F.concat(
        field_types,
        F.transform(F.array_except(declared_fields, field_types["key"]), mark_missing),
    )
    counts = (
        records.withColumn("types", JsonObject(decode_payload("value")).member_types())
        .select(utc_day("received_at").alias("day"), pushdown_barrier("types"))
        .groupBy("day", "types")
        .count()
        .select("day", "count", F.inline(all_fields).alias("member", "json_type"))
        .groupBy("day", "member", "json_type")
        .agg(F.sum("count").alias("messages"))
    )
    # The time field appears once per message, even if missing, so its counts sum to the daily total.
    time_field_count = F.when(F.col("member") == feed.time, F.col("messages"))
    first_day = F.min("day").over(Window.partitionBy("member", "json_type"))
    return counts.select(
        F.lit(feed.name).alias("feed"),
        "day",
        "member",
        "json_type",
        F.col("member").isin(feed.schema.names).alias("declared"),
        "messages",
        (
            F.col("messages") / F.sum(time_field_count).over(Window.partitionBy("day"))
        ).alias("share"),
        (F.col("day") == first_day).alias("is_new"),
    )
