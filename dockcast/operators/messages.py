"""Decode, validate and encode topic messages in batch or streaming DataFrames."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructType

from dockcast.defaults import LOCAL_ZONE
from dockcast.functions.evaluation import pushdown_barrier, evaluate_once
from dockcast.functions.payloads import (
    JsonObject,
    encode_message,
    decode_payload,
    timestamp_fields_to_string,
)
from dockcast.schemas import STATION_MESSAGE, WEATHER_MESSAGE, struct_of


@dataclass(frozen=True)
class Feed:
    """A topic's message schema and the fields that identify an event."""

    name: str
    schema: StructType
    time: str
    station: str | None = None

    def only(self, *field_names: str) -> "Feed":
        """Return a copy pruned to the time field and ``field_names`` to skip decoding the rest."""
        selected_fields = [
            field for field in self.schema if field.name in (self.time, *field_names)
        ]
        return replace(self, schema=StructType(selected_fields))

    @property
    def numbers(self) -> list[str]:
        return [field.name for field in self.schema if field.dataType == IntegerType()]


STATION_FEED = Feed("station", STATION_MESSAGE, time="duedate", station="stationcode")
WEATHER_FEED = Feed("weather", WEATHER_MESSAGE, time="date")


def expand_object(
    df: DataFrame, keep_columns: Sequence[str], source: JsonObject, schema: StructType
) -> DataFrame:
    """Parse ``source`` into one typed column per field, plus ``keep_columns`` and ``is_object``."""
    parsed = F.col("parsed")
    added_columns = [*schema.names, "is_object"]
    typed_df = df.withColumn("parsed", source.parse(schema)).select(
        *keep_columns,
        *source.typed(parsed, schema),
        parsed.isNotNull().alias("is_object")
    )
    return typed_df.select(*keep_columns, pushdown_barrier(*added_columns))


def decode(records: DataFrame, feed: Feed) -> DataFrame:
    """Add the feed's typed columns to each topic record. Unparseable values become null."""
    return _decode(records, feed).drop("is_object")


def _decode(records: DataFrame, feed: Feed) -> DataFrame:
    return expand_object(records, records.columns, _payload(), feed.schema)


def _payload() -> JsonObject:
    return JsonObject(decode_payload("value"))


def validate(records: DataFrame, feed: Feed) -> DataFrame:
    """Decode each message and add its first rejection ``reason``, or null if it is valid.

    The reasons are ``not_an_object``, ``no_time``, ``no_station`` and ``bad_number``. Integer fields
    may be missing, null or negative, but not strings, fractional or outside the 32-bit range.
    """
    reason = F.when(~F.col("is_object"), "not_an_object").when(
        F.isnull(feed.time), "no_time"
    )
    if feed.station:
        reason = reason.when(F.isnull(feed.station), "no_station")
    reason = reason.when(_has_mistyped_number(feed), "bad_number")
    return _decode(records, feed).withColumn("reason", reason).drop("is_object")


def _has_mistyped_number(feed: Feed) -> Column:
    """Check whether any integer field has a value in the payload but decoded to null.

    Only the few messages with a null integer field are parsed a second time.
    """
    string_schema = struct_of(**dict.fromkeys(feed.numbers, StringType()))
    has_null_number = F.greatest(*(F.isnull(name) for name in feed.numbers))
    return has_null_number & evaluate_once(
        _payload().parse(string_schema),
        lambda raw: F.greatest(
            *(F.isnull(name) & raw[name].isNotNull() for name in feed.numbers)
        ),
    )


def encode(readings: DataFrame, feed: Feed, zone: str = LOCAL_ZONE) -> DataFrame:
    """Serialize each reading to a JSON ``value`` column in the format the producers publish."""
    return readings.withColumn("value", encode_message(feed.schema.names, zone))


def decode_with_raw_time(records: DataFrame, feed: Feed) -> DataFrame:
    """Decode like :func:`decode`, but keep the timestamp as its raw string, even if unparseable."""
    return decode(
        records, replace(feed, schema=timestamp_fields_to_string(feed.schema))
    )
