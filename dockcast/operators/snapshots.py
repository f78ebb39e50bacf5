"""Flatten raw API responses, select the records to publish, and report poll health.

Each response is parsed in two steps: it is split into the JSON text of its elements, then each
element is parsed separately, so a malformed element cannot affect the others. Only the health
report requires a shuffle.
"""

from collections.abc import Callable
from functools import partial, reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StringType, VariantType

from dockcast.defaults import FEED_PAGE_SIZE, MUNICIPALITY, PUBLISHED_POSITION
from dockcast.functions.evaluation import pushdown_barrier, evaluate_once
from dockcast.functions.measures import YES
from dockcast.functions.payloads import JsonObject, weather_event_time
from dockcast.functions.times import utc_day
from dockcast.operators.messages import expand_object
from dockcast.schemas import (
    BIKES,
    COMMUNE,
    STATION_MESSAGE,
    STATION_RECORD,
    WEATHER_ENTRY,
    WEATHER_MESSAGE,
    struct_of,
)

_HOUR_KEY_PATTERN = r"^hour([1-9]\d{0,8})\z"

# Match the start of a JSON string whose content may begin with a brace, allowing for escapes.
# The two-character prefix check is a much cheaper pre-filter for the regex.
_QUOTED_OBJECT_PREFIXES = ('"{', '" ', '"\\')
_QUOTED_OBJECT_PATTERN = r'" *(?:\{|\\[nrt]|\\u00[027])'

# Low bits of the message ID reserved for the record index when a response yields multiple messages.
_POSITION_BITS = 20


def _parse_body(
    field: str, container_type: Callable[[DataType], DataType], zip_fn: Callable
) -> Column:
    """Parse the body into a struct whose ``field`` holds the JSON text of each element.

    Returns null if the body is not a JSON object. As text, a string containing an object is
    indistinguishable from the object itself. The rare bodies that may contain one are parsed again
    as variants to get the element types, and ``zip_fn`` sets the string elements to null.
    """
    body = JsonObject(F.col("body"))
    variants = body.parse(struct_of(**{field: container_type(VariantType())}))[field]
    parsed = body.parse(struct_of(**{field: container_type(StringType())}))
    sanitized = parsed.withField(field, zip_fn(parsed[field], variants))
    needs_type_check = reduce(
        or_, map(body.text.contains, _QUOTED_OBJECT_PREFIXES)
    ) & body.text.rlike(_QUOTED_OBJECT_PATTERN)
    return F.when(needs_type_check, sanitized).otherwise(parsed)


def _null_if_json_string(text: Column, typed: Column) -> Column:
    return F.when(F.schema_of_variant(typed) != "STRING", text)


def _parse_station_body() -> Column:
    return _parse_body(
        "records", ArrayType, partial(F.zip_with, f=_null_if_json_string)
    )


def _parse_weather_body() -> Column:
    zip_fn = partial(
        F.map_zip_with, f=lambda _, text, typed: _null_if_json_string(text, typed)
    )
    return _parse_body("hour_hour", partial(MapType, StringType()), zip_fn)


def _record_fields(record: Column) -> JsonObject:
    return JsonObject(record, inside="fields")


def _is_json_object(text: Column) -> Column:
    return JsonObject(text).is_object()


def _validate_position(position: int) -> int:
    if position < 1:
        raise ValueError(f"positions count from 1, got {position}")
    return position


def _get_hour_entry(body: Column, position: int) -> Column:
    return F.try_element_at(
        body["hour_hour"], F.lit(f"hour{_validate_position(position)}")
    )


def _explode_hour_entries(responses: DataFrame) -> DataFrame:
    """Explode ``hourN`` fields into ``hour_index`` (N), ``place`` (index) and ``entry`` (text)."""
    exploded = F.posexplode(_parse_weather_body()["hour_hour"]).alias(
        "place", "key", "entry"
    )
    return (
        responses.select("*", exploded)
        .withColumn(
            "hour_index", F.regexp_extract("key", _HOUR_KEY_PATTERN, 1).try_cast("int")
        )
        .dropna(subset="hour_index")
    )


def _composite_message_id() -> Column:
    """Bit-pack the snapshot ID and record index, hashing snapshot IDs that would overflow."""
    snapshot_id = F.col("snapshot_id")
    index = F.col("place")
    id_fits = (
        F.shiftright(F.shiftleft(snapshot_id, _POSITION_BITS), _POSITION_BITS)
        == snapshot_id
    )
    prefix = F.shiftleft(
        F.when(id_fits, snapshot_id).otherwise(F.xxhash64(snapshot_id)), _POSITION_BITS
    )
    overflow_error = F.raise_error(
        f"a response has more than {1 << _POSITION_BITS} records"
    )
    return F.when(index < 1 << _POSITION_BITS, prefix + index).otherwise(overflow_error)


def _to_topic_records(df: DataFrame, value: Column, position: int | None) -> DataFrame:
    return df.select(
        (_composite_message_id() if position is None else F.col("snapshot_id")).alias(
            "message_id"
        ),
        F.col("fetched_at").alias("received_at"),
        value.alias("value"),
    )


def flatten_station_records(responses: DataFrame) -> DataFrame:
    """Flatten station responses to one typed row per record, with a 0-based ``record_index``."""
    records = responses.select(
        "snapshot_id",
        F.posexplode(_parse_station_body()["records"]).alias("record_index", "record"),
    )
    fields = _record_fields(F.col("record"))
    key_columns = ["snapshot_id", "record_index"]
    return expand_object(records, key_columns, fields, STATION_RECORD).drop("is_object")


def flatten_weather_entries(responses: DataFrame) -> DataFrame:
    """Flatten weather responses to one typed row per ``hourN`` entry, with N and its event time."""
    entries = _explode_hour_entries(responses)
    entry = JsonObject(F.col("entry"))
    key_columns = ["snapshot_id", "hour_index"]
    return expand_object(entries, key_columns, entry, WEATHER_ENTRY).select(
        *key_columns,
        "date",
        "hour_data",
        weather_event_time().alias("event_time"),
        "temperature",
        "wind",
        "humidity",
        "sky",
    )


def station_messages(
    responses: DataFrame, position: int | None = PUBLISHED_POSITION
) -> DataFrame:
    """Build a message from each response's record at 1-based ``position``, or from all if None.

    Responses that failed, are empty or have too few records yield no message. Each message inherits
    its response's ID and fetch time. When all records are published, message IDs are unique and
    increase in record order.
    """
    records = _parse_station_body()["records"]
    if position is not None:
        records = F.slice(records, _validate_position(position), 1)
    message = _record_fields(F.col("record")).copy(STATION_MESSAGE.names)
    exploded = responses.select("*", F.posexplode(records).alias("place", "record"))
    return _to_topic_records(exploded, message, position)


def weather_messages(
    responses: DataFrame, position: int | None = PUBLISHED_POSITION
) -> DataFrame:
    """Build a message from each response's ``hour<position>`` object, or from all hours if None."""
    if position is None:
        entries = _explode_hour_entries(responses)
    else:
        selected_entry = _get_hour_entry(_parse_weather_body(), position)
        entries = responses.withColumn("entry", selected_entry).select(
            *responses.columns, pushdown_barrier("entry")
        )
    entry = F.col("entry")
    message = JsonObject(entry).copy(WEATHER_MESSAGE.names)
    return _to_topic_records(entries.filter(_is_json_object(entry)), message, position)


def get_latest_records_per_response(
    responses: DataFrame, municipality: str = MUNICIPALITY, count: int = FEED_PAGE_SIZE
) -> DataFrame:
    """Return each response's latest ``count`` records for the municipality's installed stations.

    ``place`` holds the rank. Ties are broken by ascending station code, then record index; nulls
    sort last. Each response is a single row, so its records are sorted as an array with no shuffle.
    """

    def parse_record(record: Column, index: Column) -> Column:
        fields = _record_fields(record)
        return evaluate_once(
            fields.parse(STATION_RECORD),
            lambda parsed: F.struct(
                index.alias("record_index"), *fields.typed(parsed, STATION_RECORD)
            ),
        )

    def is_installed_in_municipality(record: Column) -> Column:
        return (record[COMMUNE] == municipality) & (record["is_installed"] == YES)

    def to_sort_struct(record: Column) -> Column:
        return F.struct(
            record["duedate"].isNull().alias("no_time"),
            (-F.unix_micros(record["duedate"])).alias("age"),
            record["stationcode"].isNull().alias("no_station"),
            record["stationcode"].alias("stationcode"),
            *(record[name].alias(name) for name in ("record_index", "duedate", BIKES)),
        )

    records = F.transform(_parse_station_body()["records"], parse_record)
    ranked = F.sort_array(
        F.transform(F.filter(records, is_installed_in_municipality), to_sort_struct)
    )
    return responses.select(
        "snapshot_id", F.posexplode(F.slice(ranked, 1, count)).alias("offset", "record")
    ).select(
        "snapshot_id",
        (F.col("offset") + 1).alias("place"),
        "record.record_index",
        "record.stationcode",
        "record.duedate",
        f"record.{BIKES}",
    )


def summarize_poll_health(
    station_responses: DataFrame,
    weather_responses: DataFrame,
    position: int = PUBLISHED_POSITION,
) -> DataFrame:
    """Count responses and their entries by feed, UTC day and status.

    A response is ``unreadable`` if it is not a JSON object, ``empty`` if it has no entries,
    ``short`` if it has no entry at ``position``, and ``ok`` otherwise.
    """
    parsed = F.col("parsed")
    record_count = F.array_size(parsed["records"])
    hour_count = F.array_size(F.map_keys(parsed["hour_hour"]))
    has_record = record_count >= _validate_position(position)
    has_hour = _is_json_object(_get_hour_entry(parsed, position))
    station = _classify_responses(
        station_responses, "station", _parse_station_body(), record_count, has_record
    )
    weather = _classify_responses(
        weather_responses, "weather", _parse_weather_body(), hour_count, has_hour
    )
    return (
        station.unionByName(weather)
        .groupBy("feed", "day", "status")
        .agg(F.count("*").alias("responses"), F.sum("entries").alias("entries"))
    )


def _classify_responses(
    responses: DataFrame,
    feed: str,
    body: Column,
    entry_count: Column,
    is_publishable: Column,
) -> DataFrame:
    entry_count = F.coalesce(entry_count, F.lit(0))
    status = (
        F.when(F.isnull("parsed"), "unreadable")
        .when(entry_count == 0, "empty")
        .when(is_publishable, "ok")
        .otherwise("short")
    )
    return responses.select("fetched_at", body.alias("parsed")).select(
        F.lit(feed).alias("feed"),
        utc_day("fetched_at").alias("day"),
        status.alias("status"),
        entry_count.alias("entries"),
    )
