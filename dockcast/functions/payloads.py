"""Parsing and serialisation of the feeds' JSON payloads.

Parsing never raises. Input that is not exactly one JSON object yields a null struct; a missing or
mistyped field becomes null without affecting the other fields.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_
from secrets import token_hex

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    LongType,
    StringType,
    StructType,
    TimestampType,
    VariantType,
)

from dockcast.functions.evaluation import evaluate_once
from dockcast.functions.times import DAY, MINUTE, to_micros
from dockcast.schemas import struct_of

# Patterns for the timestamp and hour label formats used by the feeds.
_DATE_PATTERN = r"\d{4}-\d\d?-\d\d?"
_DATE_HOUR_MINUTE_PATTERN = rf"{_DATE_PATTERN}[T ]\d\d?:\d\d"
_SECONDS_PATTERN = r":\d\d(?:\.\d+)?"
_OFFSET_PATTERN = r"Z|[+-]\d\d(?::?\d\d){0,2}"
_ISO_TIMESTAMP_PATTERN = (
    rf"^({_DATE_HOUR_MINUTE_PATTERN})(:\d\d(?:[.,]\d+)?)?({_OFFSET_PATTERN})?\z"
)
_COMPACT_TIMESTAMP_PATTERN = (
    rf"^(\d{{4}})(\d\d)(\d\d)T(\d\d)(\d\d)(\d\d(?:[.,]\d+)?)?({_OFFSET_PATTERN})?\z"
)
_HOUR_LABEL_PATTERN = r"^([01]?\d|2[0-3]):[0-5]\d\z"

# Epoch seconds of 0001-01-01 00:00:00 and 9999-12-31 23:59:59, the range of SQL timestamps.
EARLIEST_SECOND = -62_135_596_800
LATEST_SECOND = 253_402_300_799

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
# The sentinel field name is random so that a payload cannot spoof it.
_SENTINEL = token_hex(8)

# Example: 2024-03-05T11:02:10+01:00.
_PUBLISHED_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ssxxxxx"


def decode_payload(value: Column | str) -> Column:
    """Decode message bytes as UTF-8, returning null if they are invalid."""
    return F.try_validate_utf8(value)


@dataclass(frozen=True, eq=False)
class JsonObject:
    """Parser for the JSON object in ``text``, or the object nested under its ``inside`` field."""

    text: Column
    inside: str | None = None

    def parse(self, schema: StructType) -> Column:
        """Parse into a ``schema`` struct with timestamps left as strings; null if not an object.

        Spark treats a syntax error inside a declared field as a type mismatch and keeps parsing, so
        the few payloads with a null field are reparsed with an empty schema to validate them.
        """

        def is_well_formed(root: Column) -> Column:
            fields = self._unwrap(root)
            has_all_fields = reduce(
                and_, (fields[name].isNotNull() for name in schema.names)
            )
            return has_all_fields | self.is_object()

        return self._unwrap(
            self._sealed(self._wrap(timestamp_fields_to_string(schema)), is_well_formed)
        )

    def is_object(self) -> Column:
        """Return whether the text is exactly one well-formed JSON object."""
        return self._sealed(StructType(), F.isnotnull).isNotNull()

    def typed(self, parsed: Column, schema: StructType) -> list[Column]:
        """Extract one typed column per ``schema`` field from the result of :meth:`parse`."""
        return [
            (
                self._instant(parsed[field.name], field.name).alias(field.name)
                if field.dataType == TimestampType()
                else parsed[field.name].alias(field.name)
            )
            for field in schema
        ]

    def copy(self, field_names: Sequence[str]) -> Column:
        """Serialise only the given fields to a JSON object, writing missing fields as null.

        JSON types are preserved, so ``"3"`` and ``3.0`` are not coerced into valid counts.
        """

        def serialise(parsed: Column) -> Column:
            entries = []
            for name in field_names:
                # VARIANT distinguishes strings from other types but renders 3.0 as 3. STRING
                # preserves 3.0 but loses the type.
                variant_json = F.to_json(parsed["typed"][name])
                value = F.when(variant_json.startswith('"'), variant_json).otherwise(
                    parsed["plain"][name]
                )
                entries.append(
                    F.concat(F.lit(f'"{name}":'), F.coalesce(value, F.lit("null")))
                )
            return F.concat(F.lit("{"), F.concat_ws(",", *entries), F.lit("}"))

        representations = F.struct(
            self.parse(struct_of(**dict.fromkeys(field_names, VariantType()))).alias(
                "typed"
            ),
            self.parse(struct_of(**dict.fromkeys(field_names, StringType()))).alias(
                "plain"
            ),
        )
        return evaluate_once(representations, serialise)

    def member_types(self) -> Column:
        """Return each top-level field's name (``key``) and JSON type (``value``); null if not an object.

        A number is classified as ``int`` if it is an integer literal that fits in 32 bits.
        """

        def infer_json_type(_: Column, text: Column, variant: Column) -> Column:
            return (
                F.when(text.isNull(), "null")
                .when(F.schema_of_variant(variant) == "STRING", "string")
                .when(text.isin("true", "false"), "boolean")
                .when(text.startswith("["), "array")
                .when(text.startswith("{"), "object")
                .when(text.try_cast("int").isNotNull(), "int")
                .otherwise("number")
            )

        parsed_maps = (
            F.from_json(self.text, f"MAP<STRING, {value_type}>")
            for value_type in ("STRING", "VARIANT")
        )
        field_types = F.map_entries(F.map_zip_with(*parsed_maps, infer_json_type))
        return F.when(self.is_object(), field_types)

    def _sealed(
        self, schema: StructType, predicate: Callable[[Column], Column]
    ) -> Column:
        """Parse with ``schema``; null unless the text is a single object satisfying ``predicate``.

        ``from_json`` ignores content after the first object and returns a struct of nulls for both
        malformed input and ``{}``. To detect these cases, the text is parsed as the first element of
        a two-element array whose second element is a sentinel that the payload cannot spoof.
        """
        envelope = F.from_json(
            F.concat(F.lit("["), self.text, F.lit(f',{{"{_SENTINEL}":true}}]')),
            ArrayType(StructType(list(schema)).add(_SENTINEL, BooleanType())),
            _STRICT_JSON_OPTIONS,
        )

        def is_valid_envelope(elements: Column) -> Column:
            return (
                (F.array_size(elements) == 2)
                & F.get(elements, 1)[_SENTINEL]
                & predicate(F.get(elements, 0))
            )

        return F.get(F.get(F.filter(F.array(envelope), is_valid_envelope), 0), 0)

    def _instant(self, text: Column, field_name: str) -> Column:
        """Parse a timestamp from an ISO timestamp, a date or a JSON integer of epoch seconds.

        Only values that look like integers are reparsed, to check whether they were quoted.
        """
        parsed_as_long = F.from_json(
            self.text, self._wrap(struct_of(**{field_name: LongType()}))
        )
        in_range = text.try_cast("long").between(EARLIEST_SECOND, LATEST_SECOND)
        epoch_timestamp = F.when(
            in_range, F.timestamp_seconds(self._unwrap(parsed_as_long)[field_name])
        )
        return F.coalesce(parse_iso_timestamp(text), epoch_timestamp)

    def _wrap(self, schema: StructType) -> StructType:
        return schema if self.inside is None else struct_of(**{self.inside: schema})

    def _unwrap(self, parsed: Column) -> Column:
        return parsed if self.inside is None else parsed[self.inside]


def timestamp_fields_to_string(schema: StructType) -> StructType:
    """Return ``schema`` with its timestamp fields changed to strings."""
    type_overrides = {
        field.name: StringType()
        for field in schema
        if field.dataType == TimestampType()
    }
    return struct_of(
        **{field.name: field.dataType for field in schema} | type_overrides
    )


def parse_iso_timestamp(text: Column) -> Column:
    """Parse an ISO timestamp or a date such as ``2024-1-5``, assuming UTC if it has no offset.

    Any other input yields null. A plain cast would interpret ``9:00`` as 09:00 on the current date.
    """

    def extract_group(
        group: int, default: str, pattern: str = _ISO_TIMESTAMP_PATTERN
    ) -> Column:
        extracted = F.translate(F.regexp_extract(text, pattern, group), ",", ".")
        return F.when(extracted != "", extracted).otherwise(default)

    extended_format = F.concat(
        F.regexp_replace(text, _COMPACT_TIMESTAMP_PATTERN, "$1-$2-$3T$4:$5:"),
        extract_group(6, "00", _COMPACT_TIMESTAMP_PATTERN),
        extract_group(7, "Z", _COMPACT_TIMESTAMP_PATTERN),
    )
    normalised = (
        F.when(
            text.rlike(
                rf"^{_DATE_HOUR_MINUTE_PATTERN}{_SECONDS_PATTERN}(?:{_OFFSET_PATTERN})\z"
            ),
            text,
        )
        .when(text.rlike(rf"^{_DATE_PATTERN}\z"), F.concat(text, F.lit("T00:00:00Z")))
        .when(
            text.rlike(_ISO_TIMESTAMP_PATTERN),
            F.concat(
                extract_group(1, ""), extract_group(2, ":00"), extract_group(3, "Z")
            ),
        )
        .when(text.rlike(_COMPACT_TIMESTAMP_PATTERN), extended_format)
    )
    return normalised.try_cast("timestamp")


def weather_event_time(
    date_col: str = "date", hour_label_col: str = "hour_data"
) -> Column:
    """Derive the event time of a weather entry.

    The feed often sends only a date, which parses as midnight UTC, with the time of day in a label
    such as ``9:00``. Midnight timestamps therefore use the label, and yield null if it is invalid.
    """
    label = F.col(hour_label_col)
    minute_of_day = F.substring_index(label, ":", 1).try_cast(
        "long"
    ) * 60 + F.substring_index(label, ":", -1).try_cast("long")
    epoch_micros = F.unix_micros(date_col)
    return F.when(epoch_micros % to_micros(DAY) != 0, F.col(date_col)).when(
        label.rlike(_HOUR_LABEL_PATTERN),
        F.timestamp_micros(epoch_micros + minute_of_day * to_micros(MINUTE)),
    )


def encode_message(column_names: Sequence[str], zone: str) -> Column:
    """Serialise columns to JSON, keeping nulls and formatting timestamps in ``zone`` with an offset."""
    options = {
        "ignoreNullFields": "false",
        "timeZone": zone,
        "timestampFormat": _PUBLISHED_TIME_FORMAT,
    }
    return F.to_json(F.struct(*column_names), options)
