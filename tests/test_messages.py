"""Tests for message decoding, validation and encoding. The malformed payloads are synthetic."""

import json
from datetime import datetime
from zoneinfo import ZoneInfo

from dockcast.functions.payloads import weather_event_time
from dockcast.operators.messages import STATION_FEED, WEATHER_FEED, decode, validate
from dockcast.plans.ingest import station_history_republish
from dockcast.schemas import STATION_MESSAGE, TOPIC_RECORD
from dockcast.sources import tables
from dockcast.sources.topics import FolderTopic
from tests.builders import (
    parse_timestamp,
    create_df,
    make_topic_record,
    build_station_fields,
    as_utc,
)
from tests.comparison import assert_rows_equal, collect_sorted_rows


def in_order(spark, payloads, transform, feed, *columns):
    records_df = create_df(
        spark,
        [make_topic_record(p, message_id=i) for i, p in enumerate(payloads)],
        TOPIC_RECORD,
    )
    rows = sorted(
        collect_sorted_rows(transform(records_df, feed).select("message_id", *columns))
    )
    return [row[1:] if len(columns) > 1 else row[1] for row in rows]


def test_decode_parses_iso_timestamps_dates_and_epoch_seconds(spark):
    cases = [
        ("2024-01-05T00:30:00+01:00", parse_timestamp("2024-01-04 23:30")),
        ("2024-01-05T00:30+0100", parse_timestamp("2024-01-04 23:30")),
        ("2024-01-05T00:30:00.25Z", parse_timestamp("2024-01-05 00:30:00.25")),
        ("2024-01-05 00:30:00", parse_timestamp("2024-01-05 00:30")),
        ("2024-01-05T00:30:00,5Z", parse_timestamp("2024-01-05 00:30:00.5")),
        ("20240105T003007Z", parse_timestamp("2024-01-05 00:30:07")),
        ("20240105T0030+0100", parse_timestamp("2024-01-04 23:30")),
        ("2024-1-5", parse_timestamp("2024-01-05")),
        (86_400, parse_timestamp("1970-01-02")),
        (-1, parse_timestamp("1969-12-31 23:59:59")),
    ]
    invalid_values = [
        "86400",
        86_400.0,
        10**18,
        "9:00",
        "2024",
        "2024-02-30",
        "now",
        "",
        True,
        {},
    ]
    cases += [(value, None) for value in invalid_values]
    decoded = in_order(
        spark, [{"date": value} for value, _ in cases], decode, WEATHER_FEED, "date"
    )
    assert decoded == [expected for _, expected in cases]


def test_invalid_integer_decodes_to_null_without_affecting_other_fields(spark):
    values = [-3, 2**31 - 1, 2**31, "3", 3.0, 3.5, True, [3], {"wind": 3}, "NaN", None]
    payloads = [{"hour_data": "a", "temperature": value, "wind": 7} for value in values]
    decoded = in_order(
        spark, payloads, decode, WEATHER_FEED, "hour_data", "temperature", "wind"
    )
    assert decoded == [("a", -3, 7), ("a", 2**31 - 1, 7)] + [("a", None, 7)] * 9


def test_string_fields_preserve_text_and_serialize_other_types_as_json(spark):
    payloads = [{"stationcode": value} for value in (' É "x" ', 12, 1.0, True, [1])]
    payloads += [{"StationCode": "A"}, {"relay": {"stationcode": "A"}}]
    decoded = in_order(spark, payloads, decode, STATION_FEED, "stationcode")
    assert decoded == [' É "x" ', "12", "1.0", "true", "[1]", None, None]


def test_payloads_other_than_a_single_json_object_decode_to_nulls(spark):
    valid_json = '{"wind": 7, "hour_data": "9:00"}'
    payloads = [valid_json[:length] for length in range(len(valid_json))]
    payloads += [
        None,
        f"[{valid_json}]",
        valid_json * 2,
        f"{valid_json}}}",
        valid_json.replace('"', "'"),
    ]
    payloads += [
        f'{valid_json},"x":1',
        f'{valid_json},"complete":true}} junk',
        f"{valid_json},{valid_json}",
    ]
    payloads += [
        f"{valid_json}]",
        f'{valid_json},{{"complete":true}}] junk',
        f"{valid_json},",
    ]
    payloads += [
        valid_json.replace('"9:00"', number) for number in ("NaN", "-Infinity", "[NaN]")
    ]
    payloads.append(valid_json.replace("9:00", "é").encode("latin-1"))
    assert set(in_order(spark, payloads, decode, WEATHER_FEED, "wind")) == {None}
    assert set(in_order(spark, payloads, validate, WEATHER_FEED, "reason")) == {
        "not_an_object"
    }


def test_validate_reports_first_matching_rejection_reason(spark):
    valid_payload = build_station_fields("10:00")
    cases = [
        (valid_payload, None),
        (
            valid_payload | {"capacity": None, "numbikesavailable": -1, "extra": "x"},
            None,
        ),
        ("[]", "not_an_object"),
        (None, "not_an_object"),
        ({}, "no_time"),
        (valid_payload | {"duedate": "n/a", "stationcode": None}, "no_time"),
        (valid_payload | {"stationcode": None, "capacity": "20"}, "no_station"),
        (valid_payload | {"capacity": "20"}, "bad_number"),
        (valid_payload | {"capacity": ""}, "bad_number"),
    ]
    reasons = in_order(
        spark, [payload for payload, _ in cases], validate, STATION_FEED, "reason"
    )
    assert reasons == [reason for _, reason in cases]


def test_weather_event_time_uses_hour_label_only_for_midnight_timestamps(spark):
    cases = [
        (parse_timestamp("00:00"), "9:05", parse_timestamp("09:05")),
        (parse_timestamp("00:00"), "23:59", parse_timestamp("23:59")),
        (parse_timestamp("00:00"), "24:00", None),
        (parse_timestamp("00:00"), "9h", None),
        (parse_timestamp("00:00"), None, None),
        (parse_timestamp("10:00"), "9h", parse_timestamp("10:00")),
        (None, "9:00", None),
    ]
    df = create_df(
        spark, [case[:2] for case in cases], "date TIMESTAMP, hour_data STRING"
    )
    assert_rows_equal(df.withColumn("event_time", weather_event_time()), cases)


def test_republished_messages_match_stored_readings(spark, awkward_data, output):
    def format_timestamp(time: datetime | None) -> str | None:
        return time and as_utc(time).astimezone(ZoneInfo("Europe/Paris")).isoformat(
            timespec="seconds"
        )

    field_names = STATION_MESSAGE.names
    stored_rows = collect_sorted_rows(
        tables.station_readings(spark, awkward_data).select("reading_id", *field_names)
    )
    published_df = station_history_republish(spark, awkward_data, output=output)

    assert_rows_equal(
        published_df.drop("value"),
        [(i, format_timestamp(time), *rest) for i, time, *rest in stored_rows],
    )
    for _, value, *field_values in collect_sorted_rows(published_df):
        assert list(json.loads(value).items()) == list(
            zip(field_names, field_values, strict=True)
        )

    consumed_df = decode(FolderTopic(f"{output}/topic").read(spark), STATION_FEED)
    truncated_rows = [
        (i, time and time.replace(microsecond=0), *rest)
        for i, time, *rest in stored_rows
    ]
    assert_rows_equal(consumed_df.select("message_id", *field_names), truncated_rows)
