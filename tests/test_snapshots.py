"""Test raw API response ingestion and the producers. The malformed responses are synthetic."""

import json
from unittest.mock import Mock

import pytest
from pyspark.errors import StreamingQueryException

from dockcast.operators import snapshots
from dockcast.schemas import RESPONSE, STATION_MESSAGE
from dockcast.sources.responses import read_responses
from dockcast.streaming.producers import start_station_producer
from tests.builders import (
    write_parquet_atomically,
    create_df,
    response,
    build_station_fields,
    build_station_response,
)
from tests.comparison import assert_rows_equal, collect_sorted_rows
from tests.streams import delete_last_checkpoint_commit


def parse_message_values(messages_df) -> list[dict]:
    return [
        json.loads(value)
        for (value,) in collect_sorted_rows(messages_df.select("value"))
    ]


def stations(count: int, prefix: str = "") -> list[dict]:
    return [
        build_station_fields("10:00", f"{prefix}{number}")
        for number in range(1, count + 1)
    ]


def test_publishes_only_responses_with_record_at_requested_position(spark):
    rows = [build_station_response(*stations(count)) for count in (0, 10, 11, 12)]
    responses_df = create_df(
        spark, [*rows, response(None), response("{}"), response("<html>")], RESPONSE
    )
    assert (
        parse_message_values(snapshots.station_messages(responses_df))
        == [build_station_fields("10:00", "11")] * 2
    )
    assert (
        len(parse_message_values(snapshots.station_messages(responses_df, position=1)))
        == 3
    )
    assert (
        len(
            parse_message_values(
                snapshots.station_messages(responses_df, position=None)
            )
        )
        == 33
    )


def test_published_values_preserve_json_types(spark):
    edge_case_fields = {
        "duedate": 5,
        "stationcode": 'é "\\',
        "numbikesavailable": "3",
        "capacity": 20.0,
    }
    rows = [
        build_station_response(edge_case_fields | {"name": "dropped"}),
        response({"records": [7]}),
    ]
    messages = parse_message_values(
        snapshots.station_messages(create_df(spark, rows, RESPONSE), position=1)
    )
    null_fields = dict.fromkeys(STATION_MESSAGE.names)
    assert messages == [null_fields | edge_case_fields, null_fields]
    assert isinstance(messages[0]["capacity"], float)


def test_weather_entry_is_selected_by_key_not_index(spark):
    bodies = [
        {"hour_hour": {"hour11": {"wind": 11, "sky": "fog"}, "hour1": {"wind": 1}}},
        {"hour_hour": {f"hour{number}": {"wind": number} for number in range(12, 30)}},
        {"hour_hour": {"hour11": [{"wind": 11}]}},
    ]
    responses_df = create_df(spark, list(map(response, bodies)), RESPONSE)
    expected = {"date": None, "hour_data": None, "temperature": None, "wind": 11}
    assert parse_message_values(snapshots.weather_messages(responses_df)) == [expected]
    assert (
        len(
            parse_message_values(
                snapshots.weather_messages(responses_df, position=None)
            )
        )
        == 20
    )


def test_positions_are_one_based(spark):
    with pytest.raises(ValueError, match="count from 1"):
        snapshots.station_messages(create_df(spark, [], RESPONSE), position=0)


def test_malformed_element_keeps_its_index_without_affecting_others(spark):
    elements = [
        {"fields": {"stationcode": "A"}},
        5,
        None,
        {"fields": {"stationcode": "B"}},
    ]
    records_df = snapshots.flatten_station_records(
        create_df(spark, [response({"records": elements})], RESPONSE)
    )
    expected = [(0, "A"), (1, None), (2, None), (3, "B")]
    assert_rows_equal(records_df.select("record_index", "stationcode"), expected)


@pytest.mark.parametrize("opening", ["{", " {", "\\n{", "\\u007b"])
def test_double_encoded_json_is_not_parsed_as_object(spark, opening):
    def double_encode(obj: dict) -> str:
        return json.dumps(json.dumps(obj)).replace("{", opening, 1)

    record = {"fields": {"stationcode": "A"}}
    entry = {"wind": 7}
    station_body = f'{{"records": [{double_encode(record)}, {json.dumps(record)}]}}'
    weather_body = f'{{"hour_hour": {{"hour11": {double_encode(entry)}, "hour1": {json.dumps(entry)}}}}}'
    station_df, weather_df = (
        create_df(spark, [response(body)], RESPONSE)
        for body in (station_body, weather_body)
    )
    assert_rows_equal(
        snapshots.flatten_station_records(station_df).select("stationcode"),
        [(None,), ("A",)],
    )
    (message,) = parse_message_values(
        snapshots.station_messages(station_df, position=1)
    )
    assert message == dict.fromkeys(STATION_MESSAGE.names)
    entries_df = snapshots.flatten_weather_entries(weather_df)
    assert_rows_equal(entries_df.select("hour_index", "wind"), [(11, None), (1, 7)])
    assert parse_message_values(snapshots.weather_messages(weather_df)) == []
    health_df = snapshots.summarize_poll_health(station_df, weather_df)
    assert_rows_equal(health_df.select("status", "entries"), [("short", 2)] * 2)


def test_publishing_all_records_assigns_unique_ordered_ids(spark):
    snapshot_ids = [-1, 0, 1, 2**50, 2**51, 2**63 - 1]
    weather_body = {
        "hour_hour": {
            f"hour{number}": {"wind": number} for number in (1, 2, 999_999_999)
        }
    }
    for build_messages, rows in (
        (
            snapshots.station_messages,
            [build_station_response(*stations(3), snapshot_id=n) for n in snapshot_ids],
        ),
        (
            snapshots.weather_messages,
            [response(weather_body, snapshot_id=n) for n in snapshot_ids],
        ),
    ):
        messages = collect_sorted_rows(
            build_messages(create_df(spark, rows, RESPONSE), position=None)
        )
        assert len({message_id for message_id, *_ in messages}) == 3 * len(snapshot_ids)
        values = [value for *_, value in sorted(messages)]
        assert values == sorted(set(values)) * len(snapshot_ids)


def test_each_file_is_read_as_one_response(spark, tmp_path):
    (tmp_path / "day").mkdir()
    (tmp_path / "day" / "first.json").write_text(
        build_station_response(*stations(3))["body"]
    )
    (tmp_path / "second.json").write_text(build_station_response(*stations(2))["body"])
    records_df = snapshots.flatten_station_records(
        read_responses(spark, str(tmp_path), "files")
    )
    assert_rows_equal(
        records_df.groupBy("snapshot_id").count().select("count"), [(2,), (3,)]
    )


def test_restarted_producer_publishes_each_response_exactly_once(
    spark, tmp_path, station_topic, run
):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()

    def write_and_publish(name: str) -> None:
        (landing_dir / name).write_text(
            build_station_response(*stations(11, name))["body"]
        )
        responses_df = read_responses(spark, str(landing_dir), "files", streaming=True)
        start_station_producer(responses_df, station_topic, run).awaitTermination()

    write_and_publish("a")
    delete_last_checkpoint_commit(run)
    write_and_publish("b")
    assert [
        m["stationcode"] for m in parse_message_values(station_topic.read(spark))
    ] == ["a11", "b11"]


def test_producer_resumes_backlog_after_failure_without_caching(
    spark, tmp_path, station_topic, run
):
    landing_dir = tmp_path / "landing"
    written_batch_ids = []
    for name in "abc":
        write_parquet_atomically(
            landing_dir, [build_station_response(*stations(11, name))], RESPONSE
        )
    responses_df = read_responses(
        spark, str(landing_dir), streaming=True, bytes_per_batch=1
    )

    def write_once_then_fail(batch_df, batch_id):
        assert not batch_df.is_cached and not written_batch_ids, "the broker is down"
        station_topic.write(batch_df, batch_id)
        written_batch_ids.append(batch_id)

    failing_query = start_station_producer(
        responses_df, Mock(write=write_once_then_fail), run
    )
    with pytest.raises(StreamingQueryException, match="the broker is down"):
        failing_query.awaitTermination()
    assert station_topic.read(spark).count() == 1
    start_station_producer(responses_df, station_topic, run).awaitTermination()
    assert [
        m["stationcode"] for m in parse_message_values(station_topic.read(spark))
    ] == ["a11", "b11", "c11"]
