"""Test that stateful jobs produce the same result regardless of micro-batch boundaries."""

import shutil
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from dockcast.operators.snapshots import station_messages
from dockcast.plans.application import feeds_to_results
from dockcast.plans.catalog import PLANS
from dockcast.plans.sql import load_plan_sql
from dockcast.schemas import RESPONSE, TOPIC_RECORD, WEATHER_READING
from dockcast.sources import tables
from dockcast.streaming.archive import QUARANTINE, read_archive, start_archive
from dockcast.streaming.combined import get_relation_table, start_relation
from dockcast.streaming.runner import Run
from dockcast.streaming.stations import get_sessions_table, start_sessions
from tests.builders import (
    write_parquet_atomically,
    parse_timestamp,
    create_df,
    make_observation,
    make_topic_record,
    publish_records,
    build_station_fields,
    build_station_message,
    build_station_response,
    weather_message,
)
from tests.comparison import assert_matches_sql, assert_rows_equal, collect_sorted_rows
from tests.streams import list_data_files, delete_last_checkpoint_commit

NUM_BATCHES = 3

# Plan name -> whether it requires batches in arrival order.
INCREMENTAL_PLANS = {
    "stream_station_alerts": True,
    "bike_totals_upsert": False,
    "stream_station_latest_state": False,
    "stream_station_sessions": False,
    "stream_dedup_bike_totals": False,
    "stream_hourly_bikes_weather": False,
    "stream_running_weather_relation": False,
    "stream_feed_monitor": False,
    "weather_hourly_upsert": False,
    "weather_averages_to_documents": False,
    "station_topic_archive": False,
}


@pytest.mark.parametrize(("name", "in_order"), INCREMENTAL_PLANS.items())
def test_results_are_unaffected_by_batching_restarts_and_crash_recovery(
    spark, awkward_data, tmp_path, output, name, in_order
):
    input_dir = tmp_path / "growing"
    input_dir.mkdir()
    shutil.copy(Path(awkward_data, "weather_readings.parquet"), input_dir)
    for batch_index in range(NUM_BATCHES):
        for topic in ("station_messages.parquet", "weather_messages.parquet"):
            records = pq.read_table(Path(awkward_data, topic)).to_pylist()
            if in_order:
                records.sort(key=lambda row: (row["received_at"], row["message_id"]))
            start, end = (
                len(records) * n // NUM_BATCHES for n in (batch_index, batch_index + 1)
            )
            write_parquet_atomically(
                input_dir / topic, records[start:end], TOPIC_RECORD
            )
        result_df = PLANS[name](spark, str(input_dir), output=output)
        if batch_index == 1:
            delete_last_checkpoint_commit(Run.inside(output))
    assert_matches_sql(result_df, load_plan_sql(name), awkward_data)


@pytest.mark.parametrize(
    "name",
    [
        "bike_totals_upsert",
        "stream_dedup_bike_totals",
        "stream_hourly_bikes_weather",
        "stream_station_alerts",
        "stream_station_latest_state",
        "stream_station_sessions",
    ],
)
def test_small_batch_has_bounded_write_amplification(spark, tmp_path, output, name):
    def count_stored_rows() -> int:
        paths = (Path(output, file) for file in list_data_files(output))
        return sum(pq.read_metadata(path).num_rows for path in paths)

    times = [f"{hour:02d}:00" for hour in range(0, 24, 3)]
    full_day_messages = [
        build_station_message(time, f"S{number}")
        for time in times
        for number in range(200)
    ]
    write_parquet_atomically(
        tmp_path / "station_messages.parquet", full_day_messages, TOPIC_RECORD
    )
    write_parquet_atomically(
        tmp_path / "weather_messages.parquet",
        list(map(weather_message, times)),
        TOPIC_RECORD,
    )
    PLANS[name](spark, str(tmp_path), output=output)
    initial_row_count = count_stored_rows()
    late_messages = build_station_message(
        "09:59", "S7", bikes=0
    ), build_station_message("23:00", "S7", bikes=0)
    write_parquet_atomically(
        tmp_path / "station_messages.parquet", list(late_messages), TOPIC_RECORD
    )
    PLANS[name](spark, str(tmp_path), output=output)
    assert 0 < count_stored_rows() - initial_row_count <= 3 * len(late_messages)


def test_late_message_merges_two_stored_sessions(spark, station_topic, run, output):
    for times in (
        ["2024-01-03 22:00", "2024-01-04 02:00", "2024-03-01"],
        ["2024-01-04 00:00"],
    ):
        publish_records(
            station_topic,
            *(build_station_message(time, bikes=len(times)) for time in times),
        )
        start_sessions(spark, station_topic, output, run).awaitTermination()
    assert_rows_equal(
        get_sessions_table(output).read(spark),
        [
            (
                "A",
                parse_timestamp("2024-01-03 22:00"),
                parse_timestamp("2024-01-04 02:00"),
                3,
                1,
                3,
            ),
            (
                "A",
                parse_timestamp("2024-03-01"),
                parse_timestamp("2024-03-01"),
                1,
                3,
                3,
            ),
        ],
    )


def test_duplicate_station_uses_first_record_for_totals_and_last_for_state(
    spark, tmp_path
):
    response_with_duplicates = build_station_response(
        *(build_station_fields("10:02", bikes=bikes) for bikes in (9, 2))
    )
    messages_df = station_messages(
        create_df(spark, [response_with_duplicates], RESPONSE), position=None
    )
    tables.station_topic(str(tmp_path)).write(messages_df, "batch")
    totals_df = PLANS["stream_dedup_bike_totals"](spark, str(tmp_path))
    assert_rows_equal(totals_df.select("num_bikes_available"), [(9,), (9,)])
    states_df = PLANS["stream_station_latest_state"](spark, str(tmp_path))
    assert_rows_equal(states_df.select("numbikesavailable"), [(2,)])


def test_application_rerun_is_idempotent(spark, awkward_data, output):
    initial_rows = collect_sorted_rows(
        feeds_to_results(spark, awkward_data, output=output)
    )
    initial_files = list_data_files(output)
    assert_rows_equal(
        feeds_to_results(spark, awkward_data, output=output), initial_rows
    )
    assert list_data_files(output) == initial_files


def test_quarantine_preserves_message_id_and_raw_payload(
    spark, station_topic, run, output
):
    # Synthetic corrupt payload.
    corrupt_record = make_topic_record(b"\xff{", message_id=-7)
    publish_records(
        station_topic,
        corrupt_record,
        build_station_message("10:00") | {"message_id": -8},
    )
    start_archive(spark, station_topic, output, run).awaitTermination()
    archived_df = read_archive(spark, output).select(
        "destination", "message_id", "value", "duedate"
    )
    assert_rows_equal(
        archived_df,
        [
            (QUARANTINE, -7, b"\xff{", None),
            ("2024-01-01", -8, None, parse_timestamp("10:00")),
        ],
    )


def test_relation_includes_late_arriving_weather(
    spark, station_topic, tmp_path, run, output
):
    read_weather = partial(tables.weather_readings, data_dir=str(tmp_path))
    for weather_time, temperature, message_time in (
        ("10:00", 0, "11:30"),
        ("11:00", 4, "10:30"),
    ):
        weather = [
            make_observation(parse_timestamp(weather_time), temperature, wind=None)
        ]
        write_parquet_atomically(
            tmp_path / "weather_readings.parquet", weather, WEATHER_READING
        )
        publish_records(
            station_topic, build_station_message(message_time, bikes=temperature)
        )
        start_relation(
            spark, station_topic, output, run, read_weather
        ).awaitTermination()
    assert_rows_equal(
        get_relation_table(output).read(spark),
        [("Paris", "temperature", 2, -1.0, -1.0, 4.0)],
    )
