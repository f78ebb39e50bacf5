"""Tests for backfills, merges, log compaction and message quarantine."""

import pytest

from dockcast.maintenance.backfill import backfill_totals, load_totals, get_totals_table
from dockcast.maintenance.compaction import compact_log
from dockcast.maintenance.history import get_history_table, load_history, merge_messages
from dockcast.maintenance.quarantine import quarantine_invalid_messages
from dockcast.operators.messages import STATION_FEED, decode
from dockcast.operators.windows import bike_totals, with_window_bounds
from dockcast.schemas import STATION_READING, TOPIC_RECORD
from dockcast.sinks.result_log import ResultLog
from dockcast.sources import tables
from dockcast.storage.files import Folder
from dockcast.streaming.bike_totals import TOTALS_SCHEMA
from tests.builders import (
    parse_timestamp,
    create_df,
    make_reading,
    build_station_message,
)
from tests.comparison import assert_rows_equal, collect_sorted_rows
from tests.streams import list_data_files


def test_backfill_rewrites_only_changed_partitions_and_is_idempotent(spark, output):
    existing_readings = [
        make_reading(parse_timestamp(f"2024-01-0{day} 10:00"), bikes=5)
        for day in (1, 2)
    ]
    existing_readings.append(
        make_reading(parse_timestamp("2024-01-03 10:00"), bikes=None)
    )
    late_readings = [
        make_reading(parse_timestamp("2024-01-02 10:00"), bikes=0),
        make_reading(parse_timestamp("2024-01-03 10:05"), bikes=2),
    ]
    table = get_totals_table(output)
    history_df = create_df(spark, existing_readings + late_readings, STATION_READING)
    load_totals(table, create_df(spark, existing_readings, STATION_READING))
    partitions_before = table.current(spark).folders

    assert_rows_equal(
        backfill_totals(
            table, history_df, create_df(spark, late_readings, STATION_READING)
        ),
        [
            (parse_timestamp("2024-01-03 10:00"), "2024-01-03", "updated", None, 2),
            (parse_timestamp("2024-01-03 10:05"), "2024-01-03", "inserted", None, 2),
        ],
    )
    assert_rows_equal(
        table.read(spark),
        collect_sorted_rows(with_window_bounds(bike_totals(history_df))),
    )
    rewritten_partitions = dict(
        table.current(spark).folders.items() - partitions_before.items()
    )
    assert list(rewritten_partitions) == ["2024-01-03"]

    files_before = list_data_files(output)
    assert_rows_equal(
        backfill_totals(
            table, history_df, create_df(spark, late_readings, STATION_READING)
        ),
        [],
    )
    assert list_data_files(output) == files_before


EXPECTED_MERGED_ROWS = [
    ("corrected", 9, "updated"),
    ("confirmed", 5, "kept"),
    ("simultaneous", 5, "kept"),
    ("new", 1, "inserted"),
]


@pytest.fixture
def history(spark, output):
    existing_readings = [
        make_reading(parse_timestamp("10:00"), code, 5)
        for code in ("corrected", "confirmed", "simultaneous")
    ]
    table = get_history_table(output)
    load_history(table, create_df(spark, existing_readings, STATION_READING))
    return table


@pytest.fixture
def messages(spark):
    records = [
        build_station_message("10:00", "corrected", 8, received="10:01"),
        build_station_message("10:00", "corrected", 9, received="10:01"),
        build_station_message("10:00", "confirmed", 5, received="10:01"),
        build_station_message("10:00", "simultaneous", 9, received="10:00"),
        build_station_message("2024-01-02 10:00", "new", 1),
    ]
    return decode(create_df(spark, records, TOPIC_RECORD), STATION_FEED)


def read_merge_result(spark, table):
    return table.read(spark).select("stationcode", "numbikesavailable", "merge_action")


def test_merge_is_idempotent(spark, history, messages):
    merge_messages(history, messages)
    files_before = list_data_files(history.path)
    merge_messages(history, messages)
    assert list_data_files(history.path) == files_before
    assert_rows_equal(read_merge_result(spark, history), EXPECTED_MERGED_ROWS)


def test_merge_can_be_retried_after_failure_before_commit(
    spark, history, messages, monkeypatch
):
    def fail_write(*args):
        raise OSError("connection lost")

    rows_before = collect_sorted_rows(history.read(spark))
    with monkeypatch.context() as patch, pytest.raises(
        OSError, match="connection lost"
    ):
        patch.setattr(Folder, "write_text", fail_write)
        merge_messages(history, messages)
    assert_rows_equal(history.read(spark), rows_before)
    merge_messages(history, messages)
    assert_rows_equal(read_merge_result(spark, history), EXPECTED_MERGED_ROWS)


def test_compaction_keeps_first_and_latest_version_of_each_total(
    spark, tmp_path, output
):
    log = ResultLog(str(tmp_path / "log"), TOTALS_SCHEMA)
    window = {
        "start": parse_timestamp("23:55"),
        "end": parse_timestamp("2024-01-02 00:05"),
    }
    batches = {
        "b1": [("first", None), ("second", 9)],
        "b2": [("first", 7)],
        "b3": [("first", 6)],
    }
    for batch_id, totals in batches.items():
        log.append(
            create_df(spark, [(window, *total) for total in totals] * 2, TOTALS_SCHEMA),
            batch_id,
        )
    compacted_df = compact_log(spark, log.path, output).drop(
        "window_start", "window_end"
    )
    assert_rows_equal(
        compacted_df, [("first", 6, None, 3, "b3"), ("second", 9, 9, 1, "b1")]
    )


def test_quarantine_accounts_for_every_input_message(spark, awkward_data, output):
    records_df = tables.station_topic(awkward_data).read(spark)
    validated_df = quarantine_invalid_messages(records_df, STATION_FEED, output)
    assert_rows_equal(
        validated_df.select("message_id"),
        collect_sorted_rows(records_df.select("message_id")),
    )

    rejected_df = validated_df.filter("verdict = 'rejected'").select(
        *records_df.columns
    )
    assert rejected_df.count() > 0 and rejected_df.exceptAll(records_df).isEmpty()
    accepted_df = spark.read.parquet(f"{output}/current/verdict=accepted")
    assert (
        accepted_df.count()
        == accepted_df.dropna(subset=["duedate", "stationcode"]).count()
        > 0
    )
