"""Batch-by-batch tests for windowed streaming jobs. Each step restarts from the checkpoint."""

from dataclasses import replace

import pytest
from pyspark.errors import StreamingQueryException

from dockcast.defaults import JOIN_LATENESS
from dockcast.operators.joins import join_on_event_time
from dockcast.operators.messages import STATION_FEED, WEATHER_FEED
from dockcast.operators.windows import with_window_bounds
from dockcast.plans.application import live_continuous_run
from dockcast.plans.matching import bikes_weather_to_console
from dockcast.plans.totals import bike_totals_closed_windows
from dockcast.sinks.result_log import ResultLog
from dockcast.sources import tables
from dockcast.streaming.bike_totals import TOTALS_SCHEMA, BikeTotals, totals_table
from dockcast.streaming.combined import BikesWithWeather
from dockcast.streaming.runner import consume, running, start, await_queries
from dockcast.streaming.weather import start_averages
from tests.builders import (
    parse_timestamp,
    publish_records,
    build_station_fields,
    build_station_message,
    build_station_response,
    weather_message,
    write_tables,
)
from tests.comparison import assert_rows_equal, collect_sorted_rows
from tests.streams import RecordingSink, list_data_files, delete_last_checkpoint_commit

# (event time, bike count), one message per batch; the last one is an hour late.
MESSAGES = [("10:02", 1), ("11:02", 2), ("11:03", 4), ("10:03", 8)]

# Expected {window start: total} after each message, for each output mode.
EXPECTED_BATCH_OUTPUTS = {
    "start_complete": [
        {"09:55": 1, "10:00": 1},
        {"09:55": 1, "10:00": 1, "10:55": 2, "11:00": 2},
        {"09:55": 1, "10:00": 1, "10:55": 6, "11:00": 6},
        {"09:55": 9, "10:00": 9, "10:55": 6, "11:00": 6},
    ],
    "start_changed": [
        {"09:55": 1, "10:00": 1},
        {"10:55": 2, "11:00": 2},
        {"10:55": 6, "11:00": 6},
        {},
    ],
    "start_closed": [{}, {"09:55": 1, "10:00": 1}, {}, {}],
}


def index_by_window_start(rows: list[tuple], value_index: int = -1) -> dict:
    return {f"{row[0][0]:%H:%M}": row[value_index] for row in rows}


@pytest.mark.parametrize("method", EXPECTED_BATCH_OUTPUTS)
def test_late_message_handling_per_output_mode(spark, station_topic, run, method):
    start_job = getattr(BikeTotals(station_topic), method)
    sink = RecordingSink()
    for (time, bikes), expected in zip(
        MESSAGES, EXPECTED_BATCH_OUTPUTS[method], strict=True
    ):
        publish_records(station_topic, build_station_message(time, bikes=bikes))
        start_job(spark, sink, run).awaitTermination()
        assert all(sink.batches.values())
        assert index_by_window_start(sink.take()) == expected


def test_watermark_applies_per_window_and_ignores_other_municipalities(
    spark, station_topic, run
):
    job = BikeTotals(station_topic)
    sink = RecordingSink()
    publish_records(
        station_topic,
        build_station_message("10:20"),
        build_station_message("23:00", town="Montreuil"),
    )
    job.start_changed(spark, sink, run).awaitTermination()
    sink.take()
    publish_records(station_topic, build_station_message("10:07", bikes=3))
    job.start_changed(spark, sink, run).awaitTermination()
    assert index_by_window_start(sink.take()) == {"10:05": 3}


def test_result_log_skips_replayed_and_empty_batches(spark, station_topic, run, output):
    job = BikeTotals(station_topic)
    log = ResultLog(output, TOTALS_SCHEMA)
    publish_records(station_topic, build_station_message("10:02"))
    job.start_changed(spark, log.append, run).awaitTermination()
    initial_files = list_data_files(output)
    delete_last_checkpoint_commit(run)
    publish_records(station_topic, build_station_message("10:02", town="Montreuil"))
    job.start_changed(spark, log.append, run).awaitTermination()
    assert list_data_files(output) == initial_files
    assert log.read(spark).count() == 2


def test_job_with_new_checkpoint_appends_to_existing_log(
    spark, station_topic, run, output
):
    job = BikeTotals(station_topic)
    log = ResultLog(output, TOTALS_SCHEMA)
    for attempt in ("first", "second"):
        publish_records(station_topic, build_station_message("10:02", bikes=1))
        job.start_changed(spark, log.append, run.part(attempt)).awaitTermination()
    assert_rows_equal(log.last_batch(spark).select("num_bikes_available"), [(2,), (2,)])


def test_consumer_can_start_from_latest_offset(spark, station_topic, run):
    job = BikeTotals(replace(station_topic, starting="latest"))
    sink = RecordingSink()
    for bikes, received in ((1, "10:03"), (2, "10:04"), (4, "10:03"), (8, "09:00")):
        publish_records(
            station_topic,
            build_station_message("10:02", bikes=bikes, received=received),
        )
        job.start_complete(spark, sink, run).awaitTermination()
    assert index_by_window_start(sink.take()) == {"09:55": 14, "10:00": 14}


def test_totals_upsert_is_idempotent_on_batch_replay(spark, station_topic, run, output):
    job = BikeTotals(station_topic)
    table = totals_table(output, "messages")
    publish_records(
        station_topic,
        build_station_message("10:02", bikes=1),
        build_station_message("12:00", bikes=None),
    )
    job.start_current(spark, table.upsert, run).awaitTermination()
    delete_last_checkpoint_commit(run)
    publish_records(station_topic, build_station_message("10:06", bikes=2))
    job.start_current(spark, table.upsert, run).awaitTermination()
    assert_rows_equal(
        with_window_bounds(table.read(spark)).select(
            "window_start", "messages", "num_bikes_available"
        ),
        [
            (parse_timestamp("09:55"), 1, 1),
            (parse_timestamp("10:00"), 2, 3),
            (parse_timestamp("10:05"), 1, 2),
            (parse_timestamp("11:55"), 1, None),
            (parse_timestamp("12:00"), 1, None),
        ],
    )


def test_deduplication_keeps_earliest_arrival_in_any_read_order(
    spark, station_topic, run, output
):
    job = BikeTotals(station_topic)
    table = totals_table(output, "updates")
    duplicate = build_station_message("10:02", "A", bikes=7, received="10:05")
    steps = [
        ([duplicate, duplicate], (1, 7)),
        ([duplicate, build_station_message("10:03", "B", bikes=10)], (2, 17)),
        ([build_station_message("10:02", "A", bikes=None, received="10:04")], (2, 10)),
    ]
    for messages, expected in steps:
        publish_records(station_topic, *messages)
        job.start_deduplicated(spark, table.upsert, run).awaitTermination()
        assert_rows_equal(
            table.read(spark).select("updates", "num_bikes_available"), [expected] * 2
        )
        delete_last_checkpoint_commit(run)


def test_replay_emits_windows_closed_by_final_week(spark, tmp_path):
    bikes_by_time = {
        "2024-01-01 10:02": 1,
        "2024-01-08 11:02": 2,
        "2024-01-08 11:15": 4,
    }
    messages = [
        build_station_message(time, bikes=bikes, received=time)
        for time, bikes in bikes_by_time.items()
    ]
    closed_windows_df = bike_totals_closed_windows(
        spark, write_tables(tmp_path, station_messages=messages)
    )
    assert_rows_equal(
        closed_windows_df.select("window_end", "num_bikes_available"),
        [
            (parse_timestamp("10:05"), 1),
            (parse_timestamp("10:10"), 1),
            (parse_timestamp("2024-01-08 11:05"), 2),
        ],
    )


def test_weather_averages_use_complete_mode_and_include_late_messages(
    spark, weather_topic, run
):
    sink = RecordingSink()
    for messages in ([("10:00", 8), ("15:00", 1)], [("10:00", 10)]):
        sink.take()
        publish_records(
            weather_topic, *(weather_message(*fields) for fields in messages)
        )
        start_averages(spark, weather_topic, sink, run).awaitTermination()
    assert index_by_window_start(sink.take(), 2) == {
        "09:55": 9.0,
        "10:00": 9.0,
        "14:55": 1.0,
        "15:00": 1.0,
    }


def test_joined_window_is_emitted_once_after_both_watermarks_pass(
    spark, station_topic, weather_topic, run
):
    job = BikesWithWeather(station_topic, weather_topic)
    sink = RecordingSink()

    def publish_and_collect(query, stations: list[tuple], weather: list[tuple]) -> dict:
        publish_records(
            weather_topic, *(weather_message(*fields) for fields in weather)
        )
        query.processAllAvailable()
        publish_records(
            station_topic,
            *(build_station_message(time, bikes=bikes) for time, bikes in stations),
        )
        query.processAllAvailable()
        return index_by_window_start([(row[0], row[3:5]) for row in sink.take()])

    with running([job.start_windows(spark, sink, replace(run, continuous=True))]) as (
        query,
    ):
        assert (
            publish_and_collect(query, [("10:00", 1)], [("10:00", 8), ("20:00", 5)])
            == {}
        )
        expected = {"09:55": (6, 9.0), "10:00": (6, 9.0)}
        assert (
            publish_and_collect(query, [("10:00", 2), ("10:15", 4)], [("10:00", 10)])
            == expected
        )
        assert (
            publish_and_collect(query, [("10:00", 100), ("20:00", 7)], [("10:00", 100)])
            == {}
        )
    assert index_by_window_start(
        collect_sorted_rows(job.open_windows(spark, run)), 3
    ) == {"19:55": 7, "20:00": 7}


def test_reading_open_windows_does_not_modify_state(
    spark, station_topic, weather_topic, run
):
    job = BikesWithWeather(station_topic, weather_topic)
    sink = RecordingSink()

    def publish_and_run(*events: tuple[str, int, int]) -> list:
        publish_records(
            station_topic,
            *(build_station_message(time, bikes=bikes) for time, bikes, _ in events),
        )
        publish_records(
            weather_topic,
            *(weather_message(time, temperature) for time, _, temperature in events),
        )
        job.start_windows(spark, sink, run).awaitTermination()
        return sink.take()

    def extract_metrics(rows: list) -> dict:
        return index_by_window_start([(row[0], row[2:5]) for row in rows])

    assert collect_sorted_rows(job.open_windows(spark, run)) == []
    # The watermark stops at 10:04, so the 10:00 window has one event before it and one after.
    assert publish_and_run(("10:01", 3, 8), ("10:09", 4, 11)) == []
    expected = {"09:55": (1, 3, 8.0), "10:00": (2, 7, 9.5), "10:05": (1, 4, 11.0)}
    assert (
        extract_metrics(collect_sorted_rows(job.open_windows(spark, run))) == expected
    )
    assert (
        extract_metrics(collect_sorted_rows(job.open_windows(spark, run))) == expected
    )
    assert extract_metrics(publish_and_run(("12:00", 1, 5))) == expected


def test_join_plan_resumes_after_printing_all_windows(spark, tmp_path, output, capsys):
    def publish_and_run(*events: tuple[str, int]) -> tuple[list, int]:
        publish_records(
            tables.station_topic(str(tmp_path)),
            *(build_station_message(t, bikes=n) for t, n in events),
        )
        publish_records(
            tables.weather_topic(str(tmp_path)),
            *(weather_message(time) for time, _ in events),
        )
        totals = bikes_weather_to_console(spark, str(tmp_path), output=output).collect()
        printed_row_count = capsys.readouterr().out.count("| 2024-")
        return sorted(row.total_bikes_available for row in totals), printed_row_count

    assert publish_and_run(("10:00", 1), ("12:00", 2)) == ([1, 1, 2, 2], 4)
    # The first event is late, and each noon reading now joins to two forecasts.
    next_events = [("10:00", 100), ("12:00", 3), ("2024-01-02 10:00", 7)]
    assert publish_and_run(*next_events) == ([1, 1, 7, 7, 10, 10], 4)


def test_live_run_includes_published_messages_unless_late(spark, tmp_path):
    def build_snapshot(time: str, bikes: int) -> dict:
        fields = [build_station_fields(time, bikes=bikes)] * 11
        return build_station_response(
            *fields, fetched_at=parse_timestamp("2024-01-08 10:03")
        )

    bikes_by_time = {
        "10:02": 1,
        "12:02": 2,
        "2024-01-08 10:02": 4,
        "2024-01-15 10:02": 8,
    }
    data_dir = write_tables(
        tmp_path,
        station_messages=[
            build_station_message(t, bikes=n, received=t)
            for t, n in bikes_by_time.items()
        ],
        station_snapshots=[
            build_snapshot("2024-01-08 10:02", 16),
            build_snapshot("10:02", 32),
        ],
    )
    totals_df = live_continuous_run(spark, data_dir).select("num_bikes_available")
    assert_rows_equal(totals_df, [(1,), (2,), (20,), (8,)] * 2)


def test_stream_join_matches_across_batches_in_either_arrival_order(
    spark, station_topic, weather_topic, run
):
    stations_df = consume(spark, station_topic, STATION_FEED, run).select(
        "duedate", "stationcode"
    )
    weather_df = consume(spark, weather_topic, WEATHER_FEED, run).select(
        "date", "temperature"
    )
    joined_df = join_on_event_time(stations_df, weather_df, JOIN_LATENESS)
    sink = RecordingSink()
    for code, station_time, weather_time in (
        ("A", "10:00", "10:01"),
        ("B", "10:01", "10:00"),
    ):
        publish_records(station_topic, build_station_message(station_time, code))
        publish_records(weather_topic, weather_message(weather_time, 8))
        start(joined_df, sink, "append", run).awaitTermination()
    assert sink.take() == [
        (parse_timestamp("10:00"), "A", 8),
        (parse_timestamp("10:01"), "B", 8),
    ]


def test_query_failure_stops_other_queries(spark, station_topic, run):
    def failing_sink(batch_df, batch):
        raise RuntimeError("the store is down")

    job = BikeTotals(station_topic)
    continuous_run = replace(run, continuous=True)
    publish_records(station_topic, build_station_message("10:02"))
    sinks = {"sound": RecordingSink(), "broken": failing_sink}
    with pytest.raises(StreamingQueryException, match="the store is down"):
        await_queries(
            job.start_changed(spark, sink, continuous_run.part(name))
            for name, sink in sinks.items()
        )
    assert not spark.streams.active
