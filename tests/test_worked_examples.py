"""Tests for reports on small datasets, with hand-computed expected results."""

from datetime import date

import pytest

from dockcast.plans.catalog import PLANS
from tests.builders import (
    parse_timestamp,
    make_observation,
    make_reading,
    make_topic_record,
    response,
    build_station_fields,
    build_station_message,
    build_station_response,
    write_tables,
)
from tests.comparison import assert_rows_equal

DAY, NEXT_DAY = date(2024, 1, 1), date(2024, 1, 2)


@pytest.fixture
def report(spark, tmp_path):
    return lambda name, **tables: PLANS[name](spark, write_tables(tmp_path, **tables))


def test_facet_counts_use_exact_values_and_local_dates_and_skip_nulls(report):
    readings = [
        make_reading(parse_timestamp("22:59")),
        make_reading(parse_timestamp("23:00"), is_installed="oui"),
        make_reading(None, "B"),
    ]
    assert_rows_equal(
        report("station_facet_counts", station_readings=readings),
        [
            ("name", "Station A", 2),
            ("name", "Station B", 1),
            ("is_installed", "OUI", 2),
            ("is_installed", "oui", 1),
            ("nom_arrondissement_communes", "Paris", 3),
            ("duedate", "2024-01-01", 1),
            ("duedate", "2024-01-02", 1),
        ],
    )


def test_installed_paris_filter_requires_exact_matches(report):
    installed_flags = {"A": "OUI", "B": "NON", "C": "oui", "D": None}
    readings = [
        make_reading(parse_timestamp("10:00"), code, is_installed=flag)
        for code, flag in installed_flags.items()
    ]
    readings.append(
        make_reading(
            parse_timestamp("10:00"), "E", nom_arrondissement_communes="Paris "
        )
    )
    filtered_df = report("installed_paris_readings", station_readings=readings)
    assert_rows_equal(
        filtered_df.select("stationcode", "local_time"), [("A", "2024-01-01 11:00:00")]
    )


def test_latest_records_break_ties_by_station_code_then_row_order(report):
    rows = [
        ("10:00", None),
        ("10:00", "9"),
        ("10:00", "10"),
        ("10:00", "10"),
        ("11:00", "Z"),
    ]
    expected_ranking = [(1, 4), (2, 2), (3, 3), (4, 1), (5, 0)]
    readings = [
        make_reading(parse_timestamp(time), code, reading_id=i)
        for i, (time, code) in enumerate(rows)
    ]
    latest_df = report(
        "newest_readings", station_readings=[*readings, make_reading(None)]
    )
    assert_rows_equal(latest_df.select("place", "reading_id"), expected_ranking)
    snapshot = build_station_response(
        *(build_station_fields(*row) | {"is_installed": "OUI"} for row in rows)
    )
    latest_df = report("newest_records_per_snapshot", station_snapshots=[snapshot])
    assert_rows_equal(latest_df.select("place", "record_index"), expected_ranking)


def test_weather_bands_round_down_and_fill_ratio_skips_zero_capacity(report):
    readings = [
        make_reading(parse_timestamp("10:10"), "A", 5),
        make_reading(parse_timestamp("10:20"), "B", 1, capacity=0),
        make_reading(parse_timestamp("11:10"), "A", 9),
        make_reading(parse_timestamp("11:20"), "B", None),
        make_reading(parse_timestamp("12:10"), "A", 20),
    ]
    weather = [
        make_observation(parse_timestamp("10:00"), -1, 9, None),
        make_observation(parse_timestamp("11:00"), -5, 10, None),
    ]
    assert_rows_equal(
        report(
            "availability_by_weather_band",
            station_readings=readings,
            weather_readings=weather,
        ),
        [
            ("temperature", -5, 3, 5.0, 0.35),
            ("wind", 0, 2, 3.0, 0.25),
            ("wind", 10, 1, 9.0, 0.45),
        ],
    )


def test_service_intervals_are_split_at_local_midnight_and_capped_at_two_hours(report):
    readings = [
        make_reading(parse_timestamp("22:30"), bikes=0),
        make_reading(parse_timestamp("23:10"), numdocksavailable=0),
    ]
    assert_rows_equal(
        report("station_service_time", station_readings=readings),
        [
            ("A", DAY, 1800.0, 1800.0, 0.0, 0.0),
            ("A", NEXT_DAY, 7800.0, 600.0, 7200.0, 0.0),
        ],
    )


def test_hourly_grid_forward_fills_for_less_than_three_hours(report):
    bikes_by_time = {"10:00": 1, "10:30": None, "14:10": 2, "14:50": 3}
    readings = [
        make_reading(parse_timestamp(time), bikes=bikes)
        for time, bikes in bikes_by_time.items()
    ]
    grid_df = report("station_hourly_grid", station_readings=readings)
    expected = {10: 1, 11: 1, 12: 1, 15: 3, 16: 3, 17: 3}
    assert_rows_equal(
        grid_df.select("hour_start", "numbikesavailable"),
        [(parse_timestamp(f"{hour}:00"), bikes) for hour, bikes in expected.items()],
    )


def test_lateness_is_measured_against_strictly_earlier_arrivals(report):
    arrivals = [
        ("10:00", "10:01"),
        ("08:00", "10:01"),
        ("09:55", "10:02"),
        ("09:49", "10:03"),
    ]
    messages = [
        build_station_message(time, received=received) for time, received in arrivals
    ]
    audit_df = report(
        "late_message_audit", station_messages=[*messages, make_topic_record(None)]
    )
    assert_rows_equal(audit_df, [(DAY, 4, 2, 1, 1, 0, 660)])


def test_snapshot_health_assigns_first_matching_status(report):
    well_formed_snapshots = [
        build_station_response(*[build_station_fields("10:00")] * count)
        for count in (0, 10, 11, 12)
    ]
    snapshots = [
        *well_formed_snapshots,
        response(None),
        response("[]"),
        response({"records": 5}),
    ]
    assert_rows_equal(
        report("snapshot_health", station_snapshots=snapshots).drop("feed", "day"),
        [("unreadable", 2, 0), ("empty", 2, 0), ("short", 1, 10), ("ok", 2, 23)],
    )


def test_cube_subtotals_count_distinct_stations(report):
    rows = [("10:10", "A", 2), ("11:10", "A", 4), ("11:10", "B", 5)]
    readings = [
        make_reading(parse_timestamp(time), code, bikes) for time, code, bikes in rows
    ]
    weather = [make_observation(parse_timestamp("10:00"), sky=" Rain")]
    cube_df = report(
        "availability_cube", station_readings=readings, weather_readings=weather
    )
    expected = [("rain", 1, 1, 2.0), ("unknown", 2, 2, 4.5), ("all", 3, 2, 11 / 3)]
    assert_rows_equal(
        cube_df.select("sky", "updates", "stations", "avg_bikes"), expected * 4
    )


def test_rain_onset_usage_is_compared_with_same_hour_dry_baseline(report):
    bikes_by_time = {
        "10:00": 9,
        "10:30": 1,
        "2024-01-02 10:00": 9,
        "2024-01-02 10:30": 7,
    }
    sky_by_time = {
        "10:00": "clear",
        "2024-01-02 09:00": "fog",
        "2024-01-02 10:00": "rain",
    }
    onsets_df = report(
        "rain_onset_response",
        station_readings=[
            make_reading(parse_timestamp(time), bikes=bikes)
            for time, bikes in bikes_by_time.items()
        ],
        weather_readings=[
            make_observation(parse_timestamp(time), sky=sky)
            for time, sky in sky_by_time.items()
        ],
    )
    assert_rows_equal(onsets_df, [(0, 1, 2.0, 8.0, 0.25)])


def test_topic_history_reconciliation_uses_null_safe_equality(report):
    history_bikes = {"A": None, "B": 1, "C": 1}
    topic_bikes = {"A": None, "B": 2, "D": 1, "E": 1}
    reconciliation_df = report(
        "topic_history_reconciliation",
        station_readings=[
            make_reading(parse_timestamp("10:00"), *pair)
            for pair in history_bikes.items()
        ],
        station_messages=[
            build_station_message("10:00", *pair) for pair in topic_bikes.items()
        ],
    )
    assert_rows_equal(reconciliation_df, [(DAY, 1, 2, 1, 1)])


def test_coverage_compares_eleventh_record_per_snapshot_with_all_records(report):
    fields = [build_station_fields("10:00", f"S{i % 4}", i) for i in range(1, 13)]
    snapshots = [
        build_station_response(*fields),
        build_station_response(build_station_fields("10:00", None)),
    ]
    coverage_df = report("published_record_coverage", station_snapshots=snapshots)
    assert_rows_equal(coverage_df, [(DAY, 12, 4, 6.5, 1, 1, 11.0)])


def test_schema_drift_infers_types_from_json_literals(report):
    json_literals = [
        "-0",
        "2147483648",
        "3.0",
        "1e2",
        "1e999",
        '"3"',
        '"{}"',
        "null",
        "true",
        "[1]",
    ]
    messages = [
        make_topic_record(f'{{"w\\u0069nd": {value}}}') for value in json_literals
    ]
    next_day_payloads = [
        '{"wind": 1, "more": {"wind": 2}}',
        "{}",
        '{"wind": 1} x',
        None,
    ]
    messages += [
        make_topic_record(payload, parse_timestamp("2024-01-02"))
        for payload in next_day_payloads
    ]
    drift_df = report("feed_schema_drift", weather_messages=messages)
    assert_rows_equal(
        drift_df.filter("member IN ('wind', 'more')").drop("feed"),
        [
            *(
                (DAY, "wind", t, True, 1, 0.1, True)
                for t in ("int", "null", "boolean", "array")
            ),
            (DAY, "wind", "number", True, 4, 0.4, True),
            (DAY, "wind", "string", True, 2, 0.2, True),
            (NEXT_DAY, "wind", "int", True, 1, 0.5, False),
            (NEXT_DAY, "wind", "missing", True, 1, 0.5, True),
            (NEXT_DAY, "more", "object", False, 1, 0.5, True),
        ],
    )
