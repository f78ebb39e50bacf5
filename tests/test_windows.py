"""Tests for sliding windows and weather joins, with hand-computed expected results."""

from datetime import date, timedelta

import pytest

from dockcast.operators.joins import aggregate_matched_windows, with_latest_weather
from dockcast.operators.windows import (
    SlidingWindows,
    bike_totals,
    weather_averages,
    with_window_bounds,
)
from dockcast.schemas import STATION_READING, WEATHER_READING
from tests.builders import (
    parse_timestamp,
    create_df,
    make_observation,
    make_reading,
    create_station_updates_df,
)
from tests.comparison import assert_rows_equal


@pytest.fixture(scope="module")
def readings(spark):
    rows = [
        make_reading(parse_timestamp("10:00"), "A", 5),
        make_reading(parse_timestamp("10:04:59"), "B", 7),
        make_reading(parse_timestamp("10:05"), "A", 3),
        make_reading(
            parse_timestamp("10:05"), "C", 9, nom_arrondissement_communes="Montreuil"
        ),
        make_reading(parse_timestamp("23:58"), "A", 2),
        make_reading(parse_timestamp("2024-01-02 00:01"), "A", 4),
        make_reading(None, "A", 1),
    ]
    return create_df(spark, rows, STATION_READING)


@pytest.fixture(scope="module")
def weather(spark):
    rows = [
        make_observation(parse_timestamp("10:00"), 8, 10),
        make_observation(parse_timestamp("10:00"), 10, 20),
        make_observation(parse_timestamp("10:05"), 12, None),
    ]
    return create_df(spark, rows, WEATHER_READING)


def with_window_start(df):
    return with_window_bounds(df).drop("window_end")


def test_bike_totals_group_by_overlapping_window_and_date(readings):
    assert_rows_equal(
        with_window_start(bike_totals(readings)),
        [
            (parse_timestamp("09:55"), "2024-01-01", 12),
            (parse_timestamp("10:00"), "2024-01-01", 15),
            (parse_timestamp("10:05"), "2024-01-01", 3),
            (parse_timestamp("23:50"), "2024-01-01", 2),
            (parse_timestamp("23:55"), "2024-01-01", 2),
            (parse_timestamp("23:55"), "2024-01-02", 4),
            (parse_timestamp("2024-01-02 00:00"), "2024-01-02", 4),
        ],
    )


def test_municipality_and_windows_are_configurable(readings):
    hourly_windows = SlidingWindows(timedelta(hours=1), timedelta(hours=1))
    totals_df = with_window_bounds(bike_totals(readings, "Montreuil", hourly_windows))
    assert_rows_equal(
        totals_df,
        [(parse_timestamp("10:00"), parse_timestamp("11:00"), "2024-01-01", 9)],
    )


def test_rejects_slide_longer_than_window_duration():
    with pytest.raises(ValueError, match="slide"):
        SlidingWindows(timedelta(minutes=5), timedelta(minutes=10))


def test_weather_averages_skip_nulls(weather):
    day = date(2024, 1, 1)
    assert_rows_equal(
        with_window_start(weather_averages(weather)),
        [
            (parse_timestamp("09:55"), day, 9.0, 15.0),
            (parse_timestamp("10:00"), day, 10.0, 15.0),
            (parse_timestamp("10:05"), day, 12.0, None),
        ],
    )


def test_reading_is_counted_once_per_weather_row_with_same_timestamp(readings, weather):
    paris_df = readings.filter("nom_arrondissement_communes = 'Paris'")
    assert_rows_equal(
        with_window_start(aggregate_matched_windows(paris_df, weather)).drop("date"),
        [
            (parse_timestamp("09:55"), 2, 10, 9.0, 15.0),
            (parse_timestamp("10:00"), 3, 13, 10.0, 15.0),
            (parse_timestamp("10:05"), 1, 3, 12.0, None),
        ],
    )


def test_counts_billions_of_join_pairs_without_materializing_them(spark):
    timestamps_df = spark.range(100_000).selectExpr("timestamp_seconds(600) AS time")
    readings_df = timestamps_df.selectExpr("time AS duedate", "2 AS numbikesavailable")
    weather_df = timestamps_df.selectExpr(
        "time AS date", "7 AS temperature", "1 AS wind"
    )
    totals_df = aggregate_matched_windows(readings_df, weather_df).drop(
        "window", "date"
    )
    assert_rows_equal(totals_df, [(10**10, 2 * 10**10, 7.0, 1.0)] * 2)


def test_weather_asof_join_has_inclusive_three_hour_tolerance(spark, weather):
    expected = [
        (parse_timestamp("09:59:59.999999"), None, None),
        (parse_timestamp("10:00"), parse_timestamp("10:00"), 10),
        (parse_timestamp("10:04:59.999999"), parse_timestamp("10:00"), 10),
        (parse_timestamp("10:05"), parse_timestamp("10:05"), 12),
        (parse_timestamp("13:05"), parse_timestamp("10:05"), 12),
        (parse_timestamp("13:05:00.000001"), None, None),
    ]
    updates_df = create_station_updates_df(
        spark, [make_reading(time) for time, _, _ in expected]
    )
    joined_df = with_latest_weather(updates_df, weather).select(
        "duedate", "observed_at", "temperature"
    )
    assert_rows_equal(joined_df, expected)
