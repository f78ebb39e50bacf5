"""Tests for timestamp arithmetic and formatting."""

from datetime import date

from pyspark.sql import functions as F

from dockcast.functions import times
from tests.builders import parse_timestamp, create_df
from tests.comparison import assert_rows_equal


def create_timestamps_df(spark, *timestamps):
    return create_df(
        spark, [(parse_timestamp(text),) for text in timestamps], "time TIMESTAMP"
    )


def test_utc_truncation_rounds_down_before_and_after_epoch(spark):
    result_df = create_timestamps_df(
        spark, "2024-03-10 23:59:59.999999", "1969-12-31 23:59:59.5"
    ).select(times.hour_start("time"), times.utc_day("time"), times.utc_week("time"))
    assert_rows_equal(
        result_df,
        [
            (parse_timestamp("2024-03-10 23:00"), date(2024, 3, 10), date(2024, 3, 4)),
            (
                parse_timestamp("1969-12-31 23:00"),
                date(1969, 12, 31),
                date(1969, 12, 29),
            ),
        ],
    )


def test_local_time_handles_both_dst_transitions(spark):
    timestamps = [
        "2024-03-31 00:59:59.9",
        "2024-03-31 01:00",
        "2024-10-27 00:30",
        "2024-10-27 01:30",
    ]
    result_df = create_timestamps_df(spark, *timestamps).select(
        times.format_local_timestamp("time", "Europe/Paris"),
        times.utc_offset_minutes("time"),
        times.local_hour("time"),
    )
    assert_rows_equal(
        result_df,
        [
            ("2024-03-31 01:59:59", 60, 1),
            ("2024-03-31 03:00:00", 120, 3),
            ("2024-10-27 02:30:00", 120, 2),
            ("2024-10-27 02:30:00", 60, 2),
        ],
    )


def test_formats_timestamp_in_session_timezone_dst_gap(spark):
    formatted_df = create_timestamps_df(spark, "2024-03-10 02:30").select(
        times.format_local_timestamp("time")
    )
    assert_rows_equal(formatted_df, [("2024-03-10 02:30:00",)])


def test_local_week_starts_at_local_midnight(spark):
    result_df = create_timestamps_df(
        spark, "2024-03-31 21:59", "2024-03-31 22:00"
    ).select(
        times.local_weekday("time"),
        times.is_local_weekend("time"),
        times.local_midnight(times.local_day("time")),
    )
    assert_rows_equal(
        result_df,
        [
            (7, True, parse_timestamp("2024-03-30 23:00")),
            (1, False, parse_timestamp("2024-03-31 22:00")),
        ],
    )


def test_floor_division_is_exact_beyond_double_precision(spark):
    values_df = create_df(spark, [(2**62 - 1,), (-1,), (-5,)], "value BIGINT")
    quotients_df = values_df.select(times.floor_div(F.col("value"), 5))
    assert_rows_equal(quotients_df, [((2**62 - 1) // 5,), (-1,), (-1,)])
