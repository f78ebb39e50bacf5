"""Compare bucketed window operations with per-key Python loops across several bucket widths."""

import random
from datetime import timedelta
from itertools import groupby, pairwise

import pytest
from pyspark.sql import functions as F

from dockcast.operators import ordered
from dockcast.operators.smoothing import smooth_occupancy
from dockcast.plans.inputs import load_updates
from dockcast.plans.stations import station_occupancy_smoothing
from tests.builders import (
    parse_timestamp,
    create_df,
    make_reading,
    create_station_updates_df,
)
from tests.comparison import assert_rows_equal, collect_sorted_rows

GAP = timedelta(hours=2)
BUCKET_WIDTHS = [timedelta(minutes=25), GAP, timedelta(days=1), timedelta(days=10_000)]


@pytest.fixture(scope="module")
def series() -> list[tuple]:
    """Return sorted (key, time, value) rows that cross the epoch, with many gaps of exactly GAP."""
    rng, rows = random.Random(1), []
    for key, size in (("busy", 400), ("quiet", 30), ("single", 1)):
        time, value = parse_timestamp("1969-12-28"), 0
        for _ in range(size):
            time += timedelta(minutes=rng.choice([1, 30, 60, 60, 120, 120, 121, 3000]))
            value = rng.choice([value] * 6 + [0, 1, None])
            rows.append((key, time, value))
    return rows


@pytest.fixture(scope="module")
def shuffled(spark, series):
    rows = random.Random(2).sample(series, len(series))
    return create_df(spark, rows, "key STRING, time TIMESTAMP, value INT")


def group_by_key(rows):
    return [list(group) for _, group in groupby(rows, key=lambda row: row[0])]


@pytest.mark.parametrize("width", BUCKET_WIDTHS)
def test_lag_and_lead_cross_bucket_boundaries(series, shuffled, width):
    expected_lag, expected_lead = [], []
    for rows in group_by_key(series):
        expected_lag.append((*rows[0], None))
        expected_lead.append((*rows[-1], None))
        for earlier, later in pairwise(rows):
            within_gap = later[1] - earlier[1] <= GAP
            expected_lag.append((*later, earlier[1] if within_gap else None))
            expected_lead.append((*earlier, later[1] if within_gap else None))
    assert_rows_equal(
        ordered.with_previous(shuffled, ["key"], "time", ["time"], GAP, width),
        expected_lag,
    )
    assert_rows_equal(
        ordered.with_next_time(shuffled, ["key"], "time", GAP, width), expected_lead
    )


@pytest.mark.parametrize("width", BUCKET_WIDTHS)
@pytest.mark.parametrize("max_gap", [GAP, None])
def test_runs_are_merged_across_buckets(series, shuffled, max_gap, width):
    expected = []
    for rows in group_by_key(series):
        runs = [[rows[0]]]
        for earlier, later in pairwise(rows):
            if later[2] != earlier[2] or (max_gap and later[1] - earlier[1] > max_gap):
                runs.append([])
            runs[-1].append(later)
        for run, next_run in zip(runs, [*runs[1:], None], strict=True):
            key, first_at, value = run[0]
            expected.append(
                (
                    key,
                    value,
                    first_at,
                    run[-1][1],
                    len(run),
                    next_run and next_run[0][1],
                )
            )
    assert_rows_equal(
        ordered.find_runs(shuffled, ["key"], "time", ["value"], max_gap, width),
        expected,
    )


def test_find_runs_uses_one_sort_per_shuffle_and_no_aggregate(shuffled, capsys):
    ordered.find_runs(shuffled, ["key"], "time", ["value"], GAP).explain()
    plan = capsys.readouterr().out
    assert "Aggregate" not in plan
    assert plan.count("Sort [") == plan.count("Exchange") == 2


@pytest.mark.parametrize("widths", [[1], [7], [5, 4], [1000]])
def test_running_aggregates_include_only_strictly_preceding_rows(spark, widths):
    rng = random.Random(3)
    rows = [
        (rng.choice("ab"), rng.randint(-60, 60), rng.randint(-99, 99))
        for _ in range(200)
    ]
    preceding_values = [
        [v for k, p, v in rows if k == key and p < position]
        for key, position, _ in rows
    ]
    df = create_df(spark, rows, "key STRING, position BIGINT, value INT")
    position = F.col("position")
    assert_rows_equal(
        ordered.with_preceding_extreme(
            df, ["key"], position, "value", "max", widths
        ).select(*df.columns, "value_before"),
        [
            (*row, max(values, default=None))
            for row, values in zip(rows, preceding_values, strict=True)
        ],
    )
    assert_rows_equal(
        ordered.with_preceding_sum(df, ["key"], position, "value", widths).select(
            *df.columns, "value_before"
        ),
        [
            (*row, sum(values))
            for row, values in zip(rows, preceding_values, strict=True)
        ],
    )


def compute_expected_ewma(updates_df, half_life: timedelta) -> list[tuple]:
    rows = collect_sorted_rows(
        updates_df.select("stationcode", "duedate", "numbikesavailable", "capacity")
    )
    points = sorted(
        (station, time, bikes / capacity)
        for station, time, bikes, capacity in rows
        if bikes is not None and capacity and 0 <= bikes <= capacity
    )
    result = []
    for station_points in group_by_key(points):
        _, last_time, smoothed = station_points[0]
        for code, time, occupancy in station_points:
            decay = 0.5 ** ((time - last_time) / half_life)
            smoothed = decay * smoothed + (1 - decay) * occupancy
            last_time = time
            result.append((code, time, occupancy, smoothed))
    return result


@pytest.mark.parametrize(
    "half_life", [timedelta(minutes=2), timedelta(hours=1), timedelta(days=2)]
)
def test_smoothing_matches_reference_ewma(spark, series, half_life):
    rng = random.Random(4)
    readings = [make_reading(time, key, rng.randint(-1, 21)) for key, time, _ in series]
    updates_df = create_station_updates_df(spark, readings)
    assert_rows_equal(
        smooth_occupancy(updates_df, half_life),
        compute_expected_ewma(updates_df, half_life),
        1e-12,
    )


def test_smoothing_matches_reference_ewma_on_edge_cases(spark, awkward_data):
    expected = compute_expected_ewma(
        load_updates(spark, awkward_data), timedelta(hours=1)
    )
    assert_rows_equal(station_occupancy_smoothing(spark, awkward_data), expected, 1e-12)
