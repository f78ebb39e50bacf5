"""Test sketches, sampling and bootstrap estimates against exact results."""

import random
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import product

import numpy as np
import pytest

from dockcast.operators import sketches
from dockcast.operators.availability import sample_by_sky
from dockcast.operators.relation import bootstrap_slope_intervals
from dockcast.plans import dashboard, monitoring, relation
from dockcast.plans.inputs import load_hourly_weather, load_updates
from dockcast.plans.sql import prepend_shared_ctes
from tests.builders import (
    parse_timestamp,
    create_hourly_weather_df,
    make_observation,
    make_reading,
    create_station_updates_df,
)
from tests.comparison import assert_rows_equal, collect_sorted_rows, run_sql


@pytest.fixture(params=["awkward_data", "sample_data"])
def data(request) -> str:
    return request.getfixturevalue(request.param)


def group_query_results(data_dir: str, query: str) -> dict:
    """Run a two-column query and group the second column's values by the first."""
    groups = defaultdict(list)
    for key, value in collect_sorted_rows(
        run_sql(prepend_shared_ctes(query), data_dir)
    ):
        groups[key].append(value)
    return groups


def assert_quantile(
    estimate: float, values: list, quantile: float, rank_error: float
) -> None:
    values = np.array(values)
    assert values.min() <= estimate <= values.max()
    assert (values < estimate).mean() <= quantile + rank_error
    assert (values <= estimate).mean() >= quantile - rank_error


def test_arrival_delay_percentiles(spark, data):
    delays_by_day = group_query_results(
        data,
        """SELECT CAST(received_at AS DATE), (epoch_us(received_at) - epoch_us(duedate)) / 1e6
           FROM readings WHERE duedate IS NOT NULL""",
    )
    rows = collect_sorted_rows(monitoring.approx_arrival_delay(spark, data))
    assert {row[0]: row[1:3] for row in rows} == {
        d: (len(v), max(v)) for d, v in delays_by_day.items()
    }
    for day, _, _, *estimates in rows:
        for estimate, quantile in zip(estimates, (0.5, 0.9, 0.99), strict=True):
            assert_quantile(estimate, delays_by_day[day], quantile, 0.002)


def test_bike_quantiles_by_temperature(spark, data):
    bikes_by_bucket = group_query_results(
        data,
        """SELECT CAST(floor(temperature / 5) * 5 AS BIGINT), numbikesavailable
           FROM readings JOIN hours ON hour_start = date_trunc('hour', duedate)
           WHERE nom_arrondissement_communes = 'Paris'
             AND numbikesavailable IS NOT NULL AND temperature IS NOT NULL""",
    )
    rows = collect_sorted_rows(
        dashboard.approx_bike_quantiles_by_temperature(spark, data)
    )
    assert {row[0]: row[1] for row in rows} == {
        bucket: len(v) for bucket, v in bikes_by_bucket.items()
    }
    for bucket, _, *estimates in rows:
        for estimate, quantile in zip(estimates, (0.1, 0.5, 0.9), strict=True):
            assert_quantile(estimate, bikes_by_bucket[bucket], quantile, 0.01)


def test_approx_distinct_updates(spark, data):
    updates_by_period = group_query_results(
        data,
        """SELECT unnest([strftime(duedate, '%Y-%m-%d'), 'all']), {code: stationcode, time: duedate}
           FROM readings WHERE stationcode IS NOT NULL AND duedate IS NOT NULL""",
    )
    rows = collect_sorted_rows(monitoring.approx_distinct_updates(spark, data))
    assert {row[0]: row[1] for row in rows} == {
        period: len(v) for period, v in updates_by_period.items()
    }
    for period, _, distinct_stations, distinct_updates in rows:
        assert distinct_stations == len({code for code, _ in updates_by_period[period]})
        assert distinct_updates == pytest.approx(
            len(set(updates_by_period[period])), rel=0.03
        )


def test_distinct_estimates_ignore_duplicates_and_partitioning(spark):
    readings_df = spark.range(200_000).selectExpr(
        "CAST(id % 50000 AS STRING) AS stationcode", "timestamp_seconds(id) AS duedate"
    )
    baseline = collect_sorted_rows(
        sketches.estimate_distinct_updates(readings_df).drop("readings")
    )
    duplicated_df = readings_df.union(
        readings_df.filter("stationcode < '3'")
    ).repartition(7)
    assert (
        collect_sorted_rows(
            sketches.estimate_distinct_updates(duplicated_df).drop("readings")
        )
        == baseline
    )
    assert baseline[-1] == (
        "all",
        pytest.approx(50_000, rel=0.03),
        pytest.approx(200_000, rel=0.03),
    )


def test_heavy_hitter_stations(spark, data):
    codes_by_day = group_query_results(
        data,
        "SELECT CAST(received_at AS DATE), stationcode FROM readings WHERE stationcode IS NOT NULL",
    )
    heavy_hitters = {
        row[:2]: row[2:]
        for row in collect_sorted_rows(monitoring.approx_heavy_stations(spark, data))
    }
    for day, codes in codes_by_day.items():
        for code, count in Counter(codes).items():
            estimate = heavy_hitters.pop((day, code), None)
            assert count >= 0.01 * len(codes) if estimate else count < 0.02 * len(codes)
            assert estimate in (
                None,
                (pytest.approx(count, abs=0.01 * len(codes)), len(codes)),
            )
    assert not heavy_hitters


def test_heavy_hitters_are_found_when_cardinality_exceeds_sketch_size(spark):
    code_expr = "CASE WHEN id % 3 = 0 THEN 'third' WHEN id % 48 = 1 THEN 'fiftieth' ELSE string(id) END"
    readings_df = spark.range(300_000).selectExpr(
        f"{code_expr} AS stationcode", "timestamp_seconds(0) AS received_at"
    )
    heavy_hitters = collect_sorted_rows(
        sketches.find_heavy_hitter_stations(readings_df).select(
            "stationcode", "approx_readings"
        )
    )
    assert dict(heavy_hitters) == pytest.approx(
        {"fiftieth": 6250, "third": 100_000}, abs=300
    )


def test_stratified_sample_represents_every_sky_condition(spark, data):
    population = group_query_results(
        data,
        """SELECT sky_state, {code: stationcode, time: duedate}
           FROM paris_updates JOIN hours USING (hour_start)""",
    )
    sample = collect_sorted_rows(dashboard.dashboard_weather_sample(spark, data))
    assert {row[2] for row in sample} == population.keys()
    for sky_condition, updates in population.items():
        sampled_rows = [row for row in sample if row[2] == sky_condition]
        assert len({row[:2] for row in sampled_rows} & set(updates)) == len(
            sampled_rows
        )
        assert len(sampled_rows) == min(200, len(updates))
        assert {row[-1] for row in sampled_rows} == {len(updates) / len(sampled_rows)}
        all_times, sampled_times = (
            sorted(row[1] for row in rows) for rows in (updates, sampled_rows)
        )
        population_cdf = np.searchsorted(all_times, all_times) / len(all_times)
        assert (
            abs(
                np.searchsorted(sampled_times, all_times) / len(sampled_rows)
                - population_cdf
            ).max()
            < 0.2
        )


def test_sample_does_not_depend_on_row_order(spark, awkward_data):
    updates_df = load_updates(spark, awkward_data)
    hourly_weather_df = load_hourly_weather(spark, awkward_data)
    shuffled_sample_df = sample_by_sky(
        updates_df.repartition(5), hourly_weather_df, per_sky=10
    )
    assert_rows_equal(
        shuffled_sample_df,
        collect_sorted_rows(sample_by_sky(updates_df, hourly_weather_df, per_sky=10)),
    )


def test_bootstrap_intervals_match_exhaustive_resampling(spark):
    rng = random.Random(5)
    daily_points = []
    readings = []
    weather = []
    for day in range(5):
        # Temperature is constant on the first day, so a resample of only that day has no defined slope.
        points = [
            (rng.randint(0, 15) if day else 7, rng.randint(0, 20)) for _ in range(6)
        ]
        daily_points.append(points)
        for hour, (temperature, bikes) in enumerate(points):
            time = parse_timestamp("2024-01-01") + timedelta(days=3 * day, hours=hour)
            readings.append(make_reading(time, bikes=bikes))
            weather.append(make_observation(time, temperature, wind=10, humidity=None))

    def fit_slope(points) -> float | None:
        x, y = zip(*points, strict=True)
        return np.polyfit(x, y, 1)[0] if len(set(x)) > 1 else None

    slopes = [
        fit_slope(sum(resample, []))
        for resample in product(daily_points, repeat=len(daily_points))
    ]
    low, high = np.percentile(
        [value for value in slopes if value is not None], [2.5, 97.5]
    )
    rows = collect_sorted_rows(
        bootstrap_slope_intervals(
            create_station_updates_df(spark, readings),
            create_hourly_weather_df(spark, weather),
        )
    )
    bounds = [pytest.approx(bound, abs=0.1 * (high - low)) for bound in (low, high)]
    assert rows == [
        ("humidity", 0, None, None, None),
        ("temperature", 5, pytest.approx(fit_slope(sum(daily_points, []))), *bounds),
        ("wind", 5, None, None, None),
    ]


def test_bootstrap_intervals_contain_point_estimate_and_are_deterministic(
    spark, sample_data
):
    intervals = collect_sorted_rows(
        relation.weather_slope_bootstrap(spark, sample_data)
    )
    slopes_df = relation.weather_relation(spark, sample_data).select("factor", "slope")
    assert_rows_equal(
        slopes_df, [(factor, slope) for factor, _, slope, _, _ in intervals]
    )
    assert all(low < slope < high for _, _, slope, low, high in intervals)
    assert (
        collect_sorted_rows(relation.weather_slope_bootstrap(spark, sample_data))
        == intervals
    )
