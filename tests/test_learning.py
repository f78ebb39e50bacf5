"""Tests for clustering, feature importance and forecast accuracy on held-out data."""

import random
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from dockcast.models.clusters import cluster_profiles
from dockcast.models.importance import compute_factor_importance
from dockcast.models.station_forecast import (
    build_forecast_examples,
    predict_bikes,
    predict_empty_risk,
)
from dockcast.models.usage_forecast import predict_usage
from dockcast.plans import forecasts, relation
from dockcast.plans.sql import prepend_shared_ctes
from tests.builders import (
    parse_timestamp,
    create_df,
    create_hourly_weather_df,
    make_observation,
    make_reading,
    create_station_updates_df,
    as_utc,
)
from tests.comparison import (
    assert_matches_sql,
    assert_rows_equal,
    collect_sorted_rows,
    run_sql,
)

START = parse_timestamp("2024-01-01")
CUTOFF = parse_timestamp("2024-01-15")

THREE_HOUR_FORECAST_SQL = """
    WITH hourly AS (
        SELECT stationcode, hour_start, arg_max(numbikesavailable, duedate) AS bikes
        FROM updates WHERE occupancy IS NOT NULL GROUP BY ALL
    )
    SELECT now.stationcode, now.hour_start, now.bikes AS bikes_now, {outcome}
    FROM hourly AS now JOIN hourly AS later
      ON now.stationcode = later.stationcode AND later.hour_start = now.hour_start + INTERVAL 3 HOUR
    WHERE now.hour_start >= TIMESTAMP '2024-04-01'
"""

USAGE_AND_BASELINE_SQL = """
    WITH rates AS (
        SELECT hour_start, hour(local_clock) AS local_hour,
               sum(greatest(-change, 0)) / count(DISTINCT stationcode) AS usage_rate
        FROM count_steps GROUP BY ALL
    )
    SELECT hour_start, usage_rate,
           avg(usage_rate) FILTER (hour_start < TIMESTAMP '2024-04-01')
               OVER (PARTITION BY local_hour) AS baseline
    FROM rates QUALIFY hour_start >= TIMESTAMP '2024-04-01'
"""


@pytest.fixture(params=["awkward_data", "sample_data"])
def data(request) -> str:
    return request.getfixturevalue(request.param)


def compute_mse(predicted: pd.Series, actual: pd.Series) -> float:
    return ((predicted - actual.astype(float)) ** 2).mean()


def test_kmeans_clusters_converge(spark, data, sample_data):
    query = """SELECT stationcode, hour(local_clock) AS hour, avg(occupancy) AS occupancy
               FROM updates GROUP BY ALL"""
    means_pdf = run_sql(prepend_shared_ctes(query), data).to_pandas()
    profiles_pdf = means_pdf.pivot(
        index="stationcode", columns="hour", values="occupancy"
    ).dropna()
    result_pdf = (
        forecasts.station_profile_clusters(spark, data)
        .toPandas()
        .set_index("stationcode")
    )
    assert sorted(result_pdf.index) == sorted(profiles_pdf.index)

    result_pdf = result_pdf.loc[profiles_pdf.index]
    centroids = profiles_pdf.groupby(result_pdf.cluster).mean().to_numpy()
    distances = np.linalg.norm(profiles_pdf.to_numpy()[:, None] - centroids, axis=2)
    assert list(result_pdf.sort_index().cluster.unique()) == [0, 1, 2, 3]
    assert np.allclose(result_pdf.mean_occupancy, profiles_pdf.mean(axis=1))
    assert np.allclose(
        result_pdf.distance, distances[range(len(result_pdf)), result_pdf.cluster]
    )
    assert np.allclose(result_pdf.distance, distances.min(axis=1), atol=1e-4)
    if data == sample_data:
        assert (result_pdf.distance**2).sum() < 0.5 * (
            (profiles_pdf - profiles_pdf.mean()) ** 2
        ).sum().sum()


def test_weather_regression_by_cluster(spark, data):
    clusters_pdf = forecasts.station_profile_clusters(spark, data).toPandas()
    query = "SELECT stationcode, factor, CAST(x AS DOUBLE) AS x, y FROM factor_pairs"
    pairs_pdf = (
        run_sql(prepend_shared_ctes(query), data).to_pandas().merge(clusters_pdf)
    )
    expected = [
        (
            int(cluster),
            factor,
            len(group),
            group.x.corr(group.y),
            *np.polyfit(group.x, group.y, 1),
        )
        for (cluster, factor), group in pairs_pdf.groupby(["cluster", "factor"])
    ]
    assert_rows_equal(relation.weather_relation_by_cluster(spark, data), expected)


@pytest.mark.parametrize("levels", [[0.5], [0.1, 0.9], [0.0, 0.5, 0.5001, 1.0]])
def test_up_to_k_distinct_profiles_get_separate_clusters(spark, levels):
    rows = [(f"{n:02d}", [levels[n % len(levels)]] * 24) for n in range(20)]
    clustered_df = cluster_profiles(
        create_df(spark, rows, "stationcode STRING, profile ARRAY<DOUBLE>")
    )
    assert_rows_equal(
        clustered_df,
        [(code, profile[0], levels.index(profile[0]), 0.0) for code, profile in rows],
    )


def test_clusters_do_not_depend_on_row_order(spark):
    rng = random.Random(7)
    schema = "stationcode STRING, profile ARRAY<DOUBLE>"
    rows = [
        (str(station_index), [rng.random() for _ in range(24)])
        for station_index in range(60)
    ]
    expected = collect_sorted_rows(
        cluster_profiles(create_df(spark, rows, schema), starts=1)
    )
    assert_rows_equal(
        cluster_profiles(create_df(spark, rows[::-1], schema), starts=1), expected
    )


def test_bike_forecast(spark, data, sample_data):
    forecast_df = forecasts.availability_forecast(spark, data)
    expected_sql = THREE_HOUR_FORECAST_SQL.format(outcome="later.bikes AS actual_bikes")
    assert_matches_sql(
        forecast_df.drop("predicted_bikes"), prepend_shared_ctes(expected_sql), data
    )
    forecast_pdf = forecast_df.drop("hour_start").toPandas()
    assert (forecast_pdf.predicted_bikes >= 0).all()
    if data == sample_data:
        persistence_mse = compute_mse(forecast_pdf.bikes_now, forecast_pdf.actual_bikes)
        assert (
            np.sqrt(
                compute_mse(forecast_pdf.predicted_bikes, forecast_pdf.actual_bikes)
                / persistence_mse
            )
            < 0.7
        )


def test_empty_risk(spark, data, sample_data):
    forecast_df = forecasts.empty_station_risk(spark, data)
    expected_sql = THREE_HOUR_FORECAST_SQL.format(
        outcome="later.bikes = 0 AS was_empty"
    )
    assert_matches_sql(
        forecast_df.drop("risk"), prepend_shared_ctes(expected_sql), data
    )
    forecast_pdf = forecast_df.drop("hour_start").toPandas()
    assert forecast_pdf.risk.between(0, 1).all()
    if data == sample_data:
        num_positives = forecast_pdf.was_empty.sum()
        num_negatives = (~forecast_pdf.was_empty).sum()
        area_under_roc = (
            forecast_pdf.risk.rank()[forecast_pdf.was_empty].mean()
            - (num_positives + 1) / 2
        ) / num_negatives
        assert area_under_roc > 0.9
        assert compute_mse(forecast_pdf.risk, forecast_pdf.was_empty) < 0.75 * np.var(
            forecast_pdf.was_empty
        )


def test_usage_forecast(spark, data, sample_data):
    forecast_df = forecasts.usage_forecast_from_weather(spark, data)
    assert_matches_sql(
        forecast_df.drop("predicted"), prepend_shared_ctes(USAGE_AND_BASELINE_SQL), data
    )
    forecast_pdf = forecast_df.drop("hour_start").toPandas()
    assert (forecast_pdf.predicted >= 0).all()
    if data == sample_data:
        baseline_mse = compute_mse(forecast_pdf.baseline, forecast_pdf.usage_rate)
        assert (
            compute_mse(forecast_pdf.predicted, forecast_pdf.usage_rate)
            < 0.9 * baseline_mse
        )


def test_forecasts_do_not_leak_future_data(spark):
    divergence_time = CUTOFF + timedelta(hours=30)

    def forecast_before_divergence(future_seed: int) -> list:
        rng, readings, weather = random.Random(8), [], []
        for hour in range(17 * 24):
            time = START + timedelta(hours=hour)
            if time == divergence_time:
                rng.seed(future_seed)
            if rng.random() < 0.9:
                sky_condition = rng.choice(["rain", "clear"])
                weather.append(
                    make_observation(time, rng.randint(0, 15), sky=sky_condition)
                )
            codes = ["old", "older", "new"] if time >= CUTOFF else ["old", "older"]
            readings += [
                make_reading(time, code, rng.randint(0, 2 + hour % 12))
                for code in codes
            ]
        inputs = (
            create_station_updates_df(spark, readings),
            create_hourly_weather_df(spark, weather),
            as_utc(CUTOFF),
        )
        examples = build_forecast_examples(*inputs)
        forecast_dfs = [
            predict_bikes(examples),
            predict_empty_risk(examples),
            predict_usage(*inputs),
        ]
        is_before_divergence = F.col("hour_start") < as_utc(divergence_time)
        return [
            df.where(is_before_divergence).drop("actual_bikes", "was_empty")
            for df in forecast_dfs
        ]

    for first_df, second_df in zip(
        forecast_before_divergence(1), forecast_before_divergence(2), strict=True
    ):
        rows = collect_sorted_rows(first_df)
        assert len(rows) in (30, 90) and all(row[-1] is not None for row in rows)
        assert_rows_equal(second_df, rows, tolerance=1e-12)


def test_importance_detects_nonlinear_factor(spark):
    rng, readings, weather = random.Random(9), [], []
    for hour in range(600):
        time = START + timedelta(hours=hour)
        wind = rng.randrange(30)
        sky_condition = rng.choice(["clear", "rain", "haze"])
        weather.append(
            make_observation(
                time, rng.randrange(20), wind, rng.randint(40, 99), sky_condition
            )
        )
        readings.append(
            make_reading(
                time,
                bikes=(15 if 10 <= wind < 20 else 5) + 3 * (sky_condition == "rain"),
            )
        )
    curves_pdf = compute_factor_importance(
        create_station_updates_df(spark, readings),
        create_hourly_weather_df(spark, weather),
    ).toPandas()

    assert list(curves_pdf.sort_values("place").factor.unique()[:2]) == ["wind", "sky"]
    response = curves_pdf.set_index(["factor", "level"]).occupancy
    assert (
        response["wind", "10"]
        > max(response["wind", "0"], response["wind", "20"]) + 0.3
    )
    max_dry_occupancy = max(response["sky", "clear"], response["sky", "unknown"])
    assert response["sky", "rain"] > max_dry_occupancy + 0.05


def test_importance_ranks_all_four_factors(spark, data):
    curves_pdf = relation.weather_factor_importance(spark, data).toPandas()
    assert sorted(curves_pdf.groupby("factor").place.first()) == [1, 2, 3, 4]
    assert np.allclose(curves_pdf.groupby("factor").share.sum(), 1)
    assert curves_pdf.occupancy.between(0, 1).all()
