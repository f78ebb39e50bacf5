"""Compare the regression models with NumPy solutions that use one design matrix row per update."""

import random
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest

from dockcast.models.fixed_effects import estimate_adjusted_weather_effects
from dockcast.models.linear import fit_municipal_occupancy_models
from dockcast.models.robust import fit_huber_regression
from dockcast.operators.relation import fit_factor_regressions
from dockcast.plans import relation
from dockcast.plans.sql import prepend_shared_ctes
from tests.builders import (
    parse_timestamp,
    create_hourly_weather_df,
    make_observation,
    make_reading,
    create_station_updates_df,
)
from tests.comparison import assert_rows_equal, collect_sorted_rows, run_sql

FEATURES = ["temperature", "wind", "humidity"]
TERMS = ["intercept", *FEATURES]


@pytest.fixture(params=["awkward_data", "sample_data"])
def data(request) -> str:
    return request.getfixturevalue(request.param)


def load_complete_updates(data_dir: str, condition: str) -> pd.DataFrame:
    query = f"""
        SELECT stationcode, nom_arrondissement_communes AS town, numbikesavailable AS bikes,
               occupancy, isodow(local_clock) * 24 + hour(local_clock) AS hour_of_week,
               1 AS intercept, temperature, wind, humidity
        FROM updates JOIN hours USING (hour_start)
        WHERE temperature IS NOT NULL AND wind IS NOT NULL AND humidity IS NOT NULL AND {condition}
    """
    return run_sql(prepend_shared_ctes(query), data_dir).to_pandas()


def solve_least_squares(design, response) -> np.ndarray:
    design = np.asarray(design, dtype=float)
    scale = np.linalg.norm(design, axis=0)
    return np.linalg.lstsq(design / scale, np.asarray(response, dtype=float))[0] / scale


def build_synthetic_history(spark, weather_fn, bikes_fn, hours=400):
    """Generate hourly updates for two stations and matching weather from the given functions."""
    rng, readings, weather = random.Random(6), [], []
    for hour in range(hours):
        time, values = parse_timestamp("2024-01-01") + timedelta(
            hours=hour
        ), weather_fn(hour, rng)
        weather.append(make_observation(time, *values))
        readings += [
            make_reading(time, code, bikes_fn(values, rng), capacity=100)
            for code in "AB"
        ]
    return create_station_updates_df(spark, readings), create_hourly_weather_df(
        spark, weather
    )


def free_weather(hour, dice):
    return dice.randint(-5, 20), dice.randint(0, 30), dice.randint(40, 100)


def dependent_weather(hour, dice):
    temperature, wind, _ = free_weather(hour, dice)
    return temperature, wind, 90 - 2 * temperature + wind


def steady_wind(hour, dice):
    return dice.randint(-5, 20), 7, dice.randint(40, 100)


def any_bikes(values, dice):
    return dice.randint(0, 100)


def test_linear_fit_is_exact_when_squares_exceed_double_precision(spark):
    large_value = 2**31 - 10
    times = [parse_timestamp(f"0{hour}:00") for hour in range(3)]
    updates_df = create_station_updates_df(
        spark,
        [make_reading(time, bikes=large_value + 2 * i) for i, time in enumerate(times)],
    )
    weather = [
        make_observation(time, large_value + i, large_value, None)
        for i, time in enumerate(times)
    ]
    hourly_weather_df = create_hourly_weather_df(spark, weather)
    assert collect_sorted_rows(
        fit_factor_regressions(updates_df, hourly_weather_df)
    ) == [
        ("humidity", 0, None, None, None),
        ("temperature", 3, 1.0, 2.0, -float(large_value)),
        ("wind", 3, None, None, None),
    ]


def test_municipal_models_match_least_squares(spark, data):
    expected = []
    for town, town_pdf in load_complete_updates(data, "occupancy IS NOT NULL").groupby(
        "town"
    ):
        if len(town_pdf) >= 30:
            coefficients = solve_least_squares(town_pdf[TERMS], town_pdf.occupancy)
            residuals = town_pdf.occupancy - town_pdf[TERMS] @ coefficients
            unexplained_ratio = np.var(residuals) / np.var(town_pdf.occupancy)
            expected.append(
                (
                    town,
                    len(town_pdf),
                    *coefficients.tolist(),
                    float(1 - unexplained_ratio),
                )
            )
    assert_rows_equal(relation.weather_linear_model(spark, data), expected)


def test_constant_occupancy_is_fitted_with_null_r_squared(spark):
    history = build_synthetic_history(spark, free_weather, lambda values, dice: 10)
    assert_rows_equal(
        fit_municipal_occupancy_models(*history),
        [("Paris", 800, 0.1, 0.0, 0.0, 0.0, None)],
    )


@pytest.mark.parametrize("weather_at", [dependent_weather, steady_wind])
def test_collinear_features_yield_null_coefficients(spark, weather_at):
    history = build_synthetic_history(spark, weather_at, any_bikes)
    assert_rows_equal(
        fit_municipal_occupancy_models(*history), [("Paris", 800, *[None] * 5)]
    )
    assert_rows_equal(
        estimate_adjusted_weather_effects(*history),
        [(name, 800, None) for name in FEATURES],
    )
    assert_rows_equal(
        fit_huber_regression(*history), [(name, 800, None) for name in TERMS]
    )


def test_adjusted_effects_match_dummy_variable_regression(spark, data):
    updates_pdf = load_complete_updates(data, "occupancy IS NOT NULL")
    dummies = [
        pd.get_dummies(updates_pdf[name]) for name in ("stationcode", "hour_of_week")
    ]
    # Hour-of-week fixed effects absorb this shift. Without it, lstsq loses half its precision on large values.
    features = updates_pdf[FEATURES].astype(float) - updates_pdf.groupby(
        "hour_of_week"
    )[FEATURES].transform("min")
    coefficients = solve_least_squares(
        np.hstack([features, *dummies]), updates_pdf.occupancy
    )[:3]
    actual = {
        row[0]: row[1:]
        for row in collect_sorted_rows(relation.weather_effect_adjusted(spark, data))
    }
    for name, coefficient in zip(FEATURES, coefficients, strict=True):
        assert actual[name] == (
            len(updates_pdf),
            pytest.approx(coefficient, rel=1e-9, abs=0),
        )


def test_weather_effects_are_not_identifiable_from_one_week(spark):
    history = build_synthetic_history(spark, free_weather, any_bikes, hours=168)
    assert_rows_equal(
        estimate_adjusted_weather_effects(*history),
        [(name, 336, None) for name in FEATURES],
    )


def test_huber_fit_matches_iteratively_reweighted_least_squares(spark, data):
    updates_pdf = load_complete_updates(data, "town = 'Paris' AND bikes IS NOT NULL")
    design = updates_pdf[TERMS].to_numpy(float)
    bikes = updates_pdf.bikes.to_numpy(float)
    coefficients = np.zeros(len(TERMS))
    for _ in range(300):
        sqrt_weights = np.sqrt(10 / np.maximum(abs(bikes - design @ coefficients), 10))
        coefficients = solve_least_squares(
            design * sqrt_weights[:, None], bikes * sqrt_weights
        )
    actual = {
        row[0]: row[1:]
        for row in collect_sorted_rows(relation.weather_robust_fit(spark, data))
    }
    for name, coefficient in zip(TERMS, coefficients, strict=True):
        assert actual[name] == (
            len(updates_pdf),
            pytest.approx(coefficient, rel=1e-7, abs=0),
        )


def test_huber_fit_is_robust_to_outliers(spark):
    def generate_bikes_with_outliers(values, dice):
        return 2**31 - 1 if dice.random() < 0.02 else 30 + 2 * values[0] - values[1]

    fit_df = fit_huber_regression(
        *build_synthetic_history(spark, free_weather, generate_bikes_with_outliers)
    )
    slopes = dict(
        collect_sorted_rows(fit_df.where("term <> 'intercept'").drop("updates"))
    )
    assert slopes == pytest.approx(
        {"temperature": 2, "wind": -1, "humidity": 0}, abs=0.03
    )
