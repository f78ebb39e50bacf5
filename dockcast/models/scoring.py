"""Shared forecasting helpers: weather features and linear models scored as column expressions."""

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockcast.defaults import WEATHER_FACTORS
from dockcast.functions.measures import is_wet

WEATHER_INPUTS = (*WEATHER_FACTORS, "wet")

Ranges = Mapping[str, tuple[float, float]]

# Task completion order affects the last digits of a fit. Rounding makes reruns reproducible.
_COEFFICIENT_DECIMALS = 6

# Each iteration scans the data, so stop once the relative loss improvement falls below this.
_LOSS_TOLERANCE = 1e-3


def nullify_out_of_range_weather(
    hourly_weather: DataFrame, valid_ranges: Ranges
) -> DataFrame:
    """Set hourly weather values outside ``valid_ranges`` to null."""
    return hourly_weather.withColumns(
        {
            name: F.when(F.col(name).between(*bounds), F.col(name))
            for name, bounds in valid_ranges.items()
        }
    )


def with_weather_inputs(
    df: DataFrame, hourly_weather: DataFrame, cutoff: datetime, valid_ranges: Ranges
) -> DataFrame:
    """Add mean-centered :data:`WEATHER_INPUTS` for each row's ``hour_start``.

    Means are computed from the data before ``cutoff``. Missing weather is imputed with the mean.
    """
    hourly_weather = nullify_out_of_range_weather(
        hourly_weather, valid_ranges
    ).withColumn("wet", is_wet().cast("int"))
    means = (
        hourly_weather.filter(F.col("hour_start") < cutoff)
        .agg(*map(F.avg, WEATHER_INPUTS))
        .first()
    )
    centered = [
        (F.col(name) - F.lit(mean).cast("double")).alias(name)
        for name, mean in zip(WEATHER_INPUTS, means, strict=True)
    ]
    joined = df.join(
        hourly_weather.select("hour_start", *centered), "hour_start", "left"
    )
    return joined.fillna(0.0, list(WEATHER_INPUTS))


def fit_ridge_regression(
    train_df: DataFrame, features: Sequence[Column], label: Column, ridge: float
) -> Column:
    """Fit a ridge regression and return its prediction of ``label``, or 0 without training data."""
    points = _to_labeled_points(train_df, features, label)
    min_label, max_label = points.agg(F.min("label"), F.max("label")).first()
    if min_label == max_label:
        return F.lit(min_label or 0.0)
    return _linear_score(
        LinearRegression(solver="normal", regParam=ridge).fit(points), features
    )


def fit_logistic_regression(
    train_df: DataFrame, features: Sequence[Column], label: Column, ridge: float
) -> Column:
    """Fit a logistic regression and return the predicted probability of ``label``.

    If the training data is empty or has only one class, return the Laplace-smoothed base rate.
    """
    points = _to_labeled_points(train_df, features, label)
    count, positives = points.agg(F.count("*"), F.count_if(F.col("label") == 1)).first()
    if positives in (0, count):
        return F.lit((positives + 1) / (count + 2))
    model = LogisticRegression(regParam=ridge, tol=_LOSS_TOLERANCE).fit(points)
    return 1 / (1 + F.exp(-_linear_score(model, features)))


def _to_labeled_points(
    df: DataFrame, features: Sequence[Column], label: Column
) -> DataFrame:
    feature_vector = array_to_vector(
        F.array(*(feature.cast("double") for feature in features))
    )
    return df.select(
        feature_vector.alias("features"), label.cast("double").alias("label")
    )


def _linear_score(model, features: Sequence[Column]) -> Column:
    score = F.lit(round(model.intercept, _COEFFICIENT_DECIMALS))
    for coefficient, feature in zip(
        model.coefficients.toArray().tolist(), features, strict=True
    ):
        score += round(coefficient, _COEFFICIENT_DECIMALS) * feature.cast("double")
    return score
