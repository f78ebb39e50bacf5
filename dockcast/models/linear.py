"""Ordinary least squares on a few factors, for any number of groups in one aggregation."""

from collections.abc import Sequence
from functools import reduce
from itertools import combinations_with_replacement
from operator import add, and_, mul

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockcast.defaults import WEATHER_FACTORS
from dockcast.operators.joins import with_hourly_weather
from dockcast.operators.series import with_occupancy
from dockcast.schemas import COMMUNE

# Factors are treated as collinear if the determinant of their correlation matrix is below this.
_SINGULARITY_TOLERANCE = 1e-12


def fit_least_squares(
    df: DataFrame, group_columns: Sequence[str], response: str, factors: Sequence[str]
) -> DataFrame:
    """Fit OLS per group, returning ``rows``, ``intercept``, ``<factor>_coef`` and ``r_squared``.

    The input must not contain nulls. The fit is null where the factors are linearly dependent;
    ``r_squared`` is also null where the response is constant.
    """
    variables = [*factors, response]
    moments = df.groupBy(*group_columns).agg(
        F.count("*").alias("rows"),
        *(F.avg(name).alias(f"mean_{name}") for name in variables),
        *((F.min(name) < F.max(name)).alias(f"varies_{name}") for name in variables),
        *(
            F.covar_pop(a, b).alias(f"cov_{a}_{b}")
            for a, b in combinations_with_replacement(sorted(variables), 2)
        ),
    )

    def cov(a: str, b: str) -> Column:
        return F.col(f"cov_{min(a, b)}_{max(a, b)}")

    def cov_determinant(columns: Sequence[str]) -> Column:
        return _determinant(
            [[cov(row, column) for column in columns] for row in factors]
        )

    determinant = F.col("determinant")
    is_full_rank = reduce(and_, (F.col(f"varies_{name}") for name in factors)) & (
        determinant
        > _SINGULARITY_TOLERANCE * reduce(mul, (cov(name, name) for name in factors))
    )
    cramer_coefficients = {
        f"{name}_coef": F.when(
            is_full_rank,
            cov_determinant([response if f == name else f for f in factors])
            / determinant,
        )
        for name in factors
    }
    solved = moments.withColumn("determinant", cov_determinant(factors))
    solved = solved.withColumns(cramer_coefficients)

    effect_at_means = reduce(
        add, (F.col(f"{name}_coef") * F.col(f"mean_{name}") for name in factors)
    )
    explained_variance = reduce(
        add, (F.col(f"{name}_coef") * cov(name, response) for name in factors)
    )
    total_variance = F.when(F.col(f"varies_{response}"), cov(response, response))
    r_squared = F.try_divide(explained_variance, total_variance)
    return solved.select(
        *group_columns,
        "rows",
        (F.col(f"mean_{response}") - effect_at_means).alias("intercept"),
        *cramer_coefficients,
        r_squared.alias("r_squared"),
    )


def _determinant(matrix: list[list[Column]]) -> Column:
    first_row, *other_rows = matrix
    if not other_rows:
        return first_row[0]
    terms = (
        entry * _determinant([row[:index] + row[index + 1 :] for row in other_rows])
        for index, entry in enumerate(first_row)
    )
    return reduce(
        add, (-term if index % 2 else term for index, term in enumerate(terms))
    )


def fit_municipal_occupancy_models(
    updates: DataFrame,
    hourly_weather: DataFrame,
    min_updates: int = 30,
    factors: Sequence[str] = WEATHER_FACTORS,
) -> DataFrame:
    """Regress occupancy on all factors for each municipality with at least ``min_updates``."""
    occupancy_df = with_occupancy(updates).withColumnRenamed(COMMUNE, "municipality")
    observations = with_hourly_weather(
        occupancy_df.dropna(subset="municipality"),
        hourly_weather.dropna(subset=factors),
    )
    return (
        fit_least_squares(observations, ["municipality"], "occupancy", factors)
        .withColumnRenamed("rows", "updates")
        .filter(F.col("updates") >= min_updates)
    )
