"""Estimate weather effects on occupancy with station and hour-of-week fixed effects.

There may be millions of station fixed effects. The within transformation (demeaning each variable
by station) eliminates them, which in the normal equations amounts to subtracting one outer product
per station. The remaining system has one unknown per hour of the week and per factor, regardless
of data size, and is solved in closed form.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.mllib.linalg.distributed import RowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockcast.defaults import LOCAL_ZONE, WEATHER_FACTORS
from dockcast.functions.evaluation import evaluate_once
from dockcast.functions.literals import create_literal_df, matrix_literal
from dockcast.functions.times import local_hour, local_weekday
from dockcast.operators.joins import with_hourly_weather
from dockcast.operators.series import STATION_KEY, with_occupancy
from dockcast.storage.scratch import materialize

HOURS_PER_WEEK = 168

# A direction that retains less than this fraction of its sum of squares is treated as collinear.
_SINGULARITY_TOLERANCE = 1e-11


def estimate_adjusted_weather_effects(
    updates: DataFrame,
    hourly_weather: DataFrame,
    factors: Sequence[str] = WEATHER_FACTORS,
    zone: str = LOCAL_ZONE,
) -> DataFrame:
    """Return one ``coefficient`` per factor; all are null if there is no unique solution."""
    variables = [*factors, "occupancy"]
    hour_of_week = (local_weekday("duedate", zone) - 1) * 24 + local_hour(
        "duedate", zone
    )
    observations = materialize(
        with_hourly_weather(
            with_occupancy(updates), hourly_weather.dropna(subset=factors)
        ).select(
            *STATION_KEY,
            hour_of_week.alias("hour_of_week"),
            *(F.col(name).cast("double") for name in variables),
        )
    )
    gram, means = _compute_cross_products(observations, variables)
    count = int(gram.diagonal()[:HOURS_PER_WEEK].sum())
    solution = (
        _solve_normal_equations(
            gram, _compute_station_cross_products(observations, variables, means)
        )
        if count
        else None
    )
    coefficients = [None] * len(factors) if solution is None else solution.tolist()
    return create_literal_df(
        updates.sparkSession,
        [
            (name, count, value)
            for name, value in zip(factors, coefficients, strict=True)
        ],
        "factor STRING, updates BIGINT, coefficient DOUBLE",
    )


def _compute_cross_products(
    observations: DataFrame, variables: Sequence[str]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the Gram matrix Z'Z and the variables' means per hour of the week.

    Z holds one indicator per hour of the week, followed by the variables centered on those means.
    Centering leaves the coefficients unchanged and avoids precision loss when means are large.
    """
    hourly_stats = observations.groupBy("hour_of_week").agg(
        F.count("*"),
        F.array(*map(F.avg, variables)),
        F.array(*(F.min(name) < F.max(name) for name in variables)),
        F.array(
            *(
                F.array(*(F.covar_pop(*sorted([a, b])) for a in variables))
                for b in variables
            )
        ),
    )
    size = HOURS_PER_WEEK + len(variables)
    var_idx = slice(HOURS_PER_WEEK, None)
    gram = np.zeros((size, size))
    means = np.zeros((HOURS_PER_WEEK, len(variables)))
    for hour, count, mean, varies, covariances in sorted(hourly_stats.collect()):
        gram[hour, hour], means[hour] = count, mean
        gram[var_idx, var_idx] += (
            count * np.array(covariances) * np.outer(varies, varies)
        )
    return gram, means


def _compute_station_cross_products(
    observations: DataFrame, variables: Sequence[str], means: np.ndarray
) -> np.ndarray:
    """Return the between-station component of Z'Z: the sum of s s' / n over all stations.

    Here s is the sum of a station's rows of Z, and n is its row count.
    """
    hour_means = matrix_literal(means)[F.col("hour_of_week")]
    station_stats = (
        observations.groupBy(*STATION_KEY, "hour_of_week")
        .agg(
            F.count("*").alias("rows"),
            *(
                F.sum(F.col(name) - hour_means[i]).alias(name)
                for i, name in enumerate(variables)
            ),
        )
        .groupBy(*STATION_KEY)
        .agg(
            F.map_from_entries(F.collect_list(F.struct("hour_of_week", "rows"))).alias(
                "by_hour"
            ),
            F.sum("rows").alias("total"),
            *(F.sum(name).alias(name) for name in variables),
        )
    )

    def to_dense_counts(counts: Column) -> Column:
        hours = F.sequence(F.lit(0), F.lit(HOURS_PER_WEEK - 1))
        return F.transform(
            hours, lambda hour: F.zeroifnull(F.try_element_at(counts, hour))
        )

    sums = F.concat(
        evaluate_once(F.col("by_hour"), to_dense_counts), F.array(*variables)
    )
    scaled = F.transform(sums, lambda value: value / F.sqrt("total"))
    vectors = station_stats.select(array_to_vector(scaled).alias("sums"))
    vectors = MLUtils.convertVectorColumnsFromML(vectors)
    matrix = RowMatrix(vectors, numCols=HOURS_PER_WEEK + len(variables))
    return matrix.computeGramianMatrix().toArray()


def _solve_normal_equations(
    gram: np.ndarray, station_gram: np.ndarray
) -> np.ndarray | None:
    """Partial out the hour effects and solve for the factors; return None if singular."""
    scale = np.sqrt(np.where(gram.diagonal() > 0, gram.diagonal(), 1.0))
    within = (gram - station_gram) / np.outer(scale, scale)
    hour_idx = slice(HOURS_PER_WEEK)
    var_idx = slice(HOURS_PER_WEEK, None)

    # The hour block is always rank-deficient, since station effects can absorb a common shift.
    eigenvalues, eigenvectors = np.linalg.eigh(within[hour_idx, hour_idx])
    is_nonzero = eigenvalues > _SINGULARITY_TOLERANCE
    projected = eigenvectors[:, is_nonzero].T @ within[hour_idx, var_idx]
    schur_complement = within[var_idx, var_idx] - projected.T @ (
        projected / eigenvalues[is_nonzero, None]
    )

    xtx = schur_complement[:-1, :-1]
    xty = schur_complement[:-1, -1]
    if np.linalg.eigvalsh(xtx).min() <= _SINGULARITY_TOLERANCE:
        return None
    return np.linalg.solve(xtx, xty) * scale[-1] / scale[var_idx][:-1]
