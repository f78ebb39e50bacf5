"""Huber regression of bike counts on the weather, robust to outliers from faulty readings.

Updates are read once and pre-aggregated to a count per distinct combination of weather and bikes.
Each optimizer iteration is then a single aggregation over that frequency table, which evaluates
several candidate steps at once and returns a few sums for each.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import add

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockcast.defaults import WEATHER_FACTORS
from dockcast.functions.literals import create_literal_df, matrix_literal
from dockcast.functions.times import hour_start
from dockcast.models.linear import fit_least_squares
from dockcast.schemas import BIKES
from dockcast.storage.scratch import materialize

# A Newton step converges once the outliers are identified, but may overshoot before that. An
# iteratively reweighted least squares (IRLS) step always lowers the loss, but may be small.
_NEWTON_STEP_SIZES = (1.0, 0.5, 0.1)
_IRLS_STEP_SIZES = (1.0, 4.0, 32.0)

_MAX_ITERATIONS = 500
_CONVERGENCE_TOLERANCE = 1e-10


@dataclass(frozen=True)
class _LossEvaluation:
    """The loss and its derivatives at the given coefficients.

    ``pull`` is the negative gradient, ``curvature`` is the Hessian, and ``curvature_bound`` is the
    IRLS upper bound on the Hessian.
    """

    coefficients: np.ndarray
    cost: float
    pull: np.ndarray
    curvature: np.ndarray
    curvature_bound: np.ndarray

    def move(self, hessian: np.ndarray) -> np.ndarray:
        scale = np.sqrt(self.curvature_bound.diagonal())
        return (
            np.linalg.lstsq(hessian / np.outer(scale, scale), self.pull / scale)[0]
            / scale
        )

    def unrest(self) -> float:
        """Return the weighted RMS change in fitted values, in bikes, from one more IRLS step."""
        gain = abs(self.pull @ self.move(self.curvature_bound))
        return float(np.sqrt(gain / self.curvature_bound[0, 0]))


def fit_huber_regression(
    updates: DataFrame,
    hourly_weather: DataFrame,
    threshold: float = 10.0,
    factors: Sequence[str] = WEATHER_FACTORS,
) -> DataFrame:
    """Fit one ``coefficient`` for the intercept and each factor; all are null if collinear.

    The loss is half the squared residual up to ``threshold`` bikes, and linear beyond that.
    """
    frequencies = materialize(
        updates.filter(F.isnotnull(BIKES))
        .groupBy(hour_start("duedate").alias("hour_start"), BIKES)
        .count()
        .join(hourly_weather.dropna(subset=factors), "hour_start")
        .groupBy(*factors, BIKES)
        .agg(F.sum("count").alias("updates"))
    )
    count = frequencies.agg(F.sum("updates")).first()[0] or 0
    _, *coefficients, _ = fit_least_squares(frequencies, [], BIKES, factors).first()
    if None not in coefficients:
        coefficients = _minimise(
            _make_loss_evaluator(frequencies, factors, threshold),
            np.array(coefficients),
        ).tolist()
    return create_literal_df(
        updates.sparkSession,
        [
            (term, count, value)
            for term, value in zip(["intercept", *factors], coefficients, strict=True)
        ],
        "term STRING, updates BIGINT, coefficient DOUBLE",
    )


def _minimise(
    evaluate: Callable[[list[np.ndarray]], list[_LossEvaluation]],
    initial_guess: np.ndarray,
) -> np.ndarray:
    candidates = [initial_guess, np.zeros_like(initial_guess)]
    for _ in range(_MAX_ITERATIONS):
        trials = evaluate(candidates)
        # Near the minimum, losses differ by less than rounding error, so break ties by gradient.
        min_loss = min(trial.cost for trial in trials)
        best = min(
            (t for t in trials if t.cost <= min_loss * (1 + 1e-12)),
            key=_LossEvaluation.unrest,
        )
        if best.unrest() <= _CONVERGENCE_TOLERANCE * max(
            1.0, abs(best.coefficients).max()
        ):
            return best.coefficients
        newton_step, irls_step = best.move(best.curvature), best.move(
            best.curvature_bound
        )
        candidates = [
            best.coefficients + size * newton_step for size in _NEWTON_STEP_SIZES
        ]
        candidates += [
            best.coefficients + size * irls_step for size in _IRLS_STEP_SIZES
        ]
    raise RuntimeError(f"the Huber fit did not settle within {_MAX_ITERATIONS} steps")


def _make_loss_evaluator(
    frequencies: DataFrame, factors: Sequence[str], threshold: float
) -> Callable[[list[np.ndarray]], list[_LossEvaluation]]:
    """Return a function that evaluates candidate coefficients in one pass over ``frequencies``."""
    terms = [F.lit(1.0), *(F.col(name).cast("double") for name in factors)]
    fitted = reduce(
        add, (F.col("candidate")[index] * term for index, term in enumerate(terms))
    )
    residual = F.col("residual")
    count = F.col("updates")
    is_inlier = F.abs(residual) <= threshold
    weight = count * threshold / F.greatest(F.abs(residual), F.lit(threshold))
    loss = F.when(is_inlier, residual * residual / 2).otherwise(
        threshold * (F.abs(residual) - threshold / 2)
    )
    upper_indices = np.triu_indices(len(terms))
    products = [
        terms[row] * terms[column] for row, column in zip(*upper_indices, strict=True)
    ]

    def weighted_sums(row_weight: Column, values: list[Column]) -> Column:
        return F.array(*(F.sum(row_weight * value) for value in values))

    aggregations = [
        F.sum(count * loss),
        weighted_sums(weight * residual, terms),
        weighted_sums(count * is_inlier.cast("int"), products),
        weighted_sums(weight, products),
    ]

    def to_symmetric(values: list[float]) -> np.ndarray:
        matrix = np.zeros((len(terms), len(terms)))
        matrix[upper_indices] = matrix.T[upper_indices] = values
        return matrix

    def evaluate(candidates: list[np.ndarray]) -> list[_LossEvaluation]:
        candidate_matrix = matrix_literal(candidates)
        results = (
            frequencies.select(
                "*", F.posexplode(candidate_matrix).alias("index", "candidate")
            )
            .withColumn("residual", F.col(BIKES) - fitted)
            .groupBy("index")
            .agg(*aggregations)
        )
        return [
            _LossEvaluation(
                candidates[index],
                total_loss,
                np.array(neg_gradient),
                to_symmetric(hessian),
                to_symmetric(bound),
            )
            for index, total_loss, neg_gradient, hessian, bound in sorted(
                results.collect()
            )
        ]

    return evaluate
