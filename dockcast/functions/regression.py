"""Simple linear regression on integer columns using mergeable sufficient statistics.

The sums are exact decimals, so they can be computed per hour, day or micro-batch and merged in any
order with identical results regardless of partitioning. A constant column has a variance of
exactly zero, so zero-variance checks need no tolerance.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

PAIR_SUMS = ("pairs", "sum_x", "sum_y", "sum_xx", "sum_xy", "sum_yy")


def response_terms(y_col: str) -> dict[str, Column]:
    """Return the per-row terms that do not depend on the factor. ``y_col`` must be non-null."""
    value = F.col(y_col).cast("long")
    return {
        "pairs": F.lit(1).cast("long"),
        "sum_y": value.cast("decimal(15, 0)"),
        "sum_yy": (value * value).cast("decimal(28, 0)"),
    }


def factor_terms(x_col: str) -> dict[str, Column]:
    """Return the factor terms for a :func:`response_terms` row whose pairs share one ``x_col`` value."""
    value = F.col(x_col).cast("long")
    pair_count = F.col("pairs").cast("decimal(18, 0)")
    return {
        "sum_x": value.cast("decimal(10, 0)") * pair_count,
        "sum_xx": (value * value).cast("decimal(19, 0)") * pair_count,
        "sum_xy": value.cast("decimal(10, 0)") * F.col("sum_y"),
    }


def merge_pair_sums() -> list[Column]:
    """Return aggregate expressions that merge rows of partial :data:`PAIR_SUMS`."""
    return [F.sum(name).alias(name) for name in PAIR_SUMS]


def _difference_of_products(a: str, b: str, c: str, d: str) -> Column:
    """Compute ``a * b - c * d``, rounding only after subtracting. Use doubles on decimal overflow."""
    exact = F.try_subtract(F.try_multiply(a, b), F.try_multiply(c, d))
    overflow_fallback = F.col(a).cast("double") * F.col(b) - F.col(c).cast(
        "double"
    ) * F.col(d)
    return F.coalesce(exact.cast("double"), overflow_fallback)


def _comoment(a: str, b: str) -> Column:
    """Return the covariance of ``a`` and ``b`` multiplied by the squared pair count."""
    return _difference_of_products("pairs", f"sum_{a}{b}", f"sum_{a}", f"sum_{b}")


def slope() -> Column:
    """Compute the least-squares slope from :data:`PAIR_SUMS`; null if the factor has zero variance."""
    return F.try_divide(_comoment("x", "y"), _comoment("x", "x"))


def fit_linear_regression() -> list[Column]:
    """Compute ``pearson_r``, ``slope`` and ``intercept`` from a row of :data:`PAIR_SUMS`."""
    pearson_denominator = F.sqrt(_comoment("x", "x") * _comoment("y", "y"))
    intercept_numerator = _difference_of_products("sum_y", "sum_xx", "sum_x", "sum_xy")
    return [
        F.try_divide(_comoment("x", "y"), pearson_denominator).alias("pearson_r"),
        slope().alias("slope"),
        F.try_divide(intercept_numerator, _comoment("x", "x")).alias("intercept"),
    ]
