"""Correlation and univariate regression between bike availability and each weather factor.

``updates_df`` and ``weather_df`` are the station updates and hourly weather from
:mod:`dockcast.operators.updates`. Weather is constant within an hour, so updates are
pre-aggregated by hour before the join.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dockcast.defaults import WEATHER_FACTORS
from dockcast.functions import regression
from dockcast.functions.literals import create_literal_df
from dockcast.functions.times import DAY, HOUR, hour_start, period_index, period_start
from dockcast.operators.ordered import with_preceding_sum
from dockcast.operators.series import with_occupancy
from dockcast.schemas import BIKES
from dockcast.storage.scratch import materialize

# Running sums over 32-bit values use 16-bit slices, which limits each task to 65,536 rows.
_VALUE_SLICE_WIDTHS = (1 << 16,)

# Floating-point rounding alone can make hourly means of equal occupancies differ by this much.
_NOISE_TOLERANCE = 1e-12


def unpivot_factors(weather_df: DataFrame, factors: Sequence[str]) -> DataFrame:
    """Unpivot weather to one row per hour and factor, dropping null values."""
    unpivoted_df = weather_df.unpivot("hour_start", list(factors), "factor", "value")
    return unpivoted_df.filter(F.isnotnull("value"))


def _create_factor_names_df(spark: SparkSession, factors: Sequence[str]) -> DataFrame:
    return create_literal_df(spark, [(name,) for name in factors], "factor STRING")


def _fill_missing_factors(
    results_df: DataFrame, factors: Sequence[str], count_column: str
) -> DataFrame:
    """Add a row with ``count_column`` set to 0 for each factor missing from the results."""
    factor_names_df = _create_factor_names_df(results_df.sparkSession, factors)
    return factor_names_df.join(results_df, "factor", "left").fillna(0, [count_column])


def compute_hourly_bike_sums(
    updates_df: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Compute count, sum and sum of squares of bikes per group and UTC hour. Supports streaming."""
    terms = regression.response_terms(BIKES)
    return (
        updates_df.filter(F.isnotnull(BIKES) & F.isnotnull("duedate"))
        .groupBy(*by, hour_start("duedate").alias("hour_start"))
        .agg(*(F.sum(term).alias(name) for name, term in terms.items()))
    )


def _compute_regression_sums(
    bike_sums_df: DataFrame,
    weather_df: DataFrame,
    by: Sequence[Column | str],
    factors: Sequence[str],
) -> DataFrame:
    return (
        bike_sums_df.join(unpivot_factors(weather_df, factors), "hour_start")
        .withColumns(regression.factor_terms("value"))
        .groupBy(*by, "factor")
        .agg(*regression.merge_pair_sums())
    )


def fit_regressions_from_sums(
    bike_sums_df: DataFrame,
    weather_df: DataFrame,
    by: Sequence[str] = (),
    factors: Sequence[str] = WEATHER_FACTORS,
) -> DataFrame:
    """Compute :func:`fit_factor_regressions` from the output of :func:`compute_hourly_bike_sums`."""
    sums_df = _compute_regression_sums(bike_sums_df, weather_df, by, factors)
    fits_df = sums_df.select(
        *by, "factor", "pairs", *regression.fit_linear_regression()
    )
    return fits_df if by else _fill_missing_factors(fits_df, factors, "pairs")


def fit_factor_regressions(
    updates_df: DataFrame,
    weather_df: DataFrame,
    by: Sequence[str] = (),
    factors: Sequence[str] = WEATHER_FACTORS,
) -> DataFrame:
    """Fit a least-squares regression of bikes on each factor, with Pearson's r, per ``by`` group.

    Slope, intercept and r are null if the factor is constant; r is also null if the bike count is
    constant. Without ``by``, every factor has a row even if it has no paired observations.
    """
    return fit_regressions_from_sums(
        compute_hourly_bike_sums(updates_df, by), weather_df, by, factors
    )


def compute_rank_correlation(
    updates_df: DataFrame,
    weather_df: DataFrame,
    factors: Sequence[str] = WEATHER_FACTORS,
) -> DataFrame:
    """Compute Spearman's rho between bike count and each factor, using average ranks for ties.

    Ranks are derived from value frequencies to avoid sorting the updates.
    """
    frequencies_df = materialize(
        updates_df.filter(F.isnotnull(BIKES))
        .groupBy(hour_start("duedate").alias("hour_start"), F.col(BIKES).alias("bikes"))
        .count()
        .join(unpivot_factors(weather_df, factors), "hour_start")
        .groupBy("factor", "value", "bikes")
        .agg(F.sum("count").alias("pairs"))
    )
    totals_df = frequencies_df.groupBy("factor").agg(F.sum("pairs").alias("total"))

    def compute_midranks(column: str) -> DataFrame:
        tie_counts_df = frequencies_df.groupBy("factor", column).agg(
            F.sum("pairs").alias("ties")
        )
        position = F.col(column).cast("long")
        cumulative_df = with_preceding_sum(
            tie_counts_df, ["factor"], position, "ties", _VALUE_SLICE_WIDTHS
        )
        rank = F.col("ties_before") + F.col("ties") / 2
        return cumulative_df.select("factor", column, rank.alias(f"{column}_rank"))

    x, y = (F.col(f"{name}_rank") - F.col("total") / 2 for name in ("value", "bikes"))
    weight = F.col("pairs")
    rho = F.try_divide(
        F.sum(weight * x * y), F.sqrt(F.sum(weight * x * x) * F.sum(weight * y * y))
    )
    correlations_df = (
        frequencies_df.join(compute_midranks("value"), ["factor", "value"])
        .join(compute_midranks("bikes"), ["factor", "bikes"])
        .join(totals_df, "factor")
        .groupBy("factor")
        .agg(F.sum(weight).alias("pairs"), rho.alias("spearman_rho"))
    )
    return _fill_missing_factors(correlations_df, factors, "pairs")


def compute_lag_correlation(
    updates_df: DataFrame,
    weather_df: DataFrame,
    max_lag_hours: int = 24,
    factors: Sequence[str] = WEATHER_FACTORS,
) -> DataFrame:
    """Compute Pearson's r of mean hourly occupancy and weather lagged by 0 to ``max_lag_hours``."""
    lags = F.explode(F.sequence(F.lit(0), F.lit(max_lag_hours))).alias("lag_hours")
    lagged_hour = period_start(
        period_index("hour_start", HOUR) - F.col("lag_hours"), HOUR
    )
    pairs_df = (
        with_occupancy(updates_df)
        .groupBy(hour_start("duedate").alias("hour_start"))
        .agg(F.avg("occupancy").alias("level"))
        .select("*", lags)
        .withColumn("hour_start", lagged_hour)
        .join(unpivot_factors(weather_df, factors), "hour_start")
    )
    both_vary = (F.min("value") < F.max("value")) & (
        F.max("level") - F.min("level") > _NOISE_TOLERANCE
    )
    r = F.try_divide(
        F.covar_pop("level", "value"), F.stddev_pop("level") * F.stddev_pop("value")
    )
    correlations_df = pairs_df.groupBy("factor", "lag_hours").agg(
        F.count("*").alias("pairs"), F.when(both_vary, r).alias("pearson_r")
    )
    factor_lags_df = _create_factor_names_df(updates_df.sparkSession, factors).select(
        "factor", lags
    )
    return factor_lags_df.join(correlations_df, ["factor", "lag_hours"], "left").fillna(
        0, ["pairs"]
    )


def bootstrap_slope_intervals(
    updates_df: DataFrame,
    weather_df: DataFrame,
    num_resamples: int = 4000,
    confidence: float = 0.95,
    seed: int = 0,
    factors: Sequence[str] = WEATHER_FACTORS,
) -> DataFrame:
    """Estimate each factor's slope with a confidence interval from a block bootstrap of UTC days.

    Updates on the same day share weather, so treating them as independent would make the interval
    far too narrow. The slope depends only on per-day sums, so updates are scanned once and
    resampling uses one row per day. Sampling is hash-based, which makes results reproducible.
    """
    day = period_index("hour_start", DAY).alias("day")
    daily_sums_df = materialize(
        _compute_regression_sums(
            compute_hourly_bike_sums(updates_df), weather_df, [day], factors
        )
    )
    totals_df = daily_sums_df.groupBy("factor").agg(
        F.count("*").alias("days"), *regression.merge_pair_sums()
    )
    day_counts_df = daily_sums_df.withColumn("days", F.lit(1))
    indexed_days_df = with_preceding_sum(
        day_counts_df, ["factor"], F.col("day"), "days", _VALUE_SLICE_WIDTHS
    ).select("factor", F.col("days_before").alias("drawn"), *regression.PAIR_SUMS)

    samples_df = (
        totals_df.select("factor", "days")
        .withColumn("resample", F.explode(F.sequence(F.lit(1), F.lit(num_resamples))))
        .repartition(
            updates_df.sparkSession.sparkContext.defaultParallelism, "resample"
        )
        .withColumn("draw", F.explode(F.sequence(F.lit(1), "days")))
        .withColumn(
            "drawn", F.pmod(F.xxhash64(F.lit(seed), "resample", "draw"), "days")
        )
    )
    tail_probability = (1 - confidence) / 2
    bounds = F.percentile(regression.slope(), [tail_probability, 1 - tail_probability])
    intervals_df = (
        samples_df.join(indexed_days_df, ["factor", "drawn"])
        .groupBy("factor", "resample")
        .agg(*regression.merge_pair_sums())
        .groupBy("factor")
        .agg(bounds[0].alias("slope_low"), bounds[1].alias("slope_high"))
    )
    slopes_df = totals_df.select("factor", "days", regression.slope().alias("slope"))
    return _fill_missing_factors(
        slopes_df.join(intervals_df, "factor"), factors, "days"
    )
