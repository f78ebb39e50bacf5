"""Feature importance and partial dependence of weather factors in a non-linear availability model.

A random forest predicts occupancy from the weather and the time of week. These features are
constant within an hour, so the model is trained on hourly means weighted by update count.
"""

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dockcast.defaults import (
    VALID_WEATHER_RANGES,
    LOCAL_ZONE,
    MODEL_PARTITIONS,
    WEATHER_FACTORS,
)
from dockcast.functions.literals import create_empty_df, struct_array_literal
from dockcast.functions.measures import BIN_WIDTHS, bin_start, sky_condition
from dockcast.functions.times import (
    DAY,
    hour_start,
    local_hour,
    is_local_weekend,
    period_index,
)
from dockcast.models.layout import repartition_deterministically
from dockcast.models.scoring import Ranges, nullify_out_of_range_weather
from dockcast.operators.series import with_occupancy

# Sky conditions reported by the weather feed. Any other value is treated as unknown.
SKY_CONDITIONS = ("clear", "cloudy", "overcast", "fog", "rain", "snow")

_SCHEMA = "place INT, factor STRING, importance DOUBLE, level STRING, share DOUBLE, occupancy DOUBLE"


def compute_factor_importance(
    updates: DataFrame,
    hourly_weather: DataFrame,
    holdout_interval: int = 4,
    num_trees: int = 40,
    seed: int = 0,
    zone: str = LOCAL_ZONE,
    valid_ranges: Ranges = VALID_WEATHER_RANGES,
    num_partitions: int = MODEL_PARTITIONS,
) -> DataFrame:
    """Return each factor's ``importance`` and rank (``place``), with one row per ``level``.

    A level is a sky condition or a bin's lower bound, and ``share`` is its fraction of the updates.
    Every ``holdout_interval``-th day is held out from training. On those days the factor is set to
    each level in turn: ``occupancy`` is the mean prediction (partial dependence), and
    ``importance`` is the share-weighted increase in mean squared error over using observed values.

    Hours with a factor that is missing or outside ``valid_ranges`` are excluded. The result is
    empty if either the training set or the holdout set is empty.
    """
    examples = _build_hourly_examples(
        updates, nullify_out_of_range_weather(hourly_weather, valid_ranges), zone
    )
    examples = repartition_deterministically(examples, "hour_start", num_partitions)
    is_holdout = F.pmod(period_index("hour_start", DAY), F.lit(holdout_interval)) == 0
    if not all(examples.agg(F.count_if(is_holdout), F.count_if(~is_holdout)).first()):
        return create_empty_df(updates.sparkSession, _SCHEMA)

    forest = RandomForestRegressor(
        labelCol="observed",
        weightCol="updates",
        numTrees=num_trees,
        maxDepth=6,
        minInstancesPerNode=5,
        featureSubsetStrategy="0.6",
        seed=seed,
    ).fit(examples.filter(~is_holdout).withColumn("features", _build_feature_vector()))

    def predict(df: DataFrame, prediction_column: str) -> DataFrame:
        scored = forest.transform(df.withColumn("features", _build_feature_vector()))
        return scored.withColumnRenamed("prediction", prediction_column).drop(
            "features"
        )

    def weighted_mean(value: Column) -> Column:
        return F.sum(F.col("updates") * value) / F.sum("updates")

    def squared_error(prediction_column: str) -> Column:
        return F.pow(F.col(prediction_column) - F.col("observed"), 2)

    baseline = predict(examples.filter(is_holdout), "as_observed")
    partial_dependence = (
        predict(
            _expand_by_factor_level(baseline, _collect_factor_levels(examples)),
            "as_changed",
        )
        .groupBy("factor", "level", "share")
        .agg(
            weighted_mean(F.col("as_changed")).alias("occupancy"),
            weighted_mean(
                squared_error("as_changed") - squared_error("as_observed")
            ).alias("added_error"),
        )
    )
    importance = F.sum(F.col("share") * F.col("added_error")).over(
        Window.partitionBy("factor")
    )
    rank = F.dense_rank().over(Window.orderBy(F.desc("importance"), "factor"))
    return partial_dependence.withColumn("importance", importance).select(
        rank.alias("place"), "factor", "importance", "level", "share", "occupancy"
    )


def _build_hourly_examples(
    updates: DataFrame, hourly_weather: DataFrame, zone: str
) -> DataFrame:
    """Build one example per hour that has complete weather data."""
    return (
        with_occupancy(updates)
        .groupBy(hour_start("duedate").alias("hour_start"))
        .agg(
            F.count("*").alias("updates"),
            F.round(F.avg("occupancy"), 9).alias("observed"),
        )
        .join(hourly_weather.dropna(subset=WEATHER_FACTORS), "hour_start")
        .withColumns(
            {
                "sky": F.when(
                    sky_condition().isin(*SKY_CONDITIONS), sky_condition()
                ).otherwise("unknown"),
                "local_hour": local_hour("hour_start", zone),
                "weekend": is_local_weekend("hour_start", zone),
            }
        )
    )


def _build_feature_vector() -> Column:
    features = [F.col(name) for name in ("local_hour", "weekend", *WEATHER_FACTORS)]
    features += [F.col("sky") == sky for sky in SKY_CONDITIONS]
    return array_to_vector(F.array(*(feature.cast("double") for feature in features)))


def _collect_factor_levels(
    examples: DataFrame,
) -> list[tuple[str, str, float | None, float]]:
    """Collect (factor, level, mean value, share) for each observed level, a few dozen at most."""

    def build_level_struct(factor: str, label: Column, value: Column) -> Column:
        return F.struct(
            F.lit(factor).alias("factor"),
            label.cast("string").alias("level"),
            value.cast("double").alias("value"),
        )

    binned_levels = [
        build_level_struct(name, bin_start(name, width), F.col(name))
        for name, width in BIN_WIDTHS.items()
    ]
    sky_level = build_level_struct("sky", F.col("sky"), F.lit(None))
    levels = (
        examples.select("updates", F.inline(F.array(*binned_levels, sky_level)))
        .groupBy("factor", "level")
        .agg(F.avg("value"), F.sum("updates"))
        .collect()
    )
    total = sum(count for factor, _, _, count in levels if factor == "sky")
    return [
        (factor, label, value, count / total) for factor, label, value, count in levels
    ]


def _expand_by_factor_level(df: DataFrame, levels: list[tuple]) -> DataFrame:
    """Replicate each row once per level, setting the corresponding factor to that level."""
    level_array = struct_array_literal(
        levels, "factor STRING, level STRING, value DOUBLE, share DOUBLE"
    )
    exploded = df.select("*", F.inline(level_array))
    replacements = {"sky": "level"} | dict.fromkeys(WEATHER_FACTORS, "value")
    return exploded.withColumns(
        {
            name: F.when(F.col("factor") == name, F.col(source)).otherwise(F.col(name))
            for name, source in replacements.items()
        }
    )
