"""Forecast each station's available bikes and its risk of being empty a few hours ahead.

A single global model covers all stations. Station-specific behaviour is captured by historical
mean occupancy at the current and target hours; new stations fall back to their current occupancy.
Models are trained only on data before the cutoff and scored on the hours from the cutoff onwards.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from dockcast.defaults import VALID_WEATHER_RANGES, LOCAL_ZONE
from dockcast.functions.times import (
    HOUR,
    hour_start,
    local_hour,
    is_local_weekend,
    period_index,
    shift_timestamp,
)
from dockcast.models.scoring import (
    WEATHER_INPUTS,
    Ranges,
    fit_logistic_regression,
    fit_ridge_regression,
    with_weather_inputs,
)
from dockcast.operators.series import STATION_KEY, with_occupancy
from dockcast.schemas import BIKES
from dockcast.storage.scratch import materialize

_HISTORY_INPUTS = ("now", "hour_before", "usual", "usual_now", "usual_ahead")
_EMPTINESS_INPUTS = ("usually_empty", "usually_empty_ahead")


def build_forecast_examples(
    updates: DataFrame,
    hourly_weather: DataFrame,
    cutoff: datetime,
    hours_ahead: int = 3,
    zone: str = LOCAL_ZONE,
    valid_ranges: Ranges = VALID_WEATHER_RANGES,
) -> DataFrame:
    """Build one row per station and hour with ``bikes_now``, future ``actual_bikes`` and features.

    ``training`` flags rows whose target hour ends by ``cutoff``. Updates are first aggregated to
    one row per station and hour, so busy stations do not skew the window partitions.
    """
    hourly = (
        with_occupancy(updates)
        .groupBy(*STATION_KEY, hour_start("duedate").alias("hour_start"))
        .agg(
            F.max_by(BIKES, "duedate").alias("bikes_now"),
            F.max_by("capacity", "duedate").alias("capacity"),
        )
    )
    station_window = Window.partitionBy(*STATION_KEY)
    ordered_window = station_window.orderBy("hour")
    seasonal_window = Window.partitionBy(*STATION_KEY, "weekend", "local_hour")

    def bikes_at_offset(offset: int) -> Column:
        return F.first("bikes_now").over(ordered_window.rangeBetween(offset, offset))

    def to_occupancy(bikes: Column) -> Column:
        return F.least(bikes / F.col("capacity"), F.lit(1.0))

    labeled = (
        hourly.withColumn("hour", period_index("hour_start", HOUR))
        .withColumns(
            {
                "actual_bikes": bikes_at_offset(hours_ahead),
                "bikes_before": bikes_at_offset(-1),
            }
        )
        .filter(F.isnotnull("actual_bikes"))
        .withColumns(
            {
                "training": shift_timestamp("hour_start", (hours_ahead + 1) * HOUR)
                <= cutoff,
                "weekend": is_local_weekend("hour_start", zone),
                "local_hour": local_hour("hour_start", zone),
                "now": to_occupancy(F.col("bikes_now")),
                "hour_before": to_occupancy(F.coalesce("bikes_before", "bikes_now")),
                "ahead": to_occupancy(F.col("actual_bikes")),
                "empty_now": (F.col("bikes_now") == 0).cast("double"),
                "empty_ahead": (F.col("actual_bikes") == 0).cast("double"),
            }
        )
    )
    examples = labeled.withColumns(
        {
            "usual": _leave_one_out_mean("ahead", station_window, otherwise="now"),
            "usually_empty": _leave_one_out_mean(
                "empty_ahead", station_window, otherwise="empty_now"
            ),
        }
    ).withColumns(
        {
            "usual_now": _leave_one_out_mean("now", seasonal_window, otherwise="usual"),
            "usual_ahead": _leave_one_out_mean(
                "ahead", seasonal_window, otherwise="usual"
            ),
            "usually_empty_ahead": _leave_one_out_mean(
                "empty_ahead", seasonal_window, otherwise="usually_empty"
            ),
        }
    )
    return materialize(
        with_weather_inputs(examples, hourly_weather, cutoff, valid_ranges).select(
            *STATION_KEY,
            "hour_start",
            "bikes_now",
            "actual_bikes",
            "capacity",
            "ahead",
            "training",
            (F.col("hour_start") >= cutoff).alias("scored"),
            *_HISTORY_INPUTS,
            *_EMPTINESS_INPUTS,
            *WEATHER_INPUTS,
        )
    )


def _leave_one_out_mean(column: str, window: WindowSpec, otherwise: str) -> Column:
    """Return the smoothed mean of ``column`` over the other training rows in the window.

    ``otherwise`` is a prior with the weight of one row. Each training row's own value is excluded
    to prevent target leakage.
    """
    weight = F.col("training").cast("int")
    value = weight * F.col(column)
    return (F.sum(value).over(window) - value + F.col(otherwise)) / (
        F.sum(weight).over(window) - weight + 1
    )


def _feature_columns() -> list[Column]:
    # Rain reduces ridership, so it dampens the typical occupancy change more than it shifts the level.
    rain_interaction = F.col("wet") * (F.col("usual_ahead") - F.col("usual_now"))
    return [*map(F.col, (*_HISTORY_INPUTS, *WEATHER_INPUTS)), rain_interaction]


def predict_bikes(examples: DataFrame) -> DataFrame:
    """Predict bike counts for the ``scored`` rows of :func:`build_forecast_examples`.

    ``predicted_bikes`` is clipped to the range from 0 to the station's capacity.
    """
    occupancy_delta = F.col("ahead") - F.col("now")
    estimate = F.col("now") + fit_ridge_regression(
        examples.filter("training"), _feature_columns(), occupancy_delta, ridge=1e-4
    )
    predicted = F.least(F.greatest(estimate, F.lit(0.0)), F.lit(1.0)) * F.col(
        "capacity"
    )
    return examples.filter("scored").select(
        *STATION_KEY,
        "hour_start",
        "bikes_now",
        "actual_bikes",
        predicted.alias("predicted_bikes"),
    )


def predict_empty_risk(examples: DataFrame) -> DataFrame:
    """Predict empty-station ``risk`` for the ``scored`` rows of :func:`build_forecast_examples`."""
    was_empty = F.col("actual_bikes") == 0
    low_stock_features = [F.col("bikes_now") == 0, F.log1p("bikes_now")]
    features = [
        *_feature_columns(),
        *map(F.col, _EMPTINESS_INPUTS),
        *low_stock_features,
    ]
    risk = fit_logistic_regression(
        examples.filter("training"), features, was_empty, ridge=1e-3
    )
    return examples.filter("scored").select(
        *STATION_KEY,
        "hour_start",
        "bikes_now",
        was_empty.alias("was_empty"),
        risk.alias("risk"),
    )
