"""Dashboard aggregates of bike availability and usage by weather.

``updates`` and ``hourly_weather`` are the station updates and hourly weather produced by
:mod:`dockcast.operators.updates`.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dockcast.defaults import LOCAL_ZONE
from dockcast.functions.measures import (
    BIN_WIDTHS,
    bin_start,
    empty_fraction,
    is_wet,
    sky_condition,
)
from dockcast.functions.times import (
    HOUR,
    hour_start,
    local_day,
    local_hour,
    is_local_weekend,
    period_index,
    period_start,
    shift_timestamp,
)
from dockcast.operators.joins import with_hourly_weather
from dockcast.operators.ordered import get_top_n_per_key
from dockcast.operators.series import compute_hourly_usage, with_occupancy
from dockcast.schemas import BIKES, COMMUNE


def _aggregate_hourly_counts(
    updates: DataFrame, hourly_weather: DataFrame
) -> DataFrame:
    """Pre-aggregate counts by hour and join the weather, so the join has one row per hour."""
    has_docks = F.col("capacity") > 0
    known_type_bikes = F.col("ebike").cast("long") + F.col("mechanical")
    return (
        updates.filter(F.isnotnull(BIKES))
        .groupBy(hour_start("duedate").alias("hour_start"))
        .agg(
            F.count("*").alias("updates"),
            F.sum(BIKES).alias("bikes"),
            F.sum(F.when(has_docks, F.col(BIKES))).alias("docked_bikes"),
            F.sum(F.when(has_docks, F.col("capacity"))).alias("docks"),
            F.sum(F.when(known_type_bikes.isNotNull(), F.col("ebike"))).alias("ebikes"),
            F.sum(known_type_bikes).alias("bikes_of_known_kind"),
        )
        .join(hourly_weather, "hour_start")
    )


def _availability_aggregates() -> list[Column]:
    return [
        F.sum("updates").alias("updates"),
        (F.sum("bikes") / F.sum("updates")).alias("avg_bikes"),
        (F.sum("docked_bikes") / F.sum("docks")).alias("fill_ratio"),
    ]


def aggregate_by_weather_band(
    updates: DataFrame,
    hourly_weather: DataFrame,
    bin_widths: Mapping[str, int] = BIN_WIDTHS,
) -> DataFrame:
    """Compute update count, mean bikes and fill ratio per bin of each factor in ``bin_widths``."""
    bins = [
        F.struct(
            F.lit(factor).alias("factor"), bin_start(factor, width).alias("band_start")
        )
        for factor, width in bin_widths.items()
    ]
    return (
        _aggregate_hourly_counts(updates, hourly_weather)
        .select("*", F.inline(F.array(*bins)))
        .filter(F.isnotnull("band_start"))
        .groupBy("factor", "band_start")
        .agg(*_availability_aggregates())
    )


def aggregate_by_sky(updates: DataFrame, hourly_weather: DataFrame) -> DataFrame:
    """Compute update count, mean bikes, fill ratio and e-bike share per sky condition."""
    ebike_share = F.try_divide(F.sum("ebikes"), F.sum("bikes_of_known_kind"))
    return (
        _aggregate_hourly_counts(updates, hourly_weather)
        .groupBy(sky_condition().alias("sky"))
        .agg(*_availability_aggregates(), ebike_share.alias("ebike_share"))
    )


def compute_usage_by_rain_and_temperature(
    updates: DataFrame,
    hourly_weather: DataFrame,
    bin_width: int = BIN_WIDTHS["temperature"],
) -> DataFrame:
    """Compute departures per station-hour, grouped by wet or dry weather and temperature bin."""
    temperature_bin = bin_start("temperature", bin_width).alias("temperature_band")
    return (
        compute_hourly_usage(updates)
        .join(hourly_weather.filter(F.isnotnull("temperature")), "hour_start")
        .groupBy(is_wet().alias("wet"), temperature_bin)
        .agg(
            F.sum("stations").alias("station_hours"),
            F.sum("departures").alias("departures"),
        )
        .withColumn("departure_rate", F.col("departures") / F.col("station_hours"))
    )


def compute_usage_around_rain(
    updates: DataFrame,
    hourly_weather: DataFrame,
    hours_before: int = 3,
    hours_after: int = 6,
    zone: str = LOCAL_ZONE,
) -> DataFrame:
    """Compute departures per station by hour offset from rain onset (a wet hour after a dry one).

    ``usual_rate`` is the dry-weather mean for the same local hour and day type (weekday or
    weekend). ``relative_use`` is ``usage_rate / usual_rate``, and ``onsets`` counts the onsets for
    which both rates are available.
    """
    wet_flags = hourly_weather.select("hour_start", is_wet().alias("wet"))
    hours_after_dry = wet_flags.filter(~F.col("wet")).select(
        shift_timestamp("hour_start", HOUR).alias("hour_start")
    )
    offsets = F.explode(F.sequence(F.lit(-hours_before), F.lit(hours_after)))
    hour_at_offset = period_start(
        period_index("hour_start", HOUR) + F.col("hours_since"), HOUR
    )
    hours_around_onsets = (
        wet_flags.filter("wet")
        .join(hours_after_dry, "hour_start")
        .withColumn("hours_since", offsets)
        .select(hour_at_offset.alias("hour_start"), "hours_since")
    )

    seasonal_window = Window.partitionBy(
        is_local_weekend("hour_start", zone), local_hour("hour_start", zone)
    )
    usage = (
        compute_hourly_usage(updates)
        .join(wet_flags, "hour_start", "left")
        .withColumn("rate", F.col("departures") / F.col("stations"))
        .withColumn(
            "usual", F.avg(F.when(~F.col("wet"), F.col("rate"))).over(seasonal_window)
        )
        .filter(F.isnotnull("usual"))
    )
    return (
        usage.join(hours_around_onsets, "hour_start")
        .groupBy("hours_since")
        .agg(
            F.count("*").alias("onsets"),
            F.avg("rate").alias("usage_rate"),
            F.avg("usual").alias("usual_rate"),
        )
        .withColumn("relative_use", F.try_divide("usage_rate", "usual_rate"))
    )


def compare_wet_and_dry_occupancy(
    updates: DataFrame, hourly_weather: DataFrame, zone: str = LOCAL_ZONE
) -> DataFrame:
    """Compare each station's mean occupancy in wet and dry weather, stratified by time of week.

    Each stratum (counted in ``cells``) is a local hour on weekdays or weekends. Only strata with
    both wet and dry observations are included, weighted equally to control for daily seasonality.
    """
    strata = (
        with_hourly_weather(
            with_occupancy(updates), hourly_weather.withColumn("wet", is_wet())
        )
        .groupBy(
            "stationcode",
            local_hour("duedate", zone),
            is_local_weekend("duedate", zone),
        )
        .agg(
            F.avg(F.when(F.col("wet"), F.col("occupancy"))).alias("wet"),
            F.avg(F.when(~F.col("wet"), F.col("occupancy"))).alias("dry"),
        )
        .select("stationcode", "wet", "dry")
        .dropna(subset=["wet", "dry"])
    )
    return strata.groupBy("stationcode").agg(
        F.count("*").alias("cells"),
        F.avg("wet").alias("wet_occupancy"),
        F.avg("dry").alias("dry_occupancy"),
    )


def cube(
    updates: DataFrame, hourly_weather: DataFrame, zone: str = LOCAL_ZONE
) -> DataFrame:
    """Aggregate availability by municipality, local date and sky condition, with all subtotals.

    Rolled-up dimensions are labelled ``all`` and add 4, 2 and 1 respectively to the ``rolled_up``
    grouping ID. Updates are pre-aggregated per station and dimension combination to limit the cost
    of the cube's eightfold row expansion.
    """
    dimensions = ("municipality", "local_date", "sky")
    station_totals = (
        with_hourly_weather(
            updates.dropna(subset=[BIKES, COMMUNE]), hourly_weather, "left"
        )
        .groupBy(
            F.col(COMMUNE).alias("municipality"),
            local_day("duedate", zone).alias("local_date"),
            sky_condition().alias("sky"),
            "stationcode",
        )
        .agg(F.count("*").alias("rows"), F.sum(BIKES).alias("bikes"))
    )
    totals = station_totals.cube(*dimensions).agg(
        F.grouping_id().cast("int").alias("rolled_up"),
        F.sum("rows").alias("updates"),
        F.count_distinct("stationcode").alias("stations"),
        (F.sum("bikes") / F.sum("rows")).alias("avg_bikes"),
    )
    labels = [
        F.coalesce(F.col(name).cast("string"), F.lit("all")).alias(name)
        for name in dimensions
    ]
    return totals.select("rolled_up", *labels, "updates", "stations", "avg_bikes")


def build_daily_summary(
    updates: DataFrame, hourly_weather: DataFrame, zone: str = LOCAL_ZONE
) -> DataFrame:
    """Summarize availability and weather per local day, counting each weather hour once."""
    daily_availability = (
        updates.filter(F.isnotnull(BIKES))
        .groupBy(local_day("duedate", zone).alias("local_day"))
        .agg(
            F.count("*").alias("updates"),
            F.count_distinct("stationcode").alias("stations"),
            F.avg(BIKES).alias("avg_bikes"),
            empty_fraction().alias("empty_share"),
        )
    )
    daily_weather = hourly_weather.groupBy(
        local_day("hour_start", zone).alias("local_day")
    ).agg(
        F.count("*").alias("weather_hours"),
        F.min("temperature").alias("min_temperature"),
        F.avg("temperature").alias("avg_temperature"),
        F.max("temperature").alias("max_temperature"),
        F.avg("wind").alias("avg_wind"),
        F.count_if(is_wet()).alias("wet_hours"),
    )
    count_columns = ["updates", "stations", "weather_hours", "wet_hours"]
    return daily_availability.join(daily_weather, "local_day", "full").fillna(
        0, count_columns
    )


def sample_by_sky(
    updates: DataFrame, hourly_weather: DataFrame, per_sky: int = 200, seed: int = 0
) -> DataFrame:
    """Draw a stratified sample of up to ``per_sky`` updates per sky condition.

    ``weight`` is the number of updates each sampled row represents. Rows with the lowest hashes
    are selected, so the sample is deterministic for the same data and seed regardless of row order.
    """
    population = with_hourly_weather(updates, hourly_weather).select(
        "stationcode", "duedate", sky_condition().alias("sky"), BIKES, "temperature"
    )
    # Count via BIKES so both branches read the same columns and reuse the shuffle of the updates.
    stratum_size = F.count(BIKES) + F.count_if(F.isnull(BIKES))
    weights = population.groupBy("sky").agg(
        (stratum_size / F.least(stratum_size, F.lit(per_sky))).alias("weight")
    )
    row_hash = F.xxhash64(F.lit(seed), "stationcode", "duedate")
    sampled = get_top_n_per_key(
        population, ["sky"], [row_hash, "stationcode", "duedate"], per_sky
    )
    return sampled.join(weights, "sky").select(*population.columns, "weight")
