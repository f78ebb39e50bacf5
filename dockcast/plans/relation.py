"""The project's core analyses of the relationship between bike availability and weather."""

from functools import partial
from posixpath import join

from pyspark.sql import DataFrame, SparkSession

from dockcast.defaults import LOCAL_ZONE, MUNICIPALITY
from dockcast.functions.times import local_hour, is_local_weekend
from dockcast.models.clusters import cluster_profiles, build_daily_profiles
from dockcast.models.fixed_effects import estimate_adjusted_weather_effects
from dockcast.models.importance import compute_factor_importance
from dockcast.models.linear import fit_municipal_occupancy_models
from dockcast.models.robust import fit_huber_regression
from dockcast.operators import relation
from dockcast.operators.availability import compare_wet_and_dry_occupancy
from dockcast.plans.inputs import load_hourly_weather, load_updates
from dockcast.schemas import BIKES
from dockcast.sources import tables
from dockcast.storage.scratch import materialize, resolve_work_folder
from dockcast.streaming.combined import get_relation_table, start_relation
from dockcast.streaming.runner import Run


def weather_relation(
    spark: SparkSession, data_dir: str, municipality: str = MUNICIPALITY
) -> DataFrame:
    """Compute correlation and regression of available bikes on temperature, wind and humidity."""
    return relation.fit_factor_regressions(
        load_updates(spark, data_dir, municipality),
        load_hourly_weather(spark, data_dir),
    )


def weather_relation_by_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress available bikes on each weather factor per station."""
    updates = load_updates(spark, data_dir)
    return relation.fit_factor_regressions(
        updates, load_hourly_weather(spark, data_dir), by=["stationcode"]
    )


def weather_relation_by_time_of_day(
    spark: SparkSession,
    data_dir: str,
    municipality: str = MUNICIPALITY,
    zone: str = LOCAL_ZONE,
) -> DataFrame:
    """Regress available bikes on each weather factor, grouped by local hour and weekend flag."""
    group_cols = {
        "weekend": is_local_weekend("duedate", zone),
        "local_hour": local_hour("duedate", zone),
    }
    updates = load_updates(spark, data_dir, municipality).withColumns(group_cols)
    return relation.fit_factor_regressions(
        updates, load_hourly_weather(spark, data_dir), by=list(group_cols)
    )


def weather_relation_by_cluster(
    spark: SparkSession, data_dir: str, count: int = 4, zone: str = LOCAL_ZONE
) -> DataFrame:
    """Regress available bikes on each weather factor per station cluster, e.g. home or office."""
    updates = load_updates(spark, data_dir).select(
        "stationcode", "duedate", BIKES, "capacity"
    )
    updates = materialize(updates)
    clusters = cluster_profiles(build_daily_profiles(updates, zone), count).select(
        "stationcode", "cluster"
    )
    # Aggregate to one row per station and hour first, so busy stations do not skew the join.
    hourly_sums = relation.compute_hourly_bike_sums(updates, ["stationcode"]).join(
        clusters, "stationcode"
    )
    return relation.fit_regressions_from_sums(
        hourly_sums, load_hourly_weather(spark, data_dir), by=["cluster"]
    )


def stream_running_weather_relation(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain and return each municipality's running bike-weather regressions from the topic."""
    folder = resolve_work_folder(spark, "running-relation", output)
    topic = tables.station_topic(data_dir)
    table_path = join(folder, "table")
    read_weather = partial(tables.weather_readings, data_dir=data_dir)
    start_relation(
        spark, topic, table_path, Run.inside(folder), read_weather
    ).awaitTermination()
    return get_relation_table(table_path).read(spark)


def weather_rank_correlation(
    spark: SparkSession, data_dir: str, municipality: str = MUNICIPALITY
) -> DataFrame:
    """Compute the outlier-robust rank correlation of available bikes with each weather factor."""
    updates = load_updates(spark, data_dir, municipality)
    return relation.compute_rank_correlation(
        updates, load_hourly_weather(spark, data_dir)
    )


def weather_lag_correlation(
    spark: SparkSession, data_dir: str, municipality: str = MUNICIPALITY
) -> DataFrame:
    """Correlate bike availability with weather lagged by 0 to 24 hours."""
    updates = load_updates(spark, data_dir, municipality)
    return relation.compute_lag_correlation(
        updates, load_hourly_weather(spark, data_dir)
    )


def weather_slope_bootstrap(
    spark: SparkSession, data_dir: str, municipality: str = MUNICIPALITY
) -> DataFrame:
    """Bootstrap a 95% confidence interval per weather slope, allowing for within-day dependence."""
    updates = load_updates(spark, data_dir, municipality)
    return relation.bootstrap_slope_intervals(
        updates, load_hourly_weather(spark, data_dir)
    )


def rain_effect_matched(
    spark: SparkSession, data_dir: str, zone: str = LOCAL_ZONE
) -> DataFrame:
    """Compare each station's occupancy in wet and dry weather, matched on hour of day."""
    return compare_wet_and_dry_occupancy(
        load_updates(spark, data_dir), load_hourly_weather(spark, data_dir), zone
    )


def weather_linear_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit one linear model of occupancy on temperature, wind and humidity per municipality."""
    return fit_municipal_occupancy_models(
        load_updates(spark, data_dir), load_hourly_weather(spark, data_dir)
    )


def weather_effect_adjusted(
    spark: SparkSession, data_dir: str, zone: str = LOCAL_ZONE
) -> DataFrame:
    """Estimate weather effects on occupancy, controlling for station and weekly seasonality."""
    updates = load_updates(spark, data_dir)
    return estimate_adjusted_weather_effects(
        updates, load_hourly_weather(spark, data_dir), zone=zone
    )


def weather_robust_fit(
    spark: SparkSession, data_dir: str, municipality: str = MUNICIPALITY
) -> DataFrame:
    """Fit a Huber regression of available bikes on weather, which is robust to faulty counts."""
    return fit_huber_regression(
        load_updates(spark, data_dir, municipality),
        load_hourly_weather(spark, data_dir),
    )


def weather_factor_importance(
    spark: SparkSession,
    data_dir: str,
    municipality: str = MUNICIPALITY,
    zone: str = LOCAL_ZONE,
) -> DataFrame:
    """Rank temperature, wind, humidity and sky by feature importance, with response curves."""
    updates = load_updates(spark, data_dir, municipality)
    return compute_factor_importance(
        updates, load_hourly_weather(spark, data_dir), zone=zone
    )
