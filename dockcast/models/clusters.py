"""Cluster stations into types, such as residential and office, by daily occupancy profile."""

from functools import reduce
from operator import add

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockcast.defaults import LOCAL_ZONE, MODEL_PARTITIONS
from dockcast.functions.literals import matrix_literal, create_empty_df
from dockcast.functions.times import local_hour
from dockcast.models.layout import repartition_deterministically
from dockcast.operators.series import STATION_KEY, with_occupancy

HOURS_PER_DAY = 24

_SCHEMA = "stationcode STRING, mean_occupancy DOUBLE, cluster INT, distance DOUBLE"
_MAX_INITIALIZATIONS = 20


def build_daily_profiles(updates: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """Build a ``profile`` of hourly mean occupancy for each station with all 24 local hours.

    Means are rounded to remove floating-point noise, so identical days give identical profiles.
    """
    by_hour = F.sort_array(F.collect_list(F.struct("hour", "occupancy")))
    return (
        with_occupancy(updates)
        .groupBy(*STATION_KEY, local_hour("duedate", zone).alias("hour"))
        .agg(F.round(F.avg("occupancy"), 12).alias("occupancy"))
        .groupBy(*STATION_KEY)
        .agg(by_hour["occupancy"].alias("profile"))
        .filter(F.size("profile") == HOURS_PER_DAY)
    )


def cluster_profiles(
    profiles: DataFrame,
    num_clusters: int = 4,
    starts: int = 3,
    seed: int = 0,
    num_partitions: int = MODEL_PARTITIONS,
) -> DataFrame:
    """Return each station's k-means ``cluster`` and its ``distance`` from the centroid.

    Clusters are numbered from 0 in order of their minimum station code. There are fewer than
    ``num_clusters`` only if there are fewer distinct profiles.
    """
    profiles = repartition_deterministically(profiles, "stationcode", num_partitions)
    num_clusters = profiles.select("profile").distinct().limit(num_clusters).count()
    if num_clusters == 0:
        return create_empty_df(profiles.sparkSession, _SCHEMA)

    assigned = _assign_clusters(profiles, num_clusters, starts, seed)
    hourly_occupancy = [F.col("profile")[hour] for hour in range(HOURS_PER_DAY)]
    groups = assigned.groupBy("group").agg(
        F.min("stationcode").alias("least"),
        F.array(*map(F.avg, hourly_occupancy)).alias("centre"),
    )
    groups = sorted(groups.collect(), key=lambda group: group["least"])

    cluster = (
        F.array_position(F.lit([group["group"] for group in groups]), F.col("group"))
        - 1
    )
    centroid = matrix_literal(group["centre"] for group in groups)[F.col("cluster")]
    squared_diffs = F.zip_with(
        "profile", centroid, lambda x, mean: (x - mean) * (x - mean)
    )
    return assigned.withColumn("cluster", cluster.cast("int")).select(
        *STATION_KEY,
        (reduce(add, hourly_occupancy) / HOURS_PER_DAY).alias("mean_occupancy"),
        "cluster",
        F.sqrt(F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x)).alias(
            "distance"
        ),
    )


def _assign_clusters(
    profiles: DataFrame, num_clusters: int, starts: int, seed: int
) -> DataFrame:
    """Add ``group`` from the lowest-cost of ``starts`` converged runs with no empty cluster."""
    if num_clusters == 1:
        return profiles.withColumn("group", F.lit(0))
    points = profiles.withColumn("features", array_to_vector("profile"))
    kmeans = KMeans(
        k=num_clusters,
        predictionCol="group",
        initSteps=num_clusters,
        maxIter=1000,
        tol=1e-5,
    )
    models = []
    for attempt in range(max(starts, _MAX_INITIALIZATIONS)):
        model = kmeans.setSeed(seed + attempt).fit(points)
        if all(model.summary.clusterSizes):
            models.append(model)
        if len(models) == starts:
            break
    if not models:
        raise RuntimeError(
            f"no start of k-means gave {num_clusters} non-empty clusters"
        )
    return min(
        models, key=lambda model: round(model.summary.trainingCost, 9)
    ).transform(points)
