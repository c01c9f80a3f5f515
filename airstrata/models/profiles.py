"""Cluster sensors by the shape of their daily PM2.5 cycle, such as rush-hour peaks, evening smoke or a flat profile."""

from functools import partial
from typing import NamedTuple

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    col,
    collect_list,
    count,
    lit,
    log1p,
    posexplode,
    sort_array,
    sqrt,
    struct,
    transform,
    zip_with,
)

from airstrata.functions.clock import solar_hour
from airstrata.operators.keyed import apply_join_hint
from airstrata.session import cached, run_concurrently
from airstrata.sources.layout import Layout
from airstrata.sources.scratch import materialize

HOURS = range(24)

MEAN_PROFILES = Layout(
    "models/mean_profiles",
    {"cluster_id": "int", "sensors": "bigint", "mean_profile": "array<double>"},
    key=("cluster_id",),
)

_SENSORS_PER_TASK = 100_000


class ClusteringResult(NamedTuple):
    members: DataFrame
    means: DataFrame


def build_daily_profiles(mart: DataFrame) -> DataFrame:
    """Compute mean-centred hourly averages of ``ln(1 + PM2.5)`` for each sensor with data in all 24 solar hours."""
    hourly = mart.groupBy(
        "sensor_index", solar_hour("window_start", col("longitude")).alias("hour")
    ).agg(avg(log1p("pm2_5_avg")).alias("level"), count("*").alias("windows"))
    by_sensor = hourly.groupBy("sensor_index").agg(
        F.sum("windows").alias("window_count"),
        avg("level").alias("mean_level"),
        sort_array(collect_list(struct("hour", "level")))["level"].alias("levels"),
    )
    profile = transform("levels", lambda level: level - col("mean_level"))
    return by_sensor.filter(F.size("levels") == len(HOURS)).select(
        "sensor_index", "window_count", profile.alias("profile")
    )


def cluster_profiles(mart: DataFrame, k: int = 4, n_init: int = 3) -> ClusteringResult:
    """Cluster the daily profiles with k-means, keeping the best of ``n_init`` initializations.

    Each member has a ``cluster_id`` and its Euclidean ``distance`` to the cluster centroid.
    """
    assignments = _assign_clusters(materialize(build_daily_profiles(mart)), k, n_init)
    mean_profile = array(*(avg(col("profile")[hour]) for hour in HOURS)).alias(
        "mean_profile"
    )
    centroids = materialize(
        assignments.groupBy("cluster_id").agg(count("*").alias("sensors"), mean_profile)
    )
    squared_diffs = zip_with(
        "profile", "mean_profile", lambda x, mean: (x - mean) * (x - mean)
    )
    distance = sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))
    members = assignments.join(apply_join_hint(centroids, k), "cluster_id").select(
        "sensor_index", "window_count", "cluster_id", distance.alias("distance")
    )
    return ClusteringResult(members, centroids)


def _assign_clusters(profiles: DataFrame, k: int, n_init: int) -> DataFrame:
    """Add a ``cluster_id`` column.

    K-means initialization is sensitive to row order and floating-point noise, so the input is rounded and sorted
    to make it deterministic.
    """
    rounded = profiles.withColumn(
        "shape", transform("profile", lambda level: F.round(level, 9))
    )
    distinct_shapes = rounded.select("shape").distinct().limit(k + 1)
    sensor_count, shape_count = run_concurrently(
        profiles.sparkSession, profiles.count, distinct_shapes.count
    )
    if shape_count <= k:
        sorted_shapes = distinct_shapes.agg(
            sort_array(collect_list("shape")).alias("shapes")
        )
        cluster_lookup = sorted_shapes.select(
            posexplode("shapes").alias("cluster_id", "shape")
        )
        return rounded.join(apply_join_hint(cluster_lookup, k), "shape")
    points = rounded.withColumn("features", array_to_vector("shape"))
    sorted_points = points.repartition(
        sensor_count // _SENSORS_PER_TASK + 2, "sensor_index"
    ).sortWithinPartitions("sensor_index")
    return _fit_best_model(sorted_points, k, n_init).transform(points)


def _fit_best_model(points: DataFrame, k: int, n_init: int) -> KMeansModel:
    """Fit one model per seed and return the one with the most non-empty clusters, breaking ties by lowest cost."""

    def fit_with_seed(seed: int) -> tuple[int, float, int, KMeansModel]:
        model = KMeans(
            k=k, seed=seed, maxIter=50, initSteps=3, predictionCol="cluster_id"
        ).fit(points)
        non_empty_count = sum(size > 0 for size in model.summary.clusterSizes)
        return -non_empty_count, float(f"{model.summary.trainingCost:.9g}"), seed, model

    with cached(points):
        candidates = run_concurrently(
            points.sparkSession,
            *(partial(fit_with_seed, seed) for seed in range(n_init)),
        )
    return min(candidates)[-1]
