"""Cluster materials by demand pattern so that planning policies can be set per segment.

Uses a custom k-means. MLlib samples its initial centroids per partition, so its clusters depend on
input partitioning, whereas planning policies need stable segments. This implementation uses
hash-based initialization and fixed-point sums to stay deterministic. Each step aggregates over all
materials for several initializations at once, and only centroids are collected to the driver.
"""

from __future__ import annotations

import json
import logging
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_remove,
    avg,
    coalesce,
    col,
    expr,
    from_json,
    inline,
    lit,
    log,
    log1p,
    pmod,
    rint,
    size,
    sort_array,
    stddev_pop,
    struct,
    xxhash64,
)

from stockwright.demand.history import HISTORY_MONTHS, series_sum, with_statistics
from stockwright.functions.numbers import MILLION
from stockwright.storage.workspace import checkpoint

FEATURES = ("log_demand", "active_share", "variation")

_SCALED_FEATURES = tuple(f"scaled_{name}" for name in FEATURES)
_NUM_INITIALIZATIONS = 12

# A run has converged when every centroid shifts by less than this many standard deviations.
_CONVERGENCE_TOLERANCE = 0.05

Centroids = list[list[float]]

_logger = logging.getLogger(__name__)


def demand_features(series_df: DataFrame) -> DataFrame:
    """Compute demand volume, frequency and variability features for each material."""
    # Sort the series so that floating-point results do not depend on the order of the months.
    return with_statistics(series_df.withColumn("series", sort_array("series"))).select(
        "material",
        log1p(series_sum(col("series"))).alias("log_demand"),
        (size(array_remove("series", 0.0)) / HISTORY_MONTHS).alias("active_share"),
        "variation",
    )


def _standardize_features(features_df: DataFrame) -> DataFrame:
    moments = [
        struct(F.round(avg(name), 9), F.round(stddev_pop(name), 9)) for name in FEATURES
    ]
    scaled_cols = [
        (col(name) - mean) / stddev if stddev else lit(0.0)
        for name, (mean, stddev) in zip(FEATURES, features_df.agg(*moments).first())
    ]
    return features_df.withColumns(dict(zip(_SCALED_FEATURES, scaled_cols)))


def _assign_clusters(
    points_df: DataFrame, centroids_by_run: dict[int, Centroids], k: int
) -> DataFrame:
    """Return one row per point and run (``start``) with its nearest ``segment`` and squared ``distance``."""
    runs = json.dumps(
        [
            {"start": run_id, "centres": centroids}
            for run_id, centroids in centroids_by_run.items()
        ]
    )
    runs = from_json(
        lit(runs), "array<struct<start int, centres array<array<double>>>>"
    )
    # Pass the centroids as data so that all iterations reuse the same generated code.
    distances_sql = ", ".join(
        " + ".join(
            f"pow({name} - get(centres, {i})[{j}], 2)"
            for j, name in enumerate(_SCALED_FEATURES)
        )
        for i in range(k)
    )
    return (
        points_df.select("*", inline(runs))
        .withColumn("distances", expr(f"array({distances_sql})"))
        .withColumn("distance", array_min("distances"))
        .withColumn("segment", expr("int(array_position(distances, distance)) - 1"))
    )


def _initialize_centroids(points_df: DataFrame, k: int) -> dict[int, Centroids]:
    """Sample centroids with k-means++, weighting by squared distance to the nearest chosen centroid."""
    centroids_by_run: dict[int, Centroids] = {
        run_id: [] for run_id in range(_NUM_INITIALIZATIONS)
    }
    for step in range(k):
        weight = col("count") * coalesce("distance", lit(1.0))
        uniform = (
            pmod(xxhash64(lit(step), "start", *_SCALED_FEATURES), lit(2**52)) + 1
        ) / 2**52
        sampled_point = F.min(
            struct(-log(uniform) / weight, array(*_SCALED_FEATURES).alias("point"))
        )["point"]
        sampled_df = (
            _assign_clusters(points_df, centroids_by_run, k)
            .filter(weight > 0)
            .groupBy("start")
            .agg(sampled_point)
        )
        for run_id, point in sampled_df.collect():
            centroids_by_run[run_id].append(point)
    return centroids_by_run


def _fit_centroids(points_df: DataFrame, k: int, max_passes: int) -> Centroids:
    """Run Lloyd's algorithm from each initialization and return the lowest-inertia centroids.

    If an update produces an empty cluster, that run stops and keeps its last valid clustering.
    """

    def weighted_sum(col_name: str) -> Column:
        return F.sum(col("count") * rint(col(col_name) * MILLION)) / MILLION

    means = array(*[weighted_sum(name) / F.sum("count") for name in _SCALED_FEATURES])
    active_runs = _initialize_centroids(points_df, k)
    candidates = []
    for _ in range(max_passes):
        clusters = _assign_clusters(points_df, active_runs, k).groupBy(
            "start", "segment"
        )
        clusters = sorted(
            clusters.agg(means.alias("mean"), weighted_sum("distance")).collect()
        )
        for run_id, centroids in list(active_runs.items()):
            run_clusters = [cluster for cluster in clusters if cluster.start == run_id]
            active_runs[run_id] = [cluster.mean for cluster in run_clusters]
            if len(run_clusters) == len(centroids):
                candidates.append(
                    (sum(cluster[-1] for cluster in run_clusters), sorted(centroids))
                )
            max_shift = max(map(math.dist, centroids, active_runs[run_id]), default=0)
            if len(run_clusters) < len(centroids) or max_shift < _CONVERGENCE_TOLERANCE:
                del active_runs[run_id]
        if not active_runs:
            break
    else:
        _logger.warning(
            "%d starts had not settled after %d passes.", len(active_runs), max_passes
        )
    return min(candidates)[1]


def segment_materials(
    features_df: DataFrame, k: int = 6, max_passes: int = 30
) -> DataFrame:
    """Add ``segment``, a cluster label from 0 to ``k - 1`` in ascending order of demand.

    Logs a warning if any run has not converged after ``max_passes`` iterations.
    """
    points_df = _standardize_features(checkpoint(features_df))
    centroids = _fit_centroids(
        checkpoint(points_df.groupBy(*_SCALED_FEATURES).count()), k, max_passes
    )
    return _assign_clusters(points_df, {0: centroids}, k).select(
        *features_df.columns, "segment"
    )
