"""K-means clustering of assets by risk profile."""

from __future__ import annotations

import logging

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark import scratch
from tidemark.functions.statistics import varies

log = logging.getLogger(__name__)

PROFILE_FEATURES = ("median_volatility", "median_drawdown", "up_share")


def risk_profiles(risk: DataFrame, min_rows: int = 30) -> DataFrame:
    """Compute ``PROFILE_FEATURES`` for assets with at least ``min_rows`` rows that have a regime. Medians are exact."""
    return (
        risk.filter(F.isnotnull("volatility_regime"))
        .groupBy("asset_id")
        .agg(
            F.count("*").alias("rows"),
            F.median("volatility_30d").alias("median_volatility"),
            F.median("max_drawdown_30d").alias("median_drawdown"),
            F.avg((F.col("return_1d") > 0).cast("int")).alias("up_share"),
        )
        .filter(F.col("rows") >= min_rows)
        .drop("rows")
    )


def with_cluster(
    profiles: DataFrame,
    count: int = 4,
    max_cost_ratio: float = 0.65,
    max_starts: int = 10,
    max_iterations: int = 200,
) -> DataFrame:
    """Add a ``cluster`` column from k-means on the standardised features, numbered by increasing volatility.

    There are ``count`` clusters, or one per distinct profile if that is fewer. A run is accepted if its within-cluster
    variance is at most ``max_cost_ratio`` of the total. If none of the ``max_starts`` runs is accepted, or the best run
    has not converged in ``max_iterations``, the best run is used and a warning is logged.
    """
    profiles = scratch.materialize(profiles.hint("rebalance"))
    asset_count, distinct_count, *stats = profiles.agg(
        F.count("*"),
        F.count_distinct(*PROFILE_FEATURES),
        *[
            F.struct(F.avg(name), F.when(varies(F.col(name)), F.stddev_pop(name)))
            for name in PROFILE_FEATURES
        ],
    ).first()
    if min(count, distinct_count) < 2:
        return profiles.withColumn("cluster", F.lit(0))

    z_scores = [
        (F.col(name) - mean) / stddev
        for name, (mean, stddev) in zip(PROFILE_FEATURES, stats, strict=True)
        if stddev
    ]
    points = profiles.withColumn("features", array_to_vector(F.array(*z_scores)))
    target_cost = max_cost_ratio * asset_count * len(z_scores)
    predictions, cluster_order = _fit_kmeans(
        points, min(count, distinct_count), target_cost, max_starts, max_iterations
    )
    cluster_id = F.array_position(F.lit(cluster_order), F.col("prediction")) - 1
    return predictions.select(
        *profiles.columns, cluster_id.cast("int").alias("cluster")
    )


def _fit_kmeans(
    points: DataFrame,
    count: int,
    target_cost: float,
    max_starts: int,
    max_iterations: int,
) -> tuple[DataFrame, list[int]]:
    """Return the points with a ``prediction`` column, and the cluster ids ordered by increasing volatility.

    A run can produce an empty cluster or place its centroids on a few outliers. In that case k-means is restarted with
    a different initialisation, and the lowest-cost run with no empty cluster is used.
    """
    runs = []
    for seed in range(max_starts):
        model = KMeans(
            k=count, seed=seed, maxIter=max_iterations, tol=1e-3, initSteps=2 + seed
        ).fit(points)
        predictions = model.transform(points)
        means = dict(
            predictions.groupBy("prediction").avg("median_volatility").collect()
        )
        if len(means) == count:
            runs.append(
                (
                    model.summary.trainingCost,
                    model.summary.numIter,
                    predictions,
                    sorted(means, key=means.get),
                )
            )
            if model.summary.trainingCost <= target_cost:
                break
    if not runs:
        raise RuntimeError(
            f"k-means found no {count} non-empty clusters in {max_starts} starts"
        )
    cost, iterations, predictions, cluster_order = min(runs, key=lambda run: run[0])
    if cost > target_cost or iterations >= max_iterations:
        log.warning(
            "the best split costs %.4g, against %.4g wanted, after %d iterations",
            cost,
            target_cost,
            iterations,
        )
    return predictions, cluster_order
