"""K-means clustering of server workloads by their mean readings.

A single k-means run can converge to a poor local optimum, so several distributed fits run
concurrently with different seeds and the best model is selected.
"""

from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, expr, lit

from fleetpulse.concurrency import run_concurrently
from fleetpulse.sources.scratch import checkpoint

PROFILE_COLUMNS = {
    "cpu_pct": "mean_cpu",
    "mem_pct": "mean_mem",
    "net_in": "mean_net_in",
    "net_out": "mean_net_out",
    "disk_io": "mean_disk_io",
}

_MAX_ITERATIONS = 100
# A run has converged when no centroid moves more than this many standard deviations.
_CONVERGENCE_TOLERANCE = 2e-3
# Relative differences between means below this are floating-point error from summation order.
_EPSILON = 1e-12


def cluster_workloads(
    records: DataFrame, clusters: int = 5, seed: int = 0, restarts: int = 18
) -> DataFrame:
    """Return each server's metric means and zero-based ``cluster_id``.

    Distances are computed on standardised means, with all servers weighted equally. The result has
    fewer clusters than requested only if there are fewer distinct profiles.
    """
    points = _standardised_profiles(records)
    columns = ["server_id", *PROFILE_COLUMNS.values(), "cluster_id"]
    if points.isEmpty():
        return points.withColumn("cluster_id", lit(0)).select(*columns)
    fit_tasks = [
        partial(_fit_kmeans, points, clusters, seed + restart)
        for restart in range(restarts)
    ]
    _, best_model = min(
        run_concurrently(records.sparkSession, fit_tasks), key=lambda result: result[0]
    )
    return best_model.transform(points).select(*columns)


def _fit_kmeans(
    points: DataFrame, clusters: int, seed: int
) -> tuple[tuple[int, float], KMeansModel]:
    """Fit k-means once and return the sort key (missing clusters, training cost) and the model."""
    model = KMeans(
        k=clusters,
        seed=seed,
        # k-means|| finds rare clusters but varies little; random initialisation finds what it misses.
        initMode="random" if seed % 3 == 2 else "k-means||",
        initSteps=1 if seed % 3 else clusters,
        maxIter=_MAX_ITERATIONS,
        tol=_CONVERGENCE_TOLERANCE,
        predictionCol="cluster_id",
    ).fit(points)
    missing_clusters = clusters - sum(size > 0 for size in model.summary.clusterSizes)
    return (missing_clusters, model.summary.trainingCost), model


def _standardised_profiles(records: DataFrame) -> DataFrame:
    means = (
        expr(
            f"if(min({metric}) = max({metric}), min({metric}), avg({metric})) AS {name}"
        )
        for metric, name in PROFILE_COLUMNS.items()
    )
    profiles, fleet_stats = checkpoint(
        records.groupBy("server_id").agg(*means).sortWithinPartitions("server_id"),
        **{
            name: expr(f"array(avg({name}), stddev_pop({name}))")
            for name in PROFILE_COLUMNS.values()
        },
    )
    features = []
    for name in PROFILE_COLUMNS.values():
        mean, stddev = fleet_stats[name]
        has_variance = stddev and stddev > _EPSILON * abs(mean)
        features.append(
            expr(f"({name} - {mean!r}D) / {stddev!r}D" if has_variance else "0D")
        )
    return profiles.withColumn("features", array_to_vector(array(*features)))
