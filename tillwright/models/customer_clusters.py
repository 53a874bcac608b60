"""K-means customer segmentation on recency, frequency and monetary value (RFM)."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    expr,
    floor,
    lit,
    log,
    rint,
    stddev_pop,
)

from tillwright.operators.customers import purchase_profiles
from tillwright.operators.ordered import with_row_number
from tillwright.session import materialize

_RFM_METRICS = ("frequency", "total_spent", "recency_days")
_FEATURE_COLUMNS = tuple(f"{metric}_z" for metric in _RFM_METRICS)

# Features are quantized to multiples of this step, so sums are exact and centroids do not depend on partitioning.
_QUANTIZATION_STEP = 2.0**-16

Centroids = dict[int, list[float]]


def customer_clusters(
    sales: DataFrame, as_of: date, k: int = 5, tolerance: float = 0.02
) -> DataFrame:
    """Assign each customer to one of ``k`` clusters using k-means on log-transformed, standardised RFM metrics.

    Clusters are initialised from equal-sized spend buckets, so the result is never worse than that baseline and needs
    no random seed. Iteration stops when the fraction of customers that would be reassigned is at most ``tolerance``.
    """
    ranked = with_row_number(
        purchase_profiles(sales, as_of), ["total_spent", "customer_id"], "rank"
    )
    log_metrics = [log(metric) for metric in _RFM_METRICS]
    customer_count, *metric_stats = ranked.agg(
        count("*"), *[array(avg(x), stddev_pop(x)) for x in log_metrics]
    ).first()
    z_scores = [
        _z_score(value, *stats).alias(name)
        for name, value, stats in zip(_FEATURE_COLUMNS, log_metrics, metric_stats)
    ]
    spend_group = (
        floor((col("rank") - 1) * k / max(customer_count, 1))
        .cast("int")
        .alias("spend_group")
    )
    features = materialize(
        ranked.select("customer_id", *_RFM_METRICS, *z_scores, spend_group)
    )

    cluster = col("spend_group")
    centroids, _ = _update_centroids(features, cluster, cluster)
    while centroids:
        nearest = _nearest_cluster(centroids)
        centroids, reassigned_count = _update_centroids(features, cluster, nearest)
        if reassigned_count <= tolerance * customer_count:
            break
        cluster = nearest
    return features.select("customer_id", *_RFM_METRICS, cluster.alias("cluster"))


def _z_score(value: Column, mean: float | None, stddev: float | None) -> Column:
    """Return the quantized z-score, or 0 if constant. Stats are rounded as their last digits depend on row order."""
    mean = round(mean or 0, 10)
    stddev = round(stddev or 0, 10)
    return (
        rint((value - mean) / stddev / _QUANTIZATION_STEP) * _QUANTIZATION_STEP
        if stddev
        else lit(0.0)
    )


def _update_centroids(
    features: DataFrame, old_cluster: Column, new_cluster: Column
) -> tuple[Centroids, int]:
    """Return the centroids for the ``new_cluster`` assignment and the number of reassigned customers."""
    assigned = features.select(
        *_FEATURE_COLUMNS, old_cluster.alias("old"), new_cluster.alias("new")
    )
    clusters = assigned.groupBy("new").agg(
        array(*map(avg, _FEATURE_COLUMNS)), count_if(col("old") != col("new"))
    )
    rows = clusters.collect()
    return {cluster: centroid for cluster, centroid, _ in rows}, sum(
        reassigned for _, _, reassigned in rows
    )


def _nearest_cluster(centroids: Centroids) -> Column:
    """Return the cluster with the nearest centroid, breaking ties by lowest cluster id."""

    def distance_sql(centroid: list[float]) -> str:
        """Build SQL for the squared distance, omitting the point's squared norm, which is equal for all centroids."""
        terms = [
            f"{name} * double('{-2 * value!r}')"
            for name, value in zip(_FEATURE_COLUMNS, centroid)
        ]
        return " + ".join(
            [*terms, f"double('{sum(value * value for value in centroid)!r}')"]
        )

    distances = {
        cluster: distance_sql(centroid)
        for cluster, centroid in sorted(centroids.items())
    }
    when_clauses = " ".join(
        f"WHEN {distance} THEN {cluster}" for cluster, distance in distances.items()
    )
    return expr(
        f"CASE least({', '.join(distances.values())}, double('nan')) {when_clauses} END"
    )
