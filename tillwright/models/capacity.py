"""Capacity forecasting and anomaly detection for cluster telemetry."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    greatest,
    least,
    lit,
    log,
    median,
    nullif,
    pmod,
    regr_slope,
    sqrt,
    struct,
    unix_micros,
    unix_seconds,
    when,
)

from tillwright.functions.columns import null_as_zero, percent
from tillwright.functions.dates import DAY, HOUR, seconds_between, utc_floor
from tillwright.operators.telemetry import cluster_utilization, usage_readings
from tillwright.schemas import PROBE_ORDER_COLUMNS
from tillwright.session import materialize

LOAD_METRICS = {"hdfs": "storage_pct", "yarn": "memory_pct", "spark": "cores_pct"}

# Scale factor from median absolute deviation (MAD) to standard deviation for normally distributed values.
MAD_TO_SIGMA = 1.4826

# Minimum number of days an hour of day must be observed to get its own baseline.
MIN_DAYS = 7

# Prior weight of the spread pooled across clusters, in hours of a cluster's own history.
PRIOR_HOURS = 24


def capacity_forecast(snapshots: DataFrame, min_span_hours: float = 24) -> DataFrame:
    """Fit a linear trend to each cluster's storage usage and estimate the days until it reaches its latest capacity.

    Clusters with less than ``min_span_hours`` of history are excluded. Growth under one byte per day is treated as zero.
    """
    is_valid = col("used").isNotNull() & (col("total") > 0)
    readings = usage_readings(snapshots, ["hdfs"]).filter(is_valid).distinct()
    trends = readings.groupBy("cluster_id").agg(
        count("*").alias("readings"),
        F.max(struct(*PROBE_ORDER_COLUMNS, "used", "total")).alias("latest"),
        F.min("ts").alias("first_ts"),
        (regr_slope("used", unix_micros("ts")) * (DAY * 1e6)).alias("slope"),
    )
    daily_growth = when(F.abs("slope") >= 1, col("slope")).otherwise(0.0)
    free_bytes = greatest(
        col("latest.total").cast("decimal(20,0)") - col("latest.used"), lit(0)
    ).cast("double")
    return trends.filter(
        seconds_between("first_ts", "latest.ts") >= min_span_hours * HOUR
    ).select(
        "cluster_id",
        "readings",
        col("latest.used").alias("used_capacity"),
        col("latest.total").alias("total_capacity"),
        daily_growth.alias("growth_per_day"),
        when(daily_growth > 0, free_bytes / daily_growth).alias("days_until_full"),
    )


def telemetry_anomaly_scores(
    snapshots: DataFrame, threshold: float = 4.0, min_spread: float = 1.0
) -> DataFrame:
    """Score each cluster-hour by its deviation from the cluster's baseline.

    The baseline uses the same hour of day if it was observed on at least :data:`MIN_DAYS` days, and all hours otherwise.
    Storage, memory and core utilization get robust z-scores against the baseline median, with the spread floored at
    ``min_spread`` percentage points and, for short histories, shrunk toward the spread pooled across clusters. Probe
    failures are scored against the baseline failure rate by binomial deviance, which accounts for hours with few probes;
    only excess failures count. ``score`` is the highest of these scores and ``cause`` names its metric. Window functions
    run on hourly aggregates.
    """
    hour_keys = ["cluster_id", "hour_start"]
    probe_counts = (
        snapshots.select(
            "snapshot_id",
            "cluster_id",
            utc_floor("ts", HOUR).alias("hour_start"),
            "failed",
        )
        .distinct()
        .groupBy(*hour_keys)
        .agg(count("*").alias("probes"), count_if("failed").alias("errors"))
    )
    load_aggs = [
        F.max(when(col("service") == service, col("avg_used_pct"))).alias(metric)
        for service, metric in LOAD_METRICS.items()
    ]
    hourly_stats = probe_counts.join(
        cluster_utilization(snapshots).groupBy(*hour_keys).agg(*load_aggs),
        hour_keys,
        "left",
    )

    cluster_window = Window.partitionBy("cluster_id")
    metrics = list(LOAD_METRICS.values())
    hour_of_day_window = Window.partitionBy(
        "cluster_id", pmod(unix_seconds("hour_start"), lit(DAY))
    )

    def compute_baseline(
        statistic: Callable[[WindowSpec], Column], metric: str
    ) -> Column:
        return when(
            count(metric).over(hour_of_day_window) >= MIN_DAYS,
            statistic(hour_of_day_window),
        ).otherwise(statistic(cluster_window))

    def estimate_failure_rate(window: WindowSpec) -> Column:
        smoothed_rate = (F.sum("errors").over(cluster_window) + 1) / (
            F.sum("probes").over(cluster_window) + 2
        )
        return least(
            greatest(median(col("errors") / col("probes")).over(window), smoothed_rate),
            lit(0.99),
        )

    deviations = {
        f"{metric}_gap": F.abs(
            col(metric) - compute_baseline(median(metric).over, metric)
        )
        for metric in metrics
    }
    hourly_stats = materialize(
        hourly_stats.repartition("cluster_id").withColumns(
            {**deviations, "rate": compute_baseline(estimate_failure_rate, "probes")}
        )
    )
    # Exclude zero deviations: an hour that is itself the median says nothing about the spread.
    pooled_mads = hourly_stats.agg(
        *(
            median(F.round(nullif(deviation_col, lit(0.0)), 2))
            for deviation_col in deviations
        )
    ).first()

    metric_scores = {}
    for metric, deviation_col, pooled_mad in zip(metrics, deviations, pooled_mads):
        cluster_mad = median(deviation_col).over(cluster_window)
        n_hours = count(deviation_col).over(cluster_window)
        spread = (
            sqrt(
                (
                    n_hours * cluster_mad * cluster_mad
                    + PRIOR_HOURS * (pooled_mad or 0.0) ** 2
                )
                / (n_hours + PRIOR_HOURS)
            )
            * MAD_TO_SIGMA
        )
        metric_scores[metric] = col(deviation_col) / greatest(spread, lit(min_spread))
    errors, probes, rate = map(col, ("errors", "probes", "rate"))
    outcomes = (errors, probes * rate), (probes - errors, probes * (1 - rate))
    deviance = 2 * sum(
        null_as_zero(observed * log(observed / expected))
        for observed, expected in outcomes
    )
    metric_scores["error_pct"] = when(
        errors > probes * rate, sqrt(F.abs(deviance))
    ).otherwise(0.0)

    score_structs = [
        struct(score.alias("score"), lit(metric).alias("cause"))
        for metric, score in metric_scores.items()
    ]
    return hourly_stats.withColumn("worst", greatest(*score_structs)).select(
        *hour_keys,
        "probes",
        *metrics,
        percent("errors", "probes").alias("error_pct"),
        "worst.score",
        "worst.cause",
        (col("worst.score") >= threshold).alias("is_anomaly"),
    )


def incident_coverage(scores: DataFrame, incidents: DataFrame) -> DataFrame:
    """Compute per-cluster precision and recall of :func:`telemetry_anomaly_scores` against the operators' incident log.

    Of the probed ``hours``, ``flagged`` counts those with an anomaly, ``reported`` those with an incident, and
    ``confirmed`` those with both. Flagged but unreported hours are worth investigating. Incident reports are
    deduplicated per cluster and hour.
    """
    hour_keys = ["cluster_id", "hour_start"]
    incident_hours = incidents.select(
        "cluster_id", utc_floor("noted_at", HOUR).alias("hour_start")
    ).distinct()
    joined = scores.join(
        incident_hours.withColumn("is_reported", lit(True)), hour_keys, "left"
    )
    counts = joined.groupBy("cluster_id").agg(
        count("*").alias("hours"),
        count_if("is_anomaly").alias("flagged"),
        count("is_reported").alias("reported"),
        count_if(col("is_anomaly") & col("is_reported")).alias("confirmed"),
    )
    metrics = {
        "precision_pct": percent("confirmed", "flagged"),
        "recall_pct": percent("confirmed", "reported"),
    }
    return counts.withColumns(metrics)
