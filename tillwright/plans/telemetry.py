"""Metrics, health reports and forecasts derived from cluster probe snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillwright.models import capacity
from tillwright.operators import health, telemetry
from tillwright.sources.collections import read_table


def hdfs_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract capacity, file and block metrics from each HDFS snapshot."""
    return telemetry.hdfs_metrics(read_table(spark, data_dir, "cluster_snapshots"))


def yarn_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract memory, core and node metrics from each YARN ResourceManager snapshot."""
    return telemetry.yarn_metrics(read_table(spark, data_dir, "cluster_snapshots"))


def spark_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract worker, core, memory and application metrics from each Spark master snapshot."""
    return telemetry.spark_metrics(read_table(spark, data_dir, "cluster_snapshots"))


def capacity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cluster's latest storage and resource metrics, formatted for the dashboard."""
    return telemetry.capacity_report(read_table(spark, data_dir, "cluster_snapshots"))


def worker_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every worker that appears in any cluster snapshot."""
    return telemetry.worker_inventory(read_table(spark, data_dir, "cluster_snapshots"))


def application_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cluster's applications with their start time, end time, status and duration."""
    return telemetry.application_history(
        read_table(spark, data_dir, "cluster_snapshots")
    )


def cluster_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly mean and peak utilization of storage, memory and cores."""
    return telemetry.cluster_utilization(
        read_table(spark, data_dir, "cluster_snapshots")
    )


def service_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each probe as online, offline or error."""
    return health.service_status(read_table(spark, data_dir, "cluster_snapshots"))


def cluster_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cluster's latest service statuses and overall health."""
    return health.cluster_health(read_table(spark, data_dir, "cluster_snapshots"))


def service_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each service outage with its start time, recovery time and duration."""
    return health.service_outages(read_table(spark, data_dir, "cluster_snapshots"))


def service_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily availability and the longest monitoring gap per cluster and service."""
    return health.service_availability(read_table(spark, data_dir, "cluster_snapshots"))


def capacity_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each cluster's storage growth and the days remaining until it reaches capacity."""
    return capacity.capacity_forecast(read_table(spark, data_dir, "cluster_snapshots"))


def telemetry_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly anomaly scores against each cluster's baseline load and failure rate."""
    return capacity.telemetry_anomaly_scores(
        read_table(spark, data_dir, "cluster_snapshots")
    )


def incident_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare anomalies on continuously monitored clusters with the operators' incident log."""
    scores = capacity.telemetry_anomaly_scores(
        read_table(spark, data_dir, "steady_snapshots")
    )
    return capacity.incident_coverage(
        scores, read_table(spark, data_dir, "cluster_incidents")
    )
