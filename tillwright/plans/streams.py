"""Plans that run each streaming job until it has processed all available data in its source table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillwright.session import new_scratch_path
from tillwright.sources.collections import read_table, table_path
from tillwright.streaming import clusters, documents, sales
from tillwright.streaming.base import StreamJob


def stream_sales_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally compute the dashboard's regional totals from a sales stream."""
    return _run_stream_to_completion(spark, data_dir, sales.SalesByRegion)


def stream_monthly_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally compute the dashboard's monthly trends from a sales stream."""
    return _run_stream_to_completion(spark, data_dir, sales.MonthlyTrends)


def stream_customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally compute each customer's spend and value segment from a sales stream."""
    return _run_stream_to_completion(spark, data_dir, sales.CustomerSegments)


def stream_category_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate incoming sales into hourly revenue per category, dropping redelivered and late rows."""
    return _run_stream_to_completion(
        spark,
        data_dir,
        sales.CategoryHourly,
        read_table(spark, data_dir, "product_data"),
    )


def stream_corrected_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate incoming sales into regional revenue, with corrections superseding earlier versions."""
    return _run_stream_to_completion(spark, data_dir, sales.CorrectedRevenue)


def stream_quality_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count redelivered, incomplete, negative and late incoming sales per day."""
    return _run_stream_to_completion(spark, data_dir, sales.QualityMonitor)


def stream_load_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and load the raw sale documents and return the resulting typed table."""
    return _run_stream_to_completion(spark, data_dir, documents.DocumentLoader)


def stream_cluster_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each cluster's service statuses and overall health from a probe stream."""
    return _run_stream_to_completion(spark, data_dir, clusters.ClusterHealth)


def stream_cluster_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each service's latest valid capacity metrics from a probe stream."""
    return _run_stream_to_completion(spark, data_dir, clusters.ClusterMetrics)


def stream_status_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the log of status transitions for each service."""
    return _run_stream_to_completion(spark, data_dir, clusters.StatusChanges)


def stream_error_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each cluster's probe failure rate over a five-minute sliding window."""
    return _run_stream_to_completion(spark, data_dir, clusters.ErrorRates)


def _run_stream_to_completion(
    spark: SparkSession, data_dir: str, job: type[StreamJob], *arguments: DataFrame
) -> DataFrame:
    return job(spark, new_scratch_path(spark, "stream"), *arguments).catch_up(
        table_path(data_dir, job.source_table)
    )
