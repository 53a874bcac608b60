"""Plans for the batch reports, views and dashboard."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillwright.jobs.dashboard_export import export_dashboard
from tillwright.jobs.sales_analysis import run_sales_analysis
from tillwright.operators import dashboard, filters, joins, paging, reports, views
from tillwright.session import new_scratch_path
from tillwright.sources.collections import read_table, table_path


def sales_analysis_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the five sales reports and read their lines back."""
    return run_sales_analysis(
        spark,
        table_path(data_dir, "sales_data"),
        new_scratch_path(spark, "sales-analysis"),
    )


def dashboard_export_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the dashboard's three sales datasets and read their records back."""
    return export_dashboard(
        spark, table_path(data_dir, "sales_data"), new_scratch_path(spark, "dashboard")
    )


def completed_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the completed sales used by the dashboard, flagging those also used by the batch reports."""
    return filters.mark_clean(
        filters.completed_sales(read_table(spark, data_dir, "sales_data"))
    )


def clean_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return completed sales with a positive amount, the input to the batch reports."""
    return filters.clean_sales(read_table(spark, data_dir, "sales_data"))


def region_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order count, revenue, average order value and quantity per region."""
    return reports.region_summary(read_table(spark, data_dir, "sales_data"))


def product_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order count, quantity, revenue and selling prices per product."""
    return reports.product_summary(read_table(spark, data_dir, "sales_data"))


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by revenue."""
    return reports.top_products(read_table(spark, data_dir, "sales_data"))


def monthly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order count, revenue, average order value and quantity per month."""
    return reports.monthly_summary(read_table(spark, data_dir, "sales_data"))


def payment_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transaction count, revenue and share of transactions per payment method."""
    return reports.payment_mix(read_table(spark, data_dir, "sales_data"))


def customer_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order count, total spend, and average and maximum order value per customer."""
    return reports.customer_summary(read_table(spark, data_dir, "sales_data"))


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's purchase totals and value segment."""
    return reports.customer_segments(read_table(spark, data_dir, "sales_data"))


def segment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customer count, average value and revenue per value segment."""
    return reports.segment_summary(read_table(spark, data_dir, "sales_data"))


def monthly_sales_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register and query the view of sales and distinct customers per month and region."""
    return _register_and_read_view(spark, data_dir, "monthly_sales_summary")


def product_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register and query the view of quantity, revenue and average price per catalogue product."""
    return _register_and_read_view(spark, data_dir, "product_performance")


def product_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every sale with an array of matching catalogue products."""
    sales = read_table(spark, data_dir, "sales_data")
    products = read_table(spark, data_dir, "product_data")
    return joins.lookup(sales, products, "product_id", "product_id", "product_info")


def unwind(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each sale's matching products into one struct per row, dropping unmatched sales."""
    return joins.unwind(product_lookup(spark, data_dir), "product_info")


def sales_with_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join sales to their product details, dropping unmatched sales."""
    sales = read_table(spark, data_dir, "sales_data")
    products = read_table(spark, data_dir, "product_data")
    return joins.sales_with_products(sales, products)


def sales_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard's regional totals with each region's share."""
    return dashboard.sales_by_region(read_table(spark, data_dir, "sales_data"))


def region_revenue_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each region's revenue share for the dashboard's pie chart."""
    return dashboard.region_revenue_share(read_table(spark, data_dir, "sales_data"))


def monthly_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard's monthly revenue and order counts."""
    return dashboard.monthly_trends(read_table(spark, data_dir, "sales_data"))


def dashboard_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard's four KPIs per cluster."""
    sales = read_table(spark, data_dir, "sales_data")
    snapshots = read_table(spark, data_dir, "cluster_snapshots")
    return dashboard.dashboard_kpis(sales, snapshots)


def sales_page(
    spark: SparkSession, data_dir: str, skip: int = 250, limit: int = 100
) -> DataFrame:
    """Return one page of stored sales with the total row count, page number and page count."""
    return paging.sales_page(read_table(spark, data_dir, "sales_data"), skip, limit)


def page_info(
    spark: SparkSession, data_dir: str, skip: int = 250, limit: int = 100
) -> DataFrame:
    """Return only the pagination metadata: total row count, page number and page count."""
    return paging.page_info(read_table(spark, data_dir, "sales_data"), skip, limit)


def _register_and_read_view(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    sales, products = (
        views.parquet_relation(table_path(data_dir, table))
        for table in ("sales_data", "product_data")
    )
    return spark.table(views.register_view(spark, name, sales, products))
