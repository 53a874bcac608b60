"""Queries for trends, customer and product analysis, approximate aggregations and ML models."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillwright.models import customer_clusters as clusters
from tillwright.models import demand, recommendations, repeat_purchase
from tillwright.operators import baskets, customers, products, sketches, trends
from tillwright.session import new_scratch_path
from tillwright.sources.collections import read_table
from tillwright.sources.tables import Table

# The as-of date for customer and stock metrics, and the earlier cutoff date for model training data.
AS_OF = date(2026, 1, 1)
CUTOFF = date(2025, 10, 1)


def sales_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate orders, revenue and customers by month, region and category, with all subtotals."""
    return trends.sales_cube(*_read_sales_and_products(spark, data_dir))


def top_products_by_region_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by revenue per region and month."""
    return trends.top_products_by_region_month(
        *_read_sales_and_products(spark, data_dir)
    )


def daily_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily revenue per region, with a seven-day moving average and a year-to-date total."""
    return trends.daily_revenue_trend(read_table(spark, data_dir, "sales_data"))


def category_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly revenue per category, with month-over-month and year-over-year ratios."""
    return trends.category_growth(*_read_sales_and_products(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the customers in each monthly registration cohort who purchase in each subsequent month."""
    registered_customers = read_table(spark, data_dir, "customer_data")
    sales = read_table(spark, data_dir, "sales_data")
    return customers.cohort_retention(registered_customers, sales)


def customer_rfm(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Score each customer from 1 to 5 on recency, frequency and monetary value (RFM)."""
    return customers.customer_rfm(read_table(spark, data_dir, "sales_data"), as_of)


def segment_migration(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Report customer transitions between value segments over the last two full years."""
    return customers.segment_migration(
        read_table(spark, data_dir, "sales_data"), as_of.year - 2, as_of.year - 1
    )


def customer_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group stored and incoming customer ids that are linked by shared emails."""
    stored = read_table(spark, data_dir, "customer_data")
    incoming = read_table(spark, data_dir, "incoming_customers")
    return customers.customer_identity_groups(stored, incoming)


def product_abc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all products by revenue and assign each an ABC class."""
    return products.product_abc(read_table(spark, data_dir, "sales_data"))


def stock_cover(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Compute each product's days of stock cover at its recent sales rate."""
    sales, catalogue = _read_sales_and_products(spark, data_dir)
    return products.stock_cover(catalogue, sales, as_of)


def basket_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of products that are bought together, with confidence and lift."""
    return baskets.basket_pairs(read_table(spark, data_dir, "sales_data"))


def frequent_product_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of three to five products bought in the same basket."""
    return baskets.frequent_product_sets(read_table(spark, data_dir, "sales_data"))


def approx_unique_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a customer sketch per month and region, and estimate distinct customers from the stored sketches."""
    customer_sketches = sketches.customer_sketches(
        read_table(spark, data_dir, "sales_data")
    )
    sketch_table = Table(
        spark, new_scratch_path(spark, "customer-sketches"), customer_sketches.schema
    )
    sketch_table.append(customer_sketches)
    return sketches.unique_customer_rollups(sketch_table.read())


def approx_amount_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of sale amounts per month and region."""
    return sketches.approx_amount_percentiles(read_table(spark, data_dir, "sales_data"))


def approx_best_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which products account for at least one percent of a month's orders."""
    return sketches.approx_best_sellers(read_table(spark, data_dir, "sales_data"))


def customer_clusters(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Cluster customers into five groups by recency, frequency and spend."""
    return clusters.customer_clusters(read_table(spark, data_dir, "sales_data"), as_of)


def repeat_purchase_scores(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Predict each customer's probability of a repeat purchase within 90 days, alongside the actual outcome."""
    return repeat_purchase.repeat_purchase_scores(
        read_table(spark, data_dir, "sales_data"), cutoff
    )


def product_recommendations(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Recommend five new products to each customer."""
    return recommendations.product_recommendations(
        *_read_sales_and_products(spark, data_dir), cutoff
    )


def demand_forecast(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Forecast four weeks of demand per product, alongside actual sales."""
    return demand.demand_forecast(*_read_sales_and_products(spark, data_dir), cutoff)


def _read_sales_and_products(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "sales_data"), read_table(
        spark, data_dir, "product_data"
    )
