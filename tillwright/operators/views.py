"""Two analytic views over all sales, regardless of status or amount.

They are defined as SQL text because Spark re-resolves SQL views on every query, so they pick up files added
after registration. A view created from a DataFrame would keep the file listing from when it was created.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillwright.functions.dates import utc_month_sql
from tillwright.functions.money import to_cents_sql

MONTHLY_SALES_SUMMARY = f"""
SELECT year(first_day) AS year,
       month(first_day) AS month,
       region,
       coalesce(sum(amount_cents) / 100, 0) AS total_sales,
       coalesce(sum(quantity), 0) AS total_quantity,
       avg(amount_cents) / 100 AS avg_sale_amount,
       count(DISTINCT customer_id) AS unique_customers_count
FROM (
    SELECT {utc_month_sql("date")} AS first_day, region, customer_id, quantity,
           {to_cents_sql("total_amount")} AS amount_cents
    FROM {{sales}}
)
GROUP BY first_day, region
ORDER BY year, month, region
"""

# Pre-aggregate sales so the join sees one row per product, regardless of data skew.
PRODUCT_PERFORMANCE = f"""
SELECT product_id, name AS product_name, category, total_quantity_sold, total_revenue, avg_price, total_orders
FROM (
    SELECT product_id,
           coalesce(sum(quantity), 0) AS total_quantity_sold,
           coalesce(sum({to_cents_sql("total_amount")}) / 100, 0) AS total_revenue,
           avg({to_cents_sql("unit_price")}) / 100 AS avg_price,
           count(*) AS total_orders
    FROM {{sales}}
    GROUP BY product_id
)
JOIN {{products}} USING (product_id)
ORDER BY total_revenue DESC, product_id
"""

VIEWS = {
    "monthly_sales_summary": MONTHLY_SALES_SUMMARY,
    "product_performance": PRODUCT_PERFORMANCE,
}


def monthly_sales_summary(sales: DataFrame) -> DataFrame:
    """Aggregate revenue, quantity, average sale amount and exact distinct customers per UTC month and region."""
    return sales.sparkSession.sql(MONTHLY_SALES_SUMMARY, sales=sales)


def product_performance(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Aggregate quantity, revenue, average price and orders for each catalogue product with sales."""
    return sales.sparkSession.sql(PRODUCT_PERFORMANCE, sales=sales, products=products)


def parquet_relation(path: str) -> str:
    """Return the SQL identifier for querying the Parquet files at ``path`` directly."""
    return f"parquet.`{path.replace('`', '``')}`"


def register_view(
    spark: SparkSession,
    name: str,
    sales_table: str,
    products_table: str,
    database: str | None = None,
) -> str:
    """Create or replace one of :data:`VIEWS` over the given tables, and return the name to query.

    The view is temporary unless ``database`` is given, in which case it is persisted in the Spark catalog.
    """
    view_type, full_name = (
        ("VIEW", f"{database}.{name}") if database else ("TEMPORARY VIEW", name)
    )
    spark.sql(
        f"CREATE OR REPLACE {view_type} {full_name} AS {VIEWS[name].format(sales=sales_table, products=products_table)}"
    )
    return full_name


def register_views(
    spark: SparkSession,
    sales_table: str,
    products_table: str,
    database: str | None = None,
) -> list[str]:
    """Register all of :data:`VIEWS` with :func:`register_view`."""
    return [
        register_view(spark, name, sales_table, products_table, database)
        for name in VIEWS
    ]
