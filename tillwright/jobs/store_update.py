"""Apply a period's product updates, new customers and sale corrections to a store."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, format_string, lit, when

from tillwright.jobs.loads import load_customers
from tillwright.jobs.updates import (
    update_total_purchases,
    upsert_products,
    upsert_sales,
)
from tillwright.operators.joins import stack
from tillwright.sources.store import STORE_TABLES, SalesStore


def update_store(
    store: SalesStore, products: DataFrame, customers: DataFrame, sales: DataFrame
) -> None:
    """Upsert products, load new customers, upsert sales, and recompute each customer's total purchases.

    Rejected rows are quarantined, and published views reflect the changes automatically. Each step is atomic and
    idempotent, so an interrupted run leaves every table readable and the next run completes the update.
    """
    if missing := [
        name for name in STORE_TABLES if store.table(name).location() is None
    ]:
        raise FileNotFoundError(
            f"{store.path} is not a store: it lacks {', '.join(missing)}"
        )

    def get_write_targets(name: str) -> tuple:
        return store.table(name), store.rejects_path(name)

    upsert_products(
        products,
        *get_write_targets("product_data"),
        store.constraints("product_data").rules,
    )
    load_customers(
        customers,
        *get_write_targets("customer_data"),
        store.constraints("customer_data"),
    )
    upsert_sales(
        sales, *get_write_targets("sales_data"), store.constraints("sales_data").rules
    )
    update_total_purchases(
        store.table("customer_data"), store.table("sales_data").read()
    )


def get_store_metrics(store: SalesStore, database: str | None = None) -> DataFrame:
    """Return key metrics from the store's two published views and its customer table as one DataFrame."""

    def read_view(name: str) -> DataFrame:
        return store.spark.table(f"{database}.{name}" if database else name)

    def read_table(name: str) -> DataFrame:
        return store.table(name).read()

    year_month = when(
        col("year").isNotNull(), format_string("%04d-%02d", "year", "month")
    )
    null_members = lit(None).cast("bigint")
    objects = {
        "monthly_sales_summary": (
            read_view,
            [year_month, "region", "total_sales", "unique_customers_count"],
        ),
        "product_performance": (
            read_view,
            ["product_id", "category", "total_revenue", "total_orders"],
        ),
        "customer_data": (
            read_table,
            ["customer_id", "email", "total_purchases", null_members],
        ),
    }
    return stack(
        read(name)
        .select(lit(name), *columns)
        .toDF("object_name", "label", "detail", "amount", "members")
        for name, (read, columns) in objects.items()
    )
