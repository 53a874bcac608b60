"""Plans that read, write, generate, load and upsert data. Plans that modify a table operate on a copy of it."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit
from pyspark.sql.types import StructType

from tillwright.functions.dates import format_year_month, utc_month
from tillwright.jobs import loads, store_setup, store_update, updates
from tillwright.operators import generate, prices, validation
from tillwright.operators.joins import stack
from tillwright.schemas import (
    CUSTOMERS,
    LONG,
    PRODUCTS,
    SALES,
    STRING,
    TABLE_SCHEMAS,
    build_schema,
)
from tillwright.session import materialize, new_scratch_path
from tillwright.sources import clustered, collections, delimited
from tillwright.sources.collections import read_table, table_path
from tillwright.sources.lookups import Range, lookup_rows
from tillwright.sources.store import STORE_TABLES, STORED_SALES, SalesStore
from tillwright.sources.tables import Table


def store_init_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialize a store from the three source tables and return the row counts of its tables and views."""
    return store_setup.init_store(
        SalesStore(spark, new_scratch_path(spark, "store")),
        _read_store_tables(spark, data_dir),
    )


def sample_data_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Populate a new store with synthetic data matching the stored tables' row counts and return its sales."""
    row_counts = [
        table.count() for table in _read_store_tables(spark, data_dir).values()
    ]
    return store_setup.load_sample_data(
        SalesStore(spark, new_scratch_path(spark, "sample-store")), *row_counts
    )


def store_update_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a store, apply the incoming products, customers and sales, and return its views and customer totals."""
    store = _create_store(spark, data_dir)
    store.publish_views()
    batches = (
        read_table(spark, data_dir, f"incoming_{entity}")
        for entity in ("products", "customers", "sales")
    )
    store_update.update_store(store, *batches)
    return store_update.get_store_metrics(store)


def store_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a store, load the incoming sales, and return the results of seven typical lookups."""
    store = _create_store(spark, data_dir)
    batch = read_table(spark, data_dir, "incoming_sales")
    loads.load_sales(batch, store.table("sales_data"), store.rejects_path("sales_data"))
    lookup_results = {
        "period": lookup_rows(
            store, "sales_data", date=Range(date(2025, 12, 15), date(2026, 1, 15))
        ),
        "customer": lookup_rows(store, "sales_data", customer_id="C0042"),
        "product": lookup_rows(store, "sales_data", product_id="P007"),
        "region": lookup_rows(
            store,
            "sales_data",
            region="West",
            date=Range(date(2025, 1, 1), date(2026, 1, 1)),
        ),
        "price": lookup_rows(
            store, "product_data", category="Garden", price=Range(20, 80)
        ),
        "registered": lookup_rows(
            store,
            "customer_data",
            registration_date=Range(date(2025, 3, 1), date(2025, 4, 1)),
        ),
        "email": lookup_rows(
            store,
            "customer_data",
            email=read_table(spark, data_dir, "incoming_customers")[["email"]],
        ),
    }
    column_types = {
        field.name: field.dataType
        for schema in (SALES, PRODUCTS, CUSTOMERS)
        for field in schema
    }
    combined_schema = build_schema(lookup=STRING, **column_types)
    return stack(
        df.withColumn("lookup", lit(name)).to(combined_schema)
        for name, df in lookup_results.items()
    )


def generate_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate synthetic products matching the stored row count."""
    return generate.generate_products(
        spark, read_table(spark, data_dir, "product_data").count()
    )


def generate_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate synthetic customers matching the stored row count."""
    return generate.generate_customers(
        spark, read_table(spark, data_dir, "customer_data").count()
    )


def generate_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate synthetic sales for the stored products and customers, matching the stored sales row count."""
    products, customers, sales = _read_store_tables(spark, data_dir).values()
    return generate.generate_sales(products, customers, sales.count())


def read_collection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the raw sale documents into typed rows."""
    source = table_path(data_dir, "sale_documents")
    return collections.read_collection(
        spark, source, SALES, envelope=build_schema(message_id=LONG)
    )


def append_collection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bulk-append the stored and then the incoming sales to a new collection without validation, and return it."""
    target = new_scratch_path(spark, "collection")
    for name in ("sales_data", "incoming_sales"):
        collections.append_collection(
            read_table(spark, data_dir, name).select(*SALES.names), target
        )
    return collections.read_collection(spark, target, SALES)


def write_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the price list as sorted CSV and read it back."""
    path = new_scratch_path(spark, "price-list")
    delimited.write_report(
        read_table(spark, data_dir, "product_data").orderBy("category", "product_id"),
        path,
    )
    return delimited.read_report(spark, path, PRODUCTS)


def write_clustered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the sales as a clustered table for fast lookups and summarize it by month and region."""
    sales = read_table(spark, data_dir, "sales_data")
    path = new_scratch_path(spark, "clustered-sales")
    clustered.write_sales(sales, path, clustered.choose_row_group_size(sales.count()))
    summary = (
        clustered.find_sales(spark, path)
        .groupBy(utc_month("date").alias("year_month"), "region")
        .agg(
            count("*").alias("row_count"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            F.sum("quantity").alias("total_quantity"),
        )
    )
    return summary.withColumn("year_month", format_year_month("year_month"))


def load_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the incoming products into the catalogue and return each row's load outcome."""
    batch = read_table(spark, data_dir, "incoming_products")
    return loads.load_products(
        batch,
        _copy_table(spark, data_dir, "product_data"),
        new_scratch_path(spark, "rejects"),
    )


def load_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the incoming customers into the customer table and return each row's load outcome."""
    batch = read_table(spark, data_dir, "incoming_customers")
    return loads.load_customers(
        batch,
        _copy_table(spark, data_dir, "customer_data"),
        new_scratch_path(spark, "rejects"),
    )


def load_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the incoming sales into the sales table and return each row with its load outcome."""
    table = _copy_table(spark, data_dir, "sales_data", STORED_SALES)
    return loads.load_sales(
        read_table(spark, data_dir, "incoming_sales"),
        table,
        new_scratch_path(spark, "rejects"),
    )


def upsert_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the incoming sales into the sales table and return the merged table."""
    batch = read_table(spark, data_dir, "incoming_sales")
    return updates.upsert_sales(
        batch,
        _copy_table(spark, data_dir, "sales_data"),
        new_scratch_path(spark, "rejects"),
    )


def upsert_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the incoming products into the catalogue and return the merged table."""
    batch = read_table(spark, data_dir, "incoming_products")
    return updates.upsert_products(
        batch,
        _copy_table(spark, data_dir, "product_data"),
        new_scratch_path(spark, "rejects"),
    )


def update_total_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute each customer's total purchases from the sales and return the updated table."""
    customers = _copy_table(spark, data_dir, "customer_data")
    return updates.update_total_purchases(
        customers, read_table(spark, data_dir, "sales_data")
    )


def refresh_monthly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the monthly summary, refresh it incrementally with the valid incoming sales, and return it."""
    existing_sales = read_table(spark, data_dir, "sales_data")
    summary = updates.get_or_create_monthly_summary(
        existing_sales, new_scratch_path(spark, "monthly-summary")
    )
    valid_sales = (
        read_table(spark, data_dir, "incoming_sales")
        .filter(validation.is_valid())
        .distinct()
    )
    batch = materialize(valid_sales.select(*SALES.names))
    return updates.refresh_monthly_summary(
        summary, existing_sales.unionByName(batch), batch
    )


def product_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return each product's price history with effective date ranges."""
    products = read_table(spark, data_dir, "product_data")
    product_updates = read_table(spark, data_dir, "incoming_products")
    return updates.update_price_history(
        products, product_updates, new_scratch_path(spark, "price-history")
    )


def sales_price_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each incoming sale's unit price with the list price in effect at the time of sale."""
    products = read_table(spark, data_dir, "product_data")
    product_updates = read_table(spark, data_dir, "incoming_products")
    return prices.sales_price_audit(
        read_table(spark, data_dir, "incoming_sales"),
        prices.price_points(products, product_updates),
    )


def _read_store_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {name: read_table(spark, data_dir, name) for name in STORE_TABLES}


def _create_store(spark: SparkSession, data_dir: str) -> SalesStore:
    store = SalesStore(spark, new_scratch_path(spark, "store"))
    for name, df in _read_store_tables(spark, data_dir).items():
        store.table(name).create(df)
    return store


def _copy_table(
    spark: SparkSession, data_dir: str, name: str, schema: StructType | None = None
) -> Table:
    return Table(
        spark,
        new_scratch_path(spark, name),
        schema or TABLE_SCHEMAS[name],
        copy_of=table_path(data_dir, name),
    )
