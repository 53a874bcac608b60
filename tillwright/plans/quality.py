"""Data quality checks and audits for stored tables and incoming data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillwright.jobs.quality_check import run_quality_check
from tillwright.jobs.updates import write_deduplicated_sales
from tillwright.operators import audits, quality, uniqueness, validation
from tillwright.operators.joins import stack
from tillwright.schemas import SALES
from tillwright.session import new_scratch_path
from tillwright.sources.collections import read_table, table_path
from tillwright.sources.store import DEFAULT_CONSTRAINTS, STORE_TABLES


def quality_check_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run quality checks on the stored sales, write the completeness report, and return all metrics."""
    return run_quality_check(
        spark,
        table_path(data_dir, "sales_data"),
        new_scratch_path(spark, "quality-check"),
    )


def suspect_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales with unexpected null or negative values."""
    return quality.suspect_rows(read_table(spark, data_dir, "sales_data"))


def null_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales with a null ID, quantity or amount."""
    return quality.null_rows(read_table(spark, data_dir, "sales_data"))


def negative_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales with a negative amount or quantity."""
    return quality.negative_rows(read_table(spark, data_dir, "sales_data"))


def null_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sales with a null ID, quantity or amount."""
    return quality.null_count(read_table(spark, data_dir, "sales_data"))


def negative_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sales with a negative amount or quantity."""
    return quality.negative_count(read_table(spark, data_dir, "sales_data"))


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate sale IDs with their row counts and distinct version counts."""
    return quality.duplicate_keys(read_table(spark, data_dir, "sales_data"))


def duplicate_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sale IDs that occur more than once."""
    return quality.duplicate_count(read_table(spark, data_dir, "sales_data"))


def record_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total and completed sales."""
    return quality.record_counts(read_table(spark, data_dir, "sales_data"))


def quantity_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum, maximum and mean quantity."""
    return quality.quantity_stats(read_table(spark, data_dir, "sales_data"))


def amount_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum, maximum and mean amount."""
    return quality.amount_stats(read_table(spark, data_dir, "sales_data"))


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the sales row count and the completeness of sale ID and amount."""
    return quality.quality_report(read_table(spark, data_dir, "sales_data"))


def table_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row counts for the product, customer and sales tables."""
    return quality.table_counts(
        {name: read_table(spark, data_dir, name) for name in STORE_TABLES}
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the completeness, cardinality and skew of every column in the three stored tables."""
    return quality.column_profile(
        {name: read_table(spark, data_dir, name) for name in STORE_TABLES}
    )


def validate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every stored sale with its validation rule violations."""
    return validation.validate_rows(read_table(spark, data_dir, "sales_data"))


def validate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing fields, type mismatches and out-of-range values for each raw sale document."""
    validation_schema = StructType(
        [SALES[rule.field] for rule in validation.SALE_RULES]
    )
    validated_df = validation.validate_documents(
        read_table(spark, data_dir, "sale_documents"), schema=validation_schema
    )
    return validated_df.select("message_id", "violations").distinct()


def unique_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return incoming product IDs, customer IDs and emails that are duplicated in the batch or already stored."""
    return stack(
        uniqueness.unique_violations(
            read_table(spark, data_dir, source_table),
            DEFAULT_CONSTRAINTS[target_table].unique_keys,
            read_table(spark, data_dir, target_table),
        )
        for source_table, target_table in {
            "incoming_products": "product_data",
            "incoming_customers": "customer_data",
        }.items()
    )


def deduplicate_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write deduplicated sales to a new table, flagging IDs that still have conflicting versions."""
    return write_deduplicated_sales(
        read_table(spark, data_dir, "sales_data"),
        new_scratch_path(spark, "distinct-sales"),
    )


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product and customer IDs referenced by sales but missing from their dimension tables."""
    products, customers, sales = (
        read_table(spark, data_dir, name) for name in STORE_TABLES
    )
    return audits.orphan_references(sales, products, customers)


def amount_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales whose amount does not match quantity times unit price."""
    return audits.amount_mismatches(read_table(spark, data_dir, "sales_data"))


def amount_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales whose amount is an outlier for their product."""
    return audits.amount_outliers(read_table(spark, data_dir, "sales_data"))


def revenue_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile monthly order counts and revenue across the views, the dashboard and the batch reports."""
    return audits.revenue_reconciliation(read_table(spark, data_dir, "sales_data"))
