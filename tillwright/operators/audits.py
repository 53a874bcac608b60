"""Audits of the stored sales: duplicates, orphaned references, incorrect amounts and revenue reconciliation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_first, col, count, count_if, lit, when

from tillwright.functions.columns import null_as_zero
from tillwright.functions.dates import format_year_month, utc_month
from tillwright.functions.money import HALF_CENT, finite, money_sum, to_rounded_cents
from tillwright.operators.filters import clean_sales, is_clean, is_completed
from tillwright.operators.joins import join_many_to_one, null_safe_join, stack
from tillwright.operators.ordered import with_preceding_aggregates
from tillwright.operators.quality import duplicate_key_values
from tillwright.session import checkpoint_dataframe, materialize


def deduplicate_sales(sales: DataFrame) -> DataFrame:
    """Remove exact duplicates, adding each sale's number of ``copies`` and whether a different row shares its id.

    All conflicting versions are kept, since there is no way to tell which is correct. Sales with a unique id
    bypass the full-row comparison.
    """
    duplicate_ids = materialize(duplicate_key_values(sales)).withColumn(
        "_repeated", lit(True)
    )
    flagged = join_many_to_one(sales, duplicate_ids, ["sale_id"], "left")
    has_unique_id = col("sale_id").isNotNull() & col("_repeated").isNull()
    unique_sales = flagged.filter(has_unique_id).select(
        *sales.columns, lit(1).alias("copies"), lit(False).alias("id_conflict")
    )

    deduplicated = checkpoint_dataframe(
        flagged.filter(~has_unique_id)
        .groupBy(*sales.columns)
        .agg(count("*").alias("copies"))
    )
    conflicts = deduplicated.groupBy("sale_id").agg(
        (count("sale_id") > 1).alias("id_conflict")
    )
    return unique_sales.unionByName(
        null_safe_join(deduplicated, conflicts, ["sale_id"])
    )


def orphan_references(
    sales: DataFrame, products: DataFrame, customers: DataFrame
) -> DataFrame:
    """Return product and customer ids missing from their dimension tables, with the affected sales and revenue."""

    def find_orphans(key: str, dimension: DataFrame) -> DataFrame:
        sales_by_key = (
            sales.filter(col(key).isNotNull())
            .groupBy(col(key).alias("key_value"))
            .agg(
                count("*").alias("sale_count"),
                null_as_zero(money_sum("total_amount")).alias("revenue"),
                F.max("date").alias("last_date"),
            )
        )
        unmatched = sales_by_key.join(
            dimension.select(col(key).alias("key_value")), "key_value", "left_anti"
        )
        return unmatched.select(lit(key).alias("key_name"), "*")

    return stack(
        [find_orphans("product_id", products), find_orphans("customer_id", customers)]
    )


def amount_mismatches(sales: DataFrame, tolerance: float = HALF_CENT) -> DataFrame:
    """Return sales whose amount differs from quantity times unit price by more than ``tolerance``."""
    with_expected = sales.withColumn(
        "expected_amount", col("quantity") * finite("unit_price")
    )
    return with_expected.filter(
        F.abs(finite("total_amount") - col("expected_amount")) > tolerance
    )


def amount_outliers(sales: DataFrame, iqr_multiplier: float = 3.0) -> DataFrame:
    """Return clean sales more than ``iqr_multiplier`` interquartile ranges outside their product's exact quartiles.

    Quartiles are computed from a histogram of amounts in cents, which avoids sorting a high-volume product's sales.
    """
    with_cents = clean_sales(sales, "product_id").withColumn(
        "_cents", to_rounded_cents("total_amount")
    )
    histogram = with_cents.groupBy("product_id", "_cents").agg(
        count("*").alias("sales")
    )
    # Each product's total row sorts first, so the total can be forward-filled onto its histogram rows.
    totals = histogram.groupBy("product_id").agg(F.sum("sales").alias("total"))
    cumulative = with_preceding_aggregates(
        histogram.unionByName(totals, allowMissingColumns=True),
        ["product_id"],
        [asc_nulls_first("_cents")],
        totals={"cheaper": col("sales")},
        latest={"n": col("total")},
    )

    def quartile(number: int) -> Column:
        return F.min(
            when(
                (col("cheaper") + col("sales")) * 4 >= col("n") * number, col("_cents")
            )
        )

    quartiles = materialize(
        cumulative.groupBy("product_id").agg(
            quartile(1).alias("q1"), quartile(3).alias("q3")
        )
    )
    q1, q3 = col("q1"), col("q3")
    is_inlier = col("_cents").between(
        q1 - (q3 - q1) * iqr_multiplier, q3 + (q3 - q1) * iqr_multiplier
    )
    outliers = join_many_to_one(with_cents, quartiles, ["product_id"]).filter(
        ~is_inlier
    )
    return outliers.select(
        *sales.columns, (q1 / 100).alias("q1"), (q3 / 100).alias("q3")
    )


def revenue_reconciliation(sales: DataFrame) -> DataFrame:
    """Return monthly orders and revenue under the filters used by the views, the dashboard and the batch reports."""
    filters = {"all": lit(True), "completed": is_completed(), "clean": is_clean()}
    orders = [
        count_if(condition).alias(f"{name}_orders")
        for name, condition in filters.items()
    ]
    revenue = [
        null_as_zero(money_sum("total_amount", condition)).alias(f"{name}_revenue")
        for name, condition in filters.items()
    ]
    monthly_totals = sales.groupBy(utc_month("date").alias("year_month")).agg(
        *orders, *revenue
    )
    return monthly_totals.withColumn("year_month", format_year_month("year_month"))
