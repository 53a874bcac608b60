"""Batch sales reports by region, product, month, payment method and customer value.

Each report takes raw sales and filters them to clean sales. With ``skip_null_ids``, sales with a null ``sale_id``
and the null ``customer_id`` group are excluded from counts, but still contribute to sums and means.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, count, explode, lit, when

from tillwright.functions.columns import ColumnOrName, percent
from tillwright.functions.dates import format_year_month, utc_month
from tillwright.functions.money import finite, finite_mean, money_sum, to_rounded_cents
from tillwright.operators.filters import clean_sales
from tillwright.session import materialize

# Value segment labels, and the minimum spend for the high and medium segments.
HIGH_VALUE = "High Value"
MEDIUM_VALUE = "Medium Value"
LOW_VALUE = "Low Value"
HIGH_SPEND, MEDIUM_SPEND = 5000, 2000

TOP_PRODUCTS = 10

_REPORT_KEYS = ("region", "product_id", "month", "payment_method", "customer_id")

# Grouping sets for the sales analysis, and the sets that use each column. All of them use the amount.
_CELL, _PRODUCT, _CUSTOMER = range(3)
_GROUPING_SETS_BY_COLUMN = {
    "region": [_CELL],
    "month": [_CELL],
    "payment_method": [_CELL],
    "quantity": [_CELL, _PRODUCT],
    "product_id": [_PRODUCT],
    "unit_price": [_PRODUCT],
    "customer_id": [_CUSTOMER],
}


def value_segment(
    spend: ColumnOrName, high: float = HIGH_SPEND, medium: float = MEDIUM_SPEND
) -> Column:
    """Map spend, rounded to cents, to a value segment. Thresholds are inclusive lower bounds."""
    rounded = to_rounded_cents(spend) / 100
    return (
        when(rounded >= high, HIGH_VALUE)
        .when(rounded >= medium, MEDIUM_VALUE)
        .otherwise(LOW_VALUE)
    )


def revenue_sort_order(revenue_column: str, tiebreak_column: str) -> list[Column]:
    """Return the sort order for rankings: revenue rounded to cents descending, then the tiebreaker ascending."""
    return [to_rounded_cents(revenue_column).desc(), asc(tiebreak_column)]


def region_summary(sales: DataFrame, skip_null_ids: bool = False) -> DataFrame:
    """Aggregate orders, revenue, average order value and quantity per region, highest revenue first."""
    return _region_report(_aggregate_sales(sales, "region", skip_null_ids))


def product_summary(sales: DataFrame, skip_null_ids: bool = False) -> DataFrame:
    """Aggregate orders, quantity, revenue and unit price range per product, including those not in the catalogue."""
    return _product_report(_aggregate_sales(sales, "product_id", skip_null_ids))


def top_products(
    sales: DataFrame, n: int = TOP_PRODUCTS, skip_null_ids: bool = False
) -> DataFrame:
    """Return the top ``n`` rows of :func:`product_summary` by revenue."""
    return _top_product_report(_aggregate_sales(sales, "product_id", skip_null_ids), n)


def monthly_summary(sales: DataFrame, skip_null_ids: bool = False) -> DataFrame:
    """Aggregate orders, revenue, average order value and quantity per UTC month, sorted by month with nulls first."""
    return _month_report(_aggregate_sales(sales, "month", skip_null_ids))


def payment_mix(
    sales: DataFrame, denominator: int | None = None, skip_null_ids: bool = False
) -> DataFrame:
    """Aggregate transactions and revenue per payment method, with its share of all transactions or of ``denominator``."""
    return _payment_report(
        _aggregate_sales(sales, "payment_method", skip_null_ids), denominator
    )


def customer_summary(sales: DataFrame, skip_null_ids: bool = False) -> DataFrame:
    """Aggregate orders, spend, and average and maximum order value per customer."""
    return _aggregate_sales(sales, "customer_id", skip_null_ids).select(
        "customer_id",
        col("orders").alias("order_frequency"),
        col("revenue").alias("total_spent"),
        col("mean_amount").alias("avg_order_value"),
        col("max_amount").alias("max_order_value"),
    )


def customer_segments(
    sales: DataFrame,
    high: float = HIGH_SPEND,
    medium: float = MEDIUM_SPEND,
    skip_null_ids: bool = False,
) -> DataFrame:
    """Return :func:`customer_summary` with each customer's value segment."""
    summary = customer_summary(sales, skip_null_ids)
    return summary.withColumn(
        "customer_segment", value_segment("total_spent", high, medium)
    )


def segment_summary(
    sales: DataFrame,
    high: float = HIGH_SPEND,
    medium: float = MEDIUM_SPEND,
    skip_null_ids: bool = False,
) -> DataFrame:
    """Aggregate customer count, average customer value and revenue per value segment."""
    return _segment_report(
        _aggregate_sales(sales, "customer_id", skip_null_ids),
        high,
        medium,
        skip_null_ids,
    )


def analysis_reports(sales: DataFrame) -> dict[str, DataFrame]:
    """Build the five sales analysis reports, keyed by output folder name, from a single scan of the sales.

    Sales are aggregated by product, by customer, and by (region, month, payment method) cell. The last grouping
    has low cardinality, and three of the reports are rolled up from it.
    """
    level = col("level")
    exploded = _prepare_sales(sales).withColumn(
        "level", explode(lit([_CELL, _PRODUCT, _CUSTOMER]))
    )
    masked = exploded.withColumns(
        {
            name: when(level.isin(levels), col(name))
            for name, levels in _GROUPING_SETS_BY_COLUMN.items()
        }
    )
    metrics = masked.groupBy(level, *_REPORT_KEYS).agg(*_report_metrics())
    totals = materialize(metrics.drop("customer_id", "mean_amount", "max_amount"))

    def roll_up_by(key: str) -> DataFrame:
        sums = [
            F.sum("orders").alias("orders"),
            money_sum("revenue").alias("revenue"),
            F.sum("units").alias("units"),
        ]
        aggregated = totals.filter(level == _CELL).groupBy(key).agg(*sums)
        return aggregated.withColumn("mean_amount", col("revenue") / col("orders"))

    return {
        "sales_by_region": _region_report(roll_up_by("region")),
        "top_products": _top_product_report(totals.filter(level == _PRODUCT)),
        "monthly_trends": _month_report(roll_up_by("month")),
        "payment_analysis": _payment_report(roll_up_by("payment_method")),
        "customer_segments": _segment_report(totals.filter(level == _CUSTOMER)),
    }


def _prepare_sales(sales: DataFrame) -> DataFrame:
    return clean_sales(sales).withColumn("month", utc_month("date"))


def _report_metrics(skip_null_ids: bool = False) -> list[Column]:
    """Return the aggregate expressions for all reports. Spark prunes unused aggregates and their input columns."""
    return [
        count("sale_id" if skip_null_ids else "*").alias("orders"),
        money_sum("total_amount").alias("revenue"),
        (money_sum("total_amount") / count("*")).alias("mean_amount"),
        F.max("total_amount").alias("max_amount"),
        F.sum("quantity").alias("units"),
        finite_mean("unit_price").alias("avg_unit_price"),
        F.min(finite("unit_price")).alias("min_price"),
        F.max(finite("unit_price")).alias("max_price"),
    ]


def _aggregate_sales(sales: DataFrame, key: str, skip_null_ids: bool) -> DataFrame:
    return _prepare_sales(sales).groupBy(key).agg(*_report_metrics(skip_null_ids))


def _region_report(totals: DataFrame) -> DataFrame:
    return totals.select(
        "region",
        col("orders").alias("total_orders"),
        col("revenue").alias("total_revenue"),
        col("mean_amount").alias("avg_order_value"),
        col("units").alias("total_quantity"),
    ).orderBy(revenue_sort_order("total_revenue", "region"))


def _product_report(totals: DataFrame) -> DataFrame:
    return totals.select(
        "product_id",
        col("orders").alias("order_count"),
        col("units").alias("total_quantity_sold"),
        col("revenue").alias("total_revenue"),
        "avg_unit_price",
        "min_price",
        "max_price",
    )


def _top_product_report(totals: DataFrame, n: int = TOP_PRODUCTS) -> DataFrame:
    return (
        _product_report(totals)
        .orderBy(revenue_sort_order("total_revenue", "product_id"))
        .limit(n)
    )


def _month_report(totals: DataFrame) -> DataFrame:
    return totals.select(
        format_year_month("month").alias("year_month"),
        col("orders").alias("monthly_orders"),
        col("revenue").alias("monthly_revenue"),
        col("mean_amount").alias("avg_monthly_order"),
        col("units").alias("monthly_quantity"),
    ).orderBy("year_month")


def _payment_report(totals: DataFrame, denominator: int | None = None) -> DataFrame:
    total_transactions = (
        F.sum("orders").over(Window.partitionBy())
        if denominator is None
        else lit(denominator)
    )
    return totals.select(
        "payment_method",
        col("orders").alias("transaction_count"),
        col("revenue").alias("total_revenue"),
        col("mean_amount").alias("avg_transaction_amount"),
        percent("orders", total_transactions).alias("percentage"),
    )


def _segment_report(
    totals: DataFrame,
    high: float = HIGH_SPEND,
    medium: float = MEDIUM_SPEND,
    skip_null_ids: bool = False,
) -> DataFrame:
    return totals.groupBy(value_segment("revenue", high, medium).alias("segment")).agg(
        count("customer_id" if skip_null_ids else "*").alias("customer_count"),
        finite_mean("revenue").alias("avg_customer_value"),
        money_sum("revenue").alias("segment_revenue"),
    )
