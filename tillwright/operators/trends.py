"""Revenue trends by region and product category, computed from clean sales."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    get,
    grouping_id,
    lag,
    lit,
    month,
    struct,
    try_divide,
    unix_date,
    when,
    year,
)

from tillwright.functions.columns import percent
from tillwright.functions.dates import format_year_month, utc_day, utc_month
from tillwright.functions.money import to_cents, money_sum
from tillwright.operators.filters import clean_sales
from tillwright.operators.joins import null_safe_join, with_category
from tillwright.operators.ordered import top_per_key
from tillwright.operators.reports import TOP_PRODUCTS, revenue_sort_order

# Sales cube dimensions, each mapped to the bit it sets in the grouping id (``level``) when rolled up.
CUBE_DIMENSIONS = {"year_month": 4, "region": 2, "category": 1}


def daily_revenue_trend(sales: DataFrame) -> DataFrame:
    """Compute revenue per region and UTC day, with a seven-calendar-day moving average and a year-to-date total.

    The windows run on daily aggregates, so their size is bounded by the number of days rather than sales volume.
    """
    daily_revenue = (
        clean_sales(sales, "date")
        .groupBy("region", utc_day("date").alias("day"))
        .agg(
            count("*").alias("order_count"), money_sum("total_amount").alias("revenue")
        )
    )
    week_window = (
        Window.partitionBy("region")
        .orderBy(unix_date("day"))
        .rangeBetween(-6, Window.currentRow)
    )
    ytd_window = Window.partitionBy("region", year("day")).orderBy("day")
    total_cents = F.sum(to_cents("revenue"))
    return daily_revenue.withColumn(
        "avg_7_days", total_cents.over(week_window) / 700
    ).withColumn("year_to_date", total_cents.over(ytd_window) / 100)


def category_growth(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Compute monthly revenue per category, with month-over-month and year-over-year ratios.

    A ratio is null if the category had no sales in the exact comparison month.
    """
    monthly_revenue = (
        with_category(clean_sales(sales, "date"), products)
        .groupBy("category", utc_month("date").alias("month"))
        .agg(money_sum("total_amount").alias("revenue"))
    )
    month_window = Window.partitionBy("category").orderBy(
        year("month") * 12 + month("month")
    )

    def growth_ratio(months_back: int) -> Column:
        return try_divide(
            "revenue",
            F.max("revenue").over(
                month_window.rangeBetween(-months_back, -months_back)
            ),
        )

    return monthly_revenue.select(
        "category",
        format_year_month("month").alias("year_month"),
        "revenue",
        growth_ratio(1).alias("month_ratio"),
        growth_ratio(12).alias("year_ratio"),
    )


def sales_cube(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Aggregate orders, revenue and exact distinct customers by month, region and category, with all subtotals.

    ``level`` is the grouping id, which distinguishes a subtotal from a null dimension value. It is a bitmask of the
    rolled-up dimensions: 4 for month, 2 for region and 1 for category.
    """
    purchases = (
        with_category(clean_sales(sales), products)
        .withColumn("year_month", utc_month("date"))
        .groupBy(*CUBE_DIMENSIONS, "customer_id")
        .agg(count("*").alias("orders"), money_sum("total_amount").alias("spend"))
    )
    flag_columns = [f"first_{level}" for level in range(2 ** len(CUBE_DIMENSIONS))]
    cells = (
        _flag_first_occurrences(purchases)
        .groupBy(*CUBE_DIMENSIONS)
        .agg(
            F.sum("orders").alias("orders"),
            money_sum("spend").alias("spend"),
            *[
                count(when(col(flag), col("customer_id"))).alias(flag)
                for flag in flag_columns
            ],
        )
    )
    cube = cells.cube(*CUBE_DIMENSIONS).agg(
        grouping_id().cast("int").alias("level"),
        F.sum("orders").alias("order_count"),
        money_sum("spend").alias("revenue"),
        array(*map(F.sum, flag_columns)).alias("customers"),
    )
    return cube.withColumn("year_month", format_year_month("year_month")).select(
        "level",
        *CUBE_DIMENSIONS,
        "order_count",
        "revenue",
        get("customers", "level").alias("customer_count"),
    )


def _flag_first_occurrences(purchases: DataFrame) -> DataFrame:
    """Add ``first_<level>`` flags, each true on one row per customer in each group of that grouping set.

    Unlike distinct counts, the flags are additive, which avoids expanding the rows eight times. A customer has at most
    one row per cube cell, and three sort orders of those rows suffice to make the groups of every level contiguous.
    """

    def flag_column_name(*group_by: str) -> str:
        return f"first_{sum(bit for dimension, bit in CUBE_DIMENSIONS.items() if dimension not in group_by)}"

    dimensions = list(CUBE_DIMENSIONS)
    flagged = purchases.withColumn(flag_column_name(*dimensions), lit(True))
    previous = col("previous")
    for outer, inner in zip(dimensions, dimensions[1:] + dimensions[:1]):
        window = Window.partitionBy("customer_id").orderBy(outer, inner)
        is_new_outer = previous.isNull() | ~previous[outer].eqNullSafe(col(outer))
        is_new_inner = is_new_outer | ~previous[inner].eqNullSafe(col(inner))
        flagged = flagged.withColumn(
            "previous", lag(struct(outer, inner)).over(window)
        ).withColumns(
            {
                flag_column_name(): previous.isNull(),
                flag_column_name(outer): is_new_outer,
                flag_column_name(outer, inner): is_new_inner,
            }
        )
    return flagged


def top_products_by_region_month(
    sales: DataFrame, products: DataFrame, n: int = TOP_PRODUCTS
) -> DataFrame:
    """Return the top ``n`` products by revenue per region and month, with their share of that group's revenue."""
    group_keys = ["region", "month"]
    revenue = (
        clean_sales(sales, "product_id", "date")
        .groupBy("region", utc_month("date").alias("month"), "product_id")
        .agg(money_sum("total_amount").alias("revenue"))
    )
    totals = revenue.groupBy(*group_keys).agg(
        money_sum("revenue").alias("market_revenue")
    )
    top_products = top_per_key(
        revenue, group_keys, revenue_sort_order("revenue", "product_id"), n, "position"
    )
    return (
        null_safe_join(top_products, totals, group_keys)
        .join(products.select("product_id", "name"), "product_id", "left")
        .select(
            "region",
            format_year_month("month").alias("year_month"),
            "position",
            "product_id",
            col("name").alias("product_name"),
            "revenue",
            percent("revenue", "market_revenue").alias("share_pct"),
        )
    )
