"""Product analysis: ABC revenue classification and days of stock cover."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, try_divide, when

from tillwright.functions.columns import null_as_zero
from tillwright.functions.dates import in_date_range
from tillwright.functions.money import money_sum, to_rounded_cents
from tillwright.operators.filters import clean_sales
from tillwright.operators.ordered import with_preceding_aggregates
from tillwright.session import checkpoint_dataframe


def product_abc(sales: DataFrame, a_pct: float = 80, b_pct: float = 95) -> DataFrame:
    """Rank products by clean revenue and assign ABC classes by the cumulative share of higher-ranked products.

    Products are class A until ``a_pct`` percent of revenue is covered, B until ``b_pct``, and C after that.
    """
    revenue = checkpoint_dataframe(
        clean_sales(sales, "product_id")
        .groupBy("product_id")
        .agg(to_rounded_cents(money_sum("total_amount")).alias("cents"))
    )
    totals = {"products_ahead": lit(1), "cents_ahead": col("cents")}
    ranked = with_preceding_aggregates(
        revenue, [], [desc("cents"), "product_id"], totals
    )
    preceding_cents = col("cents_ahead")
    total_cents = col("overall")
    abc_class = (
        when(preceding_cents * 100 < total_cents * a_pct, "A")
        .when(preceding_cents * 100 < total_cents * b_pct, "B")
        .otherwise("C")
    )
    return ranked.withColumn("overall", revenue.agg(F.sum("cents")).scalar()).select(
        "product_id",
        (col("cents") / 100).alias("revenue"),
        (col("products_ahead") + 1).alias("position"),
        (try_divide(preceding_cents + col("cents"), total_cents) * 100).alias(
            "cumulative_pct"
        ),
        abc_class.alias("abc_class"),
    )


def stock_cover(
    products: DataFrame, sales: DataFrame, as_of: date, lookback_days: int = 90
) -> DataFrame:
    """Compute each product's days of stock cover from its sales rate over the ``lookback_days`` before ``as_of``.

    Negative stock is treated as zero. Cover is null if stock is null or no units were sold.
    """
    recent_sales = clean_sales(sales).filter(
        in_date_range("date", as_of - timedelta(lookback_days), as_of)
        & (col("quantity") > 0)
    )
    units_sold = recent_sales.groupBy("product_id").agg(
        F.sum("quantity").alias("units")
    )
    on_hand = when(col("stock") < 0, 0).otherwise(col("stock"))
    return products.join(units_sold, "product_id", "left").select(
        "product_id",
        "stock",
        null_as_zero("units").alias("units_sold"),
        (null_as_zero("units") / lookback_days).alias("daily_units"),
        (on_hand / (col("units") / lookback_days)).alias("days_of_cover"),
    )
