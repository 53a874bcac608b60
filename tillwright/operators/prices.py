"""Catalogue price history and point-in-time price lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    explode,
    lit,
    max_by,
    when,
    zeroifnull,
)

from tillwright.functions.money import HALF_CENT, finite, is_finite
from tillwright.operators.joins import join_many_to_one
from tillwright.operators.ordered import with_preceding_aggregates


def price_points(products: DataFrame, updates: DataFrame) -> DataFrame:
    """Union all finite catalogue prices and price updates. The initial catalogue price has a null timestamp."""
    initial_prices = products.select("product_id", "price")
    price_updates = updates.select("product_id", "price", "received_at", "row_id")
    prices = initial_prices.unionByName(price_updates, allowMissingColumns=True)
    return prices.filter(col("product_id").isNotNull() & is_finite("price"))


def _deduplicate_price_points(prices: DataFrame) -> DataFrame:
    """Keep the last received price (highest ``row_id``) for each product and timestamp."""
    return prices.groupBy("product_id", col("received_at").alias("since")).agg(
        max_by("price", zeroifnull("row_id")).alias("price")
    )


def price_history(prices: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history from :func:`price_points`, with one version per period of unchanged price.

    ``valid_from`` is null for the initial catalogue price. ``valid_to`` is exclusive, and null for the current version.
    """
    lagged = with_preceding_aggregates(
        _deduplicate_price_points(prices),
        ["product_id"],
        ["since"],
        latest={"previous": col("price")},
    )
    changes = lagged.filter(~col("price").eqNullSafe(col("previous")))
    versions = with_preceding_aggregates(
        changes, ["product_id"], ["since"], totals={"earlier": lit(1)}
    )

    # Each price change opens a new version and closes the previous one.
    is_start = col("opens")
    boundaries = versions.withColumn("opens", explode(lit([True, False])))
    version = (col("earlier") + is_start.cast("int")).cast("int").alias("version")
    periods = boundaries.groupBy("product_id", version).agg(
        F.max(when(is_start, col("price"))).alias("price"),
        F.max(when(is_start, col("since"))).alias("valid_from"),
        F.max(when(~is_start, col("since"))).alias("valid_to"),
    )
    return periods.filter(col("version") > 0)


def with_list_price(sales: DataFrame, prices: DataFrame) -> DataFrame:
    """Add the product's ``list_price`` as of each sale, or null if no price was in effect or the sale has no date.

    The as-of join unions sales and prices into one timeline, avoiding a many-to-many join for high-volume products.
    """
    sale_times = (
        sales.select("product_id", col("date").alias("since")).dropna().distinct()
    )
    timeline = _deduplicate_price_points(prices).unionByName(
        sale_times, allowMissingColumns=True
    )
    order_by = ["since", asc_nulls_last("price")]
    forward_filled = with_preceding_aggregates(
        timeline, ["product_id"], order_by, latest={"list_price": col("price")}
    )
    as_of_prices = forward_filled.filter(col("price").isNull()).select(
        "product_id", col("since").alias("date"), "list_price"
    )
    return join_many_to_one(sales, as_of_prices, ["product_id", "date"], "left")


def sales_price_audit(
    incoming_sales: DataFrame, prices: DataFrame, tolerance: float = HALF_CENT
) -> DataFrame:
    """Classify each incoming sale's unit price against its as-of list price: below, above, match or unknown."""
    sales = incoming_sales.select(
        "row_id", "product_id", "date", "unit_price"
    ).distinct()
    price_diff = finite("unit_price") - col("list_price")
    verdict = (
        when(price_diff.isNull(), "unknown")
        .when(price_diff < -tolerance, "below")
        .when(price_diff > tolerance, "above")
        .otherwise("match")
    )
    return with_list_price(sales, prices).withColumn("verdict", verdict)
