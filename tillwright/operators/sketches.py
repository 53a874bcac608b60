"""Approximate aggregations using fixed-size sketches. Only the sketches are shuffled, never the raw values."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    when,
    xxhash64,
)

from tillwright.functions.dates import format_year_month, utc_month
from tillwright.operators.filters import clean_sales

# 2^14 registers take 16 KB at most and have a standard error of 0.8 percent.
SKETCH_PRECISION = 14

# A percentile's rank error is at most the number of values divided by this accuracy.
PERCENTILE_ACCURACY = 4_000
PERCENTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# A product's count error is at most 3.5 times the month's order count divided by this sketch size.
TRACKED_PRODUCTS = 4_096


def customer_sketches(sales: DataFrame, precision: int = SKETCH_PRECISION) -> DataFrame:
    """Build a HyperLogLog sketch of customer ids and count orders per month and region, over unfiltered sales."""
    # Hash the id because the sketch ignores empty strings, which are valid ids.
    customer_hash = when(col("customer_id").isNotNull(), xxhash64("customer_id"))
    sketches = sales.groupBy(utc_month("date").alias("year_month"), "region").agg(
        count("*").alias("order_count"),
        hll_sketch_agg(customer_hash, precision).alias("customers"),
    )
    return sketches.withColumn("year_month", format_year_month("year_month"))


def unique_customer_rollups(sketches: DataFrame) -> DataFrame:
    """Estimate distinct customers by merging :func:`customer_sketches` from one or more batches of sales.

    ``level`` is 0 by month and region, 1 by month, 2 by region and 3 overall.
    """
    rollups = sketches.cube("year_month", "region").agg(
        grouping_id().cast("int").alias("level"),
        F.sum("order_count").alias("order_count"),
        hll_sketch_estimate(hll_union_agg("customers")).alias("approx_customers"),
    )
    return rollups.select(
        "level", "year_month", "region", "order_count", "approx_customers"
    )


def approx_amount_percentiles(
    sales: DataFrame, accuracy: int = PERCENTILE_ACCURACY
) -> DataFrame:
    """Compute approximate percentiles of clean sale amounts per month and region, with the exact count and range."""
    estimates = percentile_approx("total_amount", list(PERCENTILES.values()), accuracy)
    stats = (
        clean_sales(sales)
        .groupBy(utc_month("date").alias("year_month"), "region")
        .agg(
            count("*").alias("order_count"),
            F.min("total_amount").alias("min_amount"),
            F.max("total_amount").alias("max_amount"),
            *[estimates[index].alias(name) for index, name in enumerate(PERCENTILES)],
        )
    )
    return stats.withColumn("year_month", format_year_month("year_month"))


def approx_best_sellers(
    sales: DataFrame, min_share: float = 0.01, max_tracked: int = TRACKED_PRODUCTS
) -> DataFrame:
    """Find the products with at least ``min_share`` of a month's clean orders, with approximate counts.

    The threshold is lowered by the sketch's error bound to avoid false negatives, so products just below
    ``min_share`` may also appear.
    """
    threshold = min_share - 3.5 / max_tracked
    if threshold <= 1 / max_tracked:
        raise ValueError(
            f"tracking {max_tracked} products is too few to find a share of {min_share}"
        )
    top_k = call_function(
        "approx_top_k",
        col("product_id"),
        lit(math.ceil(1 / threshold)),
        lit(max_tracked),
    )
    monthly_top_k = (
        clean_sales(sales, "product_id", "date")
        .groupBy(utc_month("date").alias("month"))
        .agg(count("*").alias("month_orders"), top_k.alias("leaders"))
    )
    return (
        monthly_top_k.select(
            "month",
            "month_orders",
            inline("leaders").alias("product_id", "approx_orders"),
        )
        .filter(col("approx_orders") >= col("month_orders") * threshold)
        .select(
            format_year_month("month").alias("year_month"),
            "product_id",
            "month_orders",
            "approx_orders",
        )
    )
