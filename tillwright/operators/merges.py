"""Merge incoming records into existing tables. Each function is idempotent and returns the full updated table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, max_by, struct, when

from tillwright.functions.columns import null_as_zero
from tillwright.functions.money import finite, money_sum
from tillwright.operators.filters import clean_sales
from tillwright.operators.joins import flag_matches, join_many_to_one
from tillwright.operators.ordered import latest_per_key
from tillwright.schemas import ARRIVAL_ORDER
from tillwright.session import materialize

KEPT = "kept"
INSERTED = "inserted"
REPLACED = "replaced"
UPDATED = "updated"


def merge_sales(target: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert the latest record for each ``sale_id``, replacing all target rows with that id.

    ``origin`` indicates whether a row was kept, replaced or inserted.
    """
    latest_updates = materialize(
        latest_per_key(updates, ["sale_id"], ARRIVAL_ORDER).select(*target.columns)
    )
    unmatched = join_many_to_one(
        target, latest_updates.select("sale_id").dropna(), ["sale_id"], "left_anti"
    )
    unchanged = unmatched.withColumn("origin", lit(KEPT))
    origin = when(col("_known"), REPLACED).otherwise(INSERTED).alias("origin")
    return unchanged.unionByName(
        flag_matches(latest_updates, target, "sale_id", "_known").select(
            *target.columns, origin
        )
    )


def merge_products(target: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert partial product updates, using the latest non-null value for each field.

    NaN and infinite prices are treated as null and ignored. ``origin`` is kept, updated or inserted.
    """
    update_exprs = {
        "name": col("name"),
        "category": col("category"),
        "price": finite("price"),
        "stock": col("stock"),
    }

    def latest_non_null(value: Column) -> Column:
        return max_by(value, when(value.isNotNull(), struct(*ARRIVAL_ORDER)))

    changes = (
        updates.filter(col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(
            struct(
                *[
                    latest_non_null(value).alias(field)
                    for field, value in update_exprs.items()
                ]
            ).alias("_change")
        )
    )
    change = col("_change")
    return (
        target.withColumn("_known", lit(True))
        .join(changes, "product_id", "full")
        .select(
            "product_id",
            *[coalesce(change[field], field).alias(field) for field in update_exprs],
            when(change.isNull(), KEPT)
            .when(col("_known"), UPDATED)
            .otherwise(INSERTED)
            .alias("origin"),
        )
    )


def with_total_purchases(customers: DataFrame, sales: DataFrame) -> DataFrame:
    """Set each customer's ``total_purchases`` to the sum of their clean sales, or 0 if they have none."""
    spend = (
        clean_sales(sales)
        .groupBy("customer_id")
        .agg(money_sum("total_amount").alias("_spend"))
    )
    return (
        customers.join(spend, "customer_id", "left")
        .withColumn("total_purchases", null_as_zero("_spend"))
        .drop("_spend")
    )
