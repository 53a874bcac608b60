"""Jobs that apply updates to stored tables.

Each job commits atomically and is idempotent: an interrupted run leaves the previous table readable, and a rerun
produces the same result.
"""

from __future__ import annotations

import dataclasses
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, month, year

from tillwright.functions.dates import utc_month, in_months
from tillwright.jobs.loads import quarantine
from tillwright.operators.audits import deduplicate_sales
from tillwright.operators.joins import join_many_to_one, null_safe_join
from tillwright.operators.merges import (
    KEPT,
    merge_products,
    merge_sales,
    with_total_purchases,
)
from tillwright.operators.prices import price_history, price_points
from tillwright.operators.validation import (
    PRODUCT_CONSTRAINTS,
    SALE_RULES,
    Rule,
    is_valid,
    validate_rows,
)
from tillwright.operators.views import monthly_sales_summary
from tillwright.schemas import DELIVERY_ID, DOUBLE, INT, STRING, TIMESTAMP, build_schema
from tillwright.session import materialize
from tillwright.sources.ledger import DeliveryLedger, normalize_deliveries
from tillwright.sources.tables import Table

PRICE_HISTORY_SCHEMA = build_schema(
    product_id=STRING,
    version=INT,
    price=DOUBLE,
    valid_from=TIMESTAMP,
    valid_to=TIMESTAMP,
)


def upsert_sales(
    batch: DataFrame,
    table: Table,
    rejects_path: str,
    rules: Sequence[Rule] = SALE_RULES,
) -> DataFrame:
    """Upsert sales by ``sale_id``, quarantine invalid rows, and return the table with an ``origin`` column.

    Only files containing an updated sale are rewritten. Valid deliveries are recorded in the ledger as loaded.
    """
    valid_df = _validate_and_quarantine(batch, rules, rejects_path)
    ledger = DeliveryLedger(table)
    target_table = _with_origin(table)
    decisions_df = ledger.with_decisions(
        valid_df.select(*DELIVERY_ID.names).distinct(), "recorded"
    )
    label = ledger.record(
        decisions_df.filter(col("recorded").isNull()).withColumn("violations", lit(""))
    )

    def mark_as_kept(df: DataFrame) -> DataFrame:
        return df.withColumn("origin", lit(KEPT))

    target_table.revise(
        valid_df,
        "sale_id",
        lambda existing_df: merge_sales(existing_df.drop("origin"), valid_df),
        label,
        mark_as_kept,
    )
    is_rewritten = target_table.in_last_batch()
    return target_table.read(is_rewritten).unionByName(
        mark_as_kept(target_table.read(~is_rewritten))
    )


def upsert_products(
    batch: DataFrame,
    table: Table,
    rejects_path: str,
    rules: Sequence[Rule] = PRODUCT_CONSTRAINTS.rules,
) -> DataFrame:
    """Upsert partial product updates, quarantine rows without an ID, and return the table with an ``origin`` column."""
    target_table = _with_origin(table)
    target_table.replace(
        merge_products(
            table.read(), _validate_and_quarantine(batch, rules, rejects_path)
        )
    )
    return target_table.read()


def update_total_purchases(customers_table: Table, sales_df: DataFrame) -> DataFrame:
    """Recompute ``total_purchases`` for every stored customer and return the updated table."""
    customers_table.replace(with_total_purchases(customers_table.read(), sales_df))
    return customers_table.read()


def write_deduplicated_sales(sales_df: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at ``path`` with the deduplicated sales and return it."""
    deduplicated_df = deduplicate_sales(sales_df)
    table = Table(sales_df.sparkSession, path, deduplicated_df.schema)
    table.replace(deduplicated_df)
    return table.read()


def get_or_create_monthly_summary(sales_df: DataFrame, path: str) -> Table:
    """Return the monthly summary table at ``path``, creating it from ``sales_df`` if it does not exist."""
    summary_df = monthly_sales_summary(sales_df)
    table = Table(
        sales_df.sparkSession, path, summary_df.schema, key=("year", "month", "region")
    )
    table.create(summary_df)
    return table


def refresh_monthly_summary(
    summary_table: Table, sales_df: DataFrame, batch: DataFrame
) -> DataFrame:
    """Refresh the summary for a ``batch`` already appended to ``sales_df`` and return it with a ``refreshed`` flag.

    Distinct customer counts are not additive, so the affected months and regions are recomputed, which also makes
    the refresh idempotent. Other months are neither read nor written.
    """
    month_cols = {"year": year(utc_month("date")), "month": month(utc_month("date"))}
    affected_keys_df = materialize(
        batch.withColumns(month_cols).select(*summary_table.key).distinct()
    )
    affected_months = affected_keys_df.select(*month_cols).distinct().collect()
    month_filter = in_months(
        "date", [row for row in affected_months if row.year is not None]
    )
    if (None, None) in affected_months:
        month_filter |= col("date").isNull()
    candidates_df = sales_df.filter(month_filter).withColumns(month_cols)
    summary_table.append(
        monthly_sales_summary(
            join_many_to_one(
                candidates_df, affected_keys_df, summary_table.key, "left_semi"
            )
        )
    )
    summary_table.compact_if_due()
    flagged_df = null_safe_join(
        summary_table.read(),
        affected_keys_df.withColumn("refreshed", lit(True)),
        summary_table.key,
        "left",
    )
    return flagged_df.fillna(False, ["refreshed"])


def update_price_history(
    products_df: DataFrame, updates_df: DataFrame, base_path: str
) -> DataFrame:
    """Apply product updates to the price history under ``base_path`` and return the history.

    The first run records the catalogue prices as the initial prices. Each later price is logged exactly once, so
    late-arriving and duplicate updates are safe. History is rebuilt only for products with a price update.
    """
    spark = products_df.sparkSession
    price_points_df = price_points(products_df, updates_df)
    log_table = Table(spark, f"{base_path}/prices", price_points_df.schema)
    price_updates_df = price_points_df.filter(col("row_id").isNotNull())
    if log_table.location():
        log_table.append_new(price_updates_df, ["row_id"])
    else:
        log_table.create(price_points_df)

    history_table = Table(spark, f"{base_path}/history", PRICE_HISTORY_SCHEMA)
    if history_table.location():
        updated_ids_df = price_updates_df.select("product_id").distinct()
        rebuilt_df = price_history(
            log_table.read_matching(updated_ids_df, ["product_id"])
        )
        history_table.replace(
            history_table.read()
            .join(updated_ids_df, "product_id", "left_anti")
            .unionByName(rebuilt_df)
        )
    else:
        history_table.create(price_history(log_table.read()))
    return history_table.read()


def _validate_and_quarantine(
    batch: DataFrame, rules: Sequence[Rule], rejects_path: str
) -> DataFrame:
    deliveries_df = normalize_deliveries(batch)
    quarantine(
        validate_rows(deliveries_df.filter(~is_valid(rules)).distinct(), rules),
        rejects_path,
    )
    return deliveries_df.filter(is_valid(rules))


def _with_origin(table: Table) -> Table:
    """Return the table with ``origin`` added to its schema. Readers using the original schema do not see the column."""
    return dataclasses.replace(table, schema=build_schema(table.schema, origin=STRING))
