"""Initialize a sales store from existing tables or generated sample data."""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tillwright.operators import generate
from tillwright.operators.joins import stack
from tillwright.operators.quality import table_counts
from tillwright.operators.uniqueness import unique_violations
from tillwright.operators.validation import Constraints
from tillwright.schemas import SALES
from tillwright.session import materialize
from tillwright.sources.store import DEFAULT_CONSTRAINTS, STORE_TABLES, SalesStore
from tillwright.sources.tables import Table

_log = logging.getLogger(__name__)


class DuplicateKeyError(ValueError):
    """Raised when a write would violate a unique key constraint."""


def init_store(
    store: SalesStore,
    sources: Mapping[str, DataFrame],
    constraints: Mapping[str, Constraints] = DEFAULT_CONSTRAINTS,
    database: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Populate a new store from the three ``sources``, publish its views, and return row counts per table and view.

    Rows are written as is; the constraints are saved for later loads. Existing unique key violations are logged
    and written to the store's ``key_violations`` table. With ``strict``, they fail the job before any table is
    populated. Tables completed by an earlier run are skipped.
    """
    violations_per_table = (
        unique_violations(sources[name], constraints[name].unique_keys).select(
            lit(name).alias("table_name"), "*"
        )
        for name in STORE_TABLES
    )
    violations = materialize(stack(violations_per_table))
    if not violations.isEmpty():
        violations_table = Table(
            store.spark, f"{store.path}/key_violations", violations.schema
        )
        violations_table.replace(violations)
        message = f"the sources repeat unique keys; see {violations_table.location()}"
        if strict:
            raise DuplicateKeyError(message)
        _log.warning(message)

    store.keep_constraints(constraints)
    for name in STORE_TABLES:
        store.table(name).create(sources[name])
    objects = {
        "table": {name: store.table(name).read() for name in STORE_TABLES},
        "view": {
            name: store.spark.table(name) for name in store.publish_views(database)
        },
    }
    return stack(
        table_counts(dfs_by_name).select(
            col("table_name").alias("object_name"), lit(kind).alias("kind"), "row_count"
        )
        for kind, dfs_by_name in objects.items()
    )


def load_sample_data(
    store: SalesStore,
    n_products: int,
    n_customers: int,
    n_sales: int,
    seed: int = generate.DEFAULT_SEED,
) -> DataFrame:
    """Append generated products, customers and sales, and return all sales with product price and customer region.

    The rows satisfy the sales rules and unique keys by construction. If the generated ids collide with other
    products or customers in the store, nothing is written, because the sales would reference the wrong rows.
    """
    spark = store.spark
    batch_label = f"sample_{seed}_{n_products}_{n_customers}_{n_sales}"
    sample = {
        "product_data": generate.generate_products(spark, n_products, seed),
        "customer_data": generate.generate_customers(
            spark, n_customers, seed, generate.SAMPLE_PROFILE
        ),
        "sales_data": generate.generate_sample_sales(
            spark, n_sales, n_products, n_customers, seed
        ),
    }
    pending_tables = [
        name for name in STORE_TABLES if not store.table(name).has_batch(batch_label)
    ]
    for name in pending_tables:
        table = store.table(name)
        keys = store.constraints(name).unique_keys
        if (
            table.location()
            and not unique_violations(sample[name], keys, table.read()).isEmpty()
        ):
            raise DuplicateKeyError(
                f"{table.path} already holds keys that the sample would use"
            )
    for name in pending_tables:
        store.table(name).append(sample[name], batch_label)

    products, customers, sales = (store.table(name).read() for name in STORE_TABLES)
    return (
        sales.join(
            products.select("product_id", col("price").alias("product_price")),
            "product_id",
            "left",
        )
        .join(
            customers.select("customer_id", col("region").alias("customer_region")),
            "customer_id",
            "left",
        )
        .select(*SALES.names, "product_price", "customer_region")
    )
