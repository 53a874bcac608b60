"""Clustered Parquet layouts that use data skipping in place of secondary indexes."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from tillwright.functions.columns import all_of
from tillwright.functions.dates import midnight, utc_month
from tillwright.operators.ordered import range_partition
from tillwright.schemas import DATE, SALES, build_schema
from tillwright.session import using_settings

SALE_MONTH = "sale_month"
ROWS_PER_GROUP = 250_000

_BITS_PER_KEY = 10
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def choose_row_group_size(row_count: int) -> int:
    """Choose a row group size that gives even a small table enough row groups for data skipping."""
    return min(max(row_count // 1_000, 500), ROWS_PER_GROUP)


def _z_order(columns: Sequence[str]) -> Column:
    """Build a Z-order key by interleaving the columns' hash bits, so that sorting by it clusters every column."""
    bit_exprs = [
        f"bigint(getbit(xxhash64(`{name}`), {bit}))"
        for bit in range(_BITS_PER_KEY)
        for name in columns
    ]
    return expr(
        " | ".join(
            f"shiftleft({bit}, {position})"
            for position, bit in enumerate(bit_exprs[-63:])
        )
    )


def write_clustered(
    df: DataFrame,
    target: str,
    partition_by: Sequence[str] = (),
    sort_by: Sequence[str] = (),
    lookup_by: Sequence[str] = (),
    rows_per_group: int = ROWS_PER_GROUP,
    carried: DataFrame | None = None,
) -> None:
    """Write ``df`` to a new Parquet table optimized for partition pruning, range filters and point lookups.

    The table is partitioned by ``partition_by``. Each partition is sorted by ``sort_by``, so range and equality
    filters on those columns can use row group statistics. ``lookup_by`` columns are then Z-ordered and get Bloom
    filters, so a point lookup reads few row groups. Large partitions are split across multiple tasks.

    ``carried`` holds additional rows to write. They come directly from files with this layout, so need no shuffle.
    """
    z_order_cols = {"_cell": _z_order(lookup_by)} if lookup_by else {}
    sort_cols = [*partition_by, *sort_by, *z_order_cols]
    clustered_df = range_partition(df.withColumns(z_order_cols), sort_cols)
    if carried is not None:
        clustered_df = clustered_df.unionByName(
            carried.withColumns(z_order_cols)
        ).sortWithinPartitions(*sort_cols)
    options = {"parquet.block.row.count.limit": rows_per_group}
    for name in lookup_by:
        options[f"parquet.bloom.filter.enabled#{name}"] = True
        options[f"parquet.bloom.filter.expected.ndv#{name}"] = rows_per_group
    # Spark's default timestamp encoding (INT96) has no statistics, so date range filters could not skip row groups.
    with using_settings(
        df.sparkSession, {"spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"}
    ):
        clustered_df.drop(*z_order_cols).write.options(**options).partitionBy(
            *partition_by
        ).parquet(target)
        if partition_by:
            _write_schema_if_empty(df, target, partition_by)


def _write_schema_if_empty(
    df: DataFrame, target: str, partition_by: Sequence[str]
) -> None:
    """Write a schema-only file if an empty partitioned write produced no files, so SQL can still infer the schema."""
    if not df.sparkSession.read.schema(df.schema).parquet(target).inputFiles():
        partition_path = "/".join(f"{name}={_NULL_PARTITION}" for name in partition_by)
        df.drop(*partition_by).limit(0).write.parquet(f"{target}/{partition_path}")


def write_sales(
    sales: DataFrame,
    target: str,
    rows_per_group: int = ROWS_PER_GROUP,
    carried: DataFrame | None = None,
) -> None:
    """Write sales clustered for lookups by date, region, product and customer.

    Region is a sort column because partition paths cannot distinguish null from an empty string.
    """
    partition_cols = {SALE_MONTH: utc_month("date")}
    sales_with_month = sales.withColumns(partition_cols)
    carried = None if carried is None else carried.withColumns(partition_cols)
    write_clustered(
        sales_with_month,
        target,
        [SALE_MONTH],
        ["region"],
        ["product_id", "customer_id"],
        rows_per_group,
        carried,
    )


def write_products(products: DataFrame, target: str) -> None:
    """Write products clustered for lookups by category, price and ID."""
    write_clustered(
        products, target, sort_by=["category", "price"], lookup_by=["product_id"]
    )


def write_customers(customers: DataFrame, target: str) -> None:
    """Write customers clustered for lookups by registration date, ID and email."""
    write_clustered(
        customers,
        target,
        sort_by=["registration_date"],
        lookup_by=["customer_id", "email"],
    )


def find_sales(
    spark: SparkSession,
    path: str,
    start: date | None = None,
    end: date | None = None,
    **equality_filters: str,
) -> DataFrame:
    """Read sales written by :func:`write_sales` that fall in ``[start, end)`` and match ``equality_filters``.

    Filtering on ``date`` alone skips the same rows, but cannot prune partitions and so reads every file footer.
    """
    conditions = [col(name) == value for name, value in equality_filters.items()]
    if start:
        conditions += [
            col("date") >= midnight(start),
            col(SALE_MONTH) >= start.replace(day=1),
        ]
    if end:
        conditions += [col("date") < midnight(end), col(SALE_MONTH) < end]
    sales = spark.read.schema(build_schema(SALES, **{SALE_MONTH: DATE})).parquet(path)
    return sales.filter(all_of(conditions)).select(*SALES.names)
