"""Data quality checks on unfiltered rows. The checked columns are parameters, so the checks apply to any table.

With ``skip_null_ids``, rows with a null ``sale_id`` are excluded from counts.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, lit, when

from tillwright.functions.columns import any_of, null_as_false, null_as_zero
from tillwright.functions.money import finite, finite_mean
from tillwright.operators.filters import is_completed
from tillwright.operators.joins import join_many_to_one, stack
from tillwright.session import checkpoint_dataframe, materialize, use_small_tasks

# Default sales columns for the not-null and non-negative checks.
NULL_CHECK_COLUMNS = (
    "sale_id",
    "product_id",
    "customer_id",
    "quantity",
    "total_amount",
)
NEGATIVE_CHECK_COLUMNS = ("total_amount", "quantity")

# Target number of cells per profiling task. If all values are distinct, the task holds them all in memory.
CELLS_PER_TASK = 4_000_000


def has_null(columns: Sequence[str] = NULL_CHECK_COLUMNS) -> Column:
    """Return whether any of the columns is null. Empty strings and NaN do not count as null."""
    return any_of(col(name).isNull() for name in columns)


def has_negative(columns: Sequence[str] = NEGATIVE_CHECK_COLUMNS) -> Column:
    """Return whether any of the columns is negative. Zero, NaN and null do not count as negative."""
    return null_as_false(any_of(col(name) < 0 for name in columns))


def null_rows(df: DataFrame, columns: Sequence[str] = NULL_CHECK_COLUMNS) -> DataFrame:
    """Return the rows with a null in any of ``columns``."""
    return df.filter(has_null(columns))


def negative_rows(
    df: DataFrame, columns: Sequence[str] = NEGATIVE_CHECK_COLUMNS
) -> DataFrame:
    """Return the rows with a negative value in any of ``columns``."""
    return df.filter(any_of(col(name) < 0 for name in columns))


def suspect_rows(
    df: DataFrame,
    null_columns: Sequence[str] = NULL_CHECK_COLUMNS,
    negative_columns: Sequence[str] = NEGATIVE_CHECK_COLUMNS,
) -> DataFrame:
    """Return the rows that fail the null or negative check, with a flag column for each check."""
    flagged = df.withColumns(
        {
            "has_null": has_null(null_columns),
            "has_negative": has_negative(negative_columns),
        }
    )
    return flagged.filter(col("has_null") | col("has_negative"))


def null_count(
    df: DataFrame,
    columns: Sequence[str] = NULL_CHECK_COLUMNS,
    skip_null_ids: bool = False,
) -> DataFrame:
    """Count the :func:`null_rows`. A row with several nulls counts once."""
    return null_rows(df, columns).agg(_row_count(skip_null_ids).alias("null_records"))


def negative_count(
    df: DataFrame,
    columns: Sequence[str] = NEGATIVE_CHECK_COLUMNS,
    skip_null_ids: bool = False,
) -> DataFrame:
    """Count the :func:`negative_rows`."""
    return negative_rows(df, columns).agg(
        _row_count(skip_null_ids).alias("negative_records")
    )


def duplicate_key_values(df: DataFrame, key: str = "sale_id") -> DataFrame:
    """Return the non-null values of ``key`` that occur in more than one row. No other column is read."""
    counts = df.filter(col(key).isNotNull()).groupBy(key).agg(count("*").alias("_rows"))
    return counts.filter(col("_rows") > 1).select(key)


def duplicate_keys(df: DataFrame, key: str = "sale_id") -> DataFrame:
    """Count the rows and distinct ``versions`` (1 for exact duplicates) of each of the :func:`duplicate_key_values`.

    Most keys are unique, so full rows are compared only for duplicate keys.
    """
    duplicate_rows = join_many_to_one(
        df, materialize(duplicate_key_values(df, key)), [key], "left_semi"
    )
    versions = duplicate_rows.groupBy(*df.columns).agg(count("*").alias("_copies"))
    return versions.groupBy(key).agg(
        F.sum("_copies").alias("occurrences"), count("*").alias("versions")
    )


def duplicate_count(df: DataFrame, key: str = "sale_id") -> DataFrame:
    """Count the :func:`duplicate_key_values`. Each key counts once, however many rows share it."""
    return duplicate_key_values(df, key).agg(count("*").alias("duplicate_records"))


def record_counts(sales: DataFrame, skip_null_ids: bool = False) -> DataFrame:
    """Count total and completed sales."""
    filtered_sales = (
        sales.filter(col("sale_id").isNotNull()) if skip_null_ids else sales
    )
    return filtered_sales.agg(
        count("*").alias("total"), count_if(is_completed()).alias("completed")
    )


def quantity_stats(sales: DataFrame) -> DataFrame:
    """Compute the minimum, maximum and mean quantity."""
    return sales.agg(*_quantity_metrics())


def amount_stats(sales: DataFrame) -> DataFrame:
    """Compute the minimum, maximum and mean of the finite amounts."""
    return sales.agg(*_amount_metrics())


def quality_report(sales: DataFrame, skip_null_ids: bool = False) -> DataFrame:
    """Report completeness: the row count and the counts of non-null sale ids and amounts."""
    return sales.agg(*_completeness_metrics(skip_null_ids))


def quality_summary(sales: DataFrame) -> DataFrame:
    """Return all counts and statistics in one row, using one full scan and one scan of the sale ids."""
    return sales.agg(
        *_completeness_metrics(),
        count_if(is_completed()).alias("completed_records"),
        count_if(has_null()).alias("null_records"),
        count_if(has_negative()).alias("negative_records"),
        duplicate_count(sales).scalar().alias("duplicate_records"),
        *_quantity_metrics(),
        *_amount_metrics(),
    )


def table_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count the rows in each named table."""
    return stack(
        table.agg(lit(name).alias("table_name"), count("*").alias("row_count"))
        for name, table in tables.items()
    )


def column_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Profile every column of each table: row count, null count, exact distinct count and top value frequency.

    Each task holds its distinct values in memory, so the task count scales with table size to keep tasks small.
    """
    profile = stack(
        _profile_table(table).select(lit(name).alias("table_name"), "*")
        for name, table in tables.items()
    )
    with use_small_tasks(profile.sparkSession):
        max_cell_count = max(
            table.count() * len(table.columns) for table in tables.values()
        )
    with use_small_tasks(
        profile.sparkSession, math.ceil(max_cell_count / CELLS_PER_TASK)
    ):
        return checkpoint_dataframe(profile)


def _profile_table(table: DataFrame) -> DataFrame:
    """Profile all columns in one scan, unpivoting to one value column per data type to avoid casting to string."""
    data_types = list(dict.fromkeys(field.dataType for field in table.schema))
    stack_args = []
    for column_index, field in enumerate(table.schema):
        typed_values = [
            table[field.name] if dtype == field.dataType else lit(None).cast(dtype)
            for dtype in data_types
        ]
        stack_args += [lit(column_index), table[field.name].isNull(), *typed_values]
    aliases = [
        "place",
        "is_null",
        *[f"slot{index}" for index in range(len(data_types))],
    ]
    value_counts = (
        table.select(F.stack(lit(len(table.columns)), *stack_args).alias(*aliases))
        .groupBy(*aliases)
        .count()
    )

    is_null = col("is_null")
    metrics = value_counts.groupBy("place").agg(
        F.sum("count").alias("row_count"),
        F.sum(when(is_null, col("count"))).alias("null_count"),
        count_if(~is_null).alias("distinct_count"),
        F.max(when(~is_null, col("count"))).alias("top_count"),
    )
    columns = table.sparkSession.tvf.posexplode(lit(table.columns)).toDF(
        "place", "column_name"
    )
    zero_filled = [null_as_zero(name).alias(name) for name in metrics.columns[1:]]
    return columns.join(metrics, "place", "left").select("column_name", *zero_filled)


def _row_count(skip_null_ids: bool) -> Column:
    return count("sale_id" if skip_null_ids else "*")


def _completeness_metrics(skip_null_ids: bool = False) -> list[Column]:
    return [
        _row_count(skip_null_ids).alias("total_records"),
        count("sale_id").alias("non_null_sale_ids"),
        count("total_amount").alias("non_null_amounts"),
    ]


def _quantity_metrics() -> list[Column]:
    return [
        F.min("quantity").alias("min_qty"),
        F.max("quantity").alias("max_qty"),
        avg("quantity").alias("avg_qty"),
    ]


def _amount_metrics() -> list[Column]:
    return [
        F.min(finite("total_amount")).alias("min_amount"),
        F.max(finite("total_amount")).alias("max_amount"),
        finite_mean("total_amount").alias("avg_amount"),
    ]
