"""Offset-based pagination for browsing tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, lit, row_number

from tillwright.operators.ordered import with_row_number

PAGE_SIZE = 100

# Pages ending within this many rows use a top-k query; deeper pages require a distributed sort.
SHALLOW_ROWS = 10_000


def _normalize_pagination(skip: int | None, limit: int | None) -> tuple[int, int]:
    skip, limit = skip or 0, limit or PAGE_SIZE
    if skip < 0 or limit < 0:
        raise ValueError(
            f"skip and limit cannot be negative: skip={skip}, limit={limit}"
        )
    return skip, limit


def _page_columns(total: Column, skip: int, limit: int) -> list[Column]:
    return [
        total.alias("total"),
        lit(skip // limit + 1).cast("bigint").alias("page"),
        ceil(total / limit).alias("total_pages"),
    ]


def page_info(
    sales: DataFrame, skip: int | None = 0, limit: int | None = PAGE_SIZE
) -> DataFrame:
    """Return one row with the total sales count, the page number at offset ``skip``, and the total page count."""
    return sales.agg(*_page_columns(count("*"), *_normalize_pagination(skip, limit)))


def sales_page(
    sales: DataFrame,
    skip: int | None = 0,
    limit: int | None = PAGE_SIZE,
    order_by: Sequence[str] = (),
) -> DataFrame:
    """Return up to ``limit`` rows from offset ``skip``, each with its ``position`` and :func:`page_info` metadata.

    Rows are sorted by ``order_by`` with all columns as tiebreakers, so each row appears on exactly one page.
    A missing or zero ``limit`` defaults to :data:`PAGE_SIZE`.
    """
    skip, limit = _normalize_pagination(skip, limit)
    sort_cols = [*order_by, *sales.columns]
    if skip + limit <= SHALLOW_ROWS:
        # Find the page's upper bound from the first sort column, so full rows are read only from files within it.
        first_col = col(sort_cols[0])
        upper_bound = (
            sales.select(first_col)
            .orderBy(first_col)
            .limit(skip + limit)
            .agg(F.max(first_col))
            .scalar()
        )
        top_rows = (
            sales.filter(first_col.isNull() | (first_col <= upper_bound))
            .orderBy(*sort_cols)
            .limit(skip + limit)
        )
        numbered = top_rows.withColumn(
            "position", row_number().over(Window.orderBy(*sort_cols)).cast("bigint")
        )
    else:
        numbered = with_row_number(sales, sort_cols, "position")
    page = numbered.filter(col("position").between(skip + 1, skip + limit))
    return page.select(
        "position",
        *sales.columns,
        *_page_columns(sales.agg(count("*")).scalar(), skip, limit),
    )
