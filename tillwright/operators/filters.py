"""Sales filters used in reporting.

Views read all sales, the dashboard reads completed sales, and batch reports read clean sales, so similar metrics
can differ. See :func:`tillwright.operators.audits.revenue_reconciliation` for a breakdown.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from tillwright.functions.columns import null_as_false

COMPLETED = "completed"


def is_completed() -> Column:
    """Check whether a sale's status is exactly ``completed``."""
    return col("status") == COMPLETED


def is_clean() -> Column:
    """Check whether a sale is completed with a finite, positive amount. All three predicates push down to Parquet."""
    return is_completed() & (col("total_amount") > 0) & (col("total_amount") < math.inf)


def completed_sales(sales: DataFrame) -> DataFrame:
    """Return completed sales, regardless of amount."""
    return sales.filter(is_completed())


def clean_sales(sales: DataFrame, *required_cols: str) -> DataFrame:
    """Return clean sales, excluding rows with a null in any of ``required_cols``."""
    clean_df = sales.filter(is_clean())
    for col_name in required_cols:
        clean_df = clean_df.filter(col(col_name).isNotNull())
    return clean_df


def mark_clean(sales: DataFrame) -> DataFrame:
    """Add a non-null ``is_clean`` flag."""
    return sales.withColumn("is_clean", null_as_false(is_clean()))
