"""Money arithmetic on ``double`` columns.

Floating-point sums vary slightly with row order, which can move a customer across a threshold or change a
ranking. Amounts are therefore summed in cents: a double represents whole cents exactly for amounts up to tens
of trillions, so totals are independent of partitioning without the overhead of decimals. Genuine fractional
cents are preserved.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    col,
    collect_list,
    expr,
    floor,
    greatest,
    lit,
    log2,
    rint,
    sort_array,
    when,
)
from pyspark.sql.types import DecimalType

from tillwright.functions.columns import ColumnOrName, as_column

# Relative tolerance for floating-point error, such as 863.0999999999999 instead of 863.10.
RELATIVE_EPSILON = 2e-15

HALF_CENT = 0.005
UNITS_TYPE = DecimalType(38, 0)


def is_finite(value: ColumnOrName) -> Column:
    """Return whether a value is neither NaN nor infinite, or null for null input. Spark orders NaN above infinity."""
    return F.abs(value) < math.inf


def finite(value: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null."""
    return when(is_finite(value), as_column(value))


def to_cents_sql(amount: str) -> str:
    """Return SQL that converts the column ``amount`` to cents, or to null if it is not finite.

    Values within floating-point error of a whole or half cent are rounded to it.
    """
    half_cents = f"`{amount}` * 200"
    return (
        f"CASE WHEN abs({half_cents} - rint({half_cents})) < abs({half_cents}) * {RELATIVE_EPSILON} THEN rint({half_cents}) * 0.5D "
        f"WHEN abs(`{amount}`) < double('inf') THEN `{amount}` * 100 END"
    )


def to_cents(amount: str) -> Column:
    """Return :func:`to_cents_sql` as a column expression."""
    return expr(to_cents_sql(amount))


def to_rounded_cents(amount: ColumnOrName) -> Column:
    """Convert an amount to whole cents. Scaling up by the relative tolerance rounds half cents away from zero."""
    return rint(as_column(amount) * (100 * (1 + RELATIVE_EPSILON)))


def money_sum(amount: str, where: Column | None = None) -> Column:
    """Aggregate function: sum the finite amounts, optionally filtered by ``where``; null if there are none."""
    return (
        F.sum(to_cents(amount) if where is None else when(where, to_cents(amount)))
        / 100
    )


def decompose_amount(amount: str) -> tuple[Column, Column]:
    """Losslessly decompose a finite amount into integers such that ``amount = units * 2 ** magnitude``.

    Units with the same magnitude add and subtract exactly, so retracting an amount leaves no rounding error.
    """
    # A double has 53 bits of precision and is a multiple of 2^-1074; one extra bit allows for rounding in log2.
    magnitude = greatest(floor(log2(F.abs(amount))) - 53, lit(-1074)).cast("int")
    units = (col(amount) / F.pow(2.0, magnitude)).cast("bigint").cast(UNITS_TYPE)
    return magnitude.alias("magnitude"), units.alias("units")


def exact_sum() -> Column:
    """Aggregate function: sum :func:`decompose_amount` parts in ascending order. Expects one row per magnitude."""
    parts = sort_array(
        collect_list(col("units").cast("double") * F.pow(2.0, "magnitude"))
    )
    return aggregate(parts, lit(0.0), lambda total, part: total + part)


def finite_mean(amount: str) -> Column:
    """Aggregate function: return the unweighted mean of the finite amounts; null if there are none."""
    return avg(to_cents(amount)) / 100
