"""Small general-purpose column expressions."""

from __future__ import annotations

import operator
from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    lit,
    pmod,
    transform,
    try_divide,
    when,
)

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return col(value) if isinstance(value, str) else value


def bind_once(expr: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(expr)``, evaluating an expensive ``expr`` once however often ``func`` references it."""
    return transform(array(expr), func)[0]


def prevent_inlining(expr: Column) -> Column:
    """Wrap ``expr`` so downstream filters read it as a column. Spark would otherwise recompute it in each filter."""
    return explode(array(expr))


def null_as_false(condition: Column) -> Column:
    """Replace null with false in a boolean condition."""
    return coalesce(condition, lit(False))


def _combine_conditions(
    conditions: list[Column], op: Callable[[Column, Column], Column]
) -> Column:
    """Combine conditions as a balanced tree. Spark recurses over expressions, so a long chain overflows the stack."""
    if len(conditions) == 1:
        return conditions[0]
    middle = len(conditions) // 2
    return op(
        _combine_conditions(conditions[:middle], op),
        _combine_conditions(conditions[middle:], op),
    )


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND. Empty input evaluates to true."""
    return _combine_conditions(list(conditions) or [lit(True)], operator.and_)


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR. Empty input evaluates to false."""
    return _combine_conditions(list(conditions) or [lit(False)], operator.or_)


def null_as_zero(value: ColumnOrName) -> Column:
    """Replace null with 0."""
    return coalesce(value, lit(0))


def percent(part: ColumnOrName, total: ColumnOrName) -> Column:
    """Return ``part`` as an unrounded percentage of ``total``, or null if ``total`` is 0."""
    return try_divide(as_column(part) * 100.0, total)


def rounded_percent(part: ColumnOrName, total: ColumnOrName) -> Column:
    """Return integer ``part`` as a percentage of integer ``total``, rounded half up; null unless ``total`` > 0.

    Byte counts can exceed double precision, so rounding uses exact decimal arithmetic.
    """
    part, total = (as_column(value).cast("decimal(19,0)") for value in (part, total))
    numerator = part * 200 + total
    denominator = total * 2
    return when(
        total > 0,
        ((numerator - pmod(numerator, denominator)) / denominator).try_cast("bigint"),
    )
