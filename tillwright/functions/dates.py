"""UTC date and time bucketing, independent of the session time zone."""

from __future__ import annotations

import calendar
from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    date_format,
    expr,
    lit,
    timestamp_seconds,
    try_subtract,
    unix_micros,
)

from tillwright.functions.columns import ColumnOrName, any_of, as_column

MINUTE = 60
HOUR = 3_600
DAY = 86_400


def _epoch_periods_sql(timestamp_col: str, seconds: int) -> str:
    return f"floor(unix_seconds(timestamp(`{timestamp_col}`)) / {seconds})"


def _day_sql(timestamp_col: str) -> str:
    return f"date_from_unix_date(int({_epoch_periods_sql(timestamp_col, DAY)}))"


def utc_floor(timestamp_col: str, seconds: int) -> Column:
    """Round ``timestamp_col`` down to a multiple of ``seconds``, such as :data:`MINUTE` or :data:`HOUR`."""
    return expr(
        f"timestamp_seconds({_epoch_periods_sql(timestamp_col, seconds)} * {seconds})"
    )


def utc_day(timestamp_col: str) -> Column:
    """Return the UTC date of ``timestamp_col``."""
    return expr(_day_sql(timestamp_col))


def utc_month_sql(timestamp_col: str) -> str:
    """Return a SQL expression that truncates ``timestamp_col`` to the first day of its UTC month."""
    return f"trunc({_day_sql(timestamp_col)}, 'month')"


def utc_month(timestamp_col: str) -> Column:
    """Return :func:`utc_month_sql` as a Column. Grouping by this before formatting is cheaper than the reverse."""
    return expr(utc_month_sql(timestamp_col))


def format_year_month(date_col: ColumnOrName) -> Column:
    """Format a date as ``YYYY-MM``."""
    return date_format(date_col, "yyyy-MM")


def midnight(day: date) -> Column:
    """Return a constant timestamp for the start of ``day`` in UTC."""
    return timestamp_seconds(lit(calendar.timegm(day.timetuple())))


def in_date_range(timestamp_col: ColumnOrName, start: date, end: date) -> Column:
    """Check whether a timestamp is between the UTC dates ``start`` (inclusive) and ``end`` (exclusive)."""
    return (as_column(timestamp_col) >= midnight(start)) & (
        as_column(timestamp_col) < midnight(end)
    )


def in_months(timestamp_col: str, months: Iterable[tuple[int, int]]) -> Column:
    """Match timestamps in the given UTC ``(year, month)`` pairs, using range predicates to allow data skipping."""

    def get_month_start(month_index: int) -> Column:
        year, month = divmod(month_index, 12)
        return expr(f"make_timestamp({year}, {month + 1}, 1, 0, 0, 0, 'UTC')")

    month_indices = {year * 12 + month - 1 for year, month in months}
    range_starts = sorted(
        index for index in month_indices if index - 1 not in month_indices
    )
    range_ends = sorted(
        index + 1 for index in month_indices if index + 1 not in month_indices
    )
    column = col(timestamp_col)
    return any_of(
        (column >= get_month_start(start)) & (column < get_month_start(end))
        for start, end in zip(range_starts, range_ends)
    )


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the elapsed time from ``start`` to ``end`` in fractional seconds."""
    start = unix_micros(start)
    end = unix_micros(end)
    return coalesce(try_subtract(end, start), end.cast("double") - start) / 1e6
