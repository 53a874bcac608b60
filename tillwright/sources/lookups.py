"""Look up a store's current rows by value, list or range, relying on file layout instead of indexes."""

from __future__ import annotations

import dataclasses
from datetime import UTC, date, datetime, time

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnan, lit
from pyspark.sql.types import StructField

from tillwright.functions.columns import all_of
from tillwright.functions.dates import utc_month
from tillwright.operators.joins import join_many_to_one
from tillwright.schemas import DATE, DOUBLE, TABLE_SCHEMAS, TIMESTAMP, build_schema
from tillwright.sources.clustered import SALE_MONTH
from tillwright.sources.store import SalesStore


@dataclasses.dataclass(frozen=True)
class Range:
    """The half-open interval ``[start, end)``. None leaves that side unbounded."""

    start: object = None
    end: object = None


def lookup_rows(store: SalesStore, table_name: str, /, **criteria: object) -> DataFrame:
    """Return the rows in the current snapshot of a store's table that match all ``criteria``.

    A field's criterion is a value, a list of values, a :class:`Range`, or a single-column DataFrame of any size.
    Strings must match exactly, and null and NaN never match. Dates are treated as UTC midnight and naive datetimes
    as UTC. A criterion on the sales ``date`` prunes the partitions of other months.
    """
    table = store.table(table_name)
    schema = TABLE_SCHEMAS[table_name]
    join_criteria = {
        name: criterion
        for name, criterion in criteria.items()
        if isinstance(criterion, DataFrame)
    }
    conditions = [
        _build_field_predicate(
            schema[name], Range() if name in join_criteria else criterion
        )
        for name, criterion in criteria.items()
    ]
    if table_name == "sales_data" and "date" in criteria:
        table = dataclasses.replace(
            table, schema=build_schema(table.schema, **{SALE_MONTH: DATE})
        )
        conditions.append(_build_month_partition_filter(criteria["date"]))
    df = table.read(all_of(conditions)).select(*schema.names)
    for name, values_df in join_criteria.items():
        df = join_many_to_one(df, values_df.toDF(name).distinct(), [name], "left_semi")
    return df


def _to_utc_datetime(value: date) -> datetime:
    timestamp = (
        value if isinstance(value, datetime) else datetime.combine(value, time())
    )
    return (
        timestamp.astimezone(UTC) if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)
    )


def _to_non_null_list(criterion: object) -> list:
    values = (
        criterion
        if isinstance(criterion, list | tuple | set | frozenset)
        else [criterion]
    )
    return [value for value in values if value is not None]


def _build_field_predicate(field: StructField, criterion: object) -> Column:
    column = col(field.name)
    to_literal = _to_utc_datetime if field.dataType == TIMESTAMP else lit
    conditions = [
        column.isNotNull(),
        *([~isnan(column)] if field.dataType == DOUBLE else []),
    ]
    if not isinstance(criterion, Range):
        return all_of(
            [
                *conditions,
                column.isin(
                    [to_literal(value) for value in _to_non_null_list(criterion)]
                ),
            ]
        )
    if criterion.start is not None:
        conditions.append(column >= to_literal(criterion.start))
    if criterion.end is not None:
        conditions.append(column < to_literal(criterion.end))
    return all_of(conditions)


def _build_month_partition_filter(criterion: object) -> Column:
    """Build a filter for the month partitions that can contain dates matching ``criterion``."""

    def to_month_start(value: date) -> date:
        return _to_utc_datetime(value).date().replace(day=1)

    month = col(SALE_MONTH)
    if isinstance(criterion, DataFrame):
        return month.isin(
            [
                day
                for (day,) in criterion.toDF("date")
                .select(utc_month("date"))
                .distinct()
                .collect()
            ]
        )
    if not isinstance(criterion, Range):
        return month.isin(
            [to_month_start(value) for value in _to_non_null_list(criterion)]
        )
    bounds = (
        [] if criterion.start is None else [month >= to_month_start(criterion.start)]
    )
    if criterion.end is not None:
        bounds.append(
            month
            <= to_month_start(_to_utc_datetime(criterion.end) - datetime.resolution)
        )
    return all_of(bounds)
