"""Skew-tolerant ranks, running totals and lagged values.

A standard window processes each group in a single task. Here rows are split into range partitions of similar
size, each partition is scanned independently, and only a one-row summary is carried across each boundary.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    explode,
    last,
    least,
    lit,
    max_by,
    monotonically_increasing_id,
    row_number,
    sequence,
    spark_partition_id,
    when,
)

from tillwright.functions.columns import ColumnOrName, null_as_zero
from tillwright.operators.joins import null_safe_join
from tillwright.session import checkpoint_dataframe

_RANGE_ID_COLUMN = "_slice"
_POSITION_COLUMN = "_place"
_SEQUENCE_CHUNK_SIZE = 1_000


def top_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``n`` rows per key, ranked by ``order_by``, with a 1-based row number in ``rank_col``.

    Spark also applies the limit before the shuffle, so a hot key shuffles at most ``n`` rows per input partition.
    """
    ranked = df.withColumn(
        rank_col, row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked.filter(col(rank_col) <= n)


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the row with the highest ``order_by`` values."""
    return top_per_key(df, keys, [desc(name) for name in order_by], 1, "_rank").drop(
        "_rank"
    )


def explode_sequence(df: DataFrame, stop: Column, output_col: str) -> DataFrame:
    """Repeat each row with ``output_col`` from 1 to ``stop`` inclusive. Long sequences are split across tasks."""
    chunks = df.filter(stop > 0).withColumn(
        output_col, explode(sequence(lit(1), stop, lit(_SEQUENCE_CHUNK_SIZE)))
    )
    chunk_values = sequence(
        output_col, least(col(output_col) + (_SEQUENCE_CHUNK_SIZE - 1), stop)
    )
    return chunks.repartition(*chunks.columns).withColumn(
        output_col, explode(chunk_values)
    )


def range_partition(df: DataFrame, order_by: Sequence[ColumnOrName]) -> DataFrame:
    """Sort ``df`` into range partitions of similar size. Unlike ``orderBy``, this can split ties across partitions."""
    partitioned = df.withColumn("_source", spark_partition_id()).repartitionByRange(
        *order_by, "_source"
    )
    return partitioned.drop("_source").sortWithinPartitions(*order_by)


def _assign_range_ids(df: DataFrame, order_by: Sequence[ColumnOrName]) -> DataFrame:
    """Add range ids and row positions. Range boundaries are sampled, so checkpoint to keep them stable on reuse."""
    position_cols = {
        _RANGE_ID_COLUMN: spark_partition_id(),
        _POSITION_COLUMN: monotonically_increasing_id(),
    }
    return checkpoint_dataframe(
        range_partition(df, order_by).withColumns(position_cols)
    )


def with_row_number(
    df: DataFrame, order_by: Sequence[ColumnOrName], output_col: str
) -> DataFrame:
    """Add a global 1-based row number, ordered by ``order_by``, as ``output_col``."""
    partitioned = _assign_range_ids(df, order_by)
    range_stats = partitioned.groupBy(_RANGE_ID_COLUMN).agg(
        count("*").alias("rows"), F.max(_POSITION_COLUMN).alias("last_place")
    )
    offsets = range_stats.select(
        _RANGE_ID_COLUMN,
        (
            F.sum("rows").over(Window.orderBy(_RANGE_ID_COLUMN)) - col("last_place")
        ).alias(output_col),
    )
    # There is one row per range, so the broadcast is bounded by the number of shuffle partitions.
    return partitioned.join(broadcast(offsets), _RANGE_ID_COLUMN).select(
        *df.columns, (col(_POSITION_COLUMN) + col(output_col)).alias(output_col)
    )


def with_preceding_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    totals: Mapping[str, Column] | None = None,
    latest: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add aggregates over the preceding rows with the same ``keys``, excluding the current row.

    ``totals`` maps output columns to expressions to sum (0 if there are no preceding rows). ``latest`` maps
    output columns to expressions whose last non-null value is carried forward.
    """
    totals, latest = totals or {}, latest or {}
    partitioned = _assign_range_ids(df, [*keys, *order_by])

    summaries = partitioned.groupBy(_RANGE_ID_COLUMN, *keys).agg(
        *[F.sum(value).alias(name) for name, value in totals.items()],
        *[
            max_by(value, when(value.isNotNull(), col(_POSITION_COLUMN))).alias(name)
            for name, value in latest.items()
        ],
    )
    summary_window = Window.partitionBy(*keys).orderBy(_RANGE_ID_COLUMN)
    preceding_ranges = summary_window.rowsBetween(Window.unboundedPreceding, -1)
    prefix_aggregates = summaries.select(
        _RANGE_ID_COLUMN,
        *keys,
        (row_number().over(summary_window) > 1).alias("_continued"),
        *[F.sum(name).over(preceding_ranges).alias(name) for name in totals],
        *[
            last(name, ignorenulls=True).over(preceding_ranges).alias(name)
            for name in latest
        ],
    ).filter("_continued")

    # Only a range's first group can continue from an earlier range, so the broadcast has at most one row per range.
    joined = null_safe_join(
        partitioned, broadcast(prefix_aggregates), [_RANGE_ID_COLUMN, *keys], "left"
    )
    preceding_rows = (
        Window.partitionBy(_RANGE_ID_COLUMN, *keys)
        .orderBy(_POSITION_COLUMN)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return joined.select(
        *df.columns,
        *[
            (
                null_as_zero(F.sum(value).over(preceding_rows)) + null_as_zero(name)
            ).alias(name)
            for name, value in totals.items()
        ],
        *[
            coalesce(last(value, True).over(preceding_rows), name).alias(name)
            for name, value in latest.items()
        ],
    )
