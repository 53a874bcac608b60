"""DataFrame utilities shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, to_json, xxhash64

from tillwright.operators.ordered import top_per_key


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of a struct as top-level columns, replacing existing columns of the same name."""
    name = unique_column_name(df, "record")
    nested = df.withColumn(name, struct_col)
    return nested.withColumns(
        {field: col(name)[field] for field in nested.schema[name].dataType.names}
    ).drop(name)


def deduplicate_by_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep one row per key, chosen deterministically. The tie-breaker hashes ``text`` without serialising it."""
    rank_col = unique_column_name(df, "rank")
    non_text_cols = struct(
        *(col(f"`{name.replace('`', '``')}`") for name in df.columns if name != "text")
    )
    return top_per_key(
        df, keys, [xxhash64("text", to_json(non_text_cols))], 1, rank_col
    ).drop(rank_col)


def sample_by_hash(df: DataFrame, key: str, limit: int, seed: int) -> DataFrame:
    """Sample at most ``limit`` rows by a hash of ``key``, so the result is independent of partitioning."""
    return df.orderBy(xxhash64(key, lit(seed)), key).limit(limit)


def collect_within_budget(
    df: DataFrame, key: str, size: Column, budget: int
) -> pa.Table:
    """Collect training rows to the driver in deterministic hash order until their total ``size`` reaches ``budget``."""
    preceding_window = Window.orderBy(xxhash64(key), key, size).rowsBetween(
        Window.unboundedPreceding, -1
    )
    preceding_size = coalesce(F.sum(size).over(preceding_window), lit(0))
    return (
        df.withColumn("spent", preceding_size)
        .filter(col("spent") < budget)
        .drop("spent")
        .toArrow()
    )
