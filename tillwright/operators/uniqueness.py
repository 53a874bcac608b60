"""Unique key constraints, enforced on whole batches. Key comparison is null-safe, so two nulls conflict."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    inline,
    lit,
    struct,
    transform,
    when,
)

from tillwright.functions.columns import any_of
from tillwright.operators.components import component_roots
from tillwright.operators.joins import flag_matches, join_many_to_one, stack
from tillwright.schemas import ARRIVAL_ORDER
from tillwright.session import materialize, release_materialized

# Target number of conflicting rows per replay task. The task holds their keys in memory.
ROWS_PER_REPLAY = 100_000

_ARRIVAL_COLUMN = "_arrival"
_COMPONENT_COLUMN = "_chain"


def unique_violations(
    batch: DataFrame, keys: Sequence[str], existing: DataFrame | None = None
) -> DataFrame:
    """Find the values of each key that conflict within ``batch`` or with ``existing`` rows, before loading."""
    if not keys:
        batch, existing = batch.limit(0), None
    pairs = array(
        *[
            struct(lit(key).alias("name"), col(key).cast("string").alias("value"))
            for key in keys
        ]
    )
    key_values = inline(
        pairs.cast("array<struct<key_name: string, key_value: string>>")
    )
    rows = batch.select(key_values, lit(False).alias("is_stored"))
    if existing is not None:
        rows = rows.unionByName(
            existing.select(key_values, lit(True).alias("is_stored"))
        )
    counts = rows.groupBy("key_name", "key_value").agg(
        count("*").alias("occurrences"),
        count_if("is_stored").alias("stored_occurrences"),
    )
    return counts.filter(col("occurrences") > greatest("stored_occurrences", lit(1)))


def resolve_key_conflicts(
    batch: DataFrame,
    stored: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str] = ARRIVAL_ORDER,
    rows_per_replay: int = ROWS_PER_REPLAY,
) -> DataFrame:
    """Resolve key conflicts as if rows were inserted sequentially, sorted by ``order_by``, which must have no ties.

    Adds ``taken_key``, the first of ``keys`` that conflicts with a stored or previously inserted row, and
    ``taken_by_stored``. Both are null for accepted rows. Rejected rows do not reserve their key values.
    """
    stored_flags = {key: f"_stored_{key}" for key in keys}
    rows = batch.withColumn(_ARRIVAL_COLUMN, struct(*order_by))
    for key in keys:
        rows = flag_matches(rows, stored, key, stored_flags[key])
    rows = materialize(rows)

    candidates = rows.filter(~any_of(map(col, stored_flags.values()))).select(
        _ARRIVAL_COLUMN, *keys
    )
    if len(keys) == 1:
        accepted = candidates.groupBy(*keys).agg(
            F.min(_ARRIVAL_COLUMN).alias(_ARRIVAL_COLUMN)
        )
    else:
        accepted = _select_accepted_rows(candidates, keys, rows_per_replay)

    conflicts = []
    for key in keys:
        rows = join_many_to_one(
            rows,
            accepted.select(key, col(_ARRIVAL_COLUMN).alias(f"_claimed_{key}")),
            [key],
            "left",
        )
        has_conflict = col(stored_flags[key]) | (
            col(f"_claimed_{key}") < col(_ARRIVAL_COLUMN)
        )
        conflicts.append(
            when(
                has_conflict,
                struct(lit(key).alias("key"), col(stored_flags[key]).alias("stored")),
            )
        )
    conflict = coalesce(*conflicts)
    return rows.select(
        *batch.columns,
        conflict["key"].alias("taken_key"),
        conflict["stored"].alias("taken_by_stored"),
    )


def _select_accepted_rows(
    candidates: DataFrame, keys: Sequence[str], rows_per_replay: int
) -> DataFrame:
    """Return the rows accepted under multiple unique key constraints.

    A row that is the earliest for each of its keys is accepted, and every row sharing a key value with it is rejected.
    This step handles hot keys, and repeats as long as it halves a large remainder. The remaining rows form dependency
    chains in which each row's outcome depends on the previous one. These are separated into connected components and
    replayed in parallel in partitions of bounded size.
    """
    accepted_dfs = []

    def accept_rows(rows: DataFrame, accepted: DataFrame) -> tuple[DataFrame, int]:
        """Record the accepted rows, and return the rows still unresolved and their count."""
        accepted_dfs.append(materialize(accepted.select(_ARRIVAL_COLUMN, *keys)))
        unresolved = rows
        for key in keys:
            unresolved = join_many_to_one(
                unresolved, accepted_dfs[-1].select(key), [key], "left_anti"
            )
        unresolved = materialize(unresolved)
        release_materialized(rows)
        return unresolved, unresolved.count()

    rows, remaining, previous_remaining = (
        candidates.withColumn(_COMPONENT_COLUMN, lit(0)),
        math.inf,
        math.inf,
    )
    while rows_per_replay < remaining <= previous_remaining / 2:
        earliest = _with_first_arrivals(rows, keys).filter(
            array_min("_firsts") == col(_ARRIVAL_COLUMN)
        )
        previous_remaining, (rows, remaining) = remaining, accept_rows(rows, earliest)
    if remaining > rows_per_replay:
        previous_rows, rows = rows, materialize(_with_component_ids(rows, keys))
        release_materialized(previous_rows)
    while remaining > rows_per_replay:
        rows, remaining = accept_rows(
            rows,
            _replay_inserts(
                _with_first_arrivals(rows, keys),
                keys,
                math.ceil(remaining / rows_per_replay),
            ),
        )
    if remaining:
        accepted_dfs.append(
            materialize(
                _replay_inserts(_with_first_arrivals(rows, keys), keys, 1).select(
                    _ARRIVAL_COLUMN, *keys
                )
            )
        )
    release_materialized(rows)
    return stack(accepted_dfs)


def _with_first_arrivals(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``_firsts``: for each key, the earliest arrival of a row with the same value."""
    joined = rows
    for key in keys:
        joined = join_many_to_one(
            joined,
            rows.groupBy(key).agg(F.min(_ARRIVAL_COLUMN).alias(f"_first_{key}")),
            [key],
        )
    return joined.select(
        *rows.columns, array(*[f"_first_{key}" for key in keys]).alias("_firsts")
    )


def _with_component_ids(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Label each row with its connected component id: the earliest arrival linked to it by shared key values."""
    roots = component_roots(
        _with_first_arrivals(rows, keys).select(_ARRIVAL_COLUMN, explode("_firsts"))
    )
    joined = rows.join(roots, col(_ARRIVAL_COLUMN) == col("node"), "left")
    return joined.select(
        _ARRIVAL_COLUMN,
        *keys,
        coalesce("root", _ARRIVAL_COLUMN).alias(_COMPONENT_COLUMN),
    )


def _replay_inserts(
    candidates: DataFrame, keys: Sequence[str], num_partitions: int
) -> DataFrame:
    """Replay the inserts in each partition independently, and return the rows that are definitely accepted.

    A key value is unresolved if it also occurs in an earlier partition or in an unresolved row. Rows are sorted by
    component, so only components that span a partition boundary have unresolved values, and never in their first
    partition.
    """

    def filter_accepted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, inserted, unresolved = set(), set(), set()
        for batch in batches:
            accepted_mask = []
            for earliest_flags, *values in zip(
                *(batch[name].to_pylist() for name in ["_earliest", *keys])
            ):
                key_entries = list(enumerate(values))
                unresolved.update(
                    entry
                    for entry, is_earliest in zip(key_entries, earliest_flags)
                    if not is_earliest and entry not in seen
                )
                seen.update(key_entries)
                is_available = inserted.isdisjoint(key_entries)
                is_resolved = unresolved.isdisjoint(key_entries)
                if is_available:
                    (inserted if is_resolved else unresolved).update(key_entries)
                accepted_mask.append(is_available and is_resolved)
            yield batch.filter(pa.array(accepted_mask, pa.bool_()))

    rows = candidates.withColumn(
        "_earliest",
        transform(
            "_firsts", lambda first_arrival: first_arrival == col(_ARRIVAL_COLUMN)
        ),
    )
    sorted_rows = rows.repartitionByRange(
        num_partitions, _COMPONENT_COLUMN, _ARRIVAL_COLUMN
    ).sortWithinPartitions(_COMPONENT_COLUMN, _ARRIVAL_COLUMN)
    replay_input = sorted_rows.select(_ARRIVAL_COLUMN, *keys, "_earliest")
    return replay_input.mapInArrow(filter_accepted, replay_input.schema)
