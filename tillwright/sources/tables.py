"""Parquet tables with atomic writes, so an interrupted job cannot corrupt them.

A table is a naming convention over ordinary Spark writes::

    <table>/v000000002/batch=000000001-<label>/part-*.parquet

An append publishes a new batch directory and a replace publishes the next version directory, each with a single
rename. Nothing is overwritten, so concurrent readers are unaffected. A table supports one writer at a time.

A batch that rewrites a few files lists the originals in ``_retired``, and readers skip them. Each version is
self-contained, so all but the latest can be deleted.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    expr,
    isnull,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
)
from pyspark.sql.types import StructType

from tillwright.functions.columns import all_of, any_of
from tillwright.operators.joins import (
    join_many_to_one,
    null_safe_join,
    split_by_bloom_filter,
)
from tillwright.operators.ordered import latest_per_key
from tillwright.operators.views import parquet_relation
from tillwright.schemas import STRING, TIMESTAMP, build_schema
from tillwright.session import materialize, release_materialized, use_small_tasks
from tillwright.sources import files

BATCH_COLUMN = "batch"
_VERSION_PATTERN = "v" + "[0-9]" * 9
_RELATIVE_FILE_PATH_SQL = (
    f"substring_index(_metadata.file_path, '/{BATCH_COLUMN}=', -1)"
)

# Compact once a table has this many batches and the appended ones make up this fraction of its bytes, which keeps
# the cost proportional to the appended data. Always compact at MAX_BATCHES, because listing the batches gets slow.
COMPACT_BATCHES = 64
COMPACTION_RATIO = 0.1
MAX_BATCHES = 2_048


def current_version_path(spark: SparkSession, folder: str) -> str | None:
    """Return the path of the latest version published in ``folder``, or None if there is none."""
    name = files.find_last_name(spark, folder, _VERSION_PATTERN)
    return name and f"{folder}/{name}"


def next_version_path(spark: SparkSession, folder: str) -> str:
    """Return the path for the next version in ``folder``."""
    current_path = current_version_path(spark, folder)
    number = int(current_path.rpartition("v")[2]) if current_path else 0
    return f"{folder}/v{number + 1:09d}"


def _read_json_list(spark: SparkSession, version: str, pattern: str) -> list[str]:
    path = files.find_last_path(spark, version, pattern)
    return json.loads(files.read_text(spark, path)) if path else []


def _read_retired_files(spark: SparkSession, version: str) -> list[str]:
    return _read_json_list(spark, version, f"{BATCH_COLUMN}=*/_retired")


def _file_filter_sql(file_paths: Sequence[str]) -> str:
    return (
        f"{_RELATIVE_FILE_PATH_SQL} IN ({', '.join(map(repr, file_paths))})"
        if file_paths
        else "false"
    )


def active_files_filter_sql(spark: SparkSession, version: str) -> str:
    """Return a SQL predicate that excludes a version's retired files. Spark evaluates it during file listing."""
    return f"NOT ({_file_filter_sql(_read_retired_files(spark, version))})"


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame that the optimizer knows is empty, so that joins with it are optimized away."""
    return spark.createDataFrame([], schema).limit(0)


def write_parquet(df: DataFrame, path: str) -> None:
    """Write ``df`` as Parquet without repartitioning."""
    df.write.parquet(path)


@dataclass(frozen=True)
class Table:
    """A versioned Parquet table with a declared schema.

    With a ``key``, appending is an upsert: a row supersedes rows with the same key in earlier batches, so write
    cost scales with the change rather than with the table. ``layout`` writes the files of one batch.
    With ``copy_of``, the table is initialized from the Parquet data at that path, which is copied lazily.
    A new version retains the last ``kept_labels`` batch labels (all by default). ``after_rewrite`` is called when
    :meth:`relation` has changed. With ``layout_carries``, ``layout`` accepts previously written rows as ``carried``.
    """

    spark: SparkSession
    path: str
    schema: StructType
    key: Sequence[str] = ()
    layout: Callable[[DataFrame, str], None] = write_parquet
    copy_of: str | None = None
    kept_labels: int | None = None
    after_rewrite: Callable[[], object] | None = None
    layout_carries: bool = False

    def location(self) -> str | None:
        """Return the directory of the current version, or None if the table does not exist yet."""
        return current_version_path(self.spark, self.path)

    def relation(self) -> str:
        """Return a SQL subquery that reads an unkeyed table, including later appends."""
        location = self.location()
        if location is None:
            raise FileNotFoundError(f"there is no table at {self.path}")
        return f"(SELECT * FROM {parquet_relation(location)} WHERE {active_files_filter_sql(self.spark, location)})"

    def read(self, where: Column | None = None) -> DataFrame:
        """Read a snapshot of the table. Later writes do not change the returned DataFrame.

        ``where`` is pushed down to the scans, so for a keyed table it may reference only key columns.
        """
        location = self.location()
        where = lit(True) if where is None else where
        if location is None and self.copy_of:
            return (
                self.spark.read.schema(self.schema).parquet(self.copy_of).filter(where)
            )
        if location is None:
            return empty_dataframe(self.spark, self.schema)
        df = self._scan(location).filter(where)
        if self.key and self._batch_count(location) > 1:
            in_first_batch = col(BATCH_COLUMN).startswith(f"{1:09d}")
            updates_df = df.filter(~in_first_batch)
            unchanged_df = null_safe_join(
                df.filter(in_first_batch),
                updates_df.select(*self.key),
                self.key,
                "left_anti",
            )
            df = unchanged_df.unionByName(
                latest_per_key(updates_df, self.key, [BATCH_COLUMN])
            )
        return df.select(*self.schema.names)

    def in_last_batch(self) -> Column:
        """Return a predicate for :meth:`read` that selects the rows of the latest batch."""
        return col(BATCH_COLUMN).startswith(f"{self._batch_count(self.location()):09d}")

    def read_matching(
        self, keys_df: DataFrame, columns: Sequence[str], stragglers: int = 0
    ) -> DataFrame:
        """Return the rows that match ``keys_df`` on ``columns``, which must be key columns if the table is keyed.

        Parquet statistics skip row groups outside the value ranges of ``keys_df``. The smallest ``stragglers``
        values of the first column are matched individually, so that a few old outliers do not widen its range.
        """
        if self.location() is None and not self.copy_of:
            return self.read()
        in_range_df = self.read(_build_pushdown_filter(keys_df, columns, stragglers))
        return null_safe_join(
            in_range_df, keys_df.select(*columns).distinct(), columns, "left_semi"
        )

    def create(self, df: DataFrame) -> None:
        """Create the table from ``df`` if it does not exist."""
        if self.location() is None:
            self.replace(df)

    def replace(
        self, df: DataFrame, label: str = "", carried: DataFrame | None = None
    ) -> None:
        """Replace the table's contents with ``df`` and any ``carried`` rows. ``df`` may be derived from the table."""
        with files.staged(
            self.spark, next_version_path(self.spark, self.path)
        ) as staging_path:
            self._write(df, f"{staging_path}/{_batch_dir_name(1, label)}", carried)
            if labels := self.labels()[-(self.kept_labels or 0) :]:
                files.write_text(
                    self.spark, f"{staging_path}/_labels", json.dumps(labels)
                )
        if self.after_rewrite:
            self.after_rewrite()

    def revise(
        self,
        keys_df: DataFrame,
        column: str,
        update_fn: Callable[[DataFrame], DataFrame],
        label: str = "",
        passthrough_fn: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> None:
        """Atomically replace the rows that match ``keys_df`` on ``column`` with the output of ``update_fn``.

        Finding matches scans only that column. Only the affected files are rewritten, or the whole table once half
        of a version's files would be retired. ``update_fn`` also receives Bloom filter false positives, which it must
        preserve. The other rows in those files go through ``passthrough_fn`` unshuffled. The table must be unkeyed.
        """
        location = self.location()
        distinct_keys_df = keys_df.select(column).distinct()
        if location is None:
            candidates_df, unmatched_df = split_by_bloom_filter(
                self.read(), distinct_keys_df, column
            )
            self.replace(
                update_fn(candidates_df)
                .to(self.schema)
                .unionByName(passthrough_fn(unmatched_df)),
                label,
            )
            return
        df = self._scan(location)
        in_range_df = df.filter(_build_pushdown_filter(keys_df, [column])).select(
            column, expr(_RELATIVE_FILE_PATH_SQL).alias("_file")
        )
        candidate_keys_df, _ = split_by_bloom_filter(in_range_df, keys_df, column)
        matched_keys_df = materialize(
            join_many_to_one(candidate_keys_df, distinct_keys_df, [column], "left_semi")
        )
        affected_files = [
            file_path
            for (file_path,) in matched_keys_df.select("_file").distinct().collect()
        ]
        retired_files = _read_retired_files(self.spark, location) + affected_files
        is_full_rewrite = 2 * len(retired_files) >= len(df._jdf.inputFiles())
        candidates_df, unmatched_df = split_by_bloom_filter(
            self.read(
                None if is_full_rewrite else expr(_file_filter_sql(affected_files))
            ),
            matched_keys_df,
            column,
        )
        candidates_df = materialize(candidates_df)
        if is_full_rewrite:
            self.replace(update_fn(candidates_df), label, passthrough_fn(unmatched_df))
        else:
            with files.staged(
                self.spark, self._next_batch(location, label)
            ) as staging_path:
                self._write(
                    update_fn(candidates_df), staging_path, passthrough_fn(unmatched_df)
                )
                files.write_text(
                    self.spark, f"{staging_path}/_retired", json.dumps(retired_files)
                )
            if self.after_rewrite:
                self.after_rewrite()
        release_materialized(matched_keys_df, candidates_df)

    def append(self, df: DataFrame, label: str = "") -> None:
        """Append ``df``, creating the table if needed. Skip the write if ``label`` is already committed."""
        if self.copy_of:
            self.create(self.read())
        location = self.location()
        if location is None:
            self.replace(df, label)
        elif not (label and self.has_batch(label)):
            with files.staged(
                self.spark, self._next_batch(location, label)
            ) as staging_path:
                self._write(df, staging_path)

    def append_new(self, df: DataFrame, columns: Sequence[str]) -> None:
        """Append only the rows with no existing match on ``columns``, making the write idempotent."""
        self.append(
            null_safe_join(
                df,
                self.read_matching(df, columns).select(*columns),
                columns,
                "left_anti",
            )
        )

    def labels(self) -> list[str]:
        """Return the batch labels, oldest first, including those retained from earlier versions."""
        location = self.location()
        if location is None:
            return []
        current_labels = [
            name.partition("-")[2]
            for name in files.list_names(self.spark, location, f"{BATCH_COLUMN}=*-*")
        ]
        return _read_json_list(self.spark, location, "_labels") + current_labels

    def has_batch(self, label: str) -> bool:
        """Return whether ``label`` is in :meth:`labels`, without listing them all."""
        location = self.location()
        if location is None:
            return False
        in_current_version = (
            files.count_names(self.spark, location, f"{BATCH_COLUMN}={'?' * 9}-{label}")
            > 0
        )
        return in_current_version or label in _read_json_list(
            self.spark, location, "_labels"
        )

    def compact(self) -> None:
        """Rewrite the table as a single batch."""
        self.replace(self.read())

    def compact_if_due(self) -> None:
        """Compact the table if it has reached the compaction thresholds."""
        location = self.location()
        if (
            location is None
            or (batch_count := self._batch_count(location)) < COMPACT_BATCHES
        ):
            return
        first_batch_path = f"{location}/{files.find_last_name(self.spark, location, _batch_dir_name(1, '') + '*')}"
        appended_ratio = 1 - files.get_size_bytes(
            self.spark, first_batch_path
        ) / files.get_size_bytes(self.spark, location)
        if appended_ratio >= COMPACTION_RATIO or batch_count >= MAX_BATCHES:
            self.compact()

    def _scan(self, version: str) -> DataFrame:
        df = self.spark.read.schema(
            build_schema(self.schema, **{BATCH_COLUMN: STRING})
        ).parquet(version)
        return df.filter(active_files_filter_sql(self.spark, version))

    def _next_batch(self, version: str, label: str) -> str:
        return f"{version}/{_batch_dir_name(self._batch_count(version) + 1, label)}"

    def _batch_count(self, version: str) -> int:
        return files.count_names(self.spark, version, f"{BATCH_COLUMN}=*")

    def _write(
        self, df: DataFrame, path: str, carried: DataFrame | None = None
    ) -> None:
        if carried is None:
            self.layout(df.to(self.schema), path)
        elif self.layout_carries:
            # Keep tasks small: each sorts the carried rows it reads, which are far larger in memory than on disk.
            with use_small_tasks(self.spark):
                self.layout(df.to(self.schema), path, carried=carried.to(self.schema))
        else:
            self.layout(df.to(self.schema).unionByName(carried.to(self.schema)), path)


def _build_pushdown_filter(
    df: DataFrame, columns: Sequence[str], stragglers: int = 0
) -> Column:
    """Build a predicate covering every value in ``columns``, with literal bounds for Parquet predicate pushdown."""
    # Collect timestamps as epoch microseconds, because Python would convert them to local time and back.
    timestamp_cols = {name for name in columns if df.schema[name].dataType == TIMESTAMP}
    values_df = df.select(
        *(
            unix_micros(name).alias(name) if name in timestamp_cols else name
            for name in columns
        )
    )
    column_stats = values_df.agg(
        *(struct(F.min(name), F.max(name), bool_or(isnull(name))) for name in columns)
    ).first()

    def build_column_filter(
        name: str, low: object, high: object, has_null: bool
    ) -> Column:
        def to_literal(value: object) -> Column:
            return (
                timestamp_micros(lit(value)) if name in timestamp_cols else lit(value)
            )

        outliers = []
        if stragglers and name == columns[0] and low is not None:
            smallest_df = (
                values_df.select(name)
                .dropna()
                .distinct()
                .orderBy(name)
                .limit(stragglers + 1)
            )
            *outliers, low = (value for (value,) in smallest_df.collect())
        conditions = [col(name) == to_literal(value) for value in outliers]
        conditions += (
            []
            if low is None
            else [col(name).between(to_literal(low), to_literal(high))]
        )
        return any_of([*conditions, isnull(name)] if has_null else conditions)

    return all_of(
        build_column_filter(name, *stats) for name, stats in zip(columns, column_stats)
    )


def _batch_dir_name(number: int, label: str) -> str:
    if not re.fullmatch(r"[\w.-]*", label, re.ASCII):
        raise ValueError(
            f"a batch label may hold only letters, digits, '_', '.' and '-': {label!r}"
        )
    return (
        f"{BATCH_COLUMN}={number:09d}-{label}"
        if label
        else f"{BATCH_COLUMN}={number:09d}"
    )
