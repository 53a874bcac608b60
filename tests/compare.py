"""Helpers for comparing results, ignoring row order and allowing for floating-point error."""

import math
import uuid
from contextlib import contextmanager
from datetime import UTC, datetime
from pathlib import Path

import duckdb

_SPARK_TYPES = {
    "BIGINT": "bigint",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "DOUBLE": "double",
    "INTEGER": "int",
    "TIMESTAMP WITH TIME ZONE": "timestamp",
    "VARCHAR": "string",
}


def _normalize_value(value):
    if isinstance(value, dict):
        value = list(value.values())
    if isinstance(value, list | tuple):
        return tuple(map(_normalize_value, value))
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    if isinstance(value, float) and math.isnan(value):
        return "not a number"
    return value


def _row_sort_key(row):
    def is_number(value):
        return isinstance(value, int | float) and not isinstance(value, bool)

    labels = ["" if is_number(value) else repr(value) for value in row]
    numbers = [
        float(f"{value:.9g}") if isinstance(value, float) else value
        for value in row
        if is_number(value)
    ]
    return labels, numbers


def _values_equal(left, right):
    if isinstance(left, float) and isinstance(right, int | float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def collect_rows(result):
    """Return the rows of a DataFrame or any iterable as normalized tuples."""
    return [
        _normalize_value(row)
        for row in (result.collect() if hasattr(result, "collect") else result)
    ]


def assert_rows_equal(actual, expected, ordered=False):
    """Assert that two results contain the same rows. Row order is checked only if ``ordered`` is true."""
    actual = collect_rows(actual)
    expected = collect_rows(expected)
    if not ordered:
        actual = sorted(actual, key=_row_sort_key)
        expected = sorted(expected, key=_row_sort_key)
    for got, want in zip(actual, expected):
        assert len(got) == len(want) and all(
            map(_values_equal, got, want)
        ), f"got {got}, expected {want}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def count_scanned_rows(df):
    """Return the number of rows read by the first scan. ``df`` must have been collected with AQE disabled."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .collectLeaves()
        .head()
        .metrics()
        .apply("numOutputRows")
        .value()
    )


@contextmanager
def stages_run(spark):
    """Yield a list that is populated on exit with the metrics of each Spark stage run inside the block."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    stages = []
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield stages
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    stage_ids = {
        stage
        for job in tracker.getJobIdsForGroup(job_group)
        for stage in tracker.getJobInfo(job).stageIds
    }
    stages += [
        sc._jsc.sc().statusStore().lastStageAttempt(stage)
        for stage in stage_ids
        if tracker.getStageInfo(stage)
    ]


def run_sql(sql, data_dir):
    """Run DuckDB SQL over the Parquet tables in ``data_dir`` and return the column names, types and rows."""
    with duckdb.connect() as connection:
        for table in Path(data_dir).glob("*.parquet"):
            source = table / "*.parquet" if table.is_dir() else table
            connection.execute(
                f"CREATE VIEW {table.stem} AS FROM read_parquet('{source}')"
            )
        result = connection.sql(sql)
        return (
            result.columns,
            [str(sql_type) for sql_type in result.types],
            result.fetchall(),
        )


def assert_matches_sql(df, sql, data_dir):
    """Assert that a DataFrame's columns, primitive types and rows match the DuckDB result of ``sql``."""
    columns, sql_types, rows = run_sql(sql, data_dir)
    assert df.columns == columns
    for (name, spark_type), sql_type in zip(df.dtypes, sql_types):
        assert "<" in spark_type or spark_type == _SPARK_TYPES.get(
            sql_type
        ), f"{name} is {spark_type}, not {sql_type}"
    assert_rows_equal(df, rows)
