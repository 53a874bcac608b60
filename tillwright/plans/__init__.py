"""Predefined queries over a data directory, each a function of ``(spark, data_dir)``.

The data directory holds the tables in :data:`tillwright.schemas.TABLE_SCHEMAS` as ``<name>.parquet``. It is read-only:
queries that load, merge or stream do a dry run in a new scratch directory under ``spark.checkpoint.dir``.

Where a query can be expressed in SQL, ``sql/<name>.sql`` holds a DuckDB reference query, and the tests compare the two.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame, SparkSession

from tillwright.plans import analytics, loading, quality, reporting, streams, telemetry

Query = Callable[[SparkSession, str], DataFrame]

# Queries that must return the same rows as another query, and so share its reference SQL.
_SQL_ALIASES = {
    "stream_cluster_health": "cluster_health",
    "stream_monthly_trends": "monthly_trends",
}


def all_queries() -> dict[str, Query]:
    """Return all predefined queries, keyed by name."""
    return {
        name: function
        for module in (reporting, quality, loading, analytics, telemetry, streams)
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def sql_definition(name: str) -> str | None:
    """Return the reference SQL for a query, or None if it has none."""
    sql_file = resources.files(__name__) / "sql" / f"{_SQL_ALIASES.get(name, name)}.sql"
    return sql_file.read_text(encoding="utf-8") if sql_file.is_file() else None
