"""Read and append to collections: typed tables, raw JSON documents, or databases accessed through a connector."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from tillwright.functions.columns import prevent_inlining
from tillwright.functions.json_values import parse_exported_json, parse_strict_json
from tillwright.schemas import STRING, TABLE_SCHEMAS, build_schema
from tillwright.sources.tables import current_version_path, active_files_filter_sql

# Document timestamps are UTC with millisecond precision, the format that parse_documents accepts.
JSON_DOCUMENT_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'",
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of table ``name`` under ``data_dir``."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a known table from ``data_dir`` using its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def parse_documents(
    documents: DataFrame, schema: StructType, body_col: str = "body"
) -> DataFrame:
    """Replace the JSON column ``body_col`` with the top-level fields defined in ``schema``.

    Missing or mistyped fields become null, and rows whose body is not a single well-formed JSON object are
    dropped. Use :func:`tillwright.operators.validation.validate_documents` to keep them and report the violations.
    """
    return _extract_json_fields(
        documents, parse_strict_json(body_col, schema), body_col
    )


def _extract_json_fields(
    documents: DataFrame, parsed_struct: Column, body_col: str
) -> DataFrame:
    passthrough_cols = [name for name in documents.columns if name != body_col]
    parsed_df = documents.withColumn("_fields", prevent_inlining(parsed_struct))
    return parsed_df.filter(col("_fields").isNotNull()).select(
        *passthrough_cols, "_fields.*"
    )


def read_collection(
    spark: SparkSession,
    source: str | None,
    schema: StructType,
    format: str = "parquet",
    columns: Sequence[str] | None = None,
    envelope: StructType | None = None,
    **options: str,
) -> DataFrame:
    """Read a collection into typed rows, selecting ``columns`` (by default, all fields in ``schema``).

    ``format`` is ``json`` for JSON Lines files, or any other Spark data source; ``options`` are passed to the
    reader. If the rows are messages with a raw document in a ``body`` column, pass the schema of the other
    columns to keep as ``envelope``. Malformed documents never fail the read. If ``source`` points to a
    :class:`tillwright.sources.tables.Table`, its current version is read.
    """
    version_path = (
        current_version_path(spark, source) if source and format == "parquet" else None
    )
    projected_schema = StructType([schema[name] for name in columns or schema.names])
    if format == "json":
        return _extract_json_fields(
            spark.read.options(**options).text(source),
            parse_exported_json("value", schema, projected_schema),
            "value",
        )
    read_schema = schema if envelope is None else build_schema(envelope, body=STRING)
    df = spark.read.load(version_path or source, format, read_schema, **options)
    if version_path:
        df = df.filter(active_files_filter_sql(spark, version_path))
    return (
        df.select(*projected_schema.names)
        if envelope is None
        else parse_documents(df, projected_schema)
    )


def append_collection(
    df: DataFrame, target: str | None, format: str = "parquet", **options: str
) -> None:
    """Bulk-append rows to a collection, creating it if needed. Rows are not validated, and reruns append duplicates."""
    defaults = JSON_DOCUMENT_OPTIONS if format == "json" else {}
    df.write.save(target, format, mode="append", **{**defaults, **options})
