"""Incrementally load CSV or JSON files from a landing directory into a typed table."""

from __future__ import annotations

import hashlib
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    lit,
    monotonically_increasing_id,
    replace,
    substr,
    url_decode,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from tillwright.functions.json_values import parse_strict_json
from tillwright.operators.joins import join_many_to_one
from tillwright.schemas import DELIVERY_ID, FILE_FEED, SALES, STRING, build_schema
from tillwright.session import materialize, release_materialized
from tillwright.sources import files
from tillwright.sources.delimited import parse_lines
from tillwright.sources.tables import Table
from tillwright.streaming.base import create_file_stream_reader

# Micro-batch size limit for backlogs. Bounds both the intermediate table and the work lost on interruption.
MAX_BYTES_PER_BATCH = 256 * 1024**3


def ingest_files(
    spark: SparkSession,
    landing: str,
    target: str,
    schema: StructType = SALES,
    format: str = "csv",
    **options: str,
) -> DataFrame:
    """Load new files from ``landing`` and return all rows in ``target``, including quarantined ones.

    A ``csv`` file starts with a header line, and a ``json`` file has one document per line. Parsed lines are
    appended to the table ``target``, as deliveries that a store can load. Corrupt lines go to the table in its
    ``quarantine`` subdirectory as ``bad_line``. Both include the file name relative to ``landing``. ``options`` are
    passed to Spark's text source.
    """
    target_table = Table(
        spark, target, build_schema(build_schema(file_name=STRING), schema, DELIVERY_ID)
    )
    quarantine = Table(
        spark, f"{target}/quarantine", build_schema(file_name=STRING, bad_line=STRING)
    )

    def write_batch(lines: DataFrame, batch_label: str) -> None:
        target_table.append(lines.filter(col("bad_line").isNull()), batch_label)
        quarantine.append(lines.filter(col("bad_line").isNotNull()), batch_label)

    process_new_files(
        spark, landing, f"{target}/checkpoints", write_batch, schema, format, **options
    )
    return (
        target_table.read()
        .drop(*DELIVERY_ID.names)
        .unionByName(quarantine.read(), allowMissingColumns=True)
    )


def process_new_files(
    spark: SparkSession,
    landing: str,
    checkpoint_dir: str,
    batch_handler: Callable[[DataFrame, str], None],
    schema: StructType = SALES,
    format: str = "csv",
    **options: str,
) -> None:
    """Parse files in ``landing`` not yet recorded in ``checkpoint_dir``, calling ``batch_handler`` per micro-batch.

    Each micro-batch has a label and is replayed with the same label after an interruption. Its rows have
    ``file_name``, the ``schema`` columns, ``bad_line``, and a delivery id derived from the file name and the line's
    position and content. The input is scanned once, and large files are split across tasks.
    """
    parse = PARSERS[format]
    root = files.qualify_path(spark, landing)
    source_id = hashlib.sha256(root.encode()).hexdigest()[:16]

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        content_hash = when(col("value") != "", xxhash64("value"))
        numbered = batch.withColumns(
            {"_line": monotonically_increasing_id(), "_text": content_hash}
        )
        parsed = materialize(parse(numbered, schema))
        # Positions are unique within a file because each split is read in order and has fewer lines than bytes.
        split_keys = ["file_name", "_offset"]
        position = col("_offset") + col("_line") - col("_first")
        split_starts = materialize(
            parsed.groupBy(*split_keys).agg(F.min("_line").alias("_first"))
        )
        lines = join_many_to_one(
            parsed.filter(col("_text").isNotNull()), split_starts, split_keys
        )
        records = lines.filter(position > 0) if format == "csv" else lines
        row_id = xxhash64(position, "_text")
        feed = concat(lit(f"{FILE_FEED}:"), "file_name")
        deliveries = records.select(
            "file_name",
            *schema.names,
            "bad_line",
            row_id.alias("row_id"),
            feed.alias("feed"),
        )
        batch_handler(deliveries, f"{source_id}_{batch_id}")
        release_materialized(parsed, split_starts)

    reader = create_file_stream_reader(spark).options(
        recursiveFileLookup=True, maxBytesPerTrigger=MAX_BYTES_PER_BATCH
    )
    raw_stream = reader.options(**options).text(landing)
    stream = raw_stream.select(
        "value",
        _relative_file_path(root),
        col("_metadata.file_block_start").alias("_offset"),
    )
    writer = stream.writeStream.foreachBatch(process_batch).trigger(availableNow=True)
    writer.start(checkpointLocation=f"{checkpoint_dir}/{source_id}").awaitTermination()


def _relative_file_path(root: str) -> Column:
    """Return the source file path relative to ``root``. Spark provides a URI in which ``+`` is literal, not a space."""
    path = url_decode(replace(col("_metadata.file_path"), lit("+"), lit("%2B")))
    return substr(path, lit(len(root) + 2)).alias("file_name")


def _parse_json(lines: DataFrame, schema: StructType) -> DataFrame:
    parsed = lines.withColumn("fields", parse_strict_json("value", schema))
    bad_line = when(col("fields").isNull(), col("value")).alias("bad_line")
    return parsed.select(*lines.drop("value").columns, "fields.*", bad_line)


PARSERS = {"csv": parse_lines, "json": _parse_json}
