"""Ingest sales from landing files, raw documents and typed batches into the table used by all reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, substring_index, when

from tillwright.jobs.landing import process_new_files
from tillwright.jobs.loads import validate_and_load, count_load_outcomes
from tillwright.operators.joins import stack
from tillwright.operators.validation import validate_documents
from tillwright.schemas import (
    BATCH_FEED,
    BOOLEAN,
    DOCUMENT_FEED,
    FILE_FEED,
    INCOMING_SALES,
    SALES,
    STRING,
    build_schema,
)
from tillwright.sources.store import SalesStore
from tillwright.sources.tables import empty_dataframe
from tillwright.streaming.documents import with_delivery_id

CORRUPT_LINE = "corrupt_line"
STORED = "stored"

_INTAKE_SCHEMA = build_schema(
    INCOMING_SALES, feed=STRING, raw=STRING, violations=STRING
)


def ingest_sales(
    store: SalesStore,
    landing: str | None = None,
    documents: DataFrame | None = None,
    batch: DataFrame | None = None,
    landing_format: str = "csv",
    **landing_options: str,
) -> DataFrame:
    """Validate and append new sales from each given feed, and return the outcome counts per ``source``.

    Corrupt lines, invalid documents and rejected rows are quarantined in the sales rejects table with their feed,
    ``violations`` and, for unparseable input, ``raw`` text. Feeds can be loaded in any order and replayed safely:
    each delivery is stored or quarantined once, and is counted as ``offered_before`` on later runs.
    """
    table = store.table("sales_data")
    constraints = store.constraints("sales_data")
    results = {}

    def load_deliveries(source: str, deliveries: DataFrame) -> None:
        outcomes = validate_and_load(
            deliveries.to(_INTAKE_SCHEMA),
            table,
            store.rejects_path("sales_data"),
            constraints,
        )
        results.setdefault(source, []).append(outcomes.select("violations", "is_new"))

    def load_lines(lines: DataFrame, batch_label: str) -> None:
        violations = when(col("bad_line").isNotNull(), CORRUPT_LINE)
        load_deliveries(
            FILE_FEED,
            lines.withColumns({"raw": col("bad_line"), "violations": violations}),
        )

    if landing is not None:
        results[FILE_FEED] = [
            empty_dataframe(
                store.spark, build_schema(violations=STRING, is_new=BOOLEAN)
            )
        ]
        checkpoint_dir = f"{store.path}/landing_checkpoints"
        process_new_files(
            store.spark,
            landing,
            checkpoint_dir,
            load_lines,
            SALES,
            landing_format,
            **landing_options,
        )
    if documents is not None:
        validated = with_delivery_id(
            validate_documents(documents, rules=constraints.rules)
        )
        load_deliveries(
            DOCUMENT_FEED,
            validated.withColumn("raw", when(col("violations") != "", col("body"))),
        )
    if batch is not None:
        load_deliveries(BATCH_FEED, batch)
    if not results:
        raise ValueError("give a landing folder, documents or a batch")
    return stack(
        count_load_outcomes(stack(dfs)).select(lit(name).alias("source"), "*")
        for name, dfs in results.items()
    )


def sales_by_source(store: SalesStore) -> DataFrame:
    """Return the store's sales with their feed type as ``source``, defaulting to ``stored`` if there is no feed."""
    source = coalesce(substring_index("feed", ":", 1), lit(STORED))
    return store.table("sales_data").read().select(*SALES.names, source.alias("source"))
