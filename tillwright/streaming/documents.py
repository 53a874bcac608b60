"""Streaming ingestion of raw JSON sale documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from tillwright.operators.validation import validate_documents
from tillwright.schemas import (
    DELIVERY_ID,
    DOCUMENT_FEED,
    LONG,
    SALE_DOCUMENTS,
    SALES,
    STRING,
    build_schema,
)
from tillwright.streaming.base import DeduplicatingJob


def with_delivery_id(messages_df: DataFrame) -> DataFrame:
    """Add the ``row_id`` and ``feed`` columns that a store needs to load messages idempotently."""
    return messages_df.withColumns(
        {"row_id": col("message_id"), "feed": lit(DOCUMENT_FEED)}
    )


class DocumentLoader(DeduplicatingJob):
    """Deduplicate messages, appending valid ones to the typed ``sales`` table and invalid ones to ``quarantine``."""

    source_table = "sale_documents"
    id_column = "message_id"
    time_column = "received_at"

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.sales = self.log(
            "sales", build_schema(build_schema(message_id=LONG), SALES, DELIVERY_ID)
        )
        self.quarantine = self.log(
            "quarantine", build_schema(SALE_DOCUMENTS, violations=STRING)
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Validate messages and null out valid bodies before the shuffle, as only invalid ones are needed downstream."""
        return validate_documents(stream_df).withColumn(
            "body", when(col("violations") != "", col("body"))
        )

    def apply(self, batch_df: DataFrame, batch_label: str) -> None:
        new_df = batch_df.filter("is_new")
        is_valid = col("violations") == ""
        self.sales.append(with_delivery_id(new_df.filter(is_valid)), batch_label)
        self.quarantine.append(new_df.filter(~is_valid), batch_label)

    def result(self) -> DataFrame:
        return self.sales.read().drop(*DELIVERY_ID.names)
