"""Ledger of the deliveries submitted to a table and their validation results."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from tillwright.operators.joins import null_safe_join
from tillwright.schemas import BATCH_FEED, DELIVERY_ID, STRING, build_schema
from tillwright.sources.tables import Table

_ENTRY_SCHEMA = build_schema(DELIVERY_ID, violations=STRING, label=STRING)


def normalize_deliveries(batch_df: DataFrame) -> DataFrame:
    """Default a missing or null ``feed`` to ``BATCH_FEED``. Raise ``ValueError`` if any ``row_id`` is null."""
    if not batch_df.filter(col("row_id").isNull()).isEmpty():
        raise ValueError(
            "every delivery needs a row_id, by which it is recognised when it is offered again"
        )
    feed_col = col("feed") if "feed" in batch_df.columns else lit(None)
    return batch_df.withColumn("feed", coalesce(feed_col, lit(BATCH_FEED)))


class DeliveryLedger:
    """Validation results for a table's deliveries, retained even after corrections replace the rows.

    Results are written first, under a new label, and are committed only once the table has a batch with that label.
    The rows and their results therefore take effect atomically.
    """

    def __init__(self, table: Table) -> None:
        self._table = table
        self._entries = Table(table.spark, f"{table.path}/deliveries", _ENTRY_SCHEMA)

    def with_decisions(self, deliveries_df: DataFrame, output_col: str) -> DataFrame:
        """Add the recorded violations to deduplicated deliveries as ``output_col``, null for unseen deliveries."""
        uncommitted_labels = sorted(
            set(self._entries.labels()) - set(self._table.labels())
        )
        entries_df = self._entries.read_matching(
            deliveries_df, DELIVERY_ID.names
        ).filter(~col("label").isin(uncommitted_labels))
        violations_df = entries_df.groupBy(*DELIVERY_ID.names).agg(
            F.min("violations").alias(output_col)
        )
        return null_safe_join(deliveries_df, violations_df, DELIVERY_ID.names, "left")

    def record(self, validated_df: DataFrame) -> str:
        """Record the ``violations`` of new deliveries, and return the batch label to use when writing their rows."""
        label = f"load_{uuid.uuid4().hex}"
        self._entries.append(validated_df.withColumn("label", lit(label)), label)
        self._entries.compact_if_due()
        return label
