"""Run data quality checks on the stored sales."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillwright.operators.quality import quality_summary
from tillwright.schemas import SALES
from tillwright.session import checkpoint_dataframe
from tillwright.sources import files
from tillwright.sources.collections import read_collection
from tillwright.sources.delimited import write_report

CHECKED_FIELDS = (
    "sale_id",
    "product_id",
    "customer_id",
    "quantity",
    "total_amount",
    "date",
    "status",
)
REPORT_FOLDER = "data_quality_report"


def run_quality_check(
    spark: SparkSession,
    source: str,
    out_dir: str | None = None,
    format: str = "parquet",
    **options: str,
) -> DataFrame:
    """Return one row of data quality metrics for the sales in ``source``.

    If ``out_dir`` is set, also write the completeness metrics there as a single-row report. If that report already
    exists, fail before reading any data.
    """
    summary = quality_summary(
        read_collection(spark, source, SALES, format, CHECKED_FIELDS, **options)
    )
    if out_dir is not None:
        report_path = f"{out_dir}/{REPORT_FOLDER}"
        files.raise_if_exists(spark, report_path)
        summary = checkpoint_dataframe(summary)
        write_report(
            summary.select("total_records", "non_null_sale_ids", "non_null_amounts"),
            report_path,
        )
    return summary
