"""Export the sales datasets used by the dashboard."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, lit, row_number

from tillwright.functions.columns import ColumnOrName
from tillwright.functions.money import finite
from tillwright.operators.dashboard import month_totals, region_totals
from tillwright.operators.joins import stack
from tillwright.operators.paging import sales_page
from tillwright.operators.reports import revenue_sort_order
from tillwright.schemas import SALES
from tillwright.sources import files
from tillwright.sources.collections import read_collection
from tillwright.sources.tables import (
    current_version_path,
    next_version_path,
    empty_dataframe,
)

DASHBOARD_PAGE_SIZE = 1000

_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def _with_position(totals: DataFrame, *order_by: ColumnOrName) -> DataFrame:
    return totals.select(
        row_number().over(Window.orderBy(*order_by)).alias("position"), "*"
    )


def _get_first_page(sales: DataFrame) -> DataFrame:
    sanitized = sales.withColumns(
        {name: finite(name) for name in ("unit_price", "total_amount")}
    )
    return sales_page(sanitized, limit=DASHBOARD_PAGE_SIZE)


DATASETS = {
    "sales_page": _get_first_page,
    "monthly_trends": lambda sales: _with_position(
        month_totals(sales), "year", "month"
    ),
    "sales_by_region": lambda sales: _with_position(
        region_totals(sales), *revenue_sort_order("total_sales", "region")
    ),
}


def export_dashboard(
    spark: SparkSession,
    source: str,
    out_dir: str,
    format: str = "parquet",
    **options: str,
) -> DataFrame:
    """Export each dataset as JSON to ``out_dir/<name>``, replacing the previous export, and return the records.

    A dataset that fails keeps its last successful version. The others are still exported, and the failures are raised
    together at the end. Replaced exports are archived in the hidden ``_earlier`` directory and need manual cleanup.
    """
    sales = read_collection(spark, source, SALES, format, **options)
    failures = {}
    for name, build in DATASETS.items():
        try:
            _replace_dataset(build(sales), out_dir, name)
        except Exception as exc:
            failures[name] = exc
    if failures:
        raise ExceptionGroup(
            f"could not export {', '.join(failures)}", list(failures.values())
        )
    return read_exported_records(spark, out_dir)


def _replace_dataset(records: DataFrame, out_dir: str, name: str) -> None:
    spark = records.sparkSession
    dataset_dir = f"{out_dir}/{name}"
    archive_dir = f"{out_dir}/_earlier/{name}"
    try:
        staging_dir = files.new_staging_path(dataset_dir)
        records.write.options(**_JSON_OPTIONS).json(staging_dir)
        if files.exists(spark, dataset_dir):
            files.publish(spark, dataset_dir, next_version_path(spark, archive_dir))
        files.publish(spark, staging_dir, dataset_dir)
    finally:
        # Roll back if this run or an earlier one was interrupted between the two renames.
        if not files.exists(spark, dataset_dir) and (
            backup_dir := current_version_path(spark, archive_dir)
        ):
            files.publish(spark, backup_dir, dataset_dir)


def read_dataset(spark: SparkSession, out_dir: str, name: str) -> DataFrame:
    """Read the latest successful export of a dataset."""
    dataset_dir = f"{out_dir}/{name}"
    path = (
        dataset_dir
        if files.exists(spark, dataset_dir)
        else current_version_path(spark, f"{out_dir}/_earlier/{name}")
    )
    if not path:
        raise FileNotFoundError(f"{name} was never exported to {out_dir}")
    return spark.read.options(**_JSON_OPTIONS).json(
        path, DATASETS[name](empty_dataframe(spark, SALES)).schema
    )


def read_exported_records(spark: SparkSession, out_dir: str) -> DataFrame:
    """Return the union of all three datasets, with each record's position, label and metrics."""
    null_average = lit(None).cast("double")
    columns = {
        "sales_page": ["sale_id", "total_amount", lit(1).cast("bigint"), null_average],
        "monthly_trends": ["period", "total_sales", "order_count", null_average],
        "sales_by_region": ["region", "total_sales", "order_count", "avg_order_value"],
    }
    return stack(
        read_dataset(spark, out_dir, name)
        .select(lit(name), col("position").cast("int"), *columns[name])
        .toDF(
            "dataset",
            "position",
            "label",
            "total_sales",
            "order_count",
            "avg_order_value",
        )
        for name in DATASETS
    )
