"""Batch sales analysis that writes five reports from the stored sales."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, lit, row_number, when

from tillwright.functions.money import to_rounded_cents
from tillwright.operators.joins import stack
from tillwright.operators.reports import analysis_reports
from tillwright.schemas import DOUBLE, LONG, SALES, STRING, build_schema
from tillwright.sources import files
from tillwright.sources.collections import read_collection
from tillwright.sources.delimited import read_report, write_report

REPORT_SCHEMAS = {
    "sales_by_region": build_schema(
        region=STRING,
        total_orders=LONG,
        total_revenue=DOUBLE,
        avg_order_value=DOUBLE,
        total_quantity=LONG,
    ),
    "top_products": build_schema(
        product_id=STRING,
        order_count=LONG,
        total_quantity_sold=LONG,
        total_revenue=DOUBLE,
        avg_unit_price=DOUBLE,
        min_price=DOUBLE,
        max_price=DOUBLE,
    ),
    "monthly_trends": build_schema(
        year_month=STRING,
        monthly_orders=LONG,
        monthly_revenue=DOUBLE,
        avg_monthly_order=DOUBLE,
        monthly_quantity=LONG,
    ),
    "payment_analysis": build_schema(
        payment_method=STRING,
        transaction_count=LONG,
        total_revenue=DOUBLE,
        avg_transaction_amount=DOUBLE,
        percentage=DOUBLE,
    ),
    "customer_segments": build_schema(
        segment=STRING,
        customer_count=LONG,
        avg_customer_value=DOUBLE,
        segment_revenue=DOUBLE,
    ),
}


def run_sales_analysis(
    spark: SparkSession,
    source: str,
    out_dir: str,
    format: str = "parquet",
    **options: str,
) -> DataFrame:
    """Write the five reports for the sales in ``source`` to ``out_dir``, and return :func:`read_report_rows`.

    All reports are staged before any is published. A run interrupted while publishing resumes from its staged
    output, so all five reflect the same sales snapshot. A completed run is never overwritten.
    """
    # Reports are staged and published in the same order, so staging is complete if the last report is staged.
    last_report = next(reversed(REPORT_SCHEMAS))
    if staged_name := files.find_last_name(
        spark, out_dir, f"{files.STAGING_PREFIX}*-{last_report}"
    ):
        staging_prefix = f"{out_dir}/{staged_name.removesuffix(last_report)}"
    else:
        for name in REPORT_SCHEMAS:
            files.raise_if_exists(spark, f"{out_dir}/{name}")
        staging_prefix = f"{out_dir}/{files.STAGING_PREFIX}{uuid.uuid4().hex}-"
        reports = analysis_reports(
            read_collection(spark, source, SALES, format, **options)
        )
        for name in REPORT_SCHEMAS:
            write_report(reports[name], staging_prefix + name)
    for name in REPORT_SCHEMAS:
        if files.exists(spark, staging_prefix + name):
            files.publish(spark, staging_prefix + name, f"{out_dir}/{name}")
    return read_report_rows(spark, out_dir)


def read_report_rows(spark: SparkSession, out_dir: str) -> DataFrame:
    """Return the union of the five reports, with each row's label, position, member count, revenue and average."""

    def read_normalized_report(name: str) -> DataFrame:
        label_col, count_col, *metric_cols = REPORT_SCHEMAS[name].names
        revenue_col = next(
            column for column in metric_cols if column.endswith("revenue")
        )
        report = read_report(spark, f"{out_dir}/{name}", REPORT_SCHEMAS[name])
        return report.select(lit(name), label_col, count_col, revenue_col).toDF(
            "report", "label", "members", "revenue"
        )

    is_ranked = col("report").isin("sales_by_region", "top_products")
    window = Window.partitionBy("report").orderBy(
        when(is_ranked, to_rounded_cents("revenue")).desc(), "label"
    )
    position = when(
        is_ranked | (col("report") == "monthly_trends"), row_number().over(window)
    )
    average = col("revenue") / col("members")
    return stack(map(read_normalized_report, REPORT_SCHEMAS)).select(
        "report",
        "label",
        position.alias("position"),
        "members",
        "revenue",
        average.alias("average"),
    )
