"""Tests that streaming results are independent of arrival order, batch boundaries and restarts."""

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import explode, format_string, lit, sequence

from tests.compare import assert_rows_equal, count_scanned_rows
from tests.rows import (
    START,
    parse_timestamp,
    make_incoming_row,
    make_df,
    make_snapshot,
    make_sale,
    write_file,
)
from tillwright.schemas import (
    INCOMING_SALES,
    PRODUCTS,
    SALE_DOCUMENTS,
    SALES,
    SNAPSHOTS,
)
from tillwright.session import using_settings
from tillwright.sources import tables
from tillwright.sources.collections import read_table
from tillwright.sources.tables import Table
from tillwright.streaming import clusters, documents, sales
from tillwright.streaming.base import read_stream

# Maps each query to its job class and the last table that job writes in a micro-batch.
JOBS = {
    "stream_sales_by_region": (sales.SalesByRegion, "result"),
    "stream_monthly_trends": (sales.MonthlyTrends, "result"),
    "stream_customer_segments": (sales.CustomerSegments, "result"),
    "stream_category_hourly": (sales.CategoryHourly, "seen"),
    "stream_corrected_revenue": (sales.CorrectedRevenue, "current"),
    "stream_quality_monitor": (sales.QualityMonitor, "seen"),
    "stream_load_documents": (documents.DocumentLoader, "seen"),
    "stream_cluster_health": (clusters.ClusterHealth, "result"),
    "stream_cluster_metrics": (clusters.ClusterMetrics, "result"),
    "stream_status_changes": (clusters.StatusChanges, "seen"),
    "stream_error_rates": (clusters.ErrorRates, "seen"),
}


def test_batch_written_but_not_checkpointed_is_counted_once(spark, tmp_path):
    class FailAfterWriteJob(sales.SalesByRegion):
        def store(self, batch_df, batch_label):
            super().store(batch_df, batch_label)
            raise RuntimeError("stopped by the test")

    source_dir = tmp_path / "arrivals"
    job_dir = str(tmp_path / "job")
    write_file(source_dir / "a.parquet", SALES, [make_sale()])
    with pytest.raises(Exception, match="stopped by the test"):
        FailAfterWriteJob(spark, job_dir).catch_up(str(source_dir))
    write_file(source_dir / "b.parquet", SALES, [make_sale()])
    assert_rows_equal(
        sales.SalesByRegion(spark, job_dir).catch_up(str(source_dir)),
        [("North", 20.0, 2, 10.0)],
    )


def test_compaction_between_micro_batches_preserves_results(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "COMPACT_BATCHES", 2)
    for batch_id in range(3):
        write_file(
            tmp_path / "arrivals" / f"{batch_id}.parquet",
            INCOMING_SALES,
            [make_incoming_row(0), make_incoming_row(batch_id)],
        )
    job = sales.QualityMonitor(spark, str(tmp_path / "job"))
    daily_df = job.catch_up(
        read_stream(
            spark, str(tmp_path / "arrivals"), INCOMING_SALES, maxFilesPerTrigger="1"
        )
    )
    assert_rows_equal(daily_df.select("total_records", "redeliveries"), [(3, 3)])
    assert len(list((tmp_path / "job" / "seen").glob("v*"))) == 3


def test_running_job_updates_result_as_files_arrive(spark, tmp_path):
    source_dir = tmp_path / "arrivals"
    job = sales.MonthlyTrends(spark, str(tmp_path / "job"))
    write_file(source_dir / "a.parquet", SALES, [make_sale()])
    query = job.start(str(source_dir), interval_seconds=1)
    try:
        query.processAllAvailable()
        assert job.result().count() == 1
        Path(
            write_file(
                tmp_path / "b.parquet",
                SALES,
                [make_sale(date=parse_timestamp("1970-01-01"))],
            )
        ).rename(source_dir / "b.parquet")
        query.processAllAvailable()
        assert_rows_equal(job.result().select("period"), [("2025-03",), ("1970-01",)])
    finally:
        query.stop()


@pytest.mark.parametrize("batches", [[[0, 1, 2]], [[0, 1], [2]]])
def test_correcting_extreme_amount_preserves_revenue_precision(
    spark, tmp_path, batches
):
    versions = [("S1", 19.99), ("S2", 1e18), ("S2", 10.0)]
    rows = [
        make_incoming_row(n, **make_sale(sale_id=sale_id, total_amount=amount))
        for n, (sale_id, amount) in enumerate(versions)
    ]
    job = sales.CorrectedRevenue(spark, str(tmp_path))
    for batch_id, row_indices in enumerate(batches):
        job.store(
            make_df(spark, INCOMING_SALES, [rows[n] for n in row_indices]),
            f"batch_{batch_id}",
        )
    assert job.result().collect() == [("North", 2, 29.99)]


def test_version_lookup_skips_rows_between_old_and_new_sale_ids(spark, tmp_path):
    job = sales.CorrectedRevenue(spark, str(tmp_path))
    template_df = make_df(spark, INCOMING_SALES, [make_incoming_row(0, **make_sale())])
    numbered_df = template_df.withColumn("n", explode(sequence(lit(0), lit(299_999))))
    job.current.append(numbered_df.withColumn("sale_id", format_string("S%06d", "n")))
    with using_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        matched_df = job.versions_of(
            make_df(
                spark,
                SALES,
                [make_sale(sale_id=sale_id) for sale_id in ("S000007", "S300000")],
            )
        )
        assert [row.sale_id for row in matched_df.collect()] == ["S000007"]
    assert count_scanned_rows(matched_df) <= 20_000


def test_late_snapshot_inserts_updates_and_retracts_status_changes(spark, tmp_path):
    def process_snapshot(day, status):
        write_file(
            tmp_path / "arrivals" / f"{day}.parquet",
            SNAPSHOTS,
            [make_snapshot(day, day * 86_400, status=status)],
        )
        changes_df = clusters.StatusChanges(spark, str(tmp_path / "job")).catch_up(
            str(tmp_path / "arrivals")
        )
        return changes_df.select("snapshot_id", "old_status", "new_status")

    assert_rows_equal(process_snapshot(9, "error"), [(9, "loading", "error")])
    assert_rows_equal(
        process_snapshot(1, "online"),
        [(1, "loading", "online"), (9, "online", "error")],
    )
    assert_rows_equal(
        process_snapshot(5, "error"), [(1, "loading", "online"), (5, "online", "error")]
    )


def test_only_sales_more_than_one_day_late_go_to_late_table(spark, tmp_path):
    on_time_sale = make_sale(date=parse_timestamp("2025-12-17"))
    late_sale = make_sale(date=parse_timestamp("2025-12-16 23:59:59.999999"))
    rows = [
        make_incoming_row(1, 0, **on_time_sale),
        make_incoming_row(2, 0, **late_sale),
        make_incoming_row(2, 0, **late_sale),
    ]
    products_table = Table(spark, str(tmp_path / "products"), PRODUCTS)
    job = sales.CategoryHourly(spark, str(tmp_path / "job"), products_table)
    products_table.create(
        make_df(spark, PRODUCTS, [{"product_id": "P1", "category": "Toys"}])
    )
    hourly_df = job.catch_up(write_file(tmp_path / "a.parquet", INCOMING_SALES, rows))
    assert_rows_equal(hourly_df, [(parse_timestamp("2025-12-17"), "Toys", 1, 10.0)])
    assert_rows_equal(job.late.read().select("row_id"), [(2,)])


def test_invalid_documents_are_quarantined_with_body_and_reasons(spark, tmp_path):
    # Both bodies are synthetic and intentionally invalid.
    invalid_body = '{"sale_id":1,"product_id":"P1","quantity":0,"total_amount":1,"date":"2026-01-04T06:18:29Z"}'
    messages = [
        (1, START, '{"sale_id":'),
        (2, START, invalid_body),
        (2, START, invalid_body),
    ]
    job = documents.DocumentLoader(spark, str(tmp_path / "job"))
    assert job.catch_up(
        write_file(tmp_path / "a.parquet", SALE_DOCUMENTS, messages)
    ).isEmpty()
    reasons = ["not_object", "type_sale_id,missing_customer_id,range_quantity"]
    assert_rows_equal(
        job.quarantine.read(),
        [(*message, reason) for message, reason in zip(messages, reasons)],
    )
