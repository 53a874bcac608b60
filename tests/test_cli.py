"""End-to-end CLI tests covering store setup, data loading and reporting."""

import pytest

from tests.compare import assert_matches_sql
from tillwright.cli import main
from tillwright.plans import sql_definition
from tillwright.sources.collections import table_path
from tillwright.sources.store import SalesStore
from tillwright.sources.tables import current_version_path

pytestmark = pytest.mark.usefixtures("spark")


def run(*args):
    main([str(arg) for arg in args])


def test_store_init_load_and_report_end_to_end(spark, tiny_data, tmp_path, capsys):
    store_dir = tmp_path / "store"
    output_dir = tmp_path / "out"
    run("store-init", tiny_data, store_dir, "--strict")
    run("load", "sales", table_path(tiny_data, "incoming_sales"), store_dir)
    run("refresh-summary", table_path(tiny_data, "incoming_sales"), store_dir)
    run("price-history", table_path(tiny_data, "incoming_products"), store_dir)
    run("upsert", "products", table_path(tiny_data, "incoming_products"), store_dir)
    run("update-totals", store_dir)
    run("dedupe", store_dir / "sales_data", tmp_path / "distinct")
    for job in ("quality-check", "sales-analysis", "dashboard-export"):
        run(job, store_dir / "sales_data", output_dir / job)

    assert "|rejected" in capsys.readouterr().out
    row_count = SalesStore(spark, str(store_dir)).table("sales_data").read().count()
    assert row_count > spark.read.parquet(table_path(tiny_data, "sales_data")).count()
    assert (
        next((output_dir / "quality-check" / "data_quality_report").glob("part-*"))
        .read_text()
        .startswith(f"{row_count},")
    )
    deduplicated = spark.read.parquet(
        current_version_path(spark, str(tmp_path / "distinct"))
    )
    assert deduplicated.agg({"copies": "sum"}).first()[0] == row_count


def test_ingested_csv_rows_can_be_loaded_and_looked_up(spark, tmp_path):
    (tmp_path / "landing").mkdir()
    (tmp_path / "landing" / "a.csv").write_text(
        "header\n" + "S1,P1,C1,1,2,2,2026-03-01T00:00:00.000Z,,,\n" * 2
    )
    run("ingest", tmp_path / "landing", tmp_path / "typed")
    for _ in range(2):
        run("load", "sales", tmp_path / "typed", tmp_path / "store")
    filter_args = [
        "--values",
        "product_id",
        "P1",
        "P2",
        "--range",
        "date",
        "2026-03-01",
        "",
    ]
    run(
        "lookup", "sales", tmp_path / "store", *filter_args, "--out", tmp_path / "found"
    )
    assert spark.read.parquet(str(tmp_path / "found")).count() == 2


def test_query_writes_results_to_output_directory(spark, small_data, tmp_path):
    run("query", "region_summary", small_data, "--out", tmp_path / "out")
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "out")),
        sql_definition("region_summary"),
        small_data,
    )


def test_stream_once_processes_available_data_and_stops(tiny_data, tmp_path, capsys):
    run(
        "stream",
        "cluster-health",
        table_path(tiny_data, "cluster_snapshots"),
        tmp_path,
        "--once",
    )
    assert "overall" in capsys.readouterr().out


def test_category_hourly_stream_requires_product_catalogue(tmp_path):
    with pytest.raises(SystemExit):
        run("stream", "category-hourly", tmp_path, tmp_path)
