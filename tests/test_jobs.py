"""Tests for batch job output, failure recovery and idempotency.

All customer records and corrupt landing records are synthetic.
"""

import json
import os
import random
import time
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_rows_equal, collect_rows, stages_run
from tests.rows import (
    NAN,
    parse_timestamp,
    make_incoming_row,
    make_df,
    make_sale,
    make_sales_df,
    write_file,
)
from tillwright.jobs import loads, updates
from tillwright.jobs.dashboard_export import export_dashboard, read_dataset
from tillwright.jobs.landing import ingest_files
from tillwright.jobs.quality_check import run_quality_check
from tillwright.jobs.sales_analysis import REPORT_SCHEMAS, run_sales_analysis
from tillwright.jobs.store_setup import DuplicateKeyError, init_store, load_sample_data
from tillwright.jobs.sync import bootstrap_store, sync_store, write_back
from tillwright.operators import reports
from tillwright.operators.validation import Constraints, Rule
from tillwright.operators.views import monthly_sales_summary
from tillwright.schemas import (
    CUSTOMERS,
    INCOMING_CUSTOMERS,
    INCOMING_PRODUCTS,
    INCOMING_SALES,
    INT,
    PRODUCTS,
    SALES,
    build_schema,
)
from tillwright.session import using_settings
from tillwright.sources import files
from tillwright.sources.delimited import read_report
from tillwright.sources.document_database import DocumentDatabase
from tillwright.sources.store import (
    DEFAULT_CONSTRAINTS,
    STORE_TABLES,
    STORED_SALES,
    SalesStore,
)
from tillwright.sources.tables import Table, current_version_path


@pytest.fixture
def source(tmp_path):
    write_file(
        tmp_path / "source" / "a.parquet",
        SALES,
        [make_sale(), make_sale(sale_id=None, region="a,b", total_amount=30.0)],
    )
    return tmp_path / "source"


@pytest.fixture
def sources(spark):
    return {
        "product_data": make_df(spark, PRODUCTS, [{"product_id": "P1", "price": 10.0}]),
        "customer_data": make_df(
            spark, CUSTOMERS, [{"customer_id": "C1", "email": "one@shop.test"}]
        ),
        "sales_data": make_sales_df(
            spark,
            make_sale(),
            make_sale(),
            make_sale(quantity=-1, date=None, unit_price=NAN),
        ),
    }


@pytest.fixture
def store(spark, tmp_path):
    return SalesStore(spark, str(tmp_path / "store"))


def read_current_version(spark, path, *columns):
    return spark.read.parquet(current_version_path(spark, str(path))).select(*columns)


def read_part_files(directory):
    return "".join(part.read_text() for part in sorted(Path(directory).glob("part-*")))


def test_sales_analysis_writes_all_reports_and_does_not_overwrite(
    spark, source, tmp_path
):
    out = tmp_path / "out"
    run_sales_analysis(spark, str(source), str(out))
    assert (
        read_part_files(out / "sales_by_region")
        == '"a,b",1,30.0,30.0,1\nNorth,1,10.0,10.0,1\n'
    )
    report_fns = [
        reports.region_summary,
        reports.top_products,
        reports.monthly_summary,
        reports.payment_mix,
    ]
    for (name, schema), report_fn in zip(
        REPORT_SCHEMAS.items(), [*report_fns, reports.segment_summary]
    ):
        actual = read_report(spark, str(out / name), schema)
        expected = report_fn(spark.read.parquet(str(source)))
        assert actual.dtypes == expected.dtypes
        assert_rows_equal(actual, expected)
    with pytest.raises(FileExistsError):
        run_sales_analysis(spark, str(source), str(out))


@pytest.mark.parametrize(
    ("stop", "published", "revenue"),
    [
        ("top_products", 0, 50),
        ("out/payment_analysis", list(REPORT_SCHEMAS).index("payment_analysis"), 40),
    ],
)
def test_reports_are_consistent_after_failure_and_retry(
    spark, source, tmp_path, stop_before, stop, published, revenue
):
    out = tmp_path / "out"
    with stop_before(stop):
        run_sales_analysis(spark, str(source), str(out))
    assert sum((out / name).exists() for name in REPORT_SCHEMAS) == published
    write_file(source / "b.parquet", SALES, [make_sale()])
    report_rows = run_sales_analysis(spark, str(source), str(out))
    assert_rows_equal(
        report_rows.groupBy("report").agg(F.sum("revenue")),
        [(name, revenue) for name in REPORT_SCHEMAS],
    )


def test_quality_check_writes_one_row_and_does_not_overwrite(spark, source, tmp_path):
    run_quality_check(spark, str(source), str(tmp_path))
    assert read_part_files(tmp_path / "data_quality_report") == "2,1,2\n"
    with pytest.raises(FileExistsError):
        run_quality_check(spark, str(source), str(tmp_path))


def test_failed_dataset_keeps_previous_export_without_blocking_others(
    spark, source, tmp_path, stop_before
):
    out = str(tmp_path / "out")
    export_dashboard(spark, str(source), out)
    write_file(source / "b.parquet", SALES, [make_sale(total_amount=NAN)])
    with stop_before("monthly_trends"):
        export_dashboard(spark, str(source), out)
    assert read_dataset(spark, out, "monthly_trends").first().order_count == 2
    assert (
        read_dataset(spark, out, "sales_by_region").agg(F.sum("order_count")).first()[0]
        == 3
    )
    page = [
        json.loads(line) for line in read_part_files(f"{out}/sales_page").splitlines()
    ]
    assert [record["total_amount"] for record in page] == [30.0, None, 10.0]
    assert list(page[0]) == ["position", *SALES.names, "total", "page", "total_pages"]


def test_direct_read_returns_only_last_successful_export(
    spark, source, tmp_path, monkeypatch
):
    out = tmp_path / "out"
    export_dashboard(spark, str(source), str(out))
    write_file(source / "b.parquet", SALES, [make_sale(region="West")])
    original_publish = files.publish

    def fail_mid_swap(session, source_path, target_path):
        if files.STAGING_PREFIX in source_path and target_path.endswith(
            "sales_by_region"
        ):
            raise OSError("stopped by the test")
        original_publish(session, source_path, target_path)

    monkeypatch.setattr(files, "publish", fail_mid_swap)
    with pytest.raises(ExceptionGroup):
        export_dashboard(spark, str(source), str(out))
    assert (
        spark.read.json(str(out / "sales_page"), recursiveFileLookup=True).count() == 3
    )
    assert spark.read.json(str(out / "sales_by_region")).count() == 2


def test_init_store_recovers_from_failure_and_is_idempotent(
    store, sources, stop_before
):
    with stop_before("sales_data"):
        init_store(store, sources)
    tables = [
        ("product_data", "table", 1),
        ("customer_data", "table", 1),
        ("sales_data", "table", 3),
    ]
    views = [("monthly_sales_summary", "view", 2), ("product_performance", "view", 1)]
    for _ in range(2):
        assert_rows_equal(init_store(store, sources), tables + views)
    assert_rows_equal(
        store.table("sales_data").read().drop("row_id", "feed"), sources["sales_data"]
    )


def test_later_loads_use_store_constraints_and_appear_in_views(spark, store, sources):
    constraints = {
        **DEFAULT_CONSTRAINTS,
        "sales_data": Constraints((Rule("quantity", minimum=5),)),
    }
    init_store(store, sources, constraints, database="default")
    batch = make_df(
        spark,
        INCOMING_SALES,
        [
            make_incoming_row(1, **make_sale(quantity=4)),
            make_incoming_row(2, **make_sale(quantity=5)),
        ],
    )
    table_name = "sales_data"
    loads.load_sales(
        batch,
        store.table(table_name),
        store.rejects_path(table_name),
        store.constraints(table_name),
    )
    assert_rows_equal(
        read_current_version(
            spark, store.rejects_path(table_name), "row_id", "violations"
        ),
        [(1, "range_quantity")],
    )
    assert (
        spark.newSession().table("default.product_performance").first().total_orders
        == 4
    )


def test_strict_init_store_raises_on_duplicate_keys(spark, store, sources):
    sources["customer_data"] = make_df(
        spark, CUSTOMERS, [{"customer_id": "C1"}, {"customer_id": "C2"}]
    )
    with pytest.raises(DuplicateKeyError):
        init_store(store, sources, strict=True)
    assert not any(store.table(name).location() for name in STORE_TABLES)
    assert_rows_equal(
        read_current_version(
            spark, f"{store.path}/key_violations", "key_name", "key_value"
        ),
        [("email", None)],
    )


def test_load_sample_data_is_idempotent_and_rejects_different_seed(store, stop_before):
    with stop_before("sales_data"):
        load_sample_data(store, 5, 7, 40)
    load_sample_data(store, 5, 7, 40)
    with pytest.raises(DuplicateKeyError):
        load_sample_data(store, 5, 7, 40, seed=1)
    assert [store.table(name).read().count() for name in STORE_TABLES] == [5, 7, 40]


def test_load_sales_deduplicates_across_retries_and_overlapping_batches(
    spark, tmp_path, stop_before
):
    table = Table(spark, str(tmp_path / "table"), STORED_SALES)
    rejects_path = str(tmp_path / "rejects")
    first_batch = [
        make_incoming_row(1, **make_sale()),
        make_incoming_row(1, **make_sale()),
        make_incoming_row(2, **make_sale(sale_id=None, quantity=0)),
    ]
    with stop_before("/table/v"):
        loads.load_sales(
            make_df(spark, INCOMING_SALES, first_batch), table, rejects_path
        )
    for batch in (first_batch, [*first_batch, make_incoming_row(3, **make_sale())]):
        loads.load_sales(make_df(spark, INCOMING_SALES, batch), table, rejects_path)
    assert_rows_equal(table.read().select("row_id", "sale_id"), [(1, "S1"), (3, "S1")])
    assert_rows_equal(
        read_current_version(spark, rejects_path, "row_id", "violations"),
        [(2, "missing_sale_id,range_quantity")],
    )


def test_load_products_is_idempotent(spark, sources, tmp_path):
    table = Table(spark, str(tmp_path / "table"), PRODUCTS)
    rejects_path = str(tmp_path / "rejects")
    table.create(sources["product_data"])
    incoming_rows = [(1, 9, "P2"), (2, 1, "P2"), (3, 1, "P1"), (4, 1, None)]
    batch = make_df(
        spark,
        INCOMING_PRODUCTS,
        [
            make_incoming_row(n, minute, product_id=p, stock=n)
            for n, minute, p in incoming_rows
        ],
    )
    expected_rejects = [
        (1, "repeated_product_id"),
        (3, "stored_product_id"),
        (4, "missing_product_id"),
    ]
    for _ in range(2):
        assert (2, "P2", "loaded") in collect_rows(
            loads.load_products(batch, table, rejects_path)
        )
        assert_rows_equal(
            table.read().select("product_id", "stock"), [("P1", None), ("P2", 2)]
        )
        assert_rows_equal(
            read_current_version(spark, rejects_path, "row_id", "violations"),
            expected_rejects,
        )


def test_rejected_customer_does_not_reserve_unique_keys(spark, sources, tmp_path):
    table = Table(spark, str(tmp_path / "table"), CUSTOMERS)
    table.create(sources["customer_data"])
    incoming_rows = [
        ("C2", "one@shop.test"),
        ("C2", None),
        ("C3", None),
        ("C3", "three@shop.test"),
    ]
    batch = make_df(
        spark,
        INCOMING_CUSTOMERS,
        [
            make_incoming_row(n, customer_id=c, email=e)
            for n, (c, e) in enumerate(incoming_rows)
        ],
    )
    for _ in range(2):
        loads.load_customers(batch, table, str(tmp_path / "rejects"))
        assert_rows_equal(
            table.read().select("customer_id", "email"),
            [("C1", "one@shop.test"), incoming_rows[1], incoming_rows[3]],
        )


def test_upsert_sales_is_atomic_and_idempotent(spark, tmp_path, stop_before):
    table = Table(spark, str(tmp_path / "table"), SALES)
    rejects_path = str(tmp_path / "rejects")
    table.create(
        make_sales_df(spark, make_sale(), make_sale(), make_sale(sale_id=None))
    )
    versions = [
        make_incoming_row(1, 5, **make_sale(quantity=2)),
        make_incoming_row(2, 4, **make_sale(quantity=3)),
        make_incoming_row(9, **make_sale(quantity=0)),
    ]
    batch = make_df(spark, INCOMING_SALES, versions)
    with stop_before("/table/v"):
        updates.upsert_sales(batch, table, rejects_path)
    assert table.read().count() == 3
    for _ in range(2):
        updates.upsert_sales(batch, table, rejects_path)
        assert_rows_equal(
            table.read().select("sale_id", "quantity"), [("S1", 2), (None, 1)]
        )
    assert_rows_equal(
        read_current_version(spark, rejects_path, "row_id", "violations"),
        [(9, "range_quantity")],
    )


def test_upsert_products_merges_fields_independently(spark, sources, tmp_path):
    table = Table(spark, str(tmp_path / "table"), PRODUCTS)
    rejects_path = str(tmp_path / "rejects")
    table.create(sources["product_data"])
    incoming_rows = [
        make_incoming_row(1, product_id="P1", name="a", stock=4),
        make_incoming_row(2, product_id="P1", name="", price=NAN),
    ]
    incoming_rows.append(make_incoming_row(3, name="no id"))
    for _ in range(2):
        updates.upsert_products(
            make_df(spark, INCOMING_PRODUCTS, incoming_rows), table, rejects_path
        )
        assert_rows_equal(table.read(), [("P1", "", None, 10.0, 4)])
    assert_rows_equal(
        read_current_version(spark, rejects_path, "row_id", "violations"),
        [(3, "missing_product_id")],
    )


def test_summary_refresh_writes_only_affected_months_and_is_idempotent(spark, tmp_path):
    existing_sales = make_sales_df(
        spark,
        make_sale(),
        make_sale(date=parse_timestamp("2025-04-01")),
        make_sale(date=None),
    )
    new_group_sale = make_sale(date=parse_timestamp("2026-01-01"), region=None)
    batch = make_sales_df(
        spark,
        make_sale(),
        make_sale(customer_id="C2"),
        make_sale(date=None),
        new_group_sale,
    )
    summary = updates.get_or_create_monthly_summary(
        existing_sales, str(tmp_path / "summary")
    )
    for _ in range(2):
        refreshed = updates.refresh_monthly_summary(
            summary, existing_sales.union(batch), batch
        )
        assert_rows_equal(
            refreshed.drop("refreshed"),
            monthly_sales_summary(existing_sales.union(batch)),
        )
    assert (
        read_current_version(spark, summary.path, "month").filter("month = 4").count()
        == 1
    )


def test_price_history_handles_late_and_duplicate_updates(spark, tmp_path):
    products = make_df(
        spark,
        PRODUCTS,
        [{"product_id": "P1", "price": 1.0}, {"product_id": "P2", "price": 9.0}],
    )

    def apply_price_updates(*price_updates):
        batch = make_df(
            spark,
            INCOMING_PRODUCTS,
            [
                make_incoming_row(n, product_id="P1", price=price)
                for n, price in price_updates
            ],
        )
        history = updates.update_price_history(products, batch, str(tmp_path))
        return [row.price for row in history.orderBy("product_id", "version").collect()]

    assert apply_price_updates((1, 2.0), (3, 2.0)) == [1.0, 2.0, 9.0]
    assert apply_price_updates((1, 2.0), (3, 2.0)) == [1.0, 2.0, 9.0]
    assert apply_price_updates((2, 1.0)) == [1.0, 2.0, 1.0, 2.0, 9.0]


def test_landing_files_are_ingested_exactly_once(spark, tmp_path, stop_before):
    landing_dir = tmp_path / "landing zone"
    target_path = str(tmp_path / "typed")
    landing_dir.mkdir()
    header = ",".join(SALES.names)
    line = 'S1,P1,C1,1,10.0,10,2025-03-01T00:00:00.000Z,"North",cash,completed'
    (landing_dir / "a+b 100%.csv").write_text(
        f"{header}\r\n{line}\r\n\r\n{line}\r\n{header}\r\n \r\n"
    )
    with stop_before("/quarantine/"):
        ingest_files(spark, str(landing_dir), target_path)
    (landing_dir / "no header.csv").write_text(f"{line}\n{line},extra\n{line}")
    valid_row = tuple(make_sale().values())
    null_row = (None,) * len(SALES)
    expected = [("a+b 100%.csv", *valid_row, None)] * 2 + [
        ("a+b 100%.csv", *null_row, corrupt_line) for corrupt_line in (header, " ")
    ]
    expected += [
        ("no header.csv", *valid_row, None),
        ("no header.csv", *null_row, f"{line},extra"),
    ]
    for _ in range(2):
        assert_rows_equal(ingest_files(spark, str(landing_dir), target_path), expected)


def test_ingest_skips_only_header_when_file_spans_partitions(spark, tmp_path):
    (tmp_path / "landing").mkdir()
    (tmp_path / "landing" / "long.csv").write_text(
        "".join(f"{n}\n" for n in range(2_000))
    )
    with using_settings(spark, {"spark.sql.files.maxPartitionBytes": "1k"}):
        loaded = ingest_files(
            spark,
            str(tmp_path / "landing"),
            str(tmp_path / "typed"),
            build_schema(n=INT),
        )
    assert_rows_equal(loaded, [("long.csv", n, None) for n in range(1, 2_000)])


def test_json_landing_files_are_ingested_regardless_of_age(spark, tmp_path):
    (tmp_path / "landing").mkdir()
    for name, mtime in {"new.json": time.time(), "old.json": 0}.items():
        (tmp_path / "landing" / name).write_text('{"n":1}\n\n{"n":\n')
        os.utime(tmp_path / "landing" / name, (mtime, mtime))
        loaded = ingest_files(
            spark,
            str(tmp_path / "landing"),
            str(tmp_path / "typed"),
            build_schema(n=INT),
            "json",
        )
    assert_rows_equal(
        loaded,
        [
            (name, *row)
            for name in ("new.json", "old.json")
            for row in [(1, None), (None, '{"n":')]
        ],
    )


def test_sync_bootstraps_store_and_writes_back_new_rows(
    spark, store, sources, tmp_path
):
    database = DocumentDatabase.json_folder(spark, str(tmp_path / "database"))
    write_back(sources, database)
    assert_rows_equal(
        sync_store(store, database),
        [("product_data", 0, 1), ("customer_data", 0, 1), ("sales_data", 0, 3)],
    )
    batch = make_df(spark, INCOMING_SALES, [make_incoming_row(1, **make_sale())])
    loads.load_sales(batch, store.table("sales_data"), store.rejects_path("sales_data"))
    assert_rows_equal(
        sync_store(store, database),
        [("product_data", 0, 1), ("customer_data", 0, 1), ("sales_data", 1, 4)],
    )


def test_bootstrap_scans_collection_once_and_write_back_does_not_shuffle_full_rows(
    spark, store, tmp_path
):
    n_sales = 2_000
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    class CountingDatabase(DocumentDatabase):
        def read(self, *args):
            df = super().read(*args)
            return df.mapInArrow(count_rows, df.schema)

    sales = make_sales_df(
        spark,
        *[
            make_sale(status=random.Random(n).randbytes(500).hex())
            for n in range(n_sales)
        ],
    )
    database = CountingDatabase.json_folder(spark, str(tmp_path / "database"))
    database.append("sales_data", sales)
    bootstrap_store(store, database)
    assert rows_read.value == n_sales

    loaded = sales.union(
        make_sales_df(
            spark,
            *[make_sale(region=None, status="x")] * 2,
            make_sale(region="x", status=None),
        )
    )
    with stages_run(spark) as stages:
        assert_rows_equal(
            write_back({"sales_data": loaded}, database),
            [("sales_data", 3, n_sales + 3)],
        )
    assert sum(stage.shuffleWriteBytes() for stage in stages) < 200 * n_sales
    assert_rows_equal(database.read("sales_data", sales.schema), loaded)
