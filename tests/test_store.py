"""Integration tests for job sequences on one store. All customers, corrupt lines and documents are synthetic."""

import json
from datetime import date

import pytest

from tests.compare import assert_rows_equal, stages_run
from tests.rows import (
    NAN,
    START,
    parse_timestamp,
    make_incoming_row,
    make_df,
    make_sale,
    make_sales_df,
)
from tillwright.jobs import loads, updates
from tillwright.jobs.intake import sales_by_source, ingest_sales
from tillwright.jobs.store_update import get_store_metrics, update_store
from tillwright.schemas import (
    CUSTOMERS,
    INCOMING_CUSTOMERS,
    INCOMING_PRODUCTS,
    INCOMING_SALES,
    PRODUCTS,
    SALE_DOCUMENTS,
    SALES,
)
from tillwright.session import using_settings
from tillwright.sources.collections import read_collection
from tillwright.sources.lookups import Range, lookup_rows
from tillwright.sources.store import SalesStore
from tillwright.sources.tables import current_version_path

MONTHLY_SALES = [
    make_sale(sale_id=f"S{month}", date=parse_timestamp(f"2025-0{month}-01"))
    for month in range(1, 7)
]


@pytest.fixture
def store(spark, tmp_path):
    sales_store = SalesStore(spark, str(tmp_path / "a store"))
    sales_store.table("sales_data").create(make_sales_df(spark, *MONTHLY_SALES))
    return sales_store


@pytest.fixture
def full_store(spark, store):
    products = [
        ("P1", "a", "Toys", 20.0, 1),
        ("P2", "b", "Toys", NAN, 1),
        ("P3", "c", "Toys", 80.0, 1),
    ]
    store.table("product_data").create(make_df(spark, PRODUCTS, products))
    customers = [{"customer_id": "C1", "email": "one@shop.test"}, {"customer_id": "C0"}]
    store.table("customer_data").create(make_df(spark, CUSTOMERS, customers))
    return store


def get_sales_targets(store):
    return store.table("sales_data"), store.rejects_path("sales_data")


def read_rejects(store, table_name, *columns):
    return store.spark.read.parquet(
        current_version_path(store.spark, store.rejects_path(table_name))
    ).select(*columns)


def test_reload_skips_rows_superseded_by_upsert(spark, store):
    batch_df = make_df(
        spark,
        INCOMING_SALES,
        [make_incoming_row(n, **make_sale(sale_id="new", quantity=n)) for n in (1, 2)],
    )
    for job in (loads.load_sales, updates.upsert_sales, loads.load_sales):
        job(batch_df, *get_sales_targets(store))
    assert_rows_equal(
        lookup_rows(store, "sales_data", sale_id="new").select("quantity"), [(2,)]
    )


def test_load_rejects_batch_without_row_ids(spark, store):
    with pytest.raises(ValueError, match="row_id"):
        loads.load_sales(
            make_df(spark, INCOMING_SALES, [make_sale()]), *get_sales_targets(store)
        )


def test_upsert_rewrites_only_affected_file_and_is_visible_to_all_readers(
    spark, full_store
):
    store = full_store
    table = full_store.table("sales_data")
    views = [*store.publish_views(), *store.publish_views("default")]
    location = table.location()
    corrected_sale = make_sale(
        sale_id="S2", quantity=9, date=parse_timestamp("2025-09-01")
    )
    merged_df = updates.upsert_sales(
        make_df(spark, INCOMING_SALES, [make_incoming_row(1, **corrected_sale)]),
        *get_sales_targets(store),
    )

    assert_rows_equal(
        merged_df.groupBy("origin").count(), [("kept", 5), ("replaced", 1)]
    )
    assert (
        table.location() == location and table.read(table.in_last_batch()).count() == 1
    )
    expected_df = make_sales_df(
        spark, corrected_sale, *(row for row in MONTHLY_SALES if row["sale_id"] != "S2")
    )
    assert_rows_equal(read_collection(spark, table.path, SALES), expected_df)
    for view, quantity_col in zip(views, ["total_quantity", "total_quantity_sold"] * 2):
        assert spark.table(view).groupBy().sum(quantity_col).first()[0] == 14


def test_rerun_completes_interrupted_update_and_views_reflect_it(
    spark, full_store, stop_before
):
    full_store.publish_views()
    products_df = make_df(
        spark,
        INCOMING_PRODUCTS,
        [make_incoming_row(1, product_id="P9", category="Books")],
    )
    incoming_customers = [
        make_incoming_row(1, customer_id="C2", email="two@shop.test"),
        make_incoming_row(2, customer_id="C1"),
    ]
    corrected_sales = [
        make_sale(sale_id=f"S{n}", product_id="P9", customer_id="C2", total_amount=2.5)
        for n in range(2, 7)
    ]
    sales_df = make_df(
        spark,
        INCOMING_SALES,
        [
            make_incoming_row(n, **row)
            for n, row in enumerate([*corrected_sales, make_sale(quantity=0)])
        ],
    )
    batches = (
        products_df,
        make_df(spark, INCOMING_CUSTOMERS, incoming_customers),
        sales_df,
    )
    with stop_before("store/sales_data/v"):
        update_store(full_store, *batches)
    assert full_store.table("sales_data").read().count() == 6
    update_store(full_store, *batches)

    expected = [
        ("monthly_sales_summary", "2025-01", "North", 10.0, 1),
        ("monthly_sales_summary", "2025-03", "North", 12.5, 1),
        ("product_performance", "P1", "Toys", 10.0, 1),
        ("product_performance", "P9", "Books", 12.5, 5),
        ("customer_data", "C0", None, 0.0, None),
        ("customer_data", "C1", "one@shop.test", 10.0, None),
        ("customer_data", "C2", "two@shop.test", 12.5, None),
    ]
    assert_rows_equal(get_store_metrics(full_store), expected)
    assert_rows_equal(
        read_rejects(full_store, "customer_data", "row_id", "violations"),
        [(2, "stored_customer_id")],
    )
    assert_rows_equal(
        read_rejects(full_store, "sales_data", "row_id", "violations"),
        [(5, "range_quantity")],
    )


def test_ingest_is_idempotent_across_feeds_with_overlapping_ids(spark, store, tmp_path):
    (tmp_path / "landing").mkdir()
    line = "S1,P1,C1,1,10,10,2025-03-01T00:00:00.000Z,North,cash,completed"
    (tmp_path / "landing" / "a.csv").write_text(
        "\n".join(["header", line, line, line.replace(",1,", ",0,"), "a;b"])
    )
    body = json.dumps(make_sale(date="2025-03-01T00:00:00Z"))
    documents_df = make_df(
        spark, SALE_DOCUMENTS, [(1, START, body), (1, START, body), (2, START, "{")]
    )
    feeds = (
        str(tmp_path / "landing"),
        documents_df,
        make_df(spark, INCOMING_SALES, [make_incoming_row(1, **make_sale())]),
    )

    assert_rows_equal(
        ingest_sales(store, *feeds),
        [("file", 2, 2, 0), ("document", 1, 1, 0), ("batch", 1, 0, 0)],
    )
    assert_rows_equal(
        ingest_sales(store, *feeds),
        [("file", 0, 0, 0), ("document", 0, 0, 2), ("batch", 0, 0, 1)],
    )
    expected_counts = [("stored", 6), ("file", 2), ("document", 1), ("batch", 1)]
    assert_rows_equal(sales_by_source(store).groupBy("source").count(), expected_counts)
    file_rejects = [
        ("file:a.csv", "range_quantity", None),
        ("file:a.csv", "corrupt_line", "a;b"),
    ]
    assert_rows_equal(
        read_rejects(store, "sales_data", "feed", "violations", "raw"),
        [*file_rejects, ("document", "not_object", "{")],
    )


def test_lookup_accepts_values_lists_and_ranges_and_never_matches_null_or_nan(
    spark, full_store
):
    def lookup_ids(table_name, **criteria):
        return sorted(
            row[0] for row in lookup_rows(full_store, table_name, **criteria).collect()
        )

    assert lookup_ids("product_data", category="Toys", price=Range(20, 80)) == ["P1"]
    assert lookup_ids("product_data", price=Range(20)) == ["P1", "P3"]
    assert lookup_ids("product_data", price=[NAN, 80, None]) == ["P3"]
    assert lookup_ids("customer_data", email=None) == []
    emails_df = spark.createDataFrame(
        [("one@shop.test",), ("one@shop.test",), (None,)], "address string"
    )
    assert lookup_ids("customer_data", email=emails_df) == ["C1"]
    assert lookup_ids(
        "sales_data",
        date=[date(2025, 2, 1), parse_timestamp("2025-04-01 02:00+02:00")],
        region="North",
    ) == ["S2", "S4"]


def test_date_lookup_scans_only_files_for_matching_months(spark, store):
    with using_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        matched_df = lookup_rows(
            store, "sales_data", date=Range(date(2025, 2, 1), date(2025, 4, 1))
        )
        assert sorted(row.sale_id for row in matched_df.collect()) == ["S2", "S3"]
    assert (
        matched_df._jdf.queryExecution()
        .executedPlan()
        .collectLeaves()
        .head()
        .metrics()
        .apply("numFiles")
        .value()
        == 2
    )


def test_upsert_touching_every_file_does_not_shuffle_unchanged_rows(spark, tmp_path):
    n_sales = 20_000
    store = SalesStore(spark, str(tmp_path / "large"))
    ids_df = spark.range(n_sales).selectExpr("concat('S', id) AS sale_id")
    store.table("sales_data").create(
        ids_df.crossJoin(make_sales_df(spark, make_sale()).drop("sale_id"))
    )
    incoming_rows = [
        make_incoming_row(n, **make_sale(sale_id=f"S{n}", quantity=2))
        for n in (0, 9_999, n_sales)
    ]
    batch_df = make_df(spark, INCOMING_SALES, incoming_rows)
    with using_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ), stages_run(spark) as stages:
        merged_df = updates.upsert_sales(
            batch_df, store.table("sales_data"), store.rejects_path("sales_data")
        )
    expected = [("kept", 1, n_sales - 2), ("replaced", 2, 2), ("inserted", 2, 1)]
    assert_rows_equal(merged_df.groupBy("origin", "quantity").count(), expected)
    assert sum(stage.shuffleWriteRecords() for stage in stages) < n_sales / 10
