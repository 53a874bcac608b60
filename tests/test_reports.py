"""Tests for reports, views, joins, pagination and quality checks on data small enough to verify by hand."""

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_rows_equal, collect_rows
from tests.rows import (
    NAN,
    parse_timestamp,
    make_df,
    make_sale,
    make_sales_df,
    write_file,
)
from tillwright.operators import joins, paging, quality, reports, validation, views
from tillwright.schemas import DOUBLE, INT, PRODUCTS, SALES, STRING, build_schema
from tillwright.sources.collections import read_table

SAMPLE_SALES = [
    (
        "S01",
        "P1",
        "C1",
        5,
        1000.0,
        5000.0,
        parse_timestamp("2023-01-15"),
        "North",
        "credit_card",
        "completed",
    ),
    (
        "S02",
        "P1",
        "C2",
        2,
        1000.0,
        2000.0,
        parse_timestamp("2023-01-31 23:59:59"),
        "North",
        "cash",
        "completed",
    ),
    (
        "S03",
        "P2",
        "C3",
        1,
        1999.99,
        1999.99,
        parse_timestamp("2023-02-01"),
        "South",
        "cash",
        "completed",
    ),
    *[
        (
            "S04",
            "P2",
            "C4",
            1,
            100.0,
            100.0,
            parse_timestamp("2023-10-05"),
            "South",
            "debit_card",
            "completed",
        )
    ]
    * 3,
    (
        "S05",
        "P1",
        "C1",
        1,
        1000.0,
        1000.0,
        parse_timestamp("2023-01-20"),
        "North",
        "cash",
        "cancelled",
    ),
    (
        "S06",
        "P2",
        "C5",
        -1,
        100.0,
        -100.0,
        parse_timestamp("2023-10-06"),
        "South",
        "cash",
        "completed",
    ),
    (
        "S07",
        "P2",
        "C5",
        0,
        100.0,
        0.0,
        parse_timestamp("2023-10-07"),
        "South",
        "cash",
        "completed",
    ),
    (
        "S08",
        "P9",
        "C6",
        1,
        50.0,
        50.0,
        parse_timestamp("2023-12-01"),
        "East",
        "bank_transfer",
        "completed",
    ),
    (
        None,
        "P2",
        "C6",
        1,
        100.0,
        100.0,
        parse_timestamp("2023-12-02"),
        "East",
        "cash",
        "completed",
    ),
    (
        "S09",
        "P2",
        None,
        1,
        100.0,
        100.0,
        parse_timestamp("2023-12-03"),
        "East",
        "cash",
        "completed",
    ),
    (
        "S10",
        "P2",
        "C7",
        1,
        100.0,
        None,
        parse_timestamp("2023-12-04"),
        "West",
        "cash",
        "completed",
    ),
    ("S11", "P2", "C7", 1, 100.0, 100.0, None, "Central", "cash", "completed"),
]


@pytest.fixture(scope="module")
def sales(spark):
    return make_df(spark, SALES, SAMPLE_SALES)


def test_region_summary_is_sorted_by_revenue_descending(sales):
    expected = [
        ("North", 2, 7000.0, 7),
        ("South", 4, 2299.99, 4),
        ("East", 3, 250.0, 3),
        ("Central", 1, 100.0, 1),
    ]
    assert_rows_equal(
        reports.region_summary(sales).drop("avg_order_value"), expected, ordered=True
    )


def test_top_products_breaks_ties_by_product_id_ignoring_floating_point_error(spark):
    product_amounts = [("B", 0.1), ("B", 0.2), ("A", 0.3), (None, 0.3)]
    tied_sales = make_sales_df(
        spark,
        *[
            make_sale(product_id=product_id, total_amount=amount)
            for product_id, amount in product_amounts
        ],
    )
    assert [
        row.product_id for row in reports.top_products(tied_sales, 2).collect()
    ] == [None, "A"]


def test_segment_thresholds_are_inclusive(sales):
    expected = [
        ("High Value", 1, 5000.0),
        ("Medium Value", 1, 2000.0),
        ("Low Value", 5, 2649.99),
    ]
    assert_rows_equal(
        reports.segment_summary(sales).drop("avg_customer_value"), expected
    )


def test_payment_mix_supports_fixed_denominator(sales):
    def get_cash_percentage(**options):
        return (
            reports.payment_mix(sales, **options)
            .filter("payment_method = 'cash'")
            .first()
            .percentage
        )

    assert (get_cash_percentage(), get_cash_percentage(denominator=10_000)) == (
        50,
        0.05,
    )


def test_skip_null_ids_excludes_rows_from_counts(sales):
    assert (
        reports.region_summary(sales, skip_null_ids=True)
        .filter("region = 'East'")
        .first()
        .total_orders
        == 2
    )
    assert (
        reports.segment_summary(sales, skip_null_ids=True)
        .filter("segment = 'Low Value'")
        .first()
        .customer_count
        == 4
    )
    assert [
        quality.null_count(sales, skip_null_ids=skip).first()[0]
        for skip in (False, True)
    ] == [3, 2]
    assert_rows_equal(quality.quality_report(sales, skip_null_ids=True), [(13, 13, 13)])
    assert_rows_equal(quality.record_counts(sales, skip_null_ids=True), [(13, 12)])


def test_total_revenue_is_consistent_across_reports(spark, small_data):
    stored_sales = read_table(spark, small_data, "sales_data")
    revenue_columns = {
        reports.region_summary: "total_revenue",
        reports.product_summary: "total_revenue",
        reports.monthly_summary: "monthly_revenue",
        reports.payment_mix: "total_revenue",
        reports.customer_summary: "total_spent",
        reports.segment_summary: "segment_revenue",
    }
    assert (
        len(
            {
                round(report_fn(stored_sales).agg(F.sum(column)).first()[0], 2)
                for report_fn, column in revenue_columns.items()
            }
        )
        == 1
    )


def test_views_include_files_added_after_registration(spark, tmp_path):
    def write_source_files(filename, product_id):
        write_file(
            tmp_path / "sales" / filename,
            SALES,
            [make_sale(product_id=product_id, status="pending")],
        )
        write_file(
            tmp_path / "products" / filename, PRODUCTS, [{"product_id": product_id}]
        )

    write_source_files("a.parquet", "P1")
    views.register_views(
        spark,
        *(
            views.parquet_relation(str(tmp_path / name))
            for name in ("sales", "products")
        ),
    )
    assert spark.table("product_performance").count() == 1
    write_source_files("b.parquet", "P2")
    assert spark.table("product_performance").count() == 2
    assert spark.sql("SELECT total_sales FROM monthly_sales_summary").first()[0] == 20


def test_product_performance_excludes_unknown_and_unsold_products(spark, sales):
    products = make_df(
        spark,
        PRODUCTS,
        [{"product_id": product_id} for product_id in ("P1", "P2", "P3")],
    )
    performance = views.product_performance(sales, products).select(
        "product_id", "total_orders", "total_revenue"
    )
    assert_rows_equal(
        performance, [("P1", 3, 8000.0), ("P2", 10, 2499.99)], ordered=True
    )


def test_lookup_collects_all_matches_and_is_null_safe(spark):
    left = make_df(spark, build_schema(ref=STRING), [("a",), (None,), ("z",)])
    right = make_df(
        spark, build_schema(key=STRING, n=INT), [("a", 2), ("a", 1), (None, 3)]
    )
    joined = joins.lookup(left, right, "ref", "key", "found")
    assert_rows_equal(
        joined, [("a", [("a", 1), ("a", 2)]), (None, [(None, 3)]), ("z", [])]
    )
    assert_rows_equal(
        joins.unwind(joined, "found"),
        [("a", ("a", 1)), ("a", ("a", 2)), (None, (None, 3))],
    )


@pytest.mark.parametrize("shallow_rows", [0, paging.SHALLOW_ROWS])
def test_pagination_returns_each_sale_exactly_once(
    sales, monkeypatch, many_partitions, shallow_rows
):
    monkeypatch.setattr(paging, "SHALLOW_ROWS", shallow_rows)
    rows = sorted(
        row
        for offset in (0, 5, 10, 15)
        for row in collect_rows(paging.sales_page(sales, offset, 5))
    )
    assert [row[0] for row in rows] == list(range(1, 15))
    assert [row[1:11] for row in rows] == collect_rows(sales.orderBy(*sales.columns))
    assert {row[11:] for row in rows} == {(14, page, 3) for page in (1, 2, 3)}


def test_pagination_applies_defaults_and_rejects_negative_arguments(sales):
    assert paging.sales_page(sales, None, 0).count() == len(SAMPLE_SALES)
    assert_rows_equal(paging.page_info(sales, 250, None), [(14, 3, 1)])
    for offset, limit in [(-1, 5), (0, -5)]:
        with pytest.raises(ValueError):
            paging.sales_page(sales, offset, limit)


def test_quality_checks_support_arbitrary_schemas(spark):
    df = make_df(
        spark,
        build_schema(code=STRING, level=DOUBLE),
        [("a", -1.0), ("a", NAN), (None, 0.0), ("", None)],
    )
    assert_rows_equal(
        quality.suspect_rows(df, ["code"], ["level"]),
        [("a", -1.0, False, True), (None, 0.0, True, False)],
    )
    assert_rows_equal(quality.duplicate_keys(df, "code"), [("a", 2, 2)])
    validated = validation.validate_rows(
        df, [validation.Rule("level", minimum=0), validation.Rule("code")]
    )
    violations = [row.violations for row in validated.collect()]
    assert violations == ["range_level", "range_level", "missing_code", "missing_level"]


def test_column_profile_compares_numbers_by_value(spark):
    df = make_df(
        spark,
        build_schema(x=DOUBLE),
        [(0.0,), (-0.0,), (0.0,), (NAN,), (NAN,), (None,)],
    )
    assert_rows_equal(quality.column_profile({"t": df}), [("t", "x", 6, 1, 2, 3)])
