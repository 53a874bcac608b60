"""Boundary-case tests for each query, using small tables and hand-computed expected results."""

from datetime import date, timedelta

import pytest

from tests.compare import assert_rows_equal
from tests.rows import (
    NAN,
    START,
    parse_timestamp,
    make_incoming_row,
    make_snapshot,
    make_sale,
    make_storage_payload,
    write_file,
)
from tillwright.plans import all_queries
from tillwright.schemas import TABLE_SCHEMAS

PRODUCTS = [
    ("P1", "Ball", "Toys", 10.0, 45),
    ("P2", "Rake", "Garden", 5.0, -3),
    ("P3", "Atlas", "Books", NAN, 7),
]


@pytest.fixture
def result(spark, tmp_path):
    """Return a helper that runs a built-in query on the given tables and selects the requested columns."""

    def run_query(query_name, columns, **tables):
        for table_name, rows in {"product_data": PRODUCTS, **tables}.items():
            write_file(
                tmp_path / f"{table_name}.parquet", TABLE_SCHEMAS[table_name], rows
            )
        return all_queries()[query_name](spark, str(tmp_path)).select(*columns.split())

    return run_query


def make_dated_sale(sale_date, amount=10.0, **overrides):
    return make_sale(
        date=sale_date and parse_timestamp(sale_date), total_amount=amount, **overrides
    )


def timestamp_after(seconds):
    return START + timedelta(seconds=seconds)


def test_dashboard_kpis(result):
    snapshots = [
        make_snapshot(1, payload=make_storage_payload(1, 2)),
        make_snapshot(2, payload=make_storage_payload(1, 8)),
        make_snapshot(3, payload=make_storage_payload(5, 0)),
    ]
    snapshots += [
        make_snapshot(4, service="yarn", payload={"clusterMetrics": {"activeNodes": 3}})
    ]
    snapshots += [
        make_snapshot(5, service="spark", status="error", payload={"aliveworkers": 9}),
        make_snapshot(6, cluster_id=2),
    ]
    kpis_df = result(
        "dashboard_kpis",
        "*",
        sales_data=[make_sale(), make_sale(), make_sale(status=None)],
        cluster_snapshots=snapshots,
    )
    assert_rows_equal(kpis_df, [(1, 3, 13, 3, 0), (2, 3, 0, 0, 0)])


def test_yarn_metrics(result):
    cluster_metrics = [
        {"totalMB": 2, "allocatedMB": "n/a", "lostNodes": 1},
        {"totalMB": 2**43, "lostNodes": 0},
        {},
    ]
    snapshots = [
        make_snapshot(n, service="yarn", payload={"clusterMetrics": fields})
        for n, fields in enumerate(cluster_metrics)
    ]
    columns = "total_memory total_memory_bytes used_memory has_lost_nodes"
    expected = [
        (2, 2_097_152, None, True),
        (2**43, None, None, False),
        (None, None, None, None),
    ]
    assert_rows_equal(
        result(
            "yarn_metrics",
            columns,
            cluster_snapshots=[*snapshots, snapshots[0], make_snapshot(9)],
        ),
        expected,
    )


def test_spark_metrics(result):
    payload = {
        "status": "ALIVE",
        "workers": [{"id": "a"}, None, 7],
        "activeapps": [],
        "cores": 1.5,
        "memory": 8,
    }
    snapshots = [
        make_snapshot(1, service="spark", payload=payload),
        make_snapshot(2, service="spark", status="error", payload=payload),
    ]
    columns = "status workers active_apps completed_apps cores memory"
    metrics_df = result("spark_metrics", columns, cluster_snapshots=snapshots)
    assert_rows_equal(metrics_df, [("ALIVE", 3, 0, None, None, 8), (None,) * 6])


def test_capacity_report(result):
    older_snapshot = make_snapshot(
        1,
        payload=make_storage_payload(0, 2**51, CapacityRemaining=1023, MissingBlocks=4),
    )
    newer_snapshot = make_snapshot(
        2, payload=make_storage_payload(1536, -1, FilesTotal=1_234_567, MissingBlocks=0)
    )
    yarn_snapshot = make_snapshot(
        3,
        service="yarn",
        payload={"clusterMetrics": {"totalMB": 1024, "lostNodes": 1200}},
    )
    expected = {
        "CapacityTotal": "2048 TB",
        "CapacityUsed": "1.5 KB",
        "CapacityRemaining": "1023 B",
    }
    expected |= {
        "FilesTotal": "1\u202f234\u202f567",
        "totalMB": "1 GB",
        "lostNodes": "1200",
    }
    assert_rows_equal(
        result(
            "capacity_report",
            "figure display",
            cluster_snapshots=[older_snapshot, newer_snapshot, yarn_snapshot],
        ),
        expected.items(),
    )


def test_cluster_health(result):
    latest_statuses = {
        1: ["online"] * 4,
        2: ["online"] * 3 + ["offline"],
        3: ["offline", "error"],
    }
    snapshots = [
        make_snapshot(cluster_id * 10 + n, 5, service, status, cluster_id=cluster_id)
        for cluster_id, statuses in latest_statuses.items()
        for n, (service, status) in enumerate(
            zip(["hdfs", "yarn", "spark", "mongodb"], statuses)
        )
    ]
    snapshots.append(make_snapshot(1, 5, status="error"))
    health_df = result(
        "cluster_health", "cluster_id mongodb overall", cluster_snapshots=snapshots
    )
    assert_rows_equal(
        health_df,
        [(1, "online", "online"), (2, "offline", "loading"), (3, "loading", "error")],
    )


def test_service_outages_and_availability(result):
    statuses = {
        0: "online",
        30: "offline",
        60: "error",
        90.5: "online",
        86_400: "error",
    }
    snapshots = [
        make_snapshot(n, offset_seconds, status=status)
        for n, (offset_seconds, status) in enumerate(statuses.items())
    ] * 2
    columns = "first_snapshot_id recovered_at probes errors duration_seconds"
    outages_df = result("service_outages", columns, cluster_snapshots=snapshots)
    assert_rows_equal(
        outages_df, [(1, timestamp_after(90.5), 2, 1, 60.5), (4, None, 1, 1, None)]
    )
    availability_df = result(
        "service_availability",
        "day probes offline_probes availability_pct longest_gap_seconds",
    )
    assert_rows_equal(
        availability_df,
        [(date(2025, 12, 18), 4, 1, 50.0, 30.5), (date(2025, 12, 19), 1, 0, 0.0, None)],
    )


def test_cluster_utilization(result):
    readings = [(0, 1, 4), (3599, 300, 400), (10, 5, 0), (3600, 1, 10)]
    snapshots = [
        make_snapshot(n, offset_seconds, payload=make_storage_payload(used, total))
        for n, (offset_seconds, used, total) in enumerate(readings)
    ]
    columns = "hour_start readings avg_used_pct peak_used_pct"
    hourly_df = result(
        "cluster_utilization", columns, cluster_snapshots=[*snapshots, snapshots[0]]
    )
    assert_rows_equal(
        hourly_df, [(START, 2, 50.0, 75.0), (timestamp_after(3600), 1, 10.0, 10.0)]
    )


def test_application_history(result):
    apps_per_snapshot = [("a", ""), ("ab", "c"), ("b", "ac")]
    snapshots = [
        make_snapshot(
            n,
            30 * n,
            "spark",
            payload={"activeapps": active, "completedapps": completed},
        )
        for n, app_id_groups in enumerate(apps_per_snapshot)
        for active, completed in [
            [[{"id": app_id} for app_id in app_ids] for app_ids in app_id_groups]
        ]
    ]
    history_df = result(
        "application_history",
        "app_id started_at status duration_seconds",
        cluster_snapshots=snapshots,
    )
    expected = [
        ("a", START, "completed", 60.0),
        ("b", timestamp_after(30), "running", None),
        ("c", None, "completed", None),
    ]
    assert_rows_equal(history_df, expected)


def test_sales_cube(result):
    sales = [
        make_dated_sale("2025-03-31 23:59:59"),
        make_dated_sale(None, 5.0, customer_id=None),
        make_dated_sale("2025-03-01", 0.0),
    ]
    cube_df = result(
        "sales_cube",
        "level year_month order_count revenue customer_count",
        sales_data=sales,
    )
    monthly_rows = [
        (level, *row)
        for level in range(4)
        for row in [("2025-03", 1, 10.0, 1), (None, 1, 5.0, 0)]
    ]
    assert_rows_equal(
        cube_df, monthly_rows + [(level, None, 2, 15.0, 1) for level in range(4, 8)]
    )


def test_daily_revenue_trend(result):
    sales = [
        make_dated_sale("2024-12-26", 70.0),
        make_dated_sale("2025-01-01", 7.0),
        make_dated_sale("2025-01-01 23:59", 7.0),
        make_dated_sale("2025-01-02", 21.0),
    ]
    trend_df = result(
        "daily_revenue_trend",
        "revenue avg_7_days year_to_date",
        sales_data=[*sales, make_dated_sale(None)],
    )
    assert_rows_equal(
        trend_df, [(70.0, 10.0, 70.0), (14.0, 12.0, 14.0), (21.0, 5.0, 35.0)]
    )


def test_category_growth(result):
    sales = [
        make_dated_sale("2024-01-05", 10.0),
        make_dated_sale("2024-12-05", 40.0),
        make_dated_sale("2025-01-05", 20.0),
    ]
    sales.append(make_dated_sale("2025-02-05", product_id="unknown"))
    growth_df = result(
        "category_growth",
        "category year_month month_ratio year_ratio",
        sales_data=sales,
    )
    without_ratios = [("Toys", "2024-01"), ("Toys", "2024-12"), (None, "2025-02")]
    assert_rows_equal(
        growth_df,
        [
            ("Toys", "2025-01", 0.5, 2.0),
            *((*row, None, None) for row in without_ratios),
        ],
    )


def test_cohort_retention(result):
    customers = [
        {"customer_id": f"C{n}", "registration_date": parse_timestamp("2024-12-31")}
        for n in range(4)
    ]
    sales = [
        make_dated_sale("2024-11-30"),
        make_dated_sale("2024-12-01"),
        make_dated_sale("2025-01-01"),
        make_dated_sale("2025-01-31"),
    ]
    sales.append(make_dated_sale("2025-01-09", customer_id="C2"))
    retention_df = result(
        "cohort_retention", "*", sales_data=sales, customer_data=customers
    )
    assert_rows_equal(
        retention_df,
        [("2024-12", 0, 4, 1, 25.0, 10.0), ("2024-12", 1, 4, 2, 50.0, 30.0)],
    )


def test_customer_rfm(result):
    sales = [
        make_dated_sale("2025-12-31 23:59", 0.1),
        make_dated_sale("2025-01-01", 0.2),
        make_dated_sale("2026-01-01", 99.0),
    ]
    sales += [
        make_dated_sale("2025-12-01", 0.3, customer_id="C2"),
        make_dated_sale("2025-12-01", 50.0, customer_id="C3"),
    ]
    expected = [
        ("C1", 1, 2, 0.3, 4, 4, 1),
        ("C2", 31, 1, 0.3, 1, 1, 1),
        ("C3", 31, 1, 50.0, 1, 1, 4),
    ]
    assert_rows_equal(result("customer_rfm", "*", sales_data=sales), expected)


def test_segment_migration(result):
    sales = [
        make_dated_sale("2024-12-31 23:59", 4999.99),
        make_dated_sale("2025-01-01", 5000.0),
        make_dated_sale("2023-06-01", customer_id="C3"),
    ]
    sales.append(make_dated_sale("2025-06-01", 1999.99, customer_id="C2"))
    expected = [
        ("Medium Value", "High Value", 1, 4999.99, 5000.0),
        ("Inactive", "Low Value", 1, 0.0, 1999.99),
    ]
    assert_rows_equal(result("segment_migration", "*", sales_data=sales), expected)


def test_product_abc(result):
    sales = [
        make_dated_sale(None, amount, product_id=product_id)
        for product_id, amount in {"d": 2.5, "c": 2.5, "b": 15.0, "a": 80.0}.items()
    ]
    classes_df = result(
        "product_abc", "product_id position cumulative_pct abc_class", sales_data=sales
    )
    assert_rows_equal(
        classes_df,
        [
            ("a", 1, 80.0, "A"),
            ("b", 2, 95.0, "B"),
            ("c", 3, 97.5, "C"),
            ("d", 4, 100.0, "C"),
        ],
    )


def test_stock_cover(result):
    sale_dates = ["2025-10-02 23:59", "2025-10-03", "2025-12-31 23:59", "2026-01-01"]
    sales = [make_dated_sale(sale_date, quantity=9) for sale_date in sale_dates] + [
        make_dated_sale("2025-11-01", quantity=45, product_id="P2")
    ]
    cover_df = result(
        "stock_cover",
        "*",
        sales_data=[*sales, make_dated_sale("2025-11-01", quantity=-5)],
    )
    assert_rows_equal(
        cover_df,
        [("P1", 45, 18, 0.2, 225.0), ("P2", -3, 45, 0.5, 0.0), ("P3", 7, 0, 0.0, None)],
    )


def test_amount_outliers(result):
    sales = [
        make_dated_sale(None, amount)
        for amount in (6.99, 7.0, 10.0, 10.0, 10.5, 10.5, 11.0, 11.0, 11.0, 14.0, 14.01)
    ]
    outliers_df = result("amount_outliers", "total_amount q1 q3", sales_data=sales)
    assert_rows_equal(outliers_df, [(6.99, 10.0, 11.0), (14.01, 10.0, 11.0)])


def test_amount_mismatches(result):
    sales = [
        make_dated_sale(None, amount, quantity=3, unit_price=287.7)
        for amount in (863.1, 863.104, 863.11, NAN)
    ]
    mismatches_df = result(
        "amount_mismatches",
        "total_amount expected_amount",
        sales_data=[*sales, make_sale(quantity=None)],
    )
    assert_rows_equal(mismatches_df, [(863.11, 863.1)])


def test_orphan_references(result):
    sales = [
        make_dated_sale("2025-01-01", product_id="p1"),
        make_dated_sale("2025-02-01", -4.0, product_id="p1", customer_id=None),
    ]
    sales.append(make_dated_sale(None, NAN, customer_id="C1 "))
    orphans_df = result(
        "orphan_references",
        "*",
        sales_data=sales,
        customer_data=[{"customer_id": "C1"}],
    )
    assert_rows_equal(
        orphans_df,
        [
            ("product_id", "p1", 2, 6.0, parse_timestamp("2025-02-01")),
            ("customer_id", "C1 ", 1, 0.0, None),
        ],
    )


def test_sales_price_audit(result):
    sales = [
        make_sale(date=timestamp_after(-1)),
        make_sale(date=START),
        make_sale(date=timestamp_after(600), unit_price=12.01),
        make_sale(product_id="P3"),
    ]
    audit_df = result(
        "sales_price_audit",
        "row_id list_price verdict",
        incoming_sales=[make_incoming_row(n, **row) for n, row in enumerate(sales)],
        incoming_products=[
            make_incoming_row(0, product_id="P1", price=12.0),
            make_incoming_row(1, product_id="P1", price=NAN),
        ],
    )
    assert_rows_equal(
        audit_df,
        [
            (0, 10.0, "match"),
            (1, 12.0, "below"),
            (2, 12.0, "above"),
            (3, None, "unknown"),
        ],
    )
