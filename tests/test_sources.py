"""Tests for tables, delimited files, collections and the clustered layout. The malformed documents are synthetic."""

import shutil
from datetime import date
from types import SimpleNamespace

import pytest
from hypothesis import Phase, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import desc, raise_error

from tests.awkward import TEXTS
from tests.compare import assert_rows_equal, collect_rows, count_scanned_rows
from tests.rows import INF, NAN, make_df, make_sale, make_sales_df, write_file
from tillwright.schemas import DOUBLE, INT, SALES, STRING, build_schema
from tillwright.session import new_scratch_path, get_shared_dir, using_settings
from tillwright.sources.clustered import find_sales, write_sales
from tillwright.sources.collections import (
    append_collection,
    parse_documents,
    read_collection,
    read_table,
)
from tillwright.sources.delimited import read_report, write_report
from tillwright.sources.tables import Table

KEY_VALUE_SCHEMA = build_schema(key=STRING, n=INT)


def test_scratch_path_uses_configured_checkpoint_dir(spark):
    assert new_scratch_path(spark, "trial").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_get_shared_dir_raises_on_cluster_without_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(cluster_session)


def test_labelled_append_is_idempotent_after_compaction_and_cleanup(spark, tmp_path):
    table = Table(spark, str(tmp_path / "table"), KEY_VALUE_SCHEMA)
    for label in ("first", "second", "first"):
        table.append(make_df(spark, KEY_VALUE_SCHEMA, [(label, 1)]), label)
    uncompacted_path = table.location()
    table.compact()
    shutil.rmtree(uncompacted_path)
    table.append(make_df(spark, KEY_VALUE_SCHEMA, [("second", 1)]), "second")
    assert table.location() != uncompacted_path
    assert_rows_equal(table.read(), [("first", 1), ("second", 1)])
    assert_rows_equal(
        read_collection(spark, table.path, KEY_VALUE_SCHEMA), table.read()
    )


def test_append_to_keyed_table_upserts(spark, tmp_path):
    table = Table(spark, str(tmp_path / "table"), KEY_VALUE_SCHEMA, key=["key"])
    for rows in (
        [("a", 1), ("b", 1), (None, 1)],
        [("a", 2), (None, 2)],
        [("a", 3), ("c", 3)],
    ):
        table.append(make_df(spark, KEY_VALUE_SCHEMA, rows))
    assert_rows_equal(table.read(), [("a", 3), ("b", 1), ("c", 3), (None, 2)])
    assert_rows_equal(
        table.read_matching(
            make_df(spark, KEY_VALUE_SCHEMA, [("a", 0), (None, 0)]), ["key"]
        ),
        [("a", 3), (None, 2)],
    )


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = Table(spark, str(tmp_path / "table"), KEY_VALUE_SCHEMA)
    table.create(make_df(spark, KEY_VALUE_SCHEMA, [("a", 1)]))
    for write_fn in (table.append, table.replace):
        with pytest.raises(Exception, match="disk full"):
            write_fn(table.read().withColumn("n", raise_error("disk full").cast("int")))
        assert_rows_equal(table.read(), [("a", 1)])


def test_append_to_table_copy_leaves_original_unchanged(spark, tmp_path):
    original_path = write_file(
        tmp_path / "original.parquet", KEY_VALUE_SCHEMA, [("a", 1)]
    )
    table_copy = Table(
        spark, str(tmp_path / "copy"), KEY_VALUE_SCHEMA, copy_of=original_path
    )
    table_copy.append(make_df(spark, KEY_VALUE_SCHEMA, [("b", 2)]))
    assert_rows_equal(
        Table(spark, table_copy.path, KEY_VALUE_SCHEMA).read(), [("a", 1), ("b", 2)]
    )
    assert_rows_equal(spark.read.parquet(original_path), [("a", 1)])


@settings(
    max_examples=6,
    deadline=None,
    derandomize=True,
    database=None,
    phases=[Phase.generate],
)
@given(
    st.lists(st.tuples(st.none() | st.text(), st.none() | st.floats()), min_size=30),
    st.sampled_from(",;\t"),
)
def test_report_round_trip_is_lossless(spark, tmp_path_factory, rows, sep):
    schema = build_schema(text=STRING, number=DOUBLE)
    path = str(tmp_path_factory.mktemp("report") / "out")
    edge_cases = [
        *TEXTS,
        "\r",
        "a\rb",
        "\x00",
        '"',
        '""',
        '\\"',
        "\ufeffa",
        "x" * 100_000,
    ]
    rows = [
        *(
            (text, number)
            for text in edge_cases
            for number in (None, NAN, -INF, 0.1 + 0.2)
        ),
        *rows,
    ]
    write_report(make_df(spark, schema, rows), path, sep)
    assert sorted(
        map(repr, collect_rows(read_report(spark, path, schema, sep)))
    ) == sorted(map(repr, collect_rows(rows)))


def test_report_preserves_leading_byte_order_mark(spark, tmp_path):
    rows = [("\ufeffa", 1)]
    write_report(make_df(spark, KEY_VALUE_SCHEMA, rows), str(tmp_path / "out"))
    assert_rows_equal(read_report(spark, str(tmp_path / "out"), KEY_VALUE_SCHEMA), rows)


def test_write_report_preserves_sort_order_and_does_not_overwrite(
    spark, tmp_path, many_partitions
):
    descending_ids = spark.range(300).orderBy(desc("id"))
    write_report(descending_ids, str(tmp_path / "out"))
    part_files = sorted((tmp_path / "out").glob("part-*"))
    assert len(part_files) > 1
    assert [
        int(line) for part in part_files for line in part.read_text().split()
    ] == list(range(299, -1, -1))
    with pytest.raises(FileExistsError):
        write_report(descending_ids, str(tmp_path / "out"))


def test_write_report_writes_raw_values_when_quoting_is_disabled(spark, tmp_path):
    write_report(
        make_df(spark, KEY_VALUE_SCHEMA, [('a|"b"', None)]),
        str(tmp_path / "out"),
        sep="|",
        quote=False,
    )
    assert (
        "".join(part.read_text() for part in (tmp_path / "out").glob("part-*"))
        == 'a|"b"|\n'
    )


@pytest.mark.parametrize("format", ["json", "parquet"])
def test_collection_append_and_read_round_trip(spark, tmp_path, format):
    sales = make_sales_df(
        spark, make_sale(region='é "x"\n'), make_sale(date=None, sale_id="7")
    )
    target_path = str(tmp_path / "sales")
    append_collection(sales, target_path, format)
    append_collection(sales, target_path, format)
    assert_rows_equal(
        read_collection(spark, target_path, SALES, format), sales.union(sales)
    )


def test_read_collection_tolerates_malformed_documents(spark, tmp_path):
    (tmp_path / "a.json").write_text(
        '{"sale_id":"A","quantity":"1"}\n{"sale_id":"B"\n\n[]\n{"quantity":2,"x":{}}\n'
    )
    assert_rows_equal(
        read_collection(spark, str(tmp_path), SALES, "json", ["quantity", "sale_id"]),
        [(None, "A"), (2, None)],
    )


def test_clustered_layout_enables_data_skipping(spark, small_data, tmp_path):
    sales = read_table(spark, small_data, "sales_data")
    path = str(tmp_path / "sales")
    write_sales(sales, path, rows_per_group=100)
    conditions = ["date >= '2025-03-05' AND date < '2025-03-20'", "region = 'West'"]
    with using_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        for condition in [*conditions, "product_id = 'P123'", "customer_id = 'C0123'"]:
            matches = spark.read.parquet(path).filter(condition).select(*SALES.names)
            assert_rows_equal(matches, sales.filter(condition))
            assert count_scanned_rows(matches) < sales.count() / 4, condition

    march_sales = find_sales(
        spark, path, date(2025, 3, 5), date(2025, 3, 20), region="West"
    )
    assert_rows_equal(march_sales, sales.filter(" AND ".join(conditions)))


def test_json_fast_path_matches_parse_documents(spark, tmp_path):
    raw_values_by_field = {
        "sale_id": [
            '""',
            '"12"',
            "12",
            '"é😀"',
            r'"a\"\\\n\/"',
            r'"\ud800"',
            r'"\x"',
            '"\t"',
            "null",
            "[]",
        ],
        "quantity": ["0", "-0", "007", "-5", "2147483647", "2147483648", "1.0", '"1"'],
        "unit_price": [
            "0.1",
            "102.60000000000001",
            "1.0E-7",
            "1.0E999",
            "3",
            "1.",
            "NaN",
            '"NaN"',
        ],
        "date": [
            '"2025-03-01T10:00:00.123Z"',
            '"2025-03-01T10:00:00Z"',
            '"2025-02-30T10:00:00Z"',
            '"2025-03-01"',
        ],
    }
    lines = [
        f'{{"{name}":{value},"status":"x"}}'
        for name, values in raw_values_by_field.items()
        for value in values
    ]
    lines += [
        "",
        "{}",
        '{"quantity":1,}',
        '{"quantity":1}{}',
        '{"quantity":1,"quantity":2}',
        '["quantity":1}',
    ]
    (tmp_path / "lines").write_bytes(
        "\n".join(lines).encode() + b'\n{"sale_id":"\xff"}'
    )
    for columns in (SALES.names, ["date"]):
        projected_schema = build_schema(
            **{name: SALES[name].dataType for name in columns}
        )
        expected = parse_documents(
            spark.read.text(str(tmp_path)), projected_schema, "value"
        ).collect()
        assert (
            read_collection(spark, str(tmp_path), SALES, "json", columns).collect()
            == expected
        )
