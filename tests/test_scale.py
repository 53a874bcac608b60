"""Tests for the physical plan properties that let queries scale to large, skewed data."""

import re
import uuid

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, spark_partition_id, when

from tests.compare import assert_rows_equal, count_scanned_rows, stages_run
from tillwright.operators import joins, quality
from tillwright.operators.ordered import with_preceding_aggregates
from tillwright.operators.paging import sales_page
from tillwright.operators.uniqueness import resolve_key_conflicts
from tillwright.plans import all_queries
from tillwright.session import using_settings
from tillwright.sources.collections import read_table
from tillwright.sources.tables import Table

QUERIES = all_queries()

# Simulate large tables: disable automatic broadcast joins and lower the skew threshold to a few kilobytes.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
    "spark.sql.shuffle.partitions": "64",
}


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_report_uses_column_pruning_and_predicate_pushdown(spark, tiny_data):
    with using_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_executed_plan(QUERIES["region_summary"](spark, tiny_data))
    assert (
        "ReadSchema: struct<quantity:int,total_amount:double,region:string,status:string>"
        in plan
    )
    assert (
        "EqualTo(status,completed), GreaterThan(total_amount,0.0), LessThan(total_amount,Infinity)"
        in plan
    )


@pytest.mark.parametrize(
    ("name", "step"),
    [
        ("top_products", "TakeOrderedAndProject"),
        ("sales_page", "TakeOrderedAndProject"),
        ("top_products_by_region_month", r"WindowGroupLimit .* Partial"),
    ],
)
def test_top_n_queries_apply_limit_before_shuffle(spark, tiny_data, name, step):
    assert re.search(step, get_executed_plan(QUERIES[name](spark, tiny_data)))


@pytest.mark.parametrize(
    "name", ["read_collection", "hdfs_metrics", "capacity_forecast", "worker_inventory"]
)
def test_filters_do_not_repeat_json_parsing(spark, tiny_data, name):
    expected_parse_count = 2  # One for the fast path, one for the fallback.
    assert (
        get_executed_plan(QUERIES[name](spark, tiny_data)).count("from_json(")
        == expected_parse_count
    )


def max_task_row_fraction(df):
    partition_ids = (
        df.select(spark_partition_id().alias("task"), "*").toArrow()["task"].to_pandas()
    )
    return partition_ids.value_counts(normalize=True).max()


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_join_mitigates_skew_when_dimension_is_too_large_to_broadcast(
    spark, small_data, how
):
    hot_key_rows = spark.range(60_000, numPartitions=16).selectExpr(
        "array('P001', 'unknown', NULL)[id % 3] AS product_id"
    )
    skewed_sales = hot_key_rows.union(
        read_table(spark, small_data, "sales_data").select("product_id")
    )
    products = read_table(spark, small_data, "product_data").select(
        "product_id", "stock"
    )
    with using_settings(
        spark, {**LARGE_SCALE_CONF, "spark.sql.adaptive.enabled": "false"}
    ):
        joined = joins.join_many_to_one(skewed_sales, products, ["product_id"], how)
        assert max_task_row_fraction(joined) < 0.15
        assert "Broadcast" not in get_executed_plan(joined)
    expected = skewed_sales.join(products, "product_id", how)
    assert_rows_equal(
        joined.groupBy(*joined.columns).count(),
        expected.groupBy(*joined.columns).count(),
    )


def test_hot_keys_are_cached_until_table_changes(spark, tmp_path):
    def planning_triggers_job():
        sales = spark.read.schema("id long").parquet(str(tmp_path))
        job_group = uuid.uuid4().hex
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", job_group)
        with using_settings(spark, LARGE_SCALE_CONF):
            assert "_salt" in get_executed_plan(
                joins.join_many_to_one(sales, spark.range(3), ["id"])
            )
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        return bool(spark.sparkContext.statusTracker().getJobIdsForGroup(job_group))

    for hot_key in (1, 2):
        spark.range(1_000).select(lit(hot_key).cast("long").alias("id")).write.parquet(
            str(tmp_path), mode="append"
        )
        assert [planning_triggers_job(), planning_triggers_job()] == [True, False]


def test_salted_join_preserves_columns_that_collide_with_internal_names(spark):
    fact = spark.range(100).selectExpr(
        "id % 2 AS id", "'mine' AS _salt", "'mine too' AS _right_id"
    )
    with using_settings(spark, LARGE_SCALE_CONF):
        assert_rows_equal(joins.join_many_to_one(fact, spark.range(3), ["id"]), fact)


def test_resolve_key_conflicts_mitigates_null_email_skew(spark):
    email = when(col("id") % 3 > 0, col("id").cast("string")).alias("email")
    batch = spark.range(30_000, numPartitions=16).select(
        "id", col("id").cast("string").alias("customer_id"), email
    )
    settings = {
        **LARGE_SCALE_CONF,
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": "32",
    }
    with using_settings(spark, settings):
        resolved = resolve_key_conflicts(
            batch, batch.where("id = 1"), ["customer_id", "email"], ["id"]
        )
        assert max_task_row_fraction(resolved) < 0.15


def test_salted_join_preserves_rows_when_key_types_differ(spark):
    fact = spark.range(1_000, numPartitions=8).selectExpr("int(1) AS id")
    dimension = spark.range(3)
    with using_settings(spark, LARGE_SCALE_CONF):
        assert joins.join_many_to_one(fact, dimension, ["id"]).count() == 1_000


def test_flag_matches_broadcasts_small_batch_without_shuffling_stored_table(spark):
    plan = get_executed_plan(
        joins.flag_matches(spark.range(5), spark.range(10**12), "id", "is_stored")
    )
    assert re.search(
        r"BroadcastHashJoin .*LeftSemi.*\n.*Range \(0, 1000000000000", plan
    )


def test_recent_id_lookup_skips_older_batches(spark, tmp_path):
    table = Table(spark, str(tmp_path), spark.range(0).schema)
    table.append(spark.range(50_000))
    table.append(spark.range(50_000, 50_100))
    with using_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        matches = table.read_matching(spark.range(50_098, 50_200), ["id"])
        assert_rows_equal(matches, [(50_098,), (50_099,)])
    assert count_scanned_rows(matches) <= 100


def test_pagination_reads_full_rows_only_from_files_overlapping_page(spark, tmp_path):
    spark.range(8_000, numPartitions=8).withColumn("other", lit("x")).write.parquet(
        str(tmp_path / "rows")
    )
    with using_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        page = sales_page(spark.read.parquet(str(tmp_path / "rows")))
        assert [row.id for row in page.collect()] == list(range(100))
    assert count_scanned_rows(page) == 1_000


def test_small_dimension_is_broadcast_without_shuffling_sales(spark, tiny_data):
    plan = get_executed_plan(QUERIES["sales_with_products"](spark, tiny_data))
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_aqe_splits_skewed_partitions_when_joining_to_aggregate(spark, small_data):
    skewed_key = when(pmod(F.hash("sale_id"), lit(3)) == 0, "P001").otherwise(
        col("product_id")
    )
    sales = (
        read_table(spark, small_data, "sales_data")
        .withColumn("product_id", skewed_key)
        .repartition(8)
    )
    with using_settings(spark, LARGE_SCALE_CONF):
        joined = joins.null_safe_join(
            sales, sales.groupBy("product_id").count(), ["product_id"]
        )
        joined.toArrow()
    assert "skew=true" in get_executed_plan(joined)


def test_preceding_aggregates_distribute_large_group_across_partitions(
    spark, many_partitions
):
    single_group = spark.range(80_000).withColumn("key", lit("hot"))
    running_totals = with_preceding_aggregates(
        single_group, ["key"], ["id"], totals={"before": lit(1)}
    )
    assert max_task_row_fraction(running_totals) < 0.55


def test_column_profile_parallelism_scales_with_table_size(spark, tmp_path):
    spark.range(4_200_000, numPartitions=4).selectExpr(
        "xxhash64(id) AS id"
    ).write.parquet(str(tmp_path / "ids"))
    single_core_settings = {
        "spark.sql.shuffle.partitions": "1",
        "spark.sql.files.minPartitionNum": "1",
    }
    with using_settings(spark, single_core_settings), stages_run(spark) as stages:
        profile = quality.column_profile(
            {"ids": spark.read.parquet(str(tmp_path / "ids"))}
        )
        assert_rows_equal(profile, [("ids", "id", 4_200_000, 0, 4_200_000, 1)])
    rows_per_task = [
        (stage.inputRecords() + stage.shuffleReadRecords()) / stage.numTasks()
        for stage in stages
    ]
    assert max(rows_per_task) < 2_500_000
