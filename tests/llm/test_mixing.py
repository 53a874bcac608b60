"""Tests for mixing sources to target weights with recursive hypergeometric splitting."""

import math
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tests.compare import assert_rows_equal
from tests.llm.corpus import documents, with_conflicting_columns
from tillwright.llm import mixing


def test_hypergeometric_samples_match_expected_distribution(spark):
    def draw_samples(*sizes):
        outcome = mixing.hypergeometric(
            *(lit(size).cast("long") for size in sizes), col("id")
        )
        return spark.range(4000).select(outcome.alias("n")).toPandas()["n"]

    for outcome, frequency in (
        draw_samples(20, 7, 16).value_counts(normalize=True).items()
    ):
        probability = (
            math.comb(7, outcome) * math.comb(13, 16 - outcome) / math.comb(20, 16)
        )
        assert frequency == pytest.approx(probability, abs=0.025)
    samples = draw_samples(10**10, 4 * 10**9, 1000)
    assert samples.mean() == pytest.approx(
        400, abs=1
    ) and samples.var() == pytest.approx(240, rel=0.1)


def test_assigns_each_block_once_to_equal_sized_shards(spark):
    quotas = [4000, 0, 1, 999]
    sources = spark.createDataFrame(list(enumerate(quotas)), "number int, quota long")
    assigned = mixing.assign_blocks_to_shards(sources, 100, seed=1).collect()
    assert sorted(row[:2] for row in assigned) == [
        (n, block) for n, quota in enumerate(quotas) for block in range(quota)
    ]
    assert Counter(row.shard for row in assigned) == dict.fromkeys(range(100), 50)
    assert (
        len(set(Counter(row.shard for row in assigned if row.number == 3).values())) > 5
    )


@pytest.mark.parametrize("shards", [1, 37])
def test_row_size_is_bounded_and_shards_are_balanced_with_many_sources(spark, shards):
    quotas = [2000 if n == 300 else n % 4 for n in range(3000)]
    sources = spark.createDataFrame(list(enumerate(quotas)), "number int, quota long")
    assert (
        mixing.split_quotas(sources, shards, seed=1)
        .agg(F.max(F.size("counts")))
        .first()[0]
        <= 256
    )
    assigned = mixing.assign_blocks_to_shards(sources, shards, seed=1).collect()
    assert sorted(row[:2] for row in assigned) == [
        (n, block) for n, quota in enumerate(quotas) for block in range(quota)
    ]
    shard_sizes = Counter(row.shard for row in assigned)
    assert (
        sorted(shard_sizes) == list(range(shards))
        and max(shard_sizes.values()) - min(shard_sizes.values()) <= 1
    )


def test_sources_reach_capped_targets_regardless_of_partitioning(spark):
    rows = [(n, "w " * 10, None, "B") for n in range(10)] + [
        (n, "w " * 5, None, "a") for n in range(10, 70)
    ]
    rows += [(n, "w " * (n % 9 + 1), None, "é") for n in range(90, 270)] + [
        (300, "w " * 100, None, "é")
    ]
    rows += [
        (None, "w " * 50, None, None),
        (400, None, None, "a"),
        (401, "", None, "a"),
        rows[0],
    ]
    docs = with_conflicting_columns(
        documents(spark, rows), "size", "draw", "text_hash", "shard"
    )

    def build_plan(df):
        return mixing.plan_mix(
            df,
            mixing.assign_cyclic_weights(df, (5, 2, 1)),
            1.5,
            2,
            block_words=16,
            min_shards=5,
        )

    mix = build_plan(docs)
    summary = mix.summary().collect()
    # Three sources are capped at twice their size; the rest of the 2175-word budget goes to the largest source.
    assert {row.source: row.target for row in summary} == {
        "B": 200,
        "a": 600,
        "é": 1275,
        None: 100,
    }
    sampled_words = Counter()
    for row in summary:
        assert row.taken in (row.size, 2 * row.size)
        sampled_words[row.source] += row.taken
    assert (
        sampled_words == {"B": 200, "a": 600, "é": 1275, None: 100}
        and len(summary) == len(rows) - 1
    )
    assert_rows_equal(build_plan(docs.repartition(7)).draws, mix.draws)

    mixed = mix.apply(docs)
    mixed_rows = mixed.collect()
    assert sum(len(row.text.split()) for row in mixed_rows) == 2175 and {
        row.draw for row in mixed_rows
    } == {"mine"}
    for shard in range(5):
        shard_rows = [row for row in mixed_rows if row.shard == shard]
        assert [row.position for row in shard_rows] == list(
            range(len(shard_rows))
        ) and len({row.source for row in shard_rows}) > 1
    assert not re.search(
        "Python|Pandas", mixed._jdf.queryExecution().executedPlan().toString()
    )


def test_oversized_document_does_not_exclude_later_documents_within_budget(
    spark, many_partitions
):
    rows = [
        (n, "w " * (n % 13 + 1 if n else 100_000), None, source)
        for source in "abcd"
        for n in range(4000)
    ]
    docs = documents(spark, rows)
    mix = mixing.plan_mix(
        docs, mixing.assign_cyclic_weights(docs, (1,)), 0.2, min_shards=2
    )

    expected = []
    sampled_words = Counter()
    docs_after_oversized = Counter()
    for row in (
        mixing._build_document_stream(mix.documents, mix.sources, seed=0)
        .orderBy("before")
        .collect()
    ):
        docs_after_oversized[row.source] = (
            docs_after_oversized[row.source] + 1 if row.doc_id else 0
        )
        if sampled_words[row.source] + row.size <= row.target:
            sampled_words[row.source] += row.size
            expected.append((row.doc_id, row.source))
    assert max(docs_after_oversized.values()) > 2000
    assert_rows_equal(mix.draws.select("doc_id", "source"), expected)
    assert all(
        0 <= row.target - sampled_words[row.source] < 1 for row in mix.sources.collect()
    )


def test_skips_null_weight_source_and_counts_all_words_in_long_text(spark):
    docs = documents(spark, [(1, "w\t" * 500_000, None, "a"), (2, "w", None, "b")])
    weights = spark.createDataFrame(
        [("a", 1.0), ("b", None)], "source string, weight double"
    )
    summary = mixing.plan_mix(docs, weights, min_shards=1).summary()
    assert_rows_equal(
        summary.select("doc_id", "target", "taken"), [(1, 500_000, 500_000), (2, 0, 0)]
    )
