"""Tests for SimHash fingerprints and covering-mask search, checked against brute-force references."""

import random
from itertools import combinations

import pytest
import xxhash

from tests.compare import assert_rows_equal
from tests.llm.corpus import (
    documents,
    brute_force_components,
    prose,
    with_conflicting_columns,
)
from tillwright.llm import linking, simhash


def reference_simhash(text):
    words = (text or "").encode().lower().split()
    shingles = (
        [b" ".join(words[start : start + 3]) for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


@pytest.mark.parametrize("radius", [0, 1, 2, 3])
def test_masks_cover_every_combination_of_differing_bits(radius):
    masks = simhash.covering_masks(radius)
    child_masks = [
        child for mask in masks for child in simhash.covering_masks(radius, mask)
    ]
    for bits in combinations(range(64), radius):
        difference = sum(1 << bit for bit in bits)
        assert any(not mask & difference for mask in masks) and any(
            not mask & difference for mask in child_masks
        )


@pytest.mark.parametrize("radius", range(simhash.MAX_RADIUS + 1))
def test_bucket_split_always_adds_mask_bits(radius):
    for fixed_bits in (0, -1 << (radius + 1)):
        assert all(
            mask != fixed_bits and mask & fixed_bits == fixed_bits
            for mask in simhash.covering_masks(radius, fixed_bits)
        )


@pytest.mark.parametrize("max_bucket", [6, 4096])
def test_groups_match_brute_force_for_any_bucket_size(spark, max_bucket):
    rows = [(n, f"{prose(n % 2, 150)} {prose(n, n % 7, 'bb')}") for n in range(120)]
    rows += [
        (200, None),
        (201, ""),
        (202, "One"),
        (203, "oNE\n"),
        (204, "É a"),
        (205, "é a"),
        (205, "é a"),
    ]
    fingerprints = {doc_id: reference_simhash(text) for doc_id, text in rows}
    component_ids = brute_force_components(
        fingerprints, lambda a, b: (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2
    )
    assert 10 < len(set(component_ids.values())) < len(set(fingerprints.values())) - 10
    docs = with_conflicting_columns(
        documents(spark, [*rows, (None, "")]), "fingerprint", "node"
    )
    groups = simhash.simhash_groups(docs, max_bucket=max_bucket).select(
        "doc_id", "fingerprint", "component_id"
    )
    actual = [
        (doc_id, value % 2**64, component)
        for doc_id, value, component in groups.collect()
    ]
    assert_rows_equal(
        actual,
        [
            (None, 0, None),
            *(
                (doc_id, fingerprints[doc_id], component_ids[doc_id])
                for doc_id, _ in rows
            ),
        ],
    )


def test_dedup_keeps_one_unchanged_row_per_group(spark):
    long_text = prose(1, 400_000)
    rows = [
        (3, long_text),
        (2, long_text + " end"),
        (5, "short", "aa"),
        (5, "short", "bb"),
        (6, "SHORT"),
        (None, "short"),
    ]
    docs = with_conflicting_columns(documents(spark, rows), "rank", "component_id")
    deduplicated = simhash.drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert_rows_equal(
        deduplicated.select("doc_id", "rank"),
        [(2, "mine"), (5, "mine"), (None, "mine")],
    )


def test_dedup_does_not_shuffle_text_when_duplicates_are_few(spark, tmp_path):
    documents(spark, [(n, prose(n % 20, 50)) for n in range(25)]).write.parquet(
        str(tmp_path / "docs")
    )
    deduplicated = simhash.drop_near_duplicates(
        spark.read.parquet(str(tmp_path / "docs"))
    )
    assert (
        "hashpartitioning"
        not in deduplicated._jdf.queryExecution().executedPlan().toString()
    )
    assert_rows_equal(deduplicated.select("doc_id"), [(n,) for n in range(20)])


def test_connected_components_merges_chains_across_tasks(spark):
    chain = random.Random(2).sample(range(-50, 50), 100)
    edges = spark.createDataFrame(
        [*zip(chain, chain[1:]), (70, 71), (71, 70), (80, 80)], linking.EDGES_SCHEMA
    )
    expected = [(node, -50) for node in chain if node != -50] + [(71, 70)]
    assert_rows_equal(linking.connected_components(edges, links_per_task=30), expected)
