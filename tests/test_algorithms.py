"""Tests for the distributed algorithms, checked against brute-force references."""

import random
from collections import Counter
from datetime import timedelta
from itertools import combinations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, last, zeroifnull

from tests.compare import assert_rows_equal
from tests.rows import START, make_incoming_row, make_df, make_sale, make_sales_df
from tillwright.operators import baskets as baskets_module
from tillwright.operators.baskets import basket_pairs, frequent_product_sets
from tillwright.operators.components import component_roots
from tillwright.operators.ordered import with_preceding_aggregates, with_row_number
from tillwright.operators.uniqueness import resolve_key_conflicts
from tillwright.plans import loading
from tillwright.schemas import DELIVERY_METADATA, INT, LONG, STRING, build_schema
from tillwright.sources.collections import read_table

pytestmark = pytest.mark.usefixtures("many_partitions")


@pytest.mark.parametrize("keys", [["key"], []])
def test_preceding_aggregates_match_window_functions_across_partitions(spark, keys):
    rng = random.Random(3)
    group_keys = [
        rng.choice(["hot", "hot", "hot", None, f"k{n % 9}"]) for n in range(600)
    ]
    rows = [
        (key, n, rng.choice([None, 1, 5]), n if n % 150 == 0 else None)
        for n, key in enumerate(group_keys)
    ]
    df = make_df(spark, build_schema(key=STRING, n=INT, amount=LONG, rare=INT), rows)
    window = (
        Window.partitionBy(*keys)
        .orderBy(desc("n"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    expected = df.select(
        "*", zeroifnull(F.sum("amount").over(window)), last("rare", True).over(window)
    )
    assert_rows_equal(
        with_preceding_aggregates(
            df, keys, [desc("n")], {"total": col("amount")}, {"last": col("rare")}
        ),
        expected,
    )


def test_rows_are_numbered_without_gaps(spark):
    numbered = with_row_number(
        spark.range(500).select((col("id") % 250).alias("n")), [desc("n")], "place"
    )
    assert_rows_equal(numbered, [(249 - index // 2, index + 1) for index in range(500)])


def test_component_roots_handles_long_chains_cycles_and_stars(spark):
    shuffled = random.Random(5).sample(range(1000, 1100), 100)
    paths = [range(100), shuffled, [2002, 2000, 2001, 2002]]
    edges = [pair for path in paths for pair in zip(path, path[1:])]
    edges += [(3100, leaf) for leaf in range(3000, 3100)] + [(4000, 4000), (0, 1)]
    expected = {
        (node, min(nodes))
        for nodes in [*paths, range(3000, 3101)]
        for node in nodes
        if node != min(nodes)
    }
    assert_rows_equal(
        component_roots(make_df(spark, build_schema(a=INT, b=INT), edges)), expected
    )


def simulate_sequential_inserts(existing_rows, batch, keys):
    """Map each incoming row ID to its first conflicting key, or to None if the row is inserted."""
    used_keys = {(key, row[key]) for row in existing_rows for key in keys}
    conflicts = {}
    for row in sorted(batch, key=lambda row: (row["received_at"], row["row_id"])):
        conflicts[row["row_id"]] = next(
            (key for key in keys if (key, row[key]) in used_keys), None
        )
        if conflicts[row["row_id"]] is None:
            used_keys.update((key, row[key]) for key in keys)
    return conflicts


@pytest.mark.parametrize(
    ("keys", "rows_per_replay"), [("a", 1000), ("ab", 1000), ("ab", 150), ("abc", 1000)]
)
def test_conflict_resolution_matches_sequential_inserts_with_long_chains(
    spark, keys, rows_per_replay
):
    rng = random.Random(11)

    def make_key_values():
        return {
            key: rng.choice([None, "hot", *map(str, rng.sample(range(80), 6))])
            for key in "abc"
        }

    existing_rows = [make_key_values() for _ in range(4)]
    batch = [
        make_incoming_row(row_id, rng.randrange(40), **make_key_values())
        for row_id in range(300)
    ]
    batch += [
        make_incoming_row(2000 - n, n, a=f"a{n // 2}", b=f"b{(n + 1) // 2}", c=f"c{n}")
        for n in range(400)
    ]
    key_schema = build_schema(a=STRING, b=STRING, c=STRING)
    incoming = make_df(spark, build_schema(DELIVERY_METADATA, key_schema), batch)
    resolved = resolve_key_conflicts(
        incoming,
        make_df(spark, key_schema, existing_rows),
        list(keys),
        rows_per_replay=rows_per_replay,
    )
    assert_rows_equal(
        resolved.select("row_id", "taken_key"),
        simulate_sequential_inserts(existing_rows, batch, keys).items(),
    )


def test_load_customers_matches_sequential_inserts(spark, small_data):
    existing_rows, batch = (
        read_table(spark, small_data, name).collect()
        for name in ("customer_data", "incoming_customers")
    )
    rows_with_id = [row for row in batch if row.customer_id is not None]
    conflicts = simulate_sequential_inserts(
        existing_rows, rows_with_id, ["customer_id", "email"]
    )
    outcomes = {
        None: "loaded",
        "customer_id": "id_taken",
        "email": "email_taken",
        "no id": "missing_id",
    }
    expected = [
        (
            row.row_id,
            row.customer_id,
            row.email,
            outcomes[conflicts.get(row.row_id, "no id")],
        )
        for row in batch
    ]
    assert_rows_equal(loading.load_customers(spark, small_data), expected)


def make_basket_sales_df(spark, baskets):
    line_items = [
        make_sale(date=START + timedelta(seconds=index), product_id=f"P{product:05d}")
        for index, basket in enumerate(baskets)
        for product in basket
    ]
    return make_sales_df(spark, *line_items)


@pytest.mark.parametrize(("min_baskets", "min_support"), [(1, 0), (3, 0), (3, 0.2)])
def test_frequent_itemsets_match_brute_force_with_mixed_basket_sizes(
    spark, min_baskets, min_support
):
    rng = random.Random(13)
    baskets = [
        rng.choices(range(9), k=rng.choice([1, 2, 3, 4, 4, 7, 20])) for _ in range(120)
    ]
    counts = Counter(
        s
        for basket in baskets
        for size in (2, 3, 4)
        for s in combinations(sorted(set(basket)), size)
    )
    expected = [
        (
            [f"P{product:05d}" for product in products],
            len(products),
            count,
            count / len(baskets),
        )
        for products, count in counts.items()
        if count >= max(min_baskets, min_support * len(baskets))
    ]
    assert expected
    assert_rows_equal(
        frequent_product_sets(
            make_basket_sales_df(spark, baskets),
            2,
            4,
            min_baskets,
            min_support,
            part_size=4,
        ),
        expected,
    )


def test_oversized_baskets_are_counted_without_enumerating_all_pairs(spark):
    all_products = range(30_000)
    pairs = basket_pairs(
        make_basket_sales_df(
            spark, [all_products, all_products, [7, 29_999], [7], [5, 6]]
        )
    )
    assert_rows_equal(
        pairs.drop("confidence", "lift"),
        [("P00007", "P29999", 3, 4, 3), ("P00005", "P00006", 3, 3, 3)],
    )


@pytest.mark.parametrize("min_baskets", [2, 3])
def test_frequent_itemsets_match_brute_force_when_rare_and_common_products_share_only_large_baskets(
    spark, min_baskets
):
    rng = random.Random(23)
    baskets = [
        [*rng.sample(range(40), 7), *rng.sample([10, 20, 41], 2)] for _ in range(45)
    ]
    counts = Counter(
        s
        for basket in baskets
        for size in (2, 3)
        for s in combinations(sorted(set(basket)), size)
    )
    expected = [
        ([f"P{n:05d}" for n in products], count)
        for products, count in counts.items()
        if count >= min_baskets
    ]
    actual = frequent_product_sets(
        make_basket_sales_df(spark, baskets), 2, 3, min_baskets, 0, part_size=4
    )
    assert_rows_equal(actual.select("products", "baskets"), expected)


def test_candidate_generation_prunes_most_infrequent_pairs_in_large_baskets(
    spark, monkeypatch
):
    side = 20
    candidate_counts = []
    original_tally = baskets_module._tally
    grid = range(side**3)
    planes = [
        [n for n in grid if n // stride % side == coord]
        for stride in (1, side, side**2)
        for coord in range(side)
    ]

    def tally_spy(occurrences, members, hints=()):
        candidate_counts.extend(
            df.count() for df in [*occurrences, *hints] if len(members) == 2
        )
        return original_tally(occurrences, members, hints)

    monkeypatch.setattr(baskets_module, "_tally", tally_spy)
    assert basket_pairs(make_basket_sales_df(spark, planes)).isEmpty()
    assert 0 < sum(candidate_counts) < sum(len(plane) ** 2 for plane in planes) / 100
