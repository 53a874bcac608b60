"""Market basket analysis with exact frequent itemset counts for baskets of any size.

A basket is the set of products that one customer bought at one timestamp. Itemsets are extended one product at a time,
in id order, and only frequent itemsets are extended further. A small basket is stored as a single array. A large
basket, such as a walk-in account's sales under a default date, is never collected into one row or self-joined:

* it is split into small parts that different tasks process;
* an itemset that occurs in few large baskets is not extended within them. They are only probed for candidates
  generated from small baskets, or from products that share two large baskets with the itemset;
* an itemset that occurs in many large baskets is extended in all but the largest few, since any frequent itemset
  must also occur outside those.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    ceil,
    col,
    collect_list,
    collect_set,
    count,
    desc,
    explode,
    lit,
    pmod,
    posexplode,
    sort_array,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from tillwright.operators.filters import clean_sales
from tillwright.operators.joins import join_many_to_one, null_safe_join, stack
from tillwright.operators.ordered import top_per_key
from tillwright.session import materialize

MIN_BASKETS = 3

# A basket with more sale lines than this is large, and is split into parts of about this many products.
PART_SIZE = 24

# The maximum number of baskets per itemset that are probed instead of scanned. Each costs one lookup per candidate.
MAX_PROBED_PARTS = 16


def _itemset_columns(size: int) -> list[str]:
    return [f"product_{index}" for index in range(size)]


class _Baskets:
    """Baskets built from clean sales, pruned to the products that meet the support threshold."""

    def __init__(
        self, sales: DataFrame, min_baskets: int, min_support: float, part_size: int
    ) -> None:
        valid_sales = clean_sales(sales, "customer_id", "product_id", "date")
        lines = valid_sales.select("customer_id", "date", "product_id")
        basket_key = struct("customer_id", "date")

        # Small baskets collapse into one row with a null key, so the summary grows only with the number of large ones.
        basket_sizes = lines.groupBy("customer_id", "date").agg(
            ceil(count("*") / part_size).alias("parts")
        )
        size_summary = materialize(
            basket_sizes.groupBy(
                when(col("parts") > 1, basket_key).alias("basket"), "parts"
            ).count()
        )
        self.count, large_count = size_summary.agg(
            zeroifnull(F.sum("count")), count("basket")
        ).first()
        self.threshold = max(
            min_baskets, math.ceil(self.count * Fraction(str(min_support)))
        )

        frequent_products = (
            lines.groupBy("product_id").count().filter(col("count") >= self.threshold)
        )
        large_baskets = size_summary.filter(col("parts") > 1).select(
            "basket.*", "parts"
        )
        with_part_counts = join_many_to_one(
            lines, large_baskets, ["customer_id", "date"], "left"
        )
        parts = materialize(
            join_many_to_one(
                with_part_counts,
                materialize(frequent_products.select("product_id")),
                ["product_id"],
                "left_semi",
            )
            .groupBy(
                "customer_id", "date", "parts", _part_id("product_id").alias("part")
            )
            .agg(sort_array(collect_set("product_id")).alias("rest"))
            .select(
                when(col("parts") > 1, basket_key).alias("basket"),
                "parts",
                "part",
                "rest",
            )
        )
        self._ordinary = parts.filter(col("parts").isNull()).select("rest")
        self._large = (
            parts.filter(col("parts").isNotNull()) if large_count else parts.limit(0)
        )
        self._large_count = large_count

    def frequent_sets(self, max_size: int) -> Iterator[DataFrame]:
        """Yield the frequent itemsets of each size from 1 to ``max_size``, with their support count in ``baskets``."""
        singleton_columns = _itemset_columns(1)
        small_occurrences = _extend_itemsets(self._ordinary, singleton_columns)
        large_occurrences = self._large.select(
            "basket", "parts", explode("rest").alias(*singleton_columns)
        )
        frequent = self._frequent(
            _tally([small_occurrences, large_occurrences], singleton_columns)
        )
        yield frequent

        products = self._ranked(large_occurrences, singleton_columns)
        for size in range(2, max_size + 1):
            prefix = _itemset_columns(size - 1)
            members = _itemset_columns(size)
            small_occurrences = small_occurrences.filter(F.size("rest") > 0)
            if size > 2:
                small_occurrences = materialize(
                    join_many_to_one(small_occurrences, frequent, prefix, "left_semi")
                )
                large_occurrences = materialize(
                    large_occurrences.join(frequent, prefix, "left_semi")
                )
            small_occurrences = _extend_itemsets(small_occurrences, members)

            ranked = self._ranked(large_occurrences, prefix) if size > 2 else products
            to_probe = ranked.filter(
                col("_in_few")
                | (col("_rank") <= min(self.threshold - 1, MAX_PROBED_PARTS))
            )
            scanned = _extend_large_basket_itemsets(
                large_occurrences.join(to_probe, [*prefix, "basket"], "left_anti"),
                self._large,
                members,
            )
            candidates = _tally(
                [small_occurrences, scanned],
                members,
                self._hints(ranked, products, members),
            )
            candidates = candidates.filter(
                col("baskets") >= self.threshold - MAX_PROBED_PARTS
            )
            confirmed = self._confirm(candidates.join(to_probe, prefix), members)

            large_occurrences = scanned.unionByName(confirmed)
            counts = candidates.unionByName(
                confirmed.select(*members, lit(1).alias("baskets"))
            )
            frequent = self._frequent(
                counts.groupBy(*members).agg(F.sum("baskets").alias("baskets"))
            )
            yield frequent

    def _frequent(self, counts: DataFrame) -> DataFrame:
        return materialize(counts.filter(col("baskets") >= self.threshold))

    def _ranked(self, large_occurrences: DataFrame, prefix: list[str]) -> DataFrame:
        """Return each itemset's largest baskets by ``_rank``. ``_in_few`` marks itemsets with few enough to probe all."""
        ranked = top_per_key(
            large_occurrences,
            prefix,
            [desc("parts"), asc("basket")],
            MAX_PROBED_PARTS + 1,
            "_rank",
        )
        can_probe_all = (
            count("*").over(Window.partitionBy(*prefix)) <= MAX_PROBED_PARTS
        ) & lit(self.threshold > 1)
        ranked = ranked.withColumn("_in_few", can_probe_all)
        return materialize(ranked) if self._large_count else ranked

    def _hints(
        self, ranked: DataFrame, products: DataFrame, members: list[str]
    ) -> list[DataFrame]:
        """For itemsets in few large baskets, generate candidate extensions that could be frequent in those alone.

        To meet the threshold, the itemset and product must share two baskets outside the largest ``threshold - 2`` of
        either side. A product in many large baskets has too many such pairs to enumerate, so it is found by scanning.
        """
        if not 1 < self.threshold <= min(MAX_PROBED_PARTS, self._large_count):
            return []
        prefix, last_item = members[:-1], members[-1]
        products = products.withColumnRenamed(members[0], last_item)
        pair_matches = (
            self._basket_pairs(ranked, prefix)
            .hint("merge")
            .join(self._basket_pairs(products, [last_item]), "pair")
        )

        basket_items = self._large.select(
            "basket", "part", explode("rest").alias(last_item)
        )
        common_items = basket_items.join(
            products.filter(~col("_in_few")), last_item, "left_semi"
        )
        parts = common_items.groupBy("basket", "part").agg(
            collect_list(last_item).alias("rest")
        )
        to_scan = ranked.filter(col("_in_few") & (col("_rank") >= self.threshold))
        return [
            pair_matches.filter(col(last_item) > col(prefix[-1])),
            _extend_large_basket_itemsets(to_scan, parts, members),
        ]

    def _basket_pairs(self, ranked: DataFrame, keys: list[str]) -> DataFrame:
        eligible = ranked.filter(col("_in_few") & (col("_rank") >= self.threshold - 1))
        basket_lists = eligible.groupBy(*keys).agg(
            sort_array(collect_list("basket")).alias("rest")
        )
        pairs = _extend_itemsets(
            _extend_itemsets(basket_lists, [*keys, "first"]), [*keys, "first", "second"]
        )
        return pairs.select(*keys, struct("first", "second").alias("pair"))

    def _confirm(self, probes: DataFrame, members: list[str]) -> DataFrame:
        """Keep the candidates whose last product is in the large basket that contains their prefix."""
        basket_items = self._large.select("basket", explode("rest").alias(members[-1]))
        return probes.join(basket_items, ["basket", members[-1]], "left_semi").select(
            "basket", "parts", *members
        )


def _part_id(product: str) -> Column:
    return pmod(xxhash64(product), col("parts"))


def _extend_itemsets(occurrences: DataFrame, members: list[str]) -> DataFrame:
    """Extend itemsets with each product in ``rest``, the remaining products of their small basket in id order."""
    extended = occurrences.select("*", posexplode("rest").alias("_place", members[-1]))
    return extended.select(
        *members, F.slice("rest", col("_place") + 2, F.size("rest")).alias("rest")
    )


def _extend_large_basket_itemsets(
    occurrences: DataFrame, parts: DataFrame, members: list[str]
) -> DataFrame:
    """Extend itemsets with each higher-id product in the given ``parts`` of their large basket, one part at a time."""
    part_ids = parts.groupBy("basket").agg(collect_list("part").alias("numbers"))
    replicated = null_safe_join(occurrences, part_ids, ["basket"]).withColumn(
        "part", explode("numbers")
    )
    # Force a sort-merge join: Spark cannot estimate how many rows explode adds and might broadcast them.
    joined = replicated.hint("merge").join(parts.drop("parts"), ["basket", "part"])
    extended = joined.select(
        "basket", "parts", *members[:-1], explode("rest").alias(members[-1])
    )
    return extended.filter(col(members[-1]) > col(members[-2]))


def _tally(
    occurrences: list[DataFrame], members: list[str], hints: Sequence[DataFrame] = ()
) -> DataFrame:
    """Count the ``baskets`` containing each itemset. Candidates that appear only in ``hints`` get a count of 0."""
    weighted = [(df, 1) for df in occurrences] + [(df, 0) for df in hints]
    combined = stack(
        df.select(*members, lit(weight).alias("baskets")) for df, weight in weighted
    )
    return combined.groupBy(*members).agg(F.sum("baskets").alias("baskets"))


def basket_pairs(
    sales: DataFrame, min_baskets: int = MIN_BASKETS, part_size: int = PART_SIZE
) -> DataFrame:
    """Return product pairs that co-occur in at least ``min_baskets`` baskets, with confidence and lift."""
    baskets = _Baskets(sales, min_baskets, 0, part_size)
    singletons, pairs = baskets.frequent_sets(2)
    confidence = col("pair_baskets") / col("a_baskets")
    return (
        pairs.toDF("product_a", "product_b", "pair_baskets")
        .join(singletons.toDF("product_a", "a_baskets"), "product_a")
        .join(singletons.toDF("product_b", "b_baskets"), "product_b")
        .select("product_a", "product_b", "pair_baskets", "a_baskets", "b_baskets")
        .withColumns(
            {
                "confidence": confidence,
                "lift": confidence * baskets.count / col("b_baskets"),
            }
        )
    )


def frequent_product_sets(
    sales: DataFrame,
    min_size: int = 3,
    max_size: int = 5,
    min_baskets: int = MIN_BASKETS,
    min_support: float = 0.00001,
    part_size: int = PART_SIZE,
) -> DataFrame:
    """Return itemsets that occur in at least ``min_baskets`` baskets and at least a ``min_support`` fraction of all."""
    baskets = _Baskets(sales, min_baskets, min_support, part_size)
    itemsets_by_size = [
        itemsets.select(
            array(*_itemset_columns(size)).alias("products"),
            lit(size).alias("set_size"),
            "baskets",
        )
        for size, itemsets in enumerate(baskets.frequent_sets(max_size), start=1)
        if size >= min_size
    ]
    return stack(itemsets_by_size).withColumn(
        "support", try_divide("baskets", lit(baskets.count))
    )
