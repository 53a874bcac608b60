"""Top-N product recommendations for each customer."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    bool_and,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    desc,
    explode,
    greatest,
    inline,
    lit,
    row_number,
    sequence,
    sort_array,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
)

from tillwright.functions.columns import null_as_zero
from tillwright.functions.dates import midnight
from tillwright.operators.filters import clean_sales
from tillwright.operators.joins import join_many_to_one, stack
from tillwright.operators.ordered import (
    explode_sequence,
    with_preceding_aggregates,
    with_row_number,
    top_per_key,
)
from tillwright.session import materialize, release_materialized, use_small_tasks

# Product-to-product transition counts are discounted for chance by subtracting the count expected from
# popularity, this many standard deviations of that count, and one more transition.
SIGNIFICANCE_Z_SCORE = 4.0

# The popularity prior is weighted by this fraction of a customer's purchase count, plus this pseudo-count.
POPULARITY_WEIGHT = 0.5
POPULARITY_PURCHASES = 1.0

# The initial search depth (strongest associations per product), and the factor by which it grows for customers
# whose recommendations are still unresolved. Affects performance only, not results.
LEADS_AT_ONCE = 32

# Strengths are quantized to multiples of this unit, so their sums do not depend on row order.
_STRENGTH_UNIT = 2.0**-30
_PRODUCTS_PER_PART = 10_000
_PURCHASES_PER_TASK = 250_000
_ASSOCIATION_FIELDS = ("rank", "buyers", "strength")


def product_recommendations(
    sales: DataFrame, products: DataFrame, cutoff: date, n: int = 5
) -> DataFrame:
    """Return the ``n`` highest-scoring products that each customer had not bought before ``cutoff``.

    The score combines a product's association with the customer's purchases and its popularity. Best sellers have many
    buyers and many associations, so a full join is avoided. As in Fagin's threshold algorithm, the strongest associations
    generate candidates, and weaker ones are evaluated only where they could change the top ``n``. The result is exact.
    """
    past_sales = clean_sales(sales, "customer_id", "product_id").filter(
        col("date") < midnight(cutoff)
    )
    matched_sales = join_many_to_one(
        past_sales, products.select("product_id"), ["product_id"], "left_semi"
    )
    purchases = matched_sales.select("customer_id", "product_id", "date").distinct()
    # Products within a checkout are unordered, so break ties with a hash that varies by customer.
    order_by = ["date", xxhash64("customer_id", "product_id"), "product_id"]
    history = with_preceding_aggregates(
        purchases, ["customer_id"], order_by, latest={"previous": col("product_id")}
    )
    purchase_counts = materialize(
        history.groupBy("customer_id", "product_id").agg(count("*").alias("purchases"))
    )
    buyer_counts = purchase_counts.groupBy("product_id").agg(
        count("*").cast("int").alias("buyers")
    )
    ranked = with_row_number(buyer_counts, [desc("buyers"), "product_id"], "rank")
    product_ranks = materialize(ranked.withColumn("rank", col("rank").cast("int")))
    popularity = col("buyers") / max(purchase_counts.count(), 1)
    associations = _build_associations(history, product_ranks, popularity)

    resolved, depth = [], LEADS_AT_ONCE
    while True:
        recommendations = _recommend_at_depth(
            purchase_counts, associations, product_ranks, popularity, n, depth
        )
        resolved.append(recommendations.filter("is_certain"))
        unresolved = recommendations.filter(~col("is_certain")).select("customer_id")
        if unresolved.isEmpty():
            break
        previous_counts = purchase_counts
        unresolved = materialize(unresolved)
        purchase_counts = materialize(
            join_many_to_one(previous_counts, unresolved, ["customer_id"], "left_semi")
        )
        release_materialized(previous_counts, unresolved)
        depth *= LEADS_AT_ONCE
    release_materialized(purchase_counts, associations, product_ranks)
    return stack(resolved).select("customer_id", inline("offers"))


def _build_associations(
    history: DataFrame, product_ranks: DataFrame, popularity: Column
) -> DataFrame:
    """Build the associations of each ``source`` product from customers' consecutive purchases only.

    The target product is identified by its popularity ``rank``. ``place`` orders a source's associations, strongest first.
    """
    symmetric_pairs = F.stack(
        lit(2), *map(col, ["previous", "product_id", "product_id", "previous"])
    )
    pairs = history.filter(col("previous") != col("product_id")).select(
        symmetric_pairs.alias("source", "product_id")
    )
    transitions = materialize(pairs.groupBy("source", "product_id").count())
    totals = transitions.groupBy("source").agg(F.sum("count").alias("total"))
    # Most pairs occur once and would be discounted to zero, so filter them out before joining.
    repeated = transitions.filter(col("count") > 1)
    pair_stats = join_many_to_one(
        join_many_to_one(repeated, totals, ["source"]), product_ranks, ["product_id"]
    )

    expected = col("total") * popularity
    excess = greatest(
        col("count") - expected - SIGNIFICANCE_Z_SCORE * sqrt(expected) - 1, lit(0.0)
    )
    strength = ceil(excess / col("total") / _STRENGTH_UNIT).cast("int")
    significant = pair_stats.withColumn("strength", strength).filter("strength > 0")
    strength_rank = row_number().over(
        Window.partitionBy("source").orderBy(desc("strength"), "rank")
    )
    associations = materialize(
        significant.select("source", *_ASSOCIATION_FIELDS, strength_rank.alias("place"))
    )
    release_materialized(transitions)
    return associations


def _score(popularity: Column, affinity: Column) -> Column:
    return col("prior") * popularity + affinity * _STRENGTH_UNIT


def _recommend_at_depth(
    purchase_counts: DataFrame,
    associations: DataFrame,
    product_ranks: DataFrame,
    popularity: Column,
    n: int,
    depth: int,
) -> DataFrame:
    """Return each customer's ``offers`` using ``depth`` associations per product; ``is_certain`` marks exact results.

    A customer's ``slack`` is an upper bound on the affinity that the remaining associations can add to any one product.
    """
    top_list = collect_list(
        when(col("place") <= depth, struct(*_ASSOCIATION_FIELDS))
    ).alias("leads")
    max_tail_strength = F.max(when(col("place") > depth, col("strength"))).alias(
        "further"
    )
    top_associations = materialize(
        associations.groupBy(col("source").alias("product_id")).agg(
            top_list, max_tail_strength
        )
    )
    tail_bounds = materialize(top_associations.select("product_id", "further").dropna())
    by_customer = join_many_to_one(
        purchase_counts, tail_bounds, ["product_id"], "left"
    ).groupBy("customer_id")
    prior = F.sum("purchases") * POPULARITY_WEIGHT + POPULARITY_PURCHASES
    slack = null_as_zero(F.sum(col("purchases") * col("further")))
    customers = materialize(
        by_customer.agg(
            count("*").alias("products"), prior.alias("prior"), slack.alias("slack")
        )
    )
    max_candidates = n + 2 * depth // LEADS_AT_ONCE
    with use_small_tasks(
        purchase_counts.sparkSession, purchase_counts.count() // _PURCHASES_PER_TASK
    ):
        candidates = materialize(
            _select_candidates(
                _aggregate_affinity(
                    purchase_counts,
                    customers,
                    top_associations,
                    product_ranks,
                    max_candidates,
                ),
                popularity,
                n,
                max_candidates,
            )
        )

    final_candidates = candidates.filter("is_narrow")
    tail_associations = associations.filter(col("place") > depth).select(
        col("source").alias("product_id"), "rank", "strength"
    )
    tail_sources = join_many_to_one(
        purchase_counts, tail_bounds, ["product_id"], "left_semi"
    )
    tail_lookups = (
        final_candidates.filter("slack > 0")
        .select("customer_id", "rank")
        .join(tail_sources.hint("merge"), "customer_id")
    )
    tail_matches = join_many_to_one(
        tail_lookups, tail_associations, ["product_id", "rank"]
    ).groupBy("customer_id", "rank")
    tail_affinity = materialize(
        tail_matches.agg(F.sum(col("purchases") * col("strength")).alias("rest"))
    )
    score = _score(popularity, col("pull") + null_as_zero("rest")).alias("score")
    scored = candidates.join(tail_affinity, ["customer_id", "rank"], "left").select(
        "customer_id", "rank", "is_narrow", score
    )

    scored_products = join_many_to_one(
        scored, product_ranks.select("rank", "product_id"), ["rank"]
    )
    top_products = top_per_key(
        scored_products,
        ["customer_id"],
        ["is_narrow", desc("score"), "product_id"],
        n,
        "position",
    )
    sorted_offers = sort_array(
        collect_list(struct("position", "product_id", "score"))
    ).alias("offers")
    recommendations = materialize(
        top_products.groupBy("customer_id").agg(
            sorted_offers, bool_and("is_narrow").alias("is_certain")
        )
    )
    release_materialized(
        top_associations, tail_bounds, customers, candidates, tail_affinity
    )
    return recommendations


def _aggregate_affinity(
    purchase_counts: DataFrame,
    customers: DataFrame,
    top_associations: DataFrame,
    product_ranks: DataFrame,
    max_candidates: int,
) -> DataFrame:
    """Sum each customer's affinity (``pull``) for unpurchased products, including the ``max_candidates`` most popular.

    Associations are shuffled as arrays and exploded in the partition that sums them. To limit skew, the candidates of
    a customer with very many purchases are split across tasks by ``part``.
    """
    num_parts = ceil(col("products") / _PRODUCTS_PER_PART).alias("parts")
    skewed_customers = materialize(
        customers.select("customer_id", num_parts).filter("parts > 1")
    )

    def zero_strength_association(buyers: Column) -> Column:
        return array(struct("rank", buyers.alias("buyers"), lit(0).alias("strength")))

    # A self-association with zero buyers marks a product as already purchased.
    with_self_association = concat(
        zero_strength_association(lit(0)), coalesce("leads", array())
    ).alias("leads")
    association_lists = product_ranks.join(
        top_associations, "product_id", "left"
    ).select("product_id", with_self_association)
    customer_associations = join_many_to_one(
        purchase_counts, association_lists, ["product_id"]
    ).drop("product_id")
    # Force a sort-merge join: Spark cannot estimate how many rows explode_sequence adds and might broadcast them.
    ranks = explode_sequence(
        customers.select("customer_id", "products"),
        col("products") + max_candidates,
        "rank",
    ).hint("merge")
    ranks = ranks.select("customer_id", col("rank").cast("int"))
    most_popular = join_many_to_one(ranks, product_ranks, ["rank"])
    most_popular = most_popular.select(
        "customer_id", zero_strength_association(col("buyers")).alias("leads")
    )
    combined = customer_associations.unionByName(
        most_popular, allowMissingColumns=True
    ).join(skewed_customers, "customer_id", "left")

    chunks = when(col("parts").isNull(), array("leads")).otherwise(
        transform("leads", lambda x: array(x))
    )
    part = null_as_zero(col("leads")[0]["rank"] % col("parts")).alias("part")
    columns = [col("leads")[name].alias(name) for name in _ASSOCIATION_FIELDS]
    packed = combined.withColumn("leads", explode(chunks)).select(
        "customer_id", part, "purchases", *columns
    )
    partition_keys = ["customer_id", "part"]
    exploded = packed.repartition(*partition_keys).select(
        *partition_keys, "purchases", inline(arrays_zip(*_ASSOCIATION_FIELDS))
    )
    affinity = null_as_zero(F.sum(col("purchases") * col("strength")))
    affinities = exploded.groupBy(*partition_keys, "rank").agg(
        F.min("buyers").alias("buyers"), affinity.alias("pull")
    )
    customer_parts = customers.withColumn(
        "part", explode(sequence(lit(0), num_parts - 1))
    ).drop("products")
    return affinities.filter("buyers > 0").join(
        customer_parts.hint("shuffle_hash"), partition_keys
    )


def _select_candidates(
    affinities: DataFrame, popularity: Column, n: int, max_candidates: int
) -> DataFrame:
    """Filter each customer's top ``max_candidates`` products to those whose score upper bound reaches the top ``n``.

    ``is_narrow`` marks a complete candidate set: either there is no slack, or fewer than ``max_candidates`` remain. In
    the latter case one of the popular products was pruned, which also rules out every product not in ``affinities``.
    """
    lower_bound = col("least")
    slack = col("slack")
    scored = affinities.drop("part").withColumn(
        "least", _score(popularity, col("pull"))
    )
    top_products = top_per_key(
        scored, ["customer_id"], [desc("least"), "rank"], max_candidates, "place"
    )
    customer_window = Window.partitionBy("customer_id")
    threshold = null_as_zero(
        F.max(when(col("place") == n, lower_bound)).over(customer_window)
    )
    # Add one unit to allow for rounding error.
    candidates = top_products.withColumn("bar", threshold).filter(
        lower_bound + (slack + 1) * _STRENGTH_UNIT >= col("bar")
    )
    is_complete = (slack == 0) | (count("*").over(customer_window) < max_candidates)
    return candidates.select(
        "customer_id",
        "rank",
        "buyers",
        "prior",
        "pull",
        "slack",
        is_complete.alias("is_narrow"),
    )
