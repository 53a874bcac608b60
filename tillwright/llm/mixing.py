"""Mix sources to target weights and shuffle them into shards, using only built-in Spark functions.

Each source's documents are concatenated in random order, once per epoch, and split into fixed-size blocks, so a
source's target is an exact quota of blocks. A binary tree over the shards splits these quotas: at each node, a
multivariate hypergeometric sample determines how many blocks of each source go to the left child. Shard compositions
therefore have the same distribution as after a global shuffle of all blocks. Each shard takes a disjoint range of a
permutation of each source's blocks, and shuffles its documents locally.

A node holds at most :data:`SOURCES_PER_BUNDLE` sources. Additional sources form additional bundles, each spread evenly
over the shards by its own tree, so the work scales linearly with the number of sources and is parallelised over tasks.

All randomness comes from seeded hashes, so results are deterministic across reruns, task retries and partitionings.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_max,
    arrays_zip,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    log,
    pmod,
    posexplode,
    regexp_count,
    row_number,
    sequence,
    shiftright,
    shiftrightunsigned,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from tillwright.functions.columns import all_of, bind_once, null_as_zero
from tillwright.llm.frames import deduplicate_by_key, unique_column_name
from tillwright.llm.words import WORD_PATTERN, sanitize_text
from tillwright.operators.joins import join_many_to_one, null_safe_join
from tillwright.operators.ordered import with_preceding_aggregates
from tillwright.session import materialize, release_materialized

DOCUMENT_KEY = ("doc_id", "source", "text_hash")
SOURCES_PER_BUNDLE = 256

# A prime larger than any quota, so multiplying by it modulo the quota permutes the block indices.
_PRIME = 2**61 - 1
_LEVELS_PER_STAGE = 6


@dataclass(frozen=True)
class MixPlan:
    """A sampling and sharding plan that holds no text. Documents are identified by :data:`DOCUMENT_KEY`.

    ``documents`` has each document's word count (``size``) and input row count (``rows``). ``sources`` has ``source``,
    ``source_size`` and ``target``. ``draws`` has one row each time a document is sampled, with its ``size``, ``epoch``,
    ``shard`` and random sort key (``order``).
    """

    documents: DataFrame
    sources: DataFrame
    draws: DataFrame

    def summary(self) -> DataFrame:
        """Return each document's size, source size and target, sampled word count (``taken``) and ``shards``."""
        shards = sort_array(collect_list("shard")).alias("shards")
        usage_df = self.draws.groupBy(*DOCUMENT_KEY).agg(
            F.sum("size").alias("taken"), shards
        )
        joined_df = null_safe_join(
            join_many_to_one(self.documents, self.sources, ["source"]),
            usage_df,
            DOCUMENT_KEY,
            "left",
        )
        sampled_words = null_as_zero("taken").alias("taken")
        shards = coalesce("shards", array()).alias("shards")
        return joined_df.select(
            "doc_id", "size", "source_size", "target", sampled_words, "source", shards
        )

    def apply(self, docs: DataFrame) -> DataFrame:
        """Return one row of ``docs`` per draw, adding ``epoch``, ``shard`` and a zero-based ``position`` in the shard.

        The output is partitioned by shard and sorted within each shard, ready to write. Existing columns with these
        three names are overwritten.
        """
        text_hash_col = unique_column_name(docs, "text_hash")
        draw_col = unique_column_name(docs, "draw")
        join_keys = ["doc_id", "source", text_hash_col]
        keyed_df = docs.withColumn(text_hash_col, xxhash64(sanitize_text()))
        if not self.documents.filter(col("rows") > 1).isEmpty():
            keyed_df = deduplicate_by_key(keyed_df, join_keys)
        join_condition = all_of(
            col(key).eqNullSafe(col(draw_col)[name])
            for key, name in zip(join_keys, DOCUMENT_KEY)
        )
        joined_df = keyed_df.join(
            self.draws.select(struct("*").alias(draw_col)), join_condition
        )
        joined_df = joined_df.withColumns(
            {name: col(draw_col)[name] for name in ("epoch", "shard")}
        )
        shard_window = Window.partitionBy("shard").orderBy(
            col(draw_col)["order"], *join_keys, "epoch"
        )
        return joined_df.withColumn(
            "position", row_number().over(shard_window) - 1
        ).drop(text_hash_col, draw_col)


def assign_cyclic_weights(docs: DataFrame, weight_cycle: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin from ``weight_cycle``, in code point order with null last."""
    source_index = row_number().over(Window.orderBy(col("source").asc_nulls_last())) - 1
    weight = lit([float(value) for value in weight_cycle])[
        source_index % len(weight_cycle)
    ]
    return docs.select("source").distinct().withColumn("weight", weight)


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    budget: float = 1.0,
    max_epochs: float = 1.0,
    *,
    block_words: int = 4096,
    shard_words: int = 8_000_000,
    min_shards: int = 64,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of ``budget`` times the corpus word count, allocated by ``weights`` (``source``, ``weight``).

    Each source's target is capped at ``max_epochs`` times its size, and the excess is redistributed by weight.
    Documents are sampled whole, each once before any is repeated, until no remaining one fits its source's target.

    A null source is treated as a regular source, and sources without a positive weight get a target of 0. Null and
    empty texts have size 0 and are never sampled. Rows are deduplicated by id, source and text, with null ids
    comparing equal. Other columns are ignored, and empty input gives an empty mix. There is no limit on the number or
    size of sources.
    """
    if budget < 0 or max_epochs <= 0 or min(block_words, shard_words, min_shards) < 1:
        raise ValueError(
            "the budget must not be negative, and epochs, sizes and shards must be positive"
        )
    word_count = regexp_count(sanitize_text(), lit(WORD_PATTERN)).cast("long")
    doc_sizes_df = docs.select(
        "doc_id",
        "source",
        xxhash64(sanitize_text()).alias("text_hash"),
        word_count.alias("size"),
    )
    documents_df = materialize(
        doc_sizes_df.groupBy(*doc_sizes_df.columns).agg(F.count("*").alias("rows"))
    )

    source_index = row_number().over(Window.orderBy("source")) - 1
    quota = ceil(col("target") / block_words)
    targets_df = _allocate_targets(documents_df, weights, budget, max_epochs)
    sources_df = materialize(
        targets_df.withColumns({"number": source_index, "quota": quota})
    )
    num_shards = max(
        min_shards,
        math.ceil(
            (sources_df.agg(F.sum("quota")).first()[0] or 0) * block_words / shard_words
        ),
    )

    stream_df = materialize(_build_document_stream(documents_df, sources_df, seed))
    gap_fill_dfs = _fill_gaps(stream_df)
    sampled_df = reduce(DataFrame.unionByName, gap_fill_dfs, stream_df).filter(
        _fits_target()
    )
    blocks_df = sampled_df.withColumn(
        "block", call_function("div", col("before"), lit(block_words))
    )
    sharded_df = blocks_df.join(
        assign_blocks_to_shards(sources_df, num_shards, seed).hint("merge"),
        ["number", "block"],
    )
    sort_key = xxhash64(lit(seed), lit("shard"), *DOCUMENT_KEY, "epoch").alias("order")
    draws_df = materialize(
        sharded_df.select(*DOCUMENT_KEY, "size", "epoch", "shard", sort_key)
    )
    release_materialized(stream_df, *gap_fill_dfs)
    return MixPlan(documents_df, sources_df, draws_df)


def _allocate_targets(
    documents: DataFrame, weights: DataFrame, budget: float, max_epochs: float
) -> DataFrame:
    """Allocate the budget by weight, subject to per-source caps, using closed-form water-filling.

    Sources reach their caps in ascending order of cap / weight. Assuming a prefix of that order is capped gives a
    level (words per unit weight) for the rest. Iterative redistribution would converge to the maximum of these levels.
    """
    source_sizes_df = documents.groupBy("source").agg(
        F.sum("size").alias("source_size")
    )
    valid_weights_df = weights.filter((col("weight") > 0) & (col("weight") < math.inf))
    source_weights_df = valid_weights_df.groupBy("source").agg(
        F.max("weight").cast("double").alias("weight")
    )
    weight = col("weight")
    cap = col("source_size") * float(max_epochs)
    fill_window = Window.orderBy((cap / weight).asc_nulls_last(), "source")
    # Spark recomputes a sum from the current row to the last for every row, so use a running sum in reverse order.
    reverse_window = Window.orderBy((cap / weight).desc_nulls_first(), desc("source"))
    global_window = fill_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    capped_words = null_as_zero(
        F.sum(cap).over(fill_window.rowsBetween(Window.unboundedPreceding, -1))
    )
    remaining_weight = F.sum(weight).over(
        reverse_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    level = (
        F.sum("source_size").over(global_window) * float(budget) - capped_words
    ) / remaining_weight
    levels_df = null_safe_join(
        source_sizes_df, source_weights_df, ["source"], "left"
    ).withColumn("level", level)
    target = when(weight.isNull(), 0.0).otherwise(
        least(cap, weight * F.max("level").over(global_window))
    )
    return levels_df.select("source", "source_size", target.alias("target"))


def _build_document_stream(
    documents: DataFrame, sources: DataFrame, seed: int
) -> DataFrame:
    """Shuffle each source's documents once per epoch its target needs, and add their word offsets as ``before``."""
    eligible_df = join_many_to_one(
        documents.filter(col("size") > 0), sources.filter(col("target") > 0), ["source"]
    )
    epochs = sequence(lit(0), ceil(col("target") / col("source_size")).cast("int") - 1)
    doc_epochs_df = eligible_df.select(
        *DOCUMENT_KEY, "size", "number", "target", explode(epochs).alias("epoch")
    )
    keyed_df = doc_epochs_df.withColumn(
        "lot", xxhash64(lit(seed), *DOCUMENT_KEY, "epoch")
    )
    return with_preceding_aggregates(
        keyed_df,
        ["number"],
        ["epoch", "lot", "doc_id", "text_hash"],
        {"before": col("size")},
    ).drop("lot")


def _fits_target() -> Column:
    return col("before") + col("size") <= col("target")


def _fill_gaps(stream: DataFrame) -> list[DataFrame]:
    """Return extra streams that fill the gap below each source's target with overflow documents, until none fits.

    The rows that fit are those a greedy sequential scan of the stream would add, skipping documents that are too long.
    Each pass adds at least one document per remaining source, and the random order makes the gaps shrink geometrically.
    """
    gap_fill_dfs = []
    while True:
        overflow_df = stream.filter(~_fits_target())
        gap_starts_df = overflow_df.groupBy("number").agg(
            F.min("before").alias("before")
        )
        candidates_df = join_many_to_one(
            overflow_df.withColumnRenamed("before", "turn"), gap_starts_df, ["number"]
        ).filter(_fits_target())
        if candidates_df.isEmpty():
            return gap_fill_dfs
        offsets_df = with_preceding_aggregates(
            candidates_df, ["number"], ["turn"], {"ahead": col("size")}
        )
        stream = materialize(
            offsets_df.withColumn("before", col("before") + col("ahead")).select(
                *stream.columns
            )
        )
        gap_fill_dfs.append(stream)


def split_quotas(sources: DataFrame, num_shards: int, seed: int) -> DataFrame:
    """Split each source's block ``quota`` across ``num_shards`` equally sized shards.

    Sources are indexed from 0 by ``number``. The output has one row per ``bundle`` and ``shard``, with two arrays over
    the bundle's sources: block counts (``counts``) and starting ranks (``firsts``). Pairs with no blocks are omitted.
    """
    quotas = sort_array(collect_list(struct("number", "quota")))["quota"]
    by_bundle = sources.groupBy(
        floor(col("number") / SOURCES_PER_BUNDLE).alias("bundle")
    )
    roots_df = by_bundle.agg(quotas.alias("counts"), F.sum("quota").alias("blocks"))
    end = F.sum("blocks").over(Window.orderBy("bundle"))
    nodes_df = roots_df.select(
        "bundle",
        (end - col("blocks")).alias("start"),
        end.alias("end"),
        lit(0).alias("shard"),
        lit(num_shards).alias("width"),
        "counts",
        transform("counts", lambda count: count * 0).alias("firsts"),
    )
    bundle, start, end, shard, width, counts, start_ranks = map(col, nodes_df.columns)
    left_width = shiftright(width, 1)

    def get_capacity(span: Column) -> Column:
        """Count the bundle's blocks in the node's first ``span`` shards under round-robin assignment of all blocks."""

        def count_in_prefix(num_blocks: Column) -> Column:
            remainder = least(greatest(num_blocks % num_shards - shard, lit(0)), span)
            return call_function("div", num_blocks, lit(num_shards)) * span + remainder

        return count_in_prefix(end) - count_in_prefix(start)

    def make_node(*fields: Column) -> Column:
        return struct(
            *(
                field.alias(name)
                for field, name in zip(fields, ("shard", "width", "counts", "firsts"))
            )
        )

    def make_children(left_counts: Column) -> Column:
        right_counts = zip_with(counts, left_counts, lambda a, b: a - b)
        right_start_ranks = zip_with(start_ranks, left_counts, lambda a, b: a + b)
        children = array(
            make_node(shard, left_width, left_counts, start_ranks),
            make_node(
                shard + left_width, width - left_width, right_counts, right_start_ranks
            ),
        )
        return F.filter(children, lambda child: array_max(child["counts"]) > 0)

    rng_key = xxhash64(lit(seed), bundle, shard, width)
    child_nodes = bind_once(
        _multivariate_hypergeometric(
            counts, get_capacity(width), get_capacity(left_width), rng_key
        ),
        make_children,
    )
    for level in range((num_shards - 1).bit_length()):
        if level % _LEVELS_PER_STAGE == 0:
            nodes_df = nodes_df.repartition(
                sources.sparkSession.sparkContext.defaultParallelism, bundle, shard
            )
        nodes_df = nodes_df.select(bundle, start, end, inline(child_nodes))
    return nodes_df.select(bundle, shard, counts, start_ranks)


def assign_blocks_to_shards(
    sources: DataFrame, num_shards: int, seed: int
) -> DataFrame:
    """Assign every ``block`` in the quota of each source ``number`` to exactly one ``shard``.

    The result is exploded from one row per bundle, so Spark's size estimate is far too low to choose a join strategy.
    """
    exploded_df = split_quotas(sources, num_shards, seed).select(
        "bundle",
        "shard",
        posexplode(arrays_zip("firsts", "counts")).alias("place", "part"),
    )
    ranges_df = exploded_df.withColumn(
        "number", (col("bundle") * SOURCES_PER_BUNDLE + col("place")).cast("int")
    )
    ranges_df = join_many_to_one(
        ranges_df.filter(col("part.counts") > 0),
        sources.select("number", "quota"),
        ["number"],
    )
    ranks = sequence("part.firsts", col("part.firsts") + col("part.counts") - 1)
    shift = pmod(xxhash64(lit(seed), "number"), col("quota"))
    block = (
        col("rank").cast("decimal(17,0)") * (lit(_PRIME) % col("quota")) + shift
    ) % col("quota")
    return ranges_df.withColumn("rank", explode(ranks)).select(
        "number", block.cast("long").alias("block"), "shard"
    )


def _multivariate_hypergeometric(
    counts: Column, population: Column, draws: Column, rng_key: Column
) -> Column:
    """Sample per-category counts for ``draws`` draws without replacement, one category at a time against the rest."""

    def make_state(
        remaining_items: Column, remaining_draws: Column, samples: Column
    ) -> Column:
        return struct(
            remaining_items.alias("left"),
            remaining_draws.alias("wanted"),
            samples.alias("drawn"),
        )

    def sample_category(acc: Column, count: Column) -> Column:
        remaining_items = acc["left"]
        remaining_draws = acc["wanted"]
        samples = acc["drawn"]
        outcome = hypergeometric(
            remaining_items, count, remaining_draws, xxhash64(rng_key, size(samples))
        )
        return bind_once(
            outcome,
            lambda sample: make_state(
                remaining_items - count,
                remaining_draws - sample,
                array_append(samples, sample),
            ),
        )

    return aggregate(
        counts,
        make_state(population, draws, array().cast("array<long>")),
        sample_category,
    )["drawn"]


def hypergeometric(
    population: Column, successes: Column, draws: Column, rng_key: Column
) -> Column:
    """Sample a hypergeometric variate: the number of successes in ``draws`` draws without replacement.

    ``successes`` is the number of successes in ``population``. All counts are longs, and ``rng_key`` seeds the sample.
    Uses the Gumbel-max trick, which needs only the ratio between consecutive probabilities. Outcomes more than ten
    standard deviations from the mean have negligible probability and can be skipped.
    """
    mean = draws.cast("double") * successes / greatest(population, lit(1))
    max_deviation = 10 * sqrt(mean) + 20
    lower_bound = greatest(
        lit(0), draws + successes - population, floor(mean - max_deviation)
    )
    upper_bound = least(draws, successes, ceil(mean + max_deviation))

    def make_state(log_weight: Column, score: Column, outcome: Column) -> Column:
        return struct(
            log_weight.alias("log_weight"),
            score.alias("score"),
            outcome.alias("outcome"),
        )

    def update_argmax(acc: Column, outcome: Column) -> Column:
        uniform = (shiftrightunsigned(xxhash64(rng_key, outcome), 12) + 0.5) / 2.0**52
        score = acc["log_weight"] - log(-log(uniform))
        pmf_ratio = (
            (successes - outcome)
            / (outcome + 1)
            * (draws - outcome)
            / (population - successes - draws + outcome + 1)
        )
        best_outcome = when(score > acc["score"], outcome).otherwise(acc["outcome"])
        return make_state(
            acc["log_weight"] + log(pmf_ratio),
            greatest(score, acc["score"]),
            best_outcome,
        )

    return aggregate(
        sequence(lower_bound, upper_bound),
        make_state(lit(0.0), lit(-math.inf), lower_bound),
        update_argmax,
    )["outcome"]
