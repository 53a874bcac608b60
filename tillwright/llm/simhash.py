"""Near-duplicate detection with SimHash and covering locality-sensitive hashing (LSH).

The masks follow Pagh, "Locality-sensitive Hashing without False Negatives" (2016): if two fingerprints differ in at
most ``radius`` bits, some mask clears all of those bits, so the pair shares a bucket in that mask's hash table.

Identical fingerprints are deduplicated before the search. Oversized buckets are split recursively with covering masks
over their free bits, which preserves the guarantee. Buckets emit spanning edges rather than all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import cycle, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    lit,
    struct,
    when,
)

from tillwright.llm.arrays import (
    flatten_list_array,
    offsets_to_segment_ids,
    chunk_by_size,
)
from tillwright.llm.frames import deduplicate_by_key
from tillwright.llm.linking import EDGES_SCHEMA, connected_components, spanning_edges
from tillwright.llm.words import sanitize_text, text_udf
from tillwright.operators.joins import join_many_to_one, stack
from tillwright.session import materialize, release_materialized

FINGERPRINT_BITS = 64
HASH_SEED = 42
# The number of hash tables doubles each time the radius increases by one.
MAX_RADIUS = 7


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """Compute the SimHash of non-null text as a signed long: the bits set in over half of its shingles' XXH64 hashes.

    ASCII letters are lower-cased and duplicate shingles all count. Text with fewer than ``shingle_words`` words forms
    a single shingle; text with no words hashes to 0.
    """

    def hash_text(data: bytes) -> bytes:
        words = data.lower().split()
        shingles = map(
            b" ".join,
            zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
        )
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64
        )
        bit_counts = (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, FINGERPRINT_BITS)
            .sum(axis=0, dtype=np.uint32)
        )
        return np.packbits(bit_counts > len(hashes) // 2).tobytes()

    def hash_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.frombuffer(
                b"".join(map(hash_text, texts.cast(pa.large_binary()).to_pylist())),
                np.int64,
            )
        )

    return text_udf(hash_batch, "long")(text)


def covering_masks(radius: int, fixed_bits: int = 0) -> list[int]:
    """Return signed masks that keep ``fixed_bits``, such that any ``radius`` other bits are all cleared by some mask.

    Each free bit is assigned a non-zero vector over GF(2) with ``radius + 1`` dimensions, and a hash table keeps the
    bits whose vector has an odd dot product with the table's vector. Any ``radius`` vectors have a common orthogonal
    vector. Unit vectors are assigned first, so with more than ``radius`` free bits every mask keeps at least one.
    """
    table_ids = range(1, 2 ** (radius + 1))
    vectors = sorted(
        table_ids,
        key=lambda vector: (
            vector.bit_count() > 1,
            xxhash.xxh64_intdigest(bytes([vector])),
        ),
    )
    free_bit_values = [
        -(1 << bit) if bit == FINGERPRINT_BITS - 1 else 1 << bit
        for bit in range(FINGERPRINT_BITS)
        if not fixed_bits >> bit & 1
    ]
    return [
        fixed_bits
        + sum(
            value
            for value, vector in zip(free_bit_values, cycle(vectors))
            if (vector & table_id).bit_count() % 2
        )
        for table_id in table_ids
    ]


def simhash_groups(
    docs: DataFrame, shingle_words: int = 3, radius: int = 2, max_bucket: int = 4096
) -> DataFrame:
    """Group near duplicates, returning ``doc_id``, ``fingerprint`` and ``component_id`` for each row.

    Documents within Hamming distance ``radius`` are linked, and ``component_id`` is the minimum id in the connected
    component. The result is exact; ``max_bucket`` only limits how many fingerprints are compared in one bucket.

    Null and empty texts have fingerprint 0 and are linked like any other. Each id is assumed to identify one document,
    so duplicate rows get the same result. Rows with a null id are never linked and have a null component. Other
    columns are ignored; empty input gives empty output.
    """
    if shingle_words < 1 or max_bucket < 2 or not 0 <= radius <= MAX_RADIUS:
        raise ValueError(
            f"need shingle_words >= 1, max_bucket >= 2 and a radius from 0 to {MAX_RADIUS}"
        )
    fingerprint_col = fingerprint(sanitize_text(), shingle_words).alias("fingerprint")
    fingerprints = materialize(docs.select(col("doc_id").cast("long"), fingerprint_col))
    unique_fingerprints = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("node")).dropna()
    )

    buckets, intermediate_tables = _buckets(unique_fingerprints, radius, max_bucket)
    components = connected_components(
        buckets.mapInArrow(partial(_find_bucket_edges, radius=radius), EDGES_SCHEMA)
    )
    release_materialized(*intermediate_tables)

    groups = unique_fingerprints.join(components, "node", "left").select(
        "fingerprint", coalesce("root", "node").alias("component_id")
    )
    doc_groups = join_many_to_one(fingerprints, groups, ["fingerprint"], "left")
    return doc_groups.withColumn(
        "component_id", when(col("doc_id").isNotNull(), col("component_id"))
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 2
) -> DataFrame:
    """Keep one unchanged row, with the minimum id, per :func:`simhash_groups` component. Rows with a null id are kept.

    Documents are joined only against ids that have rows to drop, and ranked only when a retained id has multiple rows.
    """
    groups = simhash_groups(docs, shingle_words, radius).filter(
        col("doc_id").isNotNull()
    )
    is_canonical = bool_or(col("doc_id") == col("component_id")).alias("leads")
    id_stats = groups.groupBy("doc_id").agg(is_canonical, count("*").alias("rows"))
    duplicate_ids = materialize(
        id_stats.filter(~col("leads") | (col("rows") > 1)).drop("rows")
    )

    join_condition = docs["doc_id"] == duplicate_ids["doc_id"]
    has_id = col("doc_id").isNotNull()
    retained_docs = (
        docs.filter(has_id)
        .join(duplicate_ids, join_condition, "left_anti")
        .union(docs.filter(~has_id))
    )
    duplicate_canonical_ids = duplicate_ids.filter("leads")
    if duplicate_canonical_ids.isEmpty():
        return retained_docs
    return retained_docs.union(
        deduplicate_by_key(
            docs.join(duplicate_canonical_ids, join_condition, "left_semi"), ["doc_id"]
        )
    )


def _buckets(
    unique_fingerprints: DataFrame, radius: int, max_bucket: int
) -> tuple[DataFrame, list[DataFrame]]:
    """Return the ``nodes`` and ``fingerprints`` of each multi-member bucket, and the materialized tables they depend on."""
    bucket_keys = ["mask", "key"]
    pending = unique_fingerprints.withColumn("mask", lit(0).cast("long"))
    masks = [0]
    leaf_members, intermediate_tables = [], []
    while masks:
        entries = pending.withColumn(
            "mask", explode(_mask_refinement_map(masks, radius)[col("mask")])
        )
        entries = entries.withColumn("key", col("fingerprint").bitwiseAND(col("mask")))
        # Stop at `radius` or fewer free bits: all members are within the radius, and some mask would not split them.
        needs_split = (col("count") > max_bucket) & (
            FINGERPRINT_BITS - bit_count("mask") > radius
        )
        candidate_buckets = (
            entries.groupBy(*bucket_keys).count().filter(col("count") > 1)
        )
        intermediate_tables.append(
            materialize(
                candidate_buckets.select(*bucket_keys, needs_split.alias("crowded"))
            )
        )
        members = join_many_to_one(entries, intermediate_tables[-1], bucket_keys)
        leaf_members.append(members.filter(~col("crowded")))
        pending = (
            members.filter("crowded").select("node", "fingerprint", "mask").distinct()
        )
        masks = [
            row.mask
            for row in intermediate_tables[-1]
            .filter("crowded")
            .select("mask")
            .distinct()
            .collect()
        ]
    buckets = (
        stack(leaf_members)
        .groupBy(*bucket_keys)
        .agg(collect_list(struct("node", "fingerprint")).alias("members"))
    )
    return (
        buckets.select("members.node", "members.fingerprint").toDF(
            "nodes", "fingerprints"
        ),
        intermediate_tables,
    )


def _mask_refinement_map(masks: list[int], radius: int) -> Column:
    """Build a literal map from each mask to the masks covering its free bits. Its size depends only on the radius."""
    arrays = (
        ", ".join(f"{child}L" for child in sorted(set(covering_masks(radius, mask))))
        for mask in masks
    )
    return expr(
        "map("
        + ", ".join(f"{mask}L, array({array})" for mask, array in zip(masks, arrays))
        + ")"
    )


def _find_bucket_edges(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    """Yield spanning edges between bucket members within Hamming distance ``radius``.

    For every ``lag``, each member is compared with the one ``lag`` positions ahead, vectorised across buckets.
    """
    chunks = (
        batch[chunk]
        for batch in batches
        for chunk in chunk_by_size(batch["nodes"].value_lengths().to_numpy(), 50_000)
    )
    for buckets in chunks:
        nodes, offsets = flatten_list_array(buckets["nodes"])
        fingerprints = flatten_list_array(buckets["fingerprints"])[0].view(np.uint64)
        indices = np.arange(len(nodes))
        bucket_ends = offsets[1:][offsets_to_segment_ids(offsets)]
        left, right = [nodes[:0]], [nodes[:0]]
        for lag in range(1, np.diff(offsets).max(initial=0)):
            indices = indices[indices + lag < bucket_ends[indices]]
            match_indices = indices[
                np.bitwise_count(fingerprints[indices] ^ fingerprints[indices + lag])
                <= radius
            ]
            left.append(nodes[match_indices])
            right.append(nodes[match_indices + lag])
        yield spanning_edges(np.concatenate(left), np.concatenate(right))
