"""Substring deduplication with prefix-partitioned suffix trees.

The word-level suffix tree of the corpus is never built in full. As in Mansour et al., "ERA: Efficient Serial and
Parallel Suffix Tree Construction for Very Long Strings" (2011), prefixes are extended until the suffixes under each
fit in memory, and the subtrees are built independently. The steps are:

1. Prune. If the fingerprint of a suffix's first ``window`` words occurs in no other document, the suffix cannot share
   a full-depth node with one. This avoids shuffling most suffixes; the rest are only candidates. When several documents
   have an identical candidate span, only the first document's is inserted, since the others would add the same paths.
2. Plan. Frequent prefixes are extended word by word, and each resulting prefix is assigned to a group.
3. Build. Each group's subtree is built from the suffixes' actual words, truncated at depth ``window``. An internal
   node at that depth is a repeat, and its minimum leaf is the first occurrence.
4. Extend. Leaves that are consecutive in both documents are merged into one maximal repeat of any length.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    arrays_zip,
    col,
    collect_list,
    count,
    count_if,
    desc,
    octet_length,
    sha2,
    struct,
    unhex,
    xxhash64,
)

from tillwright.functions.columns import null_as_false
from tillwright.llm.arrays import (
    to_list_array,
    extend_hash,
    find_sorted_indices,
    flatten_list_array,
    counts_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    run_offsets,
    unique_counts,
)
from tillwright.llm.frames import unique_column_name, with_struct_fields
from tillwright.llm.words import TokenizedTexts, iter_chunks, sanitize_text, text_udf
from tillwright.operators.joins import join_many_to_one
from tillwright.session import materialize, release_materialized

# Maximum number of frequent prefixes in a plan (32 MB). Past this limit, groups get larger but results are unchanged.
MAX_FREQUENT_PREFIXES = 4_000_000

_TEXT_BYTES_PER_BUCKET = 8 << 20
_MAX_MATERIALIZED_WORDS = 4_000_000
_PREFIXES_PER_GROUP = 8
_SAMPLES_PER_PREFIX = 32
_LOCATION_COLUMNS = ("doc_id", "text_hash", "start")
_FINGERPRINTS_SCHEMA = "bucket long, marks array<int>, doc_ids array<long>"
_LOCATIONS_SCHEMA = "doc_id array<long>, text_hash array<long>, start array<int>"
_LEAVES_SCHEMA = "doc_id long, text_hash long, start int, last int, first_doc_id long, first_start int"


def find_maximal_repeats(
    docs: DataFrame, window: int = 13, group_suffixes: int = 100_000
) -> DataFrame:
    """Find passages of at least ``window`` words that also occur in a document with a smaller ID.

    Each row has the ``doc_id``, its ``text_hash``, the passage's ``start`` and ``length`` in words, and its source
    (``first_doc_id``, ``first_start``): the first occurrence or the first identical candidate span. A passage extends
    as far as it matches that source, so passages may overlap. The result is exact; ``group_suffixes`` only controls
    subtree size.
    """
    if window < 1 or group_suffixes < 1:
        raise ValueError("window and group_suffixes must be positive")
    texts = docs.filter(col("doc_id").isNotNull()).select(
        col("doc_id").cast("long"), sanitize_text().alias("text")
    )
    candidate_spans = _find_candidate_spans(texts, window)
    is_duplicate = null_as_false(col("doc_id") > col("first.doc_id"))
    distinct_spans = candidate_spans.filter(~is_duplicate).drop("first")
    leaves = _find_duplicate_leaves(
        distinct_spans, _plan_prefixes(distinct_spans, window, group_suffixes)
    )

    alignment_keys = ["doc_id", "text_hash", "first_doc_id", "shift"]
    alignment_window = Window.partitionBy(*alignment_keys).orderBy("start")
    prev_end = F.max("last").over(
        alignment_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    aligned = leaves.withColumn("shift", col("first_start") - col("start")).drop(
        "first_start"
    )
    gaps = aligned.withColumn("after_gap", col("start") > prev_end + 1)
    runs = gaps.withColumn("run", count_if("after_gap").over(alignment_window))
    spans = runs.groupBy(*alignment_keys, "run").agg(
        F.min("start").alias("start"), F.max("last").alias("last")
    )
    length = col("last") - col("start") + window
    first_start = col("start") + col("shift")
    extended_spans = spans.select(
        *_LOCATION_COLUMNS,
        length.alias("length"),
        "first_doc_id",
        first_start.alias("first_start"),
    )
    duplicate_spans = candidate_spans.filter(is_duplicate).select(
        *_LOCATION_COLUMNS, col("suffixes") + window - 1, "first.*"
    )
    repeats = materialize(extended_spans.union(duplicate_spans))
    release_materialized(candidate_spans)
    return repeats


def remove_repeats(
    docs: DataFrame, window: int = 13, group_suffixes: int = 100_000
) -> DataFrame:
    """Remove repeated passages, adding the columns ``n_words``, ``n_removed`` and ``kept_text``.

    ``kept_text`` is the space-joined words outside all spans from :func:`find_maximal_repeats`. Repeats are detected
    on the original input, and repeats within a single document are retained. Null text has no words, and nothing is
    removed from text shorter than ``window`` words. Rows that share an ID are not deduplicated against each other, and
    rows with a null ID are excluded from matching. Other columns pass through unless they use one of the three output
    names. Empty input produces empty output.
    """
    temp_name = unique_column_name(docs, "repeats")
    spans = collect_list(struct("start", "length")).alias("spans")
    repeats = (
        find_maximal_repeats(docs, window, group_suffixes)
        .groupBy("doc_id", "text_hash")
        .agg(spans)
    )
    repeats_col = col(temp_name)
    join_condition = (col("doc_id") == repeats_col["doc_id"]) & (
        xxhash64(sanitize_text()) == repeats_col["text_hash"]
    )
    joined = docs.join(
        repeats.select(struct("*").alias(temp_name)), join_condition, "left"
    )
    remove_spans_udf = text_udf(
        _remove_spans, "kept_text string, n_words long, n_removed long"
    )
    return with_struct_fields(
        joined,
        remove_spans_udf(
            sanitize_text(),
            repeats_col["spans"]["start"],
            repeats_col["spans"]["length"],
        ),
    ).drop(temp_name)


def _remove_spans(texts: pa.Array, starts: pa.Array, lengths: pa.Array) -> pa.Array:
    kept_texts, n_words, n_removed = [], [], []
    for text_bytes, *spans in zip(
        texts.cast(pa.large_binary()).to_pylist(),
        starts.to_pylist(),
        lengths.to_pylist(),
    ):
        words = text_bytes.split()
        kept_words = []
        cursor = 0
        for start, length in sorted(zip(*spans)) if spans[0] else ():
            kept_words += words[cursor:start]
            cursor = max(cursor, start + length)
        kept_words += words[cursor:]
        kept_texts.append(b" ".join(kept_words))
        n_words.append(len(words))
        n_removed.append(len(words) - len(kept_words))
    columns = [
        pa.array(kept_texts, pa.string()),
        pa.array(n_words),
        pa.array(n_removed),
    ]
    return pa.StructArray.from_arrays(columns, ["kept_text", "n_words", "n_removed"])


def _find_candidate_spans(texts: DataFrame, window: int) -> DataFrame:
    """Find spans of consecutive n-grams that may occur in another document.

    Each row has the span's location, ``text`` and number of ``suffixes``. If identical spans exist, ``first`` is the
    location of the earliest one.
    """
    total_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    shuffle_partitions = int(
        texts.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    buckets = max(
        math.ceil(total_bytes / _TEXT_BYTES_PER_BUCKET), 2 * shuffle_partitions
    )
    by_hash = texts.mapInArrow(
        partial(_partition_fingerprints, window=window, buckets=buckets),
        _FINGERPRINTS_SCHEMA,
    ).groupBy("bucket")
    by_doc_id = by_hash.applyInArrow(
        lambda bucket: _find_shared_fingerprints(bucket, buckets), _FINGERPRINTS_SCHEMA
    ).groupBy("bucket")
    shared_fingerprints = materialize(
        by_doc_id.applyInArrow(
            _group_fingerprints_by_document, "doc_id long, marks array<int>"
        )
    )

    candidate_docs = texts.join(shared_fingerprints, "doc_id").withColumn(
        "text_hash", xxhash64("text")
    )
    schema = "doc_id long, text_hash long, start long, suffixes long, text string"
    spans = candidate_docs.mapInArrow(partial(_extract_spans, window=window), schema)
    hashed_spans = materialize(spans.withColumn("digest", unhex(sha2("text", 256))))
    digest_stats = hashed_spans.groupBy("digest").agg(
        F.min(struct("doc_id", "start")).alias("first"), count("*").alias("n")
    )
    candidate_spans = materialize(
        join_many_to_one(
            hashed_spans, digest_stats.filter("n > 1"), ["digest"], "left"
        ).drop("digest", "n")
    )
    release_materialized(shared_fingerprints, hashed_spans)
    return candidate_spans


def _pack_fingerprints(
    buckets: np.ndarray, fingerprints: np.ndarray, doc_ids: np.ndarray
) -> pa.RecordBatch:
    """Build a :data:`_FINGERPRINTS_SCHEMA` batch with one row per run of equal ``buckets``."""
    offsets = run_offsets(buckets)
    columns = [
        buckets[offsets[:-1]],
        to_list_array(fingerprints, offsets),
        to_list_array(doc_ids, offsets),
    ]
    return pa.record_batch(columns, ["bucket", "marks", "doc_ids"])


def _partition_fingerprints(
    batches: Iterator[pa.RecordBatch], window: int, buckets: int
) -> Iterator[pa.RecordBatch]:
    """Bucket each document's distinct n-gram hashes by their upper 32 bits; the lower 32 bits are the fingerprint.

    Two documents in a chunk are enough to show that an n-gram is shared. Any others go to a negative pass-through
    bucket, so that very frequent n-grams do not skew their own buckets.
    """
    for chunk in iter_chunks(batches):
        hashes, row_indices, _ = TokenizedTexts.of(chunk["text"]).grams(window)
        order = np.argsort(hashes)
        runs = run_offsets(hashes[order])
        pairs, _ = unique_counts(
            offsets_to_segment_ids(runs) << 32 | row_indices[order]
        )
        hashes = hashes[order[runs[pairs >> 32]]]
        doc_ids = chunk["doc_id"].to_numpy()[pairs & 0xFFFFFFFF]
        is_overflow = np.zeros(len(hashes), bool)
        is_overflow[2:] = hashes[2:] == hashes[:-2]
        bucket_ids = _hash_to_bucket(hashes, buckets)
        bucket_ids[is_overflow] = -1 - chunk["doc_id"][0].as_py() % buckets
        for mask in (~is_overflow, is_overflow):
            yield _pack_fingerprints(
                bucket_ids[mask], hashes[mask].astype(np.int32), doc_ids[mask]
            )


def _find_shared_fingerprints(bucket: pa.Table, buckets: int) -> pa.Table:
    """Return the fingerprints that occur in multiple documents, rebucketed by document ID."""
    fingerprints = flatten_list_array(bucket["marks"])[0]
    doc_ids = flatten_list_array(bucket["doc_ids"])[0]
    if bucket["bucket"][0].as_py() >= 0:
        order = np.argsort(fingerprints)
        counts = np.diff(run_offsets(fingerprints[order]))
        shared_indices = order[np.repeat(counts > 1, counts)]
        fingerprints = fingerprints[shared_indices]
        doc_ids = doc_ids[shared_indices]
    bucket_ids = _hash_to_bucket(
        extend_hash(doc_ids.view(np.uint64), np.uint64(0)), buckets
    )
    order = np.lexsort((doc_ids, bucket_ids))
    return pa.table(
        _pack_fingerprints(bucket_ids[order], fingerprints[order], doc_ids[order])
    )


def _hash_to_bucket(hashes: np.ndarray, buckets: int) -> np.ndarray:
    return ((hashes >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).view(
        np.int64
    )


def _group_fingerprints_by_document(bucket: pa.Table) -> pa.Table:
    fingerprints = flatten_list_array(bucket["marks"])[0]
    doc_ids = flatten_list_array(bucket["doc_ids"])[0]
    order = np.argsort(doc_ids)
    offsets = run_offsets(doc_ids[order])
    return pa.table(
        {
            "doc_id": doc_ids[order[offsets[:-1]]],
            "marks": to_list_array(fingerprints[order], offsets),
        }
    )


def _extract_spans(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches):
        words = TokenizedTexts.of(chunk["text"])
        hashes, row_indices, positions = words.grams(window)
        fingerprints, offsets = flatten_list_array(chunk["marks"])
        shared_keys = np.sort(
            offsets_to_segment_ids(offsets) << 32 | fingerprints.view(np.uint32)
        )
        is_shared = (
            find_sorted_indices(
                shared_keys, row_indices << 32 | hashes.astype(np.uint32)
            )
            >= 0
        )
        row_indices = row_indices[is_shared]
        positions = positions[is_shared]
        runs = run_offsets(positions - np.arange(len(positions)) + row_indices)
        row_indices = row_indices[runs[:-1]]
        positions = positions[runs[:-1]]
        suffix_counts = np.diff(runs)
        lengths = suffix_counts + window - 1
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"].take(row_indices),
                "text_hash": chunk["text_hash"].take(row_indices),
                "start": positions - words.offsets[row_indices],
                "suffixes": suffix_counts,
                "text": _join_words(
                    words, concat_ranges(positions, lengths), counts_to_offsets(lengths)
                ),
            }
        )


def _join_words(
    words: TokenizedTexts, positions: np.ndarray, offsets: np.ndarray
) -> pa.Array:
    """Join the words at ``positions`` into one string per segment."""
    return pc.binary_join(
        to_list_array(
            words.vocabulary.cast(pa.string()).take(words.codes[positions]), offsets
        ),
        " ",
    )


@dataclass(frozen=True)
class _Suffixes:
    """Suffixes of ``words`` truncated to ``depth``, with start positions ``places`` and word hashes ``symbols``."""

    words: TokenizedTexts
    symbols: np.ndarray
    depth: int
    places: np.ndarray
    location: dict[str, np.ndarray]

    @classmethod
    def of(
        cls, span_batches: Iterator[pa.RecordBatch], depth: int
    ) -> Iterator[_Suffixes]:
        """Yield all suffixes of the spans, in batches small enough to materialize as text."""
        for chunk in iter_chunks(span_batches):
            words, counts = (
                TokenizedTexts.of(chunk["text"]),
                chunk["suffixes"].to_numpy(),
            )
            word_hashes, positions = words.hashes(), concat_ranges(
                words.offsets[:-1], counts
            )
            location = {
                name: np.repeat(chunk[name].to_numpy(), counts)
                for name in ("doc_id", "text_hash")
            }
            location["start"] = concat_ranges(chunk["start"].to_numpy(), counts).astype(
                np.int32
            )
            batch_size = max(_MAX_MATERIALIZED_WORDS // depth, 1)
            for batch_slice in (
                slice(start, start + batch_size)
                for start in range(0, len(positions), batch_size)
            ):
                yield cls(
                    words,
                    word_hashes,
                    depth,
                    positions[batch_slice],
                    {name: location[name][batch_slice] for name in _LOCATION_COLUMNS},
                )

    def spelled(self, indices: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Join the words of the suffixes at ``indices`` into one string per segment."""
        positions = self.places[indices, None] + np.arange(self.depth)
        return _join_words(self.words, positions.ravel(), offsets * self.depth)


@dataclass(frozen=True)
class PrefixPlan:
    """Partitions suffixes into ``groups`` by their shortest prefix whose hash is not in ``frequent``."""

    frequent: np.ndarray
    groups: int
    depth: int
    reaches_depth: bool

    def assign(self, suffixes: _Suffixes) -> np.ndarray:
        """Return each suffix's group ID, or -1 if its prefix is still frequent at full depth."""
        group_ids = np.full(len(suffixes.places), -1)
        unassigned = np.arange(len(group_ids))
        prefix_hashes = np.zeros(len(group_ids), np.uint64)
        for offset in range(self.depth):
            prefix_hashes = extend_hash(
                prefix_hashes, suffixes.symbols[suffixes.places[unassigned] + offset]
            )
            is_infrequent = (
                find_sorted_indices(self.frequent, prefix_hashes.view(np.int64)) < 0
            )
            group_ids[unassigned[is_infrequent]] = (
                prefix_hashes[is_infrequent] >> np.uint64(16)
            ) % np.uint64(self.groups)
            unassigned = unassigned[~is_infrequent]
            prefix_hashes = prefix_hashes[~is_infrequent]
        return group_ids


def _plan_prefixes(spans: DataFrame, depth: int, group_suffixes: int) -> PrefixPlan:
    """Estimate prefix frequencies by sampling suffixes, like a range partitioner. This only affects load balance."""
    frequency_threshold = max(group_suffixes // _PREFIXES_PER_GROUP, 1)
    stride = max(frequency_threshold // _SAMPLES_PER_PREFIX, 1)

    def sample_prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for suffixes in _Suffixes.of(batches, depth):
            location_hashes = extend_hash(
                *(
                    suffixes.location[name].astype(np.uint64)
                    for name in ("doc_id", "start")
                )
            )
            positions = suffixes.places[
                (location_hashes >> np.uint64(32)) % np.uint64(stride) == 0
            ]
            prefix_hashes = np.zeros(len(positions), np.uint64)
            for offset in range(depth):
                prefix_hashes = extend_hash(
                    prefix_hashes, suffixes.symbols[positions + offset]
                )
                yield pa.record_batch(
                    {
                        "prefix": prefix_hashes.view(np.int64),
                        "length": np.full(len(positions), offset + 1),
                    }
                )

    prefix_counts = (
        spans.mapInArrow(sample_prefixes, "prefix long, length long")
        .groupBy("prefix", "length")
        .count()
    )
    ranked = prefix_counts.filter(col("count") * stride > frequency_threshold).orderBy(
        desc("count"), "length", "prefix"
    )
    n_suffixes = spans.agg(F.sum("suffixes")).first()[0] or 1
    frequent = ranked.limit(
        min(
            2 * depth * math.ceil(n_suffixes / frequency_threshold),
            MAX_FREQUENT_PREFIXES,
        )
    ).toArrow()
    n_groups = math.ceil(n_suffixes / group_suffixes)
    return PrefixPlan(
        np.sort(frequent["prefix"].to_numpy()),
        n_groups,
        depth,
        depth in frequent["length"].to_numpy(),
    )


def _find_duplicate_leaves(spans: DataFrame, plan: PrefixPlan) -> DataFrame:
    """Find leaves under a full-depth node whose first leaf is in an earlier document, and pair them with that leaf.

    Each row covers the consecutive leaves from ``start`` to ``last``, whose first occurrences are also consecutive.
    """

    def partition_suffixes(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        compressor = zstandard.ZstdCompressor(level=1)
        for suffixes in _Suffixes.of(batches, plan.depth):
            group_ids = plan.assign(suffixes)
            order = np.argsort(group_ids, kind="stable")[
                np.count_nonzero(group_ids < 0) :
            ]
            offsets = run_offsets(group_ids[order])
            group_texts = suffixes.spelled(order, offsets)
            yield pa.record_batch(
                {
                    "group": group_ids[order[offsets[:-1]]],
                    "words": pa.array(
                        [compressor.compress(text.as_buffer()) for text in group_texts],
                        pa.binary(),
                    ),
                    **{
                        name: to_list_array(values[order], offsets)
                        for name, values in suffixes.location.items()
                    },
                }
            )

    def extract_skewed_nodes(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for suffixes in _Suffixes.of(batches, plan.depth):
            skewed_indices = np.flatnonzero(plan.assign(suffixes) < 0)
            if not len(skewed_indices):
                continue
            paths = suffixes.words.codes[
                suffixes.places[skewed_indices, None] + np.arange(plan.depth)
            ]
            leaves, branch_depths = build_subtree(paths)
            order, offsets = skewed_indices[leaves], run_offsets(
                np.cumsum(branch_depths < plan.depth)
            )
            batch_id = extend_hash(
                *(
                    suffixes.location[name][:1].astype(np.uint64)
                    for name in ("doc_id", "start")
                )
            )
            yield pa.record_batch(
                {
                    "portion": np.repeat(batch_id.view(np.int64), len(offsets) - 1),
                    "node": suffixes.spelled(
                        order[offsets[:-1]], np.arange(len(offsets))
                    ),
                    **{
                        name: to_list_array(values[order], offsets)
                        for name, values in suffixes.location.items()
                    },
                }
            )

    groups = spans.mapInArrow(
        partition_suffixes, f"group long, words binary, {_LOCATIONS_SCHEMA}"
    ).groupBy("group")
    leaves = groups.applyInArrow(
        lambda group: _subtree_leaves(group, plan.depth), _LEAVES_SCHEMA
    )
    if not plan.reaches_depth:
        return leaves
    # A prefix that is still frequent at full depth is itself a full-depth node, so its leaves need not be co-located.
    # Each suffix batch emits one row per node, looks up the node's first leaf, and merges its own leaves into runs.
    skewed_nodes = materialize(
        spans.mapInArrow(
            extract_skewed_nodes, f"portion long, node string, {_LOCATIONS_SCHEMA}"
        )
    )
    min_location = F.min(array_min(arrays_zip("doc_id", "start")))
    first_leaves = materialize(
        skewed_nodes.groupBy("node").agg(min_location.alias("first"))
    )
    first_leaf_cols = [
        col("first")[name].alias(f"first_{name}") for name in ("doc_id", "start")
    ]
    by_batch = (
        join_many_to_one(skewed_nodes, first_leaves, ["node"])
        .select("portion", *_LOCATION_COLUMNS, *first_leaf_cols)
        .groupBy("portion")
    )
    return leaves.union(
        by_batch.applyInArrow(_merge_consecutive_leaves, _LEAVES_SCHEMA)
    )


def _merge_consecutive_leaves(nodes: pa.Table) -> pa.Table:
    """Return the duplicate leaves of ``nodes``, merging those that are consecutive in both documents into one row."""
    (doc_ids, offsets), (text_hashes, _), (starts, _) = (
        flatten_list_array(nodes[name]) for name in _LOCATION_COLUMNS
    )
    node_ids = offsets_to_segment_ids(offsets)
    first_doc_ids = nodes["first_doc_id"].to_numpy()[node_ids]
    first_starts = nodes["first_start"].to_numpy()[node_ids]
    alignment_keys = np.stack(
        [doc_ids, text_hashes, first_doc_ids, first_starts - starts]
    )
    order = np.lexsort((starts, *alignment_keys))
    order = order[doc_ids[order] > first_doc_ids[order]]
    is_run_start = np.ones(len(order), bool)
    is_run_start[1:] = (np.diff(starts[order]) > 1) | np.diff(
        alignment_keys[:, order]
    ).any(axis=0)
    runs = run_offsets(np.cumsum(is_run_start))
    run_starts = order[runs[:-1]]
    run_ends = order[runs[1:] - 1]
    columns = [
        doc_ids[run_starts],
        text_hashes[run_starts],
        starts[run_starts],
        starts[run_ends],
    ]
    names = [*_LOCATION_COLUMNS, "last", "first_doc_id", "first_start"]
    return pa.table(
        [*columns, first_doc_ids[run_starts], first_starts[run_starts]], names
    )


def build_subtree(paths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build a compacted trie from the rows of ``paths``, returning its leaves in order and their branching depths.

    A leaf's branching depth is the length of its longest common prefix (LCP) with the previous leaf. The leaves under
    a node of depth ``d`` therefore form a run in which all but the first have a branching depth of at least ``d``.
    """
    n_paths, depth = paths.shape
    leaves = np.argsort(paths.astype(">u4").view(f"S{4 * depth}").ravel())
    sorted_paths = paths[leaves]
    mismatches = np.ones((n_paths, depth + 1), bool)
    mismatches[1:, :depth] = sorted_paths[1:] != sorted_paths[:-1]
    return leaves, mismatches.argmax(axis=1)


def _subtree_leaves(group: pa.Table, depth: int) -> pa.Table:
    words = TokenizedTexts.of(
        pa.array(
            map(zstandard.decompress, group["words"].to_pylist()), pa.binary()
        ).view(pa.string())
    )
    leaves, branch_depths = build_subtree(words.codes.reshape(-1, depth))
    location = {
        name: flatten_list_array(group[name])[0][leaves] for name in _LOCATION_COLUMNS
    }
    doc_ids = location["doc_id"]
    starts = location["start"]

    node_starts = np.flatnonzero(branch_depths < depth)
    node_ids = np.cumsum(branch_depths < depth) - 1
    first_doc_ids = np.minimum.reduceat(doc_ids, node_starts)[node_ids]
    is_duplicate = doc_ids > first_doc_ids
    first_starts = np.minimum.reduceat(
        np.where(is_duplicate, starts.max(), starts), node_starts
    )[node_ids]
    first_leaf_cols = {"first_doc_id": first_doc_ids, "first_start": first_starts}
    return pa.table({**location, "last": starts, **first_leaf_cols}).filter(
        is_duplicate
    )
