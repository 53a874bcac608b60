"""Detect benchmark contamination in training documents using BM25 retrieval followed by overlap verification.

Benchmark items are stored in an inverted index of word n-grams, ignoring case and punctuation. Each document is
split into overlapping passages, so that any item-length span fits within one passage, and each passage is run as a
query. Block-max WAND (Ding and Suel, "Faster Top-k Document Retrieval Using Block-Max Indexes", 2011) returns all
items that reach their threshold, with no top-k cutoff. An item's threshold is the minimum score of any passage that
could pass verification, so retrieval has no false negatives.

Each item is matched against passages sized for its own length, and BM25 statistics cover the whole benchmark, so
matches and scores do not depend on how the index is sharded.

The corpus is scanned once per index shard and never written. A single shard also requires no shuffle. With multiple
shards, only the matches from earlier passes are materialized, and the final pass joins them back on the text's SHA-256.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from functools import partial
from itertools import accumulate, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    explode,
    flatten,
    floor,
    lit,
    octet_length,
    regexp_extract_all,
    sha2,
    sort_array,
    unhex,
)

from tillwright.llm.arrays import (
    to_list_array,
    find_sorted_indices,
    counts_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    run_offsets,
    segment_sums,
    unique_counts,
)
from tillwright.llm.frames import unique_column_name
from tillwright.llm.words import WORD_PATTERN, TokenizedTexts, sanitize_text, text_udf
from tillwright.operators.joins import join_many_to_one, stack
from tillwright.operators.ordered import with_preceding_aggregates
from tillwright.session import materialize, release_materialized

# Standard BM25 parameters for term frequency saturation and length normalization.
BM25_K1 = 1.2
B = 0.75

POSTINGS_PER_BLOCK = 32
MIN_PASSAGE_STRIDE = 64
# Impact scores are normalized by their item's threshold; the tolerance allows for floating-point rounding.
_THRESHOLD = 1 - 1e-9
_EMPTY_INT_ARRAY_FACTORY = partial(np.zeros, 0, np.int64)
_MATCHES_SCHEMA = "array<struct<bm25: double, item_id: long, question_overlap: double, answer_overlap: double, longest_run: long>>"


@dataclass(frozen=True)
class ContaminationRule:
    """Criteria for deciding whether a passage contains a benchmark item.

    An item's word is *matched* if it is part of an n-gram of ``match_words`` words that also occurs in the passage;
    a shorter answer is matched if it occurs in full. The passage must match at least a ``min_overlap`` fraction of both
    the question and the answer, or ``run_words`` consecutive words. Index terms are n-grams of ``term_words`` words.
    """

    min_overlap: float = 0.5
    run_words: int = 13
    match_words: int = 4
    term_words: int = 3

    def __post_init__(self) -> None:
        if not (
            0 < self.min_overlap <= 1
            and 1 <= self.term_words <= self.match_words <= self.run_words
        ):
            raise ValueError(
                "need 0 < min_overlap <= 1 and 1 <= term_words <= match_words <= run_words"
            )

    def least_terms(self, question_lengths: np.ndarray) -> np.ndarray:
        """Return the minimum number of each item's terms, counting repeats, that a matching passage must contain."""
        terms_per_match = self.match_words - self.term_words + 1
        overlap_terms = np.floor(
            self.min_overlap * question_lengths * terms_per_match / self.match_words
        )
        return np.clip(
            overlap_terms, terms_per_match, self.run_words - self.term_words + 1
        ).astype(np.int64)

    def check(
        self, question: list[int], answer: list[int], passage: list[int]
    ) -> tuple | None:
        """Return the question overlap, answer overlap and longest matched run, or None if the item does not match."""
        item_words = question + answer
        ngram_size = self.match_words
        passage_ngrams = set(_ngrams(passage, ngram_size))
        hits = [ngram in passage_ngrams for ngram in _ngrams(item_words, ngram_size)]
        if not any(hits):
            return None
        is_matched = np.convolve(hits, np.ones(ngram_size)) > 0
        if 0 < len(answer) < ngram_size and tuple(answer) in _ngrams(
            passage, len(answer)
        ):
            is_matched[len(question) :] = True
        question_overlap, answer_overlap = (
            float(part.mean()) if len(part) else None
            for part in np.split(is_matched, [len(question)])
        )
        longest_run = (
            max(len(list(run)) for hit, run in groupby(hits) if hit) + ngram_size - 1
        )
        meets_min_overlap = all(
            overlap is None or overlap >= self.min_overlap
            for overlap in (question_overlap, answer_overlap)
        )
        return (
            (question_overlap, answer_overlap, longest_run)
            if meets_min_overlap or longest_run >= self.run_words
            else None
        )


def _ngrams(words: Sequence[int], size: int) -> Iterator[tuple[int, ...]]:
    return zip(*(words[offset:] for offset in range(size)))


@dataclass(frozen=True)
class OtherShardStats:
    """Statistics from the other benchmark shards, needed to compute global BM25 scores.

    ``items`` is their item count and ``length`` is their total length in terms. ``terms`` lists the term hashes shared
    with the current shard in ascending order, and ``holders`` gives each term's document frequency in the other shards.
    """

    items: int = 0
    length: int = 0
    terms: np.ndarray = field(default_factory=_EMPTY_INT_ARRAY_FACTORY)
    holders: np.ndarray = field(default_factory=_EMPTY_INT_ARRAY_FACTORY)

    def holders_of(self, term_hashes: np.ndarray) -> np.ndarray:
        """Return each term's document frequency in the other shards."""
        return np.append(self.holders, 0)[
            find_sorted_indices(self.terms, term_hashes.view(np.int64))
        ]


class BM25Index:
    """A BM25 inverted index that stores the maximum impact score per term and per posting block."""

    def __init__(
        self,
        items: pa.Table,
        rule: ContaminationRule,
        postings_per_block: int = POSTINGS_PER_BLOCK,
        others: OtherShardStats = OtherShardStats(),
    ) -> None:
        """Index a table with columns ``item_id``, ``question`` and ``text`` (the question followed by the answer)."""
        words = TokenizedTexts.of(items["text"].combine_chunks()).folded()
        self.rule = rule
        self.item_ids = items["item_id"].to_pylist()
        self.words = words.hashes()
        self.word_offsets = words.offsets
        self.question_words = (
            TokenizedTexts.of(items["question"].combine_chunks()).folded().counts
        )
        self.strides = 2 ** np.ceil(
            np.log2(np.maximum(words.counts, MIN_PASSAGE_STRIDE))
        ).astype(np.int64)

        term_hashes, item_indices, _ = words.grams(rule.term_words)
        self.terms, term_ids = np.unique(term_hashes, return_inverse=True)
        postings, posting_indices, term_freqs = np.unique(
            term_ids << 32 | item_indices, return_inverse=True, return_counts=True
        )
        self.items = postings & 0xFFFFFFFF
        self.offsets = run_offsets(postings >> 32)
        doc_freqs = np.diff(self.offsets)
        item_lengths = np.bincount(item_indices, minlength=items.num_rows)
        total_items = items.num_rows + others.items
        global_doc_freqs = doc_freqs + others.holders_of(self.terms)
        idf = np.log1p(
            (total_items - global_doc_freqs + 0.5) / (global_doc_freqs + 0.5)
        )
        length_norms = BM25_K1 * (
            1
            - B
            + B * item_lengths * total_items / max(len(term_hashes) + others.length, 1)
        )
        scores = (
            np.repeat(idf, doc_freqs)
            * term_freqs
            * (BM25_K1 + 1)
            / (term_freqs + length_norms[self.items])
        )

        occurrence_scores = (scores / term_freqs)[posting_indices]
        min_terms = np.minimum(rule.least_terms(self.question_words), item_lengths)
        lowest_scores = occurrence_scores[
            np.lexsort((occurrence_scores, item_indices))
        ][concat_ranges(counts_to_offsets(item_lengths)[:-1], min_terms)]
        self.thresholds = segment_sums(lowest_scores, counts_to_offsets(min_terms))
        self.impacts = scores / self.thresholds[self.items]

        block_starts = np.flatnonzero(
            concat_ranges(np.zeros_like(doc_freqs), doc_freqs) % postings_per_block == 0
        )
        self.term_max = np.maximum.reduceat(self.impacts, self.offsets[:-1])
        self.block_max = np.maximum.reduceat(self.impacts, block_starts)
        self.block_last = np.maximum.reduceat(self.items, block_starts)
        self.block_offsets = np.searchsorted(block_starts, self.offsets)
        # Strides are powers of two, so one bitmask encodes the strides of all items containing a term.
        self.term_strides = np.bitwise_or.reduceat(
            self.strides[self.items], self.offsets[:-1]
        )

    def retrieve(self, terms: Sequence[int]) -> Iterator[tuple[int, float]]:
        """Run block-max WAND on distinct query ``terms``, yielding (item, BM25 score) for items that reach their threshold."""
        cursors = sorted(
            (self.items[self.offsets[term]], self.offsets[term], term) for term in terms
        )
        while True:
            upper_bounds = accumulate(self.term_max[term] for _, _, term in cursors)
            pivot = next(
                (
                    item
                    for (item, _, _), bound in zip(cursors, upper_bounds)
                    if bound >= _THRESHOLD
                ),
                None,
            )
            if pivot is None:
                return
            num_leading = bisect_left(cursors, (pivot + 1,))
            leading, remaining = cursors[:num_leading], cursors[num_leading:]
            blocks = [
                block
                for _, _, term in leading
                if (block := self._block_of(term, pivot)) is not None
            ]
            if sum(self.block_max[block] for block in blocks) < _THRESHOLD:
                # Skip ahead: no item can reach the threshold until one of these blocks ends or another term contributes.
                target = min(
                    [self.block_last[block] + 1 for block in blocks]
                    + [item for item, _, _ in remaining[:1]]
                )
            elif leading[0][0] < pivot:
                target = pivot
            else:
                score = sum(self.impacts[position] for _, position, _ in leading)
                if score >= _THRESHOLD:
                    yield int(pivot), float(score * self.thresholds[pivot])
                target = pivot + 1
            for _, position, term in leading:
                position = bisect_left(
                    self.items, target, position, self.offsets[term + 1]
                )
                if position < self.offsets[term + 1]:
                    remaining.append((self.items[position], position, term))
            cursors = sorted(remaining)

    def _block_of(self, term: int, item: int) -> int | None:
        block = bisect_left(
            self.block_last,
            item,
            self.block_offsets[term],
            self.block_offsets[term + 1],
        )
        return block if block < self.block_offsets[term + 1] else None

    def parts(self, item: int) -> tuple[list[int], list[int]]:
        """Return the word hashes of an item's question and answer."""
        word_hashes = self.words[
            self.word_offsets[item] : self.word_offsets[item + 1]
        ].tolist()
        return (
            word_hashes[: self.question_words[item]],
            word_hashes[self.question_words[item] :],
        )


def split_items(benchmark_df: DataFrame, answer_fraction: float = 0.25) -> DataFrame:
    """Split each item's ``text`` into a ``question`` prefix and an ``answer`` made of the trailing words."""
    words = regexp_extract_all(sanitize_text(), lit(WORD_PATTERN), 0)
    question_length = ceil(F.size(words) * (1 - answer_fraction)).cast("int")
    question = F.slice(words, lit(1), question_length)
    answer = F.slice(words, question_length + 1, F.size(words))
    return benchmark_df.select(
        "item_id",
        array_join(question, " ").alias("question"),
        array_join(answer, " ").alias("answer"),
    )


def match_benchmark(
    docs_df: DataFrame,
    items: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
    shard_bytes: int = 4 << 20,
    name: str = "matches",
) -> DataFrame:
    """Add column ``name`` listing the ``items`` (``item_id``, ``question``, ``answer``) found in each text, best first.

    Each match has the ``bm25`` score, ``item_id``, ``question_overlap``, ``answer_overlap`` and ``longest_run`` of the
    top-scoring passage. Each task holds an index over about ``shard_bytes`` of items; larger benchmarks take one pass
    per shard. Null or empty texts have no matches, and an empty benchmark matches nothing. A null question or answer
    is treated as empty and is exempt from the overlap requirement. Items shorter than ``rule.match_words`` words never
    match. Items are deduplicated, and duplicate documents get identical results. Existing columns are preserved,
    except that a column called ``name`` is overwritten.
    """
    digest_col = unique_column_name(docs_df, "digest")
    prior_col = unique_column_name(docs_df, "before")
    keyed_df = docs_df.withColumn(digest_col, unhex(sha2(sanitize_text(), 256)))
    shard_matches = empty_matches = array().cast(_MATCHES_SCHEMA)
    match_dfs = []
    for shard_number, index in enumerate(_build_indexes(items, rule, shard_bytes)):
        if shard_number:
            match_dfs.append(
                materialize(
                    keyed_df.select(digest_col, shard_matches.alias(prior_col))
                    .filter(F.size(prior_col) > 0)
                    .distinct()
                )
            )
        shard_matches = text_udf(partial(_search, index=index), _MATCHES_SCHEMA)(
            sanitize_text()
        )
    if not match_dfs:
        return docs_df.withColumn(name, sort_array(shard_matches, asc=False))

    prior_matches_df = materialize(
        stack(match_dfs)
        .groupBy(digest_col)
        .agg(flatten(collect_list(prior_col)).alias(prior_col))
    )
    release_materialized(*match_dfs)
    all_matches = sort_array(
        concat(coalesce(prior_col, empty_matches), shard_matches), asc=False
    )
    result_df = join_many_to_one(
        keyed_df, prior_matches_df, [digest_col], "left"
    ).withColumn(name, all_matches)
    return result_df.drop(*{digest_col, prior_col} - {name.lower()})


def drop_contaminated(
    docs_df: DataFrame,
    items: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
    shard_bytes: int = 4 << 20,
) -> DataFrame:
    """Drop rows for which :func:`match_benchmark` finds a match, leaving the others unchanged."""
    matches_col = unique_column_name(docs_df, "matches")
    return (
        match_benchmark(docs_df, items, rule, shard_bytes, matches_col)
        .filter(F.size(matches_col) == 0)
        .drop(matches_col)
    )


def _build_indexes(
    items: DataFrame, rule: ContaminationRule, shard_bytes: int
) -> Iterator[BM25Index]:
    """Yield indexes over the deduplicated items, each covering at most ``shard_bytes`` of text plus one item."""
    text = concat_ws(" ", sanitize_text("question"), sanitize_text("answer")).alias(
        "text"
    )
    items_df = items.select(
        col("item_id").cast("long"), sanitize_text("question").alias("question"), text
    )
    total_bytes = items_df.agg(F.sum(octet_length("text"))).first()[0] or 0
    if total_bytes > shard_bytes:
        yield from _build_sharded_indexes(items_df.distinct(), rule, shard_bytes)
    elif total_bytes:
        yield BM25Index(
            items_df.toArrow()
            .group_by(items_df.columns, use_threads=False)
            .aggregate([]),
            rule,
        )


def _build_sharded_indexes(
    items_df: DataFrame, rule: ContaminationRule, shard_bytes: int
) -> Iterator[BM25Index]:
    """Yield one index per shard, weighting terms by global statistics computed in Spark."""

    def hash_terms(texts: pa.Array) -> pa.Array:
        term_hashes, item_indices, _ = (
            TokenizedTexts.of(texts).folded().grams(rule.term_words)
        )
        return to_list_array(
            term_hashes.view(np.int64),
            counts_to_offsets(np.bincount(item_indices, minlength=len(texts))),
        )

    offsets_df = with_preceding_aggregates(
        items_df, [], items_df.columns, {"before": octet_length("text")}
    )
    derived_cols = {
        "shard": floor(col("before") / shard_bytes),
        "terms": text_udf(hash_terms, "array<long>")("text"),
    }
    sharded_df = materialize(offsets_df.withColumns(derived_cols))
    total_items, total_length, max_shard_id = sharded_df.agg(
        count("*"), F.sum(F.size("terms")), F.max("shard")
    ).first()
    doc_freqs_df = (
        sharded_df.select("shard", explode(array_distinct("terms")).alias("term"))
        .groupBy("shard", "term")
        .count()
    )
    # Each window partition has at most one row per shard, regardless of how many items contain the term.
    other_doc_freq = F.sum("count").over(Window.partitionBy("term")) - col("count")
    shared_terms_df = materialize(
        doc_freqs_df.select("shard", "term", other_doc_freq.alias("holders")).filter(
            col("holders") > 0
        )
    )

    for shard_id in range(max_shard_id + 1):
        in_shard = col("shard") == shard_id
        shard_items = (
            sharded_df.filter(in_shard)
            .select(*items_df.columns, F.size("terms").alias("length"))
            .toArrow()
        )
        if shard_items.num_rows:
            shared_terms = shared_terms_df.filter(in_shard).toArrow().sort_by("term")
            other_totals = (
                total_items - shard_items.num_rows,
                total_length - shard_items["length"].to_numpy().sum(),
            )
            other_stats = OtherShardStats(
                *other_totals,
                shared_terms["term"].to_numpy(),
                shared_terms["holders"].to_numpy(),
            )
            yield BM25Index(shard_items, rule, others=other_stats)
    release_materialized(sharded_df, shared_terms_df)


def _candidate_passages(
    words: TokenizedTexts, hits: tuple[np.ndarray, ...], index: BM25Index, stride: int
) -> Iterator[tuple[int, slice, list[int]]]:
    """Yield (row index, word slice, distinct terms) for each passage that could retrieve an item with this ``stride``.

    Passage ``p`` of a text starts at word ``p * stride`` and is two strides long. ``hits`` holds the term ID, row index
    and word position of each occurrence of an indexed term in the texts.
    """
    has_stride = index.term_strides[hits[0]] & stride != 0
    term_ids, rows, positions = (values[has_stride] for values in hits)
    passage_offsets = counts_to_offsets(words.counts // stride + 1)
    stride_indices = (positions - words.offsets[rows]) // stride
    passage_ids = np.concatenate(
        [stride_indices, np.maximum(stride_indices - 1, 0)]
    ) + np.tile(passage_offsets[rows], 2)
    passage_term_keys, _ = unique_counts(passage_ids << 32 | np.tile(term_ids, 2))
    query_offsets = run_offsets(passage_term_keys >> 32)
    term_ids = passage_term_keys & 0xFFFFFFFF

    # Most WAND searches would find no pivot and exit immediately, so vectorize that first check across all passages.
    candidates = np.flatnonzero(
        segment_sums(index.term_max[term_ids], query_offsets) >= _THRESHOLD
    )
    passage_rows = offsets_to_segment_ids(passage_offsets)
    for query_start, query_end in zip(
        query_offsets[candidates], query_offsets[candidates + 1]
    ):
        passage_id = passage_term_keys[query_start] >> 32
        row = passage_rows[passage_id]
        word_start = words.offsets[row] + (passage_id - passage_offsets[row]) * stride
        yield row, slice(
            word_start, min(word_start + 2 * stride, words.offsets[row + 1])
        ), term_ids[query_start:query_end].tolist()


def _search(texts: pa.Array, index: BM25Index) -> pa.Array:
    """Return each text's matches, keeping the top-scoring passage per item among passages with that item's stride."""
    words = TokenizedTexts.of(texts).folded()
    term_hashes, rows, positions = words.grams(index.rule.term_words)
    term_ids = find_sorted_indices(index.terms, term_hashes)
    hits = tuple(values[term_ids >= 0] for values in (term_ids, rows, positions))
    word_hashes = words.hashes()
    best_matches = [{} for _ in range(len(texts))]
    for stride in np.unique(index.strides):
        for row, passage, query_terms in _candidate_passages(
            words, hits, index, stride
        ):
            for item, score in index.retrieve(query_terms):
                is_better = (
                    index.strides[item] == stride
                    and score > best_matches[row].get(item, (0,))[0]
                )
                if is_better and (
                    overlaps := index.rule.check(
                        *index.parts(item), word_hashes[passage].tolist()
                    )
                ):
                    best_matches[row][item] = (score, index.item_ids[item], *overlaps)
    fields = {
        "bm25": "f8",
        "item_id": "i8",
        "question_overlap": "f8",
        "answer_overlap": "f8",
        "longest_run": "i8",
    }
    return pa.array(
        [list(matches.values()) for matches in best_matches],
        pa.list_(pa.struct(fields)),
    )
