"""Tests for benchmark retrieval and verification, using synthetic benchmark items."""

import math
import random
from collections import Counter
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import inline, sort_array

from tests.compare import assert_rows_equal
from tests.llm.corpus import documents, prose, with_conflicting_columns
from tillwright.llm import decontamination, queries
from tillwright.llm.arrays import find_sorted_indices
from tillwright.llm.decontamination import (
    BM25_K1,
    B,
    BM25Index,
    ContaminationRule,
    drop_contaminated,
    match_benchmark,
)
from tillwright.llm.words import TokenizedTexts
from tillwright.session import materialize, using_settings

ITEMS_SCHEMA = "item_id long, question string, answer string"


@pytest.mark.parametrize("block_postings", [1, 4, 1000])
def test_block_max_wand_matches_brute_force_bm25(block_postings):
    rng = random.Random(5)

    def sample_words(count):
        return rng.choices(
            [f"w{n}" for n in range(300)], [1 / (n + 1) for n in range(300)], k=count
        )

    items = [sample_words(rng.randint(8, 30)) for _ in range(200)]
    texts = [" ".join(item) for item in items]
    table = pa.table({"item_id": range(200), "question": texts, "text": texts})
    index = BM25Index(table, ContaminationRule(term_words=1), block_postings)
    doc_freq = Counter(word for item in items for word in set(item))
    mean_length = np.mean(list(map(len, items)))

    def bm25(query, item):
        length_norm = BM25_K1 * (1 - B + B * len(item) / mean_length)
        idf = {
            word: math.log1p((200.5 - doc_freq[word]) / (doc_freq[word] + 0.5))
            for word in query & set(item)
        }
        return sum(
            idf[word]
            * item.count(word)
            * (BM25_K1 + 1)
            / (item.count(word) + length_norm)
            for word in idf
        )

    num_retrieved = 0
    for _ in range(25):
        query = set(sample_words(40))
        scores = {n: bm25(query, item) for n, item in enumerate(items)}
        expected = {
            n: score
            for n, score in scores.items()
            if score >= index.thresholds[n] - 1e-9
        }
        term_ids = find_sorted_indices(
            index.terms, TokenizedTexts.of(pa.array([" ".join(query)])).grams(1)[0]
        )
        assert dict(index.retrieve(term_ids[term_ids >= 0])) == pytest.approx(expected)
        num_retrieved += len(expected)
    assert 25 < num_retrieved < 4000


@pytest.mark.parametrize("shard_bytes", [400, 1 << 20])
def test_detects_contamination_at_any_offset_without_false_positives(
    spark, shard_bytes
):
    question = prose(1, 12)
    answer = prose(2, 6)
    essay = prose(3, 80).split()
    items = [(1, question, answer), (1, question, answer), (2, " ".join(essay), None)]
    items += [(3, "what is six by seven", "42"), (4, None, None), (5, "too short", "")]
    cases = {
        f"{prose(n, n)} {question} {answer} {prose(n, 90)}": [1]
        for n in range(50, 140, 9)
    }
    cases |= {
        f"Q: {question.upper()}\nA: ({answer})": [1],
        " ".join("edited" if i % 9 == 0 else word for i, word in enumerate(essay)): [2],
        prose(4, 400_000, "bb") + " " + " ".join(essay[30:43]): [2],
        "What is six by seven? It is 42.": [3],
        "What is six by seven? Nobody knows.": [],
        f"{question} {prose(5, 50)}": [],
        " ".join(essay[30:42]): [],
        "too short": [],
        "": [],
        None: [],
    }
    docs = with_conflicting_columns(documents(spark, enumerate(cases)), "matches")
    matched = match_benchmark(
        docs, spark.createDataFrame(items, ITEMS_SCHEMA), shard_bytes=shard_bytes
    )
    assert [
        ids for _, ids in sorted(matched.select("doc_id", "matches.item_id").collect())
    ] == list(cases.values())


def test_sharded_matching_finds_all_items_without_materializing_corpus(spark):
    items = [(n, prose(n, 20), prose(n + 10, 5)) for n in range(3)]
    leaked_text = " ".join(f"{question} {answer}" for _, question, answer in items)
    rows = [
        (1, leaked_text),
        (1, leaked_text),
        (2, items[1][1]),
        (3, prose(20, 30)),
        (4, None),
        (None, leaked_text),
    ]
    docs = with_conflicting_columns(documents(spark, rows), "digest", "before", "_salt")
    patcher = mock.patch.object(decontamination, "materialize", wraps=materialize)
    with patcher as spy, using_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        matched = match_benchmark(
            docs, spark.createDataFrame(items, ITEMS_SCHEMA), shard_bytes=100
        )
        actual = matched.select("doc_id", sort_array("matches.item_id")).collect()
    assert_rows_equal(
        actual,
        [(1, [0, 1, 2]), (1, [0, 1, 2]), (2, [1]), (3, []), (4, []), (None, [0, 1, 2])],
    )
    assert matched.columns == [*docs.columns, "matches"]
    assert spy.call_count > 2 and not any(
        "doc_id" in call.args[0].columns for call in spy.call_args_list
    )


def test_drop_contaminated_preserves_columns_and_handles_empty_inputs(spark):
    docs = with_conflicting_columns(
        documents(spark, [(1, prose(1, 20)), (None, "clean"), (None, "clean")]),
        "matches",
    )
    items = spark.createDataFrame([(None, prose(1, 20), None)], ITEMS_SCHEMA)
    assert [
        (row.text, row.matches) for row in drop_contaminated(docs, items).collect()
    ] == [("clean", "mine")] * 2
    assert drop_contaminated(docs, items.limit(0)).count() == 3
    assert (
        drop_contaminated(
            docs, spark.createDataFrame([(1, None, None)], ITEMS_SCHEMA)
        ).count()
        == 3
    )
    assert drop_contaminated(docs.limit(0), items).isEmpty()


def test_contamination_query_flags_documents_with_13_gram_overlap(spark, small_data):
    def get_ngrams(text):
        words = text.split()
        return set(zip(*(words[offset:] for offset in range(13))))

    items, docs = (
        queries.read_table(spark, small_data, name).collect()
        for name in ("benchmark", "documents")
    )
    benchmark_ngrams = set().union(*(get_ngrams(item.text) for item in items))
    flagged = {
        row.doc_id
        for row in queries.benchmark_contamination(spark, small_data).collect()
        if row.contaminated
    }
    assert flagged and flagged == {
        row.doc_id for row in docs if get_ngrams(row.text) & benchmark_ngrams
    }


def test_long_item_does_not_widen_search_window_for_short_items(spark):
    essay = prose(1, 3000)
    items = spark.createDataFrame(
        [(1, "what is six by seven", "42"), (2, essay, None)], ITEMS_SCHEMA
    )
    edited = " ".join(
        "edited" if i % 9 == 0 else word for i, word in enumerate(essay.split())
    )
    texts = [f"What is six by seven? {prose(2, gap, 'bb')} 42" for gap in (900, 9)]
    texts.append(f"{prose(3, 3500, 'bb')} {edited}")
    matched = match_benchmark(documents(spark, enumerate(texts)), items)
    assert_rows_equal(
        matched.select("doc_id", "matches.item_id").collect(),
        [(0, []), (1, [1]), (2, [2])],
    )


def test_matches_and_scores_are_independent_of_benchmark_sharding(spark):
    prefix = "choose the best answer to this"
    rows = [
        (n, f"{prefix} {prose(n, 12 + 40 * n)}", prose(n + 10, 5)) for n in range(5)
    ] + [(5, None, None)]
    items = spark.createDataFrame(rows, ITEMS_SCHEMA)
    docs = documents(
        spark,
        [
            (n, f"{prose(n, 70, 'bb')} {question} {answer}")
            for n, question, answer in rows
        ],
    )

    def collect_matches(shard_bytes):
        return (
            match_benchmark(docs, items, shard_bytes=shard_bytes)
            .select("doc_id", inline("matches"))
            .collect()
        )

    single_shard_matches = collect_matches(1 << 20)
    assert sorted((row.doc_id, row.item_id) for row in single_shard_matches) == [
        (n, n) for n in range(5)
    ]
    assert_rows_equal(collect_matches(1000), single_shard_matches)
