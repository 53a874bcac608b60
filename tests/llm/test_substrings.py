"""Tests for suffix-tree substring deduplication, checked against a brute-force reference."""

import random

import numpy as np
import pytest

from tests.compare import assert_matches_sql, assert_rows_equal, stages_run
from tests.llm.corpus import documents, prose, with_conflicting_columns
from tillwright.llm import queries, substrings


def brute_force_dedup(rows, window):
    tokenized = [
        (doc_id, [word.decode() for word in (text or "").encode().split()])
        for doc_id, text in rows
    ]
    first_doc_ids = {}
    for doc_id, words in sorted(row for row in tokenized if row[0] is not None):
        for start in range(len(words) - window + 1):
            first_doc_ids.setdefault(tuple(words[start : start + window]), doc_id)
    for doc_id, words in tokenized:
        starts = range(len(words) - window + 1) if doc_id is not None else ()
        repeat_starts = [
            start
            for start in starts
            if first_doc_ids[tuple(words[start : start + window])] < doc_id
        ]
        removed_positions = {
            start + offset for start in repeat_starts for offset in range(window)
        }
        yield doc_id, len(words), len(removed_positions), " ".join(
            w for i, w in enumerate(words) if i not in removed_positions
        )


def test_build_subtree_returns_sorted_leaves_and_branch_depths():
    leaves, branch_depths = substrings.build_subtree(
        np.array([[1, 2, 0], [0, 9, 9], [1, 2, 256], [1, 0, 0], [0, 9, 9]])
    )
    assert sorted(leaves[:2]) == [1, 4] and leaves[2:].tolist() == [3, 0, 2]
    assert branch_depths.tolist() == [0, 3, 0, 1, 2]


@pytest.mark.parametrize("group_suffixes", [400, 200_000])
def test_dedup_matches_brute_force_with_skewed_prefixes_and_edge_cases(
    spark, group_suffixes
):
    rng = random.Random(1)
    rows = [
        (n, " ".join(rng.choices("aaaabcé", k=rng.randrange(40))))
        for n in range(-5, 80)
    ]
    rows += [
        (100 + n, f"x{n} the very same six word passage\ty{n % 3}") for n in range(120)
    ]
    rows += [
        (300, None),
        (301, ""),
        (302, "a " * 900),
        (303, "A\u00a0a\x0ba  a\r\na a a"),
        (None, "a a a a a a"),
    ]
    rows += [
        (304, "p q r s t u"),
        (304, "p q r s t u"),
        (304, "o p q r s t a a a a a"),
        (305, "q r s t u v"),
    ]
    docs = with_conflicting_columns(
        documents(spark, rows), "repeats", "text_hash", "marks", "n_words"
    )
    deduplicated = substrings.remove_repeats(docs, 5, group_suffixes).filter(
        "repeats = 'mine'"
    )
    assert_rows_equal(
        deduplicated.select("doc_id", "n_words", "n_removed", "kept_text"),
        brute_force_dedup(rows, 5),
    )


def test_maximal_repeat_is_reported_once_even_at_end_of_long_text(spark):
    passage = prose(1, 200)
    rows = [
        (1, f"one two {passage} three"),
        (2, "filler " * 400_000 + passage),
        (3, f"{passage} {passage}"),
    ]
    repeats = substrings.find_maximal_repeats(documents(spark, rows)).drop("text_hash")
    assert_rows_equal(
        repeats, [(2, 400_000, 200, 1, 2), (3, 0, 200, 1, 2), (3, 200, 200, 1, 2)]
    )


def test_near_duplicate_passages_do_not_shuffle_one_row_per_window(spark):
    words = [f"w{n}" for n in range(200)]
    rows = [(n, " ".join(words[n % 20 : 200 - n // 20])) for n in range(400)]
    with stages_run(spark) as stages:
        repeats = substrings.find_maximal_repeats(
            documents(spark, rows + rows[-1:]), 5, 80
        ).drop("text_hash")
    assert_rows_equal(
        repeats, [(n, 0, 200 - n // 20 - n % 20, 0, n % 20) for n in range(1, 400)]
    )
    assert (
        max(stage.shuffleWriteRecords() for stage in stages)
        < len(rows) * len(words) / 4
    )


def test_empty_input_returns_no_rows(spark):
    assert substrings.remove_repeats(documents(spark, [])).isEmpty()


def test_substring_dedup_query_matches_sql(spark, tiny_data):
    assert_matches_sql(
        queries.substring_dedup(spark, tiny_data),
        queries.SUBSTRING_DEDUP_SQL,
        tiny_data,
    )
