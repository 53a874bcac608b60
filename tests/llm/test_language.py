"""Tests for mixed-language identification, using three synthetic languages."""

import random
import string

import numpy as np
import pytest
from pyspark.sql.functions import avg, col

from tests.llm.corpus import SYLLABLES, documents, prose, with_conflicting_columns
from tillwright.llm import language, queries


@pytest.fixture(scope="module")
def model(spark):
    rows = [(n, prose(n, 200, lang), lang) for n in range(10) for lang in SYLLABLES]
    rows += [(50, None, "aa"), (51, "123", "digits only"), (52, prose(0, 50), None)]
    return language.fit_language_model(
        with_conflicting_columns(documents(spark, rows), "bucket")
    )


def test_em_converges_to_maximum_likelihood_proportions():
    likelihoods = np.array([[1, 0.1, 0.5], [0.01, 1, 1]], np.float32)
    counts = np.array([600, 300, 100], np.float32)
    weights, _ = language.fit_mixtures(
        language.WordLikelihoods(likelihoods, counts, np.array([0, 3])), np.ones((2, 1))
    )
    grid = np.linspace(0, 1, 1001)
    best_weight = grid[
        (np.log(np.column_stack([grid, 1 - grid]) @ likelihoods) @ counts).argmax()
    ]
    assert weights[:, 0] == pytest.approx([best_weight, 1 - best_weight], abs=0.005)


def test_identifies_languages_and_their_proportions(spark, model):
    mixes = [
        {"bb": 300},
        {"aa": 210, "cc": 90},
        {"cc": 150, "bb": 90, "aa": 60},
        {"bb": 300_000, "aa": 100_000},
    ]
    texts = [
        " ".join(
            prose(99, num_words, lang) for lang, num_words in reversed(mix.items())
        )
        for mix in mixes
    ]
    texts.append(prose(99, 300) + " ción")
    predictions = (
        language.identify_languages(documents(spark, enumerate(texts)), model)
        .drop("text")
        .orderBy("doc_id")
    )
    for row, mix in zip(predictions.collect(), [*mixes, {"aa": 1}]):
        assert [component.lang for component in row.languages] == list(
            mix
        ) and row.lang_pred == next(iter(mix))
        expected = [num_words / sum(mix.values()) for num_words in mix.values()]
        assert [component.share for component in row.languages] == pytest.approx(
            expected, abs=0.02
        )
        assert row.score == pytest.approx(expected[0], abs=0.02)


def test_texts_with_no_letters_or_unknown_script_score_zero(spark, model):
    rows = [
        (1, None),
        (2, ""),
        (3, "12 + 3 ½"),
        (4, "日本語"),
        (None, prose(1, 30)),
        (None, prose(1, 30)),
    ]
    docs = with_conflicting_columns(documents(spark, rows), "score", "record")
    actual = (
        language.identify_languages(docs, model)
        .orderBy("doc_id")
        .select("lang_pred", "score", "record")
        .collect()
    )
    assert actual == [("aa", 1, "mine")] * 2 + [("und", 0, "mine")] * 3 + [
        (model.languages[0], 0, "mine")
    ]
    assert [
        row.doc_id for row in language.filter_by_language_score(docs, model).collect()
    ] == [None, None]
    assert set(model.languages) == set(SYLLABLES)


def test_filter_drops_gibberish_seen_in_training_and_keeps_short_and_mixed_texts(spark):
    rng = random.Random(2)

    # The gibberish and the token are synthetic test data.
    def gibberish(num_words, word_length=6):
        return " ".join(
            "".join(rng.choices(string.ascii_lowercase, k=word_length))
            for _ in range(num_words)
        )

    clean_rows = [
        (prose(n, num_words, lang), lang)
        for n in range(5)
        for num_words in (1, 3, 2000)
        for lang in SYLLABLES
    ]
    clean_rows += [(" ".join(prose(9, 50, lang) for lang in SYLLABLES), None)]
    clean_rows += [(f"{prose(9, 5)} token={gibberish(1, 200)}", "aa")]
    gibberish_rows = [
        (gibberish(10), "aa"),
        (gibberish(300), "bb"),
        (gibberish(1, 500), "cc"),
        (gibberish(100), None),
    ]
    docs = documents(
        spark, [(n, *row) for n, row in enumerate(clean_rows + gibberish_rows)]
    )
    filtered = language.filter_by_language_score(
        docs, language.fit_language_model(docs)
    )
    assert sorted(row.doc_id for row in filtered.collect()) == list(
        range(len(clean_rows))
    )


def test_empty_model_predicts_undetermined_and_only_drops_texts_without_letters(spark):
    docs = documents(spark, [(1, "word"), (2, "42")])
    empty_model = language.fit_language_model(docs.limit(0))
    assert {
        row.lang_pred
        for row in language.identify_languages(docs, empty_model).collect()
    } == {"und"}
    assert [
        row.doc_id
        for row in language.filter_by_language_score(docs, empty_model).collect()
    ] == [1]
    assert language.identify_languages(docs.limit(0), empty_model).isEmpty()


def test_language_id_meets_accuracy_threshold_on_held_out_documents(spark, small_data):
    docs = queries.read_table(spark, small_data, "documents")
    predictions = (
        queries.language_mixtures(spark, small_data)
        .filter("held_out")
        .join(docs, "doc_id")
    )
    assert (
        predictions.agg(avg((col("lang_pred") == col("lang")).cast("int"))).first()[0]
        >= 0.98
    )
