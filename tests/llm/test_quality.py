"""Tests for the factorisation machine quality classifier. The low-quality texts are synthetic."""

from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import avg, col

from tests.llm.corpus import documents, prose, with_conflicting_columns
from tests.rows import make_df
from tillwright.llm import quality, queries
from tillwright.schemas import INT, LONG, build_schema

LABELS_SCHEMA = build_schema(doc_id=LONG, label=INT)


def test_linear_time_score_matches_explicit_pairwise_sum():
    params = (
        np.random.default_rng(0)
        .normal(0, 0.1, (5, quality.NUM_FEATURES))
        .astype(np.float32)
    )
    model = quality.FactorisationMachine(0.3, params[0], params[1:])
    row = quality.document_features(pa.array([prose(0, 40)]), pa.array([[7]]))
    entries = list(zip(row.features, row.values))
    logit = 0.3 + sum(model.weights[i] * x for i, x in entries)
    logit += sum(
        model.factors[:, i] @ model.factors[:, j] * x * y
        for (i, x), (j, y) in combinations(entries, 2)
    )
    assert model.forward(row)[0][0] == pytest.approx(1 / (1 + np.exp(-logit)), abs=1e-5)


def test_learns_xor_interaction_between_word_and_metadata(spark):
    cases = [(n, n % 2, n // 2 % 2) for n in range(80)]
    docs = documents(
        spark,
        [
            (n, ["apple", "pearl"][word], None, ["blog", None][site])
            for n, word, site in cases
        ],
    )
    labels = make_df(
        spark,
        LABELS_SCHEMA,
        [(n, word ^ site) for n, word, site in cases[:60]] + [(None, 1), (70, None)],
    )
    model = quality.fit_quality_model(
        with_conflicting_columns(docs, "label", "x"),
        labels,
        ["source"],
        max_examples=40,
    )
    predicted = dict(
        quality.score_quality(docs, model).select("doc_id", "predicted").collect()
    )
    assert predicted == {n: word ^ site for n, word, site in cases}


def test_untrained_model_scores_edge_case_rows_as_one_half(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (None, "word"),
        (5, "long " * 600_000),
        (6, "same"),
        (6, "same"),
    ]
    docs = with_conflicting_columns(documents(spark, rows), "score", "metadata")
    model = quality.fit_quality_model(
        docs.limit(0), make_df(spark, LABELS_SCHEMA, []), ["n_chars"]
    )
    scored = (
        quality.score_quality(docs, model)
        .select("score", "predicted", "metadata")
        .collect()
    )
    assert scored == [(0.5, 1, "mine")] * len(rows)
    assert quality.score_quality(docs.limit(0), model).isEmpty()


def test_classifier_meets_accuracy_threshold_on_held_out_documents(spark, small_data):
    scored = queries.quality_scores(spark, small_data).join(
        queries.read_table(spark, small_data, "labels"), "doc_id"
    )
    accuracy = avg((col("predicted") == col("quality")).cast("int"))
    assert scored.filter("held_out").agg(accuracy).first()[0] >= 0.97
