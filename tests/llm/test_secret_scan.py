"""Tests for secret scanning. All keys, tokens and passwords here are fake and grant no access."""

import random
import re
import string

import pytest
from pyspark.sql.functions import avg, col, exists, length

from tests.llm.corpus import documents, prose, with_conflicting_columns
from tillwright.llm import secret_scan

ASSIGNMENT_PATTERN = re.compile(
    r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
)
BARE_TOKEN = "".join(
    random.Random(0).choices(string.ascii_letters + string.digits, k=32)
)
NON_SECRET_TOKENS = [
    "internationalisationalisation",
    "AbstractSingletonProxyFactoryBeanProvider",
    "com/en/docs/getting-started/index",
    "MAXIMUM_NUMBER_OF_OPEN_CONNECTIONS",
    "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789",
    "Aa1Aa1Aa1Aa1Aa1Aa1Aa1Aa1",
    "-" * 40,
]


def find_regex_spans(text):
    spans = [
        (match.start(), 0, match.end())
        for match in ASSIGNMENT_PATTERN.finditer(text)
        if len(match[2]) >= 12
    ]
    spans += [
        (match.start(), 1, match.end())
        for match in re.finditer("AKIA[A-Z0-9]+", text)
        if len(match[0]) >= 18
    ]
    spans += [
        (match.start(), 2, match.end())
        for match in re.finditer("[0-9a-f]+", text)
        if len(match[0]) >= 16
    ]
    return [
        (secret_scan.KINDS[kind_index], start, end)
        for start, kind_index, end in sorted(spans)
    ]


def test_pattern_spans_match_reference_regex_without_python_udfs(spark):
    rng = random.Random(3)
    fragments = [
        "Token",
        "api_key",
        "secret",
        "=",
        " : ",
        '"',
        " ",
        "\n",
        "😀é",
        "AKIA",
        "X7" * 4,
        "0f" * 4,
        "abc.",
        "-",
    ]
    texts = ["".join(rng.choices(fragments, k=60)) for _ in range(150)]
    texts += [
        None,
        "",
        "token=secret = 0123456789abcdef",
        "é " * 500_000 + "0123456789abcdef " * 3000,
        texts[0],
    ]
    docs = with_conflicting_columns(
        documents(spark, [(None, text) for text in texts]), "secrets", "token"
    )
    detections = secret_scan.detect_secrets(docs).select("text", "secrets")
    rows = detections.collect()
    for text, secrets in rows:
        assert [
            span[:3] for span in secrets if span.kind != "random"
        ] == find_regex_spans(text or "")
    assert len(rows) == len(texts) and {
        span.kind for _, secrets in rows for span in secrets
    } >= {"assign", "access"}
    assert not re.search(
        "Python|Pandas", detections._jdf.queryExecution().executedPlan().toString()
    )


def test_randomness_p_value_separates_random_tokens_from_identifiers_across_encodings(
    spark,
):
    rng = random.Random(4)
    alphabets = [
        "0123456789ABCDEF",
        string.ascii_uppercase + "234567",
        string.ascii_letters + string.digits + "-_",
    ]
    tokens = [
        (alphabet, "".join(rng.choices(alphabet, k=n)))
        for alphabet in alphabets
        for n in (32, 64, 200) * 150
    ]
    df = spark.createDataFrame(
        [*tokens, *(("name", name) for name in NON_SECRET_TOKENS)],
        "kind string, token string",
    )
    p_values = (
        df.select("kind", secret_scan.randomness_p_value(col("token")).alias("p"))
        .toPandas()
        .groupby("kind")["p"]
    )
    assert p_values.max()["name"] < 0.015
    for alphabet in alphabets:
        assert (p_values.get_group(alphabet) < 0.02).mean() < 0.05
        assert p_values.median()[alphabet] == pytest.approx(0.5, abs=0.12)


def test_detects_short_single_case_keys_without_flagging_identifiers(spark):
    rng = random.Random(5)
    upper = string.ascii_uppercase
    lower = string.ascii_lowercase
    lengths = {upper + "234567": range(20, 26)} | {
        letters + string.digits: range(20, 32) for letters in (lower, upper)
    }
    # These keys are synthetic test data.
    keys = [
        ("".join(rng.choices(alphabet, k=n)), alphabet)
        for alphabet in lengths
        for n in [*lengths[alphabet]] * 40
    ]
    names = [
        *NON_SECRET_TOKENS,
        "internationalisation2024",
        "customerreportsettings2",
        "INTERNATIONALSTANDARD2",
    ]
    rows = [(None, key, None, alphabet) for key, alphabet in keys] + [
        (None, name, None, "name") for name in names * 400
    ]
    detections = secret_scan.detect_secrets(documents(spark, rows))
    is_full_match = exists(
        "secrets", lambda span: span["end"] - span["start"] == length("text")
    )
    detection_rates = dict(
        detections.groupBy("source").agg(avg(is_full_match.cast("int"))).collect()
    )
    assert detection_rates.pop("name") == 0 and min(detection_rates.values()) > 0.95


def test_redacts_overlapping_and_random_secrets_and_preserves_other_text(spark):
    clean_text = f"{prose(1, 50)} {' '.join(NON_SECRET_TOKENS)}"
    cases = {
        '😀 token = "0123456789abcdef0123.x" é': '😀 token = "[REDACTED]" é',
        f"{BARE_TOKEN}\ufeff and AKIA{'Q7' * 8}": "[REDACTED]\ufeff and [REDACTED]",
        clean_text: clean_text,
        "": "",
        None: None,
    }
    docs = documents(spark, enumerate(cases))
    assert [
        row.text for row in sorted(secret_scan.redact_secrets(docs).collect())
    ] == list(cases.values())
