"""Stage-by-stage tests for the corpus pipeline. The token is a fake credential that grants no access."""

import corpus_pipeline
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    documents,
    prose,
    with_conflicting_columns,
)
from tests.rows import write_file
from tillwright.schemas import LONG, STRING, build_schema
from tillwright.session import materialize

BENCHMARK_SCHEMA = build_schema(item_id=LONG, text=STRING)


def test_each_stage_produces_expected_output_and_handles_edge_cases(spark, tmp_path):
    item = prose("item", 30)
    write_file(tmp_path / "benchmark.parquet", BENCHMARK_SCHEMA, [(0, item), (1, None)])
    rows = [
        (n, prose(n, 300, lang), lang, f"site {n % 2}")
        for n, lang in enumerate(["aa", "bb"] * 3)
    ]
    rows += [
        (10, None, "aa"),
        (11, "", "aa"),
        (12, "1 2 3", "aa"),
        (13, rows[0][1].upper(), None, None),
        rows[1],
    ]
    rows += [
        (14, f"{prose(14, 99)} {item}", "aa"),
        (15, f"{prose(15, 99)} token={'Zx9' * 5}", "aa"),
    ]
    rows += [(16, prose(16, 350_000), None, None), (None, prose(17, 50), "aa")]
    docs = with_conflicting_columns(
        documents(spark, rows), "score", "matches", "original", "size", "fingerprint"
    )
    columns, ids, dropped = docs.columns, {row[0] for row in rows}, {}

    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, str(tmp_path)))
        output_ids = {row.doc_id for row in docs.select("doc_id").collect()}
        assert docs.columns == columns
        ids, dropped[name] = output_ids, sorted(ids - output_ids)
    assert dropped == {
        "language_id": [10, 11, 12],
        "simhash_dedup": [13],
        "decontamination": [14],
        "secret_scan": [],
    }
    cleaned = docs.collect()
    expected = {row[0]: row[1] for row in rows if row[0] in ids} | {
        15: f"{prose(15, 99)} token=[REDACTED]"
    }
    assert {row.doc_id: row.text for row in cleaned} == expected and len(
        cleaned
    ) == len(expected)
    assert all(
        row.n_chars == len(row.text) and row.original == "mine" for row in cleaned
    )

    mixed = corpus_pipeline.STAGES[-1][1](spark, docs, str(tmp_path))
    assert mixed.columns == [*columns, "epoch", "shard", "position"]
    assert dict(mixed.groupBy("doc_id").count().collect()) == dict.fromkeys(ids, 2) | {
        16: 1
    }


def test_empty_corpus_produces_empty_output(spark, tmp_path):
    write_file(tmp_path / "documents.parquet", DOCUMENTS_SCHEMA, [])
    write_file(tmp_path / "benchmark.parquet", BENCHMARK_SCHEMA, [])
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
