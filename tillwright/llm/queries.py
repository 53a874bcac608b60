"""Queries that run each corpus operator on a full table in a data directory. Each takes ``(spark, data_dir)``.

The constants ending in ``_SQL`` are DuckDB reference queries, which the tests compare with the Spark results.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    get,
    length,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from tillwright.llm import (
    decontamination,
    extraction,
    language,
    mixing,
    quality,
    secret_scan,
    warc,
)
from tillwright.llm.embeddings import cluster_embeddings
from tillwright.llm.simhash import simhash_groups
from tillwright.llm.substrings import remove_repeats
from tillwright.session import new_scratch_path

QUALITY_THRESHOLD = 0.3
MIN_DUPLICATE_WORDS = 13
SHINGLE_WORDS = 3
MAX_HAMMING_DISTANCE = 2
MIN_COSINE = 0.9
SOURCE_WEIGHTS = (5, 2, 1)
MIX_BUDGET = 1.5
MAX_EPOCHS = 2
MIN_REVISIT_BYTES = 1000

SUBSTRING_DEDUP_SQL = r"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents
), words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), windows AS (
    SELECT doc_id, place, word, CASE WHEN count(*) OVER ahead = 13 THEN string_agg(word, ' ') OVER ahead END AS phrase
    FROM words WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING)
), judged AS (
    SELECT *, phrase IS NOT NULL AND min(doc_id) OVER (PARTITION BY phrase) < doc_id AS repeated FROM windows
), covered AS (
    SELECT *, bool_or(repeated) OVER (PARTITION BY doc_id ORDER BY place ROWS 12 PRECEDING) AS removed FROM judged
)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM (SELECT doc_id FROM documents) LEFT JOIN covered USING (doc_id)
GROUP BY doc_id
"""

PAGE_RECORDS_SQL = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha1(coalesce(html, '')) AS payload_digest,
        CASE WHEN strlen(html) >= 1000 THEN nullif(max(page_id) OVER (PARTITION BY html), page_id) END AS refers_to
    FROM pages
)
SELECT page_id, payload_bytes, payload_digest, if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to
FROM payloads
"""


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``benchmark``, ``pages`` or ``embeddings`` table."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _in_fold(num_folds: int, fold: int) -> Column:
    return crc32(col("doc_id").cast("string")) % num_folds == fold


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality with a model trained on an 80% split of the labels."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(5, 0)
    labels = (
        read_table(spark, data_dir, "labels")
        .filter(~held_out)
        .select("doc_id", col("quality").alias("label"))
    )
    model = quality.fit_quality_model(docs, labels, metadata=["n_chars"])
    scored = quality.score_quality(docs, model, QUALITY_THRESHOLD)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def language_mixtures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify every document's primary and secondary language with a model trained on a 75% split."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(4, 2)
    predictions = language.identify_languages(
        docs, language.fit_language_model(docs.filter(~held_out))
    )
    second_language = get("languages", 1)
    return predictions.select(
        "doc_id",
        held_out.alias("held_out"),
        "lang_pred",
        "score",
        size("languages").alias("n_languages"),
        second_language["lang"].alias("second_lang"),
        second_language["share"].alias("second_share"),
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages that appear in an earlier document and return a digest of each document's remaining text."""
    deduplicated = remove_repeats(
        read_table(spark, data_dir, "documents"), MIN_DUPLICATE_WORDS
    )
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", sha2("kept_text", 256).alias("kept_sha256")
    )


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    pages = read_table(spark, data_dir, "pages")
    texts = extraction.extract_main_text(pages, extraction.fit_extractor(pages))
    return texts.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def simhash_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    groups = simhash_groups(
        read_table(spark, data_dir, "documents"), SHINGLE_WORDS, MAX_HAMMING_DISTANCE
    )
    return groups.select(
        "doc_id",
        lower(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secret spans, with counts and a digest of the regex matches."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    return secret_scan.detect_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in secret_scan.PATTERNS
        ),
        sha2(format_spans(filter_by_kind(*secret_scan.PATTERNS)), 256).alias(
            "base_sha256"
        ),
        format_spans(col("secrets")).alias("spans"),
    )


def embedding_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's near-duplicate count and cluster."""
    return cluster_embeddings(read_table(spark, data_dir, "embeddings"), MIN_COSINE)


def plan_default_mix(docs: DataFrame) -> mixing.MixPlan:
    """Build a mix plan for ``docs`` using this module's source weights, budget and epoch limit."""
    return mixing.plan_mix(
        docs, mixing.assign_cyclic_weights(docs, SOURCE_WEIGHTS), MIX_BUDGET, MAX_EPOCHS
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix the sources to their target weights and report the number of words sampled from each document."""
    summary = plan_default_mix(read_table(spark, data_dir, "documents")).summary()
    return summary.withColumn(
        "shards", array_join(col("shards").cast("array<string>"), ",")
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain benchmark items and report each document's best match."""
    items = decontamination.split_items(read_table(spark, data_dir, "benchmark"))
    matched = decontamination.match_benchmark(
        read_table(spark, data_dir, "documents"), items
    )
    match_count = size("matches").cast("long")
    best_matches = matched.select(
        "doc_id",
        (match_count > 0).alias("contaminated"),
        match_count.alias("n_items"),
        get("matches", 0).alias("best"),
    )
    return best_matches.select("doc_id", "contaminated", "n_items", "best.*")


def warc_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every page, rebuild WARC files from the archive, and list the pages in those files.

    The archive and the files are left in a new directory under ``spark.checkpoint.dir``.
    """
    scratch_dir = new_scratch_path(spark, "warc")
    archive = warc.Archive(spark, f"{scratch_dir}/archive")
    archive.store_pages(read_table(spark, data_dir, "pages"), MIN_REVISIT_BYTES)
    warc.write_warc_files(archive.records(), f"{scratch_dir}/files")
    return warc.list_pages(warc.read_warc_files(spark, f"{scratch_dir}/files"))
