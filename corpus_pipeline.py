"""Five-stage pipeline that turns raw documents into a shuffled training mix.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory, and processes the full output of
the previous stage. All stages except the last preserve the input columns. Every stage accepts an empty DataFrame.
"""

from __future__ import annotations

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from tillwright.llm import decontamination, language, queries, secret_scan, simhash
from tillwright.llm.frames import unique_column_name
from tillwright.session import build_session, materialize, release_materialized


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language model on the labelled documents and drop documents that match none of its languages.

    Texts with no letters, including null and empty texts, are dropped. A null ``lang`` alone does not drop a row.
    """
    return language.filter_by_language_score(docs, language.fit_language_model(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the lowest id in each cluster. Rows with a null id are retained."""
    return simhash.drop_near_duplicates(
        docs, queries.SHINGLE_WORDS, queries.MAX_HAMMING_DISTANCE
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table. Null and empty texts are retained."""
    items = decontamination.split_items(queries.read_table(spark, sf_dir, "benchmark"))
    return decontamination.drop_contaminated(docs, items)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a placeholder and recompute ``n_chars`` for modified texts. No rows are dropped."""
    original_col = unique_column_name(docs, "original")
    redacted = secret_scan.redact_secrets(docs.withColumn(original_col, col("text")))
    n_chars = when(col("text") != col(original_col), length("text")).otherwise(
        col("n_chars")
    )
    return redacted.withColumn("n_chars", n_chars).drop(original_col)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample to the target source weights, adding ``epoch``, ``shard`` and ``position``. Skip texts with no words."""
    return queries.plan_default_mix(docs).apply(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_dedup", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("secret_scan", redact_secrets),
    ("source_mix", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = queries.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        previous_docs = docs
        docs = materialize(stage(spark, docs, sf_dir))
        release_materialized(previous_docs)
    return docs


def main() -> None:
    """Run the pipeline from the command line and write the training mix partitioned by shard."""
    parser = ArgumentParser(
        description="Turn raw documents into a shuffled training mix."
    )
    parser.add_argument(
        "data_dir", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("out_dir", help="a new folder for the shards")
    args = parser.parse_args()
    mixed = run(build_session("corpus-pipeline"), args.data_dir)
    mixed.sortWithinPartitions("shard", "position").write.partitionBy("shard").parquet(
        args.out_dir
    )


if __name__ == "__main__":
    main()
