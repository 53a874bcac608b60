"""Tests for HNSW near-duplicate vector search, validated against brute force."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, spark_partition_id

from tests.compare import assert_rows_equal
from tests.llm.corpus import brute_force_components, with_conflicting_columns
from tests.rows import INF, NAN
from tillwright.llm import embeddings
from tillwright.llm.embeddings import GraphSettings, tune_beam_width, cluster_embeddings
from tillwright.llm.hnsw import HnswGraph

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<float>"


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def test_tuned_beam_width_meets_recall_target_and_generalizes_to_held_out_queries():
    rng = np.random.default_rng(0)
    vectors = l2_normalize(rng.normal(size=(3000, 48))).astype(np.float32)
    queries = l2_normalize(vectors + 0.05 * rng.normal(size=vectors.shape)).astype(
        np.float32
    )
    graph = HnswGraph.build(vectors, 16, 20)
    beam_width, recall = tune_beam_width(
        graph, np.arange(3000), [queries[:400]], 0.9, GraphSettings(first_beam=1)
    )
    assert 1 < beam_width < 300 and recall >= 0.97
    query_indices, nodes = graph.search(queries[2000:], beam_width, 0.8)
    assert np.count_nonzero(query_indices + 2000 == nodes) >= 920


def test_clustering_matches_brute_force_with_duplicates_chains_and_skew(
    spark, monkeypatch
):
    monkeypatch.setattr(embeddings, "TILE_ROWS", 40)
    rng = np.random.default_rng(1)
    base = rng.normal(size=(400, 32))
    angles = np.arange(8)[:, None] * 0.4
    chain = np.hstack([np.cos(angles), np.sin(angles), np.zeros((8, 30))])
    large_cluster = base[0] + 0.3 * rng.normal(size=(250, 32))
    pairs = base[:60] + 0.4 * rng.normal(size=(60, 32))
    vectors = rng.permutation(
        np.vstack(
            [base, chain, large_cluster, pairs, *[base[:5]] * 4, 3 * base[7:9]]
        ).astype("f4")
    )
    adjacency = (
        l2_normalize(vectors.astype(float)) @ l2_normalize(vectors.astype(float)).T
        >= 0.9
    )
    components = brute_force_components(
        range(len(vectors)), lambda a, b: adjacency[a, b]
    )
    df = spark.createDataFrame(list(enumerate(vectors.tolist())), EMBEDDINGS_SCHEMA)
    clusters = cluster_embeddings(
        df, 0.9, GraphSettings(min_shards=3, first_beam=32)
    ).drop("beam", "recall")
    assert_rows_equal(
        clusters,
        [
            (n, int(row.sum()) - 1, components[n], components[n] == n)
            for n, row in enumerate(adjacency)
        ],
    )


def test_verification_of_large_candidate_group_is_distributed_across_tasks(spark):
    node = col("id")
    columns = {"node": node, "copies": lit(1), "pocket": lit(0), "tile": node % 40}
    nodes = spark.range(400).withColumns(
        {**columns, "vector": array(lit(1.0), node / 1e4)}
    )
    verified = embeddings._verify_candidate_pairs(
        nodes, spark.sql("SELECT 0 AS low, 0 AS high"), 0.9
    )
    counts = (
        verified.withColumn("task", spark_partition_id())
        .groupBy("task")
        .agg(F.sum("links"))
        .collect()
    )
    links_per_task = [count for _, count in counts]
    assert (
        sum(links_per_task) == 400 * 399
        and max(links_per_task) < sum(links_per_task) / 2
    )


def test_invalid_vectors_form_singleton_clusters(spark):
    invalid = [None, [], [0.0, 0.0], [1.0, None], [1.0, NAN], [1.0, INF]]
    rows = [
        *enumerate(invalid * 2),
        (20, [1.0, 0.0]),
        (20, [1.0, 0.0]),
        (21, [3e38, -0.0]),
        (22, [1.0, 0.0, 0.0]),
    ]
    df = with_conflicting_columns(
        spark.createDataFrame([*rows, (None, [1.0, 0.0])], EMBEDDINGS_SCHEMA),
        "vector",
        "kept",
    )
    expected = (
        [(n, 0, n, True) for n in [*range(12), 22, None]]
        + [(20, 1, 20, True)] * 2
        + [(21, 1, 20, False)]
    )
    assert_rows_equal(
        cluster_embeddings(df, settings=GraphSettings(min_shards=2)).drop(
            "beam", "recall"
        ),
        expected,
    )


def test_clustering_handles_empty_input_and_rejects_zero_threshold(spark):
    assert cluster_embeddings(spark.createDataFrame([], EMBEDDINGS_SCHEMA)).isEmpty()
    with pytest.raises(ValueError):
        cluster_embeddings(spark.createDataFrame([], EMBEDDINGS_SCHEMA), threshold=0)
