"""Near-duplicate detection for embeddings, using one HNSW graph per shard.

Identical vectors are deduplicated, then hash-partitioned into shards. Each shard builds its graph and increases its
beam width until recall against brute-force search reaches the target. Every vector then queries every shard.

A *local component* (the ``pocket`` column) is a set of vectors in one shard connected by graph edges that meet the
similarity threshold. The search generates candidate pairs of local components rather than of vectors, and each pair
is verified tile by tile in double precision. A large group of near duplicates therefore costs matrix products spread
over many tasks, and its vector pairs are never materialized as rows. A link always counts towards both endpoints.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count_distinct,
    exists,
    explode,
    forall,
    lit,
    pmod,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from tillwright.functions.columns import null_as_false, null_as_zero
from tillwright.llm.arrays import (
    to_list_array,
    flatten_list_array,
    counts_to_offsets,
    offsets_to_segment_ids,
    run_offsets,
)
from tillwright.llm.frames import sample_by_hash
from tillwright.llm.hnsw import HnswGraph
from tillwright.llm.linking import connected_components, label_components
from tillwright.operators.joins import join_many_to_one
from tillwright.session import materialize, release_materialized

TILE_ROWS = 512
# Graphs use single precision, so candidate generation lowers the threshold by this tolerance.
_COSINE_TOLERANCE = 1e-3
_NODES_SCHEMA = (
    "dimensions int, shard int, node long, copies long, vector array<double>, "
    "place long, neighbours array<int>, pocket long, tile long, alone boolean, beam long, recall double"
)


@dataclass(frozen=True)
class GraphSettings:
    """Graph construction and tuning settings. A task holds two shards of up to about ``shard_rows`` vectors each.

    Recall is measured on two sets of ``audit_rows`` queries: a sample of the whole table, and the shard's own vectors
    perturbed to just above the threshold, where links are hardest to find. The beam width doubles from ``first_beam``
    until both sets reach ``min_recall``, or until it covers the shard, which is then searched exhaustively.
    """

    shard_rows: int = 50_000
    min_shards: int = 6
    degree: int = 32
    build_beam: int = 40
    first_beam: int = 8
    audit_rows: int = 400
    min_recall: float = 0.97


def cluster_embeddings(
    embeddings: DataFrame,
    threshold: float = 0.9,
    settings: GraphSettings = GraphSettings(),
) -> DataFrame:
    """Cluster embeddings into connected components, linking vectors with cosine similarity of at least ``threshold``.

    For each input row, return ``vec_id``, ``n_links``, ``component_id`` (the smallest id in the component), ``kept``
    (whether the row has that id), and the tuned ``beam`` and measured ``recall`` of the vector's shard.

    A vector has no links if it is null, empty or zero, has a null or non-finite element, or has a null id. Vectors of
    different dimensions never link. Each id is assumed to identify one vector, so duplicate rows count once and get
    the same result. Other columns are ignored, and empty input gives empty output. Search cost scales with the number
    of vectors times the number of shards.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    vector = col("embedding").cast("array<double>")
    is_valid = forall(vector, lambda x: null_as_false(F.abs(x) < math.inf)) & exists(
        vector, lambda x: x != 0
    )
    vectors = embeddings.select(
        col("vec_id").cast("long"),
        when(is_valid & col("vec_id").isNotNull(), vector).alias("vector"),
    )
    copy_count = count_distinct("vec_id").alias("copies")
    distinct_vectors = materialize(
        vectors.dropna()
        .groupBy("vector")
        .agg(F.min("vec_id").alias("node"), copy_count)
    )
    num_shards = max(
        settings.min_shards, math.ceil(distinct_vectors.count() / settings.shard_rows)
    )
    nodes = materialize(
        _build_graphs(distinct_vectors, num_shards, threshold, settings)
    )
    candidate_pairs = materialize(
        _generate_candidate_pairs(nodes, num_shards, threshold, settings)
    )
    verified = materialize(_verify_candidate_pairs(nodes, candidate_pairs, threshold))
    release_materialized(distinct_vectors, candidate_pairs)

    link_counts = verified.groupBy("node").agg(F.sum("links").alias("links"))
    roots = connected_components(verified.select("node", "other"))
    node_stats = nodes.select("vector", "node", "copies", "beam", "recall").join(
        link_counts, "node", "left"
    )
    joined = join_many_to_one(
        vectors, node_stats.join(roots, "node", "left"), ["vector"], "left"
    )
    component_id = coalesce("root", "node", "vec_id")
    return joined.select(
        "vec_id",
        (null_as_zero(col("copies") - 1) + null_as_zero("links")).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("vec_id")).alias("kept"),
        "beam",
        "recall",
    )


def _normalize_rows(values: np.ndarray, num_rows: int) -> np.ndarray:
    """Reshape ``values`` into ``num_rows`` vectors and L2-normalize them, rescaling first to avoid overflow."""
    vectors = values.reshape(num_rows, -1)
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _unit_vectors(table: pa.Table) -> np.ndarray:
    return _normalize_rows(
        flatten_list_array(table["vector"])[0], table.num_rows
    ).astype(np.float32)


def _build_graphs(
    distinct_vectors: DataFrame,
    num_shards: int,
    threshold: float,
    settings: GraphSettings,
) -> DataFrame:
    """Build each shard's HNSW graph and return one :data:`_NODES_SCHEMA` row per distinct vector.

    ``neighbours`` holds the node's adjacency lists, concatenated in layer order.
    """
    sharded = distinct_vectors.select(
        size("vector").alias("dimensions"),
        pmod(xxhash64("node"), lit(num_shards)).cast("int").alias("shard"),
        "node",
        "copies",
        "vector",
        xxhash64("node", lit("order")).alias("lot"),
    )
    sample = sample_by_hash(sharded, "node", settings.audit_rows, 0).toArrow()

    def build_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by(
            [("lot", "ascending"), ("node", "ascending")]
        ).drop_columns("lot")
        num_nodes = shard.num_rows
        degree = settings.degree
        graph = HnswGraph.build(_unit_vectors(shard), degree, settings.build_beam)
        components = _local_components(graph, threshold)
        query_sets = [_perturb_vectors(graph.vectors, threshold, settings.audit_rows)]
        if len(
            same_dim_sample := sample.filter(
                sample["dimensions"].to_numpy() == graph.vectors.shape[1]
            )
        ):
            query_sets.append(_unit_vectors(same_dim_sample))
        beam_width, recall = tune_beam_width(
            graph, components, query_sets, threshold, settings
        )

        offsets = counts_to_offsets(
            sum(np.arange(num_nodes) < len(layer) for layer in graph.layers)
        )
        neighbours = np.empty((offsets[-1], degree), np.int32)
        for level, layer in enumerate(graph.layers):
            neighbours[offsets[: len(layer)] + level] = layer
        order = np.argsort(components, kind="stable")
        tile_ids = np.empty(num_nodes, np.int64)
        group_offsets = run_offsets(components[order])
        tile_ids[order] = (
            np.arange(num_nodes) - group_offsets[offsets_to_segment_ids(group_offsets)]
        ) // TILE_ROWS
        return pa.table(
            {
                **dict(zip(shard.column_names, shard.columns)),
                "place": np.arange(num_nodes),
                "neighbours": to_list_array(neighbours.ravel(), offsets * degree),
                "pocket": shard["node"].take(components),
                "tile": tile_ids,
                "alone": np.bincount(components)[components] == 1,
                "beam": np.full(num_nodes, beam_width),
                "recall": np.full(num_nodes, recall),
            }
        )

    return (
        sharded.repartitionById(num_shards, "shard")
        .groupBy("dimensions", "shard")
        .applyInArrow(build_shard, _NODES_SCHEMA)
    )


def _local_components(graph: HnswGraph, threshold: float) -> np.ndarray:
    """Label each node with the lowest index in its connected component, using only edges that meet the threshold."""
    edges = graph.layers[0]
    cosines = np.column_stack(
        [np.vecdot(graph.vectors, graph.vectors[column]) for column in edges.T]
    )
    nodes, positions = np.nonzero((edges >= 0) & (cosines >= threshold))
    return label_components(len(edges), nodes, edges[nodes, positions])


def _perturb_vectors(
    vectors: np.ndarray, threshold: float, num_samples: int
) -> np.ndarray:
    """Sample vectors and rotate each randomly so that its cosine with the original is just above the threshold."""
    rng = np.random.default_rng(0)
    sampled = vectors[rng.integers(len(vectors), size=num_samples)]
    orthogonal = rng.normal(size=sampled.shape)
    orthogonal -= np.vecdot(orthogonal, sampled)[:, None] * sampled
    orthogonal /= np.maximum(np.linalg.norm(orthogonal, axis=1, keepdims=True), 1e-12)
    cosine = min(threshold + _COSINE_TOLERANCE, 1)
    return _normalize_rows(
        cosine * sampled + math.sqrt(1 - cosine**2) * orthogonal, num_samples
    ).astype(np.float32)


def _search_components(
    graph: HnswGraph,
    components: np.ndarray,
    queries: np.ndarray,
    beam: int,
    min_cosine: float,
) -> np.ndarray:
    """Find the local components in which each query has a match with a cosine of at least ``min_cosine``.

    Return the distinct pairs, packed as ``query << 32 | component``.
    """
    if beam < len(components):
        rows, nodes = graph.search(queries, beam, min_cosine)
        return np.unique(rows << 32 | components[nodes])
    hits = []
    batch_size = max(1, TILE_ROWS**2 // len(components))
    for start in range(0, len(queries), batch_size):
        rows, nodes = np.nonzero(
            queries[start : start + batch_size] @ graph.vectors.T >= min_cosine
        )
        hits.append(np.unique((rows + start) << 32 | components[nodes]))
    return np.concatenate(hits)


def tune_beam_width(
    graph: HnswGraph,
    components: np.ndarray,
    query_sets: list[np.ndarray],
    threshold: float,
    settings: GraphSettings,
) -> tuple[int, float]:
    """Double the beam width until every query set reaches ``settings.min_recall`` or the beam covers the shard.

    Return that width and the lowest recall across the query sets, measured against brute-force search.
    """
    ground_truth = [
        (
            queries,
            _search_components(graph, components, queries, len(components), threshold),
        )
        for queries in query_sets
    ]
    beam_width = settings.first_beam
    while True:
        recalls = [
            np.isin(
                expected,
                _search_components(
                    graph,
                    components,
                    queries,
                    beam_width,
                    threshold - _COSINE_TOLERANCE,
                ),
            ).mean()
            for queries, expected in ground_truth
            if len(expected)
        ]
        recall = float(min(recalls, default=1.0))
        if recall >= settings.min_recall or beam_width >= len(components):
            return beam_width, recall
        beam_width *= 2


def _generate_candidate_pairs(
    nodes: DataFrame, num_shards: int, threshold: float, settings: GraphSettings
) -> DataFrame:
    """Query each graph with each shard's vectors and return candidate (``low``, ``high``) local component pairs."""

    def search_shard(shard: pa.Table, queries: pa.Table) -> pa.Table:
        pairs = np.zeros((2, 0), np.int64)
        if shard.num_rows and queries.num_rows:
            shard = shard.sort_by("place")
            neighbours, offsets = flatten_list_array(shard["neighbours"])
            neighbours, offsets = (
                neighbours.reshape(-1, settings.degree),
                offsets // settings.degree,
            )
            layer_counts = np.diff(offsets)
            layers = [
                neighbours[offsets[:-1][layer_counts > level] + level]
                for level in range(layer_counts.max())
            ]
            component_ids, components = np.unique(
                shard["pocket"].to_numpy(), return_inverse=True
            )
            graph = HnswGraph(_unit_vectors(shard), layers)
            beam_width = shard["beam"][0].as_py()
            hits = _search_components(
                graph,
                components,
                _unit_vectors(queries),
                beam_width,
                threshold - _COSINE_TOLERANCE,
            )
            pairs = np.sort(
                [
                    queries["pocket"].to_numpy()[hits >> 32],
                    component_ids[hits & 0xFFFFFFFF],
                ],
                axis=0,
            )
        return pa.table(list(pairs[:, pairs[0] != pairs[1]]), ["low", "high"])

    def group_by_shard_pair(
        graph_shard_col: str, query_shard_col: str, *extra_cols: str
    ) -> GroupedData:
        replicated = nodes.withColumn(
            "peer", explode(sequence(lit(0), lit(num_shards - 1)))
        )
        task_id = col(graph_shard_col).cast("long") * num_shards + col(query_shard_col)
        num_partitions = min(
            num_shards**2, 8 * nodes.sparkSession.sparkContext.defaultParallelism
        )
        group_keys = {
            "slot": (task_id % num_partitions).cast("int"),
            "task": task_id,
            "length": col("dimensions"),
        }
        keyed = replicated.withColumns(group_keys).select(
            *group_keys, "vector", "pocket", *extra_cols
        )
        # toDF assigns new expression IDs, which Spark needs to disambiguate the two sides of the cogroup.
        return (
            keyed.toDF(*keyed.columns)
            .repartitionById(num_partitions, "slot")
            .groupBy(*group_keys)
        )

    graphs = group_by_shard_pair("shard", "peer", "place", "neighbours", "beam")
    candidates = graphs.cogroup(group_by_shard_pair("peer", "shard")).applyInArrow(
        search_shard, "low long, high long"
    )
    return candidates.union(
        nodes.filter(~col("alone")).select("pocket", "pocket")
    ).distinct()


def _verify_candidate_pairs(
    nodes: DataFrame, pairs: DataFrame, threshold: float
) -> DataFrame:
    """Verify candidate pairs by computing exact cosine similarities, one pair of tiles at a time.

    Return one row per tile pair and linked ``node``, with its number of ``links`` in that tile pair and a
    representative node (``other``) of the component those links form.
    """
    candidates = nodes.join(
        pairs.select(explode(array("low", "high")).alias("pocket")),
        "pocket",
        "left_semi",
    )
    tiles = candidates.groupBy("pocket", "tile").agg(
        collect_list(struct("node", "copies", "vector"))
    )
    left_tiles = tiles.toDF("low", "low_tile", "left")
    right_tiles = tiles.toDF("high", "high_tile", "right")
    # Enumerate tile pairs before joining in the vectors, so comparing two large components is spread across tasks.
    tile_pairs = pairs.join(left_tiles.drop("left"), "low").join(
        right_tiles.drop("right"), "high"
    )
    unique_pairs = tile_pairs.filter(
        (col("low") < col("high")) | (col("low_tile") <= col("high_tile"))
    )
    # The pairs are small in bytes but expensive to process. Without a repartition, Spark would use a single task.
    partitioned = unique_pairs.repartition(
        int(nodes.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        "low",
        "low_tile",
    )
    blocks = (
        partitioned.join(left_tiles, ["low", "low_tile"])
        .join(right_tiles, ["high", "high_tile"])
        .select("left", "right")
    )
    return blocks.mapInArrow(
        partial(_compare_tiles, threshold=threshold),
        "node long, links long, other long",
    )


def _compare_tiles(
    batches: Iterator[pa.RecordBatch], threshold: float
) -> Iterator[pa.RecordBatch]:
    def unpack(tile: pa.ListScalar) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        nodes, copies, vectors = tile.values.flatten()
        return (
            nodes.to_numpy(),
            copies.to_numpy(),
            _normalize_rows(vectors.flatten().to_numpy(), len(nodes)),
        )

    for batch in batches:
        results = [np.zeros((3, 0), np.int64)]
        for left, right in zip(batch["left"], batch["right"]):
            (left_ids, left_copies, left_vecs), (
                right_ids,
                right_copies,
                right_vecs,
            ) = unpack(left), unpack(right)
            linked = left_vecs @ right_vecs.T >= threshold
            if left_ids[0] in right_ids:
                linked &= left_ids[:, None] < right_ids
            ids = np.concatenate([left_ids, right_ids])
            link_counts = np.concatenate([linked @ right_copies, left_copies @ linked])
            rows, columns = np.nonzero(linked)
            roots = ids[label_components(len(ids), rows, columns + len(left_ids))]
            results.append(np.stack([ids, link_counts, roots])[:, link_counts > 0])
        yield pa.record_batch(list(np.hstack(results)), ["node", "links", "other"])
