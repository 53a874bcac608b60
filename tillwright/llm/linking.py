"""Cluster near duplicates into connected components without materializing every pair in a cluster."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillwright.operators.components import component_roots
from tillwright.session import materialize, release_materialized

EDGES_SCHEMA = "node long, other long"


def label_components(num_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Label each node in ``range(num_nodes)`` with the smallest node in its connected component."""
    roots = np.arange(num_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
        is_unmerged = roots[src] != roots[dst]
        src = roots[src[is_unmerged]]
        dst = roots[dst[is_unmerged]]
    return roots


def spanning_edges(src: np.ndarray, dst: np.ndarray) -> pa.RecordBatch:
    """Return a spanning forest with one edge from each non-root node to the smallest id in its component."""
    node_ids, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    roots = node_ids[
        label_components(len(node_ids), endpoints[: len(src)], endpoints[len(src) :])
    ]
    return pa.record_batch(
        {"node": node_ids[roots != node_ids], "other": roots[roots != node_ids]}
    )


def connected_components(edges: DataFrame, links_per_task: int = 500_000) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest id in its component. Root nodes have no output row.

    ``edges`` must match :data:`EDGES_SCHEMA`. Each task first contracts its edges locally, about ``links_per_task`` at
    a time. This flattens most chains, so the distributed algorithm that follows needs few iterations.
    """

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        batches = iter(batches)
        for first_batch in batches:
            buffer, num_rows = [first_batch], first_batch.num_rows
            while (
                num_rows < links_per_task and (batch := next(batches, None)) is not None
            ):
                buffer.append(batch)
                num_rows += batch.num_rows
            yield spanning_edges(
                *(column.to_numpy() for column in pa.Table.from_batches(buffer).columns)
            )

    materialized_df = materialize(edges)
    num_partitions = max(1, math.ceil(materialized_df.count() / links_per_task))
    roots_df = component_roots(
        materialized_df.coalesce(num_partitions).mapInArrow(
            contract_partition, EDGES_SCHEMA
        )
    )
    release_materialized(materialized_df)
    return roots_df
