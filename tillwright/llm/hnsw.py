"""Hierarchical navigable small world (HNSW) index over one shard of unit vectors.

This follows Malkov and Yashunin, "Efficient and Robust Approximate Nearest Neighbor Search Using Hierarchical
Navigable Small World Graphs" (2018), but batches searches and inserts so that they can be vectorized with NumPy.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from tillwright.llm.arrays import offsets_to_segment_ids, run_offsets

# Each layer has this many times fewer nodes than the one below.
LAYER_SIZE_RATIO = 16
_UPPER_LAYER_BEAM_WIDTH = 2
_INSERT_BATCH_SIZE = 512
_WORKING_BYTES = 16 << 20

# A beam entry packs the distance bits, node index and expanded flag into one int64. This value marks an empty entry.
_EMPTY_SENTINEL = np.iinfo(np.int64).max


@dataclass(frozen=True)
class HnswGraph:
    """HNSW graph in which layer ``i`` holds adjacency lists, padded with -1, for the first ``len(layers[i])`` nodes."""

    vectors: np.ndarray
    layers: list[np.ndarray]

    @classmethod
    def build(cls, vectors: np.ndarray, degree: int, beam_width: int) -> HnswGraph:
        """Build the graph. ``vectors`` must be in random order, so that every prefix is a random sample."""
        sizes = [len(vectors)]
        while sizes[-1] > LAYER_SIZE_RATIO:
            sizes.append(sizes[-1] // LAYER_SIZE_RATIO)
        graph = cls(vectors, [np.full((size, degree), -1, np.int32) for size in sizes])
        start = 1
        while start < len(vectors):
            top_layer = sum(size > start for size in sizes) - 1
            end = min(
                2 * start,
                start + _INSERT_BATCH_SIZE,
                start + graph._batch_rows(beam_width),
                sizes[top_layer],
            )
            graph._insert(np.arange(start, end), top_layer, beam_width)
            start = end
        return graph

    def search(
        self, queries: np.ndarray, beam_width: int, min_cosine: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the query and node indices of the final beam entries with a cosine of at least ``min_cosine``."""
        matches = [np.zeros((2, 0), np.int64)]
        batch_size = self._batch_rows(beam_width)
        for start in range(0, len(queries), batch_size):
            batch = queries[start : start + batch_size]
            nodes, cosines = self._search_layer(
                0, batch, self._descend(batch, 0), beam_width
            )
            rows, positions = np.nonzero(cosines >= min_cosine)
            matches.append(np.stack([rows + start, nodes[rows, positions]]))
        return tuple(np.hstack(matches))

    def _batch_rows(self, beam_width: int) -> int:
        """Return the number of queries that fit in working memory.

        Each query needs a visited flag per node, the vectors of one node's neighbours, and its beam.
        """
        num_nodes, dimensions = self.vectors.shape
        return max(
            1,
            _WORKING_BYTES
            // (num_nodes + 4 * dimensions * self.layers[0].shape[1] + 32 * beam_width),
        )

    def _cosines(self, queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        return (self.vectors.take(nodes, axis=0) @ queries[:, :, None])[:, :, 0]

    def _descend(self, queries: np.ndarray, layer: int) -> np.ndarray:
        """Find each query's entry point into ``layer`` by searching the layers above it."""
        entry_points = np.zeros(len(queries), np.int64)
        for upper_layer in range(len(self.layers) - 1, layer, -1):
            entry_points = self._search_layer(
                upper_layer, queries, entry_points, _UPPER_LAYER_BEAM_WIDTH
            )[0][:, 0]
        return entry_points

    def _search_layer(
        self, layer: int, queries: np.ndarray, entry_points: np.ndarray, beam_width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run beam search until every entry is expanded; return each beam's nodes and cosines, nearest first."""
        neighbours = self.layers[layer]
        visited = np.zeros((len(queries), len(neighbours) + 1), bool)
        visited[:, -1] = True
        beams = np.full((len(queries), beam_width), _EMPTY_SENTINEL)
        active = np.arange(len(queries))
        frontier = entry_points[:, None]
        while len(active):
            distances = (
                (2 - self._cosines(queries[active], frontier))
                .view(np.int32)
                .astype(np.int64)
            )
            candidates = np.where(
                visited[active[:, None], frontier],
                _EMPTY_SENTINEL,
                distances << 32 | frontier << 1,
            )
            visited[active[:, None], frontier] = True
            merged = np.sort(np.hstack([beams[active], candidates]), axis=1)[
                :, :beam_width
            ]
            rows = np.arange(len(active))
            best_idx = (merged & 1).argmin(axis=1)
            selected = merged[rows, best_idx]
            merged[rows, best_idx] |= 1
            beams[active] = merged
            is_unexpanded = selected & 1 == 0
            active = active[is_unexpanded]
            frontier = neighbours[(selected[is_unexpanded] & 0xFFFFFFFF) >> 1]
        is_empty = beams == _EMPTY_SENTINEL
        cosines = 2 - np.where(
            is_empty, np.inf, (beams >> 32).astype(np.int32).view(np.float32)
        )
        return np.where(is_empty, -1, (beams & 0xFFFFFFFF) >> 1), cosines

    def _insert(self, nodes: np.ndarray, top_layer: int, beam_width: int) -> None:
        """Insert a batch of nodes into layers ``top_layer`` down to 0.

        The new nodes are not yet reachable by search, so they are compared with each other directly.
        """
        queries = self.vectors[nodes]
        batch_cosines = queries @ queries.T
        batch_cosines[np.triu_indices(len(nodes))] = -np.inf
        entry_points = self._descend(queries, top_layer)
        for layer in range(top_layer, -1, -1):
            beam_nodes, cosines = self._search_layer(
                layer, queries, entry_points, beam_width
            )
            entry_points = beam_nodes[:, 0]
            candidates = np.hstack(
                [beam_nodes, np.where(batch_cosines > -np.inf, nodes, -1)]
            )
            top_k = np.argpartition(
                -np.hstack([cosines, batch_cosines]), beam_width - 1, axis=1
            )[:, :beam_width]
            selected = self._diverse(
                nodes,
                np.take_along_axis(candidates, top_k, 1),
                self.layers[layer].shape[1] // 2,
            )
            self.layers[layer][nodes, : selected.shape[1]] = selected
            self._link_back(
                self.layers[layer],
                np.repeat(nodes, selected.shape[1]),
                selected.ravel(),
            )

    def _link_back(
        self, neighbours: np.ndarray, sources: np.ndarray, targets: np.ndarray
    ) -> None:
        """Add reverse edges from targets to sources, pruning oversized adjacency lists with the diversity heuristic."""
        order = np.argsort(targets, kind="stable")[np.count_nonzero(targets < 0) :]
        offsets = run_offsets(targets[order])
        degree = neighbours.shape[1]
        unique_targets = targets[order[offsets[:-1]]]
        rows = offsets_to_segment_ids(offsets)
        positions = (
            (neighbours[unique_targets] >= 0).sum(axis=1)[rows]
            + np.arange(len(order))
            - offsets[rows]
        )
        padded = np.hstack(
            [
                neighbours[unique_targets],
                np.full((len(unique_targets), degree // 2), -1),
            ]
        )
        in_bounds = positions < padded.shape[1]
        padded[rows[in_bounds], positions[in_bounds]] = sources[order[in_bounds]]
        overflow_rows = np.flatnonzero(padded[:, degree] >= 0)
        for start in range(0, len(overflow_rows), _INSERT_BATCH_SIZE):
            batch = overflow_rows[start : start + _INSERT_BATCH_SIZE]
            padded[batch, :degree] = self._diverse(
                unique_targets[batch], padded[batch], degree
            )
        neighbours[unique_targets] = padded[:, :degree]

    def _diverse(
        self, nodes: np.ndarray, candidates: np.ndarray, max_neighbours: int
    ) -> np.ndarray:
        """Select up to ``max_neighbours`` candidates per node using the HNSW diversity heuristic.

        Prefer candidates that are closer to the node than to any already selected, then fill up with the nearest.
        """
        cosines = np.where(
            candidates >= 0, self._cosines(self.vectors[nodes], candidates), -np.inf
        )
        order = np.argsort(-cosines, axis=1)
        candidates = np.take_along_axis(candidates, order, 1)
        cosines = np.take_along_axis(cosines, order, 1)
        vectors = self.vectors.take(candidates, axis=0)
        dominates = vectors @ vectors.transpose(0, 2, 1) > cosines[:, None, :]
        pruned = candidates < 0
        for i in range(candidates.shape[1] - 1):
            pruned[:, i + 1 :] |= dominates[:, i, i + 1 :] & ~pruned[:, i, None]
        return np.take_along_axis(
            candidates, np.argsort(pruned, axis=1, kind="stable")[:, :max_neighbours], 1
        )
