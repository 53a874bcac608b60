"""NumPy helpers for ragged arrays, represented as a flat array of values plus segment offsets."""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + count)`` for each start and count."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of consecutive equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def chunk_by_size(sizes: np.ndarray, limit: int) -> list[slice]:
    """Split rows into contiguous chunks. Each chunk's total size, excluding its last row, is below ``limit``."""
    return [
        slice(start, end)
        for start, end in pairwise(
            run_offsets(counts_to_offsets(sizes)[:-1] // limit).tolist()
        )
    ]


def unique_counts(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values in ascending order and their counts."""
    sorted_values = np.sort(values)
    offsets = run_offsets(sorted_values)
    return sorted_values[offsets[:-1]], np.diff(offsets)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment along the last axis. Empty segments sum to 0."""
    is_nonempty = offsets[1:] > offsets[:-1]
    sums = np.zeros(
        (*values.shape[:-1], len(is_nonempty)),
        np.int64 if values.dtype == bool else values.dtype,
    )
    sums[..., is_nonempty] = np.add.reduceat(
        values, offsets[:-1][is_nonempty], axis=-1, dtype=sums.dtype
    )
    return sums


def find_sorted_indices(sorted_array: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the index of each value in an ascending array, or -1 if it is not found."""
    if not len(sorted_array):
        return np.full(len(values), -1)
    indices = np.minimum(np.searchsorted(sorted_array, values), len(sorted_array) - 1)
    return np.where(sorted_array[indices] == values, indices, -1)


def extend_hash(hashes: np.ndarray, symbols: np.ndarray) -> np.ndarray:
    """Update each sequence's 64-bit hash with one additional symbol and return the new hashes."""
    mixed = hashes * np.uint64(0x9E3779B97F4A7C15) + symbols
    mixed ^= mixed >> np.uint64(32)
    return mixed * np.uint64(0xD6E8FEB86659FD93)


def ngram_hashes(symbols: np.ndarray, n: int) -> np.ndarray:
    """Return the hash of every n-gram in ``symbols``, indexed by start position."""
    num_ngrams = max(len(symbols) - n + 1, 0)
    hashes = np.zeros(num_ngrams, np.uint64)
    for offset in range(n):
        hashes = extend_hash(hashes, symbols[offset : offset + num_ngrams])
    return hashes


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and segment offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def flatten_list_array(
    lists: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and offsets of an Arrow list array, treating null lists as empty."""
    lists = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    return lists.flatten().to_numpy(zero_copy_only=False), counts_to_offsets(
        lists.value_lengths().fill_null(0).to_numpy()
    )
