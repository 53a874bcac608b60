"""Word tokenization for Arrow batches of text, processed in chunks of a few megabytes."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8

from tillwright.llm.arrays import (
    ngram_hashes,
    counts_to_offsets,
    offsets_to_segment_ids,
    chunk_by_size,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Vectorized code needs tens of bytes of memory per byte of text, so limit chunks to this size or a single longer text.
CHUNK_BYTES = 2 << 20
_ROW_OVERHEAD_BYTES = 64


def sanitize_text(name: str = "text") -> Column:
    """Return a text column with nulls converted to empty strings and invalid UTF-8 replaced."""
    return make_valid_utf8(coalesce(col(name).cast("string"), lit("")))


def _chunk_slices(texts: pa.Array) -> list[slice]:
    return chunk_by_size(
        pc.binary_length(texts).to_numpy() + _ROW_OVERHEAD_BYTES, CHUNK_BYTES
    )


def iter_chunks(
    batches: Iterable[pa.RecordBatch], column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into chunks of about :data:`CHUNK_BYTES` of text."""
    for batch in batches:
        for chunk_slice in _chunk_slices(batch[column]):
            yield batch[chunk_slice]


def text_udf(func: Callable[..., pa.Array], return_type: str) -> Callable[..., Column]:
    """Create an Arrow UDF that applies ``func`` in chunks. The first column must come from :func:`sanitize_text`."""

    def evaluate(*columns: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                func(*(column[chunk_slice] for column in columns))
                for chunk_slice in _chunk_slices(columns[0])
            ]
        )

    return arrow_udf(evaluate, return_type)


def flatten_characters(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the characters of all strings as one flat array, along with each string's offset."""
    joined = "".join(strings.to_numpy(zero_copy_only=False))
    return np.frombuffer(joined.encode("utf-32-le"), "<U1"), counts_to_offsets(
        pc.utf8_length(strings).to_numpy()
    )


@dataclass(frozen=True)
class TokenizedTexts:
    """Dictionary-encoded words: ``codes`` index into ``vocabulary``, and text ``i`` starts at ``offsets[i]``.

    Values that depend only on the word itself are computed once per vocabulary entry.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, separator: str | None = None) -> TokenizedTexts:
        """Tokenize on ``separator`` (ASCII whitespace by default), dropping empty tokens."""
        tokens = (
            pc.split_pattern(texts, separator)
            if separator
            else pc.ascii_split_whitespace(texts)
        )
        encoded = tokens.flatten().dictionary_encode()
        offsets = counts_to_offsets(tokens.value_lengths().to_numpy())
        return cls(encoded.dictionary, encoded.indices.to_numpy(), offsets).respelled(
            encoded.dictionary
        )

    def respelled(self, vocabulary: pa.Array) -> TokenizedTexts:
        """Return a copy that uses ``vocabulary``, dropping words whose new entry is empty."""
        return TokenizedTexts(vocabulary, self.codes, self.offsets).only(
            pc.binary_length(vocabulary).to_numpy() > 0
        )

    def only(self, vocabulary_mask: np.ndarray) -> TokenizedTexts:
        """Filter to the words whose entry in ``vocabulary_mask`` is true."""
        if vocabulary_mask.all():
            return self
        positions = np.flatnonzero(vocabulary_mask[self.codes])
        return TokenizedTexts(
            self.vocabulary,
            self.codes[positions],
            np.searchsorted(positions, self.offsets),
        )

    def folded(self) -> TokenizedTexts:
        """Normalize words to lowercase, keeping only Unicode letters, marks and numbers."""
        return self.respelled(
            pc.replace_substring_regex(
                pc.utf8_lower(self.vocabulary), r"[^\pL\pM\pN]+", ""
            )
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word that is deterministic across tasks."""
        vocabulary_bytes = self.vocabulary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocabulary_bytes),
            np.uint64,
            len(vocabulary_bytes),
        )[self.codes]

    def grams(self, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the hash, text index and position in ``codes`` of each n-gram of ``length`` words within a text."""
        text_indices = offsets_to_segment_ids(self.offsets)
        positions = np.flatnonzero(
            np.arange(len(text_indices)) + length <= self.offsets[1:][text_indices]
        )
        return (
            ngram_hashes(self.hashes(), length)[positions],
            text_indices[positions],
            positions,
        )
