"""Document quality scoring with a factorisation machine (Rendle, "Factorization Machines", 2010).

Each document is a sparse vector ``x`` of hashed words, text statistics and hashed metadata. Each feature has a
weight ``w`` and a latent vector ``v``, and pairwise interactions are the dot products of the latent vectors::

    logit = bias + sum_i w_i x_i + (|sum_i v_i x_i|^2 - sum_i |v_i|^2 x_i^2) / 2

The last term equals the sum over all pairs, but takes time linear in the number of non-zero features. Features are
computed on the executors, training uses a bounded sample, and scoring is a single pass without a shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    lit,
    log2,
    pmod,
    rint,
    signum,
    size,
    xxhash64,
)
from pyspark.sql.types import NumericType

from tillwright.llm.arrays import (
    to_list_array,
    flatten_list_array,
    counts_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    segment_sums,
    unique_counts,
)
from tillwright.llm.frames import collect_within_budget, sample_by_hash
from tillwright.llm.words import (
    TokenizedTexts,
    flatten_characters,
    sanitize_text,
    text_udf,
)

# Feature index layout: word buckets, then metadata buckets, then NUM_LEVELS levels for each text statistic.
WORD_BITS = 16
METADATA_BUCKETS = 1 << 10
NUM_STATISTICS = 14
NUM_LEVELS = 13
_METADATA_OFFSET = 1 << WORD_BITS
_LEVEL_OFFSET = _METADATA_OFFSET + METADATA_BUCKETS
NUM_FEATURES = _LEVEL_OFFSET + NUM_STATISTICS * NUM_LEVELS

_BATCH_ROWS = 128
_MIN_STEPS = 200


@dataclass(frozen=True)
class SparseRows:
    """Feature vectors in CSR format; the ``features`` and ``values`` of row ``i`` start at ``offsets[i]``."""

    features: np.ndarray
    values: np.ndarray
    offsets: np.ndarray

    def take(self, row_indices: np.ndarray) -> SparseRows:
        """Return the rows at the given indices, in that order."""
        counts = np.diff(self.offsets)[row_indices]
        entry_indices = concat_ranges(self.offsets[row_indices], counts)
        return SparseRows(
            self.features[entry_indices],
            self.values[entry_indices],
            counts_to_offsets(counts),
        )


@dataclass
class FactorisationMachine:
    """A fitted, fixed-size model. ``factors`` has one column per feature; ``metadata`` names the metadata columns."""

    bias: float
    weights: np.ndarray
    factors: np.ndarray
    metadata: tuple[str, ...] = ()

    def forward(self, rows: SparseRows) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each row's probability of label 1, plus the terms ``v_i x_i`` and their sums for the gradients."""
        terms = self.factors.take(rows.features, axis=1) * rows.values
        term_sums = segment_sums(terms, rows.offsets)
        per_feature = (
            self.weights[rows.features] * rows.values
            - np.einsum("fi,fi->i", terms, terms) / 2
        )
        logits = (
            self.bias
            + segment_sums(per_feature, rows.offsets)
            + np.square(term_sums, dtype=np.float64).sum(axis=0) / 2
        )
        return (1 + np.tanh(logits / 2)) / 2, terms, term_sums


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    metadata: Sequence[str] = (),
    *,
    rank: int = 8,
    epochs: int = 3,
    learning_rate: float = 0.15,
    l2_penalty: float = 2e-4,
    max_examples: int = 16_000,
    max_entries: int = 5_000_000,
    seed: int = 0,
) -> FactorisationMachine:
    """Fit a model on ``labels`` (``doc_id``, ``label`` 0 or 1) and the text and ``metadata`` columns of ``docs``.

    Training uses a random sample of at most ``max_examples`` labelled documents, or fewer if their total feature count
    exceeds ``max_entries``. Null ids and labels are ignored, multiple labels for one document are averaged, and
    duplicate documents count as separate examples. With no examples, the model scores every document 0.5.
    """
    avg_labels = (
        labels.filter(col("label").isNotNull())
        .groupBy("doc_id")
        .agg(avg("label").alias("label"))
    )
    sampled_labels = sample_by_hash(
        avg_labels.join(docs.select("doc_id"), "doc_id", "left_semi"),
        "doc_id",
        max_examples,
        seed,
    )
    inputs = docs.select(
        "doc_id",
        sanitize_text().alias("text"),
        _metadata_buckets(docs, metadata).alias("metadata"),
    )
    vector = text_udf(_feature_column, "features array<int>, values array<float>")(
        "text", "metadata"
    )
    examples = inputs.join(broadcast(sampled_labels), "doc_id").select(
        "doc_id", "label", vector.alias("x")
    )
    sample = collect_within_budget(
        examples.select("doc_id", "label", "x.*"),
        "doc_id",
        size("features"),
        max_entries,
    )

    zeros = np.zeros((rank + 1, NUM_FEATURES), np.float32)
    model = FactorisationMachine(0.0, zeros[0], zeros[1:], tuple(metadata))
    if sample.num_rows:
        rows = SparseRows(
            flatten_list_array(sample["features"])[0],
            *flatten_list_array(sample["values"]),
        )
        _descend(
            model,
            rows,
            sample["label"].to_numpy(),
            epochs,
            learning_rate,
            l2_penalty,
            seed,
        )
    return model


def score_quality(
    docs: DataFrame, model: FactorisationMachine, threshold: float = 0.5
) -> DataFrame:
    """Add ``score`` (the probability of label 1) and ``predicted`` (1 if ``score >= threshold``, else 0).

    Each row is scored on its full text, so duplicate rows get the same score and empty input gives empty output. Null
    text is treated as empty and null metadata as a distinct value. Existing ``score`` and ``predicted`` columns are
    overwritten; all others are preserved.
    """

    def score_batch(texts: pa.Array, metadata: pa.Array) -> pa.Array:
        return pa.array(model.forward(document_features(texts, metadata))[0])

    scored = docs.withColumn(
        "score",
        text_udf(score_batch, "double")(
            sanitize_text(), _metadata_buckets(docs, model.metadata)
        ),
    )
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def _metadata_buckets(docs: DataFrame, columns: Sequence[str]) -> Column:
    """Hash each column to a bucket: numeric columns by order of magnitude, all others by value."""

    def hash_to_bucket(name: str) -> Column:
        value = col(name)
        if isinstance(docs.schema[name].dataType, NumericType):
            value = signum(value) * rint(log2(F.abs(value.cast("double")) + 1))
        return pmod(xxhash64(lit(name), value), lit(METADATA_BUCKETS))

    return array(*map(hash_to_bucket, columns)).cast("array<int>")


def document_features(texts: pa.Array, metadata: pa.Array) -> SparseRows:
    """Build a feature vector from each text and its list of metadata buckets. Word features have unit L2 norm."""
    words = TokenizedTexts.of(texts)
    hashes = words.respelled(pc.utf8_lower(words.vocabulary)).hashes()
    keys, term_counts = unique_counts(
        offsets_to_segment_ids(words.offsets) << WORD_BITS
        | (hashes >> np.uint64(64 - WORD_BITS)).astype(int)
    )
    word_row_ids = keys >> WORD_BITS

    # Interpolate each statistic between its two nearest levels, so the model learns a piecewise linear response to it.
    level = np.sqrt(np.clip(_text_statistics(texts, words), 0, 1)) * (NUM_LEVELS - 1)
    lower = np.minimum(level.astype(int), NUM_LEVELS - 2)
    level_indices = _LEVEL_OFFSET + np.arange(NUM_STATISTICS) * NUM_LEVELS + lower
    metadata_indices = _METADATA_OFFSET + flatten_list_array(metadata)[0].reshape(
        len(texts), -1
    )
    field_indices = np.hstack([level_indices, level_indices + 1, metadata_indices])
    field_values = np.hstack(
        [1 - (level - lower), level - lower, np.ones(metadata_indices.shape)]
    )

    row_ids = np.concatenate(
        [word_row_ids, np.repeat(np.arange(len(texts)), field_indices.shape[1])]
    )
    features = np.concatenate(
        [keys & (_METADATA_OFFSET - 1), field_indices.ravel()]
    ).astype(np.int32)
    values = np.concatenate(
        [np.sqrt(term_counts / words.counts[word_row_ids]), field_values.ravel()]
    )
    order = np.argsort(row_ids, kind="stable")
    return SparseRows(
        features[order],
        values[order].astype(np.float32),
        counts_to_offsets(np.bincount(row_ids)),
    )


def _feature_column(texts: pa.Array, metadata: pa.Array) -> pa.Array:
    rows = document_features(texts, metadata)
    list_arrays = [
        to_list_array(rows.features, rows.offsets),
        to_list_array(rows.values, rows.offsets),
    ]
    return pa.StructArray.from_arrays(list_arrays, ["features", "values"])


def _text_statistics(texts: pa.Array, words: TokenizedTexts) -> np.ndarray:
    """Compute a row of :data:`NUM_STATISTICS` statistics per text, each scaled to roughly [0, 1]."""
    chars, char_offsets = flatten_characters(words.vocabulary)
    lengths = np.diff(char_offsets)
    alpha_counts, upper_counts, digit_counts = (
        segment_sums(predicate(chars), char_offsets)
        for predicate in (np.strings.isalpha, np.strings.isupper, np.strings.isdigit)
    )
    lines = TokenizedTexts.of(texts, "\n")

    def mean_per_word(metric: np.ndarray) -> np.ndarray:
        return segment_sums(metric[words.codes], words.offsets) / np.maximum(
            words.counts, 1
        )

    mean_word_length = np.maximum(mean_per_word(lengths), 1)
    trigrams, trigram_row_ids, _ = words.grams(3)
    return np.column_stack(
        [
            np.square(np.log1p(words.counts) / 12),
            np.square(np.log1p(words.counts / np.maximum(lines.counts, 1)) / 10),
            mean_word_length / 20,
            mean_per_word(upper_counts) / mean_word_length,
            mean_per_word(digit_counts) / mean_word_length,
            mean_per_word(lengths - alpha_counts - digit_counts) / mean_word_length,
            mean_per_word(alpha_counts == 0),
            mean_per_word(upper_counts > 0),
            mean_per_word(lengths <= 3),
            mean_per_word(lengths >= 20),
            mean_per_word(
                np.isin(chars[char_offsets[1:] - 1], list(".!?"))
                if len(chars)
                else lengths
            ),
            _repetition_ratio(
                words.codes, offsets_to_segment_ids(words.offsets), len(texts)
            ),
            _repetition_ratio(trigrams >> np.uint64(32), trigram_row_ids, len(texts)),
            _repetition_ratio(
                lines.codes, offsets_to_segment_ids(lines.offsets), len(texts)
            ),
        ]
    )


def _repetition_ratio(
    symbols: np.ndarray, row_ids: np.ndarray, num_rows: int
) -> np.ndarray:
    """Return the fraction of each row's 32-bit symbols that duplicate an earlier symbol in that row."""
    keys, counts = unique_counts(row_ids << 32 | symbols.astype(np.int64))
    return np.bincount(keys >> 32, counts - 1, num_rows) / np.maximum(
        np.bincount(row_ids, minlength=num_rows), 1
    )


def _descend(
    model: FactorisationMachine,
    rows: SparseRows,
    labels: np.ndarray,
    epochs: int,
    learning_rate: float,
    l2_penalty: float,
    seed: int,
) -> None:
    """Train ``model`` in place, minimising L2-regularised logistic loss with AdaGrad over random mini-batches."""
    rng = np.random.default_rng(seed)
    model.bias = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    active_features = np.flatnonzero(np.bincount(rows.features))
    model.factors[:, active_features] = rng.normal(
        0, 0.02, (len(model.factors), len(active_features))
    )
    params = [model.weights, *model.factors]
    grad_sq_sums = np.full((len(params), NUM_FEATURES), 1e-3, np.float32)

    for _ in range(max(_MIN_STEPS, epochs * len(labels) // _BATCH_ROWS)):
        batch_indices = rng.choice(
            len(labels), min(_BATCH_ROWS, len(labels)), replace=False
        )
        batch = rows.take(batch_indices)
        probabilities, terms, term_sums = model.forward(batch)
        errors = (probabilities - labels[batch_indices]) / len(batch_indices)
        row_ids = offsets_to_segment_ids(batch.offsets)
        linear_grads = errors[row_ids] * batch.values
        model.bias -= learning_rate * float(errors.sum())
        for param, grad_sq_sum, entry_grads in zip(
            params,
            grad_sq_sums,
            [linear_grads, *(linear_grads * (term_sums[:, row_ids] - terms))],
        ):
            gradient = (
                np.bincount(batch.features, entry_grads, NUM_FEATURES).astype(
                    np.float32
                )
                + l2_penalty * param
            )
            grad_sq_sum += np.square(gradient)
            param -= learning_rate * gradient / np.sqrt(grad_sq_sum)
