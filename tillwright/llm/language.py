"""Language identification with support for multilingual documents.

Each language is modelled as a distribution over hashed character n-grams, estimated from all labelled documents. A
document is modelled as a mixture in which each word comes from one language. Expectation-maximisation (EM) estimates
the mixture weights, and a language is added to the document's set only if it improves the log-likelihood by more than
a penalty that grows with the logarithm of the document length. See Lui, Lau and Baldwin, "Automatic Detection and
Language Identification of Multilingual Documents" (2014).
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tillwright.llm.arrays import (
    to_list_array,
    ngram_hashes,
    counts_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    segment_sums,
    unique_counts,
)
from tillwright.llm.frames import with_struct_fields
from tillwright.llm.words import (
    TokenizedTexts,
    flatten_characters,
    iter_chunks,
    sanitize_text,
    text_udf,
)

UNDETERMINED = "und"
NGRAM_LENGTHS = (1, 2, 3, 4)
BUCKET_BITS = 17
# Together with the bucket count, this caps the model at 128 MB regardless of corpus size.
MAX_LANGUAGES = 256

# Names and loanwords occur in every language, so smooth each distribution towards the mean of all languages and cap
# a word's log-likelihood ratio between any two languages (in nats).
_SMOOTHING_WEIGHT = 0.01
_MAX_EVIDENCE = 9.0
_MAX_ITERATIONS = 50
_CONVERGENCE_TOLERANCE_NATS = 0.05
_RESULT_SCHEMA = "lang_pred string, score double, languages array<struct<lang: string, share: double>>"


@dataclass(frozen=True)
class LanguageModel:
    """N-gram bucket log-probabilities per language, most common language first. Buckets unseen in training hold 0."""

    languages: tuple[str, ...]
    log_probabilities: np.ndarray


def fit_language_model(docs: DataFrame) -> LanguageModel:
    """Fit a model from the n-gram counts of each full ``text``, grouped by ``lang``.

    Rows with a null language or no letters are ignored. Duplicate rows are counted every time they occur.
    Raises ``ValueError`` if there are more than :data:`MAX_LANGUAGES` distinct labels.
    """
    labelled_df = docs.filter(col("lang").isNotNull()).select(
        col("lang").cast("string"), sanitize_text().alias("text")
    )
    if labelled_df.select("lang").distinct().count() > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} different values")
    partial_counts_df = labelled_df.mapInArrow(
        _count_ngrams, "lang string, bucket long, grams double"
    )
    totals = (
        partial_counts_df.groupBy("lang", "bucket")
        .agg(F.sum("grams").alias("grams"))
        .toArrow()
    )

    encoded_langs = totals["lang"].combine_chunks().dictionary_encode()
    counts = np.zeros((len(encoded_langs.dictionary), 1 << BUCKET_BITS))
    counts[encoded_langs.indices.to_numpy(), totals["bucket"].to_numpy()] = totals[
        "grams"
    ].to_numpy()
    languages = encoded_langs.dictionary.to_pylist()
    lang_totals = counts.sum(axis=1)
    order = sorted(
        range(len(languages)), key=lambda row: (-lang_totals[row], languages[row])
    )
    probs = counts[order] / lang_totals[order, None]
    smoothed = (1 - _SMOOTHING_WEIGHT) * probs + _SMOOTHING_WEIGHT * probs.sum(
        axis=0
    ) / max(len(order), 1)
    log_probs = np.log(smoothed, out=np.zeros_like(smoothed), where=smoothed > 0)
    return LanguageModel(
        tuple(languages[row] for row in order), log_probs.astype(np.float32)
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, penalty: float = 3.0
) -> DataFrame:
    """Add ``languages``, ``lang_pred`` and ``score`` columns, computed from each document's full text.

    ``languages`` lists the detected languages by descending share of words. Each additional language must improve
    the log-likelihood by ``penalty`` times the logarithm of the word count. ``lang_pred`` is the top language, with
    ties broken in favour of the more common one. ``score``, from 0 to 1, is that language's share, reduced when an
    unselected language fits equally well or the words are in an unknown script.

    Null texts and texts with no letters get ``und``, 0 and an empty list, as does every text if the model has no
    languages. Rows are scored independently, so duplicates get the same result and empty input gives empty output.
    Existing columns with these three names are overwritten; all others are preserved.
    """
    return with_struct_fields(docs, _language_id_column(model, penalty))


def filter_by_language_score(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.25,
    penalty: float = 3.0,
    min_fit: float = 0.6,
) -> DataFrame:
    """Return the rows, unchanged, whose :func:`identify_languages` score is positive and at least ``min_score``.

    The score only compares languages with each other, so even gibberish has a best match. A text must therefore also
    have a mean word fit of at least ``min_fit``, using the best detected language for each word. A fit of 1 is typical
    of text in that language, and 0 is no better than chance. If the model has no languages, texts cannot be scored and
    only those with no letters are dropped.
    """
    if not model.languages:
        return docs.filter(sanitize_text().rlike(r"\p{L}"))
    return docs.filter(
        _language_id_column(model, penalty, min_fit)["score"]
        >= max(min_score, np.finfo(float).tiny.item())
    )


def _language_id_column(
    model: LanguageModel, penalty: float, min_fit: float = 0.0
) -> Column:
    return text_udf(
        lambda texts: _identify_batch(texts, model, penalty, min_fit), _RESULT_SCHEMA
    )(sanitize_text())


def _extract_char_ngrams(
    texts: pa.Array,
) -> tuple[TokenizedTexts, np.ndarray, np.ndarray]:
    """Return the words that contain a letter, plus the vocabulary index and hash bucket of each of their n-grams.

    Words are lowercased and padded with a space on each side. Non-letter characters are treated as spaces.
    """
    words = TokenizedTexts.of(texts)
    space, separator = (pa.scalar(text, words.vocabulary.type) for text in (" ", ""))
    chars, char_offsets = flatten_characters(
        pc.binary_join_element_wise(
            space, pc.utf8_lower(words.vocabulary), space, separator
        )
    )
    is_letter = np.strings.isalpha(chars)
    code_points = np.where(is_letter, chars.view(np.uint32), ord(" ")).astype(np.uint64)
    char_vocab_ids = offsets_to_segment_ids(char_offsets)
    letters_before = counts_to_offsets(is_letter)
    vocab_ids, buckets = [], []
    for length in NGRAM_LENGTHS:
        hashes = ngram_hashes(code_points, length)
        start_vocab_ids = char_vocab_ids[: len(hashes)]
        is_valid = (start_vocab_ids == char_vocab_ids[length - 1 :]) & (
            letters_before[length:] > letters_before[: len(hashes)]
        )
        vocab_ids.append(start_vocab_ids[is_valid])
        buckets.append((hashes[is_valid] >> np.uint64(64 - BUCKET_BITS)).view(np.int64))
    return (
        words.only(np.diff(letters_before[char_offsets]) > 0),
        np.concatenate(vocab_ids),
        np.concatenate(buckets),
    )


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Aggregate a partition's n-gram counts into one row per language and bucket."""
    totals = defaultdict(lambda: np.zeros(1 << BUCKET_BITS))
    for chunk in iter_chunks(batches):
        for lang in chunk["lang"].unique():
            words, vocab_ids, buckets = _extract_char_ngrams(
                chunk["text"].filter(pc.equal(chunk["lang"], lang))
            )
            word_counts = np.bincount(words.codes, minlength=len(words.vocabulary))
            totals[lang.as_py()] += np.bincount(
                buckets, word_counts[vocab_ids], 1 << BUCKET_BITS
            )
    for lang, counts in totals.items():
        seen_buckets = np.flatnonzero(counts)
        yield pa.record_batch(
            {
                "lang": pa.repeat(lang, len(seen_buckets)),
                "bucket": seen_buckets,
                "grams": counts[seen_buckets],
            }
        )


@dataclass(frozen=True)
class WordLikelihoods:
    """Likelihoods (one row per language) and term frequencies of the distinct words in each document of a batch."""

    likelihoods: np.ndarray
    repeats: np.ndarray
    offsets: np.ndarray

    def of(self, doc_indices: np.ndarray) -> WordLikelihoods:
        """Return the subset for the given documents."""
        counts = np.diff(self.offsets)[doc_indices]
        word_indices = concat_ranges(self.offsets[doc_indices], counts)
        return WordLikelihoods(
            self.likelihoods.take(word_indices, axis=1),
            self.repeats[word_indices],
            counts_to_offsets(counts),
        )


def fit_mixtures(
    words: WordLikelihoods, initial_shares: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run EM on all documents (columns) at once and return their mixture weights and log-likelihoods.

    A weight initialised to 0 stays at 0. Convergence is checked separately for each document.
    """
    shares = (initial_shares / initial_shares.sum(axis=0)).astype(np.float32)
    log_liks = np.full(shares.shape[1], -np.inf)
    active_docs = np.arange(len(log_liks))
    for _ in range(_MAX_ITERATIONS):
        joint = words.likelihoods * np.repeat(
            shares[:, active_docs], np.diff(words.offsets), axis=1
        )
        marginal = joint.sum(axis=0)
        expected_counts = segment_sums(
            joint * (words.repeats / marginal), words.offsets
        )
        shares[:, active_docs] = expected_counts / expected_counts.sum(axis=0)
        new_log_liks = segment_sums(words.repeats * np.log(marginal), words.offsets)
        unconverged = np.flatnonzero(
            new_log_liks - log_liks[active_docs] > _CONVERGENCE_TOLERANCE_NATS
        )
        log_liks[active_docs] = new_log_liks
        if not len(unconverged):
            break
        if len(unconverged) < len(active_docs):
            active_docs = active_docs[unconverged]
            words = words.of(unconverged)
    return shares, log_liks


def select_languages(
    words: WordLikelihoods, monolingual_log_liks: np.ndarray, penalties: np.ndarray
) -> np.ndarray:
    """Return the mixture weights of each document's best language set, by penalised log-likelihood.

    ``penalties`` is subtracted once per additional language, and ``monolingual_log_liks`` holds the single-language
    log-likelihoods. Larger sets add languages by descending weight in the full mixture. The full mixture's likelihood
    is an upper bound, so a set is fitted only for documents where it could still improve on the best score.
    """
    shares = (
        np.arange(len(monolingual_log_liks))[:, None]
        == monolingual_log_liks.argmax(axis=0)
    ).astype(np.float32)
    best_scores = monolingual_log_liks.max(axis=0)
    full_shares, upper_bounds = fit_mixtures(
        words, shares + 0.05 / len(monolingual_log_liks)
    )
    ranks = np.argsort(np.argsort(-full_shares, axis=0, kind="stable"), axis=0)
    for set_size in range(2, len(monolingual_log_liks) + 1):
        candidates = np.flatnonzero(
            upper_bounds - (set_size - 1) * penalties > best_scores
        )
        if not len(candidates):
            break
        new_shares, log_liks = fit_mixtures(
            words.of(candidates),
            np.where(ranks < set_size, full_shares, 0)[:, candidates],
        )
        scores = log_liks - (set_size - 1) * penalties[candidates]
        improved = scores > best_scores[candidates]
        shares[:, candidates[improved]], best_scores[candidates[improved]] = (
            new_shares[:, improved],
            scores[improved],
        )
    return shares


def _word_fit_scores(
    model: LanguageModel, vocab_ids: np.ndarray, buckets: np.ndarray, vocab_size: int
) -> np.ndarray:
    """Return a fit score for each language and vocabulary entry.

    The score is the mean n-gram log-likelihood ratio against a uniform baseline, normalised by the language's expected
    value. Unseen n-grams and those below the baseline score 0, so an identifier or name costs at most one word.
    """
    ngram_counts = np.maximum(np.bincount(vocab_ids, minlength=vocab_size), 1)
    fit_scores = []
    for log_probs in model.log_probabilities:
        log_ratios = np.where(
            log_probs < 0, np.maximum(log_probs + BUCKET_BITS * np.log(2), 0), 0
        )
        fit_scores.append(
            np.bincount(vocab_ids, log_ratios[buckets], vocab_size)
            / ngram_counts
            / (np.exp(log_probs) * log_ratios).sum()
        )
    return np.array(fit_scores, np.float32)


def _identify_batch(
    texts: pa.Array, model: LanguageModel, penalty: float, min_fit: float
) -> pa.Array:
    words, vocab_ids, buckets = _extract_char_ngrams(texts)
    shares = np.zeros((len(model.languages), len(texts)))
    scores = np.zeros(len(texts))
    nonempty_docs = np.flatnonzero(words.counts)
    if model.languages and len(nonempty_docs):
        # Each letter appears in n-grams of every length, so divide by the number of lengths to avoid overcounting.
        log_liks = np.stack(
            [
                np.bincount(vocab_ids, row[buckets], len(words.vocabulary))
                for row in model.log_probabilities
            ]
        )
        log_ratios = np.maximum(
            (log_liks - log_liks.max(axis=0)) / len(NGRAM_LENGTHS), -_MAX_EVIDENCE
        ).astype(np.float32)
        doc_word_keys, term_freqs = unique_counts(
            offsets_to_segment_ids(words.offsets) << 32 | words.codes
        )
        codes = doc_word_keys & 0xFFFFFFFF
        term_freqs = term_freqs.astype(np.float32)
        offsets = counts_to_offsets(np.bincount(doc_word_keys >> 32)[nonempty_docs])

        monolingual_log_liks = segment_sums(
            log_ratios.take(codes, axis=1) * term_freqs, offsets
        )
        word_likelihoods = WordLikelihoods(
            np.exp(log_ratios).take(codes, axis=1), term_freqs, offsets
        )
        selected_shares = select_languages(
            word_likelihoods,
            monolingual_log_liks,
            penalty * np.log1p(words.counts[nonempty_docs]),
        )
        posterior = np.exp(monolingual_log_liks - monolingual_log_liks.max(axis=0))
        confidence = (posterior * (selected_shares > 0)).sum(axis=0) / posterior.sum(
            axis=0
        )
        coverage = (
            segment_sums((log_liks[0] < 0)[codes] * term_freqs, offsets)
            / words.counts[nonempty_docs]
        )
        shares[:, nonempty_docs], scores[nonempty_docs] = selected_shares, np.minimum(
            selected_shares.max(axis=0) * confidence * coverage, 1
        )
        if min_fit > 0:
            fit_scores = _word_fit_scores(
                model, vocab_ids, buckets, len(words.vocabulary)
            ).take(codes, axis=1)
            best_fits = (
                fit_scores * np.repeat(selected_shares > 0, np.diff(offsets), axis=1)
            ).max(axis=0)
            scores[nonempty_docs] *= (
                segment_sums(best_fits * term_freqs, offsets)
                >= min_fit * words.counts[nonempty_docs]
            )
    return _to_result_array(model.languages, shares, scores)


def _to_result_array(
    languages: tuple[str, ...], shares: np.ndarray, scores: np.ndarray
) -> pa.Array:
    labels = pa.array([*languages, UNDETERMINED])
    doc_indices, lang_indices = np.nonzero(shares.T)
    lang_indices = lang_indices[
        np.lexsort((-shares[lang_indices, doc_indices], doc_indices))
    ]
    lang_counts = np.bincount(doc_indices, minlength=len(scores))
    offsets = counts_to_offsets(lang_counts)
    top_lang_indices = np.full(len(scores), len(languages))
    top_lang_indices[lang_counts > 0] = lang_indices[offsets[:-1][lang_counts > 0]]
    lang_shares = pa.StructArray.from_arrays(
        [labels.take(lang_indices), pa.array(shares[lang_indices, doc_indices])],
        ["lang", "share"],
    )
    columns = [
        labels.take(top_lang_indices),
        pa.array(scores),
        to_list_array(lang_shares, offsets),
    ]
    return pa.StructArray.from_arrays(columns, ["lang_pred", "score", "languages"])
