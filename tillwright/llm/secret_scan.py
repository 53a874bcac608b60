"""Secret detection and redaction using only built-in Spark functions.

Three regex patterns match known secret formats. Any other long token is flagged if it looks random: its encoding is
inferred from its characters, and it is tested for uniformity over that alphabet (chi-squared, by symbol and by symbol
class), for runs and for serial correlation. Fisher's method combines these into one p-value, under the null hypothesis
that the token is random. The Benjamini-Hochberg procedure then excludes the tokens for which that hypothesis is
rejected. It runs over the whole corpus, separately for each length bucket, since the tests have more power on longer
tokens. This bounds the expected fraction of true secrets among the excluded tokens.

The corpus is read twice, once for the p-value histogram and once for the spans. No text is shuffled.
"""

from __future__ import annotations

import math
import re
import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_max,
    array_prepend,
    cbrt,
    coalesce,
    col,
    concat,
    decode,
    desc,
    element_at,
    encode,
    exp,
    explode,
    flatten,
    floor,
    get,
    greatest,
    instr,
    least,
    left,
    lit,
    log,
    log10,
    log2,
    octet_length,
    regexp_extract_all,
    replace,
    sequence,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    substring,
    transform,
    translate,
    try_divide,
    when,
    zip_with,
)

from tillwright.functions.columns import prevent_inlining, bind_once
from tillwright.llm.words import sanitize_text

# Kind -> (regex, capture group holding the secret, minimum length of that group). The group must end the match.
PATTERNS = {
    "assign": (
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    "access": (r"AKIA[A-Z0-9]{14,}", 0, 18),
    "hex": (r"[0-9a-f]{16,}", 0, 16),
}
RANDOM = "random"
KINDS = (*PATTERNS, RANDOM)

MIN_TOKEN_LENGTH = 20
_TOKEN_PATTERN = rf"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{{{MIN_TOKEN_LENGTH},}}"

# Letters ordered by English frequency. When case cannot distinguish words from keys, the skew of words towards common
# letters can, since a random token is uniform however its alphabet is ordered and partitioned.
_COMMON, _RARE = "etaoinsr", "hldcumfpgwybvkxjqz"

# Symbol classes for each encoding, smallest alphabet first.
ENCODINGS = {
    "decimal": (string.digits[:5], string.digits[5:]),
    "hex": (string.digits, "abcdef"),
    "upper hex": (string.digits, "ABCDEF"),
    "base32": (_COMMON.upper(), _RARE.upper(), "234567"),
    "base36": (_COMMON, _RARE, string.digits),
    "upper base36": (_COMMON.upper(), _RARE.upper(), string.digits),
    "base62": (string.ascii_uppercase, string.digits, string.ascii_lowercase),
    "base64": (string.ascii_uppercase, string.digits, string.ascii_lowercase, "+/"),
}

# Token length doubles with each bucket. P-values are rounded up into log-scale bins, 20 per decade, down to 1e-12.
LENGTH_BANDS = 5
_STEPS_PER_DECADE = 20
_LAST_STEP = 12 * _STEPS_PER_DECADE
_SCAN_BLOCK = 256
_SPANS_SCHEMA = "array<struct<start: int, end: int, value: string>>"


def detect_secrets(docs: DataFrame, false_discovery_rate: float = 0.02) -> DataFrame:
    """Add ``secrets``: the ``kind``, ``start`` and ``end`` of each secret in the full text, sorted by start, then kind.

    Offsets are zero-based code point positions, with exclusive ends. A span covers the full match, and the secret
    itself begins at ``value_start``. Spans of different kinds may overlap, but a ``random`` span is dropped if a regex
    span fully contains it. Null or empty text has no spans. Duplicate rows get the same result and all count towards
    the corpus histogram; empty input gives empty output. An existing ``secrets`` column is overwritten; all others are
    preserved.
    """
    return docs.withColumn(
        "secrets",
        _secret_spans(
            sanitize_text(), compute_fdr_thresholds(docs, false_discovery_rate)
        ),
    )


def redact_secrets(
    docs: DataFrame, placeholder: str = "[REDACTED]", false_discovery_rate: float = 0.02
) -> DataFrame:
    """Replace the values that :func:`detect_secrets` finds in ``text`` with ``placeholder``.

    Adjacent or overlapping values share one placeholder. Everything else is unchanged.
    """
    secrets = _secret_spans(
        sanitize_text(), compute_fdr_thresholds(docs, false_discovery_rate)
    )

    def to_value_span(span: Column) -> Column:
        return struct(span["value_start"].alias("start"), span["end"].alias("end"))

    def redact(spans: Column) -> Column:
        return when(
            size(spans) > 0, _replace_spans(sanitize_text(), spans, placeholder)
        ).otherwise(col("text"))

    return docs.withColumn(
        "text", bind_once(sort_array(transform(secrets, to_value_span)), redact)
    )


def compute_fdr_thresholds(docs: DataFrame, false_discovery_rate: float) -> list[int]:
    """Return, for each length bucket, the first p-value bin at which Benjamini-Hochberg marks a token as non-random."""
    if not 0 < false_discovery_rate < 1:
        raise ValueError("false_discovery_rate must lie between 0 and 1")
    token = col("token")
    tokens = docs.select(
        explode(regexp_extract_all(sanitize_text(), lit(_TOKEN_PATTERN), 0)).alias(
            "token"
        )
    )
    binned = tokens.select(
        _length_bucket(token).alias("band"),
        prevent_inlining(_p_value_bin(token)).alias("step"),
    )
    # Each length bucket has one row per bin, so the window partitions stay small regardless of corpus size.
    window = Window.partitionBy("band")
    cumulative_fraction = F.sum("count").over(window.orderBy(desc("step"))) / F.sum(
        "count"
    ).over(window)
    histogram = (
        binned.groupBy("band", "step").count().withColumn("share", cumulative_fraction)
    )
    significant = histogram.filter(
        F.pow(10.0, -col("step") / _STEPS_PER_DECADE)
        <= false_discovery_rate * col("share")
    )
    thresholds = dict(significant.groupBy("band").agg(F.min("step")).collect())
    return [thresholds.get(bucket, _LAST_STEP + 1) for bucket in range(LENGTH_BANDS)]


def _length_bucket(token: Column) -> Column:
    return least(
        floor(log2(F.length(token) / MIN_TOKEN_LENGTH)), lit(LENGTH_BANDS - 1)
    ).cast("int")


def _p_value_bin(token: Column) -> Column:
    bin_index = floor(
        -log10(greatest(randomness_p_value(token), lit(1e-300))) * _STEPS_PER_DECADE
    )
    return least(bin_index, lit(_LAST_STEP)).cast("int")


def _secret_spans(text: Column, thresholds: list[int]) -> Column:
    def tag_spans(spans: Column, kind: str) -> Column:
        def to_ranked_span(span: Column) -> Column:
            return struct(
                span["start"],
                lit(KINDS.index(kind)),
                span["end"],
                span["end"] - F.length(span["value"]),
            )

        return transform(spans, to_ranked_span).cast(
            "array<struct<start: int, rank: int, end: int, value_start: int>>"
        )

    def find_pattern_spans(kind: str) -> Column:
        pattern, group, min_length = PATTERNS[kind]
        return tag_spans(
            F.filter(
                _match_spans(text, pattern, group),
                lambda span: F.length(span["value"]) >= min_length,
            ),
            kind,
        )

    def to_output_span(span: Column) -> Column:
        kind = lit(list(KINDS))[span["rank"]]
        return struct(
            kind.alias("kind"),
            *(span[name].alias(name) for name in ("start", "end", "value_start")),
        )

    def drop_contained_random_spans(spans: Column) -> Column:
        def make_keep_predicate(max_ends: Column) -> Callable[[Column, Column], Column]:
            return lambda span, i: (span["rank"] < KINDS.index(RANDOM)) | (
                span["end"] > max_ends[i]
            )

        return bind_once(
            _scan(spans["end"], greatest),
            lambda max_ends: F.filter(spans, make_keep_predicate(max_ends)),
        )

    token_spans = _match_spans(text, _TOKEN_PATTERN, 0)
    random_spans = F.filter(
        token_spans,
        lambda span: _p_value_bin(span["value"])
        < lit(thresholds)[_length_bucket(span["value"])],
    )
    all_spans = sort_array(
        concat(*map(find_pattern_spans, PATTERNS), tag_spans(random_spans, RANDOM))
    )
    return transform(bind_once(all_spans, drop_contained_random_spans), to_output_span)


def _match_spans(text: Column, pattern: str, group: int) -> Column:
    """Return each match's span and ``group`` value. Offsets are cumulative sums of the match and gap lengths."""

    def to_spans(matches: Column) -> Column:
        strides = zip_with(
            split(text, pattern),
            matches,
            lambda gap, match: F.length(gap) + F.length(match),
        )
        ends = F.slice(
            _scan(strides, lambda total, stride: total + stride), lit(2), size(matches)
        )
        values = regexp_extract_all(text, lit(pattern), group) if group else matches
        match_bounds = zip_with(
            matches, ends, lambda match, end: array(end - F.length(match), end)
        )
        spans = zip_with(
            match_bounds,
            values,
            lambda bounds, value: struct(bounds[0], bounds[1], value),
        )
        return when(size(matches) > 0, spans.cast(_SPANS_SCHEMA)).otherwise(
            array().cast(_SPANS_SCHEMA)
        )

    return bind_once(regexp_extract_all(text, lit(pattern), 0), to_spans)


def _scan(numbers: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute a prefix scan of non-negative integers using ``combine``, with a leading 0.

    Appending to an array copies it, so long arrays are scanned within blocks first and then across blocks.
    """

    def scan_sequentially(values: Column) -> Column:
        initial = array(lit(0)).cast("array<int>")
        return aggregate(
            values,
            initial,
            lambda acc, x: array_append(acc, combine(element_at(acc, -1), x)),
        )

    def scan_blocks(values: Column) -> Column:
        block_starts = sequence(
            lit(1), greatest(size(values), lit(1)), lit(_SCAN_BLOCK)
        )
        return transform(
            block_starts,
            lambda start: scan_sequentially(F.slice(values, start, lit(_SCAN_BLOCK))),
        )

    def merge_blocks(blocks: Column) -> Column:
        def apply_prefix(block: Column, prefix: Column) -> Column:
            return transform(
                F.slice(block, 2, _SCAN_BLOCK), lambda value: combine(prefix, value)
            )

        prefixes = F.slice(
            scan_sequentially(transform(blocks, lambda block: element_at(block, -1))),
            lit(1),
            size(blocks),
        )
        return array_prepend(flatten(zip_with(blocks, prefixes, apply_prefix)), 0)

    return bind_once(bind_once(numbers, scan_blocks), merge_blocks)


def _replace_spans(text: Column, spans: Column, placeholder: str) -> Column:
    """Replace ``spans`` with ``placeholder``, slicing a fixed-width UTF-32 copy for constant-time offset lookups."""

    def build_tail(utf32: Column, max_ends: Column) -> Column:
        def build_segment(span: Column, i: Column) -> Column:
            gap_start = 4 * max_ends[i + 1]
            gap_end = coalesce(4 * get(spans, i + 1)["start"], F.length(utf32) + 1)
            segment = concat(
                lit(placeholder.encode("utf-32-be")),
                substring(utf32, gap_start + 1, gap_end - gap_start),
            )
            return when(gap_end > gap_start, decode(segment, "UTF-32"))

        return array_join(transform(spans, build_segment), "")

    tail = bind_once(
        encode(text, "UTF-32"),
        lambda utf32: bind_once(
            _scan(spans["end"], greatest), lambda max_ends: build_tail(utf32, max_ends)
        ),
    )
    return concat(left(text, spans[0]["start"]), tail)


def randomness_p_value(token: Column) -> Column:
    """Return the p-value for the null hypothesis that a token is uniformly random in its inferred encoding.

    The token must consist of standard or URL-safe base64 characters.
    """

    def compute_p_value(normalized: Column) -> Column:
        return bind_once(
            _symbol_classes(normalized),
            lambda classes: _fisher_combined_p_value(
                _randomness_tests(normalized, classes)
            ),
        )

    return bind_once(translate(token, "-_", "+/"), compute_p_value)


def _symbol_classes(token: Column) -> Column:
    """Return the symbol classes of the smallest matching encoding. Tokens without digits only match mixed-case ones."""
    matched_classes = lit(None)
    for classes in reversed(ENCODINGS.values()):
        alphabet = "".join(classes)
        digit_lookahead = "" if {"a", "A"} <= set(alphabet) else "(?=[^0-9]*+[0-9])"
        is_match = token.rlike(f"^{digit_lookahead}[{re.escape(alphabet)}]++$")
        matched_classes = when(is_match, lit(list(classes))).otherwise(matched_classes)
    return matched_classes


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda total, value: total + value)


def _randomness_tests(token: Column, classes: Column) -> Column:
    """Return the p-values of four tests: class frequencies, within-class uniformity, runs, and serial correlation."""
    length = octet_length(token)
    alphabet = array_join(classes, "")
    alphabet_size = F.length(alphabet)

    def chi2_term(observed: Column, expected: Column) -> Column:
        return coalesce(try_divide(F.pow(observed - expected, 2), expected), lit(0.0))

    def count_symbols(symbols: Column) -> Column:
        return transform(
            split(symbols, ""),
            lambda symbol: length - octet_length(replace(token, symbol)),
        )

    def run_uniformity_tests(counts_by_class: Column) -> Column:
        def within_class_chi2(counts: Column) -> Column:
            return bind_once(
                _array_sum(counts) / size(counts),
                lambda mean: _array_sum(
                    transform(counts, lambda n: chi2_term(n, mean))
                ),
            )

        between_class_chi2 = _array_sum(
            transform(
                counts_by_class,
                lambda counts: chi2_term(
                    _array_sum(counts), length / alphabet_size * size(counts)
                ),
            )
        )
        dof = _array_sum(
            transform(
                counts_by_class,
                lambda counts: when(array_max(counts) > 0, size(counts) - 1).otherwise(
                    0
                ),
            )
        )
        within_class_p_value = _chi_squared_tail(
            _array_sum(transform(counts_by_class, within_class_chi2)), dof
        )
        return array(
            _chi_squared_tail(between_class_chi2, size(counts_by_class) - 1),
            within_class_p_value,
        )

    def run_independence_tests(centred: Column) -> Column:
        lag_products = transform(
            sequence(lit(1), length - 1), lambda i: centred[i - 1] * centred[i]
        )
        # Every alphabet has an even size, so adjacent centred values of a random token differ in sign with probability 0.5.
        sign_changes = size(F.filter(lag_products, lambda product: product < 0))
        runs_z = (2.0 * sign_changes - (length - 1)) / sqrt(length - 1)
        correlation_z = (
            _array_sum(lag_products)
            / ((alphabet_size * alphabet_size - 1) / 12)
            / sqrt(length - 1)
        )
        return transform(
            array(runs_z, correlation_z), lambda z: 2 * _normal_tail(F.abs(z))
        )

    def to_centred_indices(symbols: Column) -> Column:
        return transform(
            split(token, ""),
            lambda symbol: instr(symbols, symbol) - (F.length(symbols) + 1) / 2,
        )

    return concat(
        bind_once(transform(classes, count_symbols), run_uniformity_tests),
        bind_once(bind_once(alphabet, to_centred_indices), run_independence_tests),
    )


def _normal_tail(z: Column) -> Column:
    """Return the standard normal upper-tail probability at ``z``, using Winitzki's error function approximation."""

    def upper_tail(value: Column) -> Column:
        half_square = value * value / 2
        exp_term = exp(
            -half_square
            * (4 / math.pi + 0.147 * half_square)
            / (1 + 0.147 * half_square)
        )
        tail_probability = exp_term / (1 + sqrt(1 - exp_term)) / 2
        return when(value > 0, tail_probability).otherwise(1 - tail_probability)

    return bind_once(z, upper_tail)


def _chi_squared_tail(statistic: Column, degrees_of_freedom: Column) -> Column:
    """Return the chi-squared upper-tail probability, using the Wilson-Hilferty cube root approximation."""

    def upper_tail(dof: Column) -> Column:
        variance = 2 / (9 * dof)
        return _normal_tail((cbrt(statistic / dof) - 1 + variance) / sqrt(variance))

    return bind_once(degrees_of_freedom, upper_tail)


def _fisher_combined_p_value(p_values: Column) -> Column:
    """Combine p-values using Fisher's method.

    Brown's scaling corrects for the dependence between the runs and serial correlation tests.
    """
    scale = 1.25
    statistic = _array_sum(
        transform(p_values, lambda p: -2 * log(greatest(p, lit(1e-300))))
    )
    return _chi_squared_tail(statistic / scale, lit(8 / scale))
