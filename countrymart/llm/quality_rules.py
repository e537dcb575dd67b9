"""Quality filters based on repetition, noise and similarity to trusted text.

Similarity is the log-likelihood ratio of a text under two multinomials over hashed unigrams and bigrams,
one fitted on trusted documents and one on the full raw corpus (Xie et al., "Data Selection for
Language Models via Importance Resampling", 2023), normalized by the text's n-gram count.

Implemented entirely in Spark SQL. Fitting shuffles one row per task and bucket; evaluation requires no shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_remove,
    coalesce,
    col,
    concat_ws,
    explode,
    get,
    greatest,
    isnotnull,
    least,
    length,
    lit,
    pmod,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    stack,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from countrymart.functions.arrays import array_literal, let
from countrymart.llm.documents import (
    broadcast_or_salted_join,
    index_array,
    wrap_rows_in_struct,
)
from countrymart.operators.reshape import compute_once
from countrymart.sources.scratch import materialize

# The whitespace and punctuation classes in these Java regexes are ASCII-only.
WORD_PATTERN = r"\S++"
SYMBOL_PATTERN = r"[#*$%&|<>]"
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
REPEAT_WINDOW = 5

# A model token is a run of punctuation or of non-punctuation characters within a word. Case is
# preserved because all-caps text signals low quality.
TOKEN_PATTERN = r"[^\s\p{Punct}]++|\p{Punct}++"

# Drop a text if its n-grams are over 20% less likely (geometric mean) in trusted text than in raw text.
DEFAULT_THRESHOLD = math.log(0.8)

# Store log ratios as fixed-point integers so sums are identical in any order and on any machine.
_LOG_RATIO_SCALE = 1_000_000


@dataclass(frozen=True)
class NgramRatios:
    """Log ratio of trusted to raw probability for each hash bucket, scaled by ``_LOG_RATIO_SCALE``."""

    weights: list[int]

    def mean_over(self, tokens_col: str) -> Column:
        """Return the mean n-gram log ratio for an array of token hashes, or 0 if the array is empty."""
        weights = array_literal(self.weights, "array<int>")
        num_tokens = size(tokens_col)

        def sum_ngram_weights(token: Column, next_token: Column) -> Column:
            unigram, bigram = _ngram_buckets(token, next_token, len(self.weights))
            return get(weights, unigram) + get(weights, bigram)

        token_weights = zip_with(
            tokens_col, F.slice(tokens_col, 2, num_tokens), sum_ngram_weights
        )
        total = aggregate(
            token_weights, lit(0).cast("bigint"), lambda acc, weight: acc + weight
        )
        return total / (2.0 * _LOG_RATIO_SCALE * greatest(num_tokens, lit(1)))


def fit_ngram_ratios(
    docs: DataFrame, trusted: DataFrame, n_buckets: int = 1 << 15, prior: float = 2.0
) -> NgramRatios:
    """Fit log ratios by counting n-grams in all ``docs`` and the ``trusted`` subset (by ``doc_id``) in one pass.

    Trusted counts are smoothed with the pseudocount ``prior``, and raw counts get proportional smoothing, so
    rare buckets have weights near 0. All weights are 0 if there is no trusted text.
    """
    trusted_ids = materialize(
        trusted.select("doc_id", lit(True).alias("trusted")).distinct(), "trusted"
    )
    flagged = broadcast_or_salted_join(
        docs.select("doc_id", "text"), trusted_ids, ["doc_id"], "left"
    )
    tokenized = compute_once(flagged, {"tokens": _extract_tokens()})
    exploded = tokenized.withColumn("place", explode(index_array(size("tokens"))))
    token = get("tokens", "place")
    next_token = get("tokens", col("place") + 1)
    bucket_cols = _ngram_buckets(
        F.hash(token), when(isnotnull(next_token), F.hash(next_token)), n_buckets
    )
    ngrams = exploded.select("trusted", stack(lit(2), *bucket_cols).alias("bucket"))
    counts = ngrams.groupBy("bucket").agg(F.count("trusted"), F.count("*")).collect()
    trusted_fraction = sum(row[1] for row in counts) / max(
        sum(row[2] for row in counts), 1
    )
    weights = [0] * n_buckets
    for bucket, n_trusted, n_raw in counts:
        weights[bucket] = round(
            _LOG_RATIO_SCALE
            * math.log((n_trusted + prior) / (n_raw * trusted_fraction + prior))
        )
    return NgramRatios(weights)


def evaluate_documents(
    docs: DataFrame, ratios: NgramRatios, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Compute quality metrics and pass/fail flags for every row of ``docs``, including duplicates and null ids.

    - ``n_words`` and ``word_chars``: number of words, split on ASCII whitespace, and their total code points.
    - ``n_symbols``: number of characters matching ``SYMBOL_PATTERN``.
    - ``n_dup_lines``: number of non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: number of words covered by a five-word window that occurs more than once.
    - ``base_failed``: the text has fewer than 10 words, or more than 20% of them are repeats.
    - ``kept``: the base rules pass and ``log_ratio`` is at least ``threshold``.

    Null text is treated as empty: all its metrics are 0 and it fails. Long texts are not truncated.
    """
    metric_names = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    non_blank_lines = F.filter(
        split(_text(), "\n"), lambda line: line.rlike(WORD_PATTERN)
    )
    evaluated = _with_quality_flags(
        docs.select("doc_id", "text"), ratios, threshold
    ).withColumns(
        {
            "word_chars": length(concat_ws("", "words")),
            "n_symbols": regexp_count(_text(), lit(SYMBOL_PATTERN)),
            "n_dup_lines": let(
                non_blank_lines, lambda lines: size(lines) - size(array_distinct(lines))
            ),
        }
    )
    metric_cols = [col(name).cast("bigint") for name in metric_names]
    return evaluated.select("doc_id", *metric_cols, "base_failed", "kept", "log_ratio")


def filter_by_quality(
    docs: DataFrame, ratios: NgramRatios, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Return the rows of ``docs`` that pass :func:`evaluate_documents`, unchanged."""
    evaluated = _with_quality_flags(wrap_rows_in_struct(docs), ratios, threshold)
    return (
        compute_once(evaluated, {"stays": col("kept")}).filter("stays").select("row.*")
    )


def _with_quality_flags(
    docs: DataFrame, ratios: NgramRatios, threshold: float
) -> DataFrame:
    hashed_tokens = transform(_extract_tokens(), lambda token: F.hash(token))
    df = compute_once(docs, {"words": _split_words()}).withColumn(
        "tokens", hashed_tokens
    )
    df = df.withColumn("windows", _window_hashes("words")).withColumn(
        "rough", _sort_by_hash_prefix("windows")
    )
    metrics = {
        "n_words": size("words").cast("bigint"),
        "n_repeat_words": _count_repeated_words("windows", "rough").cast("bigint"),
        "log_ratio": ratios.mean_over("tokens"),
    }
    with_metrics = df.withColumns(metrics)
    n_words = col("n_words")
    failed = (n_words < MIN_WORDS) | (
        100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )
    return with_metrics.withColumns(
        {"base_failed": failed, "kept": ~failed & (col("log_ratio") >= threshold)}
    )


def _text() -> Column:
    return coalesce("text", lit(""))


def _split_words() -> Column:
    """Split the text into words. Splitting on a single literal character is faster than matching each word."""
    return array_remove(split(regexp_replace(_text(), r"[\t-\r]", " "), " "), "")


def _extract_tokens() -> Column:
    return regexp_extract_all(_text(), lit(TOKEN_PATTERN), 0)


def _ngram_buckets(
    token_hash: Column, next_hash: Column, n_buckets: int
) -> tuple[Column, Column]:
    """Return a token's unigram and bigram buckets. ``next_hash`` is null for the last token of a text."""
    bigram = shiftright(token_hash, 16).bitwiseXOR(zeroifnull(next_hash))
    return pmod(token_hash, lit(n_buckets)), pmod(bigram, lit(n_buckets))


def _window_hashes(words_col: str) -> Column:
    """Compute a 64-bit hash per sliding window. Each word is hashed once and shifted by its window position."""

    def hash_windows(hashes: Column) -> Column:
        def hash_window(start: Column) -> Column:
            word_hashes = (
                get(hashes, start + offset if offset else start)
                for offset in range(REPEAT_WINDOW)
            )
            return coalesce(
                reduce(lambda acc, x: shiftleft(acc, 1).bitwiseXOR(x), word_hashes),
                lit(0),
            )

        return transform(index_array(size(hashes) - (REPEAT_WINDOW - 1)), hash_window)

    return let(transform(words_col, lambda word: xxhash64(word)), hash_windows)


def _sort_by_hash_prefix(windows_col: str) -> Column:
    """Return sorted keys packing 32 bits of each window's hash with its start index, or null if no window repeats.

    Integers sort much faster than structs, and duplicate windows end up adjacent.
    """
    sort_keys = transform(
        windows_col,
        lambda window_hash, start: shiftleft(window_hash, 32).bitwiseOR(start),
    )
    has_duplicates = size(array_distinct(windows_col)) < size(windows_col)
    return when(has_duplicates, sort_array(sort_keys))


def _count_repeated_words(windows_col: str, keys_col: str) -> Column:
    """Count words covered by a repeated window. Prefix matches in ``keys_col`` are verified with the full hash."""

    def find_duplicates(items: Column, key: Callable[[Column], Column]) -> Column:
        def matches_neighbor(item: Column, i: Column) -> Column:
            return (key(item) == key(get(items, i - 1))) | (
                key(item) == key(get(items, i + 1))
            )

        return F.filter(items, matches_neighbor)

    def unpack(sort_key: Column) -> Column:
        start = sort_key.bitwiseAND((1 << 32) - 1).cast("int")
        return struct(get(windows_col, start).alias("hash"), start.alias("start"))

    def count_covered_words(starts: Column) -> Column:
        increments = transform(
            starts,
            lambda start, i: least(get(starts, i + 1) - start, lit(REPEAT_WINDOW)),
        )
        return aggregate(increments, lit(0), lambda acc, count: acc + count)

    candidates = sort_array(
        transform(
            find_duplicates(col(keys_col), lambda key: shiftright(key, 32)), unpack
        )
    )
    starts = let(
        candidates,
        lambda items: sort_array(
            find_duplicates(items, lambda window: window.hash).start
        ),
    )
    return coalesce(let(starts, count_covered_words), lit(0))
