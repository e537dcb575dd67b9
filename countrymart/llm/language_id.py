"""Language identification with a string kernel.

Uses the blended-spectrum presence kernel: the number of character n-grams, up to a maximum length, shared by
two texts, divided by the geometric mean of their individual n-gram counts (Ionescu et al., "Can Characters
Reveal Your Native Language?", 2014). N-grams are hashed, and non-letter characters are treated as spaces.

A one-vs-rest kernel ridge regression is fitted for each language in the span of a set of landmark texts (the
Nystrom method). Tasks accumulate the normal equations, whose size depends only on the landmarks. The landmarks
are then multiplied into the coefficients, so scoring a batch of full texts takes one matrix multiplication.
"""

from __future__ import annotations

import random
import unicodedata
from collections.abc import Collection, Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    arrow_udf,
    col,
    collect_list,
    isnotnull,
    sort_array,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
    zip_with,
)

from countrymart.llm import sampling
from countrymart.llm.documents import wrap_rows_in_struct
from countrymart.operators.reshape import compute_once

UNDETERMINED = "und"

# Unicode categories: letters, marks and UTF-16 surrogates.
_LETTER_CATEGORIES = ("L", "M", "Cs")

_BUCKET_BITS = 16
_MULTIPLIER = np.uint32(0x9E3779B1)
_TEXTS_PER_MATMUL = 32
_CHARACTERS_PER_BATCH = 1 << 18

# Augment each training text with one excerpt of each of these word counts, so that short texts score well.
_EXCERPT_WORDS = (3, 20)


class NgramVectorizer:
    """Convert texts to hashed character n-gram features."""

    def __init__(self, max_ngram_length: int):
        self._longest = max_ngram_length
        chars = map(chr, range(1 << 16))
        normalized_chars = (
            (
                char.lower()[0]
                if unicodedata.category(char).startswith(_LETTER_CATEGORIES)
                else " "
            )
            for char in chars
        )
        self._folded = np.fromiter(map(ord, normalized_chars), np.uint16)

    def presence(self, texts: Sequence[str]) -> np.ndarray:
        """Return a binary feature matrix with one row per text and one column per hash bucket."""
        matrix = np.zeros((len(texts), 1 << _BUCKET_BITS), np.float32)
        for row, text in zip(matrix, texts):
            code_units = np.frombuffer(f" {text} ".encode("utf-16-le"), "<u2")
            for start in range(0, len(code_units), _CHARACTERS_PER_BATCH):
                letters = self._folded.take(
                    code_units[
                        start : start + _CHARACTERS_PER_BATCH + self._longest - 1
                    ]
                )
                ngram_hashes = np.zeros(len(letters) + 1, np.uint32)
                for offset in range(self._longest):
                    ngram_hashes = (ngram_hashes[:-1] + letters[offset:]) * _MULTIPLIER
                    row.put(ngram_hashes >> (32 - _BUCKET_BITS), 1)
        return matrix


@dataclass(frozen=True)
class LanguageModel:
    """Linear language classifier over hashed n-gram features.

    ``weights`` has one row per bucket, one column per language in multiples of ``unit``, and a final column of
    ones. Weights are quantized to small integers, so each text's sums are exact and independent of batching.
    """

    spectrum: NgramVectorizer
    languages: list[str]
    weights: np.ndarray
    unit: float

    def predict(self, texts: Sequence[str]) -> list[tuple[str, float]]:
        """Return each text's top-scoring language and its regression score, clipped to [0, 1]."""
        if not self.languages:
            return [(UNDETERMINED, 0.0)] * len(texts)
        sums = (self.spectrum.presence(texts) @ self.weights).astype(np.float64)
        scores = sums[:, :-1] * self.unit / np.sqrt(sums[:, -1:])
        return list(
            zip(
                (self.languages[index] for index in scores.argmax(axis=1)),
                scores.max(axis=1).clip(0, 1),
            )
        )


def fit_language_model(
    docs: DataFrame,
    most_documents: int = 4000,
    max_bytes: int = 64 << 20,
    landmarks: int = 256,
    max_ngram_length: int = 4,
    ridge_penalty: float = 0.1,
) -> LanguageModel:
    """Fit a model on the ``text`` and ``lang`` columns of a language-balanced sample of ``docs``.

    The sample contains untruncated texts, capped at ``most_documents`` rows and ``max_bytes`` in total. Rows
    with no label or no letters are skipped. With no training data, the model predicts ``und`` for every text.
    """
    labelled = docs.filter(isnotnull("lang")).select("doc_id", "text", "lang")
    stratified_sample = sampling.draw(labelled, most_documents, col("lang")).filter(
        _has_letter()
    )
    sample = sampling.limit_sample(stratified_sample, most_documents, max_bytes)
    vectorizer = NgramVectorizer(max_ngram_length)
    ones = np.ones((1 << _BUCKET_BITS, 1))
    languages = sorted(row.lang for row in sample.select("lang").distinct().collect())
    if not languages:
        return LanguageModel(vectorizer, [], ones, 0.0)
    if len(languages) > landmarks:
        raise ValueError(
            f"{len(languages)} languages need more than {landmarks} landmarks."
        )

    landmark_texts = (row.text for row in sample.orderBy("draw").head(landmarks))
    landmark_features = np.vstack(
        [
            vectorizer.presence(texts).astype(bool)
            for texts in batched(landmark_texts, _TEXTS_PER_MATMUL)
        ]
    )
    gram, moments = _compute_normal_equations(
        sample, vectorizer, landmark_features, languages
    )
    active_buckets, basis = _normalize_landmarks(landmark_features)
    eigenvalues, eigenvectors = np.linalg.eigh((basis @ basis.T).astype(np.float64))
    above_cutoff = eigenvalues > 1e-5 * eigenvalues[-1]
    whitening = eigenvectors[:, above_cutoff] / np.sqrt(eigenvalues[above_cutoff])
    regularized_gram = whitening.T @ gram @ whitening + ridge_penalty * np.eye(
        above_cutoff.sum()
    )
    coefficients = whitening @ np.linalg.solve(regularized_gram, whitening.T @ moments)

    weights = np.zeros((len(ones), len(languages)))
    weights[active_buckets] = basis.T @ coefficients.astype(np.float32)
    quantization_step = np.abs(weights).sum(axis=0).max() / (1 << 23)
    return LanguageModel(
        vectorizer,
        languages,
        np.hstack([np.rint(weights / quantization_step), ones]).astype(np.float32),
        quantization_step,
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``lang_pred`` and ``score`` for each row of ``docs``, including duplicates and null ids.

    Scores range from 0 to 1. Texts that are null or have no letters get ``und`` with a score of 0. Ties are
    broken alphabetically by language. Long texts are not truncated.
    """
    return _with_prediction(docs.select("doc_id", "text"), model).select(
        "doc_id", "found.*"
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.25,
    languages: Collection[str] | None = None,
) -> DataFrame:
    """Keep rows, unchanged, whose predicted language is in ``languages`` with a score of at least ``min_score``.

    ``languages`` defaults to all of the model's languages. A model fitted on no data cannot classify texts,
    so only those without letters are dropped.
    """
    if not model.languages:
        return docs.filter(_has_letter())
    is_allowed_language = col("found.lang_pred").isin(
        list(model.languages if languages is None else languages)
    )
    return (
        _with_prediction(wrap_rows_in_struct(docs), model)
        .filter(is_allowed_language & (col("found.score") >= min_score))
        .select("row.*")
    )


def _has_letter() -> Column:
    return col("text").rlike(r"\p{L}")


def _with_prediction(docs: DataFrame, model: LanguageModel) -> DataFrame:
    broadcast_weights = docs.sparkSession.sparkContext.broadcast(model.weights)
    model_without_weights = replace(model, weights=None)

    @arrow_udf("lang_pred string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        local_model = replace(model_without_weights, weights=broadcast_weights.value)
        results = []
        for start in range(0, len(texts), _TEXTS_PER_MATMUL):
            batch = texts[start : start + _TEXTS_PER_MATMUL].to_pylist()
            predictions = local_model.predict([text or "" for text in batch])
            results += [
                prediction if text else (UNDETERMINED, 0.0)
                for text, prediction in zip(batch, predictions)
            ]
        return pa.array(
            results, pa.struct({"lang_pred": pa.string(), "score": pa.float64()})
        )

    return compute_once(docs, {"found": predict(when(_has_letter(), col("text")))})


def _normalize_landmarks(
    landmark_features: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the buckets present in any landmark and the L2-normalized landmark vectors over those buckets."""
    active_buckets = np.flatnonzero(landmark_features.any(axis=0))
    return active_buckets, landmark_features[:, active_buckets] / np.sqrt(
        landmark_features.sum(axis=1, keepdims=True), dtype=np.float32
    )


def _augment_with_excerpts(rows: Iterable[dict]) -> Iterator[tuple[str, str]]:
    for row in rows:
        yield row["text"], row["lang"]
        words = row["text"].split()
        for num_words in _EXCERPT_WORDS:
            if num_words < len(words):
                start = random.Random(len(row["text"]) * num_words).randrange(
                    len(words) - num_words
                )
                yield " ".join(words[start : start + num_words]), row["lang"]


def _compute_normal_equations(
    sample: DataFrame,
    vectorizer: NgramVectorizer,
    landmark_features: np.ndarray,
    languages: list[str],
) -> tuple[np.ndarray, np.ndarray]:
    """Compute ``K'K`` and ``K'Y``, where K is the example-by-landmark kernel matrix and Y holds one-hot labels.

    Spark sums the per-partition matrices row by row in partition order, so only the total is collected.
    """
    broadcast_landmarks = sample.sparkSession.sparkContext.broadcast(
        np.packbits(landmark_features, axis=1)
    )
    num_landmarks = len(landmark_features)

    def accumulate(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        active_buckets, basis = _normalize_landmarks(
            np.unpackbits(broadcast_landmarks.value, axis=1)
        )
        sums = np.zeros((num_landmarks, num_landmarks + len(languages)))
        rows = (row for batch in batches for row in batch.to_pylist())
        for examples in batched(_augment_with_excerpts(rows), 4 * _TEXTS_PER_MATMUL):
            texts, labels = zip(*examples)
            features = vectorizer.presence(texts)
            kernel = (features.take(active_buckets, axis=1) @ basis.T).astype(
                np.float64
            )
            kernel /= np.sqrt(features.sum(axis=1, keepdims=True))
            sums += kernel.T @ np.hstack([kernel, np.equal.outer(labels, languages)])
        yield pa.record_batch(
            {"landmark": np.arange(num_landmarks), "sums": pa.array(list(sums))}
        )

    def add_partial_sum(acc: Column, partial_sum: Column) -> Column:
        return zip_with(acc, partial_sum.sums, lambda x, y: zeroifnull(x) + y)

    partial_sums = sample.select("text", "lang").mapInArrow(
        accumulate, "landmark bigint, sums array<double>"
    )
    with_partition_id = partial_sums.select(
        "landmark", struct(spark_partition_id(), "sums").alias("part")
    )
    row_sum = aggregate(
        sort_array(collect_list("part")), array().cast("array<double>"), add_partial_sum
    )
    total = np.array(
        [
            row
            for _, row in sorted(
                with_partition_id.groupBy("landmark").agg(row_sum).collect()
            )
        ]
    )
    return total[:, :num_landmarks], total[:, num_landmarks:]
