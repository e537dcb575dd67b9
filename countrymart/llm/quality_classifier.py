"""A quality classifier that learns passage importance from document-level labels.

Each document is a bag of passages. A learned layer encodes each passage, gated attention pools the encodings,
and the weighted mean is scored (Ilse et al., "Attention-based Deep Multiple Instance Learning", 2018). A single
low-quality passage can therefore determine a long document's score, whereas mean pooling would dilute it.

The network is small and is trained on a bounded sample. Scoring uses the full text and requires no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, avg, col

from countrymart.llm import sampling
from countrymart.llm.batches import (
    expand_runs,
    sizes_to_offsets,
    split_text_batches,
    slice_by_text_bytes,
)
from countrymart.llm.documents import broadcast_or_salted_join
from countrymart.llm.passages import NUM_FEATURES, extract_passage_features
from countrymart.sources.scratch import materialize

_CHUNK_BYTES = 1 << 20
_BAGS_PER_STEP = 64
_LEARNING_RATE = 0.01
_WEIGHT_DECAY = 1e-4


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


class AttentionNetwork:
    """Gated attention network over bags, given as stacked passage features and per-bag passage ``counts``."""

    def __init__(
        self,
        feature_means: np.ndarray,
        hidden: int = 32,
        attention: int = 16,
        seed: int = 0,
    ):
        randn = np.random.default_rng(seed).standard_normal
        self.centre = feature_means
        self.weights = {
            "encode": randn((len(feature_means), hidden)) / np.sqrt(len(feature_means)),
            "shift": np.zeros(hidden),
            "content": randn((hidden, attention)) / np.sqrt(hidden),
            "gate": randn((hidden, attention)) / np.sqrt(hidden),
            "attend": randn(attention) / np.sqrt(attention),
            "judge": np.zeros(hidden),
            "bias": np.zeros(1),
        }

    def _forward(
        self, features: np.ndarray, counts: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        w = self.weights
        starts = sizes_to_offsets(counts)[:-1]
        encoded = np.tanh((features - self.centre) @ w["encode"] + w["shift"])
        content = np.tanh(encoded @ w["content"])
        gate = _sigmoid(encoded @ w["gate"])
        attn_logits = (content * gate) @ w["attend"]
        attention = np.exp(
            attn_logits - np.repeat(np.maximum.reduceat(attn_logits, starts), counts)
        )
        attention /= np.repeat(np.add.reduceat(attention, starts), counts)
        pooled = np.add.reduceat(attention[:, None] * encoded, starts)
        return (
            _sigmoid(pooled @ w["judge"] + w["bias"]),
            attention,
            pooled,
            encoded,
            content,
            gate,
        )

    def score(
        self, features: np.ndarray, counts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each bag's probability of label 1 and each passage's attention weight within its bag."""
        return self._forward(features, counts)[:2]

    def gradients(
        self, features: np.ndarray, counts: np.ndarray, labels: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Compute the gradient of the mean log loss with respect to each weight."""
        w = self.weights
        scores, attention, pooled, encoded, content, gate = self._forward(
            features, counts
        )
        d_logit = (scores - labels) / len(labels)
        d_passage_logit = attention * np.repeat(d_logit, counts)
        d_attn_logits = d_passage_logit * (
            encoded @ w["judge"] - np.repeat(pooled @ w["judge"], counts)
        )
        d_product = np.outer(d_attn_logits, w["attend"])
        d_content = d_product * gate * (1 - content**2)
        d_gate = d_product * content * gate * (1 - gate)
        d_encoded = (
            np.outer(d_passage_logit, w["judge"])
            + d_content @ w["content"].T
            + d_gate @ w["gate"].T
        )
        d_preactivation = d_encoded * (1 - encoded**2)
        return {
            "encode": (features - self.centre).T @ d_preactivation,
            "shift": d_preactivation.sum(axis=0),
            "content": encoded.T @ d_content,
            "gate": encoded.T @ d_gate,
            "attend": d_attn_logits @ (content * gate),
            "judge": d_logit @ pooled,
            "bias": d_logit.sum(keepdims=True),
        }

    def train(
        self, features: np.ndarray, counts: np.ndarray, labels: np.ndarray, steps: int
    ) -> None:
        """Minimize the L2-regularized log loss with Adam, decaying the learning rate linearly to zero."""
        rng = np.random.default_rng(0)
        starts = sizes_to_offsets(counts)[:-1]
        first_moments, second_moments = (
            {name: 0.0 for name in self.weights} for _ in range(2)
        )
        for step in range(1, steps + 1):
            batch = rng.integers(len(counts), size=_BAGS_PER_STEP)
            grads = self.gradients(
                features[expand_runs(starts[batch], counts[batch])],
                counts[batch],
                labels[batch],
            )
            step_size = (
                _LEARNING_RATE
                * (1 - step / (steps + 1))
                * np.sqrt(1 - 0.999**step)
                / (1 - 0.9**step)
            )
            for name, gradient in grads.items():
                gradient += _WEIGHT_DECAY * self.weights[name]
                first_moments[name] = 0.9 * first_moments[name] + 0.1 * gradient
                second_moments[name] = (
                    0.999 * second_moments[name] + 0.001 * gradient**2
                )
                self.weights[name] -= (
                    step_size
                    * first_moments[name]
                    / (np.sqrt(second_moments[name]) + 1e-8)
                )


def fit_quality_classifier(
    docs: DataFrame,
    labels: DataFrame,
    max_docs: int = 6000,
    max_bytes: int = 24 << 20,
    steps: int = 1500,
) -> AttentionNetwork:
    """Train a classifier to predict the binary ``quality`` label from ``text``, joining on ``doc_id``.

    The training sample holds at most ``max_docs`` untruncated texts and ``max_bytes`` in total. Null labels
    and labels with no matching document are ignored, and multiple labels for a document are averaged. With
    no training data, the model scores every text 0.5.
    """
    valid_labels = labels.filter(col("quality").isin(0, 1)).select("doc_id", "quality")
    sampled = (
        sampling.draw(valid_labels, max_docs)
        .groupBy("doc_id", "draw")
        .agg(avg("quality").alias("quality"))
    )
    texts = broadcast_or_salted_join(
        docs.select("doc_id", "text"),
        materialize(sampled, "drawn_labels"),
        ["doc_id"],
        "inner",
    )

    def featurize_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in split_text_batches(batches, _CHUNK_BYTES):
            features, counts = extract_passage_features(chunk["text"])
            bags = [
                bag.tobytes()
                for bag in np.split(features.astype(np.float16), np.cumsum(counts)[:-1])
            ]
            yield chunk.select(["draw", "quality"]).append_column("bag", pa.array(bags))

    sample = sampling.limit_sample(texts, max_docs, max_bytes)
    rows = sorted(
        sample.mapInArrow(
            featurize_partition, "draw double, quality double, bag binary"
        ).collect()
    )
    if not rows:
        return AttentionNetwork(np.zeros(NUM_FEATURES))
    bags = [
        np.frombuffer(row.bag, np.float16).reshape(-1, NUM_FEATURES) for row in rows
    ]
    features = np.concatenate(bags)
    network = AttentionNetwork(features.mean(axis=0, dtype=np.float64))
    network.train(
        features,
        np.array([len(bag) for bag in bags]),
        np.array([row.quality for row in rows]),
        steps,
    )
    return network


def score_quality(docs: DataFrame, network: AttentionNetwork) -> DataFrame:
    """Return ``doc_id``, ``score`` and ``predicted`` for every row of ``docs``, including duplicates and null ids.

    ``score`` is the probability of label 1, and ``predicted`` is 1 when the score is at least 0.5. ``top_passage``
    is the zero-based index of the passage, out of ``n_passages``, with the highest attention weight; ties go to
    the first. Null or empty text is scored as one empty passage.
    """

    @arrow_udf("score double, n_passages int, top_passage int")
    def score_texts(texts: pa.Array) -> pa.Array:
        rows = []
        for span in slice_by_text_bytes(texts, _CHUNK_BYTES):
            features, counts = extract_passage_features(texts[span])
            scores, attention = network.score(features, counts)
            top_passages = [
                int(bag.argmax())
                for bag in np.split(attention.round(9), np.cumsum(counts)[:-1])
            ]
            rows += zip(scores.round(9).tolist(), counts.tolist(), top_passages)
        return pa.array(
            rows,
            pa.struct(
                {
                    "score": pa.float64(),
                    "n_passages": pa.int32(),
                    "top_passage": pa.int32(),
                }
            ),
        )

    scored = docs.select("doc_id", score_texts("text").alias("found"))
    predicted = (col("found.score") >= 0.5).cast("int").alias("predicted")
    return scored.select(
        "doc_id", "found.score", predicted, "found.n_passages", "found.top_passage"
    )
