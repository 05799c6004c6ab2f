"""Shared classifier training utilities: the held-out fold, bounded sampling of labelled texts, and an optimizer."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallywatch.llm.batches import sanitize_text
from tallywatch.operators.skew import broadcast_if_small

NUM_FOLDS = 5

Weights = dict[str, np.ndarray]


@dataclass(frozen=True)
class SampleLimits:
    """Training sample limits: at most ``documents`` texts of at most ``text_bytes`` each.

    Longer texts are excluded from the sample, not truncated. These limits never apply to scoring.
    """

    documents: int
    text_bytes: int


def is_held_out(id_col: str = "doc_id") -> Column:
    """Return whether a document is in the 20% held out for evaluation. Null IDs are never held out."""
    return F.coalesce(
        F.crc32(F.col(id_col).cast("string")) % NUM_FOLDS == 0, F.lit(False)
    )


def sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, limits: SampleLimits
) -> tuple[pa.Array, np.ndarray]:
    """Sample distinct, non-empty texts and their labels in a deterministic pseudo-random order.

    Classes are balanced where possible. ``labels`` has ``doc_id`` and ``label``; rows with a null in either, or
    with no matching document, are ignored. An ID with several texts contributes only the first in sort order,
    so the limits hold even with duplicate IDs.
    """
    valid_labels = labels.select("doc_id", "label").dropna()
    class_sizes = broadcast_if_small(valid_labels.groupBy("label").count())
    # Approximate each row's rank within its class, so that tasks can prune rows that cannot make the sample.
    approx_rank = (F.xxhash64("doc_id") / 2.0**64 + 0.5) * F.col("count")
    candidates = valid_labels.join(class_sizes, "label").where(
        approx_rank <= 2 * limits.documents
    )
    sampled_labels = (
        candidates.distinct()
        .orderBy(approx_rank, "doc_id", "label")
        .limit(limits.documents)
        .select("doc_id", "label")
    )
    texts = docs.select("doc_id", "text").where(
        F.octet_length("text").between(1, limits.text_bytes)
    )
    deduplicated = (
        texts.join(F.broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.min("text").alias("text"))
    )
    examples = deduplicated.select(sanitize_text().alias("text"), "label").distinct()
    table = (
        examples.withColumn("turn", F.xxhash64("text", "label"))
        .toArrow()
        .sort_by("turn")
    )
    return table["text"].combine_chunks(), table["label"].to_numpy()


class Adam:
    """Updates ``weights`` in place. See Kingma and Ba, "Adam: A Method for Stochastic Optimization", 2015."""

    def __init__(self, weights: Weights):
        self._weights, self._steps = weights, 0
        self._moments = {
            name: (np.zeros_like(value), np.zeros_like(value))
            for name, value in weights.items()
        }

    def step(self, gradients: Weights, learning_rate: float) -> None:
        self._steps += 1
        bias_corrected_rate = (
            learning_rate * (1 - 0.99**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        )
        for name, gradient in gradients.items():
            first_moment, second_moment = self._moments[name]
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            self._weights[name] -= (
                bias_corrected_rate * first_moment / (np.sqrt(second_moment) + 1e-8)
            )


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    result = np.tanh(0.5 * values)
    result += 1
    result *= 0.5
    return result
