"""Document quality scoring with a linear-chain conditional random field (CRF) that labels each line good or bad.

A line's emission score is linear in its own features and those of the previous and next lines, and learned
transition weights couple adjacent labels. The forward-backward algorithm gives each line's marginal probability
of being good, and a document's quality is the mean of those probabilities, weighted by line length.
"""

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallywatch.llm.batches import Ragged, make_batch_udf, pieces, sanitize_text
from tallywatch.llm.training import Adam, SampleLimits, Weights, sample_labelled_texts
from tallywatch.llm.words import (
    CAPITAL,
    DIGIT,
    OTHER,
    find_non_whitespace_runs,
    classify_bytes,
    mix64,
    span_hashes,
)

QUALITY_THRESHOLD = 0.3
DEFAULT_SAMPLE_LIMITS = SampleLimits(documents=4000, text_bytes=12_000)

_STEPS, _RATE, _WEIGHT_DECAY = 120, 0.1, 1e-3
_REPEAT_WINDOW = 3
_SYMBOLS, _SENTENCE_ENDS = b"#*$%&|<>", b'.!?"'
# Clip scores here: beyond this the probabilities are already saturated, and products of potentials would underflow.
_MAX_SCORE = 30


@dataclass(frozen=True)
class LineModel:
    """Linear-chain CRF over standardised line features.

    ``weights`` holds ``lines`` (feature weights for the previous, current and next line), ``bias`` and
    ``transitions`` (label order: bad, good).
    """

    centre: np.ndarray
    spread: np.ndarray
    weights: Weights

    def assess(self, texts: pa.Array) -> pa.Array:
        features, lengths = extract_line_features(texts)
        probs, _ = forward_backward(
            self._scores(self._with_neighbours(features)), self.weights["transitions"]
        )
        lines = features.holding(probs)
        quality = lines.holding(probs * lengths).reduce() / np.maximum(
            lines.holding(lengths).reduce(), 1
        )
        return pa.StructArray.from_arrays(
            [np.minimum(quality, 1), lines.to_lists()], ["quality", "lines"]
        )

    @classmethod
    def fitted(cls, features: Ragged, is_good: np.ndarray) -> "LineModel":
        """Fit the model by maximum likelihood, using each text's label for all of its lines.

        Texts are concatenated in pairs; otherwise the CRF would never see a label change and would learn
        that changes are impossible.
        """
        shapes = {
            "lines": (3, features.values.shape[1]),
            "bias": 1,
            "transitions": (2, 2),
        }
        weights = {name: np.zeros(shape) for name, shape in shapes.items()}
        model = cls(
            features.values.mean(axis=0),
            np.maximum(features.values.std(axis=0), 0.05),
            weights,
        )
        paired_features = Ragged(
            features.values, np.append(features.offsets[:-1:2], len(features.values))
        )
        sequences = model._with_neighbours(paired_features)
        labels = is_good[features.owners].astype(np.int64)
        non_first_idx = np.flatnonzero(sequences.places > 0)
        observed = np.bincount(
            2 * labels[non_first_idx - 1] + labels[non_first_idx], minlength=4
        ).reshape(2, 2)
        optimiser = Adam(weights)
        for step in range(_STEPS):
            probs, expected = forward_backward(
                model._scores(sequences), weights["transitions"]
            )
            errors = probs - labels
            line_grad = np.tensordot(errors, sequences.values, 1)
            loss_grads = {
                "lines": line_grad,
                "bias": errors.sum(),
                "transitions": expected - observed,
            }
            gradients = {
                name: grad / len(labels) + _WEIGHT_DECAY * weights[name]
                for name, grad in loss_grads.items()
            }
            optimiser.step(gradients, _RATE * (1 - step / _STEPS))
        return model

    def _with_neighbours(self, features: Ragged) -> Ragged:
        current = (features.values - self.centre) / self.spread
        previous = np.roll(current, 1, axis=0) * (features.places > 0)[:, None]
        following = np.roll(current, -1, axis=0) * (features.remaining > 1)[:, None]
        return features.holding(np.stack([previous, current, following], axis=1))

    def _scores(self, lines: Ragged) -> Ragged:
        return lines.holding(
            np.einsum("lnf,nf->l", lines.values, self.weights["lines"])
            + self.weights["bias"]
        )


def train_line_quality(
    docs: DataFrame, labels: DataFrame, limits: SampleLimits = DEFAULT_SAMPLE_LIMITS
) -> LineModel | None:
    """Train the CRF on a sample bounded by ``limits``. ``labels`` has ``doc_id`` and ``label`` (1 for good).

    Returns ``None`` unless the sample contains lines from both a good and a bad text.
    """
    texts, sample_labels = sample_labelled_texts(docs, labels, limits)
    feature_batches = [
        extract_line_features(texts[batch_slice])[0] for batch_slice in pieces(texts)
    ]
    if not feature_batches:
        return None
    features = Ragged.stacked(feature_batches)
    is_good = sample_labels == 1
    return (
        LineModel.fitted(features, is_good)
        if len(set(is_good[features.lengths > 0])) == 2
        else None
    )


def with_quality(docs: DataFrame, model: LineModel | None) -> DataFrame:
    """Add ``quality`` (0 to 1), ``is_good`` and ``line_quality`` (each non-blank line's probability of being good).

    The score depends only on the full, untruncated text, so duplicate rows get the same score. No shuffle is
    needed. A null text or one without words scores 0. The 0.3 threshold is inclusive. If ``model`` is ``None``,
    every text scores 0.5.
    """
    schema = "struct<quality: double, lines: array<double>>"
    default_prediction = F.struct(F.lit(0.5), F.lit(None)).cast(schema)
    prediction = (
        make_batch_udf(model.assess, schema)(sanitize_text())
        if model
        else default_prediction
    )
    return (
        docs.withColumn("quality", prediction)
        .withColumns(
            {
                "line_quality": F.col("quality")["lines"],
                "quality": F.col("quality")["quality"],
            }
        )
        .withColumn("is_good", F.col("quality") >= QUALITY_THRESHOLD)
    )


def extract_line_features(texts: pa.Array) -> tuple[Ragged, np.ndarray]:
    """Return a feature vector for each non-blank line, grouped by text, and those lines' lengths in characters."""
    text_bytes = Ragged.of_bytes(texts)
    data = text_bytes.values
    classes = classify_bytes(text_bytes.values)
    starts, ends = find_non_whitespace_runs(text_bytes)
    line_starts = np.union1d(text_bytes.offsets, np.flatnonzero(data == ord("\n")) + 1)
    words = Ragged(
        span_hashes(data, starts.values, ends),
        np.unique(np.searchsorted(starts.values, line_starts)),
    )
    first_word_starts = starts.values[words.offsets[:-1]]
    line_ends = ends[words.offsets[1:] - 1]
    segment_offsets = np.append(
        np.column_stack([first_word_starts, line_ends]), len(data)
    )

    def count_per_line(mask: np.ndarray) -> np.ndarray:
        return Ragged(mask, segment_offsets).reduce(dtype=np.int32)[::2]

    def mean_per_line(word_values: np.ndarray) -> np.ndarray:
        return words.holding(word_values).reduce(dtype=np.float64) / words.lengths

    def count_occurrences(keys: np.ndarray, group_ids: np.ndarray) -> np.ndarray:
        codes, _ = pd.factorize(keys + mix64(group_ids.astype(np.uint64)))
        return np.bincount(codes)[codes]

    ngram_hashes = words.values
    words_remaining = starts.remaining
    for offset in range(1, _REPEAT_WINDOW):
        ngram_hashes = mix64(ngram_hashes) + np.roll(words.values, -offset) * (
            words_remaining > offset
        )
    ngram_counts = count_occurrences(ngram_hashes, starts.owners)
    byte_lengths = line_ends - first_word_starts
    columns = [
        np.log(byte_lengths),
        np.log(byte_lengths / words.lengths),
        *(
            count_per_line(classes == byte_class) / byte_lengths
            for byte_class in (OTHER, DIGIT, CAPITAL)
        ),
        np.log1p(
            count_per_line(np.isin(data, list(_SYMBOLS), kind="sort")) / words.lengths
        ),
        mean_per_line((words.values == np.roll(words.values, 1)) & (words.places > 0)),
        mean_per_line(ngram_counts > 1),
        mean_per_line(np.log(ngram_counts)),
        classes[first_word_starts] == CAPITAL,
        np.isin(data[line_ends - 1], list(_SENTENCE_ENDS)),
    ]
    features = Ragged(
        np.column_stack(columns), np.searchsorted(first_word_starts, text_bytes.offsets)
    )
    return features, count_per_line(data & 0xC0 != 0x80).astype(np.int64)


def forward_backward(
    scores: Ragged, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each line's marginal probability of being good, and the expected transition counts.

    ``scores`` holds each sequence's emission scores for the good label relative to the bad one.
    """
    half_scores = np.clip(scores.values, -_MAX_SCORE, _MAX_SCORE) / 2
    emissions = np.exp([-half_scores, half_scores])
    edge_potentials = np.exp(transitions)
    alpha = _forward_messages(emissions, edge_potentials, scores.places)
    beta = _forward_messages(
        emissions[:, ::-1], edge_potentials.T, scores.remaining[::-1] - 1
    )[:, ::-1]
    unary = alpha * beta / emissions
    next_idx = np.flatnonzero(scores.places > 0)
    pairwise = (
        alpha.take(next_idx - 1, axis=1)[:, None]
        * edge_potentials[:, :, None]
        * beta.take(next_idx, axis=1)
    )
    return unary[1] / unary.sum(axis=0), (pairwise / pairwise.sum(axis=(0, 1))).sum(
        axis=2
    )


def _forward_messages(
    emissions: np.ndarray, edge_potentials: np.ndarray, positions: np.ndarray
) -> np.ndarray:
    """Return the total weight of all paths from the sequence start, per label and line, up to a scale factor.

    This is a cumulative product of 2x2 matrices. A parallel prefix scan computes it for all sequences at once
    in O(log n) passes, where n is the length of the longest sequence.
    """
    products = np.where(positions > 0, edge_potentials[:, :, None], 1) * emissions
    for stride in 2 ** np.arange(int(positions.max(initial=0)).bit_length()):
        indices = np.flatnonzero(positions >= stride)
        combined = np.einsum(
            "abl,bcl->acl",
            products.take(indices - stride, axis=2),
            products.take(indices, axis=2),
        )
        products[:, :, indices] = combined / combined.sum(axis=(0, 1))
    return products[0]
