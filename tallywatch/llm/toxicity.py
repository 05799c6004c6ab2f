"""Score toxicity with a recurrent network applied to overlapping windows of each text.

Each word has two feature types: the word itself, and its character n-grams, which generalize to spellings not
seen in training. Each type contributes a learned embedding and the log ratio of its counts in toxic and clean
texts. Training uses each text's highest-scoring window, so document-level labels are sufficient. The final
score combines that window with the fraction of suspect windows, as described in ``pooling``.
"""

from dataclasses import dataclass, replace
from itertools import cycle, islice

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallywatch.llm import recurrent
from tallywatch.llm.batches import Ragged, make_batch_udf, sanitize_text
from tallywatch.llm.pooling import WindowPooling
from tallywatch.llm.training import (
    Adam,
    SampleLimits,
    Weights,
    sample_labelled_texts,
    sigmoid,
)
from tallywatch.llm.words import (
    character_ngrams,
    extract_lowercase_words,
    lookup_indices,
    span_hashes,
)

WINDOW_WORDS, STRIDE = 24, 16
NGRAM_SIZES = (5, 8)
TOXICITY_THRESHOLD = 0.5
DEFAULT_SAMPLE_LIMITS = SampleLimits(documents=6000, text_bytes=12_000)

_EMBEDDING_DIM = 4
_PSEUDO_COUNT, _ALARMING_EVIDENCE = 4.0, 2.0
_STEPS, _RATE, _EMBEDDING_RATE = 300, 0.01, 0.02
_TEXTS_PER_STEP, _TEXTS_PER_COUNT = 16, 256
# Windows per forward pass, sized so that intermediate arrays stay in the CPU cache.
_WINDOW_BATCH_SIZE = 512


@dataclass(frozen=True)
class Lexicon:
    """Word or n-gram vocabulary of the training sample. The arrays end with a zero row for out-of-vocabulary keys."""

    keys: pd.Index
    counts: np.ndarray
    toxic_share: float
    embeddings: np.ndarray

    @classmethod
    def counted(cls, keys: np.ndarray, counts: np.ndarray) -> "Lexicon":
        """Build a lexicon from distinct keys and their (clean, toxic) counts, dropping keys seen only once."""
        toxic_share = (counts[:, 1].sum() + 1) / (counts.sum() + 2)
        is_frequent = counts.sum(axis=1) > 1
        padded = np.vstack([counts[is_frequent], np.zeros((1, 2), np.float32)])
        return cls(
            pd.Index(keys[is_frequent]),
            padded,
            float(toxic_share),
            np.zeros((len(padded), _EMBEDDING_DIM), np.float32),
        )

    def entries(self, keys: Ragged) -> Ragged:
        return keys.holding(lookup_indices(self.keys, keys.values).astype(np.int32))

    def embedded(self, entry_ids: Ragged) -> np.ndarray:
        """Return the mean embedding of each word's lexicon entries."""
        sums = entry_ids.holding(
            self.embeddings.take(entry_ids.values, axis=0)
        ).reduce()
        return sums / np.maximum(entry_ids.lengths, 1)[:, None]

    def evidence(self, counts: np.ndarray) -> np.ndarray:
        """Return the log ratio of toxic to clean counts, smoothed towards 0 for low counts."""
        toxic = counts[:, 1] / self.toxic_share
        clean = counts[:, 0] / (1 - self.toxic_share)
        return np.log((toxic + _PSEUDO_COUNT) / (clean + _PSEUDO_COUNT))


@dataclass(frozen=True)
class _EncodedTexts:
    """Dictionary-encoded texts, with each distinct word's entry IDs and maximum log-count ratio per lexicon."""

    texts: Ragged
    entries: list[Ragged]
    evidence: list[np.ndarray]


@dataclass(frozen=True)
class ToxicityModel:
    lexicons: list[Lexicon]
    weights: Weights
    pooling: WindowPooling

    def scores(self, texts: pa.Array) -> pa.Array:
        word_ids, keys = _extract_lexicon_keys(texts)
        entries = self._entries(keys)
        evidence = [
            entry_ids.holding(
                lexicon.evidence(lexicon.counts)[entry_ids.values]
            ).reduce(np.maximum)
            for lexicon, entry_ids in zip(self.lexicons, entries, strict=True)
        ]
        return pa.array(
            self.pooling.chances(
                self._window_logits(_EncodedTexts(word_ids, entries, evidence))
            )
        )

    def _window_logits(self, encoded: _EncodedTexts) -> Ragged:
        windows = _split_into_windows(encoded.texts)
        return windows.holding(self._logits(self._vectors(encoded), windows.values))

    def _entries(self, keys: list[Ragged]) -> list[Ragged]:
        return [
            lexicon.entries(word_keys)
            for lexicon, word_keys in zip(self.lexicons, keys, strict=True)
        ]

    def _vectors(self, encoded: _EncodedTexts) -> np.ndarray:
        """Build the input vector for each distinct word, plus a final zero row for padding."""
        embeddings = [
            lexicon.embedded(entry_ids)
            for lexicon, entry_ids in zip(self.lexicons, encoded.entries, strict=True)
        ]
        columns = [*embeddings, *encoded.evidence, np.ones(len(embeddings[0]))]
        return np.pad(np.column_stack(columns).astype(np.float32), [(0, 1), (0, 0)])

    def _trace(
        self, vectors: np.ndarray, windows: np.ndarray
    ) -> recurrent.ForwardCache:
        return recurrent.forward(
            self.weights, vectors.take(windows.T, axis=0), windows.T >= 0
        )

    def _logits(self, vectors: np.ndarray, windows: np.ndarray) -> np.ndarray:
        batches = np.array_split(windows, len(windows) // _WINDOW_BATCH_SIZE + 1)
        return np.concatenate([self._trace(vectors, batch).logits for batch in batches])

    @classmethod
    def fitted(cls, texts: pa.Array, is_toxic: np.ndarray) -> "ToxicityModel":
        lexicons = _build_lexicons(texts, is_toxic)
        prior_weights = np.array(
            [
                *[0] * len(lexicons) * _EMBEDDING_DIM,
                *[1 / len(lexicons)] * len(lexicons),
                -_ALARMING_EVIDENCE,
            ]
        )
        model = cls(
            lexicons,
            recurrent.init_weights(prior_weights, np.random.default_rng(0)),
            WindowPooling.untrained(),
        )
        optimizer = Adam(model.weights)
        batches = [
            slice(start, start + _TEXTS_PER_STEP)
            for start in range(0, len(texts), _TEXTS_PER_STEP)
        ]
        for step, batch in enumerate(islice(cycle(batches), _STEPS)):
            encoded = model._as_unseen(texts[batch], is_toxic[batch])
            model._learn(
                encoded,
                is_toxic[batch],
                optimizer,
                pace=min(1, 2 * (1 - step / _STEPS)),
            )
        batch_logits = [
            model._window_logits(model._as_unseen(texts[batch], is_toxic[batch]))
            for batch in batches
        ]
        return replace(
            model, pooling=WindowPooling.fitted(Ragged.stacked(batch_logits), is_toxic)
        )

    def _as_unseen(self, texts: pa.Array, is_toxic: np.ndarray) -> _EncodedTexts:
        """Encode a training batch, excluding its own counts from the log-count ratios to prevent label leakage."""
        word_ids, keys = _extract_lexicon_keys(texts)
        counts = _document_frequencies(word_ids, is_toxic)
        entries = self._entries(keys)
        evidence = []
        for lexicon, entry_ids in zip(self.lexicons, entries, strict=True):
            indices, distinct_ids = pd.factorize(entry_ids.values)
            out_of_batch_counts = lexicon.counts[distinct_ids] - _sum_by_index(
                indices, counts.repeat(entry_ids.lengths, axis=0)
            )
            out_of_batch_counts[out_of_batch_counts.sum(axis=1) <= 1] = 0
            evidence.append(
                entry_ids.holding(
                    lexicon.evidence(out_of_batch_counts)[indices]
                ).reduce(np.maximum)
            )
        return _EncodedTexts(word_ids, entries, evidence)

    def _learn(
        self, encoded: _EncodedTexts, is_toxic: np.ndarray, optimizer: Adam, pace: float
    ) -> None:
        """Take one gradient step on the cross-entropy of each text's highest-scoring window, scaled by ``pace``."""
        vectors = self._vectors(encoded)
        windows = _split_into_windows(encoded.texts)
        by_text_and_logit = np.lexsort(
            [self._logits(vectors, windows.values), windows.owners]
        )
        has_words = windows.lengths > 0
        top_windows = windows.values[
            by_text_and_logit[windows.offsets[1:][has_words] - 1]
        ]
        cache = self._trace(vectors, top_windows)
        gradients, d_windows = recurrent.backward(
            self.weights, cache, sigmoid(cache.logits) - is_toxic[has_words]
        )
        optimizer.step(gradients, _RATE * pace)

        word_ids = top_windows.T[top_windows.T >= 0]
        d_words = d_windows[top_windows.T >= 0]
        for i, (lexicon, entry_ids) in enumerate(
            zip(self.lexicons, encoded.entries, strict=True)
        ):
            active_ids = entry_ids.take(word_ids)
            d_embeddings = (
                d_words[:, i * _EMBEDDING_DIM : (i + 1) * _EMBEDDING_DIM]
                / np.maximum(active_ids.lengths, 1)[:, None]
            )
            np.subtract.at(
                lexicon.embeddings,
                active_ids.values,
                _EMBEDDING_RATE * pace * d_embeddings[active_ids.owners],
            )
            lexicon.embeddings[-1] = 0


def train_toxicity(
    docs: DataFrame, labels: DataFrame, limits: SampleLimits = DEFAULT_SAMPLE_LIMITS
) -> ToxicityModel | None:
    """Fit the network on a sample bounded by ``limits``. ``labels`` has ``doc_id`` and ``label`` (1 for toxic).

    Returns ``None`` unless the sample contains both toxic and clean texts.
    """
    texts, targets = sample_labelled_texts(docs, labels, limits)
    is_toxic = targets == 1
    return (
        ToxicityModel.fitted(texts, is_toxic)
        if is_toxic.any() and not is_toxic.all()
        else None
    )


def with_toxicity(docs: DataFrame, model: ToxicityModel | None) -> DataFrame:
    """Add a ``toxicity`` score from 0 to 1 and an ``is_toxic`` flag, without a shuffle.

    The score depends only on the text, which is never truncated, so duplicate rows get the same score. Text that
    is null or has no words scores 0, as does every row if ``model`` is ``None``. A score of exactly 0.5 is toxic.
    """
    score = (
        make_batch_udf(model.scores, "double")(sanitize_text()) if model else F.lit(0.0)
    )
    return docs.withColumn("toxicity", score).withColumn(
        "is_toxic", F.col("toxicity") >= TOXICITY_THRESHOLD
    )


def _extract_lexicon_keys(texts: pa.Array) -> tuple[Ragged, list[Ragged]]:
    """Return each text's word IDs, and each distinct word's keys for the word and n-gram lexicons."""
    words = extract_lowercase_words(texts)
    word_bytes = Ragged.of_bytes(words.distinct)
    hashes = span_hashes(
        word_bytes.values, word_bytes.offsets[:-1], word_bytes.offsets[1:]
    )
    return words.texts, [
        Ragged(hashes, np.arange(len(hashes) + 1)),
        character_ngrams(words.distinct, NGRAM_SIZES),
    ]


def _build_lexicons(texts: pa.Array, is_toxic: np.ndarray) -> list[Lexicon]:
    """Build the lexicons in batches, so that only distinct keys are held in memory for the full sample."""
    key_counts = [(np.empty(0, np.uint64), np.empty((0, 2), np.float32))] * 2
    for start in range(0, len(texts), _TEXTS_PER_COUNT):
        word_ids, keys = _extract_lexicon_keys(texts.slice(start, _TEXTS_PER_COUNT))
        counts = _document_frequencies(word_ids, is_toxic[start:])
        for i, word_keys in enumerate(keys):
            seen_keys, totals = key_counts[i]
            distinct_keys, indices = np.unique(
                np.append(seen_keys, word_keys.values), return_inverse=True
            )
            key_counts[i] = distinct_keys, _sum_by_index(
                indices, np.vstack([totals, counts.repeat(word_keys.lengths, axis=0)])
            )
    return [Lexicon.counted(*keys_and_counts) for keys_and_counts in key_counts]


def _document_frequencies(texts: Ragged, is_toxic: np.ndarray) -> np.ndarray:
    """Count the (clean, toxic) texts that contain each distinct word."""
    word_ids, text_ids = np.divmod(
        pd.unique(texts.values.astype(np.int64) * len(texts) + texts.owners), len(texts)
    )
    return _sum_by_index(
        word_ids, np.column_stack([~is_toxic[text_ids], is_toxic[text_ids]])
    )


def _sum_by_index(indices: np.ndarray, rows: np.ndarray) -> np.ndarray:
    return np.column_stack([np.bincount(indices, column) for column in rows.T]).astype(
        np.float32
    )


def _split_into_windows(texts: Ragged) -> Ragged:
    """Split each text into sliding windows of words.

    The last window is aligned to the end of the text, so only texts shorter than one window are padded (with -1).
    """
    last_starts = np.maximum(texts.lengths - WINDOW_WORDS, 0)
    counts = np.where(texts.lengths > 0, 1 + (last_starts + STRIDE - 1) // STRIDE, 0)
    windows = Ragged.of_lengths(np.repeat(np.arange(len(texts)), counts), counts)
    text_ids = windows.values
    starts = texts.offsets[text_ids] + np.minimum(
        windows.places * STRIDE, last_starts[text_ids]
    )
    word_ids = np.lib.stride_tricks.sliding_window_view(
        np.pad(texts.values, (0, WINDOW_WORDS)), WINDOW_WORDS
    )[starts]
    word_ids[np.arange(WINDOW_WORDS) >= texts.lengths[text_ids, None]] = -1
    return windows.holding(word_ids)
