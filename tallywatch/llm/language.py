"""Language identification for web pages by Bayesian fusion of text, markup and URL signals.

    P(language | page) ~ P(text | language) * P(declared | language) * P(language | host)

The text likelihood comes from character n-grams. The reliability of declared languages is estimated over all
pages. The host prior is the language distribution of the host's other pages, smoothed hierarchically towards its
domain, its TLD (``suffix``), and finally the TLD's country and the corpus. Each page is left out of its own host prior.
"""

from dataclasses import dataclass
from html import unescape

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallywatch.functions.arrays import index_of, let
from tallywatch.llm.batches import make_batch_udf, pieces, sanitize_text
from tallywatch.llm.training import SampleLimits, sample_labelled_texts
from tallywatch.llm.words import (
    character_ngrams,
    extract_lowercase_words,
    lookup_indices,
)
from tallywatch.operators.skew import broadcast_if_small
from tallywatch.storage import materialize_to_parquet

NGRAM_SIZES = (2, 4)
DEFAULT_SAMPLE_LIMITS = SampleLimits(documents=2000, text_bytes=12_000)
# Smoothing strength: the pseudo-count, in pages, that each level inherits from its parent.
PRIOR_PAGES = 10.0
# Prior probability that a declaration or country-code TLD indicates the correct language.
HINT_WEIGHT = 0.8
# Country-code TLDs with one dominant language.
COUNTRY_SUFFIXES = {
    "de": ("at", "de"),
    "en": ("au", "ie", "nz", "uk", "us"),
    "es": ("ar", "cl", "es", "mx", "pe"),
    "fr": ("fr",),
    "it": ("it",),
    "ja": ("jp",),
    "ko": ("kr",),
    "nl": ("nl",),
    "pl": ("pl",),
    "pt": ("br", "pt"),
    "ru": ("ru",),
    "tr": ("tr",),
    "zh": ("cn", "tw"),
}

_HOST_LEVELS = ("suffix", "domain", "host")
_HOST_PATTERN = r"^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:\s]*[^/?#:\s.])"
_DOMAIN_PATTERN = r"(?<![^.])[^.]+\.(?:(?:ac|co|com|edu|gov|net|org)\.[a-z]{2}|[^.]+)$"
_LANGUAGE_VALUE_PATTERN = r"""\s*=\s*["']?([a-z]{2,3})(?![a-z])"""
# Language declarations in order of precedence: the root element, then meta tags.
_DECLARED_LANGUAGE_PATTERNS = (
    r"(?i)<html\b[^<>]*?[\s:]lang" + _LANGUAGE_VALUE_PATTERN,
    r"(?i)<meta\b(?=[^<>]*(?:content-language|og:locale)(?![\w:]))[^<>]*?\scontent"
    + _LANGUAGE_VALUE_PATTERN,
)
# Comments, code and layout elements, other tags, and oversized numeric entities. Unclosed elements match to the end.
_BOILERPLATE_PATTERN = r"(?is)<(?:!--.*?(?:-->|\z)|(script|style|nav|footer|aside)\b.*?(?:</\1\s*>|\z)|[^<>]*>)|&#\w{9,}"
_MOST_GRAMS, _POOLED_SHARE = 200_000, 0.01


@dataclass(frozen=True)
class TextModel:
    """Character n-gram Naive Bayes. ``log_chances`` is (language, n-gram), with a final zero column for unknowns."""

    languages: list[str]
    grams: pd.Index
    log_chances: np.ndarray

    def log_likelihoods(self, texts: pa.Array) -> pa.Array:
        words = extract_lowercase_words(texts)
        ngrams = character_ngrams(words.distinct, NGRAM_SIZES)
        indices = lookup_indices(self.grams, ngrams.values)
        totals = [
            words.spread(ngrams.holding(log_probs[indices]).reduce()).reduce()
            for log_probs in self.log_chances
        ]
        # Overlapping n-grams count each byte sum(NGRAM_SIZES) times, so rescale to avoid overstating the evidence.
        tempered = np.column_stack(totals) / sum(NGRAM_SIZES)
        return pa.FixedSizeListArray.from_arrays(tempered.ravel(), len(totals)).cast(
            pa.list_(pa.float64())
        )


def train_text_model(
    docs: DataFrame, sample_limits: SampleLimits = DEFAULT_SAMPLE_LIMITS
) -> TextModel | None:
    """Train an n-gram model on a bounded sample of documents with a ``lang``. Return ``None`` if there are none."""
    texts, labels = sample_labelled_texts(
        docs, docs.select("doc_id", F.lower("lang").alias("label")), sample_limits
    )
    languages = sorted(set(labels))
    if not languages:
        return None
    counts = pd.concat(
        [_count_ngrams(texts.filter(labels == language)) for language in languages],
        axis=1,
    ).fillna(0)
    counts = counts.loc[counts.sum(axis=1).sort_index().nlargest(_MOST_GRAMS).index]
    freqs = counts.to_numpy(np.float64).T
    # Smooth towards the pooled distribution so rare n-grams do not favour the language with the least training text.
    per_language = freqs / np.maximum(freqs.sum(axis=1, keepdims=True), 1)
    pooled = freqs.sum(axis=0) / max(freqs.sum(), 1)
    probs = (1 - _POOLED_SHARE) * per_language + _POOLED_SHARE * pooled
    return TextModel(languages, counts.index, np.pad(np.log(probs), [(0, 0), (0, 1)]))


def detect_page_languages(pages: DataFrame, model: TextModel | None) -> DataFrame:
    """Predict the most probable ``lang`` and its ``confidence`` for each row of ``page_id``, ``url`` and ``html``.

    ``host``, ``declared_lang`` and ``text_lang`` expose the signals used. Null, empty, malformed or unknown-language
    signals are ignored, so a page with no signal gets the most common language in the corpus. Pages are never
    truncated. Duplicate rows are each counted and get the same prediction, and ties are broken alphabetically.
    If ``model`` is ``None``, the language is null.
    """
    declarations = (
        _regexp_extract_or_null(F.col("html"), pattern)
        for pattern in _DECLARED_LANGUAGE_PATTERNS
    )
    parsed_df = pages.select(
        "page_id",
        _regexp_extract_or_null(F.lower("url"), _HOST_PATTERN).alias("host"),
        F.lower(F.coalesce(*declarations)).alias("declared_lang"),
        F.regexp_replace("html", _BOILERPLATE_PATTERN, " ").alias("text"),
    )
    if model is None:
        null_cols = {"text_lang": "string", "lang": "string", "confidence": "double"}
        return parsed_df.drop("text").withColumns(
            {name: F.lit(None).cast(dtype) for name, dtype in null_cols.items()}
        )

    def log_likelihoods(escaped_texts: pa.Array) -> pa.Array:
        return model.log_likelihoods(
            pa.array(map(unescape, escaped_texts.to_pylist()), escaped_texts.type)
        )

    scored_df = parsed_df.withColumn(
        "of_text", make_batch_udf(log_likelihoods, "array<double>")(sanitize_text())
    )
    has_text = F.array_min("of_text") < 0
    derived_cols = {
        "vote": F.when(has_text, _softmax(F.col("of_text"))),
        "domain": F.regexp_substr("host", F.lit(_DOMAIN_PATTERN)),
        "suffix": F.substring_index("host", ".", -1),
    }
    evidence = materialize_to_parquet(
        scored_df.drop("text").withColumns(derived_cols), "language-evidence"
    )

    languages = F.lit(model.languages)
    declared_idx = F.coalesce(index_of(languages, F.col("declared_lang")), F.lit(-1))
    corpus_prior, declaration_probs = _corpus_statistics(
        evidence, declared_idx, len(model.languages)
    )
    with_priors, prior = _host_priors(
        evidence, _suffix_prior(model.languages, corpus_prior), len(model.languages)
    )
    declaration_log_probs = F.get(
        F.lit(np.log(declaration_probs).tolist()), declared_idx
    )

    def log_joint(prior_prob: Column, lang_idx: Column) -> Column:
        return (
            F.log(prior_prob)
            + F.col("of_text")[lang_idx]
            + F.coalesce(declaration_log_probs[lang_idx], F.lit(0.0))
        )

    def argmax_language(probs_col: str) -> Column:
        return F.get(languages, index_of(F.col(probs_col), F.array_max(probs_col)))

    return with_priors.withColumn(
        "posterior", _softmax(F.transform(prior, log_joint))
    ).select(
        "page_id",
        "host",
        "declared_lang",
        argmax_language("vote").alias("text_lang"),
        argmax_language("posterior").alias("lang"),
        F.round(F.array_max("posterior"), 9).alias("confidence"),
    )


def _regexp_extract_or_null(text: Column, pattern: str) -> Column:
    """Return the first capture group of the first match, or null if there is none."""
    return let(
        F.regexp_extract(text, pattern, 1),
        lambda extracted: F.when(extracted != "", extracted),
    )


def _count_ngrams(texts: pa.Array) -> pd.Series:
    def count_chunk(chunk: slice) -> pd.Series:
        words = extract_lowercase_words(texts[chunk])
        ngrams = character_ngrams(words.distinct, NGRAM_SIZES)
        return (
            pd.Series(np.bincount(words.texts.values)[ngrams.owners])
            .groupby(ngrams.values)
            .sum()
        )

    return pd.concat(map(count_chunk, pieces(texts))).groupby(level=0).sum()


def _corpus_statistics(
    evidence: DataFrame, declared_idx: Column, n_langs: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the corpus language distribution and P(declared | language), indexed by (declared, language)."""
    votes = np.zeros((n_langs + 1, n_langs))
    for idx, vote_totals in (
        evidence.groupBy(declared_idx).agg(_sum_vectors("vote", n_langs)).collect()
    ):
        votes[idx] = vote_totals
    language_counts = votes.sum(axis=0) + PRIOR_PAGES / n_langs
    declaration_counts = votes[:-1] + PRIOR_PAGES * (
        HINT_WEIGHT * np.eye(n_langs) + (1 - HINT_WEIGHT) / n_langs
    )
    return (
        language_counts / language_counts.sum(),
        declaration_counts / declaration_counts.sum(axis=0),
    )


def _suffix_prior(languages: list[str], corpus_prior: np.ndarray) -> Column:
    country_priors = (
        HINT_WEIGHT * np.eye(len(languages)) + (1 - HINT_WEIGHT) * corpus_prior
    )
    country_cases = (
        F.when(F.col("suffix").isin(*COUNTRY_SUFFIXES[language]), F.lit(probs.tolist()))
        for language, probs in zip(languages, country_priors, strict=True)
        if language in COUNTRY_SUFFIXES
    )
    return F.coalesce(*country_cases, F.lit(corpus_prior.tolist()))


def _host_priors(
    evidence: DataFrame, prior: Column, n_langs: int
) -> tuple[DataFrame, Column]:
    """Return the pages joined with their suffix, domain and host vote totals, and ``prior`` updated at each level."""
    host_votes = materialize_to_parquet(
        evidence.groupBy(*_HOST_LEVELS).agg(
            _sum_vectors("vote", n_langs).alias("votes")
        ),
        "host-votes",
    )

    def update_prior(parent_prior: Column, votes: Column) -> Column:
        def log_smoothed_count(parent_prob: Column, lang_idx: Column) -> Column:
            leave_one_out_votes = votes[lang_idx] - F.coalesce(
                F.col("vote")[lang_idx], F.lit(0.0)
            )
            return F.log(
                F.greatest(leave_one_out_votes, F.lit(0.0)) + PRIOR_PAGES * parent_prob
            )

        return _softmax(F.transform(parent_prior, log_smoothed_count))

    for level in _HOST_LEVELS:
        level_votes = host_votes.groupBy(level).agg(
            _sum_vectors("votes", n_langs).alias(f"{level}_votes")
        )
        evidence = evidence.join(
            broadcast_if_small(materialize_to_parquet(level_votes, f"{level}-votes")),
            level,
            "left",
        )
        prior = update_prior(prior, F.col(f"{level}_votes"))
    return evidence, prior


def _sum_vectors(vector_col: str, length: int) -> Column:
    return F.array(
        *(F.coalesce(F.sum(F.col(vector_col)[i]), F.lit(0.0)) for i in range(length))
    )


def _softmax(log_weights: Column) -> Column:
    """Convert unnormalized log probabilities to probabilities that sum to 1."""

    def stable_exp(logits: Column) -> Column:
        return let(
            F.array_max(logits),
            lambda max_logit: F.transform(
                logits, lambda logit: F.exp(logit - max_logit)
            ),
        )

    def normalize(weights: Column) -> Column:
        total = F.aggregate(weights, F.lit(0.0), lambda acc, weight: acc + weight)
        return let(
            total,
            lambda denominator: F.transform(
                weights, lambda weight: weight / denominator
            ),
        )

    return let(let(log_weights, stable_exp), normalize)
