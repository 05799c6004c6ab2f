import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tallywatch.llm import batches
from tallywatch.llm.batches import Ragged
from tallywatch.llm.training import SampleLimits, sample_labelled_texts
from tallywatch.llm.words import (
    character_ngrams,
    hash_lowercase_words,
    extract_lowercase_words,
)
from tests.llm.corpus import documents, labels


@settings(deadline=None)
@given(st.lists(st.text("abAé É漢1 ,\n\x00😀", max_size=40), min_size=1, max_size=5))
def test_words_and_hashes_match_regex_tokenization(texts):
    expected = [re.findall(r"[^\W_]+", text.lower()) for text in texts]
    batch = pa.array(["sliced off", *texts])[1:]
    tokenized = extract_lowercase_words(batch)
    assert [
        [tokenized.distinct[word_index].as_py().decode() for word_index in row]
        for row in tokenized.texts
    ] == expected
    pairs = set(
        zip(sum(expected, []), hash_lowercase_words(batch).values.tolist(), strict=True)
    )
    assert (
        len(pairs)
        == len({word for word, _ in pairs})
        == len({word_hash for _, word_hash in pairs})
    )


def test_character_ngrams_include_word_boundaries():
    ngrams = character_ngrams(pa.array([b"abc", b"x"], pa.large_binary()), (2, 4))
    decoded = [
        [ngram.to_bytes(8, "little").rstrip(b"\0") for ngram in row.tolist()]
        for row in ngrams
    ]
    assert decoded == [[b" a", b" abc", b"ab", b"abc ", b"bc", b"c "], [b" x", b"x "]]


def test_empty_rows_reduce_to_zero():
    assert Ragged.of_lengths(
        np.array([1, 2, 3]), np.array([0, 2, 0, 1, 0])
    ).reduce().tolist() == [0, 3, 0, 3, 0]


def test_row_exceeding_chunk_size_is_not_split(monkeypatch):
    monkeypatch.setattr(batches, "PIECE_SIZE", 4)
    texts = pa.array(["ab", "cd", "e", "a long one", "", "f"])
    chunks = [texts[chunk_slice].to_pylist() for chunk_slice in batches.pieces(texts)]
    assert chunks == [["ab", "cd"], ["e"], ["a long one"], ["", "f"]]


def test_sample_is_bounded_balanced_and_independent_of_partitioning(spark):
    docs_df = documents(
        spark, [None, "", "too long " * 9, *(f"text {i}" for i in range(997))]
    )
    labels_df = labels(spark, [1] * 100 + [None] * 50 + [0] * 900)
    limits = SampleLimits(documents=100, text_bytes=20)
    texts, sampled_labels = sample_labelled_texts(docs_df, labels_df, limits)
    assert 90 <= len(texts) <= 100
    assert 35 <= sampled_labels.sum() <= 65
    assert all(text.startswith("text") for text in texts.to_pylist())
    assert (
        sample_labelled_texts(
            docs_df.union(docs_df).repartition(7), labels_df.repartition(3), limits
        )[0]
        == texts
    )
