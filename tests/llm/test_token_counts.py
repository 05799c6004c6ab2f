import os
from random import Random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from tallywatch.llm import queries
from tallywatch.llm.token_counts import PieceCounter, with_token_counts
from tallywatch.llm.vocabulary import (
    DEFAULT_FILE,
    TOKENIZER_DIR_ENV_VAR,
    read_vocabulary,
)
from tests.checks import rows
from tests.llm.corpus import (
    documents,
    collect_in_id_order,
    plan,
    prose,
    stored,
    with_conflicting_columns,
)

SUBWORD_SETS = st.sets(
    st.text("abc", min_size=1, max_size=5).map(str.encode), max_size=20
)


@pytest.fixture(scope="module")
def word_piece() -> Tokenizer:
    """Build a greedy Hugging Face WordPiece tokenizer from the byte-level vocabulary."""
    vocabulary = Tokenizer.from_file(
        os.path.join(os.environ[TOKENIZER_DIR_ENV_VAR], DEFAULT_FILE)
    ).get_vocab()
    tokenizer = Tokenizer(
        models.WordPiece(
            vocabulary, continuing_subword_prefix="", max_input_chars_per_word=1 << 20
        )
    )
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    return tokenizer


def reference_token_count(
    word: bytes, initial_subwords: set[bytes], continuing_subwords: set[bytes]
) -> int:
    count = 0
    while word:
        matches = [
            subword
            for subword in (continuing_subwords if count else initial_subwords)
            if word.startswith(subword)
        ]
        if not matches:
            return 1
        word, count = word[max(map(len, matches)) :], count + 1
    return count


@settings(deadline=None, max_examples=400)
@given(
    SUBWORD_SETS, SUBWORD_SETS, st.lists(st.text("abc", max_size=12).map(str.encode))
)
def test_automaton_counts_match_greedy_reference(
    initial_subwords, continuing_subwords, words
):
    initial_subwords, continuing_subwords = initial_subwords | {
        b"a"
    }, continuing_subwords | {b"a", b"b"}
    split_vocab_counter = PieceCounter(initial_subwords, continuing_subwords)
    shared_vocab_counter = PieceCounter(continuing_subwords)
    assert list(map(split_vocab_counter.count, words)) == [
        reference_token_count(word, initial_subwords, continuing_subwords)
        for word in words
    ]
    assert list(map(shared_vocab_counter.count, words)) == [
        reference_token_count(word, continuing_subwords, continuing_subwords)
        for word in words
    ]


def test_wordpiece_skips_whitespace_and_counts_unknown_word_as_one_token():
    counter = PieceCounter.of_word_pieces(
        ["a", "abcdx", "##b", "##c", "##cdy", "##dz", "!"]
    )
    assert counter.count_texts(
        pa.array(["abcdz", "abcd", " abcdx \n abcdy!", "  "])
    ).to_pylist() == [4, 1, 5, 0]


def test_very_long_word_is_counted_in_linear_time():
    assert PieceCounter([b"a", b"a" * 5000 + b"b"]).count(b"a" * 1_000_000) == 1_000_000


def test_handles_edge_cases_and_very_long_texts(spark, word_piece):
    texts = [
        None,
        "",
        "it's  漢😀\n",
        "it's  漢😀\n",
        "<|endoftext|>",
        prose(Random(1), 100_000),
    ]
    counter = PieceCounter.of_byte_vocabulary(read_vocabulary())
    docs_df = with_conflicting_columns(documents(spark, texts))
    token_counts_df = with_token_counts(docs_df, counter)
    assert collect_in_id_order(token_counts_df, "n_tokens") == [
        len(word_piece.encode(text or "")) for text in texts
    ]
    assert token_counts_df.columns == docs_df.columns
    assert "Exchange" not in plan(token_counts_df)
    assert with_token_counts(documents(spark, []), counter).count() == 0


def test_query_matches_reference_tokenizer(spark, sample_tables, word_piece):
    expected = [
        (doc["doc_id"], len(word_piece.encode(doc["text"])))
        for doc in stored(sample_tables, "documents")
    ]
    assert rows(queries.token_counts(spark, sample_tables)) == sorted(expected)
