import hashlib
import json
import os
from itertools import pairwise, product
from random import Random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallywatch.llm import queries
from tallywatch.llm.batches import Ragged
from tallywatch.llm.bpe import (
    BytePairCodec,
    with_decoded_text,
    with_round_trip,
    with_token_ids,
)
from tallywatch.llm.vocabulary import (
    DEFAULT_FILE,
    TOKENIZER_DIR_ENV_VAR,
    ByteVocabulary,
    read_vocabulary,
    split_words,
)
from tests.checks import rows
from tests.llm.corpus import (
    documents,
    collect_in_id_order,
    plan,
    prose,
    stored,
    table,
    with_conflicting_columns,
)

FRAGMENTS = [
    *(
        "'",
        "'s",
        "'ll",
        "re",
        "ve",
        "S",
        "t",
        "the",
        "ing",
        "é",
        "漢",
        "😀",
        "7",
        "½",
        "!",
        "...",
        "\x00",
        "\x1c",
    ),
    *(" ", "  ", "\n", "\t", "\r\n", "\x85", "\xa0", "　", "<|endoftext|>", "<|endof"),
]


@pytest.fixture(scope="module")
def library() -> Tokenizer:
    return Tokenizer.from_file(
        os.path.join(os.environ[TOKENIZER_DIR_ENV_VAR], DEFAULT_FILE)
    )


@pytest.fixture(scope="module")
def codec() -> BytePairCodec:
    return BytePairCodec(read_vocabulary())


def reference_token_ids(
    tokenizer: Tokenizer, texts: list[str | None]
) -> list[list[int]]:
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def toy_vocabulary(merges: list[tuple[bytes, bytes]]) -> ByteVocabulary:
    tokens = [bytes([byte]) for byte in range(256)] + [
        left + right for left, right in merges
    ]
    return ByteVocabulary(
        {token: token_id for token_id, token in enumerate(tokens)}, merges, {}
    )


def reference_bpe_merge(word: bytes, merges: list[tuple[bytes, bytes]]) -> list[bytes]:
    tokens = [bytes([byte]) for byte in word]
    while candidates := [
        (merges.index(pair), i)
        for i, pair in enumerate(pairwise(tokens))
        if pair in merges
    ]:
        pos = min(candidates)[1]
        tokens[pos : pos + 2] = [tokens[pos] + tokens[pos + 1]]
    return tokens


@settings(deadline=None, max_examples=300)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=4), max_size=12).map(
            "".join
        ),
        min_size=1,
    )
)
def test_token_ids_match_reference_tokenizer_and_round_trip(codec, library, texts):
    token_ids = codec.encode(pa.array(texts))
    assert token_ids.to_pylist() == reference_token_ids(library, texts)
    assert codec.decode(token_ids).to_pylist() == texts


def test_unicode_pre_tokenization_matches_reference_tokenizer(library):
    characters = [
        chr(code_point)
        for code_point in range(0x34000)
        if not 0xD800 <= code_point < 0xE000
    ]
    texts = [
        "".join(f"a{c}1{c}!" for c in characters[start : start + 64])
        for start in range(0, len(characters), 64)
    ]
    words = split_words(pa.array(texts))
    word_lengths = words.spread(Ragged.of_bytes(words.distinct).lengths)
    for text, row in zip(texts, word_lengths, strict=True):
        assert row.tolist() == [
            len(word) for word, _ in library.pre_tokenizer.pre_tokenize_str(text)
        ]


@pytest.mark.parametrize("seed", range(8))
def test_verify_accepts_proposal_iff_it_matches_reference_encoding(seed):
    rng = Random(seed)
    tokens = [b"a", b"b"]
    merges = []
    while len(merges) < 14:
        left, right = rng.choices(tokens, k=2)
        if left + right not in tokens and len(left + right) < 6:
            tokens.append(left + right)
            merges.append((left, right))
    vocabulary = toy_vocabulary(merges)
    toy_codec = BytePairCodec(vocabulary)
    raw_words = [
        bytes(word) for length in range(1, 9) for word in product(b"ab", repeat=length)
    ]
    raw_words += [
        bytes(rng.choices(b"ab", k=length)) for length in (63, 64, 65, 200)
    ] + [b"a" * 131]
    words = Ragged.of_bytes(pa.array(raw_words))
    expected = [
        [vocabulary.ids[token] for token in reference_bpe_merge(word, merges)]
        for word in raw_words
    ]
    proposals = toy_codec.propose(words)
    assert toy_codec.verify(proposals).tolist() == [
        proposal.tolist() == ids
        for proposal, ids in zip(proposals, expected, strict=True)
    ]
    assert [row.tolist() for row in toy_codec.merge(words)] == expected


def test_encode_falls_back_to_merge_only_for_rejected_proposals(monkeypatch):
    toy_codec = BytePairCodec(toy_vocabulary([(b"b", b"c"), (b"a", b"b")]))
    original_merge, merged_words = toy_codec.merge, []
    monkeypatch.setattr(
        toy_codec,
        "merge",
        lambda words: merged_words.extend(map(bytes, words)) or original_merge(words),
    )
    assert toy_codec.encode(pa.array(["abc", "abd", "abc"])).to_pylist() == [
        [97, 256],
        [257, 100],
        [97, 256],
    ]
    assert merged_words == [b"abc"]


def test_edge_case_and_very_long_texts_round_trip(spark, codec, library):
    rng = Random(1)
    long_word = "".join(rng.choices("etaoinshr", k=50_000))
    texts = [
        None,
        "",
        "aaaaa",
        "aaaaa",
        " " * 5000 + "x",
        "a<|endoftext|> b",
        long_word,
        prose(rng, 100_000),
    ]
    docs = with_conflicting_columns(documents(spark, texts))
    result = with_round_trip(docs, codec)
    assert collect_in_id_order(result, "token_ids") == reference_token_ids(
        library, texts
    )
    assert collect_in_id_order(result, "decoded_text") == [text or "" for text in texts]
    assert rows(with_decoded_text(with_token_ids(docs.limit(6), codec), codec)) == rows(
        result.limit(6)
    )
    assert result.columns == docs.columns
    assert "Exchange" not in plan(result)
    assert with_round_trip(documents(spark, []), codec).count() == 0


def test_decode_skips_unknown_ids_and_replaces_invalid_utf8(spark, codec, library):
    partial_emoji_ids = reference_token_ids(library, ["😀"])[0][:1]
    edge_case_ids = [None, [], [64, None, -5, 1 << 40, 60_000, 65], partial_emoji_ids]
    encoded_docs = table(
        spark, "doc_id long, token_ids array<long>", enumerate(edge_case_ids)
    )
    assert collect_in_id_order(
        with_decoded_text(encoded_docs, codec), "decoded_text"
    ) == ["", "", "ab", library.decode(partial_emoji_ids)]


def test_rejects_unsupported_tokenizers(tmp_path):
    path = tmp_path / "tokenizer.json"
    path.write_text(
        json.dumps({"model": {"type": "BPE"}, "pre_tokenizer": {"type": "Whitespace"}})
    )
    with pytest.raises(ValueError, match="byte-level"):
        read_vocabulary(str(path))
    with pytest.raises(ValueError, match="earlier merges"):
        BytePairCodec(toy_vocabulary([(b"ab", b"c"), (b"a", b"b")]))


def test_query_hashes_match_reference_tokenizer(spark, sample_tables, library):
    def sha256_hex(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    docs = stored(sample_tables, "documents")
    expected = [
        (
            doc["doc_id"],
            len(ids),
            sha256_hex(",".join(map(str, ids))),
            sha256_hex(library.decode(ids, False)),
        )
        for doc, ids in zip(
            docs,
            reference_token_ids(library, [doc["text"] for doc in docs]),
            strict=True,
        )
    ]
    assert rows(queries.bpe_round_trip(spark, sample_tables)) == sorted(expected)
