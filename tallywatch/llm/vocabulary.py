"""Byte-level vocabularies in the ``tokenizer.json`` format, and the way they split text into words."""

import json
import os
import re
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from tallywatch.llm.batches import Ragged
from tallywatch.llm.words import LETTER, SPACE, Words, classify_bytes

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
DEFAULT_FILE = "byte_bpe_50k.json"

# Suffixes that form a separate word together with the preceding apostrophe.
_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")
# Bytes that a vocabulary file maps to the same code point. The rest map to consecutive code points from U+0100.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_UNSUPPORTED_OPTIONS = (
    "dropout",
    "continuing_subword_prefix",
    "end_of_word_suffix",
    "ignore_merges",
)
_UNSUPPORTED_MATCHING = ("single_word", "lstrip", "rstrip")


@dataclass(frozen=True)
class ByteVocabulary:
    """Token IDs keyed by bytes, BPE merges in priority order, and special tokens that may appear literally in text."""

    ids: dict[bytes, int]
    merges: list[tuple[bytes, bytes]]
    special: dict[bytes, int]


def read_vocabulary(path: str | None = None) -> ByteVocabulary:
    """Read a local tokenizer file, by default from ``$TOKENIZER_DIR``. Truncation and padding settings are ignored.

    Raises ``ValueError`` if the tokenizer normalizes text or pre-tokenizes it differently from ``split_words``.
    """
    path = path or os.path.join(os.environ[TOKENIZER_DIR_ENV_VAR], DEFAULT_FILE)
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    model = spec["model"]
    pre_tokenizer = spec.get("pre_tokenizer") or {}
    added_tokens = spec.get("added_tokens", [])
    if (
        (
            model.get("type", "BPE"),
            pre_tokenizer.get("type"),
            pre_tokenizer.get("use_regex", True),
        )
        != ("BPE", "ByteLevel", True)
        or spec.get("normalizer")
        or pre_tokenizer.get("add_prefix_space")
        or any(model.get(option) for option in _UNSUPPORTED_OPTIONS)
        or any(
            token.get(option)
            for token in added_tokens
            for option in _UNSUPPORTED_MATCHING
        )
    ):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer.")

    byte_decoder = dict(
        enumerate(sorted(set(range(256)).difference(_PRINTABLE)), start=0x100)
    )
    token_bytes = {
        token: token.translate(byte_decoder).encode("latin-1", "replace")
        for token in model["vocab"]
    }
    pairs = (
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    )
    return ByteVocabulary(
        ids={
            token_bytes[token]: token_id for token, token_id in model["vocab"].items()
        },
        merges=[(token_bytes[left], token_bytes[right]) for left, right in pairs],
        special={token["content"].encode(): token["id"] for token in added_tokens},
    )


def split_words(texts: pa.Array, special_tokens: tuple[bytes, ...] = ()) -> Words:
    """Pre-tokenize texts into words, preserving every byte. Tokens never cross word boundaries.

    A word is a special token, a contraction such as ``'ll``, a run of letters, digits or other symbols with
    an optional leading space, or any remaining whitespace.
    """
    text_bytes = Ragged.of_bytes(texts)
    data = text_bytes.values
    special_spans = _find_special_token_spans(text_bytes, special_tokens)
    is_hard_boundary = np.zeros(len(data) + 1, bool)
    is_hard_boundary[text_bytes.offsets] = is_hard_boundary[special_spans.ravel()] = (
        True
    )
    classes = np.minimum(classify_bytes(data), LETTER)
    is_boundary = is_hard_boundary.copy()
    is_boundary[1:-1] |= classes[1:] != classes[:-1]

    # Split off the last whitespace character before a word, and attach it to the word if it is a space.
    is_whitespace_end = (classes[:-1] == SPACE) & (
        is_boundary[1:-1] > is_hard_boundary[1:-1]
    )
    is_boundary[:-2] |= is_whitespace_end & (data[:-1] < 0x80)
    is_boundary[1:-1] &= ~(is_whitespace_end & (data[:-1] == ord(" ")))
    multibyte_ends = np.flatnonzero(is_whitespace_end & (data[:-1] >= 0x80))
    is_boundary[
        np.where(
            data[multibyte_ends - 1] >= 0xC0, multibyte_ends - 1, multibyte_ends - 2
        )
    ] = True

    apostrophes = np.flatnonzero((data == ord("'")) & is_boundary[:-1])
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for offset, byte in enumerate(suffix, start=1):
            matches = matches[~is_hard_boundary[matches + offset]]
            matches = matches[data[matches + offset] == byte]
        is_boundary[matches + 1], is_boundary[matches + 1 + len(suffix)] = False, True
    for start, end in special_spans:
        is_boundary[start + 1 : end] = False

    boundaries = np.flatnonzero(is_boundary)
    return Words.of(
        Ragged(data, boundaries).to_binary(),
        np.searchsorted(boundaries, text_bytes.offsets),
    )


def _find_special_token_spans(
    texts: Ragged, special_tokens: tuple[bytes, ...]
) -> np.ndarray:
    pattern = re.compile(
        b"|".join(map(re.escape, sorted(special_tokens, key=len, reverse=True)))
    )
    bounds = pairwise(texts.offsets.tolist()) if special_tokens else []
    spans = [
        match.span()
        for start, end in bounds
        for match in pattern.finditer(texts.values.data, start, end)
    ]
    return np.array(spans, np.int64).reshape(-1, 2)
