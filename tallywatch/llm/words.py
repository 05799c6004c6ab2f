"""Split a batch of texts into dictionary-encoded words, so that expensive work runs once per distinct word."""

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from tallywatch.llm.batches import Ragged

SPACE, OTHER, DIGIT, LETTER, CAPITAL = range(5)

# Arrow treats the four ASCII separators as whitespace, but Unicode's White_Space property does not.
_SEPARATORS = slice(0x1C, 0x20)
# Multipliers of the SplitMix64 finalizer.
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
# Masks for the first 0 to 8 bytes of a little-endian 64-bit integer.
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words. ``texts`` lists each text's words in order, as indices into ``distinct``."""

    texts: Ragged
    distinct: pa.Array

    @classmethod
    def of(cls, words: pa.Array, offsets: np.ndarray) -> "Words":
        encoded = words.dictionary_encode()
        return cls(Ragged(encoded.indices.to_numpy(), offsets), encoded.dictionary)

    def spread(self, word_values: np.ndarray) -> Ragged:
        """Map each text's words to ``word_values``, which holds one value per distinct word."""
        return self.texts.holding(word_values[self.texts.values])


def classify_bytes(data: np.ndarray) -> np.ndarray:
    """Label each byte of UTF-8 text with the class of the character it belongs to."""
    ascii_classes = _classify_characters(pa.array(map(chr, range(256))))
    ascii_classes[_SEPARATORS] = OTHER
    classes = np.frombuffer(
        bytearray(data).translate(ascii_classes.tobytes()), np.uint8
    )
    non_ascii_indices = np.flatnonzero(data >= 0x80)
    non_ascii_bytes = data[non_ascii_indices]
    characters = Ragged(
        non_ascii_bytes,
        np.append(np.flatnonzero(non_ascii_bytes >= 0xC0), len(non_ascii_bytes)),
    )
    classes[non_ascii_indices] = np.repeat(
        _classify_characters(characters.to_binary().view(pa.large_string())),
        characters.lengths,
    )
    return classes


def find_byte_runs(texts: Ragged, mask: np.ndarray) -> tuple[Ragged, np.ndarray]:
    """Return the start offsets (grouped by text) and end offsets of byte runs where ``mask`` is true."""
    is_continuation = np.zeros(len(mask) + 1, bool)
    np.logical_and(mask[1:], mask[:-1], out=is_continuation[1:-1])
    is_continuation[texts.offsets] = False
    starts = np.flatnonzero(mask > is_continuation[:-1])
    return (
        Ragged(starts, np.searchsorted(starts, texts.offsets)),
        np.flatnonzero(mask > is_continuation[1:]) + 1,
    )


def find_non_whitespace_runs(texts: Ragged) -> tuple[Ragged, np.ndarray]:
    """Apply ``find_byte_runs`` to all bytes other than ASCII whitespace."""
    data = texts.values
    return find_byte_runs(
        texts, (data != ord(" ")) & ((data < ord("\t")) | (data > ord("\r")))
    )


def extract_lowercase_words(texts: pa.Array) -> Words:
    """Extract lowercased runs of letters and digits."""
    data, starts, ends = _find_lowercase_word_runs(texts)
    words_and_gaps = Ragged(
        data, np.append(np.column_stack([starts.values, ends]), len(data))
    ).to_binary()
    return Words.of(
        words_and_gaps.take(np.arange(0, len(words_and_gaps), 2)), starts.offsets
    )


def hash_lowercase_words(texts: pa.Array) -> Ragged:
    """Return 64-bit hashes of each text's words, as defined by ``extract_lowercase_words``."""
    data, starts, ends = _find_lowercase_word_runs(texts)
    return starts.holding(span_hashes(data, starts.values, ends))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each byte span by summing its 8-byte blocks, each mixed with its position."""
    blocks = _sliding_uint64(data)
    lengths = ends - starts

    def hash_blocks(positions: np.ndarray, bytes_left: np.ndarray) -> np.ndarray:
        content = blocks[positions] & _LOW_BYTE_MASKS[np.minimum(bytes_left, 8)]
        return mix64(content ^ mix64(bytes_left.astype(np.uint64)))

    hashes = hash_blocks(starts, lengths)
    multiblock_indices = np.flatnonzero(lengths > 8)
    extra_block_counts = (lengths[multiblock_indices] - 1) // 8
    spans = Ragged.of_lengths(
        np.repeat(multiblock_indices, extra_block_counts), extra_block_counts
    )
    positions = starts[spans.values] + 8 * (spans.places + 1)
    hashes[multiblock_indices] += spans.holding(
        hash_blocks(positions, ends[spans.values] - positions)
    ).reduce()
    return hashes


def shingle_hashes(word_hashes: Ragged, width: int) -> Ragged:
    """Hash every run of ``width`` word hashes. A shorter text yields one shingle, and an empty text yields none."""
    remaining = word_hashes.remaining
    combined = word_hashes.values.copy()
    for offset in range(1, width):
        prefix_hashes = combined[:-offset]
        np.copyto(
            prefix_hashes,
            prefix_hashes * _MIX_MULTIPLIERS[0] + word_hashes.values[offset:],
            where=remaining[:-offset] > offset,
        )
    is_shingle = remaining >= width
    is_shingle[word_hashes.offsets[:-1][word_hashes.lengths > 0]] = True
    return word_hashes.holding(mix64(combined)).where(is_shingle)


def character_ngrams(words: pa.Array, sizes: tuple[int, ...]) -> Ragged:
    """Return each word's byte n-grams of the given ``sizes`` (at most 8) packed as integers. Spaces mark word boundaries."""
    space = pa.scalar(b" ", words.type)
    separator = pa.scalar(b"", words.type)
    padded = Ragged.of_bytes(
        pc.binary_join_element_wise(space, words, space, separator)
    )
    ngrams = _sliding_uint64(padded.values)[:-1, None] & _LOW_BYTE_MASKS[list(sizes)]
    in_bounds = padded.remaining[:, None] >= np.array(sizes)
    return Ragged(ngrams.ravel(), padded.offsets * len(sizes)).where(in_bounds.ravel())


def lookup_indices(vocabulary: pd.Index, keys: np.ndarray) -> np.ndarray:
    """Return each key's index in ``vocabulary``, or ``len(vocabulary)`` for unknown keys."""
    indices = vocabulary.get_indexer(keys)
    indices[indices < 0] = len(vocabulary)
    return indices


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mix of unsigned 64-bit integers."""
    values = (values ^ values >> np.uint64(30)) * _MIX_MULTIPLIERS[0]
    values ^= values >> np.uint64(27)
    values *= _MIX_MULTIPLIERS[1]
    values ^= values >> np.uint64(31)
    return values


def _find_lowercase_word_runs(texts: pa.Array) -> tuple[np.ndarray, Ragged, np.ndarray]:
    lowered = Ragged.of_bytes(pc.utf8_lower(texts))
    return lowered.values, *find_byte_runs(
        lowered, classify_bytes(lowered.values) >= DIGIT
    )


def _classify_characters(characters: pa.Array) -> np.ndarray:
    predicates = (
        pc.utf8_is_alpha,
        pc.utf8_is_upper,
        pc.utf8_is_numeric,
        pc.utf8_is_space,
    )
    is_letter, is_upper, is_digit, is_space = (
        predicate(characters).to_numpy(zero_copy_only=False) for predicate in predicates
    )
    return np.select(
        [is_letter & is_upper, is_letter, is_digit, is_space],
        [CAPITAL, LETTER, DIGIT, SPACE],
        OTHER,
    ).astype(np.uint8)


def _sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Return the zero-padded, little-endian uint64 starting at each byte offset, including ``len(data)``."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
