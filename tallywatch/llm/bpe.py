"""Speculative byte-pair encoding (BPE) and the matching decoder.

Greedy longest match proposes each word's tokens. A proposal is the correct encoding if and only if every pair of
adjacent tokens is itself the BPE encoding of its bytes (Berglund and van der Merwe, "Formalizing BPE
Tokenization", 2023). This check is vectorized over all pairs, and only words that fail fall back to standard BPE.
"""

import heapq

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallywatch.llm.batches import Ragged, make_batch_udf, sanitize_text
from tallywatch.llm.vocabulary import ByteVocabulary, split_words
from tallywatch.llm.words import lookup_indices

# Words are processed in lockstep, one token or merge per step. To keep a very long word from stalling the batch,
# words over this many bytes are proposed in segments of this length and use a heap-based merge if they fail.
_LONG_WORD_THRESHOLD = 64


class BytePairCodec:
    """Batch BPE encoder and decoder. Matches the ``tokenizers`` library with no special tokens added or skipped."""

    def __init__(self, vocabulary: ByteVocabulary):
        ids = vocabulary.ids
        self._special = vocabulary.special
        id_to_token = {
            token_id: token
            for token, token_id in [*ids.items(), *self._special.items()]
        }
        # The last entry is an empty sentinel for out-of-vocabulary ids.
        self._spellings = Ragged.of_bytes(
            pa.array([id_to_token.get(i, b"") for i in range(max(id_to_token) + 2)])
        )
        self._byte_ids = np.array([ids[bytes([byte])] for byte in range(256)])

        merges = np.array(
            [
                (ids[left], ids[right], ids[left + right])
                for left, right in vocabulary.merges
            ],
            np.int64,
        )
        self._left, self._right, self._merged = merges.reshape(-1, 3).T.copy()
        self._pairs = pd.Index(self._left * len(self._spellings) + self._right)
        self._never = len(merges)
        self._made_at = np.full(len(self._spellings), -1)
        self._made_at[self._merged] = ranks = np.arange(len(merges))
        max_input_rank = np.maximum(
            self._made_at[self._left], self._made_at[self._right]
        )
        if (self._made_at[self._merged] != ranks).any() or (
            max_input_rank >= ranks
        ).any():
            raise ValueError(
                "Every token must come from one merge, of tokens that earlier merges have made."
            )

        reachable = self._made_at < 0
        for rank in np.flatnonzero(
            self._stay_apart(self._left, self._right, ranks)
        ).tolist():
            reachable[self._merged[rank]] = (
                reachable[self._left[rank]] and reachable[self._right[rank]]
            )
        trie_vocab = {
            token: i
            for token, i in ids.items()
            if reachable[i] and (len(token) == 1 or self._made_at[i] >= 0)
        }
        self._trie_edges, self._trie_ids = _build_trie(trie_vocab)

    def encode(self, texts: pa.Array) -> pa.Array:
        words = split_words(texts, tuple(self._special))
        word_bytes = Ragged.of_bytes(words.distinct)
        proposed = self.propose(word_bytes)
        failed = np.flatnonzero(~self.verify(proposed))
        merged = self.merge(word_bytes.take(failed))

        encoding_rows = np.arange(len(proposed))
        encoding_rows[failed] = len(proposed) + np.arange(len(failed))
        for row, token in enumerate(self._special, start=len(proposed) + len(failed)):
            if (word_idx := words.distinct.index(token).as_py()) >= 0:
                encoding_rows[word_idx] = row
        special_ids = np.array(list(self._special.values()), np.int64)
        encodings = Ragged.of_lengths(
            np.concatenate([proposed.values, merged.values, special_ids]).astype(
                np.int32
            ),
            np.concatenate(
                [proposed.lengths, merged.lengths, np.ones_like(special_ids)]
            ),
        )
        return encodings.joined(words.spread(encoding_rows)).to_lists()

    def decode(self, id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        unknown_id = len(self._spellings) - 1
        clamped = Ragged.of_lengths(
            np.minimum(ids.view(np.uint32), unknown_id),
            id_lists.value_lengths().to_numpy(),
        )
        return pa.array(
            [
                str(row.data, "utf-8", "replace")
                for row in self._spellings.joined(clamped)
            ],
            pa.string(),
        )

    def propose(self, words: Ragged) -> Ragged:
        """Tokenize each word by greedy longest match."""
        segment_counts = (
            words.lengths + _LONG_WORD_THRESHOLD - 1
        ) // _LONG_WORD_THRESHOLD
        segments = Ragged.of_lengths(
            np.repeat(np.arange(len(words)), segment_counts), segment_counts
        )
        pos = words.offsets[segments.values] + segments.places * _LONG_WORD_THRESHOLD
        end = np.minimum(pos + _LONG_WORD_THRESHOLD, words.offsets[segments.values + 1])
        token_at = np.full(len(words.values), -1)
        token_lengths = self._spellings.lengths
        while len(pos):
            token_at[pos] = tokens = self._longest_matches(words.values, pos, end)
            pos = pos + token_lengths[tokens]
            active = np.flatnonzero(pos < end)
            pos, end = pos[active], end[active]
        return words.holding(token_at).where(token_at >= 0)

    def verify(self, proposed: Ragged) -> np.ndarray:
        """Return a mask of the words whose proposed tokens match their standard BPE encoding."""
        left_pos = np.flatnonzero(proposed.remaining > 1)
        codes, pairs = pd.factorize(
            proposed.values[left_pos] * len(self._spellings)
            + proposed.values[left_pos + 1]
        )
        is_valid = self._stay_apart(
            *np.divmod(pairs, len(self._spellings)), np.full(len(pairs), self._never)
        )
        return (
            np.bincount(
                proposed.owners[left_pos[~is_valid[codes]]], minlength=len(proposed)
            )
            == 0
        )

    def merge(self, words: Ragged) -> Ragged:
        """Tokenize each word with standard BPE: repeatedly apply the lowest-rank merge, leftmost first."""
        token_at = np.full(len(words.values), -1)
        is_long = words.lengths > _LONG_WORD_THRESHOLD
        for start, end in zip(
            words.offsets[:-1][is_long], words.offsets[1:][is_long], strict=True
        ):
            token_at[start:end] = self._merge_on_heap(words.values[start:end])

        # Batch words with the same token count into a matrix. Each merge moves a word to the next narrower matrix.
        max_width = words.lengths[~is_long].max(initial=0)
        starts, (tokens, ranks) = np.empty(0, np.int64), np.empty(
            (2, 0, max_width), np.int64
        )
        for width in range(max_width, 0, -1):
            new_starts = words.offsets[:-1][words.lengths == width]
            new_tokens = self._byte_ids[
                words.values[new_starts[:, None] + np.arange(width)]
            ]
            new_ranks = np.full(new_tokens.shape, self._never)
            new_ranks[:, :-1] = self._ranks(new_tokens[:, :-1], new_tokens[:, 1:])
            starts, tokens, ranks = map(
                np.concatenate,
                [(starts, new_starts), (tokens, new_tokens), (ranks, new_ranks)],
            )
            merge_pos = ranks.argmin(axis=1)
            is_final = ranks[np.arange(len(merge_pos)), merge_pos] == self._never
            token_at[starts[is_final, None] + np.arange(width)] = tokens[is_final]
            starts = starts[~is_final]
            tokens, ranks = self._merged_at(
                tokens[~is_final], ranks[~is_final], merge_pos[~is_final]
            )
        return words.holding(token_at).where(token_at >= 0)

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merge rank of each token pair, or ``_never`` if it has no merge rule."""
        return lookup_indices(
            self._pairs, (left * len(self._spellings) + right).ravel()
        ).reshape(left.shape)

    def _longest_matches(
        self, data: np.ndarray, pos: np.ndarray, end: np.ndarray
    ) -> np.ndarray:
        active = np.arange(len(pos))
        node = data[pos].astype(np.int64)
        deepest_node = node.copy()
        for depth in range(1, _LONG_WORD_THRESHOLD):
            in_bounds = np.flatnonzero(pos[active] + depth < end[active])
            if not len(in_bounds):
                break
            node = self._trie_edges.get_indexer(
                node[in_bounds] << 8 | data[pos[active[in_bounds]] + depth]
            )
            matched = np.flatnonzero(node >= 0)
            active = active[in_bounds[matched]]
            node = node[matched]
            deepest_node[active] = node
        return self._trie_ids[deepest_node]

    def _stay_apart(
        self, left: np.ndarray, right: np.ndarray, rank_limit: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the token pairs whose boundary is not crossed by any merge with rank below ``rank_limit``.

        Undoes the merges of both tokens in reverse order. At each step, the two subtokens at the boundary must have
        no merge that precedes the one that consumed either of them. Rank ties go to the leftmost merge.
        """
        is_valid = np.ones(len(left), bool)
        pair_idx = np.arange(len(left))
        while len(pair_idx):
            is_valid[pair_idx] = self._ranks(left, right) >= rank_limit
            rank = np.maximum(self._made_at[left], self._made_at[right])
            active = np.flatnonzero(is_valid[pair_idx] & (rank >= 0))
            pair_idx = pair_idx[active]
            left = left[active]
            right = right[active]
            rank = rank[active]
            undo_right = self._made_at[right] == rank
            left = np.where(undo_right, left, self._right[rank])
            right = np.where(undo_right, self._left[rank], right)
            rank_limit = rank + undo_right
        return is_valid

    def _merged_at(
        self, tokens: np.ndarray, ranks: np.ndarray, merge_pos: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply one merge per row at ``merge_pos``. ``ranks`` holds the rank of each token's merge with the next."""
        row = np.arange(len(merge_pos))
        width = tokens.shape[1] - 1
        tokens[row, merge_pos] = self._merged[ranks[row, merge_pos]]
        keep_mask = np.arange(width + 1) != merge_pos[:, None] + 1
        tokens = tokens[keep_mask].reshape(len(row), width)
        ranks = ranks[keep_mask].reshape(len(row), width)
        ranks[:, -1:] = self._never
        for left_pos in (merge_pos - 1, merge_pos):
            row = np.flatnonzero((left_pos >= 0) & (left_pos + 1 < width))
            ranks[row, left_pos[row]] = self._ranks(
                tokens[row, left_pos[row]], tokens[row, left_pos[row] + 1]
            )
        return tokens, ranks

    def _merge_on_heap(self, word: np.ndarray) -> list[int]:
        """Run heap-based BPE on one word in O(n log n). Return the token id starting at each byte, or -1 if none."""
        byte_ids = self._byte_ids[word]
        tokens = byte_ids.tolist()
        ranks = [*self._ranks(byte_ids[:-1], byte_ids[1:]).tolist(), self._never]
        prev_pos = list(range(-1, len(word)))
        next_pos = list(range(1, len(word) + 1))
        heap = sorted(
            (rank, pos) for pos, rank in enumerate(ranks) if rank < self._never
        )
        while heap:
            rank, pos = heapq.heappop(heap)
            if ranks[pos] != rank:
                continue
            removed_pos = next_pos[pos]
            tokens[pos], tokens[removed_pos], ranks[removed_pos] = (
                int(self._merged[rank]),
                -1,
                self._never,
            )
            next_pos[pos], prev_pos[next_pos[removed_pos]] = next_pos[removed_pos], pos
            for left in (prev_pos[pos], pos) if pos else (pos,):
                key = (
                    tokens[left] * len(self._spellings) + tokens[next_pos[left]]
                    if next_pos[left] < len(word)
                    else -1
                )
                ranks[left] = (
                    self._pairs.get_loc(key) if key in self._pairs else self._never
                )
                if ranks[left] < self._never:
                    heapq.heappush(heap, (ranks[left], left))
        return tokens


def with_token_ids(docs: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Tokenize each document and add ``token_ids`` and ``n_tokens``, without truncation or a shuffle.

    Null or empty text yields no tokens, and duplicate rows get identical results. Merges of equal rank are
    applied leftmost first. A special token that appears literally in the text is encoded as its id.
    """
    ids = make_batch_udf(codec.encode, "array<int>")(sanitize_text())
    return docs.withColumn("token_ids", ids).withColumn(
        "n_tokens", F.size("token_ids").cast("long")
    )


def with_decoded_text(df: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Decode ``token_ids`` into a ``decoded_text`` column.

    A null array decodes to an empty string, null and unknown ids are skipped, and invalid UTF-8 becomes U+FFFD.
    """
    ids = F.coalesce(F.col("token_ids").try_cast("array<int>"), F.array())
    return df.withColumn("decoded_text", make_batch_udf(codec.decode, "string")(ids))


def with_round_trip(docs: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Combine ``with_token_ids`` and ``with_decoded_text``, using one Python worker instead of two."""

    def encode_and_decode(texts: pa.Array) -> pa.Array:
        ids = codec.encode(texts)
        return pa.StructArray.from_arrays([ids, codec.decode(ids)], ["ids", "text"])

    result_df = docs.withColumn(
        "token_ids",
        make_batch_udf(encode_and_decode, "ids array<int>, text string")(
            sanitize_text()
        ),
    )
    ids = F.col("token_ids")["ids"]
    text = F.col("token_ids")["text"]
    return result_df.withColumns(
        {"token_ids": ids, "n_tokens": F.size(ids).cast("long"), "decoded_text": text}
    )


def _build_trie(token_to_id: dict[bytes, int]) -> tuple[pd.Index, np.ndarray]:
    """Return each trie node's incoming edge (``parent << 8 | byte``) and longest-prefix token id. Byte b is node b."""
    prefixes = {
        token[:end] for token in token_to_id for end in range(1, len(token) + 1)
    }
    paths = sorted(prefixes, key=lambda path: (len(path), path))
    path_to_node, longest_ids = {b"": -1}, []
    for node, path in enumerate(paths):
        path_to_node[path] = node
        longest_ids.append(
            token_to_id[path]
            if path in token_to_id
            else longest_ids[path_to_node[path[:-1]]]
        )
    return pd.Index(
        [path_to_node[path[:-1]] << 8 | path[-1] for path in paths]
    ), np.array(longest_ids)
