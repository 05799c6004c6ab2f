"""Count greedy WordPiece tokens in linear time without materializing them.

The vocabulary is stored as a trie. On a mismatch, a failure link points to the node for the suffix remaining
after the longest matches and records how many tokens those matches emit. No byte is read twice. See Song et al.,
"Fast WordPiece Tokenization", 2021.
"""

from collections import deque
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallywatch.llm.batches import make_batch_udf, sanitize_text
from tallywatch.llm.vocabulary import ByteVocabulary, split_words

_WORD_START, _CONTINUATION, _NO_MATCH = 0, 1, -1


class PieceCounter:
    """Longest-match automaton over word-initial and continuation pieces.

    A word that cannot be tokenized with these pieces counts as one unknown token.
    """

    def __init__(
        self,
        initial_pieces: Iterable[bytes],
        continuation_pieces: Iterable[bytes] | None = None,
    ):
        """Build the automaton. If ``continuation_pieces`` is omitted, any piece may appear anywhere in a word."""
        children: list[dict[int, int]] = [{}, {}]
        self._root = _CONTINUATION if continuation_pieces is None else _WORD_START
        terminal_nodes = {
            _trie_insert(children, self._root, piece) for piece in initial_pieces
        }
        terminal_nodes |= {
            _trie_insert(children, _CONTINUATION, piece)
            for piece in continuation_pieces or ()
        }

        self._fallback = [_NO_MATCH] * len(children)
        self._popped = [0] * len(children)
        bfs_queue = deque([_WORD_START, _CONTINUATION])
        while bfs_queue:
            parent = bfs_queue.popleft()
            for byte, node in children[parent].items():
                bfs_queue.append(node)
                failure_node = self._fallback[parent]
                pop_count = self._popped[parent]
                while failure_node != _NO_MATCH and byte not in children[failure_node]:
                    failure_node, pop_count = (
                        self._fallback[failure_node],
                        pop_count + self._popped[failure_node],
                    )
                if node in terminal_nodes:
                    self._fallback[node], self._popped[node] = _CONTINUATION, 1
                elif failure_node != _NO_MATCH:
                    self._fallback[node], self._popped[node] = (
                        children[failure_node][byte],
                        pop_count,
                    )

        # Index transitions by byte, then by node: 256 dicts are far smaller to serialize to tasks than one per node.
        self._moves: list[dict[int, int]] = [{} for _ in range(256)]
        for parent, edges in enumerate(children):
            for byte, node in edges.items():
                self._moves[byte][parent] = node

    @classmethod
    def of_byte_vocabulary(cls, vocabulary: ByteVocabulary) -> "PieceCounter":
        """Build a counter in which every byte is a piece, so no word is unknown. Special tokens count as plain text."""
        return cls(vocabulary.ids)

    @classmethod
    def of_word_pieces(
        cls, pieces: Iterable[str], prefix: str = "##"
    ) -> "PieceCounter":
        """Build a counter from a WordPiece vocabulary whose continuation pieces start with ``prefix``."""
        vocab = list(pieces)
        continuation_pieces = [
            piece.removeprefix(prefix).encode()
            for piece in vocab
            if piece.startswith(prefix)
        ]
        return cls([piece.encode() for piece in vocab], continuation_pieces)

    def count(self, word: bytes) -> int:
        transitions = self._moves
        failure_links = self._fallback
        pop_counts = self._popped
        node, num_tokens = self._root, 0
        for byte in word:
            next_nodes = transitions[byte]
            while node not in next_nodes:
                num_tokens += pop_counts[node]
                node = failure_links[node]
                if node == _NO_MATCH:
                    return 1
            node = next_nodes[node]
        while node > _CONTINUATION:
            num_tokens += pop_counts[node]
            node = failure_links[node]
        return 1 if node == _NO_MATCH else num_tokens

    def count_texts(self, texts: pa.Array) -> pa.Array:
        words = split_words(texts)
        distinct_words = words.distinct.to_pylist()
        if self._root == _WORD_START:
            distinct_words = [word.decode().strip().encode() for word in distinct_words]
        return pa.array(
            words.spread(
                np.fromiter(
                    map(self.count, distinct_words), np.int64, len(distinct_words)
                )
            ).reduce()
        )


def with_token_counts(docs: DataFrame, counter: PieceCounter) -> DataFrame:
    """Add ``n_tokens``, the number of greedy longest-match tokens in the full text, without a shuffle.

    Text is pre-tokenized with ``split_words``, with no limit on word length. Whitespace is counted only if the
    vocabulary does not mark continuation pieces. Null or empty text has 0 tokens, and duplicate rows get the same
    count. The longest match is unique, so there are no ties.
    """
    return docs.withColumn(
        "n_tokens", make_batch_udf(counter.count_texts, "long")(sanitize_text())
    )


def _trie_insert(children: list[dict[int, int]], node: int, piece: bytes) -> int:
    for byte in piece:
        node = children[node].setdefault(byte, len(children))
        if node == len(children):
            children.append({})
    return node
