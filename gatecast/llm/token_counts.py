"""Count WordPiece tokens in linear time without materialising them (Song et al., 2021).

WordPiece repeatedly matches the longest prefix of a word, which is quadratic if implemented naively.
Here the vocabulary is stored in a trie. When a character has no transition, the node's failure link
gives the node to resume from, and a precomputed count gives the number of tokens emitted by that step.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterable
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from gatecast.llm.batches import TokenizedTexts, map_texts, offsets
from gatecast.llm.piece_model import SPACE_MARKER, PieceType, PieceModel

# Unicode punctuation, plus the ASCII symbols that WordPiece treats as punctuation.
_PUNCTUATION = r"\p{P}$+<=>^`|~"
_WORD = regex.compile(rf"[^\s{_PUNCTUATION}]+|[{_PUNCTUATION}]")

# Trie roots for word-initial pieces and continuation pieces.
_OPENING, _CONTINUING = 0, 1
_NO_NODE = -1


class WordPieceAutomaton:
    """A vocabulary trie with a failure link and a count of popped pieces for each node."""

    def __init__(
        self, initial_pieces: Iterable[str], continuation_pieces: Iterable[str]
    ):
        self._edges: list[dict[str, int]] = [{}, {}]
        terminal_nodes = {
            self._add(_OPENING, piece) for piece in initial_pieces if piece
        }
        terminal_nodes |= {
            self._add(_CONTINUING, piece) for piece in continuation_pieces if piece
        }
        self._failure = [_NO_NODE] * len(self._edges)
        self._popped = [0] * len(self._edges)
        self._link(terminal_nodes)

    @classmethod
    def from_vocabulary_file(cls, path: str) -> WordPieceAutomaton:
        """Build from a local file with one piece per line, where ``##`` marks continuation pieces."""
        pieces = Path(path).read_text(encoding="utf-8").split("\n")
        continuation_pieces = [piece[2:] for piece in pieces if piece.startswith("##")]
        return cls(
            [piece for piece in pieces if not piece.startswith("##")],
            continuation_pieces,
        )

    @classmethod
    def from_piece_model(cls, model: PieceModel) -> WordPieceAutomaton:
        """Build from a piece model.

        Pieces with a leading space marker are word-initial and unmarked pieces are continuations.
        Unmarked single characters are used as both.
        """
        pieces = model.ids_of(PieceType.NORMAL)
        continuation_pieces = [piece for piece in pieces if SPACE_MARKER not in piece]
        initial_pieces = [
            piece[1:] for piece in pieces if piece.rfind(SPACE_MARKER) == 0
        ]
        return cls(
            initial_pieces
            + [piece for piece in continuation_pieces if len(piece) == 1],
            continuation_pieces,
        )

    def count(self, word: str) -> int:
        """Return the number of pieces in a word, or 0 if greedy matching cannot tokenize it."""
        edges = self._edges
        failure = self._failure
        popped = self._popped
        node, n_pieces = _OPENING, 0
        for character in word:
            while (child := edges[node].get(character)) is None:
                n_pieces += popped[node]
                if (node := failure[node]) == _NO_NODE:
                    return 0
            node = child
        while node != _CONTINUING:
            n_pieces += popped[node]
            if (node := failure[node]) == _NO_NODE:
                return 0
        return n_pieces

    def _add(self, node: int, piece: str) -> int:
        for character in piece:
            if character not in self._edges[node]:
                self._edges[node][character] = len(self._edges)
                self._edges.append({})
            node = self._edges[node][character]
        return node

    def _link(self, terminal_nodes: set[int]) -> None:
        """Compute failure links in breadth-first order, since each link points to a shallower node."""
        queue = deque([_OPENING, _CONTINUING])
        while queue:
            parent = queue.popleft()
            for character, node in self._edges[parent].items():
                queue.append(node)
                if node in terminal_nodes:
                    self._failure[node], self._popped[node] = _CONTINUING, 1
                    continue
                fallback = self._failure[parent]
                n_pieces = self._popped[parent]
                while fallback != _NO_NODE and character not in self._edges[fallback]:
                    fallback, n_pieces = (
                        self._failure[fallback],
                        n_pieces + self._popped[fallback],
                    )
                if fallback != _NO_NODE:
                    self._failure[node], self._popped[node] = (
                        self._edges[fallback][character],
                        n_pieces,
                    )


def count_tokens(docs: DataFrame, automaton: WordPieceAutomaton) -> DataFrame:
    """Add ``n_words``, ``n_tokens`` and ``n_unknown`` columns without a shuffle.

    Words are split on whitespace, each punctuation mark counts as a word, and case is preserved. A word
    that cannot be tokenized counts as one unknown token; there is no maximum word length. Null or empty
    text gives zero counts, and each row is counted independently. Only the vocabulary is broadcast.
    """
    broadcast_automaton = docs.sparkSession.sparkContext.broadcast(automaton)

    def count_batch(texts: pa.Array) -> list[pa.Array]:
        chunks = TokenizedTexts.of(texts)
        # Within a batch, split each distinct chunk on punctuation once and tokenize each distinct word once.
        decoded_chunks = [
            chunk.decode(errors="replace") for chunk in chunks.vocabulary.to_pylist()
        ]
        split_chunks = [
            (chunk,) if chunk.isalnum() else _WORD.findall(chunk)
            for chunk in decoded_chunks
        ]
        words_by_chunk = pa.array(split_chunks, pa.list_(pa.string()))
        words = words_by_chunk.flatten().dictionary_encode()
        distinct_word_counts = np.fromiter(
            map(broadcast_automaton.value.count, words.dictionary.to_pylist()), np.int64
        )
        piece_counts = distinct_word_counts[words.indices.to_numpy()]

        def sum_by_text(word_values: np.ndarray) -> pa.Array:
            chunk_totals = np.diff(
                offsets(word_values)[words_by_chunk.offsets.to_numpy()]
            )
            return pa.array(np.diff(offsets(chunk_totals[chunks.codes])[chunks.bounds]))

        return [
            sum_by_text(np.ones_like(piece_counts)),
            sum_by_text(np.maximum(piece_counts, 1)),
            sum_by_text(piece_counts == 0),
        ]

    return map_texts(
        docs, count_batch, "n_words bigint, n_tokens bigint, n_unknown bigint"
    )
