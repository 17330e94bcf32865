"""WordPiece token counts in linear time (LinMaxMatch; Song et al., "Fast WordPiece Tokenization", 2021).

Greedy WordPiece tokenization repeatedly takes the longest matching vocabulary entry. A trie with
failure links does this without backtracking. Each link stores the number of pieces it completes,
so the pieces themselves are never materialized.
"""

from __future__ import annotations

import base64
from collections.abc import Iterable, Iterator
from functools import lru_cache
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame

from lineweave.llm.corpus import broadcast_object, map_texts, texts

REMEMBERED_WORDS = 1 << 18

_WORD_START, _PIECE_START, _NOWHERE = 0, 1, -1


class PieceAutomaton:
    """A byte trie with two roots: one for word-initial pieces and one for continuation pieces."""

    def __init__(self, initial: Iterable[bytes], continuing: Iterable[bytes]):
        self._edges: dict[int, int] = {}
        transitions, terminal_nodes = [], set()
        for root, pieces in ((_WORD_START, initial), (_PIECE_START, continuing)):
            for piece in pieces:
                node = root
                for depth, byte in enumerate(piece):
                    if (edge := node << 8 | byte) not in self._edges:
                        self._edges[edge] = len(self._edges) + 2
                        transitions.append((depth, node, byte))
                    node = self._edges[edge]
                terminal_nodes.add(node)
        self._failure = [_NOWHERE] * (len(self._edges) + 2)
        self._popped = [0] * len(self._failure)
        for _, parent, byte in sorted(transitions):
            self._link(parent, byte, terminal_nodes)

    def _link(self, parent: int, byte: int, terminal_nodes: set[int]) -> None:
        """Set a node's failure link and the number of pieces emitted when that link is followed."""
        node = self._edges[parent << 8 | byte]
        if node in terminal_nodes:
            self._failure[node], self._popped[node] = _PIECE_START, 1
            return
        fallback = self._failure[parent]
        popped = self._popped[parent]
        while fallback != _NOWHERE and fallback << 8 | byte not in self._edges:
            fallback, popped = self._failure[fallback], popped + self._popped[fallback]
        if fallback != _NOWHERE:
            self._failure[node], self._popped[node] = (
                self._edges[fallback << 8 | byte],
                popped,
            )

    @classmethod
    def from_pieces(cls, pieces: Iterable[str], prefix: str = "##") -> PieceAutomaton:
        """Build from a WordPiece vocabulary whose continuation pieces start with ``prefix``."""
        pieces = list(pieces)
        return cls(
            (piece.encode() for piece in pieces if not piece.startswith(prefix)),
            (
                piece.removeprefix(prefix).encode()
                for piece in pieces
                if piece.startswith(prefix)
            ),
        )

    @classmethod
    def from_rank_file(cls, path: str) -> PieceAutomaton:
        """Build from a byte-level ``.tiktoken`` file. Single bytes and space-prefixed entries can start a word."""
        pieces = [
            base64.b64decode(line.split(b" ")[0])
            for line in Path(path).read_bytes().splitlines()
        ]
        return cls(
            (
                piece.removeprefix(b" ")
                for piece in pieces
                if piece.startswith(b" ") or len(piece) == 1
            ),
            (piece for piece in pieces if not piece.startswith(b" ")),
        )

    def count(self, word: bytes) -> int:
        """Return the number of pieces in a word, or 0 if greedy matching cannot tokenize it."""
        edges = self._edges
        failure = self._failure
        popped = self._popped
        node, n_pieces = _WORD_START, 0
        for byte in word:
            while (child := edges.get(node << 8 | byte)) is None:
                node, n_pieces = failure[node], n_pieces + popped[node]
                if node == _NOWHERE:
                    return 0
            node = child
        while node not in (_PIECE_START, _NOWHERE):
            node, n_pieces = failure[node], n_pieces + popped[node]
        return n_pieces if node == _PIECE_START else 0


def count_tokens(docs: DataFrame, automaton: PieceAutomaton) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_tokens`` and ``n_unknown`` for each input row, including duplicates.

    Words are delimited by ASCII whitespace and may have any length. A word that cannot be tokenized counts as
    one unknown token. Null, empty and blank texts have zero counts. Only the automaton, whose size depends
    on the vocabulary alone, is broadcast, and there is no shuffle.
    Texts are never truncated, other columns are ignored, and empty input produces no rows.
    """
    broadcast = broadcast_object(docs.sparkSession, automaton)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        count_pieces = lru_cache(REMEMBERED_WORDS)(broadcast.value.count)
        for batch in batches:
            piece_counts = [
                list(map(count_pieces, text.split()))
                for text in batch["text"].to_pylist()
            ]
            unknown_counts = [counts.count(0) for counts in piece_counts]
            yield {
                "doc_id": batch["doc_id"],
                "n_words": [len(counts) for counts in piece_counts],
                "n_tokens": [
                    sum(counts, n_unknown)
                    for counts, n_unknown in zip(piece_counts, unknown_counts)
                ],
                "n_unknown": unknown_counts,
            }

    schema = "doc_id bigint, n_words bigint, n_tokens bigint, n_unknown bigint"
    return map_texts(texts(docs).drop("text_key"), count_partition, schema)
