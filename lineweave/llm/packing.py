"""Pack documents into training sequences with best-fit decreasing (Ding et al., "Fewer Truncations", 2024).

Documents longer than the context window are first split into full windows. Remainders and shorter documents
are never split further: longest first, each is assigned to the open sequence with the tightest fit.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lineweave.llm.corpus import broadcast_object, map_texts, texts
from lineweave.llm.tokenizing import ENCODE_BATCH_BYTES, Encoder, ids_to_binary_array
from lineweave.llm.words import sizes_to_offsets
from lineweave.runtime.checkpoints import (
    materialize_with_metrics,
    materialize_with_size,
    written,
)

# Target number of pieces per group. Pieces are assigned to groups by hash, and each group is packed independently.
GROUP_PIECES = 8192


class WindowCapacityTree:
    """Windows indexed by remaining capacity, using a segment tree of the maximum capacity in each range."""

    def __init__(self, window: int):
        self._leaves = 1 << window.bit_length()
        self._largest = [0] * (2 * self._leaves)
        self._by_capacity: list[list[int]] = [[] for _ in range(self._leaves)]

    def _refresh(self, capacity: int) -> None:
        node = self._leaves + capacity
        self._largest[node] = capacity if self._by_capacity[capacity] else 0
        while node := node // 2:
            self._largest[node] = max(
                self._largest[2 * node], self._largest[2 * node + 1]
            )

    def add(self, sequence_id: int, capacity: int) -> None:
        """Add a window that has room for ``capacity`` more tokens."""
        self._by_capacity[capacity].append(sequence_id)
        self._refresh(capacity)

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Pop the best-fit window for ``length`` tokens. Return (sequence_id, capacity), or None if none fits."""
        if self._largest[1] < length:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._largest[2 * node] < length)
        capacity = node - self._leaves
        sequence_id = self._by_capacity[capacity].pop()
        self._refresh(capacity)
        return sequence_id, capacity


def _tokenize_and_split(
    docs: DataFrame, tokenizer_path: str, end_id: int, window: int
) -> DataFrame:
    encoder = broadcast_object(docs.sparkSession, Encoder(tokenizer_path))

    def split_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            token_ids, doc_offsets = encoder.value.encode(
                batch["text"].to_pylist(), end_id
            )
            doc_lengths = np.diff(doc_offsets)
            piece_counts = -(-doc_lengths // window)
            doc_indices = np.repeat(np.arange(len(doc_lengths)), piece_counts)
            starts = (
                np.arange(len(doc_indices))
                - sizes_to_offsets(piece_counts)[doc_indices]
            ) * window
            piece_offsets = np.append(doc_offsets[doc_indices] + starts, len(token_ids))
            yield {
                "doc_id": batch["doc_id"].take(doc_indices),
                "start": starts,
                "length": np.diff(piece_offsets),
                "doc_tokens": doc_lengths[doc_indices],
                "ids": ids_to_binary_array(token_ids, piece_offsets),
            }

    schema = "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary"
    return map_texts(
        texts(docs).drop("text_key"), split_documents, schema, ENCODE_BATCH_BYTES
    )


def _pack_best_fit(pieces: DataFrame, num_pieces: int, window: int) -> DataFrame:
    """Assign a ``sequence_id`` and ``offset`` to each ``piece_id``. A sequence uses the id of its first piece."""

    def pack_group(group: pa.Table) -> pa.Table:
        group = group.sort_by(
            [
                ("length", "descending"),
                ("doc_id", "ascending"),
                ("piece_id", "ascending"),
            ]
        )
        open_windows = WindowCapacityTree(window)
        sequence_ids = []
        offsets = []
        for piece_id, length in zip(
            group["piece_id"].to_pylist(), group["length"].to_pylist()
        ):
            sequence_id, capacity = open_windows.take_tightest(length) or (
                piece_id,
                window,
            )
            open_windows.add(sequence_id, capacity - length)
            sequence_ids.append(sequence_id)
            offsets.append(window - capacity)
        return pa.table(
            {
                "piece_id": group["piece_id"],
                "sequence_id": sequence_ids,
                "offset": offsets,
            }
        )

    return (
        pieces.selectExpr(
            "piece_id",
            "doc_id",
            "length",
            f"pmod(xxhash64(piece_id), {num_pieces // GROUP_PIECES + 1}) AS lot",
        )
        .groupBy("lot")
        .applyInArrow(pack_group, "piece_id bigint, sequence_id bigint, offset bigint")
    )


def pack(
    docs: DataFrame, tokenizer_path: str, end_id: int, window: int = 1024
) -> DataFrame:
    """Tokenize every text, append ``end_id`` and pack the ids into sequences of at most ``window`` tokens.

    Returns one row per piece: ``doc_id``, ``start`` and ``length`` within its document, ``doc_tokens``,
    ``sequence_id``, ``offset`` in that sequence, and ``ids`` as little-endian unsigned 32-bit integers.
    Sequence ids are unique but not consecutive. A null or empty text encodes to just ``end_id``. Duplicate rows
    are packed separately. Within a group of ``GROUP_PIECES``, pieces of equal length are placed in ``doc_id`` order.
    Texts are never truncated, other columns are ignored, and empty input returns no rows.
    """
    if window < 1:
        raise ValueError("a window must hold at least one token")
    pieces, metrics = materialize_with_metrics(
        _tokenize_and_split(docs, tokenizer_path, end_id, window).withColumn(
            "piece_id", F.monotonically_increasing_id()
        ),
        lambda df: written(df, "zstd"),
        short=f"count_if(length < {window})",
    )
    full_pieces = pieces.where(f"length = {window}").selectExpr(
        "*", "piece_id AS sequence_id", "0L AS offset"
    )
    short_pieces = pieces.where(f"length < {window}")
    packed_pieces = short_pieces.join(
        materialize_with_size(
            _pack_best_fit(short_pieces, metrics["short"], window), written
        ).joinable,
        "piece_id",
    )
    return full_pieces.unionByName(packed_pieces).select(
        "doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"
    )


def build_sequences(pieces: DataFrame, pad_id: int, window: int = 1024) -> DataFrame:
    """Build one training row per ``sequence_id``, with its pieces' ``doc_ids``, ``lengths`` and concatenated ``ids``.

    ``ids`` is padded to the window size, unless its length is a power of two and already batches efficiently.
    """
    padding_sql = f"unhex(repeat('{pad_id.to_bytes(4, 'little').hex()}', IF(bit_count(used) = 1, 0, {window} - used)))"
    return (
        pieces.groupBy("sequence_id")
        .agg(
            F.expr(
                "sort_array(collect_list(struct(offset, doc_id, length, ids))) AS parts"
            ),
            F.expr("sum(length) AS used"),
        )
        .selectExpr(
            "sequence_id",
            "parts.doc_id AS doc_ids",
            "parts.length AS lengths",
            f"concat(aggregate(parts, X'', (joined, part) -> concat(joined, part.ids)), {padding_sql}) AS ids",
        )
    )
