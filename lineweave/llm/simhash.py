"""Near-duplicate detection with SimHash (Charikar, 2002) and a byte-position inverted index.

Two fingerprints within Hamming distance ``d`` share at least ``8 - d`` of their 8 bytes. Fingerprints are
indexed by byte position and value. Each posting list holds 1/256 of the corpus, so lists are intersected
:func:`choose_index_depth` at a time before candidate pairs are generated. Within the resulting short lists,
a count filter drops pairs with fewer shared bytes than the guaranteed minimum, and the rest are verified
by exact Hamming distance. There are no false negatives, and pairs are never shuffled: each task emits only
a spanning forest with the same connected components.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lineweave.graph.groups import contract_to_stars
from lineweave.llm.corpus import (
    ROW_KEY,
    join_on_row_key,
    map_batches,
    map_texts,
    get_row_keys,
    texts,
)
from lineweave.llm.summaries import KeyBitmap
from lineweave.runtime.checkpoints import (
    lookup,
    materialize_with_size_and_metrics,
    materialize_with_size,
    written,
)

HASH_SEED = 42
MIN_INDEX_DEPTH = 3
# Index depth increases while the average posting list would hold more than this many fingerprints.
LIST_ROWS = 64
# Long posting lists are split into blocks of about this many fingerprints; each pair of blocks forms a tile.
BLOCK_ROWS = 512
VOTE_BATCH_SIZE = 65535


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = zip(
        *(islice(words, shift, None) for shift in range(min(shingle_words, len(words))))
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED)), ">u8"
    )
    votes = np.zeros(64, np.int64)
    for start in range(0, len(hashes), VOTE_BATCH_SIZE):
        votes += (
            np.unpackbits(hashes[start : start + VOTE_BATCH_SIZE].view(np.uint8))
            .reshape(-1, 64)
            .sum(0, np.uint16)
        )
    return int.from_bytes(
        np.packbits(2 * votes > len(hashes)).tobytes(), "big", signed=True
    )


def compute_fingerprints(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """Compute each row's 64-bit ``fingerprint`` from the bits set in more than half of its XXH64 shingle hashes.

    Words are split on ASCII whitespace, with A-Z lowercased. A text shorter than one shingle is
    treated as a single shingle, and a text with no words gets a fingerprint of zero.
    """

    def fingerprint_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            fingerprints = [
                _compute_fingerprint(text, shingle_words)
                for text in batch["text"].to_pylist()
            ]
            yield get_row_keys(batch) | {"fingerprint": fingerprints}

    return map_texts(
        texts(docs),
        fingerprint_batches,
        "doc_id bigint, text_key int, fingerprint bigint",
    )


def choose_index_depth(num_fingerprints: int, min_shared: int) -> int:
    """Choose the number of bytes per index key for the given index size. The depth does not affect the result.

    Each extra byte requires more entries per fingerprint but cuts the pairs in each list by a factor of 256.
    """
    depth = min(MIN_INDEX_DEPTH, min_shared)
    while depth < min_shared and num_fingerprints > LIST_ROWS * 256**depth:
        depth += 1
    return depth


def _build_index_tiles(
    distinct_fingerprints: DataFrame, min_shared: int, depth: int
) -> DataFrame:
    """Build the index, partitioned and sorted by ``tile``: a whole posting list or two blocks of a long one."""
    # A pair's first ``depth`` shared bytes must leave enough later positions to reach ``min_shared``.
    masks = [
        sum(255 << 8 * i for i in positions)
        for positions in combinations(range(8 - min_shared + depth), depth)
    ]
    keys_sql = ", ".join(
        f"xxhash64({mask}L, fingerprint & {mask}L)"
        for mask in np.array(masks, np.uint64).view(np.int64)
    )
    postings = distinct_fingerprints.selectExpr(
        "*", f"explode(array({keys_sql})) AS list"
    )
    long_lists = (
        postings.groupBy("list")
        .agg(F.expr(f"ceil(count(*) / {BLOCK_ROWS}) AS blocks"))
        .where("blocks > 2")
    )
    return (
        postings.join(lookup(long_lists), "list", "left")
        .selectExpr("*", "pmod(xxhash64(fingerprint), blocks) AS block")
        .selectExpr(
            "*", "explode_outer(array_remove(sequence(0L, blocks - 1), block)) AS other"
        )
        .selectExpr(
            "xxhash64(list, least(block, other), greatest(block, other)) AS tile",
            "fingerprint",
            "doc_id",
        )
        .repartition("tile")
        .sortWithinPartitions("tile")
    )


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Rebatch sorted input into column arrays so that no tile spans two batches."""
    pending = np.empty((3, 0), np.int64)
    for batch in batches:
        columns = np.hstack([pending, [column.to_numpy() for column in batch.columns]])
        complete, pending = np.hsplit(
            columns, np.searchsorted(columns[0], columns[0, -1:])
        )
        yield complete
    yield pending


def _find_close_pairs(
    tile_ids: np.ndarray, fingerprints: np.ndarray, max_distance: int
) -> np.ndarray:
    """Return the index pairs within each tile that pass the count filter and the Hamming distance check."""
    pairs = [np.empty((2, 0), np.int64)]
    left, step = np.arange(len(tile_ids)), 1
    tile_ends = np.searchsorted(tile_ids, tile_ids, "right")
    while len(left := left[left + step < tile_ends[left]]):
        diff_bits = fingerprints[left] ^ fingerprints[left + step]
        shared_bytes = np.bitwise_count((diff_bits.view(np.uint8) == 0).view(np.uint64))
        candidates = np.flatnonzero(shared_bytes >= 8 - max_distance)
        matches = left[
            candidates[np.bitwise_count(diff_bits[candidates]) <= max_distance]
        ]
        pairs.append(np.stack([matches, matches + step]))
        step += 1
    return np.hstack(pairs)


def _build_spanning_forest(ids: np.ndarray, pairs: np.ndarray) -> dict:
    """Return an edge from each non-root id to the minimum id in its component. ``pairs`` indexes into ``ids``."""
    nodes, node_indices = np.unique(ids, return_inverse=True)
    root = np.arange(len(nodes))
    edges = node_indices[pairs]
    while (edges := edges[:, edges[0] != edges[1]]).size:
        np.minimum.at(root, edges.max(0), edges.min(0))
        while (root[root] != root).any():
            root = root[root]
        edges = root[edges]
    is_child = nodes[root] != nodes
    return {"high": nodes[is_child], "low": nodes[root[is_child]]}


def link_fingerprints(fingerprints: DataFrame, max_distance: int = 4) -> DataFrame:
    """Add ``component_id``, the minimum ``doc_id`` reachable via pairs within Hamming distance ``max_distance``.

    ``fingerprints`` is read twice and should be materialized. Identical fingerprints are indexed only once.
    """
    if not 0 <= max_distance < 8:
        raise ValueError("only a distance of 0 to 7 bits guarantees a shared byte")

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for tile, fingerprint, doc_id in _rebatch_by_tile(batches):
            yield _build_spanning_forest(
                doc_id,
                _find_close_pairs(tile, fingerprint.view(np.uint64), max_distance),
            )

    materialized = materialize_with_size(
        fingerprints.groupBy("fingerprint").agg(F.expr("min(doc_id) AS doc_id")),
        written,
    )
    distinct_fingerprints = materialized.frame
    min_shared = 8 - max_distance
    tiles = _build_index_tiles(
        distinct_fingerprints,
        min_shared,
        choose_index_depth(materialized.rows, min_shared),
    )
    edges = written(
        map_batches(tiles, find_edges, "high bigint, low bigint").distinct()
    )
    roots = contract_to_stars(edges).withColumnRenamed("high", "doc_id")
    components = distinct_fingerprints.join(roots, "doc_id", "left").selectExpr(
        "fingerprint", "nvl(low, doc_id) AS component_id"
    )
    return fingerprints.join(lookup(components), "fingerprint").select(
        *fingerprints.columns, "component_id"
    )


def find_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return ``doc_id``, ``text_key``, ``fingerprint`` and ``component_id`` for every row, including duplicates.

    Null, empty and blank texts get a fingerprint of zero and are clustered like any other text.
    Texts are never truncated, other columns are ignored, and empty input returns no rows.
    """
    return link_fingerprints(
        written(compute_fingerprints(docs, shingle_words)), max_distance
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep exactly one row per component, with the smallest id, even if that id or the entire row is duplicated."""
    representatives, metrics = materialize_with_size_and_metrics(
        find_near_duplicates(docs, shingle_words, max_distance)
        .where("doc_id = component_id")
        .groupBy("doc_id")
        .agg(F.expr("min(text_key) AS text_key"), F.expr("count(*) > 1 AS repeats")),
        written,
        repeats="any(repeats)",
    )
    deduplicated = join_on_row_key(
        docs, representatives.where("NOT repeats"), "left_semi"
    )
    if metrics["repeats"]:
        deduplicated = deduplicated.union(
            join_on_row_key(
                docs, representatives.where("repeats"), "left_semi"
            ).dropDuplicates(ROW_KEY)
        )
    return deduplicated.select("document.*")


def _find_original_row_keys(docs: DataFrame, original_docs: DataFrame) -> DataFrame:
    """Return the keys of original rows that have a document's id and all of its lines. Only hashes are joined."""
    line_hashes_sql = (
        "transform(array_remove(split(text, '\n'), ''), line -> xxhash64(line))"
    )
    current = texts(docs).selectExpr("doc_id", f"{line_hashes_sql} AS kept")
    original = texts(original_docs).selectExpr(*ROW_KEY, f"{line_hashes_sql} AS had")
    return written(
        original.join(current, "doc_id")
        .where("size(array_except(kept, had)) = 0")
        .select(*ROW_KEY)
    )


def drop_near_duplicates_by_original_text(
    docs: DataFrame,
    original_docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
) -> DataFrame:
    """Drop near duplicates of earlier documents in ``docs``, comparing their texts in ``original_docs``.

    Removing repeated content reduces a near duplicate to its differences, which no longer resemble the source.
    A text in ``original_docs`` matches a document only if it has the same id and all of the document's lines.
    The document is kept if there is no match, or several matches with different fingerprints.
    """
    original_keys = _find_original_row_keys(docs, original_docs)
    fingerprints = (
        compute_fingerprints(
            KeyBitmap.of(original_keys, "doc_id").select(texts(original_docs)),
            shingle_words,
        )
        .join(original_keys, ROW_KEY, "left_semi")
        .groupBy("doc_id")
        .agg(
            F.expr("min(fingerprint) AS fingerprint"),
            F.expr("max(fingerprint) AS highest"),
        )
        .where("fingerprint = highest")
    )
    components = link_fingerprints(written(fingerprints.drop("highest")), max_distance)
    duplicates = materialize_with_size(
        components.where("component_id < doc_id").select("doc_id"), written
    ).joinable
    return docs.join(
        duplicates, docs["doc_id"] == duplicates["doc_id"], "left_anti"
    ).where("doc_id IS NOT NULL")
