"""Detect benchmark items in documents using size-partitioned MinHash containment search.

A short item contained in a long document has a very low Jaccard similarity to it, so no single signature
length suits all pairs. As in LSH Ensemble (Zhu et al., 2016), sets are partitioned by size, the containment
threshold is converted to a minimum similarity for each pair of partitions, and the shortest signature that
detects that similarity is used. Signatures use one-permutation hashing (Li et al., 2012): the hash range is
split into bins, and each bin's minimum forms one LSH band, so longer signatures need no extra hashing.

Items are normalized and hashed on executors, and the corpus is scanned once regardless of benchmark size. An index
of at most ``INDEX_BYTES`` is broadcast to that scan. A larger index stays distributed: a Bloom filter selects
the documents that may contain an indexed hash, and their signatures are joined with the item signatures.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lineweave.llm.corpus import (
    ROW_KEY,
    broadcast_object,
    join_on_row_key,
    map_texts,
    get_row_keys,
    texts,
)
from lineweave.llm.summaries import BloomFilter
from lineweave.llm.words import DROP_PUNCTUATION, Hashes, hash_words
from lineweave.runtime.checkpoints import (
    materialize_with_metrics,
    materialize_with_size,
    written,
)
from lineweave.runtime.parallel import repartition_for_compute
from lineweave.runtime.skew import tiled_join
from lineweave.runtime.tasks import map_rows

INDEX_BYTES = 64 << 20

_ENTRY_BYTES = 17
_ITEM_BYTES = 24
_VERIFY_BATCH_SIZE = 64
_SIZE_CLASSES = 32
_POWERS_OF_TWO = np.uint64(1) << np.arange(64, dtype=np.uint64)
_ITEM_SCHEMA = "item_id bigint, text binary, length int, item_class int, hashes array<bigint>, levels array<tinyint>"
_CANDIDATE_SCHEMA = """doc_id bigint, text_key int, text binary,
    hashes array<bigint>, levels array<tinyint>, size_classes array<tinyint>"""
_RESULT_SCHEMA = "doc_id bigint, text_key int, item_id bigint, shared_shingles bigint, item_shingles bigint"
_NON_ASCII_PUNCTUATION = re.compile(r"[^\x00-\x7f\w]")
# Scripts that are written without spaces: Thai to Myanmar, Khmer, kana and the Han ideographs.
_UNSPACED_SCRIPT_CHARS = re.compile(
    "[\u0e00-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff\U00020000-\U000323af]"
)
_PUNCTUATION_TO_SPACES = bytes(
    byte if DROP_PUNCTUATION[byte] else 32 for byte in range(256)
)


def _normalize_text(text: bytes) -> bytes:
    """Case-fold text, replace punctuation with spaces, and pad characters of unspaced scripts with spaces."""
    if not text.isascii():
        text = _UNSPACED_SCRIPT_CHARS.sub(
            r" \g<0> ",
            _NON_ASCII_PUNCTUATION.sub(" ", text.decode(errors="replace").casefold()),
        ).encode()
    return text.lower().translate(_PUNCTUATION_TO_SPACES)


def _shingles(normalized_text: bytes, length: int) -> set[tuple[bytes, ...]]:
    words = normalized_text.split()
    return set(zip(*(words[offset:] for offset in range(length))))


def _compute_signatures(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct hashes in ascending order, along with their *levels*.

    Bins are nested, so a hash is the minimum of its bin in every signature of ``2 ** level`` or more bins.
    """
    sorted_hashes = np.sort(hashes)
    xor_deltas = sorted_hashes ^ np.concatenate(
        [~sorted_hashes[:1], sorted_hashes[:-1]]
    )
    distinct_indices = np.flatnonzero(xor_deltas)
    return sorted_hashes[distinct_indices], (
        65 - np.searchsorted(_POWERS_OF_TWO, xor_deltas[distinct_indices], "right")
    ).astype(np.int8)


def signature_bits(
    document_size: int, item_size: int, threshold: float, miss_rate: float
) -> int:
    """Return log2 of the number of signature bins required for the given document and item sizes.

    Applies to documents of up to ``document_size`` shingles and items of one to two times ``item_size``.
    A pair at the threshold is missed if no bin's minimum is a shared shingle. That probability is
    bounded by ``miss_rate`` whether there are fewer or more bins than shared shingles.
    """
    intersection_size = max(math.floor(threshold * item_size), 1)
    union_size = document_size + 2 * item_size - intersection_size
    for bits in range(1, 64):
        load_factor = union_size / 2**bits
        shingle_miss_prob = 1 + math.expm1(-load_factor) / load_factor
        if (
            max(
                (1 - intersection_size / union_size) ** 2**bits,
                shingle_miss_prob**intersection_size,
            )
            <= miss_rate
        ):
            return bits
    return 64


def _build_signature_bits_table(
    item_classes: Iterable[int], threshold: float, miss_rate: float
) -> np.ndarray:
    """Build a lookup table of signature bits by size class.

    Each cell covers documents with fewer than ``2 ** row`` shingles and items with at least ``2 ** column``.
    """
    table = np.zeros((_SIZE_CLASSES, _SIZE_CLASSES), np.int8)
    for column in item_classes:
        table[:, column] = [
            signature_bits(1 << row, 1 << column, threshold, miss_rate)
            for row in range(len(table))
        ]
    return table


def _compute_item_signatures(benchmark: DataFrame, shingle_words: int) -> DataFrame:
    """Compute signatures for each distinct benchmark item that has at least one word.

    Each row also includes a surrogate key, the normalized text, the shingle ``length`` and the size class.
    """

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            normalized_texts = [
                _normalize_text(text) for text in batch["text"].to_pylist()
            ]
            words = hash_words(normalized_texts, DROP_PUNCTUATION)
            lengths = np.minimum(np.diff(words.bounds), shingle_words)
            for length in set(lengths.tolist()) - {0}:
                rows, ngrams = np.flatnonzero(lengths == length), words.grams(length)
                hashes, levels = zip(
                    *(_compute_signatures(ngrams.of_text(row)) for row in rows)
                )
                yield {
                    "item_id": batch["item_id"].take(rows),
                    "text": [normalized_texts[row] for row in rows],
                    "length": [length] * len(rows),
                    "item_class": [
                        len(item_hashes).bit_length() - 1 for item_hashes in hashes
                    ],
                    "hashes": [item_hashes.view(np.int64) for item_hashes in hashes],
                    "levels": levels,
                }

    items = benchmark.selectExpr(
        "CAST(item_id AS bigint) AS item_id", "CAST(text AS string) AS text"
    )
    signatures = map_texts(
        items.where("text IS NOT NULL").distinct(), process_batches, _ITEM_SCHEMA
    )
    return signatures.withColumn("item", F.monotonically_increasing_id())


@dataclass(frozen=True)
class _Partition:
    """Sorted shingle hashes for one item size class, with the level and item index of each hash."""

    item_class: int
    hashes: np.ndarray
    levels: np.ndarray
    items: np.ndarray

    def colliding(self, signature: np.ndarray, bits: int) -> Iterator[int]:
        """Yield the items that have the same minimum hash as ``signature`` in at least one bin."""
        positions = np.searchsorted(self.hashes, signature)
        for start in positions[self.hashes.take(positions, mode="clip") == signature]:
            entries = slice(
                start, np.searchsorted(self.hashes, self.hashes[start], "right")
            )
            yield from self.items[entries][self.levels[entries] <= bits].tolist()


class _ItemIndex:
    """In-memory index of item signatures for one shingle ``length``, partitioned by size class."""

    def __init__(self, items: pa.Table, length: int, bits: np.ndarray):
        self.length = length
        self.bits = bits
        self.ids = items["item_id"]
        self.texts = items["text"]
        hashes, levels = (
            pc.list_flatten(items[name]).to_numpy() for name in ("hashes", "levels")
        )
        item_indices = np.repeat(
            np.arange(len(items)), pc.list_value_length(items["hashes"]).to_numpy()
        )
        order = np.argsort(hashes := hashes.view(np.uint64))
        classes = items["item_class"].to_numpy()[item_indices[order]]
        indices_by_class = {
            item_class: order[classes == item_class]
            for item_class in np.unique(classes).tolist()
        }
        self.partitions = [
            _Partition(
                item_class, hashes[indices], levels[indices], item_indices[indices]
            )
            for item_class, indices in indices_by_class.items()
        ]

    def candidates(self, hashes: np.ndarray) -> set[int]:
        """Return the items that collide with a document, using the signature length for their size classes."""
        sorted_hashes, levels = _compute_signatures(hashes)
        candidate_items: set[int] = set()
        for partition in self.partitions:
            bits = self.bits[len(sorted_hashes).bit_length(), partition.item_class]
            candidate_items.update(
                partition.colliding(sorted_hashes[levels <= bits], bits)
            )
        return candidate_items

    def search(
        self, normalized_texts: list[bytes], words: Hashes, threshold: float
    ) -> Iterator[tuple[int, int, int, int]]:
        """Yield verified matches as (document index, item ID, shared shingle count, item shingle count)."""
        ngrams = words.grams(self.length)
        for row, text in enumerate(normalized_texts):
            if candidates := self.candidates(ngrams.of_text(row)):
                doc_shingles = _shingles(text, self.length)
                for item in candidates:
                    item_shingles = _shingles(self.texts[item].as_py(), self.length)
                    if (shared_count := len(item_shingles & doc_shingles)) / len(
                        item_shingles
                    ) >= threshold:
                        yield row, self.ids[item].as_py(), shared_count, len(
                            item_shingles
                        )


@dataclass(frozen=True)
class _SearchContext:
    """Materialized item signatures, their shingle lengths and size classes, and the match criteria."""

    items: DataFrame
    lengths: list[int]
    item_classes: list[int]
    threshold: float
    miss_rate: float

    def by_broadcast(self, docs: DataFrame) -> DataFrame:
        """Broadcast the item index to find and verify all matches map-side."""
        threshold = self.threshold
        items = self.items.toArrow()
        bits = _build_signature_bits_table(self.item_classes, threshold, self.miss_rate)
        indexes = [
            _ItemIndex(items.filter(pc.field("length") == length), length, bits)
            for length in self.lengths
        ]
        broadcast_indexes = broadcast_object(docs.sparkSession, indexes)

        def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
            for batch in batches:
                normalized_texts = [
                    _normalize_text(text) for text in batch["text"].to_pylist()
                ]
                words = hash_words(normalized_texts, DROP_PUNCTUATION)
                if batch_matches := [
                    match
                    for index in broadcast_indexes.value
                    for match in index.search(normalized_texts, words, threshold)
                ]:
                    rows, *columns = zip(*batch_matches)
                    yield get_row_keys(batch, rows) | dict(
                        zip(("item_id", "shared_shingles", "item_shingles"), columns)
                    )

        matches = written(map_texts(texts(docs), process_batches, _RESULT_SCHEMA))
        broadcast_indexes.unpersist()
        return matches

    def by_join(self, docs: DataFrame) -> DataFrame:
        """Find matches by joining signatures, shuffling text only for candidate pairs.

        A phrase shared by many items would pair all of them with every document that contains it. To avoid
        this, each item drops its most frequent shingles, up to half the number required for a match, and
        signatures are made long enough to detect the other half.
        """
        bits = _build_signature_bits_table(
            self.item_classes, self.threshold / 2, self.miss_rate
        )
        entries = materialize_with_size(
            _select_rare_hashes(self.items, self.threshold / 2), written
        )
        candidate_docs = _find_candidate_docs(
            docs, BloomFilter.of(entries, "hash"), self.lengths, bits.max(1)
        )
        probes = candidate_docs.selectExpr(
            "suspect",
            "inline(arrays_zip(hashes, levels, size_classes)) AS (hash, level, size_class)",
        )
        pair_bits = F.lit(bits.ravel())[
            F.expr(f"int(size_class) * {_SIZE_CLASSES} + item_class")
        ]
        collisions = tiled_join(probes, entries.frame, ["hash"]).where(
            F.greatest("level", "item_level") <= pair_bits
        )
        candidate_pairs = materialize_with_size(
            collisions.select("suspect", "item").distinct(), written
        )
        doc_texts = candidate_docs.select("suspect", *ROW_KEY, "text").join(
            candidate_pairs.keys("suspect"), "suspect", "left_semi"
        )
        candidate_items = candidate_pairs.frame.join(
            self.items.select("item", "item_id", "length", "text").hint("merge"), "item"
        )
        return written(
            _verified(doc_texts, candidate_items.drop("item"), self.threshold)
        )


def _select_rare_hashes(items: DataFrame, max_drop_fraction: float) -> DataFrame:
    """Return one row per item hash, dropping the most widely shared ones, up to ``max_drop_fraction`` per item."""
    entries = items.selectExpr(
        "item",
        "item_class",
        "size(hashes) AS size",
        "inline(arrays_zip(hashes, levels)) AS (hash, item_level)",
    )
    shared_hash_counts = materialize_with_size(
        entries.groupBy("hash").count().where("count > 1"), written
    )
    return (
        entries.join(shared_hash_counts.joinable, "hash", "left")
        .selectExpr(
            "*",
            "row_number() OVER (PARTITION BY item ORDER BY count DESC, xxhash64(hash)) AS place",
        )
        .where(f"count IS NULL OR place > {max_drop_fraction}D * size")
        .select("hash", "item", "item_class", "item_level")
    )


def _find_candidate_docs(
    docs: DataFrame, bloom_filter: BloomFilter, lengths: list[int], max_bits: np.ndarray
) -> DataFrame:
    """Materialize the documents whose longest signatures have hashes that pass ``bloom_filter``.

    Each document is assigned a surrogate key and retains only those hashes.
    """
    broadcast_filter = broadcast_object(docs.sparkSession, bloom_filter)

    def generate_probes(ngrams: Hashes) -> Iterator[tuple[int, tuple[np.ndarray, ...]]]:
        for row in np.unique(
            ngrams.owners()[broadcast_filter.value.may_hold(ngrams.values)]
        ).tolist():
            hashes, levels = _compute_signatures(ngrams.of_text(row))
            size_class = len(hashes).bit_length()
            if len(
                probe_indices := np.flatnonzero(
                    broadcast_filter.value.may_hold(hashes)
                    & (levels <= max_bits[size_class])
                )
            ):
                yield row, (
                    hashes[probe_indices].view(np.int64),
                    levels[probe_indices],
                    np.full(len(probe_indices), size_class, np.int8),
                )

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            normalized_texts = [
                _normalize_text(text) for text in batch["text"].to_pylist()
            ]
            words, probes_by_row = hash_words(normalized_texts, DROP_PUNCTUATION), {}
            for row, probe_arrays in (
                probe
                for length in lengths
                for probe in generate_probes(words.grams(length))
            ):
                probes_by_row.setdefault(row, []).append(probe_arrays)
            if probes_by_row:
                probe_columns = zip(
                    *(
                        map(np.concatenate, zip(*row_probes))
                        for row_probes in probes_by_row.values()
                    )
                )
                doc_columns = get_row_keys(batch, list(probes_by_row)) | {
                    "text": [normalized_texts[row] for row in probes_by_row]
                }
                yield doc_columns | dict(
                    zip(("hashes", "levels", "size_classes"), probe_columns)
                )

    candidate_docs = written(
        map_texts(texts(docs), process_batches, _CANDIDATE_SCHEMA).withColumn(
            "suspect", F.monotonically_increasing_id()
        )
    )
    broadcast_filter.unpersist()
    return candidate_docs


def _verified(
    doc_texts: DataFrame, candidate_items: DataFrame, threshold: float
) -> DataFrame:
    """Return the candidate pairs whose exact containment is at least ``threshold``.

    Each document is shuffled once and sorted before its candidate items, which are streamed against its shingles.
    """

    def verify_partition(rows: Iterator[dict]) -> Iterator[dict]:
        for _, group in groupby(rows, itemgetter("suspect")):
            doc = next(group)
            for length, items in groupby(group, itemgetter("length")):
                doc_shingles = _shingles(doc["text"], length)
                for item in items:
                    item_shingles = _shingles(item["text"], length)
                    if (shared_count := len(item_shingles & doc_shingles)) / len(
                        item_shingles
                    ) >= threshold:
                        yield dict(
                            doc,
                            item_id=item["item_id"],
                            shared_shingles=shared_count,
                            item_shingles=len(item_shingles),
                        )

    partitioned_rows = repartition_for_compute(
        doc_texts.unionByName(candidate_items, allowMissingColumns=True), "suspect"
    )
    sorted_rows = partitioned_rows.sortWithinPartitions(
        "suspect", F.asc_nulls_first("length")
    )
    return map_rows(sorted_rows, verify_partition, _RESULT_SCHEMA, _VERIFY_BATCH_SIZE)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    miss_rate: float = 1e-9,
) -> DataFrame:
    """Find (document, item) pairs where the document contains at least ``threshold`` of the item's distinct shingles.

    ``benchmark`` must have ``item_id`` and ``text`` columns.
    Returns ``doc_id``, ``text_key``, ``item_id``, ``shared_shingles``, ``item_shingles`` and the exact
    ``containment``. There are no false positives, and a pair exactly at the threshold is missed with a
    probability of at most about ``miss_rate``.

    Case and punctuation are ignored. In scripts written without spaces, each character is a word. An item
    shorter than one shingle must appear in full. Null texts and texts without words never match on either
    side. Duplicate items count once, item IDs may be null, and duplicate documents are each reported.
    Texts are never truncated, other columns are ignored, and empty input returns no rows.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the containment threshold must be above 0 and at most 1")
    items, metrics = materialize_with_metrics(
        _compute_item_signatures(benchmark, shingle_words),
        written,
        index_bytes=f"coalesce(sum({_ITEM_BYTES}L + octet_length(text) + {_ENTRY_BYTES}L * size(hashes)), 0)",
        lengths="collect_set(length)",
        item_classes="collect_set(item_class)",
    )
    search = _SearchContext(
        items,
        list(metrics["lengths"]),
        list(metrics["item_classes"]),
        threshold,
        miss_rate,
    )
    matches = (
        search.by_broadcast(docs)
        if metrics["index_bytes"] <= INDEX_BYTES
        else search.by_join(docs)
    )
    return matches.selectExpr("*", "shared_shingles / item_shingles AS containment")


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
) -> DataFrame:
    """Drop the documents flagged by :func:`find_contamination`. Duplicate rows are all kept or all dropped."""
    contaminated_keys = (
        find_contamination(docs, benchmark, shingle_words, threshold)
        .select(*ROW_KEY)
        .distinct()
    )
    return join_on_row_key(
        docs, materialize_with_size(contaminated_keys, written), "left_anti"
    ).select("document.*")
