"""Exact BM25 top-k search, pruned with hashed max-sketches.

The sketch follows Bruch et al., "An Approximate Algorithm for Maximum Inner Product Search over Streaming
Sparse Vectors", 2023. Each term in a document is hashed to a few cells, and each cell stores the maximum impact
hashed to it. The minimum over a term's cells is therefore at least its impact, so a weighted sum of lookups is
an upper bound on the score. Documents are scored exactly in descending order of that bound, until it drops below
the k-th best score. Each task keeps a local top-k, and only those rows are shuffled.

All arithmetic uses integers, except for the logarithm in the IDF weight, so ties are exact.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from lineweave.functions.text import ascii_lower
from lineweave.llm.corpus import broadcast_object, map_batches, map_texts, texts
from lineweave.llm.dictionary import (
    DictionaryEncodedWords,
    bounds_to_parent_indices,
    hash_words,
    build_translation_table,
)
from lineweave.llm.words import sizes_to_offsets
from lineweave.runtime.checkpoints import materialize_with_size, written
from lineweave.runtime.parallel import prepare_for_skew_join, union_all
from lineweave.runtime.skew import top_n_per_group

# One-byte cells per distinct term, with the total rounded up to the next power of two. Each term hashes to three.
CELLS_PER_TERM = 6
SKETCH_HASHES = 3
# Size limit for a query block, which may be exceeded by one query. Blocks are broadcast one at a time.
BLOCK_BYTES = 32 << 20
# Maximum number of sketch lookups (terms times documents) that a task holds in memory at once.
LOOKUP_BATCH_SIZE = 16 << 20

# Terms are delimited by non-alphanumeric ASCII characters.
_TERM_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_TERM_TRANSLATION = build_translation_table(
    bytes(byte for byte in range(128) if not chr(byte).isalnum())
)
_IMPACT_SCALE = 1_000_000
_QUANTIZATION_STEP = _IMPACT_SCALE // 255 + 1
_ENTRY_BYTES = 64


@dataclass(frozen=True)
class Bm25Params:
    """BM25 parameters in hundredths: ``k1`` controls term frequency saturation and ``b`` length normalization."""

    k1: int = 120
    b: int = 75

    def __post_init__(self):
        if self.k1 < 0 or not 0 <= self.b <= 100:
            raise ValueError(
                "k1 must not be negative, and b must lie between 0 and 100"
            )

    def damping(self, doc_length: int, num_docs: int, total_terms: int) -> int:
        """Return the length-normalized ``k1`` added to tf in the BM25 denominator, in ten-thousandths."""
        return self.k1 * (
            100 - self.b + self.b * doc_length * num_docs // max(total_terms, 1)
        )


def _cells(hashes: np.ndarray) -> list[np.ndarray]:
    """Return each term's cell indices for a sketch of width 2^32. Narrower sketches use the low bits."""
    return [
        (hashes + i * (hashes >> 32 | 1) & 0xFFFFFFFF).view(np.int64)
        for i in range(SKETCH_HASHES)
    ]


def _to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets * values.itemsize), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def _compute_corpus_stats(docs: DataFrame) -> tuple[int, int]:
    """Return the number of documents with at least one term and the total number of term occurrences."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            normalized = [
                text.translate(_TERM_TRANSLATION) for text in batch["text"].to_pylist()
            ]
            is_term_byte = np.frombuffer(
                b" ".join([b"", *normalized]), np.uint8
            ) != ord(" ")
            num_docs = sum(bool(text.strip()) for text in normalized)
            yield {
                "documents": [num_docs],
                "terms": [np.count_nonzero(is_term_byte[1:] > is_term_byte[:-1])],
            }

    batch_stats = map_texts(
        texts(docs).select("text"), count_partition, "documents bigint, terms bigint"
    )
    return tuple(
        batch_stats.selectExpr(
            "coalesce(sum(documents), 0)", "coalesce(sum(terms), 0)"
        ).first()
    )


def build_index(docs: DataFrame, params: Bm25Params = Bm25Params()) -> DataFrame:
    """Build one row per document with any terms: ``doc_id``, distinct ``terms``, their ``impacts`` and ``sketch``.

    An impact is tf / (tf + k1 * (1 - b + b * length / mean length)) in millionths, rounded down.
    Save the index as a table to reuse it across :func:`search` calls.
    """
    corpus_stats = _compute_corpus_stats(docs)

    def index_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            words = DictionaryEncodedWords.of(
                batch["text"].to_pylist(), _TERM_TRANSLATION
            )
            postings, term_freqs = np.unique(
                bounds_to_parent_indices(words.bounds) << 32 | words.numbers,
                return_counts=True,
            )
            doc_indices = postings >> 32
            term_ids = postings & 0xFFFFFFFF
            offsets = np.searchsorted(doc_indices, np.arange(len(batch) + 1))
            length_norms = np.array(
                [
                    params.damping(length, *corpus_stats)
                    for length in np.diff(words.bounds).tolist()
                ]
            )
            # Divide in two steps to avoid integer overflow for large term frequencies.
            quotient, remainder = np.divmod(
                10**7 * term_freqs,
                divisor := 10**4 * term_freqs + length_norms[doc_indices],
            )
            impacts = 1000 * quotient + 1000 * remainder // divisor
            widths = 1 << np.frexp(CELLS_PER_TERM * np.diff(offsets))[1].astype(
                np.int64
            )
            sketch_offsets = sizes_to_offsets(widths)
            sketches = np.zeros(sketch_offsets[-1], np.uint8)
            quantized_impacts = (-(-impacts // _QUANTIZATION_STEP)).astype(np.uint8)
            first_cell = sketch_offsets[doc_indices]
            mask = (widths - 1)[doc_indices]
            for cells in _cells(words.hashes()):
                np.maximum.at(
                    sketches, first_cell + (cells[term_ids] & mask), quantized_impacts
                )
            doc_terms = pa.ListArray.from_arrays(
                offsets, words.dictionary.cast(pa.binary()).take(term_ids)
            )
            yield {
                "doc_id": batch["doc_id"],
                "terms": pc.binary_join(doc_terms, b" "),
                "impacts": _to_binary_array(impacts.astype("<u4"), offsets),
                "sketch": _to_binary_array(sketches, sketch_offsets),
            }

    schema = "doc_id bigint, terms binary, impacts binary, sketch binary"
    return map_texts(texts(docs).drop("text_key"), index_partition, schema).where(
        "length(terms) > 0"
    )


class QueryBlock:
    """A batch of queries that share sketch lookups. Each query is a list of (term, weight) pairs."""

    def __init__(self, queries: Sequence[Sequence[tuple[bytes, int]]]):
        self._queries = queries
        term_to_id = {
            term: i
            for i, term in enumerate(
                dict.fromkeys(term for query in queries for term, _ in query)
            )
        }
        self._terms = [
            np.array([term_to_id[term] for term, _ in query]) for query in queries
        ]
        self._weights = [
            np.array([weight for _, weight in query], np.int64) * _QUANTIZATION_STEP
            for query in queries
        ]
        self._cells = _cells(hash_words(list(term_to_id)))
        self.documents_at_once = max(LOOKUP_BATCH_SIZE // max(len(term_to_id), 1), 1)

    def bounds(self, sketches: Sequence[bytes]) -> Iterator[np.ndarray]:
        """Yield upper bounds on the document scores for each query. Each term is looked up once for all queries."""
        widths = np.array([len(sketch) for sketch in sketches])
        width_order = np.argsort(widths, kind="stable")
        impact_bounds = []
        for width in np.unique(widths):
            sketch_bytes = b"".join(
                [sketches[row] for row in np.flatnonzero(widths == width)]
            )
            by_cell = np.frombuffer(sketch_bytes, np.uint8).reshape(-1, width).T.copy()
            impact_bounds.append(
                np.minimum.reduce(
                    [by_cell.take(cells & (width - 1), 0) for cells in self._cells]
                )
            )
        by_term = np.hstack(impact_bounds)
        inverse_order = np.argsort(width_order)
        for term_ids, weights in zip(self._terms, self._weights):
            yield np.einsum("t,td->d", weights, by_term[term_ids])[inverse_order]

    def improve(
        self, heaps: list[list[tuple[int, int]]], index: pa.RecordBatch, top_k: int
    ) -> int:
        """Update each query's (score, -doc_id) heap from an index batch. Return the number of exact scores computed."""
        doc_ids = index["doc_id"].to_pylist()
        num_scored = 0

        @cache
        def get_impacts(row: int) -> dict[bytes, int]:
            impacts = np.frombuffer(index["impacts"][row].as_buffer(), "<u4").tolist()
            return dict(zip(index["terms"][row].as_py().split(b" "), impacts))

        for query, heap, upper_bounds in zip(
            self._queries, heaps, self.bounds(index["sketch"].to_pylist())
        ):
            candidates = np.flatnonzero(
                upper_bounds >= (heap[0][0] if len(heap) == top_k else 1)
            )
            for upper_bound, row in sorted(
                zip(upper_bounds[candidates].tolist(), candidates.tolist()),
                reverse=True,
            ):
                if len(heap) == top_k and upper_bound < heap[0][0]:
                    break
                impacts, num_scored = get_impacts(row), num_scored + 1
                if score := sum(
                    [
                        weight * impacts[term]
                        for term, weight in query
                        if term in impacts
                    ]
                ):
                    (heapq.heappush if len(heap) < top_k else heapq.heappushpop)(
                        heap, (score, -doc_ids[row])
                    )
        return num_scored


def _weight_query_terms(index: DataFrame, queries: DataFrame) -> DataFrame:
    """Return each query's ``terms`` that occur in the index, weighted by their IDF over the whole index."""
    terms_sql = f"regexp_extract_all({ascii_lower('CAST(text AS string)')}, r'{_TERM_PATTERN}', 0)"
    query_terms = queries.selectExpr(
        "CAST(item_id AS bigint) AS item_id", f"explode({terms_sql}) AS term"
    )
    query_terms = materialize_with_size(query_terms.distinct(), written)
    doc_freqs = (
        index.selectExpr("explode(split(CAST(terms AS string), ' ')) AS term")
        .join(
            query_terms.keys("xxhash64(term) AS wanted"),
            F.expr("xxhash64(term) = wanted"),
            "left_semi",
        )
        .groupBy("term")
        .count()
    )
    idf_sql = f"floor(1000 * ln({2 * index.count() + 2}D / (2 * count + 1)))"
    terms_by_query = query_terms.frame.join(
        prepare_for_skew_join(doc_freqs), "term"
    ).groupBy("item_id")
    return terms_by_query.agg(
        F.expr(f"collect_list(struct(CAST(term AS binary), {idf_sql})) AS terms")
    )


def _iter_query_blocks(queries: DataFrame, top_k: int) -> Iterator[list[Row]]:
    """Yield query blocks, sized by the memory for their terms and per-task results. Always yields at least one."""
    block, estimated_bytes = [], 0
    for query in queries.toLocalIterator():
        if estimated_bytes >= BLOCK_BYTES:
            yield block
            block, estimated_bytes = [], 0
        block.append(query)
        estimated_bytes += (
            sum(len(term) + _ENTRY_BYTES for term, _ in query.terms)
            + top_k * _ENTRY_BYTES
        )
    yield block


def _search_block(index: DataFrame, queries: list[Row], top_k: int) -> DataFrame:
    """Return the ``top_k`` documents per query from each partition of the index."""
    block = QueryBlock(
        [[(bytes(term), weight) for term, weight in query.terms] for query in queries]
    )
    broadcast_queries = broadcast_object(
        index.sparkSession, ([query.item_id for query in queries], block)
    )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        item_ids, block = broadcast_queries.value
        heaps = [[] for _ in item_ids]
        for batch in batches:
            for start in range(0, len(batch), block.documents_at_once):
                block.improve(heaps, batch.slice(start, block.documents_at_once), top_k)
        yield {
            "item_id": [
                item_id for item_id, heap in zip(item_ids, heaps) for _ in heap
            ],
            "doc_id": [-negated_id for heap in heaps for _, negated_id in heap],
            "score": [score for heap in heaps for score, _ in heap],
        }

    hits = written(
        map_batches(
            index, search_partition, "item_id bigint, doc_id bigint, score bigint"
        )
    )
    broadcast_queries.unpersist()
    return hits


def search(index: DataFrame, queries: DataFrame, top_k: int = 10) -> DataFrame:
    """Find the ``top_k`` documents for each query (``item_id``, ``text``) in a saved :func:`build_index` result.

    Returns ``item_id``, 1-based ``rank``, ``doc_id`` and ``score``. The score sums weight times impact over the
    query's distinct terms. A term that occurs in df of N documents has weight floor(1000 ln((2N + 2) / (2df + 1))).
    """
    if top_k < 1:
        raise ValueError("the number of results must be positive")
    hits = union_all(
        _search_block(index, block, top_k)
        for block in _iter_query_blocks(_weight_query_terms(index, queries), top_k)
    )
    ranked = top_n_per_group(
        hits, ["item_id"], [F.desc("score"), "doc_id"], top_k, "rank"
    )
    return ranked.select("item_id", "rank", "doc_id", "score")


def rank_documents(
    docs: DataFrame,
    queries: DataFrame,
    top_k: int = 10,
    params: Bm25Params = Bm25Params(),
) -> DataFrame:
    """Index all documents and :func:`search` them. The result matches exhaustive scoring.

    Terms are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Only positive scores
    are returned, and ties are broken by ascending ``doc_id``. A null or empty query or document has no terms, so it
    never matches. Duplicate documents are counted and ranked separately. Queries that share
    an ``item_id``, including null, are merged into one query with the union of their terms.
    Texts are never truncated, other columns are ignored, and empty input returns no rows.
    """
    return search(written(build_index(docs, params)), queries, top_k)
