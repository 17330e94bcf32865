"""Detect exact and near-duplicate passages across documents using seed-chain-align.

1. Seeds are the minimizers of each text's word k-mers, so shared text yields shared seeds at any offset.
2. Each seed is joined to its first occurrence in the corpus. A passage in n documents therefore produces
   n - 1 pairs, each with the retained copy.
3. Where adjacent seeds point to different sources, earlier fragments may mask the first complete copy. These
   regions are also seeded with passage-length k-mers, so that no exact duplicate is missed.
4. The matches of each pair are chained in order, with gap penalties.
5. Only the excerpts around each chain are joined and aligned.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lineweave.llm.chaining import Match, align, build_chains, merge_seeds, align_exact
from lineweave.llm.corpus import (
    ROW_KEY,
    join_on_row_key,
    map_batches,
    map_texts,
    get_row_keys,
    texts,
)
from lineweave.llm.words import JOIN_PUNCTUATION, hash_words
from lineweave.runtime.checkpoints import lookup, materialize_with_size, written
from lineweave.runtime.parallel import repartition_for_compute
from lineweave.runtime.tasks import map_rows

# Excerpt requests for a text referenced by many chains are split into batches of about this size.
CHAINS_PER_REQUEST = 512
# Hot seeds are salted into groups of about this size, with counts estimated from one in PROBE_RATE documents.
SEEDS_PER_GROUP = 1024
PROBE_RATE = 64

_SEED_SCHEMA = "doc_id bigint, text_key int, position int, seed bigint"
_PAIR_SCHEMA = "doc_id bigint, text_key int, source_id bigint, source_key int"
_MATCHES_SCHEMA = "matches array<struct<x: int, y: int, length: int>>"


@dataclass(frozen=True)
class PassageOptions:
    """Thresholds and search parameters for repeated passage detection. Lengths are in words.

    Any matching run of ``seed_words + window - 1`` words shares a seed, and the seeds of an exact duplicate
    leave fewer than ``window`` words uncovered at each end.
    """

    min_words: int = 50
    min_identity: float = 0.8
    seed_words: int = 7
    window: int = 7
    max_gap: int = 30

    def __post_init__(self):
        if not 1 <= self.window <= min(self.seed_words, 256) or self.min_identity > 1:
            raise ValueError(
                "the window must lie between 1 and the seed length or 256, and the identity be at most 1"
            )
        if self.seed_words + self.window - 1 > self.min_words:
            raise ValueError(
                "a passage must be long enough to hold a whole window of seeds"
            )


def _word_spans(text: str) -> np.ndarray:
    """Return the start and end offsets of each word, in code points."""
    code_points = np.frombuffer(f" {text} ".encode("utf-32-le"), "<u4")
    is_space = (code_points == ord(" ")) | (
        (code_points >= ord("\t")) & (code_points <= ord("\r"))
    )
    return np.flatnonzero(is_space[1:] != is_space[:-1]).reshape(-1, 2).T


class _Excerpt:
    """A tokenized excerpt with word offsets relative to the full text."""

    def __init__(self, first_word: int, first_char: int, excerpt: str):
        self.first_word = first_word
        self.words = excerpt.encode().lower().split()
        self.starts, self.ends = _word_spans(excerpt) + first_char


def _compute_minimizer_seeds(docs: DataFrame, options: PassageOptions) -> DataFrame:
    """Return the minimum k-mer hash in each window as a ``seed``, with its word ``position``."""
    window = options.window

    def compute_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            lowercased = [text.lower() for text in batch["text"].to_pylist()]
            kmers = hash_words(lowercased, JOIN_PUNCTUATION).grams(options.seed_words)
            row_indices = kmers.owners()
            positions = np.arange(len(row_indices)) - kmers.bounds[row_indices]
            # The low byte locates the minimum within the window and breaks ties between equal k-mers consistently.
            sort_keys = kmers.values << 8 | (positions % window).astype(np.uint64)
            num_windows = max(len(sort_keys) - window + 1, 0)
            minima = sort_keys[:num_windows].copy()
            for shift in range(1, window):
                np.minimum(minima, sort_keys[shift : shift + num_windows], out=minima)
            valid_starts = np.flatnonzero(
                row_indices[:num_windows] == row_indices[window - 1 :]
            )
            is_seed = np.zeros(len(sort_keys), bool)
            is_seed[
                valid_starts
                + (minima[valid_starts].astype(np.uint8) - positions[valid_starts])
                % window
            ] = True
            seeds = (sort_keys[is_seed] >> 8).view(np.int64)
            yield get_row_keys(batch, row_indices[is_seed]) | {
                "position": positions[is_seed],
                "seed": seeds,
            }

    return map_texts(docs, compute_seeds, _SEED_SCHEMA)


def _compute_full_length_seeds(docs: DataFrame, options: PassageOptions) -> DataFrame:
    """Hash ``min_words`` words from each offset in ``starts``, returning the ``seed`` and its word ``position``."""

    def compute_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            lowercased = [text.lower() for text in batch["text"].to_pylist()]
            kmers = hash_words(lowercased, JOIN_PUNCTUATION).grams(options.min_words)
            row_indices = batch["starts"].value_parent_indices().to_numpy()
            starts = batch["starts"].flatten().to_numpy()
            in_bounds = starts < np.diff(kmers.bounds)[row_indices]
            seeds = kmers.values[(kmers.bounds[row_indices] + starts)[in_bounds]].view(
                np.int64
            )
            yield get_row_keys(batch, row_indices[in_bounds]) | {
                "position": starts[in_bounds],
                "seed": seeds,
            }

    return map_texts(docs, compute_seeds, _SEED_SCHEMA)


def _with_first_occurrence(
    docs: DataFrame, seed_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return all occurrences of seeds shared across documents, with the first occurrence as ``source``.

    Occurrences are grouped in a single shuffle. Hot seeds are salted into several groups, whose first
    occurrences are then merged. The choice of hot seeds does not affect the result.
    """
    sampled = seed_fn(docs.where(f"pmod(xxhash64(doc_id), {PROBE_RATE}) = 0")).groupBy(
        "seed"
    )
    hot_seeds = sampled.agg(
        F.expr(f"ceil(count(*) * {PROBE_RATE} / {SEEDS_PER_GROUP}) AS groups")
    ).where("groups > 1")
    window = "OVER (PARTITION BY seed, salt)"
    occurrences = written(
        seed_fn(docs)
        .join(lookup(hot_seeds), "seed", "left")
        .selectExpr(
            "* EXCEPT (groups)", "int(pmod(xxhash64(doc_id, position), groups)) AS salt"
        )
        .selectExpr(
            "*",
            f"min(struct(doc_id, text_key, position)) {window} AS source",
            f"max(doc_id) {window} AS last",
        )
        .where("source.doc_id < last OR salt IS NOT NULL")
        .selectExpr(
            *ROW_KEY, "position", "source", "IF(salt IS NULL, NULL, seed) AS seed"
        )
    )
    hot_sources = occurrences.where("seed IS NOT NULL").groupBy("seed")
    hot_sources = hot_sources.agg(
        F.expr("min(source) AS earliest"),
        F.expr("min(doc_id) = max(doc_id) AS private"),
    )
    shared_seeds = occurrences.join(lookup(hot_sources), "seed", "left").where(
        "private IS NOT TRUE"
    )
    return shared_seeds.selectExpr(
        *ROW_KEY, "position", "coalesce(earliest, source) AS source"
    )


def _seeds_to_matches(shared_seeds: DataFrame, length: int) -> DataFrame:
    """Convert seeds of ``length`` words to source matches, merging contiguous seeds on a best-effort basis."""
    names = [*ROW_KEY, "source_id", "source_key", "x", "y"]

    def merge_contiguous(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            *pair_keys, x, y = columns = np.array(
                [column.to_numpy() for column in batch.columns]
            )
            starts = np.flatnonzero(
                np.r_[True, np.diff([*pair_keys, y - x]).any(0) | (np.diff(x) > length)]
            )
            yield dict(zip(names, columns[:, starts])) | {
                "length": x[np.roll(starts, -1) - 1] - x[starts] + length
            }

    flat = shared_seeds.select(
        *ROW_KEY, "source.doc_id", "source.text_key", "position", "source.position"
    ).toDF(*names)
    sorted_seeds = flat.repartition(*ROW_KEY).sortWithinPartitions(*ROW_KEY, "x")
    return written(
        map_batches(
            sorted_seeds, merge_contiguous, f"{_PAIR_SCHEMA}, x int, y int, length int"
        )
    )


def _find_ambiguous_starts(matches: DataFrame, options: PassageOptions) -> DataFrame:
    """Find each text's ``starts`` of passage-length spans covered by shared seeds but not by any single match."""
    min_words = options.min_words
    slack = options.window - 1

    def find_starts(rows: Iterator[dict]) -> Iterator[dict]:
        for row in rows:
            hits = sorted(zip(row["source"], row["x"], row["y"], row["length"]))
            covered_spans = merge_seeds((x, x, size) for _, x, _, size in hits)
            is_ambiguous = np.zeros(covered_spans[-1].x_end, bool)
            for span in covered_spans:
                is_ambiguous[
                    max(span.x - slack, 0) : max(span.x_end + slack - min_words + 1, 0)
                ] = True
            for _, source_hits in groupby(hits, itemgetter(0)):
                for match in merge_seeds(hit[1:] for hit in source_hits):
                    is_ambiguous[match.x : max(match.x_end - min_words + 1, 0)] = False
            if is_ambiguous.any():
                yield row | {"starts": np.flatnonzero(is_ambiguous)}

    candidates = (
        matches.groupBy(*ROW_KEY)
        .agg(
            F.expr(
                "collect_set(struct(xxhash64(source_id, source_key) AS source, x, y, length)) AS found"
            ),
            F.expr("sum(length) AS covered"),
        )
        .where(f"covered >= {min_words - 2 * slack}")
        .selectExpr(*ROW_KEY, "found.source", "found.x", "found.y", "found.length")
    )
    return map_rows(
        candidates, find_starts, "doc_id bigint, text_key int, starts array<int>", 4096
    )


def _prune_redundant_matches(
    matches: Iterable[Match], max_distance: int
) -> list[Match]:
    """Drop a match lying between two others that have the same source span and are at most ``max_distance`` apart.

    Highly repetitive text matches the same source position at every word. The remaining matches still cover it.
    """
    retained: list[Match] = []
    for match in sorted(matches, key=itemgetter(1, 2, 0)):
        if (
            len(retained) > 1
            and retained[-2][1:] == match[1:]
            and match.x - retained[-2].x <= max_distance
        ):
            retained.pop()
        retained.append(match)
    return sorted(retained)


def _chain_matches(matches: DataFrame, options: PassageOptions) -> DataFrame:
    """Return one row per chain of ``matches`` between a document and an earlier source."""

    def chain_pairs(pairs: Iterator[dict]) -> Iterator[dict]:
        for pair in pairs:
            matches = _prune_redundant_matches(
                merge_seeds(zip(pair["x"], pair["y"], pair["length"])),
                options.min_words,
            )
            yield from (
                pair | {"matches": chain}
                for chain in build_chains(matches, options.max_gap)
            )

    pairs = (
        matches.where("source_id < doc_id")
        .groupBy(*ROW_KEY, "source_id", "source_key")
        .agg(F.expr("collect_set(struct(x, y, length)) AS found"))
        .selectExpr("* EXCEPT (found)", "found.x", "found.y", "found.length")
    )
    return map_rows(pairs, chain_pairs, f"{_PAIR_SCHEMA}, {_MATCHES_SCHEMA}", 4096)


def _extract_excerpts(docs: DataFrame, chains: DataFrame, margin: int) -> DataFrame:
    """Extract the text and start offsets for both sides of each chain, padded by ``margin`` words at each end."""

    def build_request_sql(
        is_source: bool, doc_id_col: str, text_key_col: str, axis: str
    ) -> str:
        return f"""struct({is_source} AS is_source, {doc_id_col} AS doc_id, {text_key_col} AS text_key,
            greatest(matches[0].{axis} - {margin}, 0) AS first_word,
            element_at(matches, -1).{axis} + element_at(matches, -1).length + {margin} AS end_word)"""

    def slice_texts(rows: Iterator[dict]) -> Iterator[dict]:
        for row in rows:
            starts, ends = _word_spans(row["text"])
            for request in row["requests"]:
                if len(
                    last_end := ends[request["first_word"] : request["end_word"]][-1:]
                ):
                    start = starts[request["first_word"]]
                    yield request | {
                        "first_char": start,
                        "excerpt": row["text"][start : last_end[0]],
                    }

    sides_sql = f"array({build_request_sql(False, 'doc_id', 'text_key', 'x')}, {build_request_sql(True, 'source_id', 'source_key', 'y')})"
    requests = chains.selectExpr("chain_id", f"inline({sides_sql})")
    hot_keys = (
        requests.groupBy(*ROW_KEY)
        .agg(F.expr(f"ceil(count(*) / {CHAINS_PER_REQUEST}) AS lots"))
        .where("lots > 1")
    )
    batches = materialize_with_size(
        requests.join(lookup(hot_keys), ROW_KEY, "left")
        .groupBy(*ROW_KEY, F.expr("pmod(xxhash64(chain_id), lots) AS lot"))
        .agg(
            F.expr(
                "collect_list(struct(chain_id, is_source, first_word, end_word)) AS requests"
            )
        ),
        written,
    )
    unsalted, salted = (
        texts(docs).join(batches.where(f"lot IS {null_check}").joinable, ROW_KEY)
        for null_check in ("NULL", "NOT NULL")
    )
    requested_texts = unsalted.union(
        repartition_for_compute(salted, "doc_id", "lot")
    ).selectExpr("make_valid_utf8(text) AS text", "requests")
    return map_rows(
        requested_texts,
        slice_texts,
        "chain_id bigint, is_source boolean, first_word int, first_char int, excerpt string",
        256,
    )


def _align_chains(
    docs: DataFrame, chains: DataFrame, options: PassageOptions
) -> DataFrame:
    def align_rows(rows: Iterator[dict]) -> Iterator[dict]:
        for row in rows:
            target, source = _Excerpt(**row["own"]), _Excerpt(**row["source"])
            chain = [
                Match(
                    m["x"] - target.first_word, m["y"] - source.first_word, m["length"]
                )
                for m in row["matches"]
            ]
            alignments = list(
                align(target.words, source.words, chain, options.min_identity)
            )
            if len(chain) > 1:
                alignments += {
                    align_exact(target.words, source.words, match) for match in chain
                }
            for alignment in (
                a for a in alignments if a.x_end - a.x >= options.min_words
            ):
                yield row | {
                    "start": target.starts[alignment.x],
                    "end": target.ends[alignment.x_end - 1],
                    "first_word": target.first_word + alignment.x,
                    "n_words": alignment.x_end - alignment.x,
                    "source_start": source.starts[alignment.y],
                    "source_end": source.ends[alignment.y_end - 1],
                    "identity": alignment.identity,
                }

    excerpt_sql = "first(struct(first_word, first_char, excerpt))"
    excerpt_pairs = (
        _extract_excerpts(docs, chains, options.min_words)
        .groupBy("chain_id")
        .agg(
            F.expr(f"{excerpt_sql} FILTER (WHERE NOT is_source) AS own"),
            F.expr(f"{excerpt_sql} FILTER (WHERE is_source) AS source"),
        )
        .where("own IS NOT NULL AND source IS NOT NULL")
    )
    span_schema = "start int, end int, first_word int, n_words int, source_start int, source_end int, identity double"
    return map_rows(
        chains.join(excerpt_pairs, "chain_id"),
        align_rows,
        f"{_PAIR_SCHEMA}, {span_schema}",
        4096,
    )


def find_repeated_passages(
    docs: DataFrame, options: PassageOptions = PassageOptions()
) -> DataFrame:
    """Find the spans in each document that duplicate text from a document with a smaller id.

    Returns ``doc_id``, ``text_key``, ``start`` and ``end`` (zero-based code points, end exclusive), ``n_words``,
    ``source_id``, ``source_start``, ``source_end``, and the alignment ``identity`` of the two spans.
    Words are split on ASCII whitespace and compared after lowercasing A-Z.

    Every span has at least ``min_words`` words, and all exact duplicates of that length are covered. Spans nested
    in another span are dropped. Ties between equal spans go to the highest identity, then the earliest
    source. Null, empty and short texts produce no spans. Repeats within a document are ignored, and duplicate
    rows are treated as one document.
    Texts are never truncated, other columns are ignored, and empty input returns no rows.
    """
    short_matches = _seeds_to_matches(
        _with_first_occurrence(
            texts(docs), partial(_compute_minimizer_seeds, options=options)
        ),
        options.seed_words,
    )
    ambiguous_docs = texts(docs).join(
        materialize_with_size(
            _find_ambiguous_starts(short_matches, options), written
        ).joinable,
        ROW_KEY,
    )
    long_matches = _seeds_to_matches(
        _with_first_occurrence(
            ambiguous_docs, partial(_compute_full_length_seeds, options=options)
        ),
        options.min_words,
    )
    chains = written(
        _chain_matches(short_matches.union(long_matches), options).withColumn(
            "chain_id", F.monotonically_increasing_id()
        )
    )
    preceding_window = """PARTITION BY doc_id, text_key
        ORDER BY first_word, n_words DESC, identity DESC, source_id, source_start, source_end
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"""
    return (
        _align_chains(docs, chains, options)
        .selectExpr(
            "*", f"max(first_word + n_words) OVER ({preceding_window}) AS reached"
        )
        .where("first_word + n_words > coalesce(reached, 0)")
        .select(
            *ROW_KEY,
            "start",
            "end",
            "n_words",
            "source_id",
            "source_start",
            "source_end",
            "identity",
        )
    )


def remove_passages(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """Remove the :func:`find_repeated_passages` spans from ``text``. Documents without spans pass through unchanged."""
    spans = passages.groupBy(*ROW_KEY).agg(
        F.expr("sort_array(collect_set(struct(start, end))) AS cuts")
    )
    remaining_sql = """array_join(zip_with(concat(array(0), cuts.end), concat(cuts.start, array(length(document.text))),
        (first, last) -> substring(document.text, first + 1, greatest(last - first, 0))), '')"""
    document = F.col("document").withField(
        "text", F.expr(f"IF(cuts IS NULL, document.text, {remaining_sql})")
    )
    return join_on_row_key(docs, materialize_with_size(spans, written), "left").select(
        F.inline(F.array(document))
    )
