"""Exact Jaccard self-join on word shingles, based on partitioning the shingle universe.

Follows Deng et al., "An Efficient Partition Based Method for Exact Set Similarity Joins", 2015.
A set differs from any similar set in at most d shingles. Each set is hash-partitioned into segments and allocates
d + 1 probe *units* across them: a segment's first unit looks up sets with an identical segment, and its second
looks up sets whose segment has one more or one fewer shingle. By the pigeonhole principle, any allocation
finds every similar set, so units are allocated to the shortest posting lists.

1. Deduplicate identical texts into one set. Prune sets with more than d segments that no other set has.
2. Index the remaining sets by their segments and those segments' one-deletion neighbours, and allocate their units.
3. Group the sets that still probe a list by *pivot*, the most representative set they find, into blocks of
   bounded size. Sets from two blocks that probe each other's lists are co-located in a *tile*.
4. Verify each tile's candidates by comparing their words. Candidate pairs exist only within that task.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lineweave.graph.groups import contract_to_stars
from lineweave.llm.corpus import ROW_KEY, map_texts, get_row_keys, texts
from lineweave.llm.segments import Partitioning, hash_shingle_sets, find_tile_links
from lineweave.llm.summaries import KeyBitmap
from lineweave.llm.words import sizes_to_offsets
from lineweave.runtime.checkpoints import (
    materialize_with_metrics,
    materialize_with_size,
    written,
)
from lineweave.runtime.parallel import prepare_for_skew_join
from lineweave.runtime.skew import tiled_join

# Approximate text size per block, counting each text as at least MIN_TEXT_BYTES.
BLOCK_BYTES = 2 << 20
MIN_TEXT_BYTES = 1024

_DIGEST_EXPR = "unhex(sha2(text, 256)) AS digest"
_LINK_COLUMNS = ["set_id", "other_id", "n_shared", "n_union"]


def _to_list_array(arrays: list[np.ndarray]) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        sizes_to_offsets([len(array) for array in arrays]),
        np.concatenate(arrays).view(np.int64),
    )


def _to_numpy_arrays(lists: pa.ChunkedArray) -> list[np.ndarray]:
    combined = lists.combine_chunks()
    return np.split(
        combined.flatten().to_numpy(),
        np.cumsum(combined.value_lengths().to_numpy())[:-1],
    )


class JaccardJoin:
    """Match documents whose sets of distinct word shingles have a Jaccard similarity of at least ``threshold``.

    Texts are split on ASCII whitespace, with A-Z lowercased. A text with too few words forms a single shingle.
    Null, empty and blank texts have no shingles and never match, even each other. The threshold is inclusive.
    Duplicate rows are treated like any other identical texts, and rows that share only an ID are separate
    documents. Texts are never truncated, other columns are ignored, and empty input returns no rows.
    """

    def __init__(self, docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8):
        if shingle_words < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "a shingle needs a word, and the threshold must be above 0 and at most 1"
            )
        self._shingle_words = shingle_words
        self._threshold = Fraction(threshold).limit_denominator(10**6)
        self._rows = written(self._signed(docs))
        self._sets = written(
            self._rows.where("n_shingles > 0")
            .groupBy("digest", "text_key", "own_segments", "own_units")
            .agg(
                F.expr("min(doc_id) AS doc_id"),
                F.expr("first(signatures) AS signatures"),
            )
            .withColumn("set_id", F.monotonically_increasing_id())
        )
        candidates = written(_find_candidate_sets(self._sets, docs))
        self._searchers = _resolve_root_pivots(
            _searchers(self._index(candidates), candidates)
        )
        self._texts = candidates.select("set_id", "text")

    def members(self) -> DataFrame:
        """Return each row's ``doc_id``, ``n_shingles`` and ``class_id`` (the smallest ID with the same text)."""
        return self._labelled(
            self._sets.selectExpr("digest", "doc_id AS label"), "class_id"
        )

    def pairs(self) -> DataFrame:
        """Return one row per matching pair of distinct texts: ``class_id``, ``other_class_id``, ``n_shared``, ``n_union``."""
        links = self._verified(
            _assign_tiles(
                _assign_blocks(self._searchers.withColumn("settled", F.lit(False)))
            ),
            forest=False,
        )
        for id_column in _LINK_COLUMNS[:2]:
            links = links.join(
                self._sets.selectExpr(
                    f"set_id AS {id_column}", f"doc_id AS {id_column}_class"
                ),
                id_column,
            )
        class_columns = "set_id_class, other_id_class"
        return links.selectExpr(
            f"least({class_columns}) AS class_id",
            f"greatest({class_columns}) AS other_class_id",
            *_LINK_COLUMNS[2:],
        )

    def components(self) -> DataFrame:
        """Return each row's ``doc_id``, ``n_shingles`` and ``component_id`` (the smallest ID in its connected component).

        A group too large for one block is first compared with its pivot. Sets that match the pivot are marked
        ``settled`` and never compared with each other, so a large cluster of near-duplicates costs one check per set.
        """
        blocked_sets = _assign_blocks(
            self._searchers.withColumn("settled", F.lit(False))
        )
        pivot_links, metrics = materialize_with_metrics(
            self._verified(_build_pivot_tiles(blocked_sets), forest=True),
            written,
            links="count(*)",
        )
        if metrics["links"]:
            sets_with_pivot_links = self._searchers.join(
                pivot_links.select("set_id", "other_id"), "set_id", "left"
            )
            blocked_sets = _assign_blocks(
                sets_with_pivot_links.selectExpr(
                    "* EXCEPT (other_id)", "other_id IS NOT NULL AS settled"
                )
            )
        links = (
            self._verified(_assign_tiles(blocked_sets), forest=True)
            .union(pivot_links)
            .where("set_id != other_id")
        )
        edges = written(
            links.selectExpr(
                "greatest(set_id, other_id) AS high", "least(set_id, other_id) AS low"
            )
        )
        grouped = self._sets.join(
            contract_to_stars(edges), F.expr("set_id = high"), "left"
        )
        grouped = grouped.selectExpr(
            "digest", "doc_id", "coalesce(low, set_id) AS leader"
        )
        labels = grouped.groupBy("leader").agg(F.expr("min(doc_id) AS label"))
        return self._labelled(
            grouped.join(prepare_for_skew_join(labels), "leader").select(
                "digest", "label"
            ),
            "component_id",
        )

    def _labelled(self, labels: DataFrame, output_column: str) -> DataFrame:
        rows = self._rows.join(labels.hint("merge"), "digest", "left")
        return rows.selectExpr(
            "doc_id", "n_shingles", f"coalesce(label, doc_id) AS {output_column}"
        )

    def _signed(self, docs: DataFrame) -> DataFrame:
        """Compute each row's segment ``signatures``. The first ``own_segments`` belong to the row's own band."""
        shingle_words = self._shingle_words
        partitioning = Partitioning(self._threshold)

        def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
            for batch in batches:
                shingle_sets = hash_shingle_sets(
                    batch["text"].to_pylist(), shingle_words
                )
                yield get_row_keys(batch) | {
                    "digest": batch["digest"],
                    "n_shingles": [len(shingles) for shingles in shingle_sets],
                    "own_segments": [
                        partitioning.bands(len(shingles))[0][1]
                        for shingles in shingle_sets
                    ],
                    "own_units": [
                        partitioning.differences(len(shingles)) + 1
                        for shingles in shingle_sets
                    ],
                    "signatures": _to_list_array(
                        [
                            partitioning.signatures(shingles)[0]
                            for shingles in shingle_sets
                        ]
                    ),
                }

        schema = """doc_id bigint, text_key int, digest binary, n_shingles bigint,
            own_segments int, own_units int, signatures array<bigint>"""
        return map_texts(
            texts(docs).selectExpr("*", _DIGEST_EXPR), process_batches, schema
        )

    def _index(self, candidates: DataFrame) -> DataFrame:
        """Build an inverted index of each ``segment`` by ``signature``.

        One-deletion neighbours that may match a full segment of some set are included and marked ``shortened``.
        """
        shingle_words = self._shingle_words
        partitioning = Partitioning(self._threshold)

        def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
            for batch in batches:
                shingle_sets = hash_shingle_sets(
                    batch["text"].to_pylist(), shingle_words
                )
                segmented_sets = [
                    (shingles, *partitioning.signatures(shingles))
                    for shingles in shingle_sets
                ]
                yield {
                    "set_id": np.repeat(
                        batch["set_id"].to_numpy(),
                        [segment_ids.size for _, _, segment_ids in segmented_sets],
                    ),
                    "segment": np.concatenate(
                        [segment_ids.ravel() for _, _, segment_ids in segmented_sets],
                        dtype=np.int32,
                    ),
                    "signature": _to_list_array(
                        [
                            (signatures[segment_ids] - shingles).ravel()
                            for shingles, signatures, segment_ids in segmented_sets
                        ]
                    ).flatten(),
                }

        full_segments = candidates.selectExpr(
            "set_id", "posexplode(signatures) AS (segment, signature)"
        )
        neighbours = map_texts(
            candidates.select("set_id", "text"),
            process_batches,
            "set_id bigint, segment int, signature bigint",
        )
        candidate_neighbours = KeyBitmap.of(full_segments, "signature").select(
            neighbours
        )
        return written(
            full_segments.selectExpr("*", "false AS shortened").union(
                candidate_neighbours.selectExpr("*", "true")
            )
        )

    def _verified(self, tiles: DataFrame, forest: bool) -> DataFrame:
        """Return the verified links within each ``tile``, given each set's ``probes`` and ``entries``."""
        shingle_words = self._shingle_words
        threshold = self._threshold

        def verify_tile(tile: pa.Table) -> pa.Table:
            tile = tile.sort_by([("probing", "ascending"), ("set_id", "ascending")])
            tile_columns = (
                tile["text"].to_pylist(),
                _to_numpy_arrays(tile["probes"]),
                _to_numpy_arrays(tile["entries"]),
            )
            links = np.hstack(
                [
                    np.empty((4, 0), np.int64),
                    *find_tile_links(*tile_columns, shingle_words, threshold, forest),
                ]
            )
            return pa.table(
                [*tile["set_id"].to_numpy()[links[:2]], *links[2:]], _LINK_COLUMNS
            )

        tiles_with_text = tiles.join(self._texts.hint("merge"), "set_id").withColumn(
            "text", F.col("text").cast("binary")
        )
        return tiles_with_text.groupBy("tile").applyInArrow(
            verify_tile, ", ".join(f"{column} bigint" for column in _LINK_COLUMNS)
        )


def _find_candidate_sets(sets: DataFrame, docs: DataFrame) -> DataFrame:
    """Return the sets that cannot allocate all their probe units to unshared segments.

    Each set includes its ``text`` and a ``typical`` score that measures how widely its segments are shared.
    """
    postings = sets.selectExpr(
        "set_id",
        "own_segments",
        "own_units",
        "posexplode(signatures) AS (segment, signature)",
    )
    shared_signatures = materialize_with_size(
        postings.groupBy("signature").count().where("count > 1"), written
    )
    candidates = materialize_with_size(
        KeyBitmap.of(shared_signatures.frame, "signature")
        .select(postings)
        .join(shared_signatures.joinable, "signature")
        .groupBy("set_id", "own_segments", "own_units")
        .agg(
            F.expr(
                "count_if(segment < own_segments) > own_segments - own_units AS in_own_band"
            ),
            F.expr("any(segment >= own_segments) AS in_lower_band"),
            F.expr(
                "sum(IF(segment < own_segments, count, 0)) / own_segments AS typical"
            ),
        )
        .where("in_own_band OR in_lower_band")
        .select("set_id", "typical")
        .join(sets, "set_id"),
        written,
    )
    prefiltered_docs = (
        KeyBitmap.of(candidates.frame, "doc_id")
        .select(texts(docs))
        .selectExpr("*", _DIGEST_EXPR)
    )
    return prefiltered_docs.join(
        candidates.frame.hint("merge"), [*ROW_KEY, "digest"]
    ).dropDuplicates([*ROW_KEY, "digest"])


def _searchers(index: DataFrame, candidates: DataFrame) -> DataFrame:
    """Allocate probe units, cheapest first, and assign ``probes`` and a ``pivot`` to sets that find another set.

    A posting list is keyed by its signature and whether its ``entries`` are one-deletion neighbours. A segment's
    first unit costs the number of other entries in its full-segment list. Its second unit costs the total length
    of its one-deletion list and the full-segment lists of its neighbours.
    """
    set_stats = materialize_with_size(
        candidates.selectExpr(
            "set_id",
            "own_segments",
            "own_units",
            "size(signatures) - own_segments AS lower_units",
            "typical",
            f"greatest(octet_length(text), {MIN_TEXT_BYTES}) AS bytes",
        ),
        written,
    ).joinable
    entries = index.selectExpr("set_id", "xxhash64(signature, shortened) AS list")
    posting_lists = entries.join(set_stats, "set_id").groupBy("list")
    posting_lists = posting_lists.agg(
        F.expr("count(*) AS length"), F.expr("max(struct(typical, set_id)) AS best")
    )
    lookups_expr = "IF(shortened, array(struct(2, false)), array(struct(1, false), struct(2, true)))"
    unit_costs = (
        index.selectExpr("*", f"inline({lookups_expr}) AS (unit, of_shortened)")
        .selectExpr(
            "set_id", "segment", "unit", "xxhash64(signature, of_shortened) AS list"
        )
        .join(prepare_for_skew_join(posting_lists), "list", "left")
        .repartition("set_id")
        .groupBy("set_id", "segment", "unit")
        .agg(
            F.expr("coalesce(sum(length), 0) - int(unit = 1) AS cost"),
            F.expr("collect_list(list) FILTER (WHERE length > 0) AS lists"),
            F.expr("max(best) AS best"),
        )
    )
    band_window = "PARTITION BY set_id, segment < own_segments"
    probing_sets = (
        unit_costs.join(set_stats, "set_id")
        .selectExpr(
            "*", "max(cost) OVER (PARTITION BY set_id, segment ORDER BY unit) AS price"
        )
        .selectExpr(
            "*",
            f"row_number() OVER ({band_window} ORDER BY price, segment, unit) AS turn",
        )
        .where(
            "cost > 0 AND turn <= IF(segment < own_segments, own_units, lower_units)"
        )
        .groupBy("set_id", "typical", "bytes")
        .agg(
            F.expr("flatten(collect_list(lists)) AS probes"),
            F.expr("greatest(max(best), struct(typical, set_id)).set_id AS pivot"),
        )
    )
    return written(
        probing_sets.join(
            entries.groupBy("set_id").agg(F.expr("collect_list(list) AS entries")),
            "set_id",
        )
    )


def _resolve_root_pivots(probing_sets: DataFrame) -> DataFrame:
    """Resolve each pivot to its root by pointer jumping, so that related sets end up in the same group."""
    pivots = probing_sets.select("set_id", "pivot")
    changed = True
    while changed:
        with_parents = pivots.join(
            pivots.toDF("pivot", "above").hint("merge"), "pivot", "left"
        )
        next_pivots = with_parents.selectExpr(
            "set_id", "coalesce(above, pivot) AS further", "above != pivot AS moved"
        )
        pivots, metrics = materialize_with_metrics(
            next_pivots, written, moved="any(moved)"
        )
        pivots = pivots.selectExpr("set_id", "further AS pivot")
        changed = metrics["moved"]
    return written(probing_sets.drop("pivot").join(pivots, "set_id"))


def _assign_blocks(probing_sets: DataFrame) -> DataFrame:
    """Hash-partition each ``team`` (sets with the same ``pivot`` and ``settled`` flag) into block-sized ``parts``."""
    grouped_sets = probing_sets.selectExpr("*", "struct(pivot, settled) AS team")
    oversized_groups = (
        grouped_sets.groupBy("team")
        .agg(F.expr(f"ceil(sum(bytes) / {BLOCK_BYTES}) AS parts"))
        .where("parts > 1")
    )
    with_block_counts = grouped_sets.join(
        materialize_with_size(oversized_groups, written).joinable, "team", "left"
    )
    return with_block_counts.selectExpr(
        "*", "pmod(xxhash64(set_id), coalesce(parts, 1)) AS part"
    )


def _build_pivot_tiles(blocked_sets: DataFrame) -> DataFrame:
    """Build one tile per block of each multi-block group, in which every set probes the pivot."""
    members = blocked_sets.where("parts > 1").selectExpr(
        "struct(pivot, part) AS tile", "set_id"
    )
    pivots = members.selectExpr("tile", "tile.pivot").distinct()
    tiles = members.selectExpr("*", "true AS probing").union(
        pivots.selectExpr("*", "false")
    )
    return _assign_probe_roles(
        tiles.selectExpr(
            "*", "NOT probing AS indexed", "array(0L) AS probes", "array(0L) AS entries"
        )
    )


def _assign_tiles(blocked_sets: DataFrame) -> DataFrame:
    """Assign each set to one tile per block that appears in a posting list it probes.

    Matching sets always find each other, so both are assigned to the tile for their pair of blocks. Only one
    block's sets therefore need to probe, and a tile with no sets from one of its blocks contains no links.
    """
    entries = blocked_sets.selectExpr(
        "explode(entries) AS list", "team AS other_team", "part"
    )
    blocks_by_list = written(
        entries.groupBy("list", "other_team").agg(
            F.expr("collect_set(part) AS other_parts")
        )
    )
    assignments = (
        tiled_join(
            blocked_sets.selectExpr(
                "set_id", "team", "part", "explode(probes) AS list"
            ),
            blocks_by_list,
            ["list"],
        )
        .where("team != other_team OR NOT team.settled")
        .selectExpr(
            "set_id",
            "struct(team, part) AS own",
            "other_team AS team",
            "explode(other_parts) AS part",
        )
        .selectExpr("set_id", "own", "struct(team, part) AS other")
        .distinct()
        .selectExpr("*", "sort_array(array(own, other)) AS tile")
        .selectExpr(
            "set_id", "tile", "own >= other AS probing", "own <= other AS indexed"
        )
        .selectExpr(
            "*",
            "any(probing) OVER (PARTITION BY tile) AND any(indexed) OVER (PARTITION BY tile) AS mutual",
        )
    )
    return _assign_probe_roles(
        assignments.where("mutual").join(
            blocked_sets.select("set_id", "probes", "entries").hint("merge"), "set_id"
        )
    )


def _assign_probe_roles(tiles: DataFrame) -> DataFrame:
    role_exprs = (
        "IF(probing, probes, array()) AS probes",
        "IF(indexed, entries, array()) AS entries",
    )
    return tiles.selectExpr("tile", "set_id", "probing", *role_exprs)
