"""Positional prefix index over characters, rarest first, for exact similarity joins at loose thresholds.

The characters matched by the score form a common subsequence of both names, and the threshold sets its minimum
length. This limits how many characters of a name can be unmatched: its *slack*. With each name's characters sorted
by ascending frequency, the ``depth`` rarest matched characters lie within the first ``slack + depth`` of both names
(Chaudhuri et al., "A Primitive Operator for Similarity Joins", 2006), and occur in the same order in both.
Each combination of ``depth`` characters from that prefix, in their original order, is a join key.

The slack depends on both lengths, so names are joined within *cells*: one per scope, threshold and pair of length
bands. Larger cells justify a greater depth, which yields more keys but far fewer false positives. The position of a
key's last character gives the number of characters skipped, and hence an upper bound on the overlap (Xiao et al.,
"Efficient Similarity Joins for Near Duplicate Detection", 2008). Bitsets of the remaining suffix tighten that
bound by subtracting the characters missing from the other name's suffix.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, lru_cache
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lineweave.functions.similarity import length_band, candidate_length_bands
from lineweave.runtime.checkpoints import checkpoint, checkpoint_columnar, lookup
from lineweave.runtime.parallel import run_concurrently, repartition_for_compute
from lineweave.runtime.skew import tiled_join

# Below this threshold the prefix is nearly the whole name, so keys would yield more pairs than a join on length.
MIN_INDEXABLE_SCORE = 0.6
# Keys and false positives cost about the same when each name gets KEY_FACTOR * sqrt(cell pairs per name) keys.
KEY_FACTOR = 2
MAX_KEYS = 1024
MAX_KEY_DEPTH = 8

_KEY_BATCH_SIZE = 1 << 18
_EPSILON = 1e-9
_KEY_BASE = np.uint64(0x9E3779B97F4A7C15)


def compute_key_depth(
    slacks: tuple[int, int], min_overlap: int, key_budget: float
) -> int:
    """Return the most characters per key, up to ``min_overlap``, that fit about ``key_budget`` keys per name."""
    depth = min(min_overlap, 1)
    while (
        depth < min(min_overlap, MAX_KEY_DEPTH)
        and sum(math.comb(slack + depth + 1, slack) for slack in slacks)
        <= 2 * key_budget
    ):
        depth += 1
    return depth


class PrefixKeyGenerator:
    """Generates prefix keys for names. ``char_counts`` holds code point frequencies; any values give the same matches."""

    def __init__(self, char_counts: dict[int, int]):
        self._counts = char_counts
        self._choices = cache(
            lambda size, depth: np.array(
                [*combinations(range(size), depth)], np.int64
            ).T
        )

    def rarest_first(self, name: str) -> tuple[np.ndarray, np.ndarray]:
        """Return a name's code points and the indices that sort them by ascending frequency."""
        code_points = np.frombuffer(name.encode("utf-32-le"), "<u4").astype(np.uint64)
        return code_points, np.lexsort(
            (
                code_points,
                [
                    self._counts.get(code_point, 0)
                    for code_point in code_points.tolist()
                ],
            )
        )

    def keys(
        self, code_points: np.ndarray, order: np.ndarray, slack: int, depth: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a name's distinct keys, each with the maximum overlap if its characters are the rarest matched."""
        ranks = np.argsort(order[: slack + depth])
        key_ranks = ranks[self._choices(len(ranks), depth)]
        keys = np.zeros(key_ranks.shape[1], np.uint64)
        for chars in code_points[order[key_ranks]]:
            keys = (keys + chars) * _KEY_BASE
        max_overlap = len(code_points) + depth - 1 - key_ranks.max(0, initial=-1)
        overlap_order = np.argsort(-max_overlap)
        keys, first_indices = np.unique(keys[overlap_order], return_index=True)
        return keys.view(np.int64), max_overlap[overlap_order[first_indices]]


def compute_suffix_profiles(code_points: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Return 64-bit bitsets of the present and the repeated characters in each suffix of the rarest-first order."""
    most_common_first = code_points[order[::-1]]
    bits = np.zeros((2, len(code_points) + 1), np.uint64)
    bits[0, 1:] = np.uint64(1) << most_common_first % 64
    bits[1, 2:] = bits[0, 2:] * (most_common_first[1:] == most_common_first[:-1])
    return np.bitwise_or.accumulate(bits, 1).view(np.int64)


def _min_overlap_expr(score: str, size: str, other_size: str) -> str:
    """Build SQL for the minimum overlap that names of the given lengths need to reach ``score``."""
    return f"int(ceil({score} * ({size} + {other_size}) / 2 - {_EPSILON}))"


def _with_length_bands(df: DataFrame, side: str, *columns: str) -> DataFrame:
    aliases = (f"{side}{column} AS {column}" for column in ("name", "size"))
    return df.selectExpr(
        "scope_key", *aliases, f"{length_band(f'{side}size')} AS {side}band", *columns
    )


def _cells(sources: DataFrame, targets: DataFrame) -> DataFrame:
    """Return the band pairs that can contain a match, with their length ranges and key depth parameters."""

    def aggregate_bands(df: DataFrame, side: str, *keys: str) -> DataFrame:
        aggregates = {
            "names": "double(count(*))",
            "shortest": "min(size)",
            "longest": "max(size)",
        }
        grouped = df.groupBy("scope_key", f"{side}band", *keys)
        return grouped.agg(
            *(F.expr(f"{sql} AS {side}{name}") for name, sql in aggregates.items())
        )

    band_exprs = (
        candidate_length_bands(f"src_{bound}", "grade")
        for bound in ("shortest", "longest")
    )
    return (
        aggregate_bands(sources, "src_", "grade")
        .selectExpr("*", f"explode(array_union({', '.join(band_exprs)})) AS band")
        .join(aggregate_bands(targets, ""), ["scope_key", "band"])
        .selectExpr(
            "* EXCEPT (src_names, names)",
            "xxhash64(scope_key, grade, src_band, band) AS cell",
            f"src_longest - {_min_overlap_expr('grade', 'src_longest', 'shortest')} AS src_slack",
            f"longest - {_min_overlap_expr('grade', 'src_shortest', 'longest')} AS tgt_slack",
            f"{_min_overlap_expr('grade', 'src_shortest', 'shortest')} AS fewest",
            f"least({KEY_FACTOR} * sqrt(src_names * names / (src_names + names)), {MAX_KEYS}) AS affordable",
        )
        .where("least(src_slack, tgt_slack) >= 0")
    )


def _count_characters(names: DataFrame) -> dict[int, int]:
    """Count occurrences of each code point. Collects at most one row per Unicode code point."""
    chars = names.selectExpr("explode(split(name, '')) AS letter")
    return dict(chars.groupBy(F.ascii("letter")).count().collect())


def _entries(
    names: DataFrame, other_side: str, char_counts: dict[int, int]
) -> DataFrame:
    """Explode names joined to their cells into each ``key``, its maximum overlap (``room``) and its suffix profile."""
    passthrough_columns = ["number", "min_score", "size"]
    generated_columns = ["key", "room", "once", "twice"]
    input_columns = [
        "name",
        "slack",
        "cell",
        "src_slack",
        "tgt_slack",
        "fewest",
        "affordable",
    ]

    def generate_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key_generator = PrefixKeyGenerator(char_counts)

        @lru_cache(maxsize=1)
        def encode_name(name: str) -> tuple[np.ndarray, ...]:
            code_points, order = key_generator.rarest_first(name)
            return code_points, order, compute_suffix_profiles(code_points, order)

        for batch in batches:
            start, key_count, buffer = 0, 0, []
            for name, slack, cell, *slacks, min_overlap, key_budget in zip(
                *batch.select(input_columns).to_pydict().values()
            ):
                (code_points, order, suffix_profiles), depth = encode_name(
                    name
                ), compute_key_depth(tuple(slacks), min_overlap, key_budget)
                keys, max_overlap = key_generator.keys(code_points, order, slack, depth)
                buffer.append(
                    np.array(
                        [
                            keys ^ cell,
                            max_overlap,
                            *suffix_profiles.take(max_overlap - depth, 1),
                        ]
                    )
                )
                key_count = key_count + len(keys)
                end = start + len(buffer)
                if key_count >= _KEY_BATCH_SIZE or end == len(batch):
                    rows = batch.select(passthrough_columns).take(
                        np.repeat(
                            np.arange(start, end),
                            [entries.shape[1] for entries in buffer],
                        )
                    )
                    yield pa.record_batch(
                        [*rows.columns, *np.hstack(buffer)],
                        passthrough_columns + generated_columns,
                    )
                    start, key_count, buffer = end, 0, []

    eligible = names.selectExpr(
        "*",
        f"{_min_overlap_expr('min_score', 'size', f'{other_side}shortest')} AS needed",
    )
    eligible = eligible.where(f"needed <= least(size, {other_side}longest)").selectExpr(
        "*", "size - needed AS slack"
    )
    schema = eligible.selectExpr(
        *passthrough_columns, *(f"0L AS {column}" for column in generated_columns)
    ).schema.toNullable()
    return eligible.select(*passthrough_columns, *input_columns).mapInArrow(
        generate_entries, schema
    )


@dataclass(frozen=True)
class PrefixIndex:
    """Queries and names with row ids, and their respective index entries (``asked`` and ``offered``)."""

    questions: DataFrame
    names: DataFrame
    asked: DataFrame
    offered: DataFrame

    @classmethod
    def of(cls, queries: DataFrame, names: DataFrame) -> PrefixIndex:
        """Index ``queries``, each a ``src_name`` with a ``min_score`` above 0, and the ``names`` to match against.

        Both need a ``size`` and a ``scope_key``, and are joined only within a scope. Other columns pass through.
        """

        def with_row_ids(df: DataFrame, name_column: str, id_column: str) -> DataFrame:
            repartitioned = repartition_for_compute(
                df.where(f"{name_column} IS NOT NULL"), "scope_key", name_column
            )
            return checkpoint(
                repartitioned.withColumn(id_column, F.monotonically_increasing_id())
            )

        spark = queries.sparkSession
        queries, names = run_concurrently(
            spark,
            lambda: with_row_ids(queries, "src_name", "src_number"),
            lambda: with_row_ids(names, "name", "number"),
        )
        # Round thresholds down to multiples of 0.05, so that rules with similar thresholds share cells.
        rounded_threshold = (
            f"least(floor(min_score * 20 + {_EPSILON}) / 20D, min_score) AS grade"
        )
        sources = _with_length_bands(
            queries, "src_", "src_number AS number", "min_score", rounded_threshold
        )
        targets = _with_length_bands(names, "", "number")
        cells, char_counts = run_concurrently(
            spark,
            lambda: lookup(_cells(sources, targets)),
            lambda: _count_characters(names),
        )
        sources = sources.join(cells, ["scope_key", "src_band", "grade"])
        targets = targets.join(cells, ["scope_key", "band"]).selectExpr(
            "*", "grade AS min_score"
        )
        query_entries, name_entries = run_concurrently(
            spark,
            lambda: checkpoint_columnar(_entries(sources, "", char_counts)),
            lambda: checkpoint_columnar(
                _entries(targets, "src_", char_counts).drop("min_score")
            ),
        )
        renames = {
            column: f"src_{column}"
            for column in query_entries.drop("key", "min_score").columns
        }
        return cls(
            queries, names, query_entries.withColumnsRenamed(renames), name_entries
        )

    def meetings(self) -> DataFrame:
        """Return one row per key shared by a query and a name, where its positions still allow enough overlap."""
        overlap_bounds = (
            f"{side}room - bit_count({side}once & ~{other_side}once) - bit_count({side}twice & ~{other_side}twice)"
            for side, other_side in (("src_", ""), ("", "src_"))
        )
        min_matched_chars = f"min_score * (src_size + size) - {2 * _EPSILON}"
        return tiled_join(self.asked, self.offered, ["key"]).where(
            f"2 * least({', '.join(overlap_bounds)}) >= {min_matched_chars}"
        )

    def candidates(self) -> DataFrame:
        """Return the distinct (query, name) pairs that may reach the threshold, with no false negatives."""
        pairs = self.meetings().select("src_number", "number").distinct()
        return pairs.join(self.questions, "src_number").join(
            self.names.drop("scope_key"), "number"
        )
