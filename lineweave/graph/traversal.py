"""A graph with integer-indexed nodes, and a traversal whose stride doubles on each pass."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lineweave.functions.text import text_digest
from lineweave.runtime.checkpoints import (
    SizedFrame,
    checkpoint_columnar,
    materialize_with_size,
    written,
)
from lineweave.runtime.parallel import run_concurrently
from lineweave.runtime.skew import tiled_join

# A jump table is limited to this multiple of the edge count, plus a fixed row allowance.
JUMP_GROWTH = 8
JUMP_ALLOWANCE = 100_000
# Explodes the ``bits`` bitmap of a ``block`` of 64 consecutive node indices into one row per set bit.
EXPLODE_ORIGINS_EXPR = "explode(filter(sequence(block * 64, block * 64 + 63), one -> bit_get(bits, int(one % 64)) = 1)) AS origin"


@dataclass(frozen=True)
class Graph:
    """Integer-indexed ``nodes`` (``node``, ``id``) and ``edges`` (``src``, ``tgt``), so that passes shuffle 8-byte keys.

    Indices follow the hash of the id, which gives label propagation the random order it needs. With ``by_id``
    they follow the id instead, so assets from the same system, which mostly reach the same nodes, get adjacent indices.
    """

    nodes: SizedFrame
    edges: SizedFrame

    @classmethod
    def of(cls, links: DataFrame, by_id: bool = False) -> Graph:
        """Build a graph from distinct ``src_id``, ``tgt_id`` rows. Extra columns are kept as edge attributes."""
        links = checkpoint_columnar(links)
        ids = links.selectExpr("explode(array(src_id, tgt_id)) AS id").distinct()
        sorted_ids = (
            ids.orderBy("id") if by_id else ids.sortWithinPartitions(F.xxhash64("id"))
        )
        nodes = materialize_with_size(
            sorted_ids.selectExpr("monotonically_increasing_id() AS node", "id"),
            checkpoint_columnar,
        )
        links = links.withColumns(
            {id_col: F.expr(text_digest(id_col)) for id_col in ("src_id", "tgt_id")}
        )
        for side in ("src", "tgt"):
            node_lookup = nodes.select(
                f"node AS {side}", f"{text_digest('id')} AS {side}_id"
            )
            links = links.join(node_lookup.joinable, f"{side}_id")
        return cls(
            nodes, materialize_with_size(links.drop("src_id", "tgt_id"), written)
        )

    def named(self, df: DataFrame, **columns: str) -> DataFrame:
        """Add the original ids for node index columns, e.g. ``named(df, root_id="origin")``."""
        for id_col, index_col in columns.items():
            df = df.join(
                self.nodes.select(f"node AS {index_col}", f"id AS {id_col}").joinable,
                index_col,
            )
        return df


@dataclass(frozen=True)
class Jumps:
    """A jump table of the distinct node pairs connected by a walk of exactly ``length`` edges.

    ``dense`` means that a self-join would exceed the row limit, as happens around a hub with high
    in-degree and out-degree. If edges have a ``strength``, each jump has that of its strongest walk.
    """

    pairs: SizedFrame
    length: int
    dense: bool

    @classmethod
    def of(cls, pairs: SizedFrame, length: int, max_rows: int) -> Jumps:
        """Build a jump table, using only node degrees to check whether doubling it would exceed ``max_rows``."""
        endpoints = pairs.frame.selectExpr(
            "stack(2, src, 0D, tgt, 1D) AS (node, arriving)"
        )
        walk_counts = endpoints.groupBy("node").agg(
            F.expr("sum(arriving) * sum(1 - arriving) AS walks")
        )
        dense = (
            pairs.rows**2 > max_rows
            and walk_counts.selectExpr("sum(walks)").first()[0] > max_rows
        )
        return cls(pairs, length, dense)

    def doubled(self, max_rows: int) -> Jumps:
        """Return the jumps of twice the length, or ``self`` if the table is too dense to double."""
        if self.dense:
            return self
        attribute_cols = [
            column
            for column in self.pairs.frame.columns
            if column not in ("src", "tgt")
        ]
        first_jumps = self.pairs.frame.selectExpr(
            "src AS start",
            "tgt AS node",
            *(f"{c} AS first_{c}" for c in attribute_cols),
        )
        walks = self.step(first_jumps).selectExpr(
            "start AS src",
            "tgt",
            *(f"least({c}, first_{c}) AS {c}" for c in attribute_cols),
        )
        pairs = (
            walks.groupBy("src", "tgt").agg(
                *(F.max(c).alias(c) for c in attribute_cols)
            )
            if attribute_cols
            else walks.distinct()
        )
        return Jumps.of(materialize_with_size(pairs), 2 * self.length, max_rows)

    def step(self, df: DataFrame, join_key: str = "src") -> DataFrame:
        """Join a materialized DataFrame to the jump table, matching its ``node`` to the ``join_key`` endpoint."""
        jumps = self.pairs.select(f"* EXCEPT ({join_key})", f"{join_key} AS node")
        if self.dense or not jumps.is_small:
            return tiled_join(df, jumps.frame, ["node"])
        return df.join(jumps.joinable, "node")


def traverse(
    state: DataFrame,
    edges: SizedFrame,
    advance: Callable[[DataFrame, Jumps, int], tuple[DataFrame, bool]],
) -> tuple[DataFrame, int]:
    """Propagate ``state`` along the edges until ``advance`` reports that it is complete.

    ``advance(state, jumps, depth)`` extends a state covering all walks of up to ``depth``
    edges to cover ``depth + jumps.length``. Because the length doubles, a chain of n edges takes
    about log2(n) passes. Returns the final state and its depth.
    """
    max_rows = JUMP_GROWTH * edges.rows + JUMP_ALLOWANCE
    jumps, depth = Jumps.of(edges, 1, max_rows), 0
    while True:
        (state, is_complete), next_jumps = run_concurrently(
            state.sparkSession,
            lambda: advance(state, jumps, depth),
            lambda: jumps.doubled(max_rows),
        )
        jumps, depth = next_jumps, depth + jumps.length
        if is_complete:
            return state, depth
