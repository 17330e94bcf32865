"""Upstream and downstream reachability: root sources, distances, strongest paths and load order."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lineweave.graph.traversal import EXPLODE_ORIGINS_EXPR, Graph, Jumps, traverse
from lineweave.runtime.checkpoints import materialize_with_metrics
from lineweave.runtime.parallel import union_all


def multi_source_bfs(
    graph: Graph, origins: DataFrame, max_rows: float = math.inf
) -> DataFrame | None:
    """Run a breadth-first search from all ``origins`` at once. Return ``None`` if the state exceeds ``max_rows``.

    Each row holds a bitmap (``bits``) of the origins in a ``block`` of 64 that are exactly ``hops`` away
    from ``node``. Downstream of a hub, this packs 64 rows into one. Rows that can never re-enter the
    frontier are compacted into one per node and block, with ``hops`` set to -1.
    """
    discovered = []
    visited_bits_expr = """bit_or(bits) OVER (
        PARTITION BY node, block ORDER BY hops ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""

    def advance(state: DataFrame, jumps: Jumps, depth: int) -> tuple[DataFrame, bool]:
        frontier = state.where(f"hops > {depth - jumps.length}")
        compaction_depth = depth if jumps.dense else depth - jumps.length
        state, metrics = materialize_with_metrics(
            state.selectExpr(
                "node",
                "block",
                f"IF(hops > {compaction_depth}, hops, -1) AS hops",
                "bits",
            )
            .union(
                jumps.step(frontier).selectExpr(
                    "tgt", "block", f"hops + {jumps.length}", "bits"
                )
            )
            .groupBy("node", "block", "hops")
            .agg(F.expr("bit_or(bits) AS bits"))
            .selectExpr(
                "node",
                "block",
                "hops",
                f"bits & ~coalesce({visited_bits_expr}, 0) AS bits",
            )
            .where("bits != 0"),
            farthest="coalesce(max(hops), 0)",
            size="count(*)",
        )
        if metrics["size"] > max_rows:
            discovered.clear()
            return state, True
        discovered.append(state.where(f"hops > {depth}"))
        return state, metrics["farthest"] < depth + jumps.length

    seeds = origins.selectExpr(
        "node",
        "node DIV 64 AS block",
        "0 AS hops",
        "shiftleft(1L, int(node % 64)) AS bits",
    )
    traverse(seeds, graph.edges, advance)
    return union_all(discovered) if discovered else None


def find_root_sources(links: DataFrame) -> DataFrame:
    """Return each node's upstream roots (nodes with no incoming edges) and the shortest distance from each."""
    graph = Graph.of(links)
    endpoints = graph.edges.frame.selectExpr(
        "stack(2, src, false, tgt, true) AS (node, fed)"
    )
    roots = endpoints.groupBy("node").agg(F.expr("any(fed) AS fed")).where("NOT fed")
    pairs = multi_source_bfs(graph, roots).selectExpr(
        "node", "hops", EXPLODE_ORIGINS_EXPR
    )
    return graph.named(pairs, element_id="node", root_id="origin").select(
        "element_id", "root_id", "hops"
    )


def _relax_distances(
    state: DataFrame, jumps: Jumps, depth: int
) -> tuple[DataFrame, bool]:
    candidates = jumps.step(state.where(f"hops > {depth - jumps.length}")).selectExpr(
        "tgt", f"hops + {jumps.length}"
    )
    state, metrics = materialize_with_metrics(
        state.union(candidates).groupBy("node").agg(F.expr("min(hops) AS hops")),
        farthest="coalesce(max(hops), 0)",
    )
    return state, metrics["farthest"] < depth + jumps.length


def compute_shortest_distances(graph: Graph, start_condition: str) -> DataFrame:
    """Compute the minimum ``hops`` to each ``node`` reachable from any node whose ``id`` satisfies ``start_condition``."""
    return traverse(
        graph.nodes.frame.where(start_condition).selectExpr("node", "0 AS hops"),
        graph.edges,
        _relax_distances,
    )[0]


def _extend_paths(state: DataFrame, jumps: Jumps, depth: int) -> tuple[DataFrame, bool]:
    frontier = state.where(f"walked > {depth - jumps.length}").withColumnRenamed(
        "strength", "so_far"
    )
    candidates = jumps.step(frontier).selectExpr(
        "origin",
        "tgt",
        "least(so_far, strength)",
        f"hops + {jumps.length}",
        f"walked + {jumps.length}",
    )
    state, metrics = materialize_with_metrics(
        state.union(candidates)
        .groupBy("origin", "node")
        .agg(
            F.expr("max(struct(strength, -walked AS brevity)) AS best"),
            F.expr("min(hops) AS hops"),
        )
        .selectExpr(
            "origin", "node", "best.strength", "hops", "-best.brevity AS walked"
        ),
        longest="coalesce(max(walked), 0)",
    )
    return state, metrics["longest"] < depth + jumps.length


def find_strongest_paths(links: DataFrame) -> DataFrame:
    """Return the widest path's bottleneck ``strength`` and the shortest path's ``hops`` for each connected pair.

    During traversal, ``walked`` holds the length of the shortest path with the best strength so far.
    """
    graph = Graph.of(links)
    seeds = graph.nodes.frame.selectExpr(
        "node AS origin",
        "node",
        "double('inf') AS strength",
        "0 AS hops",
        "0 AS walked",
    )
    paths = traverse(seeds, graph.edges, _extend_paths)[0].where("origin != node")
    return graph.named(paths, src_id="origin", tgt_id="node").select(
        "src_id", "tgt_id", "strength", "hops"
    )


def _update_levels(
    state: DataFrame, jumps: Jumps, depth: int
) -> tuple[DataFrame, bool]:
    max_level = depth + jumps.length
    state, metrics = materialize_with_metrics(
        state.union(jumps.step(state).selectExpr("tgt", f"level + {jumps.length}"))
        .groupBy("node")
        .agg(F.expr("max(level) AS level")),
        at_top=f"count_if(level = {max_level})",
        just_below=f"count_if(level = {max_level - 1})",
    )
    return state, not (metrics["at_top"] and metrics["just_below"])


def compute_load_levels(links: DataFrame) -> DataFrame:
    """Compute the length of the longest path into each node. Nodes on or downstream of a cycle are ``blocked``.

    Topological levels are contiguous, so once a gap appears, the nodes above it must depend on a cycle.
    """
    graph = Graph.of(links)
    levels, max_level = traverse(
        graph.nodes.frame.selectExpr("node", "0 AS level"), graph.edges, _update_levels
    )
    return graph.named(levels, dataset_id="node").selectExpr(
        "dataset_id",
        f"nullif(level, {max_level}) AS load_level",
        f"level = {max_level} AS blocked",
    )
