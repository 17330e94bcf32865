"""Downstream impact analysis that avoids materializing a row per node pair.

Origins are grouped into *blocks* of 64, and a bitmap per node and block records which of them have reached
the node. These sets expand by a stride that doubles on each pass. Most lineage graphs are shallow, so a single
breadth-first search with one bitmap per distance yields all the metrics.

Long chains and large cycles have too many distinct distances for that. For those, distances are not stored, and
an origin becomes inactive once a pass reaches no new nodes from it. Its maximum distance is then known only to
within the last stride. A binary search over the shorter strides recovers the exact value.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lineweave.graph.reach import multi_source_bfs
from lineweave.graph.traversal import EXPLODE_ORIGINS_EXPR, Graph, Jumps, traverse
from lineweave.runtime.checkpoints import (
    SizedFrame,
    checkpoint,
    materialize_with_metrics,
)
from lineweave.runtime.parallel import prepare_for_skew_join, union_all

# A graph counts as shallow if its BFS state needs at most this many rows per node and edge.
SHALLOW_ROWS = 8

_IMPACT_AGGREGATIONS = {
    "direct_targets": "sum",
    "downstream_count": "sum",
    "searched": "max",
    "further": "sum",
}


@dataclass(frozen=True)
class _ReachabilityState:
    """Checkpointed bitmaps of the origins that reach a node within ``depth`` edges (``near``) or one more jump (``far``)."""

    state: DataFrame
    jumps: Jumps
    depth: int


def _expand_frontier(state: DataFrame, jumps: Jumps, frontier: str) -> DataFrame:
    """Merge bitmaps per node and block, adding ``arrive``: the origins propagated from ``frontier`` in one jump."""
    propagated = jumps.step(state.where(f"{frontier} != 0")).selectExpr(
        "tgt", "block", "0L", "0L", frontier
    )
    return (
        state.selectExpr("node", "block", "near", "far", "0L AS arrive")
        .union(propagated)
        .groupBy("node", "block")
        .agg(
            *(
                F.expr(f"bit_or({bitmap_col}) AS {bitmap_col}")
                for bitmap_col in ("near", "far", "arrive")
            )
        )
    )


def _get_active_origins(state: DataFrame) -> DataFrame:
    """Return a bitmap (``bits``) per block of the origins still set in any node's ``far`` bitmap."""
    return state.where("far != 0").groupBy("block").agg(F.expr("bit_or(far) AS bits"))


def _with_active_origins(
    df: DataFrame, state: DataFrame, nodes: SizedFrame
) -> DataFrame:
    origins = (
        _get_active_origins(state).hint("broadcast")
        if nodes.has_few_keys
        else prepare_for_skew_join(_get_active_origins(state))
    )
    return df.join(origins, "block", "left").fillna(0)


def _filter_active_state(state: DataFrame, nodes: SizedFrame) -> DataFrame:
    """Mask out the origins that no longer appear in any ``far`` bitmap."""
    return _with_active_origins(state, state, nodes).selectExpr(
        "node", "block", "near & bits AS near", "far"
    )


def _run_reachability_passes(graph: Graph) -> list[_ReachabilityState]:
    """Return the state of every pass, up to and including the first that reaches no new nodes."""
    passes: list[_ReachabilityState] = []

    def advance(state: DataFrame, jumps: Jumps, depth: int) -> tuple[DataFrame, bool]:
        same_stride = passes and passes[-1].jumps.length == jumps.length
        active_state = _filter_active_state(state, graph.nodes) if passes else state
        state, metrics = materialize_with_metrics(
            _expand_frontier(
                active_state.where("near | far != 0"),
                jumps,
                "far" if same_stride else "(near | far)",
            ).selectExpr(
                "node", "block", "near | far AS near", "arrive & ~(near | far) AS far"
            ),
            grown="count_if(far != 0)",
        )
        passes.append(_ReachabilityState(state, jumps, depth))
        return state, not metrics["grown"]

    origin_bit_expr = "shiftleft(1L, int(node % 64)) AS far"
    traverse(
        graph.nodes.frame.selectExpr(
            "node", "node DIV 64 AS block", "0L AS near", origin_bit_expr
        ),
        graph.edges,
        advance,
    )
    return passes


def _refine_max_distances(
    passes: list[_ReachabilityState], nodes: SizedFrame
) -> list[DataFrame]:
    """For each shorter stride (``further``), return the origins that still have unreached nodes after advancing by it."""
    jumps_by_stride = {
        snapshot.jumps.length: snapshot.jumps for snapshot in passes[:-1]
    }
    last_states = [
        (
            snapshot.jumps.length,
            _with_active_origins(
                _filter_active_state(snapshot.state, nodes), next_snapshot.state, nodes
            ),
        )
        for snapshot, next_snapshot in zip(passes, passes[1:])
    ]
    increments, search_states = [], []
    for length in sorted(jumps_by_stride, reverse=True)[1:]:
        search_states += [
            state.selectExpr(
                "node", "block", "near & ~bits AS near", "far & ~bits AS far"
            ).where("near | far != 0")
            for stride, state in last_states
            if stride == 2 * length
        ]
        expanded = checkpoint(
            _expand_frontier(union_all(search_states), jumps_by_stride[length], "near")
        )
        unreached = expanded.withColumn("far", F.expr("far & ~arrive"))
        increments.append(
            _get_active_origins(unreached).withColumn("further", F.lit(length))
        )
        search_states = [
            _with_active_origins(expanded, unreached, nodes).selectExpr(
                "node",
                "block",
                "near | (arrive & bits) AS near",
                "far & ~(arrive & bits) AS far",
            )
        ]
    return increments


def _compute_shallow_impact(graph: Graph) -> DataFrame | None:
    """Return partial ``_IMPACT_AGGREGATIONS`` rows by origin ``block`` and ``bits``, or ``None`` if the graph is too deep."""
    distances = multi_source_bfs(
        graph, graph.nodes.frame, SHALLOW_ROWS * (graph.nodes.rows + graph.edges.rows)
    )
    if distances is None:
        return None
    return distances.selectExpr(
        "block", "bits", "bigint(hops = 1)", "1L", "hops", "0"
    ).toDF("block", "bits", *_IMPACT_AGGREGATIONS)


def _compute_deep_impact(graph: Graph) -> DataFrame:
    """Return partial impact rows like :func:`_compute_shallow_impact`, for a graph of any depth."""
    passes = _run_reachability_passes(graph)
    reached_dfs = [
        snapshot.state.where("far != 0").selectExpr(
            "block",
            "far AS bits",
            f"{int(snapshot.depth == 0)}L AS direct_targets",
            "1L AS downstream_count",
            f"{snapshot.depth + 1} AS searched",
            "0 AS further",
        )
        for snapshot in passes
    ]
    zero_columns = dict.fromkeys(_IMPACT_AGGREGATIONS.keys() - {"further"}, F.lit(0))
    increments = (
        increment.withColumns(zero_columns)
        for increment in _refine_max_distances(passes, graph.nodes)
    )
    return union_all([*reached_dfs, *increments])


def compute_downstream_impact(links: DataFrame) -> DataFrame:
    """Compute each node's direct target count, downstream node count (excluding itself) and maximum distance."""
    graph = Graph.of(links, by_id=True)
    partial_impact = _compute_shallow_impact(graph) or _compute_deep_impact(graph)
    agg_exprs = [
        F.expr(f"{agg_func}({column}) AS {column}")
        for column, agg_func in _IMPACT_AGGREGATIONS.items()
    ]
    impact = (
        partial_impact.groupBy("block", "bits")
        .agg(*agg_exprs)
        .selectExpr(EXPLODE_ORIGINS_EXPR, *_IMPACT_AGGREGATIONS)
        .groupBy(F.expr("origin AS node"))
        .agg(*agg_exprs)
    )
    return (
        graph.nodes.frame.join(impact, "node", "left")
        .selectExpr(
            "id AS dataset_id",
            "direct_targets",
            "downstream_count",
            "int(searched + further) AS max_hops",
        )
        .fillna(0)
    )
