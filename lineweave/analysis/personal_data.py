"""Detect personal data (PII) by column name and propagate the labels to all downstream columns."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lineweave.graph.traversal import Graph, Jumps, traverse
from lineweave.operators.search import search_by_patterns
from lineweave.runtime.checkpoints import (
    checkpoint,
    checkpoint_columnar,
    materialize_with_metrics,
)
from lineweave.runtime.parallel import run_concurrently, range_partition_and_group


def label_elements(assets: DataFrame, patterns: Mapping[str, str]) -> DataFrame:
    """Return a ``(label, id)`` row for each element whose name matches a label's pattern, using rule pattern syntax."""
    matches, malformed = search_by_patterns(
        assets.where("kind = 'element'"), list(patterns.values())
    )
    if errors := [f"{row.detail} ({row.reason})" for row in malformed.collect()]:
        raise ValueError(f"malformed patterns: {', '.join(errors)}")
    label = F.element_at(
        F.lit(list(patterns)).cast("array<string>"), F.col("pattern_no")
    )
    return matches.select(
        label.alias("label"), F.col("reference_id").alias("id")
    ).distinct()


def _propagate_labels_step(
    state: DataFrame, jumps: Jumps, depth: int
) -> tuple[DataFrame, bool]:
    """Advance both traversals one iteration. The ``stored_only`` traversal skips jumps that require an inferred flow."""
    propagated = jumps.step(state.where(f"hops > {depth - jumps.length}")).where(
        "stored OR NOT stored_only"
    )
    state, metrics = materialize_with_metrics(
        state.union(
            propagated.selectExpr(
                "tgt", "label", "stored_only", f"hops + {jumps.length}", "seed_id"
            )
        )
        .groupBy("node", "label", "stored_only")
        .agg(F.expr("min(struct(hops, seed_id)) AS nearest"))
        .select("node", "label", "stored_only", "nearest.*"),
        farthest="coalesce(max(hops), 0)",
    )
    return state, metrics["farthest"] < depth + jumps.length


def propagate_labels(
    seeds: DataFrame, stored_flows: DataFrame, inferred_flows: DataFrame
) -> DataFrame:
    """Propagate each distinct seed's ``label`` from its ``id`` along ``stored_flows`` and ``inferred_flows``.

    Returns one row per ``label`` and ``element_id`` that is a seed or reachable from one, with the shortest path
    length (``hops``), the smallest ``seed_id`` at that distance, and ``needs_rules``, which is true if the element
    is unreachable through stored flows alone. A privacy review of the current catalog would miss those columns.
    Paths may mix both flow types and contain cycles. State is at most two rows per label and column; seed-column
    pairs are never enumerated.
    """
    edge_keys = ["src_id", "tgt_id"]
    flows = stored_flows.selectExpr(*edge_keys, "true AS stored").union(
        inferred_flows.selectExpr(*edge_keys, "false")
    )
    flows = range_partition_and_group(
        checkpoint_columnar(flows.where("src_id != tgt_id")), *edge_keys
    ).agg(F.expr("any(stored) AS stored"))
    graph, seeds = run_concurrently(
        seeds.sparkSession, lambda: Graph.of(flows), lambda: checkpoint(seeds)
    )
    initial_state = seeds.join(graph.nodes.joinable, "id").selectExpr(
        "node",
        "label",
        "explode(array(false, true)) AS stored_only",
        "0 AS hops",
        "id AS seed_id",
    )
    reachable = (
        traverse(checkpoint(initial_state), graph.edges, _propagate_labels_step)[0]
        .where("hops > 0")
        .groupBy("node", "label")
        .agg(
            F.expr("min(struct(hops, seed_id)) AS nearest"),
            F.expr("NOT any(stored_only) AS needs_rules"),
        )
    )
    downstream = graph.named(reachable, element_id="node").select(
        "label", "element_id", "nearest.*", "needs_rules"
    )
    return downstream.union(seeds.selectExpr("label", "id", "0", "id", "false"))
