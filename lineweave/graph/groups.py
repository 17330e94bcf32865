"""Connected components and cycle detection for the lineage graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lineweave.graph.traversal import Graph, Jumps, traverse
from lineweave.model import DATASET_FLOW, ELEMENT_FLOW
from lineweave.runtime.checkpoints import (
    SizedFrame,
    lookup,
    materialize_with_metrics,
    materialize_with_size,
    written,
)
from lineweave.runtime.parallel import prepare_for_skew_join, union_all


def _with_component_stats(graph: Graph, members: DataFrame) -> DataFrame:
    """Add the ``id``, component ``size`` and minimum id (``least``) to distinct ``node``, ``leader`` rows."""
    members_with_ids = graph.named(members, id="node")
    component_stats = members_with_ids.groupBy("leader").agg(
        F.expr("min(id) AS least"), F.expr("count(*) AS size")
    )
    return members_with_ids.join(prepare_for_skew_join(component_stats), "leader")


def _run_star_iteration(edges: DataFrame) -> DataFrame:
    """Run one large-star and one small-star step on edges directed from a ``high`` to a ``low`` node index."""
    parents = edges.groupBy(F.expr("high AS low")).agg(F.expr("min(low) AS parent"))
    large_star_edges = edges.join(
        prepare_for_skew_join(parents), "low", "left"
    ).selectExpr("high", "coalesce(parent, low) AS low", "parent IS NOT NULL AS moved")
    return (
        large_star_edges.join(
            prepare_for_skew_join(
                large_star_edges.groupBy("high").agg(F.expr("min(low) AS lowest"))
            ),
            "high",
        )
        .groupBy(F.expr("IF(low = lowest, high, low) AS high"), F.expr("lowest AS low"))
        .agg(F.expr("any(moved OR low != lowest) AS moved"))
    )


def contract_to_stars(edges: DataFrame) -> DataFrame:
    """Rewire ``high`` to ``low`` edges until every ``low`` is the minimum node index in its component.

    Follows Kiveris et al., "Connected Components in MapReduce and Beyond", 2014.
    The edge count never grows, and adjacency lists are never collected.
    """
    changed = True
    while changed:
        edges, metrics = materialize_with_metrics(
            _run_star_iteration(edges), written, moved="any(moved)"
        )
        changed = metrics["moved"]
    return edges.select("high", "low")


def components(links: DataFrame) -> DataFrame:
    """Assign each node to its weakly connected component, identified by the component's minimum id."""
    graph = Graph.of(links)
    edges = contract_to_stars(
        graph.edges.frame.selectExpr(
            "greatest(src, tgt) AS high", "least(src, tgt) AS low"
        )
    )
    members = edges.selectExpr(
        "explode(array(high, low)) AS node", "low AS leader"
    ).distinct()
    return _with_component_stats(graph, members).selectExpr(
        "id AS dataset_id", "least AS component_id", "size AS component_size"
    )


def _propagate_min_labels(
    state: DataFrame, jumps: Jumps, _depth: int
) -> tuple[DataFrame, bool]:
    """Propagate the minimum ancestor (``above``) and descendant (``below``). Only ``enclosed`` nodes can be on a cycle."""
    labels = state.select("node", "above", "below")
    messages = (
        labels.selectExpr("*", "'own' AS sender")
        .union(jumps.step(labels, "src").selectExpr("tgt", "above", "NULL", "'source'"))
        .union(jumps.step(labels, "tgt").selectExpr("src", "NULL", "below", "'target'"))
    )
    label_decreased = " OR ".join(
        f"min({label}) < min({label}) FILTER (WHERE sender = 'own')"
        for label in ("above", "below")
    )
    state, metrics = materialize_with_metrics(
        messages.groupBy("node")
        .agg(
            F.expr("min(above) AS above"),
            F.expr("min(below) AS below"),
            F.expr(f"{label_decreased} AS lowered"),
            F.expr("any(sender = 'source') AND any(sender = 'target') AS enclosed"),
        )
        .where("lowered IS NOT NULL"),
        lowered="any(lowered)",
    )
    return state, not metrics["lowered"]


def _get_unresolved_edges(edges: SizedFrame, labels: DataFrame) -> SizedFrame:
    """Return the edges that may still be on a cycle: both endpoints are unresolved and have the same labels."""
    unresolved_nodes = lookup(
        labels.where("enclosed AND above != below").select("node", "above", "below")
    )
    unresolved_edges = edges.frame.join(
        unresolved_nodes.withColumnRenamed("node", "src"), "src"
    ).join(unresolved_nodes.withColumnRenamed("node", "tgt"), ["tgt", "above", "below"])
    return materialize_with_size(unresolved_edges.select("src", "tgt"), written)


def find_cycles(links: DataFrame) -> DataFrame:
    """Find the assets on cycles, grouped into strongly connected components per association.

    Nodes whose minimum ancestor and minimum descendant are the same node form that node's component.
    No component spans nodes with different labels, so the remaining graph is split by label and relabelled.
    """
    graph = Graph.of(
        links.where(
            f"association IN {DATASET_FLOW, ELEMENT_FLOW} AND src_id IS NOT NULL AND tgt_id IS NOT NULL"
        )
        .selectExpr(
            *(
                f"struct(association, {id_col} AS asset_id) AS {id_col}"
                for id_col in ("src_id", "tgt_id")
            )
        )
        .distinct()
    )
    member_dfs = [
        graph.edges.frame.where("src = tgt").selectExpr("src AS node", "src AS leader")
    ]
    edges = graph.edges.where("src != tgt")
    while edges.rows:
        candidate_nodes = edges.frame.select("src").intersect(edges.frame.select("tgt"))
        labels, _ = traverse(
            candidate_nodes.selectExpr("src AS node", "src AS above", "src AS below"),
            edges,
            _propagate_min_labels,
        )
        resolved_members = labels.where("above = below AND above != node")
        member_dfs.append(
            resolved_members.selectExpr(
                "explode(array(node, above)) AS node", "above AS leader"
            )
        )
        edges = _get_unresolved_edges(edges, labels)
    members = union_all(member_dfs).groupBy("node").agg(F.expr("min(leader) AS leader"))
    return _with_component_stats(graph, members).selectExpr(
        "id.*", "least.asset_id AS cycle_id", "size AS cycle_size"
    )
