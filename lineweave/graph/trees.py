"""Build a tree from containment links, tolerating cycles and nodes with multiple parents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lineweave.graph.reach import compute_shortest_distances
from lineweave.graph.traversal import Graph
from lineweave.runtime.checkpoints import materialize_with_metrics, written


def build_shortest_path_tree(links: DataFrame, root_condition: str) -> DataFrame:
    """Return each ``id`` reachable from a root, with its ``parent``, ``depth`` and ``path``.

    ``links`` holds distinct rows of ``src_id``, ``tgt_id`` and the target's ``name``; ``root_condition`` is a
    predicate on ``id``. The shortest path is used, with ties broken by the smallest parent id. ``path`` has a ``/``
    before each name below the root. Paths are built by pointer jumping, in about log2(depth) passes.
    """
    graph = Graph.of(links.select("src_id", "tgt_id"))
    distances = graph.named(
        compute_shortest_distances(graph, root_condition), id="node"
    )
    tree, metrics = materialize_with_metrics(
        links.join(distances.selectExpr("id AS src_id", "hops"), "src_id")
        .groupBy(F.expr("tgt_id AS id"), "name")
        .agg(F.expr("min(struct(hops, src_id)) AS best"))
        .selectExpr(
            "id",
            "best.src_id AS parent",
            "best.hops + 1 AS depth",
            "concat('/', name) AS path",
            "IF(best.hops > 0, best.src_id, NULL) AS above",
        ),
        written,
        open="count(above)",
    )
    while metrics["open"]:
        ancestors = tree.selectExpr("id AS above", "path AS start", "above AS further")
        extended_tree = tree.join(ancestors, "above", "left").selectExpr(
            "id",
            "parent",
            "depth",
            "concat_ws('', start, path) AS path",
            "further AS above",
        )
        tree, metrics = materialize_with_metrics(
            extended_tree, written, open="count(above)"
        )
    return tree.drop("above")
