"""Reverse PageRank, measuring how much of the lineage graph depends on each dataset."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lineweave.graph.traversal import Graph
from lineweave.runtime.checkpoints import (
    materialize_with_metrics,
    materialize_with_size,
)
from lineweave.runtime.parallel import prepare_for_skew_join, union_all

CHECKPOINT_INTERVAL = 5


def compute_criticality(
    links: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute PageRank with each node contributing to its sources, or to all nodes if it has none. Ranks sum to 1.

    Every iteration adds the same amount to all nodes, so the result is a weighted sum of power series terms:
    an all-ones vector propagated upstream 0, 1, 2, ... times. The terms need no global aggregate and
    get sparser with each step; the weights are derived afterwards from the terms' totals.
    """
    graph = Graph.of(links)
    edges = graph.edges.frame
    transitions = materialize_with_size(
        edges.join(
            prepare_for_skew_join(edges.groupBy("tgt").count()), "tgt"
        ).selectExpr("tgt AS node", "src", f"{damping}D / count AS share")
    )
    term = graph.nodes.frame.selectExpr("node", "1D AS value", "0 AS step")
    terms, totals = [term], [max(graph.nodes.rows, 1)]
    for batch_start in range(1, iterations + 1, CHECKPOINT_INTERVAL):
        steps, pending_terms = (
            range(batch_start, min(batch_start + CHECKPOINT_INTERVAL, iterations + 1)),
            [],
        )
        for step in steps:
            contributions = term.join(transitions.joinable, "node").groupBy(
                F.expr("src AS node")
            )
            term = contributions.agg(
                F.expr("sum(value * share) AS value"), F.expr(f"{step} AS step")
            )
            pending_terms.append(term)
        sum_exprs = {
            f"step_{step}": f"coalesce(sum(IF(step = {step}, value, 0)), 0)"
            for step in steps
        }
        batch_df, metrics = materialize_with_metrics(
            union_all(pending_terms), **sum_exprs
        )
        terms.append(batch_df)
        totals.extend(metrics[name] for name in sum_exprs)
        term = batch_df.where(f"step = {steps[-1]}")

    weights: list[float] = []
    for _ in totals:
        weights.insert(
            0,
            (1 - sum(weight * total for weight, total in zip(weights, totals[1:])))
            / totals[0],
        )
    weight_expr = f"array({', '.join(f'{weight!r}D' for weight in weights)})[step]"
    ranks = (
        union_all(terms)
        .groupBy("node")
        .agg(F.expr(f"sum(value * {weight_expr}) AS criticality"))
    )
    return graph.named(ranks, dataset_id="node").select("dataset_id", "criticality")
