"""Tests for graph algorithms on topologies missing from the sample tables: long chains, nested cycles and hubs."""

import random
from itertools import pairwise

import pytest

from lineweave.graph import groups, impact, rank, reach
from lineweave.model import DATASET_FLOW
from tests.brute_force import graphs
from tests.builders import frame
from tests.comparing import assert_rows

rng = random.Random(5)
DEEP_GRAPH_EDGES = {
    *pairwise(f"chain{step}" for step in range(70)),
    *pairwise(f"ring{step % 8}" for step in range(9)),
    *(tuple(f"knot{node}" for node in rng.sample(range(25), 2)) for _ in range(36)),
    ("chain3", "chain40"),
    ("chain69", "ring0"),
    ("ring5", "knot0"),
}
HUB_GRAPH_EDGES = {
    *((f"in{n}", "hub") for n in range(70)),
    *(("hub", f"out{n}") for n in range(70)),
    ("out0", "in0"),
}
ALGORITHMS = {
    "impact": (impact.compute_downstream_impact, graphs.impact),
    "roots": (reach.find_root_sources, graphs.root_sources),
    "levels": (reach.compute_load_levels, graphs.load_levels),
    "components": (groups.components, graphs.components),
    "criticality": (rank.compute_criticality, graphs.criticality),
    "cycles": (
        lambda edges_df: groups.find_cycles(
            with_dataset_flow_association(edges_df)
        ).drop("association"),
        graphs.cycles,
    ),
}


def with_dataset_flow_association(edges_df):
    return edges_df.selectExpr("*", f"'{DATASET_FLOW}' AS association")


@pytest.mark.parametrize("name", ALGORITHMS)
def test_matches_brute_force_on_deep_graph(spark, name):
    algorithm, brute_force = ALGORITHMS[name]
    assert_rows(
        algorithm(frame(spark, "src_id string, tgt_id string", DEEP_GRAPH_EDGES)),
        brute_force(DEEP_GRAPH_EDGES),
    )


@pytest.mark.parametrize("name", ["impact", "levels", "cycles"])
def test_matches_brute_force_on_hub_too_dense_for_multi_hop_steps(
    spark, large_scale, name
):
    algorithm, brute_force = ALGORITHMS[name]
    assert_rows(
        algorithm(frame(spark, "src_id string, tgt_id string", HUB_GRAPH_EDGES)),
        brute_force(HUB_GRAPH_EDGES),
    )


def test_shallow_impact_search_matches_brute_force_on_deep_graph(spark, monkeypatch):
    monkeypatch.setattr(impact, "SHALLOW_ROWS", 1000)
    assert_rows(
        impact.compute_downstream_impact(
            frame(spark, "src_id string, tgt_id string", DEEP_GRAPH_EDGES)
        ),
        graphs.impact(DEEP_GRAPH_EDGES),
    )


def test_impact_does_not_materialize_transitive_closure(spark, saved_rows):
    cycle_df = frame(
        spark,
        "src_id string, tgt_id string",
        pairwise(str(step % 2000) for step in range(2001)),
    )
    assert_rows(
        impact.compute_downstream_impact(cycle_df),
        [(str(node), 1, 1999, 1999) for node in range(2000)],
    )
    hub_edges = [
        edge for n in range(2000) for edge in ((f"in{n}", "hub"), ("hub", f"out{n}"))
    ]
    impact_df = impact.compute_downstream_impact(
        frame(spark, "src_id string, tgt_id string", hub_edges)
    ).drop("dataset_id")
    assert_rows(impact_df, [(2000, 2000, 1), *[(1, 2001, 2), (0, 0, 0)] * 2000])
    assert saved_rows() < 2000**2 / 50


def test_strongest_path_can_be_longer_than_shortest_path(spark):
    weights = {
        edge: rng.choice([0.5, 0.75, 1.0]) for edge in sorted(DEEP_GRAPH_EDGES)
    } | {("chain3", "chain40"): 0.0}
    edges_df = frame(
        spark,
        "src_id string, tgt_id string, strength double",
        [(*edge, weight) for edge, weight in weights.items()],
    )
    assert_rows(reach.find_strongest_paths(edges_df), graphs.strongest_paths(weights))
