"""Queries that traverse the lineage graph to any depth."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lineweave.analysis.personal_data import label_elements, propagate_labels
from lineweave.graph import groups, impact, rank, reach
from lineweave.model import DATASET_FLOW, ELEMENT_FLOW
from lineweave.operators.links import flows
from lineweave.queries.inputs import Inputs
from lineweave.queries.rules import dataset_pairs

# Column name regex for each category of personal data (PII).
PERSONAL_DATA_PATTERNS = {
    "email": ".*e-?mail.*",
    "phone": ".*phone.*",
    "address": ".*(street|postcode).*",
}


def _load_stored_flows(spark: SparkSession, sf_dir: str, association: str) -> DataFrame:
    return flows(Inputs(spark, sf_dir)["catalog_links"], association)


def downstream_impact(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the datasets that depend on each dataset, directly or transitively."""
    return impact.compute_downstream_impact(
        _load_stored_flows(spark, sf_dir, DATASET_FLOW)
    )


def element_root_sources(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the root source columns that each column derives from."""
    return reach.find_root_sources(_load_stored_flows(spark, sf_dir, ELEMENT_FLOW))


def lineage_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the connected components of the dataset graph, which can be migrated independently."""
    return groups.components(_load_stored_flows(spark, sf_dir, DATASET_FLOW))


def lineage_cycles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find groups of datasets or elements that form cycles, including self-loops."""
    return groups.find_cycles(Inputs(spark, sf_dir)["catalog_links"])


def lineage_load_levels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute topological load levels so that each dataset is refreshed after all of its sources."""
    return reach.compute_load_levels(_load_stored_flows(spark, sf_dir, DATASET_FLOW))


def dataset_criticality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank datasets by how much of the lineage graph depends on them."""
    return rank.compute_criticality(_load_stored_flows(spark, sf_dir, DATASET_FLOW))


def strongest_lineage_paths(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Chain dataset matches transitively, scoring each pair by the minimum match score on its best path."""
    pairs = dataset_pairs(spark, sf_dir).where("src_id != tgt_id")
    return reach.find_strongest_paths(
        pairs.groupBy("src_id", "tgt_id").agg(F.expr("max(match_score) AS strength"))
    )


def personal_data_trace(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find all columns that personal data reaches, flagging those reached only through inferred lineage."""
    data = Inputs(spark, sf_dir)
    seed_labels = label_elements(data.sightings(), PERSONAL_DATA_PATTERNS)
    return propagate_labels(
        seed_labels,
        _load_stored_flows(spark, sf_dir, ELEMENT_FLOW),
        data.matches().element_pairs,
    )
