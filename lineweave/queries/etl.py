"""Queries on the ETL nodes generated by rules and the metamodel they must conform to."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lineweave.analysis import etl_checks, rule_mistakes
from lineweave.model import EDGE_COLUMNS
from lineweave.operators import etl
from lineweave.operators.lineage import (
    RUN_KEY,
    get_rejected_pairs,
    route_pairs,
    route_datasets,
)
from lineweave.operators.matching import match, match_datasets
from lineweave.operators.metamodel import Metamodel, get_nested_class_pairs
from lineweave.operators.resources import get_reference_prefixes
from lineweave.operators.rules import filter_etl_rules
from lineweave.plans.reporting import quarantine
from lineweave.queries.inputs import OPTIONS, RUN_TIME, Inputs
from lineweave.runtime.parallel import run_concurrently


def _get_routed_pairs(data: Inputs) -> DataFrame:
    matches = match(filter_etl_rules(data["lineage_rules"]), data.assets(), RUN_TIME)
    return route_pairs(matches.all_pairs(), matches.rules)


def _get_routed_datasets(data: Inputs) -> DataFrame:
    return route_datasets(
        match_datasets(filter_etl_rules(data["lineage_rules"]), data.assets(), RUN_TIME)
    )


def _get_occurrences(data: Inputs) -> DataFrame:
    return etl.build_node_occurrences(_get_routed_pairs(data))


def _get_occurrences_and_labels(data: Inputs) -> list[DataFrame]:
    metamodel = Metamodel(data["metamodels"])
    return run_concurrently(
        data.spark,
        lambda: _get_occurrences(data),
        lambda: metamodel.link_labels(data["lineage_rules"]),
    )


def etl_reference_prefixes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the ID prefix used to reference each ETL resource's nodes."""
    data = Inputs(spark, sf_dir)
    return get_reference_prefixes(data["lineage_rules"], data["resource_hits"]).drop(
        "workspace"
    )


def etl_path_nodes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Expand ETL path templates into folder and job nodes."""
    data = Inputs(spark, sf_dir)
    routed_datasets = _get_routed_datasets(data)
    quarantine(data.output(), get_rejected_pairs(routed_datasets))
    return etl.get_path_nodes(etl.build_node_occurrences(routed_datasets)).drop(
        *RUN_KEY
    )


def etl_nodes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return all ETL nodes: the path nodes, plus one node per dataset pair and per element pair."""
    return etl.nodes(_get_occurrences(Inputs(spark, sf_dir))).drop(*RUN_KEY)


def etl_two_hop_edges(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return two edges per ETL rule match: source to ETL node, and ETL node to target."""
    data = Inputs(spark, sf_dir)
    return (
        data.catalog()
        .lineage(filter_etl_rules(data["lineage_rules"]), OPTIONS)
        .edges()
        .select("lineage_name", *EDGE_COLUMNS)
    )


def class_hierarchy(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Map each class to its own name and the names of its direct superclasses."""
    return Metamodel(Inputs(spark, sf_dir)["metamodels"]).hierarchy()


def containment_associations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the parent-child association for each pair of classes nested by ETL rules."""
    data = Inputs(spark, sf_dir)
    return Metamodel(data["metamodels"]).containment(
        get_nested_class_pairs(data["lineage_rules"])
    )


def etl_containment_links(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the parent-to-child link for each ETL node, labelled from the metamodel."""
    return etl.containment_links(
        *_get_occurrences_and_labels(Inputs(spark, sf_dir))
    ).drop(*RUN_KEY)


def etl_node_attributes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the ETL node attributes defined by the rules' extra columns."""
    return etl.explode_node_attributes(_get_occurrences(Inputs(spark, sf_dir))).drop(
        *RUN_KEY
    )


def etl_template_attributes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return ETL node attributes in strict mode, keeping only columns in the class template."""
    data = Inputs(spark, sf_dir)
    return etl.explode_node_attributes(
        etl.filter_template_attributes(_get_occurrences(data), data["class_templates"])
    ).drop(*RUN_KEY)


def etl_id_collisions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find IDs shared by different ETL nodes."""
    return etl_checks.find_id_collisions(_get_occurrences(Inputs(spark, sf_dir)))


def etl_model_conformance(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report unknown classes, missing templates and unlabelled links per ETL resource."""
    data = Inputs(spark, sf_dir)
    nodes = etl.with_parent_links(*_get_occurrences_and_labels(data))
    return etl_checks.check_model_conformance(
        nodes, Metamodel(data["metamodels"]), data["class_templates"]
    )


def rejected_etl_pairs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return dataset pairs excluded from lineage because their rendered ETL path has more segments than types."""
    rejected = _get_routed_datasets(Inputs(spark, sf_dir)).where("rejected")
    return rejected.selectExpr(
        "rule_id", "src_id", "tgt_id", "folders AS etl_path", "etl_path_types"
    ).distinct()


def idle_attribute_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find populated attribute columns that do not apply to any node generated by their rule."""
    return rule_mistakes.find_unused_attribute_rules(
        _get_routed_pairs(Inputs(spark, sf_dir))
    )


def etl_false_flows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find ETL nodes that are shared by multiple matches and would produce spurious flows in the catalog."""
    data = Inputs(spark, sf_dir)
    return etl_checks.find_spurious_flows(
        data.catalog().lineage(filter_etl_rules(data["lineage_rules"]), OPTIONS)
    )
