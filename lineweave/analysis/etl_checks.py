"""Pre-import validation checks for ETL resources."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lineweave.operators.lineage import ASSOCIATION_EXPR, Lineage, with_etl_nodes
from lineweave.operators.metamodel import Metamodel


def find_id_collisions(nodes: DataFrame) -> DataFrame:
    """Return ids shared by distinct nodes of the same resource. The catalog would merge these nodes on import."""
    return (
        nodes.select("resource", "external_id", "class_name", "name", "parent_id")
        .distinct()
        .groupBy("resource", "external_id")
        .agg(
            F.expr("count(*) AS variant_count"),
            F.expr("count(DISTINCT name) AS name_count"),
            F.expr("count(DISTINCT class_name) AS class_count"),
            F.expr("min(name) AS least_name"),
            F.expr("max(name) AS greatest_name"),
        )
        .where("variant_count > 1")
    )


def check_model_conformance(
    labelled_nodes: DataFrame, metamodel: Metamodel, templates: DataFrame
) -> DataFrame:
    """Report, per resource, whether each class is declared, has a template and has all its parent links labelled."""
    return (
        labelled_nodes.groupBy("resource", "class_name", "external_id")
        .agg(F.expr("any(association IS NULL) AS unlabelled"))
        .groupBy("resource", "class_name")
        .agg(
            F.expr("count(*) AS node_count"),
            F.expr("count_if(unlabelled) AS unlabelled_nodes"),
        )
        .join(metamodel.classes(), "class_name", "left")
        .join(templates.groupBy("class_name").count(), "class_name", "left")
        .selectExpr(
            "resource",
            "class_name",
            "node_count",
            "answers_to IS NOT NULL AS declared",
            "count IS NOT NULL AS has_template",
            "unlabelled_nodes",
            "answers_to IS NOT NULL AND unlabelled_nodes = 0 AS importable",
        )
    )


def find_spurious_flows(lineage: Lineage) -> DataFrame:
    """Return ETL nodes where the catalog would show flows that no rule routed through them.

    Every source of a node appears to feed all of its targets. This cross product is counted, never materialized.
    """
    return (
        with_etl_nodes(lineage.routed().where("is_etl"), lineage.prefixes)
        .groupBy(
            F.expr("via_id AS node_id"), F.expr(f"{ASSOCIATION_EXPR} AS association")
        )
        .agg(
            F.expr("count(DISTINCT src_id) AS source_count"),
            F.expr("count(DISTINCT tgt_id) AS target_count"),
            F.expr("count(DISTINCT src_id, tgt_id) AS matched_flows"),
            F.expr("min(rule_id) AS first_rule_id"),
        )
        .selectExpr(
            "* EXCEPT (first_rule_id)",
            "source_count * target_count - matched_flows AS false_flows",
            "first_rule_id",
        )
        .where("false_flows > 0")
    )
