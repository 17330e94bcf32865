"""Detect rule misconfigurations that silently reduce output: incorrect scopes and unused attribute columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lineweave.functions.text import normalize_name, render_template
from lineweave.model import with_default_workspace
from lineweave.operators.catalog import explode_scopes
from lineweave.operators.etl import explode_nodes
from lineweave.operators.lineage import NODE_BINDINGS
from lineweave.runtime.checkpoints import checkpoint


def find_empty_scopes(rules: DataFrame, assets: DataFrame) -> DataFrame:
    """Return rule scopes that contain no datasets, each with two suggested corrections.

    ``respelt_scope`` is the scope with the most datasets that differs only in case, spaces and punctuation.
    ``known_part`` is the longest prefix of the scope that does contain datasets.
    """
    catalog_scopes = checkpoint(
        explode_scopes(with_default_workspace(assets).where("kind = 'dataset'"))
        .groupBy("workspace", "scope")
        .count()
    )
    rule_scopes_expr = (
        "array_distinct(array(coalesce(src_resource, ''), coalesce(tgt_resource, '')))"
    )
    empty_scopes = checkpoint(
        with_default_workspace(rules)
        .selectExpr("workspace", f"explode({rule_scopes_expr}) AS scope")
        .groupBy("workspace", "scope")
        .agg(F.expr("count(*) AS rule_count"))
        .join(catalog_scopes, ["workspace", "scope"], "left_anti")
        .selectExpr(
            "workspace",
            "scope AS path",
            "rule_count",
            f"{normalize_name('scope')} AS spelling",
        )
    )
    suggestions = catalog_scopes.groupBy(
        "workspace", F.expr(f"{normalize_name('scope')} AS spelling")
    ).agg(F.expr("min_by(scope, struct(-count, scope)) AS respelt_scope"))
    longest_prefixes = (
        explode_scopes(empty_scopes)
        .join(catalog_scopes, ["workspace", "scope"], "left_semi")
        .groupBy("workspace", "path")
        .agg(F.expr("max(scope) AS known_part"))
    )
    return (
        empty_scopes.join(suggestions, ["workspace", "spelling"], "left")
        .join(longest_prefixes, ["workspace", "path"], "left")
        .selectExpr(
            "workspace", "path AS scope", "rule_count", "respelt_scope", "known_part"
        )
    )


def find_unused_attribute_rules(routed: DataFrame) -> DataFrame:
    """Return populated attribute columns whose name template matches none of the nodes their rule generates."""
    return (
        explode_nodes(routed)
        .selectExpr("*", "inline(attribute_rules)")
        .groupBy("rule_id", "node_template", "attribute")
        .agg(
            F.expr(
                f"any({render_template('node_template', NODE_BINDINGS)} = name) AS applies"
            )
        )
        .where("NOT applies")
        .drop("applies")
    )
