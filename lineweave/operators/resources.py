"""Catalog resources that lineage is published under: id prefixes, missing resources and upsert planning."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lineweave.functions.text import first_segment
from lineweave.model import RESOURCE_CLASS, with_default_workspace, with_defaults
from lineweave.operators.catalog import get_first_resource_by_name
from lineweave.runtime.checkpoints import checkpoint

CUSTOM_RESOURCE_TYPE = "Custom"


def _get_etl_resources(rules: DataFrame) -> DataFrame:
    rules_with_defaults = with_defaults(rules, workspace="''", etl_resource="''")
    return rules_with_defaults.selectExpr(
        "workspace", "coalesce(etl_resource, '') AS etl_resource"
    )


def get_reference_prefixes(rules: DataFrame, resource_hits: DataFrame) -> DataFrame:
    """Return each ETL resource's id prefix, or a recognizable placeholder if the catalog has none."""
    etl_resources = (
        _get_etl_resources(rules).withColumnRenamed("etl_resource", "name").distinct()
    )
    return etl_resources.join(
        get_first_resource_by_name(resource_hits, "external_id"),
        ["workspace", "name"],
        "left",
    ).selectExpr(
        "workspace",
        "name AS etl_resource",
        "coalesce(substring_index(external_id, '://', 1), concat('xxx_', name, '_xxx')) AS prefix",
        "external_id IS NULL AS is_placeholder",
    )


def find_missing_etl_resources(rules: DataFrame, resource_hits: DataFrame) -> DataFrame:
    """Return the ETL resources referenced by rules but missing from the catalog, with a rule count for each."""
    existing_resources = (
        with_default_workspace(resource_hits)
        .selectExpr("workspace", "name AS resource")
        .distinct()
    )
    return (
        _get_etl_resources(rules)
        .where("length(etl_resource) > 1")
        .groupBy("workspace", F.expr(f"{first_segment('etl_resource')} AS resource"))
        .agg(F.expr("count(*) AS rule_count"))
        .join(existing_resources, ["workspace", "resource"], "left_anti")
    )


def get_last_hit_id(resource_hits: DataFrame) -> int:
    """Return the highest ``hit_id``, or 0 if there is none. New resources are appended after it."""
    return resource_hits.selectExpr("coalesce(max(hit_id), 0)").first()[0]


def generate_origin(name: str, last_hit_id: int) -> str:
    """Build SQL for a new resource's origin, stable across retries but distinct from those of earlier tables."""
    return f"concat('custom-', left(sha2(concat('{last_hit_id}:', {name}), 256), 32))"


def as_resource_hits(resources: DataFrame, last_hit_id: int) -> DataFrame:
    """Convert rows of ``resource`` and ``origin`` to resource hits with ids greater than ``last_hit_id``."""
    hits = resources.selectExpr(
        f"{last_hit_id}L + 1 + monotonically_increasing_id() AS hit_id",
        "resource AS name",
        f"concat(origin, '://', origin, '~{RESOURCE_CLASS}') AS external_id",
        "origin",
        f"'{CUSTOM_RESOURCE_TYPE}' AS resource_type",
    )
    return checkpoint(hits)


def plan_upserts(bundles: DataFrame, resource_hits: DataFrame) -> DataFrame:
    """Mark each bundle as a create or an update, adding the origin of the first resource with the same name."""
    origins = get_first_resource_by_name(resource_hits, "origin").withColumnRenamed(
        "name", "resource_name"
    )
    return (
        with_default_workspace(bundles)
        .join(
            origins.where("length(origin) > 1"), ["workspace", "resource_name"], "left"
        )
        .selectExpr(
            *bundles.columns,
            "IF(origin IS NULL, 'create', 'update') AS action",
            "origin",
        )
    )
