"""Build the catalog of datasets and elements with readable paths, and provide resource lookups."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lineweave.functions.stencils import (
    encode_templates,
    decode_templates,
    apply_with_template_encoding,
)
from lineweave.functions.text import first_segment, slash_count
from lineweave.model import (
    ASSET_COLUMNS,
    DATASET_CLASS,
    ELEMENT_CLASS,
    with_default_workspace,
    require_columns,
)
from lineweave.runtime.checkpoints import lookup
from lineweave.runtime.parallel import deduplicate_and_sort, deduplicate_rows

ASSET_HIT_COLUMNS = ("external_id", "name", "location", "element_type", "types")
RESOURCE_HIT_COLUMNS = ("hit_id", "name", "external_id", "origin", "resource_type")


def get_resource_names(resource_hits: DataFrame) -> DataFrame:
    """Return an origin-to-name lookup table, excluding reference resources (placeholders for unscanned systems)."""
    return lookup(
        with_default_workspace(
            require_columns(resource_hits, RESOURCE_HIT_COLUMNS, "resource hits")
        )
        .where("origin != '' AND NOT contains(lower(resource_type), 'reference')")
        .groupBy("workspace", F.expr("origin AS path_origin"))
        .agg(F.expr("min_by(coalesce(name, ''), hit_id) AS resource_name"))
    )


def get_first_resource_by_name(resource_hits: DataFrame, column: str) -> DataFrame:
    """Return ``column`` from the first resource for each workspace and ``name``, even if the value is null."""
    return (
        with_default_workspace(resource_hits)
        .groupBy("workspace", "name")
        .agg(F.expr(f"min_by({column}, hit_id) AS {column}"))
    )


def parse_asset_hits(
    asset_hits: DataFrame, resource_names: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Return one row per dataset or element hit, including the extra hit columns listed in ``keep``.

    A location ``<prefix>://<origin>/a/b`` becomes the path ``<resource name>/a/b``, using
    ``resource_names`` from :func:`get_resource_names`. Placeholders, whose ids end in an abstract
    class, cannot have lineage and are filtered out.
    """
    hits = with_default_workspace(
        require_columns(asset_hits, ASSET_HIT_COLUMNS, "asset hits")
    )
    raw_path_expr = (
        "coalesce(substr(location, length(substring_index(location, '/', 2)) + 2), '')"
    )
    assets = hits.where(
        f"""element_type = 'OBJECT'
        AND (array_contains(types, '{DATASET_CLASS}') OR array_contains(types, '{ELEMENT_CLASS}'))
        AND NOT endswith(external_id, '~{DATASET_CLASS}') AND NOT endswith(external_id, '~{ELEMENT_CLASS}')"""
    ).selectExpr(
        "*",
        f"array_contains(types, '{DATASET_CLASS}') AS is_dataset",
        f"{raw_path_expr} AS raw_path",
        f"{first_segment(raw_path_expr)} AS path_origin",
    )
    required_columns = dict.fromkeys(
        [
            "workspace",
            "path_origin",
            "is_dataset",
            "external_id",
            "raw_path",
            "name",
            *keep,
        ]
    )
    assets = assets.select(
        *(column for column in required_columns if column != "resource_name")
    )
    text_columns = {"external_id": "name", "raw_path": "name"}
    enriched_assets = decode_templates(
        encode_templates(assets, text_columns).join(
            resource_names, ["workspace", "path_origin"], "left"
        ),
        text_columns,
    )
    return enriched_assets.selectExpr(
        "workspace",
        "IF(is_dataset, 'dataset', 'element') AS kind",
        "external_id AS reference_id",
        "name",
        "coalesce(replace(raw_path, path_origin, resource_name), raw_path) AS path",
        *keep,
    )


def build_catalog_assets(asset_hits: DataFrame, resource_hits: DataFrame) -> DataFrame:
    """Return deduplicated datasets and elements. Rescans are idempotent, but a renamed asset's id appears twice."""
    assets = parse_asset_hits(asset_hits, get_resource_names(resource_hits))
    text_columns = {"reference_id": "name", "path": "name"}
    return apply_with_template_encoding(
        assets, text_columns, lambda df: deduplicate_and_sort(df, "path")
    )


def conform_assets(
    datasets: DataFrame,
    elements: DataFrame,
    column_mapping: Mapping[str, str] | None = None,
) -> DataFrame:
    """Build the catalog from existing dataset and element tables instead of search hits.

    ``column_mapping`` maps ``reference_id``, ``name`` and ``path`` to the source column names. Rows
    with a null id or path are dropped.
    """
    source_columns = {
        column: (column_mapping or {}).get(column, column)
        for column in ASSET_COLUMNS[1:]
    }

    def conform_schema(df: DataFrame, kind: str) -> DataFrame:
        cast_exprs = [
            f"CAST(`{source_column.replace('`', '``')}` AS string) AS {column}"
            for column, source_column in source_columns.items()
        ]
        validated_df = require_columns(df, source_columns.values(), f"{kind}s")
        return with_default_workspace(validated_df).selectExpr(
            "workspace", f"'{kind}' AS kind", *cast_exprs
        )

    assets = conform_schema(datasets, "dataset").union(
        conform_schema(elements, "element")
    )
    return deduplicate_rows(
        assets.where("reference_id IS NOT NULL AND path IS NOT NULL")
    )


def explode_scopes(df: DataFrame) -> DataFrame:
    """Explode each row into one per ancestor ``scope`` of its ``path``: ``a/b/c`` gives ``a`` and ``a/b``.

    A scope equals one of these values if and only if the path starts with that scope followed by
    ``/``, so containment checks can run as equi-joins.
    """
    depth_expr = (
        f"explode(sequence(1, nullif({slash_count('path')}, 0))) AS scope_depth"
    )
    scope_expr = "coalesce(substring_index(path, '/', scope_depth), '') AS scope"
    return df.selectExpr("*", depth_expr).selectExpr(
        "* EXCEPT (scope_depth)", scope_expr
    )
