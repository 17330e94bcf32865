"""Catalog constants, column sets and schema helpers shared across modules."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame

# Class and association names defined by the catalog's import format.
RESOURCE_CLASS = "core.Resource"
DATASET_CLASS = "core.DataSet"
ELEMENT_CLASS = "core.DataElement"
DATASET_FLOW = "core.DataSetDataFlow"
ELEMENT_FLOW = "core.DirectionalDataFlow"
PARENT_CHILD = "core.ParentChild"
RESOURCE_PARENT_CHILD = "core.ResourceParentChild"
RESOURCE_ROOT = "$resource"
NAME_ATTRIBUTE = "core.name"
ID_ATTRIBUTE = "core.externalId"
LINKS_MEMBER = "links.csv"
LINKS_HEADER = ("Source", "Target", "Association")

ENDPOINT_COLUMNS = ("src_id", "src_path", "src_name", "tgt_id", "tgt_path", "tgt_name")
EDGE_COLUMNS = (*ENDPOINT_COLUMNS, "association", "match_score")
LINK_COLUMNS = ("src_id", "tgt_id", "association")
ASSET_COLUMNS = ("kind", "reference_id", "name", "path")


def require_columns(
    frame: DataFrame, columns: Iterable[str], input_name: str
) -> DataFrame:
    """Return ``frame`` unchanged, or fail fast with ``ValueError`` if any of ``columns`` is missing."""
    existing = set(frame.columns)
    missing = [column for column in columns if column not in existing]
    if missing:
        raise ValueError(
            f"{input_name} lack the required columns: {', '.join(missing)}"
        )
    return frame


def with_defaults(frame: DataFrame, **defaults: str) -> DataFrame:
    """Add any optional columns missing from ``frame``, using the SQL expressions in ``defaults``."""
    existing = set(frame.columns)
    default_exprs = [
        f"{expr} AS {column}"
        for column, expr in defaults.items()
        if column not in existing
    ]
    return frame.selectExpr("*", *default_exprs) if default_exprs else frame


def with_default_workspace(frame: DataFrame) -> DataFrame:
    """Add a ``workspace`` column set to the empty string if the column is missing.

    A workspace is a catalog with its own rules. Every lookup and match is scoped to one workspace, which
    lets a single job serve any number of unrelated catalogs.
    """
    return with_defaults(frame, workspace="''")


def prefix_columns(frame: DataFrame, prefix: str, join_key: str) -> DataFrame:
    """Prepend ``prefix`` to every column name except ``join_key``, to disambiguate one side of a self-join."""
    return frame.toDF(
        *(column if column == join_key else prefix + column for column in frame.columns)
    )


def to_problem_rows(
    frame: DataFrame, subject: str, subject_id: str, reason: str, detail: str = "NULL"
) -> DataFrame:
    """Project rows to the schema shared by the quarantine and warning tables.

    ``subject`` is a literal naming the entity type; ``subject_id``, ``reason`` and ``detail`` are SQL expressions.
    """
    return frame.selectExpr(
        f"'{subject}' AS subject",
        f"CAST({subject_id} AS string) AS subject_id",
        f"{reason} AS reason",
        f"CAST({detail} AS string) AS detail",
    )
