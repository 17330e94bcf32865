"""Jobs that review exported import bundles: diff consecutive runs and preview what an import would load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lineweave.graph.trees import build_shortest_path_tree
from lineweave.model import LINKS_MEMBER, RESOURCE_ROOT, to_problem_rows
from lineweave.plans.reporting import report_problems
from lineweave.runtime.checkpoints import SizedFrame, checkpoint
from lineweave.runtime.parallel import (
    run_concurrently,
    deduplicate_rows,
    prepare_for_skew_join,
)
from lineweave.runtime.store import Commit, Store
from lineweave.sources.bundle_files import SERIES, BundleFiles
from lineweave.sources.folders import read_workspace_files

CHANGE_TYPES = ("added", "removed", "changed")

_LINK_COLUMNS = ["source", "target", "association"]
_IS_LINK = f"member = '{LINKS_MEMBER}'"
_RESOURCE_KEY = ["workspace", "resource_name"]
_NODE_KEY = [*_RESOURCE_KEY, "external_id"]


def _diff_rows(df: DataFrame) -> DataFrame:
    """Diff current (``age`` 0) and previous (``age`` 1) rows by cell; rows without cells are compared by key only."""
    key_columns = [*SERIES, "member", *_LINK_COLUMNS, "external_id"]
    return (
        df.selectExpr(
            *SERIES,
            "member",
            "age",
            *(
                f"IF({_IS_LINK}, {column}, NULL) AS {column}"
                for column in _LINK_COLUMNS
            ),
            f"IF({_IS_LINK}, NULL, external_id) AS external_id",
            f"inline_outer(IF({_IS_LINK}, NULL, cells))",
        )
        .groupBy(*key_columns, "key", "value")
        .agg(F.expr("any(age = 0) AS is_there"), F.expr("any(age = 1) AS was_there"))
        .groupBy(*key_columns)
        .agg(
            F.expr(
                """CASE WHEN NOT any(was_there) THEN 'added' WHEN NOT any(is_there) THEN 'removed'
                WHEN any(is_there != was_there AND key IS NOT NULL) THEN 'changed' END AS change"""
            ),
            F.expr(
                "sort_array(collect_set(key) FILTER (WHERE is_there != was_there)) AS headers"
            ),
        )
        .where("change IS NOT NULL")
        .selectExpr(
            *key_columns,
            "change",
            "IF(change = 'changed', array_join(headers, ','), NULL) AS changed_columns",
        )
    )


def diff_bundles(bundle_files: DataFrame, output: str) -> Store:
    """Diff each resource's latest bundle against the previous run's. If there is none, all rows count as added.

    The ``changes`` table lists added and removed links and nodes, and nodes with changed cells.
    The ``summary`` table counts them per series. Duplicates, ordering and quoting are ignored.
    """
    store = Store(bundle_files.sparkSession, output)
    bundles = BundleFiles(bundle_files)
    latest_bundles = bundles.newest(runs=2)
    tables = bundles.read(latest_bundles)
    series = latest_bundles.frame.groupBy(*SERIES).agg(
        F.expr("max(file_id) FILTER (WHERE age = 0) AS file_id"),
        F.expr("max(file_id) FILTER (WHERE age = 1) AS previous_file_id"),
    )
    with store.commit() as commit:
        changes, _ = run_concurrently(
            store.spark,
            lambda: commit.replace(
                "changes",
                prepare_for_skew_join(series).join(_diff_rows(tables.rows()), SERIES),
            ),
            lambda: report_problems(
                commit, "quarantine", bundles.quarantine, tables.misfits
            ),
        )
        counts = changes.groupBy(*SERIES).agg(
            *(
                F.expr(f"count_if(change = '{change_type}') AS {change_type}")
                for change_type in CHANGE_TYPES
            )
        )
        commit.replace(
            "summary", series.join(counts, SERIES, "left").fillna(0, CHANGE_TYPES)
        )
    return store


def _key(id_column: str) -> str:
    return f"struct(workspace, resource_name, {id_column} AS external_id)"


def _extract_nodes(etl_rows: DataFrame) -> DataFrame:
    """Return one node per resource and external id, with the class, name and attributes of its first record."""
    return (
        etl_rows.where(f"NOT {_IS_LINK} AND external_id != '{RESOURCE_ROOT}'")
        .groupBy(*_NODE_KEY)
        .agg(
            F.expr(
                "min_by(struct(member, name, cells), struct(member, row_no)) AS first"
            )
        )
        .selectExpr(
            *_NODE_KEY,
            "left(first.member, length(first.member) - length('.csv')) AS class_name",
            "coalesce(first.name, '') AS name",
            "map_from_entries(first.cells) AS attributes",
        )
    )


def _resolve_endpoints(links: DataFrame, nodes: DataFrame) -> DataFrame:
    """Add the target's ``name`` and a ``known`` flag that is true when both endpoints exist."""
    parents = nodes.selectExpr(
        *_RESOURCE_KEY, "external_id AS source", "name AS parent_name"
    )
    children = nodes.selectExpr(*_RESOURCE_KEY, "external_id AS target", "name")
    return (
        links.join(parents, [*_RESOURCE_KEY, "source"], "left")
        .join(children, [*_RESOURCE_KEY, "target"], "left")
        .selectExpr(
            "*",
            f"name IS NOT NULL AND (parent_name IS NOT NULL OR source <=> '{RESOURCE_ROOT}') AS known",
        )
    )


def _with_hierarchy(nodes: DataFrame, containment: DataFrame) -> DataFrame:
    """Add each node's ``parent_id``, ``depth`` and ``path``, which are null if it is unreachable from the root."""
    edges = containment.where("known").selectExpr(
        f"{_key('source')} AS src_id", f"{_key('target')} AS tgt_id", "name"
    )
    tree = build_shortest_path_tree(
        edges.distinct(), f"id.external_id = '{RESOURCE_ROOT}'"
    )
    hierarchy = tree.selectExpr(
        "id.*",
        "parent.external_id AS parent_id",
        "depth",
        "concat(id.resource_name, path) AS path",
    )
    return nodes.join(hierarchy, _NODE_KEY, "left")


def _with_link_counts(nodes: DataFrame, lineage_links: DataFrame) -> DataFrame:
    """Count each node's distinct upstream and downstream lineage links in its workspace, ignoring id prefixes."""
    counts = (
        lineage_links.select("workspace", *_LINK_COLUMNS)
        .distinct()
        .selectExpr(
            "workspace", "stack(2, target, true, source, false) AS (id, arrives)"
        )
        .where("contains(id, '://')")
        .groupBy("workspace", F.expr("substr(id, instr(id, '://') + 3) AS address"))
        .agg(
            F.expr("count_if(arrives) AS upstream_links"),
            F.expr("count_if(NOT arrives) AS downstream_links"),
        )
    )
    return (
        nodes.selectExpr("*", "concat(external_id, '~', class_name) AS address")
        .join(prepare_for_skew_join(counts), ["workspace", "address"], "left")
        .drop("address")
        .fillna(0, ["upstream_links", "downstream_links"])
    )


def _find_dangling_links_and_orphans(
    containment: DataFrame, nodes_with_hierarchy: DataFrame
) -> list[DataFrame]:
    link_json, node_json = (
        f"to_json(struct({', '.join(columns)}))"
        for columns in ([*_RESOURCE_KEY, *_LINK_COLUMNS], _RESOURCE_KEY)
    )
    return [
        to_problem_rows(
            containment.where("NOT known"),
            "containment link",
            "target",
            "'an end is no node'",
            link_json,
        ),
        to_problem_rows(
            nodes_with_hierarchy.where("depth IS NULL"),
            "node",
            "external_id",
            "'no chain reaches it'",
            node_json,
        ),
    ]


def _replace_resource_rows(
    commit: Commit, table: str, new_rows: DataFrame, imported_bundles: SizedFrame
) -> DataFrame:
    """Union ``new_rows`` with the table's existing rows for resources that are not in ``imported_bundles``."""
    if not commit.store.has(table):
        return new_rows
    retained_rows = commit.store.read(table).join(
        imported_bundles.select(*_RESOURCE_KEY).joinable, _RESOURCE_KEY, "left_anti"
    )
    return new_rows.unionByName(retained_rows.select(*new_rows.columns))


def import_bundles(bundle_files: DataFrame, output: str) -> Store:
    """Load each resource's latest bundle into the ``nodes``, ``containment_links`` and ``lineage_links`` tables.

    A bundle overwrites all rows of its resource; resources without a bundle keep their rows. Nodes are
    enriched with their position in the resource hierarchy and their upstream and downstream link counts.
    The ``warnings`` table lists dangling containment links and nodes that are unreachable from the root.
    """
    store = Store(bundle_files.sparkSession, output)
    bundles = BundleFiles(bundle_files)
    latest_bundles = bundles.newest(runs=1)
    etl_bundles, lineage_bundles = (
        latest_bundles.where(f"kind = '{kind}'") for kind in ("etl", "lineage")
    )
    tables = bundles.read(latest_bundles)
    etl_rows, lineage_rows = (
        tables.rows().where(f"kind = '{kind}'") for kind in ("etl", "lineage")
    )
    containment_links, lineage_links = (
        deduplicate_rows(df.where(_IS_LINK).select(*_RESOURCE_KEY, *_LINK_COLUMNS))
        for df in (etl_rows, lineage_rows)
    )
    nodes = checkpoint(_extract_nodes(etl_rows))
    resolved_containment = checkpoint(_resolve_endpoints(containment_links, nodes))
    with store.commit() as commit:
        nodes_with_hierarchy, all_lineage_links, *_ = run_concurrently(
            store.spark,
            lambda: _with_hierarchy(nodes, resolved_containment),
            lambda: commit.replace(
                "lineage_links",
                _replace_resource_rows(
                    commit, "lineage_links", lineage_links, lineage_bundles
                ),
            ),
            lambda: commit.replace(
                "containment_links",
                _replace_resource_rows(
                    commit, "containment_links", containment_links, etl_bundles
                ),
            ),
            lambda: report_problems(
                commit, "quarantine", bundles.quarantine, tables.misfits
            ),
        )
        commit.replace(
            "nodes",
            _with_link_counts(
                _replace_resource_rows(
                    commit, "nodes", nodes_with_hierarchy, etl_bundles
                ),
                all_lineage_links,
            ),
        )
        report_problems(
            commit,
            "warnings",
            *_find_dangling_links_and_orphans(
                resolved_containment, nodes_with_hierarchy
            ),
        )
    return store


def diff_bundle_folders(spark: SparkSession, bundles: str, output: str) -> Store:
    """Run :func:`diff_bundles` on the ``<workspace>/links`` and ``<workspace>/resources`` folders in ``bundles``."""
    return diff_bundles(
        read_workspace_files(spark, bundles, "*.zip", in_place=True), output
    )


def import_bundle_folders(spark: SparkSession, bundles: str, output: str) -> Store:
    """Run :func:`import_bundles` on the ``<workspace>/links`` and ``<workspace>/resources`` folders in ``bundles``."""
    return import_bundles(
        read_workspace_files(spark, bundles, "*.zip", in_place=True), output
    )
