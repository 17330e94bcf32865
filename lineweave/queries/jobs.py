"""Queries that run a job end to end and return its main output table as stored."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lineweave.functions.text import format_cells
from lineweave.model import EDGE_COLUMNS, LINK_COLUMNS
from lineweave.operators.saved_index import save_name_index
from lineweave.plans import (
    bundle_review,
    discovery,
    lineage,
    publishing,
    verification,
    workspaces,
)
from lineweave.plans.refresh import LineageRefresher
from lineweave.plans.snapshots import merge_scans
from lineweave.queries.inputs import OPTIONS, Inputs
from lineweave.runtime.checkpoints import lookup
from lineweave.runtime.store import Store
from lineweave.sources.search_pages import read_search_pages
from lineweave.sources.workbooks import ExportLayout

# The default export layout and three common variants.
LAYOUTS = {
    "default": ExportLayout(),
    "capital": ExportLayout(sheets={"element": "Technical Data Element"}),
    "spaced": ExportLayout(headers={"dataset.path": "Hierarchical Path"}),
    "short": ExportLayout(headers={"element.parent_name": "Parent"}),
}


def catalog_sync_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the extract, register, infer, package and publish steps, and return each bundle's publish result."""
    data = Inputs(spark, sf_dir)
    tables = (
        data[name]
        for name in ("lineage_rules", "asset_hits", "resource_hits", "catalog_links")
    )
    store = publishing.sync_catalog(*tables, data.model(), data.output(), OPTIONS)
    return store.read("plan").select(
        "kind", "resource_name", "publish_stage", "record_count", "action", "registered"
    )


def catalog_lineage_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the import files and return the distinct edges for all rules, both direct and through ETL nodes."""
    data = Inputs(spark, sf_dir)
    store = lineage.run_lineage(
        data["lineage_rules"], data.catalog(), data.model(), data.output(), OPTIONS
    )
    return store.read("edges").select("lineage_name", *EDGE_COLUMNS)


def direct_lineage_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write one link CSV per lineage and return the distinct edges for rules without an ETL path."""
    data = Inputs(spark, sf_dir)
    store = lineage.run_direct_lineage(
        data["lineage_rules"], data.catalog(), data.output(), OPTIONS
    )
    return store.read("edges").select("lineage_name", *EDGE_COLUMNS)


def _read_edges_per_rule_file(store: Store) -> DataFrame:
    return store.read("edges").selectExpr(
        "workspace", "CAST(run AS bigint) AS rule_file_id", *EDGE_COLUMNS
    )


def workbook_lineage_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build bundles from each workspace's latest export and return the edges per rule file."""
    data = Inputs(spark, sf_dir)
    files = (data[name] for name in ("export_files", "rule_files", "model_files"))
    return _read_edges_per_rule_file(
        workspaces.run_workbook_lineage(*files, data.output(), OPTIONS)
    )


def custom_layout_lineage_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build bundles and return edges for each of ``LAYOUTS``, using each workspace's latest conforming export."""
    data = Inputs(spark, sf_dir)
    files = (data[name] for name in ("export_files", "rule_files", "model_files"))
    store = workspaces.run_workbook_lineage(
        *files, data.output(), OPTIONS, LAYOUTS, newest_sound=True
    )
    exports = lookup(
        store.read("exports").selectExpr("workspace", "file_id AS export_file_id")
    )
    workspace_exprs = (
        "split(workspace, '/', 2)[0] AS layout",
        "split(workspace, '/', 2)[1] AS workspace",
    )
    edges = _read_edges_per_rule_file(store).join(exports, "workspace")
    return edges.selectExpr(
        *workspace_exprs, "export_file_id", "rule_file_id", *EDGE_COLUMNS
    )


def extract_lineage_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build bundles from each workspace's saved searches and return the edges per rule file."""
    data = Inputs(spark, sf_dir)
    files = (data[name] for name in ("extract_files", "rule_files", "model_files"))
    return _read_edges_per_rule_file(
        workspaces.run_extract_lineage(*files, data.output(), OPTIONS)
    )


def etl_resource_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the ETL resources and return each record as pipe-delimited ``column=value`` pairs."""
    data = Inputs(spark, sf_dir)
    store = lineage.build_etl_resources(
        data["lineage_rules"], data.catalog(), data.model(), data.output(), OPTIONS
    )
    return store.read("etl_records").selectExpr(
        "resource", "member", f"{format_cells('cells')} AS record"
    )


def catalog_extract_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the hits for resources referenced by rules to JSON pages and read them back."""
    data = Inputs(spark, sf_dir)
    store = publishing.extract_catalog(
        data["lineage_rules"], data["asset_hits"], data["resource_hits"], data.output()
    )
    hits = read_search_pages(spark, store.location("asset_pages"))
    return hits.select("origin", "external_id", "name", "location", "class_type")


def etl_resource_bootstrap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Register missing ETL resources and return them with their new origins."""
    data = Inputs(spark, sf_dir)
    store = publishing.register_etl_resources(
        data["lineage_rules"], data["resource_hits"], data.output()
    )
    return store.read("registrations")


def bundle_export_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the import ZIPs for all ETL resources and lineages and return the manifest."""
    data = Inputs(spark, sf_dir)
    store = lineage.export_bundles(
        data["lineage_rules"], data.catalog(), data.model(), data.output(), OPTIONS
    )
    return store.read("manifest").drop("workspace", "run")


def resource_upsert_plan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report whether publishing each bundle would create or update a catalog resource."""
    data = Inputs(spark, sf_dir)
    return publishing.plan_resource_upserts(
        data["lineage_rules"], data.catalog(), data.output(), OPTIONS
    ).read("plan")


def lineage_publish_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Overwrite the resource links of each lineage that has edges and return the updated link table."""
    data = Inputs(spark, sf_dir)
    store = publishing.publish_lineage(
        data["lineage_rules"],
        data.catalog(),
        data["catalog_links"],
        data.output(),
        OPTIONS,
    )
    return store.read("links").select("resource_name", *LINK_COLUMNS, "loaded_at")


def lineage_review_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the report as text files and return one human-readable line per edge, before deduplication."""
    data = Inputs(spark, sf_dir)
    return lineage.write_review_report(
        data["lineage_rules"], data.catalog(), data.output(), OPTIONS
    ).read("lines")


def incremental_lineage_refresh(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build direct lineage from the first batch of hits, refresh it with the second and flag the new edges."""
    data = Inputs(spark, sf_dir)
    refresher = LineageRefresher(data["lineage_rules"], data["resource_hits"], OPTIONS)
    output_dir = data.output()
    initial, refreshed = (
        refresher.refresh(hits, output_dir)
        for hits in data.two_loads("asset_hits", "scanned_time")
    )
    return refreshed.read("edges").selectExpr(
        "lineage_name", *EDGE_COLUMNS, f"added_in > {initial.version} AS is_new"
    )


def catalog_snapshot_merge(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert the second batch of scans into the first and return the latest hit for each object."""
    data = Inputs(spark, sf_dir)
    output_dir = data.output()
    first_batch, second_batch = data.two_loads("asset_hits", "scanned_time")
    merge_scans(first_batch, output_dir, "early")
    action = "CASE WHEN first_load = 'late' THEN 'inserted' WHEN last_load = 'late' THEN 'updated' ELSE 'untouched' END"
    objects = merge_scans(second_batch, output_dir, "late").read("objects")
    return objects.selectExpr(
        "* EXCEPT (first_load, last_load)", f"{action} AS merge_action"
    )


def bundle_diff_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the links and ETL nodes added, removed or changed by each resource's latest bundle."""
    data = Inputs(spark, sf_dir)
    return bundle_review.diff_bundles(data["bundle_files"], data.output()).read(
        "changes"
    )


def bundle_import_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the latest bundles' ETL nodes with their position in the resource hierarchy and their lineage links."""
    data = Inputs(spark, sf_dir)
    return (
        bundle_review.import_bundles(data["bundle_files"], data.output())
        .read("nodes")
        .drop("attributes")
    )


def lineage_discovery_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top three candidate sources for each central warehouse schema, based only on names.

    Also generates draft rules for them.
    """
    data = Inputs(spark, sf_dir)
    return discovery.discover_lineage(
        data.assets(), "Central Warehouse", 0.7, 0.8, data.output()
    ).read("ranking")


def bundle_verification_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read every link back from the generated ZIPs and report what its endpoints resolve to."""
    data = Inputs(spark, sf_dir)
    store = verification.verify_bundles(
        data["lineage_rules"], data.catalog(), data.model(), data.output(), OPTIONS
    )
    return store.read("checked_links").drop("workspace")


def indexed_lineage_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Save a reusable name index and use it to compute the same edges as :func:`direct_lineage_job`."""
    data = Inputs(spark, sf_dir)
    catalog = lineage.Catalog.from_index(
        save_name_index(data.assets(), data.output()).root, data["resource_hits"]
    )
    store = lineage.run_direct_lineage(
        data["lineage_rules"], catalog, data.output(), OPTIONS
    )
    return store.read("edges").select("lineage_name", *EDGE_COLUMNS)
