"""Offline jobs that infer lineage from the exports, extracts and rule files of multiple workspaces.

Each rule file is a separate run, scoped to its workspace's catalog. All runs share one query plan.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lineweave.model import to_problem_rows
from lineweave.operators.catalog import conform_assets
from lineweave.operators.resources import find_missing_etl_resources
from lineweave.plans.lineage import (
    Catalog,
    ImportModel,
    Options,
    store_bundles,
    store_lineage,
)
from lineweave.plans.reporting import report_problems
from lineweave.runtime.checkpoints import checkpoint, lookup
from lineweave.runtime.parallel import run_concurrently
from lineweave.runtime.skew import with_row_number
from lineweave.runtime.store import Commit, Store
from lineweave.sources.folders import read_file_tree, read_workspace_files
from lineweave.sources.model_files import ModelDocuments, TemplateFiles
from lineweave.sources.rule_files import RuleFiles
from lineweave.sources.search_pages import (
    ASSETS_FILE,
    HIT_KEYS,
    RESOURCES_FILE,
    SearchExtracts,
)
from lineweave.sources.workbooks import (
    Exports,
    Layouts,
    select_latest_exports,
    expand_by_layout,
)


def _load_import_model(model_files: DataFrame) -> tuple[ImportModel, DataFrame]:
    documents = ModelDocuments(model_files)
    templates = TemplateFiles(model_files)
    return ImportModel(
        documents.metamodel(), templates.candidates()
    ), documents.quarantine.union(templates.quarantine)


def _load_rules(rule_files: DataFrame, layout: Layouts) -> tuple[DataFrame, DataFrame]:
    parsed = RuleFiles(rule_files)
    rule_id = F.expr("concat_ws('/', nullif(layout, ''), rule_id)")
    return (
        checkpoint(
            expand_by_layout(parsed.rules(), layout).withColumn("rule_id", rule_id)
        ),
        parsed.quarantine,
    )


def _load_catalog_from_exports(
    commit: Commit, export_files: DataFrame, layout: Layouts, newest_sound: bool
) -> tuple[Catalog, DataFrame]:
    exports = (
        Exports(export_files, layout)
        if newest_sound
        else Exports.latest(export_files, layout)
    )
    rows = exports.sound_rows()
    rejected = exports.quarantine
    if newest_sound:
        latest_valid = commit.replace(
            "exports", select_latest_exports(exports.conformance.where("status = 'ok'"))
        )
        rows = rows.join(
            lookup(latest_valid.select("workspace", "file_id")),
            ["workspace", "file_id"],
            "left_semi",
        )
        workspaces = expand_by_layout(
            export_files.select("workspace").distinct(), layout
        )
        unmatched = workspaces.join(latest_valid, "workspace", "left_anti")
        rejected = rejected.union(
            to_problem_rows(
                unmatched, "workspace", "workspace", "'no export fits the layout'"
            )
        )
    resources = rows.where("kind = 'resource'").selectExpr(
        "workspace",
        "struct(member_no, row_no) AS hit_id",
        "name",
        "reference_id AS external_id",
    )
    assets = conform_assets(
        rows.where("kind = 'dataset'"), rows.where("kind = 'element'")
    )
    return Catalog(assets, resources), rejected


def _load_catalog_from_extracts(extract_files: DataFrame) -> tuple[Catalog, DataFrame]:
    extracts = SearchExtracts(extract_files)
    # The saved search already filtered on objects, so the hits may omit element_type.
    hits = checkpoint(
        extracts.hits().selectExpr(
            "* EXCEPT (element_type)",
            "'OBJECT' AS element_type",
            "struct(file_id, page_no, hit_no) AS hit_id",
        )
    )
    assets, resources = (
        hits.where(f"file_name = '{name}'") for name in (ASSETS_FILE, RESOURCES_FILE)
    )
    return Catalog.from_hits(assets, resources), extracts.quarantine


def _run(
    load_catalog: Callable[[Commit], tuple[Catalog, DataFrame]],
    rule_files: DataFrame,
    model_files: DataFrame,
    output_dir: str,
    options: Options,
    layout: Layouts = None,
) -> Store:
    store = Store(rule_files.sparkSession, output_dir)
    with store.commit() as commit:
        load_results = run_concurrently(
            store.spark,
            lambda: load_catalog(commit),
            lambda: _load_rules(rule_files, layout),
            lambda: _load_import_model(model_files),
        )
        (catalog, rules, model), rejected_files = zip(*load_results)
        lineage, _ = run_concurrently(
            store.spark,
            lambda: catalog.lineage(rules, options),
            lambda: commit.replace(
                "missing_etl_resources",
                find_missing_etl_resources(rules, catalog.resource_hits),
            ),
        )
        store_bundles(
            commit,
            store_lineage(commit, lineage, model, options, rejected_files),
            options,
        )
    return store


def run_workbook_lineage(
    export_files: DataFrame,
    rule_files: DataFrame,
    model_files: DataFrame,
    output_dir: str,
    options: Options,
    layout: Layouts = None,
    newest_sound: bool = False,
) -> Store:
    """Infer lineage from each workspace's latest export, using the sheet and column names in ``layout``.

    By default there is no fallback if that export is invalid. Set ``newest_sound`` to use the latest export
    that conforms to the layout; the ``exports`` table then records the one selected for each workspace.
    Multiple named layouts run in one query plan, with workspaces namespaced as ``<layout>/<workspace>``.
    """
    loader = partial(
        _load_catalog_from_exports,
        export_files=export_files,
        layout=layout,
        newest_sound=newest_sound,
    )
    return _run(loader, rule_files, model_files, output_dir, options, layout)


def run_extract_lineage(
    extract_files: DataFrame,
    rule_files: DataFrame,
    model_files: DataFrame,
    output_dir: str,
    options: Options,
) -> Store:
    """Infer lineage from all saved resource and asset searches of each workspace."""
    return _run(
        lambda _: _load_catalog_from_extracts(extract_files),
        rule_files,
        model_files,
        output_dir,
        options,
    )


def run_workbook_folders(
    spark: SparkSession,
    exports_dir: str,
    rules_dir: str,
    templates_dir: str | None,
    output_dir: str,
    options: Options,
    layout: Layouts = None,
    newest_sound: bool = False,
) -> Store:
    """Run :func:`run_workbook_lineage` on files read from directories.

    ``exports_dir`` and ``rules_dir`` contain one subdirectory per workspace.
    """
    rule_files = read_workspace_files(spark, rules_dir, "*.csv", text=True)
    export_files = read_workspace_files(spark, exports_dir, in_place=True)
    return run_workbook_lineage(
        export_files,
        rule_files,
        read_file_tree(spark, templates_dir),
        output_dir,
        options,
        layout,
        newest_sound,
    )


def run_extract_folders(
    spark: SparkSession,
    extracts_dir: str,
    rules_dir: str,
    templates_dir: str | None,
    output_dir: str,
    options: Options,
) -> Store:
    """Run :func:`run_extract_lineage` on files read from directories.

    ``extracts_dir`` and ``rules_dir`` contain one subdirectory per workspace.
    """
    extract_files = read_workspace_files(
        spark, extracts_dir, "*.json", text=True, in_place=True
    )
    rule_files = read_workspace_files(spark, rules_dir, "*.csv", text=True)
    return run_extract_lineage(
        extract_files,
        rule_files,
        read_file_tree(spark, templates_dir),
        output_dir,
        options,
    )


def append_extracts(extract_files: DataFrame, output_dir: str) -> Store:
    """Append hits from new files to the ``hits`` table, preserving order and duplicates.

    ``position`` continues from the stored hit count for each workspace and file name. The ``files`` table
    tracks ingested files and is updated in the same commit, so no file is appended twice.
    """
    store = Store(extract_files.sparkSession, output_dir)
    key_cols = ["workspace", "file_name"]
    ingested = (
        store.read("files")
        if store.has("files")
        else extract_files.selectExpr("*", "0L AS hit_count").limit(0)
    )
    new_files = extract_files.join(ingested.select("file_id"), "file_id", "left_anti")
    extracts = SearchExtracts(new_files)
    hits = extracts.hits()
    offsets = lookup(
        ingested.groupBy(*key_cols).agg(F.expr("sum(hit_count) AS stored"))
    )
    numbered_hits = (
        with_row_number(hits, key_cols, ["file_id", "page_no", "hit_no"], "place")
        .join(offsets, key_cols, "left")
        .selectExpr(*key_cols, "coalesce(stored, 0) + place AS position", *HIT_KEYS)
    )
    hit_counts = hits.groupBy("file_id").agg(F.expr("count(*) AS hit_count"))
    with store.commit() as commit:
        run_concurrently(
            store.spark,
            lambda: commit.append("hits", numbered_hits),
            lambda: commit.append(
                "files",
                new_files.select("file_id", *key_cols)
                .join(hit_counts, "file_id", "left")
                .fillna(0),
            ),
            lambda: report_problems(
                commit, "quarantine", extracts.quarantine, append=True
            ),
        )
    return store
