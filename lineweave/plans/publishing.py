"""Synchronize a catalog's resource and link tables with the rules.

Publishing writes to stored tables. This module does not call any remote service.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from lineweave.functions.naming import timestamp_literal
from lineweave.model import LINK_COLUMNS, RESOURCE_CLASS
from lineweave.operators.lineage import get_bundles_to_publish, route_datasets
from lineweave.operators.links import incomplete_links, tidy_links
from lineweave.operators.matching import match_datasets
from lineweave.operators.resources import (
    as_resource_hits,
    get_last_hit_id,
    find_missing_etl_resources,
    generate_origin,
    plan_upserts,
)
from lineweave.operators.search import hits_in_rule_scopes
from lineweave.plans.lineage import (
    Catalog,
    ImportModel,
    Options,
    store_bundles,
    store_lineage,
)
from lineweave.plans.reporting import report_problems
from lineweave.runtime.parallel import run_concurrently
from lineweave.runtime.store import Commit, Store
from lineweave.sinks.bundles import PUBLISH_STAGES
from lineweave.sinks.search_pages import write_search_pages


def _write_extract(
    commit: Commit,
    scoped_hits: DataFrame,
    resource_hits: DataFrame,
    compression: str | None = None,
) -> None:
    resources = resource_hits.drop("class_type").selectExpr(
        "*", f"'{RESOURCE_CLASS}' AS class_type"
    )
    run_concurrently(
        commit.store.spark,
        lambda: write_search_pages(
            resources, commit.folder("resource_pages"), compression=compression
        ),
        lambda: write_search_pages(
            scoped_hits, commit.folder("asset_pages"), "origin", compression
        ),
    )


def extract_catalog(
    rules: DataFrame, asset_hits: DataFrame, resource_hits: DataFrame, output: str
) -> Store:
    """Write all resources to ``resource_pages``, and the assets of resources referenced by rules to ``asset_pages``."""
    store = Store(rules.sparkSession, output)
    with store.commit() as commit:
        _write_extract(
            commit, hits_in_rule_scopes(asset_hits, resource_hits, rules), resource_hits
        )
    return store


def _register_missing_resources(
    commit: Commit, rules: DataFrame, resource_hits: DataFrame
) -> DataFrame:
    store = commit.store
    if store.has("registrations"):
        unmatched_registrations = store.read("registrations").join(
            resource_hits.select("origin"), "origin", "left_anti"
        )
        registered_hits = as_resource_hits(
            unmatched_registrations, get_last_hit_id(resource_hits)
        )
        resource_hits = resource_hits.unionByName(
            registered_hits, allowMissingColumns=True
        )
    last_hit_id = get_last_hit_id(resource_hits)
    missing_resources = find_missing_etl_resources(rules, resource_hits)
    new_registrations = commit.append(
        "registrations",
        missing_resources.selectExpr(
            "resource",
            "rule_count",
            f"{generate_origin('resource', last_hit_id)} AS origin",
        ),
    )
    return commit.replace(
        "resources",
        resource_hits.unionByName(
            as_resource_hits(new_registrations, last_hit_id), allowMissingColumns=True
        ),
    )


def register_etl_resources(
    rules: DataFrame, resource_hits: DataFrame, output: str
) -> Store:
    """Write the ``resources`` table with the given resources, followed by a row for each missing ETL resource.

    The ``registrations`` table lists the added resources. A resource is never registered twice.
    """
    store = Store(rules.sparkSession, output)
    with store.commit() as commit:
        _register_missing_resources(commit, rules, resource_hits)
    return store


def plan_resource_upserts(
    rules: DataFrame, catalog: Catalog, output: str, options: Options
) -> Store:
    """Write the ``plan`` table, which records whether publishing each bundle creates or updates a resource."""
    dataset_matches = match_datasets(
        rules, catalog.assets, options.run_time, options.raw_tokens
    )
    bundles = get_bundles_to_publish(route_datasets(dataset_matches))
    store = Store(rules.sparkSession, output)
    with store.commit() as commit:
        commit.replace("plan", plan_upserts(bundles, catalog.resource_hits))
    return store


def _initialize_links(commit: Commit, stored_links: DataFrame) -> None:
    if not commit.store.has("links"):
        commit.replace("links", tidy_links(stored_links))
        report_problems(commit, "link_quarantine", incomplete_links(stored_links))


def _replace_links(commit: Commit, edges: DataFrame, options: Options) -> None:
    links = edges.selectExpr(
        "lineage_name AS resource_name",
        *LINK_COLUMNS,
        f"{timestamp_literal(options.run_time)} AS loaded_at",
    )
    commit.upsert_distinct("links", links, ["resource_name"])


def publish_lineage(
    rules: DataFrame,
    catalog: Catalog,
    stored_links: DataFrame,
    output: str,
    options: Options,
) -> Store:
    """For each lineage that has edges, overwrite its resource's rows in the ``links`` table.

    The table is initialized from ``stored_links`` on the first run. All other resources keep their rows.
    """
    store = Store(rules.sparkSession, output)
    with store.commit() as commit:
        lineage, _ = run_concurrently(
            store.spark,
            lambda: catalog.lineage(rules, options),
            lambda: _initialize_links(commit, stored_links),
        )
        run_concurrently(
            store.spark,
            lambda: _replace_links(commit, lineage.hops(), options),
            lambda: report_problems(commit, "quarantine", lineage.quarantine()),
        )
    return store


def _build_publication_plan(
    store: Store, resource_hits: DataFrame, options: Options
) -> DataFrame:
    """Return the manifest with each bundle's upsert action. Resources created by an earlier sync keep their origin."""
    join_keys = ["kind", "resource_name"]
    unmatched_registrations = store.read("registrations").join(
        resource_hits.select("origin"), "origin", "left_anti"
    )
    plan = plan_upserts(store.read("manifest"), store.read("resources")).join(
        unmatched_registrations.selectExpr(
            "resource AS resource_name", "true AS registered"
        ),
        "resource_name",
        "left",
    )
    previously_published = (
        store.read("published") if store.has("published") else plan.limit(0)
    )
    new_origin_expr = generate_origin("resource_name", get_last_hit_id(resource_hits))
    return plan.join(
        previously_published.selectExpr(*join_keys, "origin AS earlier_origin"),
        join_keys,
        "left",
    ).selectExpr(
        "* EXCEPT (workspace, run, origin, earlier_origin, registered)",
        f"coalesce(origin, earlier_origin, {new_origin_expr}) AS origin",
        "registered IS NOT NULL AS registered",
        f"{timestamp_literal(options.run_time)} AS published_at",
    )


def sync_catalog(
    rules: DataFrame,
    asset_hits: DataFrame,
    resource_hits: DataFrame,
    stored_links: DataFrame,
    model: ImportModel,
    output: str,
    options: Options,
) -> Store:
    """Extract the catalog, register missing resources, infer lineage, then build and publish the bundles.

    The extract, registrations and bundles are written in one commit. ETL resources are then upserted
    into ``published``, followed by the lineages and their ``links``. Every step is keyed and idempotent,
    so the job can be restarted at any point. ``plan`` has one row per bundle of the latest sync.
    The JSON pages are gzipped because every sync retains its own extract.
    """
    store = Store(rules.sparkSession, output)
    with store.commit() as commit:
        scoped_hits, resources = run_concurrently(
            store.spark,
            lambda: hits_in_rule_scopes(asset_hits, resource_hits, rules),
            lambda: _register_missing_resources(commit, rules, resource_hits),
        )

        def build_and_store_bundles() -> None:
            lineage = Catalog.from_hits(scoped_hits, resources).lineage(rules, options)
            store_bundles(
                commit, store_lineage(commit, lineage, model, options), options
            )

        run_concurrently(
            store.spark,
            build_and_store_bundles,
            lambda: _write_extract(commit, scoped_hits, resource_hits, "gzip"),
            lambda: _initialize_links(commit, stored_links),
        )
    with store.commit() as commit:
        plan = commit.replace(
            "plan", _build_publication_plan(store, resource_hits, options)
        )
    for kind in PUBLISH_STAGES:
        with store.commit() as commit:
            commit.upsert(
                "published", plan.where(f"kind = '{kind}'"), ["kind", "resource_name"]
            )
            if kind == "lineage":
                _replace_links(commit, store.read("edges"), options)
    return store
