"""Persist a catalog's name index as bucketed tables, so repeated rule runs avoid shuffling it."""

from __future__ import annotations

import hashlib
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from lineweave.model import ASSET_COLUMNS, with_default_workspace
from lineweave.operators import scopes
from lineweave.operators.name_index import SavedEntries, get_searchable_assets
from lineweave.runtime.checkpoints import TABLE_CODEC, materialize_with_size
from lineweave.runtime.parallel import run_concurrently, get_task_count
from lineweave.runtime.store import Commit, Store

ASSET_KINDS = ("dataset", "element")
ENTRIES_PER_BUCKET = 2_000_000


def _get_table_name(folder: str) -> str:
    return f"name_index_{hashlib.sha256(folder.encode()).hexdigest()[:24]}"


def _save_entries(commit: Commit, catalog: DataFrame, kind: str) -> None:
    """Write the index entries and scope statistics for one asset kind.

    Members are keyed by scope, and also by name in wide scopes. The key of a large scope is salted
    with each member's id and path, because its members would otherwise all land in one bucket.
    """
    members = scopes.explode_by_scope(get_searchable_assets(catalog, kind))
    if kind == "element":
        parents = catalog.where("kind = 'dataset'").selectExpr(
            "workspace AS space", "path AS scope"
        )
        parent_keys = materialize_with_size(
            parents.selectExpr(f"{scopes.scope_key_expr()} AS scope_key")
        ).keys("scope_key")
        members = scopes.get_members_via_folders(
            get_searchable_assets(catalog, kind), parent_keys
        )
    scope_totals = commit.replace(
        f"{kind}_scopes", scopes.sum_by_scope(scopes.tallies(members))
    )
    commit.replace(f"{kind}_common_names", scopes.common_names(members))
    scope_access_expr = (
        f"IF(assets > {scopes.CROWDED_SCOPE}, 'scattered', 'scope') AS kept"
    )
    wide_scopes = materialize_with_size(
        scope_totals.where(scopes.is_wide_expr()).selectExpr(
            "scope_key", scope_access_expr
        )
    )
    entry_expr = f"""CASE access WHEN 'name' THEN {scopes.NAME_ENTRY_EXPR} WHEN 'scope' THEN scope_key
        ELSE xxhash64(scope_key, id, path) END AS entry"""
    entries = (
        members.join(wide_scopes.joinable, "scope_key", "left")
        .selectExpr(
            "*",
            "explode(IF(kept IS NULL, array('scope'), array('name', kept))) AS access",
        )
        .selectExpr("* EXCEPT (kept, access)", entry_expr, "access")
    )
    entry_count = scope_totals.selectExpr(
        f"coalesce(sum(IF({scopes.is_wide_expr()}, 2, 1) * assets), 0)"
    ).first()[0]
    num_buckets = max(
        get_task_count(catalog.sparkSession), entry_count // ENTRIES_PER_BUCKET
    )
    folder = commit.folder(f"{kind}s")
    writer = (
        entries.repartition(num_buckets, "entry")
        .write.bucketBy(num_buckets, "entry")
        .sortBy("entry")
    )
    writer.saveAsTable(
        _get_table_name(folder),
        "parquet",
        partitionBy="access",
        path=folder,
        compression=TABLE_CODEC,
    )
    commit.mark(
        f"{kind}s",
        {"buckets": num_buckets, "columns": ", ".join(map(" ".join, entries.dtypes))},
    )


def save_name_index(catalog: DataFrame, output: str) -> Store:
    """Index a catalog of distinct assets, overwriting any existing index in ``output``."""
    store = Store(catalog.sparkSession, output)
    with store.commit() as commit:
        assets = commit.replace(
            "assets",
            with_default_workspace(catalog).select("workspace", *ASSET_COLUMNS),
        )
        run_concurrently(
            store.spark,
            *(partial(_save_entries, commit, assets, kind) for kind in ASSET_KINDS),
        )
    return store


def _open_entries(store: Store, kind: str) -> SavedEntries:
    """Load one kind's entries, registering the table if needed, as Spark reads bucketing only from its catalog."""
    spark = store.spark
    folder = store.location(f"{kind}s")
    table_metadata = store.mark(f"{kind}s")
    table = _get_table_name(folder)
    if not spark.catalog.tableExists(table):
        escaped_path = folder.replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(
            f"""CREATE TABLE IF NOT EXISTS {table} ({table_metadata["columns"]}) USING parquet PARTITIONED BY (access)
            CLUSTERED BY (entry) SORTED BY (entry) INTO {table_metadata["buckets"]} BUCKETS LOCATION '{escaped_path}'"""
        )
        spark.catalog.recoverPartitions(table)
    return SavedEntries(
        spark.table(table),
        store.read(f"{kind}_scopes"),
        store.read(f"{kind}_common_names"),
    )


@dataclass(frozen=True)
class NameIndex:
    """The ``assets`` of an indexed catalog, and the index entries of its datasets and elements."""

    assets: DataFrame
    datasets: SavedEntries
    elements: SavedEntries

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> NameIndex:
        """Load the latest index that :func:`save_name_index` wrote to ``folder`` from any Spark session."""
        store = Store(spark, folder)
        if not store.mark("datasets"):
            raise ValueError(f"there is no name index in {folder}")
        return cls(
            store.read("assets"), *(_open_entries(store, kind) for kind in ASSET_KINDS)
        )
