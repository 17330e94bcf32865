"""Persist catalog snapshots as tables: assets prepared for matching, or the latest hit for each object."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lineweave.functions.text import first_segment
from lineweave.model import ASSET_COLUMNS
from lineweave.operators.catalog import build_catalog_assets
from lineweave.operators.search import IS_OBJECT
from lineweave.runtime.parallel import run_concurrently
from lineweave.runtime.store import Store

_HIT_COLUMNS = ("hit_id", "name", "location", "origin", "scanned_time")


def store_catalog(
    asset_hits: DataFrame, resource_hits: DataFrame, output: str
) -> Store:
    """Write the prepared catalog to the ``datasets`` and ``elements`` tables."""
    assets = build_catalog_assets(asset_hits, resource_hits).select(*ASSET_COLUMNS)
    store = Store(asset_hits.sparkSession, output)
    with store.commit() as commit:
        run_concurrently(
            store.spark,
            lambda: commit.replace("datasets", assets.where("kind = 'dataset'")),
            lambda: commit.replace("elements", assets.where("kind = 'element'")),
        )
    return store


def merge_scans(asset_hits: DataFrame, output: str, load_id: str) -> Store:
    """Upsert a batch of hits into the ``objects`` table, keeping the latest hit for each object.

    A late-arriving older scan never overwrites a newer one. ``first_load`` and ``last_load`` identify the first
    and last loads that contained the object, so merging a load again with the same ``load_id`` is idempotent.
    """
    store = Store(asset_hits.sparkSession, output)
    hits = asset_hits.where(f"{IS_OBJECT} AND external_id IS NOT NULL").select(
        "external_id", *_HIT_COLUMNS
    )
    latest_hit_expr = (
        f"max_by(struct({', '.join(_HIT_COLUMNS)}), struct(scanned_time, hit_id))"
    )
    merge_expr = f"""struct({", ".join(f"{latest_hit_expr}.{column} AS {column}" for column in _HIT_COLUMNS)},
        max_by(first_load, is_stored) AS first_load, min_by(last_load, is_stored) AS last_load)"""
    with store.commit() as commit:
        incoming_hits = hits.withColumns(
            {"first_load": F.lit(load_id), "last_load": F.lit(load_id)}
        )
        commit.merge(
            "objects",
            incoming_hits,
            ["external_id"],
            merge_expr,
            together=first_segment("external_id"),
        )
    return store
