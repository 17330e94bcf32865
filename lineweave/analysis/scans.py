"""Catalog cardinality estimates and rename history, derived from raw scan hits."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lineweave.operators.search import IS_OBJECT
from lineweave.runtime.checkpoints import checkpoint, lookup
from lineweave.runtime.parallel import deduplicate_rows
from lineweave.runtime.skew import with_row_number

# 2**14 sketch buckets give a standard error under one percent.
SKETCH_BITS = 14


def estimate_cardinalities(asset_hits: DataFrame) -> DataFrame:
    """Count rows and estimate distinct ids and names, per origin and in total, in one pass using HyperLogLog."""
    metric_columns = {"distinct_ids": "external_id", "distinct_names": "name"}
    # Prefix each value because HLL sketches ignore empty strings.
    sketch_exprs = (
        f"hll_sketch_agg(concat('.', {column}), {SKETCH_BITS}) AS {name}"
        for name, column in metric_columns.items()
    )
    per_origin = (
        asset_hits.where(f"{IS_OBJECT} AND origin IS NOT NULL")
        .groupBy("origin")
        .agg(F.expr("count(*) AS hit_rows"), *map(F.expr, sketch_exprs))
    )
    total = per_origin.selectExpr(
        "'total'",
        "''",
        "coalesce(sum(hit_rows), 0)",
        *(f"hll_union_agg({name})" for name in metric_columns),
    )
    return (
        per_origin.selectExpr("'origin' AS level", "*")
        .union(total)
        .selectExpr(
            "level",
            "origin",
            "hit_rows",
            *(f"hll_sketch_estimate({name}) AS {name}" for name in metric_columns),
        )
    )


def _with_offset_value(
    df: DataFrame, row_number_column: str, offset: int, value_expr: str
) -> DataFrame:
    """Emulate ``lag`` and ``lead`` with a self-join on row number, so a hot key is not processed by a single task."""
    shifted = df.selectExpr(
        "external_id",
        f"{row_number_column} - {offset} AS {row_number_column}",
        value_expr,
    )
    return df.join(shifted, ["external_id", row_number_column], "left")


def build_rename_history(asset_hits: DataFrame) -> DataFrame:
    """Return the name history of each renamed asset, with a validity interval per version (SCD Type 2)."""
    hits = asset_hits.where(
        f"{IS_OBJECT} AND external_id IS NOT NULL AND name IS NOT NULL AND scanned_time IS NOT NULL"
    )
    renamed_ids = (
        deduplicate_rows(hits.select("external_id", "name"))
        .groupBy("external_id")
        .count()
        .where("count > 1")
    )
    renamed_hits = checkpoint(
        hits.join(lookup(renamed_ids), "external_id", "left_semi")
        .select("external_id", "scanned_time", "hit_id", "name")
        .distinct()
    )
    ordered = with_row_number(
        renamed_hits, ["external_id"], ["scanned_time", "hit_id"], "place"
    )
    changes = checkpoint(
        _with_offset_value(ordered, "place", -1, "name AS previous").where(
            "name IS DISTINCT FROM previous"
        )
    )
    versions = with_row_number(changes, ["external_id"], ["place"], "version")
    return _with_offset_value(
        versions, "version", 1, "scanned_time AS valid_to"
    ).selectExpr(
        "external_id",
        "int(version) AS version",
        "name",
        "scanned_time AS valid_from",
        "valid_to",
    )
