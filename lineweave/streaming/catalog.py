"""Streaming jobs that maintain the catalog tables.

Scanners can deliver duplicate or arbitrarily late hits, and every late hit must still be counted.
These streams therefore use no watermark and keep their state on disk.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lineweave.functions.text import first_segment
from lineweave.model import ASSET_COLUMNS, DATASET_CLASS
from lineweave.operators.catalog import parse_asset_hits, get_resource_names
from lineweave.plans.reporting import report_problems
from lineweave.runtime.checkpoints import materialize_with_size
from lineweave.runtime.parallel import run_concurrently
from lineweave.runtime.store import Commit, Store
from lineweave.sources.workbooks import PRECEDENCE, ExportLayout, Exports
from lineweave.streaming.runner import run_stream

SESSION_GAP_MINUTES = 30


def upsert_catalog(
    hit_stream: DataFrame,
    resource_hits_df: DataFrame,
    output_path: str,
    trigger_interval: str | None = None,
) -> Store:
    """Upsert each asset's hit count and first-seen and last-seen timestamps into the ``assets`` table."""
    asset_stats_stream = (
        parse_asset_hits(
            hit_stream,
            get_resource_names(resource_hits_df),
            keep=["hit_id", "scanned_time"],
        )
        .dropDuplicates(["hit_id"])
        .groupBy(*ASSET_COLUMNS)
        .agg(
            F.expr("count(*) AS hit_count"),
            F.expr("min(scanned_time) AS first_seen"),
            F.expr("max(scanned_time) AS last_seen"),
        )
    )
    resource_expr = first_segment("path")
    return run_stream(
        asset_stats_stream,
        output_path,
        lambda commit, batch_df: commit.upsert(
            "assets", batch_df, ASSET_COLUMNS, resource_expr
        ),
        trigger_interval,
    )


def _merge_spans(spans_df: DataFrame, group_expr: str) -> DataFrame:
    aggregations = {
        "started_at": "min",
        "ended_at": "max",
        "hit_count": "sum",
        "dataset_hits": "sum",
    }
    merged_df = spans_df.groupBy("origin", F.expr(group_expr)).agg(
        *(F.expr(f"{agg_func}({c}) AS {c}") for c, agg_func in aggregations.items())
    )
    return merged_df.select("origin", *aggregations)


def _merge_spans_by_time_bucket(spans_df: DataFrame, gap_minutes: int) -> DataFrame:
    return _merge_spans(
        spans_df, f"floor(unix_seconds(started_at) / {gap_minutes * 60})"
    )


def merge_sessions(spans_df: DataFrame, gap_minutes: int) -> DataFrame:
    """Sessionize each origin's time spans, merging those at most ``gap_minutes`` apart.

    Spans are pre-aggregated by start time into buckets of ``gap_minutes``, so the window functions
    process one row per bucket regardless of how many hits an origin has.
    """
    window_prefix = (
        "PARTITION BY origin ORDER BY started_at ROWS BETWEEN UNBOUNDED PRECEDING AND"
    )
    session_cutoff = f"max(ended_at) OVER ({window_prefix} 1 PRECEDING) + INTERVAL {gap_minutes} MINUTES"
    flagged_df = _merge_spans_by_time_bucket(spans_df, gap_minutes).selectExpr(
        "*", f"started_at > {session_cutoff} AS opens"
    )
    return _merge_spans(
        flagged_df.selectExpr(
            "*", f"count_if(opens) OVER ({window_prefix} CURRENT ROW) AS session"
        ),
        "session",
    )


def track_scan_sessions(
    hit_stream: DataFrame,
    output_path: str,
    gap_minutes: int = SESSION_GAP_MINUTES,
    trigger_interval: str | None = None,
) -> Store:
    """Maintain the ``sessions`` table of scan runs per origin. A late-arriving hit may merge two sessions."""
    span_stream = (
        hit_stream.where("origin IS NOT NULL AND scanned_time IS NOT NULL")
        .selectExpr(
            "hit_id",
            "origin",
            "scanned_time AS started_at",
            "scanned_time AS ended_at",
            "1L AS hit_count",
            f"IF(array_contains(types, '{DATASET_CLASS}'), 1L, 0L) AS dataset_hits",
        )
        .dropDuplicates(["hit_id"])
        .drop("hit_id")
    )

    def process_batch(commit: Commit, batch_df: DataFrame) -> None:
        if commit.store.has("sessions"):
            batch_df = commit.store.with_stored(
                "sessions", _merge_spans_by_time_bucket(batch_df, gap_minutes)
            )
        commit.upsert("sessions", merge_sessions(batch_df, gap_minutes), ["origin"])

    return run_stream(span_stream, output_path, process_batch, trigger_interval)


def watch_exports(
    export_stream: DataFrame,
    output_path: str,
    layout: ExportLayout | None = None,
    trigger_interval: str | None = None,
) -> Store:
    """Upsert the latest valid export for each workspace. Invalid or older exports never replace it.

    ``exports`` holds the metadata of the selected exports and ``sheet_rows`` holds their content. An empty
    export writes a placeholder row of nulls to ``sheet_rows`` so that the previous export's rows are replaced.
    """

    def process_batch(commit: Commit, batch_df: DataFrame) -> None:
        store = commit.store
        exports = Exports(batch_df, layout)
        candidates_df = exports.conformance.where("status = 'ok'").selectExpr(
            "* EXCEPT (status, error)", "true AS arrived"
        )
        if store.has("exports"):
            candidates_df = (
                store.read("exports")
                .selectExpr("*", "false AS arrived")
                .unionByName(candidates_df)
            )
        latest_df = candidates_df.groupBy("workspace").agg(
            F.expr(f"max_by(struct(*), {PRECEDENCE}) AS winner")
        )
        new_exports = materialize_with_size(
            latest_df.selectExpr("winner.*").where("arrived").drop("arrived")
        )
        export_keys = new_exports.select("file_id", "workspace")
        rows_df = exports.sound_rows().join(
            export_keys.joinable, ["file_id", "workspace"], "left_semi"
        )
        empty_exports_df = new_exports.frame.where(
            "resource_rows + dataset_rows + element_rows = 0"
        ).select("file_id", "workspace")
        run_concurrently(
            store.spark,
            lambda: commit.upsert("exports", new_exports.frame, ["workspace"]),
            lambda: commit.upsert(
                "sheet_rows",
                rows_df.unionByName(empty_exports_df, allowMissingColumns=True),
                ["workspace"],
            ),
            lambda: report_problems(
                commit, "quarantine", exports.quarantine, append=True
            ),
        )

    return run_stream(export_stream, output_path, process_batch, trigger_interval)
