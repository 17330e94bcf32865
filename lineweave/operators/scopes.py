"""Scope statistics for join planning: detect skewed scopes and scopes that contain the same names.

Scopes are identified by 64-bit hash keys. An asset is a *member* of every ancestor scope of its path.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lineweave.functions.text import first_segment, slash_count
from lineweave.runtime.checkpoints import (
    SizedFrame,
    checkpoint_columnar,
    materialize_with_metrics,
    materialize_with_size,
)
from lineweave.runtime.parallel import run_concurrently
from lineweave.runtime.skew import FEW_ROWS

CROWDED_SCOPE = 4096
# Deduplicating scopes by layout is worth the extra joins only if at least this fraction of sources or targets are duplicates.
REPEATED_LAYOUT_RATIO = 0.25
# Join key for looking up a scope member by name.
NAME_ENTRY_EXPR = "xxhash64(scope_key, folded)"
# Four sums of 32-bit hashes that together fingerprint the names in a scope.
LAYOUT_COLUMNS = [f"layout_{part}" for part in range(4)]

_ROLES = ("source", "scan", "lookup")


def scope_key_expr(prefix: str = "") -> str:
    """Return a SQL expression that hashes the ``scope`` and ``space`` columns with the given prefix into a key."""
    return f"xxhash64(xxhash64({prefix}scope), {prefix}space)"


def is_wide_expr() -> str:
    """Return a SQL predicate for scopes with enough ``assets`` to use a name lookup instead of a scan."""
    return f"assets > {min(FEW_ROWS, CROWDED_SCOPE)}"


def explode_by_scope(assets: DataFrame, levels: DataFrame | None = None) -> DataFrame:
    """Explode searchable assets into one row per enclosing scope, optionally limited to the given ``levels``."""
    members = assets.selectExpr("*", "posexplode(scopes) AS (depth, scope_hash)")
    if levels is not None:
        members = members.join(
            levels, F.expr("xxhash64(scopes[0], depth, space) = level"), "left_semi"
        )
    return members.selectExpr(
        "* EXCEPT (space, scopes, depth, scope_hash)",
        "space AS asset_space",
        "xxhash64(scope_hash, space) AS scope_key",
    )


def get_candidate_members(index: DataFrame, scopes: SizedFrame) -> DataFrame:
    """Return a superset of the members of each ``space`` and ``scope``.

    The result may include other scopes at the same *level*, meaning the same depth in the same resource.
    There are far fewer levels than scopes, so filtering by level avoids shuffling the assets.
    """
    level_expr = f"xxhash64(xxhash64({first_segment('scope')}), {slash_count('scope')}, space) AS level"
    levels = materialize_with_size(scopes.frame.selectExpr(level_expr).distinct())
    if levels.has_few_keys:
        return explode_by_scope(index, levels.keys("level"))
    return get_members_via_folders(
        index, scopes.keys(f"{scope_key_expr()} AS scope_key")
    )


def get_members_via_folders(index: DataFrame, scope_keys: DataFrame) -> DataFrame:
    """Find scope members by joining on distinct folders, so each asset is shuffled once instead of once per level."""
    assets = index.selectExpr("*", "xxhash64(scopes, space) AS folder_key")
    folder_scopes = explode_by_scope(
        assets.select("folder_key", "space", "scopes").distinct()
    )
    matched_folders = folder_scopes.join(scope_keys, "scope_key", "left_semi")
    return checkpoint_columnar(
        assets.join(matched_folders, "folder_key").drop("folder_key", "space", "scopes")
    )


def tallies(members: DataFrame) -> DataFrame:
    """Return each member's contribution to the ``assets`` count and ``LAYOUT_COLUMNS`` of its scope."""
    hash_exprs = (
        f"shiftright(xxhash64({seed}, name), 32) AS {column}"
        for seed, column in enumerate(LAYOUT_COLUMNS)
    )
    return members.selectExpr("scope_key", "1L AS assets", *hash_exprs)


def sum_by_scope(df: DataFrame) -> DataFrame:
    """Group by ``scope_key`` and sum all other columns."""
    sum_exprs = (
        F.expr(f"coalesce(sum({column}), 0) AS {column}")
        for column in df.columns
        if column != "scope_key"
    )
    return df.groupBy("scope_key").agg(*sum_exprs)


def common_names(members: DataFrame) -> DataFrame:
    """Return the ``entry`` key of each name shared by more than ``FEW_ROWS`` members of a scope."""
    return (
        members.groupBy(F.expr(f"{NAME_ENTRY_EXPR} AS entry"))
        .count()
        .where(f"count > {FEW_ROWS}")
        .select("entry")
    )


def _materialize_if_nonempty(should_evaluate: bool, df: DataFrame) -> DataFrame | None:
    return (
        materialized.joinable
        if should_evaluate and (materialized := materialize_with_size(df)).rows
        else None
    )


@dataclass(frozen=True)
class ScopeStats:
    """Scopes and names that need a dedicated join strategy. Each field is ready to join, or ``None`` if empty.

    A scope is *large* if it has more than ``CROWDED_SCOPE`` assets. A source scope is *crowded* (skewed)
    if it is large and many blocks read it. A target scope is crowded if it is large, or if its comparison count
    exceeds the square of that threshold.
    ``hot_names`` holds the common names, and is set only if a scope's lookups could exceed that comparison limit.
    ``layouts`` lists all small scopes, and is set only if many of them contain the same names as another.
    For ``wide``, see :func:`is_wide_expr`.
    A scope is ``heavy`` if it is wide, or if more than ``CROWDED_SCOPE`` blocks use it.
    """

    large_sources: DataFrame | None
    crowded_sources: DataFrame | None
    crowded_targets: DataFrame | None
    hot_names: DataFrame | None
    layouts: DataFrame | None
    wide: DataFrame | None
    heavy: DataFrame | None

    @classmethod
    def take(
        cls, blocks: DataFrame, scope_tallies: DataFrame, common_name_keys: DataFrame
    ) -> ScopeStats:
        """Compute statistics for the scopes used by ``blocks`` from their :func:`tallies` and :func:`common_names`."""
        target_role = "IF(tgt_pattern.exact, 'lookup', 'scan')"
        scope_usage = blocks.selectExpr(
            f"stack(2, {scope_key_expr('src_')}, 'source', {scope_key_expr('tgt_')}, {target_role})"
        )
        scope_usage = scope_usage.selectExpr(
            "col0 AS scope_key",
            *(f"int(col1 = '{role}') AS {role}s" for role in _ROLES),
        )
        is_skewed_source = f"assets > {CROWDED_SCOPE} AND sources > {FEW_ROWS}"
        max_pairs = CROWDED_SCOPE**2
        is_heavy = f"{is_wide_expr()} OR sources + scans + lookups > {CROWDED_SCOPE}"

        def has_repeated_layouts_expr(usage_expr: str) -> str:
            layout_hash = f"IF(assets > 0 AND {usage_expr} > 0, xxhash64({', '.join(LAYOUT_COLUMNS)}), NULL)"
            return f"approx_count_distinct({layout_hash}, 0.1) < {1 - REPEATED_LAYOUT_RATIO} * count({layout_hash})"

        scope_totals, metrics = materialize_with_metrics(
            sum_by_scope(
                scope_tallies.unionByName(scope_usage, allowMissingColumns=True)
            ),
            crowded_sources=f"count_if({is_skewed_source})",
            wide=f"count_if({is_wide_expr()})",
            heavy=f"count_if({is_heavy})",
            largest_source="coalesce(max(IF(sources > 0, assets, 0)), 0)",
            largest_target="coalesce(max(IF(scans > 0, assets, 0)), 0)",
            most_scanned="coalesce(max(double(assets) * scans), 0)",
            most_looked_up="coalesce(max(double(assets) * lookups), 0)",
            repetitive=f"{has_repeated_layouts_expr('sources')} OR {has_repeated_layouts_expr('scans + lookups')}",
        )
        skewed_targets = (
            blocks.where("NOT tgt_pattern.exact")
            .selectExpr(
                f"{scope_key_expr('src_')} AS scope_key",
                f"{scope_key_expr('tgt_')} AS target",
            )
            .join(scope_totals, "scope_key")
            .groupBy(F.expr("target AS scope_key"))
            .agg(F.expr("sum(double(assets)) AS probes"))
            .join(scope_totals, "scope_key")
            .where(f"assets > {CROWDED_SCOPE} OR assets * probes > {max_pairs}")
        )
        may_have_target_skew = (
            metrics["largest_target"] > CROWDED_SCOPE
            or metrics["largest_source"] * metrics["most_scanned"] > max_pairs
        )
        small_scopes = scope_totals.where(f"assets BETWEEN 1 AND {CROWDED_SCOPE}")
        large_sources = scope_totals.where(
            f"assets > {CROWDED_SCOPE} AND sources > 0"
        ).select("scope_key")
        return cls(
            large_sources if metrics["largest_source"] > CROWDED_SCOPE else None,
            *run_concurrently(
                blocks.sparkSession,
                lambda: _materialize_if_nonempty(
                    metrics["crowded_sources"],
                    scope_totals.where(is_skewed_source).select("scope_key"),
                ),
                lambda: _materialize_if_nonempty(
                    may_have_target_skew, skewed_targets.select("scope_key")
                ),
                lambda: _materialize_if_nonempty(
                    metrics["largest_source"] * metrics["most_looked_up"] > max_pairs,
                    common_name_keys,
                ),
                lambda: _materialize_if_nonempty(
                    metrics["repetitive"],
                    small_scopes.select(
                        "scope_key", F.array(*LAYOUT_COLUMNS).alias("layout")
                    ),
                ),
                lambda: _materialize_if_nonempty(
                    metrics["wide"],
                    scope_totals.where(is_wide_expr()).select("scope_key"),
                ),
                lambda: _materialize_if_nonempty(
                    metrics["heavy"], scope_totals.where(is_heavy).select("scope_key")
                ),
            ),
        )
