"""Diagnostics for tuning rules: match funnels, threshold sweeps, near misses, ambiguity and overlap."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lineweave.functions.text import set_digest
from lineweave.operators.matching import SCORE_BANDS, BlockMatcher, Matches
from lineweave.operators.name_index import Reduction
from lineweave.runtime.checkpoints import checkpoint, lookup
from lineweave.runtime.parallel import (
    deduplicate_rows,
    prepare_for_skew_join,
    union_all,
)
from lineweave.runtime.skew import get_max_group_size, tiled_join

FALLBACK_THRESHOLDS = (0.65, 0.5)

_FUNNEL_STAGES = {
    "source_count": "sources",
    "candidate_count": "candidates",
    "dataset_pair_count": "dataset_score",
    "element_pair_count": "elements",
}


def compute_match_funnel(matches: Matches) -> DataFrame:
    """Count the assets that pass each stage of each rule. ``stalled_at`` is the first stage with a zero count."""
    stage_counts = [
        matches.rules.frame.selectExpr("rule_id", "0L", "0L", "0L", "0L", "valid"),
        matches.datasets.matcher.candidate_counts().selectExpr(
            "rule_id", "sources", "candidates", "0L", "0L", "true"
        ),
        matches.dataset_pairs.selectExpr("rule_id", "0L", "0L", "1L", "0L", "true"),
        matches.without_repeats().element_pairs.selectExpr(
            "rule_id", "0L", "0L", "0L", "1L", "true"
        ),
    ]
    when_clauses = " ".join(
        f"WHEN {column} = 0 THEN '{stage}'" for column, stage in _FUNNEL_STAGES.items()
    )
    return (
        union_all(df.toDF("rule_id", *_FUNNEL_STAGES, "valid") for df in stage_counts)
        .groupBy("rule_id")
        .agg(
            *(F.expr(f"sum({column}) AS {column}") for column in _FUNNEL_STAGES),
            F.expr("every(valid) AS valid"),
        )
        .selectExpr(
            "rule_id",
            *_FUNNEL_STAGES,
            f"CASE WHEN NOT valid THEN 'invalid' {when_clauses} END AS stalled_at",
        )
    )


def _with_min_score(sources: DataFrame, min_score: float) -> DataFrame:
    return sources.selectExpr("* EXCEPT (min_score)", f"{min_score}D AS min_score")


def sweep_thresholds(matcher: BlockMatcher) -> DataFrame:
    """Count the matches each rule would produce at dataset thresholds of 0, 10, ..., 100 percent.

    Candidates are scored once and aggregated by score band directly after the join. A source is
    ambiguous if its minimum and maximum target ids differ.
    """
    bands = SCORE_BANDS.merge(
        matcher.pairs(_with_min_score(matcher.sources(), 0), SCORE_BANDS),
        ["rule_id", "src_id"],
    )
    threshold_filter = "FILTER (WHERE match_score >= threshold_pct / 100)"
    return (
        bands.selectExpr("*", "explode(sequence(0, 100, 10)) AS threshold_pct")
        .groupBy("rule_id", "threshold_pct", "src_id")
        .agg(
            F.expr(f"sum(targets) {threshold_filter} AS pairs"),
            F.expr(
                f"min(least_id) {threshold_filter} < max(greatest_id) {threshold_filter} AS several"
            ),
        )
        .groupBy("rule_id", "threshold_pct")
        .agg(
            F.expr("coalesce(sum(pairs), 0) AS pair_count"),
            F.expr("count(pairs) AS matched_sources"),
            F.expr("count_if(several) AS ambiguous_sources"),
        )
    )


def _get_best_score_per_target(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("rule_id", "src_id", "tgt_id").agg(
        F.expr("max(match_score) AS match_score")
    )


def _get_top_targets(targets: DataFrame, top_n: int) -> DataFrame:
    """Return the ``top_n`` targets per source. Spark applies the rank filter map-side, which shrinks hot keys early."""
    rank_expr = "row_number() OVER (PARTITION BY rule_id, src_id ORDER BY match_score DESC, tgt_id) AS place"
    return targets.selectExpr("*", rank_expr).where(f"place <= {top_n}")


def find_ambiguous_matches(dataset_pairs: DataFrame) -> DataFrame:
    """Return sources that a rule matches to multiple targets, with the best target and the top two scores."""
    targets = checkpoint(_get_best_score_per_target(dataset_pairs))
    target_counts = (
        targets.groupBy("rule_id", "src_id")
        .agg(F.expr("count(*) AS target_count"))
        .where("target_count > 1")
    )
    top_scores = (
        _get_top_targets(targets, 2)
        .groupBy("rule_id", "src_id")
        .agg(
            F.expr("min_by(tgt_id, place) AS best_tgt_id"),
            F.expr("max(match_score) AS best_score"),
            F.expr("min(match_score) AS second_score"),
        )
    )
    return target_counts.join(top_scores, ["rule_id", "src_id"])


def find_near_misses(matcher: BlockMatcher, top_n: int = 3) -> DataFrame:
    """Return the ``top_n`` highest-scoring candidates for each source that has candidates but no match.

    For large scopes, the threshold is lowered in steps, each applied only to sources that still have
    too few candidates, so that few sources need exhaustive scoring. Each task emits only its
    top candidates.
    """
    source_keys = ["rule_id", "src_id"]
    # An id is scored once per name, so this many rows are guaranteed to include the ``top_n`` best ids.
    rank_limit = top_n * get_max_group_size(
        matcher.index.select("id", "name").distinct(), ["id"]
    )

    def filter_top_ranked(df: DataFrame, keys: Sequence[str]) -> DataFrame:
        rank_expr = f"dense_rank() OVER (PARTITION BY {', '.join(keys)} ORDER BY match_score DESC, tgt_id) AS place"
        return (
            df.selectExpr("*", rank_expr).where(f"place <= {rank_limit}").drop("place")
        )

    def get_top_candidates(sources: DataFrame) -> DataFrame:
        return _get_top_targets(
            _get_best_score_per_target(
                matcher.pairs(sources, Reduction({"tgt_id": "id"}, filter_top_ranked))
            ),
            top_n,
        )

    pending = checkpoint(matcher.sources())
    resolved = matcher.pairs(pending, SCORE_BANDS).select(*source_keys).distinct()
    near_misses = []
    for threshold in FALLBACK_THRESHOLDS if matcher.is_crowded else ():
        pending = checkpoint(pending.join(lookup(resolved), source_keys, "left_anti"))
        top_candidates = checkpoint(
            get_top_candidates(_with_min_score(pending, threshold))
        )
        resolved = top_candidates.where(f"place = {top_n}").select(*source_keys)
        near_misses.append(top_candidates.join(resolved, source_keys, "left_semi"))
    remaining = get_top_candidates(
        _with_min_score(pending.join(lookup(resolved), source_keys, "left_anti"), 0)
    )
    return union_all([*near_misses, remaining]).selectExpr(
        *source_keys, "place AS miss_rank", "tgt_id", "match_score"
    )


def find_redundant_rules(matches: Matches) -> DataFrame:
    """Return rule pairs with overlapping matches. ``covered`` means the other rule has all of the first rule's matches.

    Matches produced by the same set of rules are pre-aggregated by a fingerprint of that set,
    so duplicate rules are joined once rather than once per match.
    """
    rule_matches = checkpoint(
        deduplicate_rows(matches.all_pairs().select("rule_id", "src_id", "tgt_id"))
    )
    shared_matches = (
        rule_matches.groupBy("src_id", "tgt_id")
        .agg(
            F.expr("count(*) AS makers"),
            F.expr(f"{set_digest('rule_id')} AS fingerprint"),
        )
        .where("makers > 1")
    )
    overlap_counts = checkpoint(
        rule_matches.join(prepare_for_skew_join(shared_matches), ["src_id", "tgt_id"])
        .groupBy("makers", "fingerprint", "rule_id")
        .count()
    )
    other_rules = overlap_counts.selectExpr(
        "makers", "fingerprint", "rule_id AS other_rule_id"
    )
    return (
        tiled_join(overlap_counts, other_rules, ["makers", "fingerprint"])
        .where("rule_id != other_rule_id")
        .groupBy("rule_id", "other_rule_id")
        .agg(F.expr("sum(count) AS shared_count"))
        .join(
            prepare_for_skew_join(
                rule_matches.groupBy("rule_id").agg(F.expr("count(*) AS finding_count"))
            ),
            "rule_id",
        )
        .selectExpr(
            "rule_id",
            "other_rule_id",
            "finding_count",
            "shared_count",
            "finding_count = shared_count AS covered",
        )
    )


def compute_score_quantiles(
    matches: Matches, percentiles: Sequence[int] = (5, 25, 50, 75, 95)
) -> DataFrame:
    """Estimate match score percentiles per rule file, using mergeable sketches with a rank error of at most 0.1%."""
    fractions = ", ".join(f"{percentile}D / 100" for percentile in percentiles)
    return (
        matches.without_repeats()
        .all_pairs()
        .join(matches.rules.select("rule_id", "file_name").joinable, "rule_id")
        .groupBy("file_name", "kind")
        .agg(
            F.expr("count(*) AS pair_count"),
            F.expr(
                f"approx_percentile(match_score, array({fractions}), 1000) AS scores"
            ),
        )
        .selectExpr(
            "*", f"posexplode(array({', '.join(map(str, percentiles))})) AS (at, pct)"
        )
        .selectExpr("file_name", "kind", "pct", "pair_count", "scores[at] AS score")
    )
