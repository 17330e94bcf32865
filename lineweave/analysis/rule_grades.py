"""Evaluate rules against data stewards' verdicts on proposed matches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lineweave.model import DATASET_FLOW, ELEMENT_FLOW
from lineweave.operators.catalog import explode_scopes
from lineweave.operators.lineage import ASSOCIATION_EXPR
from lineweave.operators.matching import Matches
from lineweave.runtime.checkpoints import SizedFrame, materialize_with_size
from lineweave.runtime.parallel import deduplicate_rows, prepare_for_skew_join

_MATCH_KEYS = ["association", "src_path", "tgt_path"]
_SCOPE_KEYS = ["src_resource", "tgt_resource"]
_VERDICT_CONDITIONS = {
    "confirmed": "accepted",
    "refuted": "NOT accepted",
    "unreviewed": "accepted IS NULL",
}


def _get_latest_verdicts(reviews: DataFrame) -> DataFrame:
    complete_reviews = reviews.dropna(subset=[*_MATCH_KEYS, "accepted"])
    return complete_reviews.groupBy(*_MATCH_KEYS).agg(
        F.expr("max_by(accepted, struct(reviewed_at, review_id)) AS accepted")
    )


def _count_accepted_by_scope_pair(verdicts: DataFrame, rules: SizedFrame) -> DataFrame:
    """Count accepted matches (``findable``) per association and scope pair, limited to scopes used by rules."""
    accepted = verdicts.where("accepted")
    for scope_column, path_column in zip(_SCOPE_KEYS, ("src_path", "tgt_path")):
        accepted = (
            explode_scopes(accepted.withColumn("path", F.col(path_column)))
            .join(
                rules.keys(f"xxhash64({scope_column}) AS used"),
                F.expr("xxhash64(scope) = used"),
                "left_semi",
            )
            .withColumnRenamed("scope", scope_column)
        )
    return accepted.groupBy("association", *_SCOPE_KEYS).agg(
        F.expr("count(*) AS findable")
    )


def evaluate_rules(matches: Matches, reviews: DataFrame) -> DataFrame:
    """Compute match counts by latest verdict, false negatives, precision and recall per valid rule and association.

    False negatives (``missed``) are accepted matches between a rule's two scopes that the rule does not produce.
    """
    rules = matches.rules.where("valid")
    verdicts = materialize_with_size(_get_latest_verdicts(reviews))
    verdict_counts = (
        deduplicate_rows(
            matches.all_pairs().selectExpr(
                "rule_id", f"{ASSOCIATION_EXPR} AS association", "src_path", "tgt_path"
            )
        )
        .join(verdicts.joinable, _MATCH_KEYS, "left")
        .groupBy("rule_id", "association")
        .agg(
            *(
                F.expr(f"count_if({condition}) AS {name}")
                for name, condition in _VERDICT_CONDITIONS.items()
            )
        )
    )
    return (
        rules.frame.selectExpr(
            "rule_id",
            *_SCOPE_KEYS,
            f"explode(array{DATASET_FLOW, ELEMENT_FLOW}) AS association",
        )
        .join(verdict_counts, ["rule_id", "association"], "left")
        .join(
            prepare_for_skew_join(_count_accepted_by_scope_pair(verdicts.frame, rules)),
            ["association", *_SCOPE_KEYS],
            "left",
        )
        .fillna(0, [*_VERDICT_CONDITIONS, "findable"])
        .selectExpr(
            "rule_id",
            "association",
            *_VERDICT_CONDITIONS,
            "findable - confirmed AS missed",
            "try_divide(confirmed, confirmed + refuted) AS match_precision",
            "try_divide(confirmed, findable) AS match_recall",
        )
    )
