"""Threshold tuning and abbreviation mining from steward reviews of proposed matches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lineweave.functions.similarity import name_similarity
from lineweave.functions.text import words
from lineweave.runtime.parallel import prepare_for_skew_join, repartition_if_few_files


def score_reviews(reviews: DataFrame) -> DataFrame:
    """Add the name similarity ``score`` of each proposed match, or null if either name is null."""
    return repartition_if_few_files(reviews, "review_id").withColumn(
        "score", name_similarity("src_name", "tgt_name")
    )


def find_best_thresholds(reviews: DataFrame) -> DataFrame:
    """Find the integer percentage threshold that maximizes F1 per association, choosing the highest on a tie.

    Reviews are first aggregated into a histogram of at most 101 score bins.
    """
    labelled_reviews = reviews.where(
        "src_name IS NOT NULL AND tgt_name IS NOT NULL AND accepted IS NOT NULL"
    )
    return (
        score_reviews(labelled_reviews)
        .groupBy("association", "accepted", F.expr("floor(score * 100 + 1e-9) AS band"))
        .count()
        .selectExpr("*", "explode(sequence(0, 100)) AS threshold_pct")
        .groupBy("association", "threshold_pct")
        .agg(
            F.expr(
                "sum(IF(accepted AND band >= threshold_pct, count, 0)) AS true_positives"
            ),
            F.expr(
                "sum(IF(NOT accepted AND band >= threshold_pct, count, 0)) AS false_positives"
            ),
            F.expr(
                "sum(IF(accepted AND band < threshold_pct, count, 0)) AS false_negatives"
            ),
        )
        .where("true_positives + false_negatives > 0")
        .selectExpr(
            "*",
            "2 * true_positives / (2 * true_positives + false_positives + false_negatives) AS f1",
        )
        .groupBy("association")
        .agg(F.expr("max_by(struct(*), struct(f1, threshold_pct)) AS best"))
        .selectExpr("best.*")
    )


def mine_abbreviations(reviews: DataFrame) -> DataFrame:
    """Count position-aligned word substitutions in accepted name pairs with the same word count."""
    pair_counts = (
        reviews.where("accepted")
        .selectExpr(
            f"{words('src_name')} AS src_word", f"{words('tgt_name')} AS tgt_word"
        )
        .selectExpr(
            "inline(IF(size(src_word) = size(tgt_word), arrays_zip(src_word, tgt_word), NULL))"
        )
        .groupBy("src_word", "tgt_word")
        .agg(F.expr("count(*) AS support"))
    )
    totals = pair_counts.groupBy("src_word").agg(F.expr("sum(support) AS total"))
    return (
        pair_counts.where("src_word != tgt_word")
        .join(prepare_for_skew_join(totals), "src_word")
        .selectExpr("src_word", "tgt_word", "support", "support / total AS probability")
    )
