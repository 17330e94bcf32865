"""A logistic regression model of the probability that a steward accepts a proposed match."""

from __future__ import annotations

import logging

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import (
    GeneralizedLinearRegression,
    GeneralizedLinearRegressionModel,
)
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lineweave.functions.similarity import name_similarity
from lineweave.functions.text import last_segment, parent_path, normalize_name, words
from lineweave.model import DATASET_FLOW
from lineweave.runtime.checkpoints import materialize_with_metrics
from lineweave.runtime.parallel import run_concurrently, repartition_if_few_files
from lineweave.runtime.store import Store

log = logging.getLogger("lineweave")

# Acceptance rises sharply within a narrow score range, so the slope is allowed to change at each knot.
SCORE_KNOTS = (0.5, 0.65, 0.8, 0.9)
SPLIT_EXPR = "CASE WHEN accepted IS NULL THEN 'pending' WHEN review_id % 5 = 0 THEN 'test' ELSE 'train' END"


def with_features(matches: DataFrame) -> DataFrame:
    """Add ``features`` derived only from the association, names and paths."""
    src_name, tgt_name = (f"coalesce({side}_name, '')" for side in ("src", "tgt"))
    parent_names = (
        normalize_name(last_segment(parent_path(f"coalesce({side}_path, '')")))
        for side in ("src", "tgt")
    )
    is_dataset = f"double(association = '{DATASET_FLOW}')"
    features = [
        is_dataset,
        "name_score",
        "plain_score",
        f"plain_score * {is_dataset}",
        *(f"greatest(plain_score - {knot}D, 0D)" for knot in SCORE_KNOTS),
        f"parent_score * (1 - {is_dataset})",
        "size(array_intersect(src_words, tgt_words)) / greatest(size(src_words), 1)",
        "double(least(size(array_except(src_words, tgt_words)), 3))",
        "double(least(size(array_except(tgt_words, src_words)), 3))",
        "double(size(src_words) = size(tgt_words))",
        "double(size(src_words) > size(tgt_words))",
        f"double({src_name} = '' OR {tgt_name} = '')",
    ]
    return (
        matches.withColumns(
            {
                "name_score": name_similarity(F.expr(src_name), F.expr(tgt_name)),
                "plain_score": name_similarity(
                    F.expr(normalize_name(src_name)), F.expr(normalize_name(tgt_name))
                ),
                "parent_score": name_similarity(*map(F.expr, parent_names)),
            }
        )
        .selectExpr(
            "*", f"{words(src_name)} AS src_words", f"{words(tgt_name)} AS tgt_words"
        )
        .selectExpr(
            *matches.columns, "name_score", f"array({', '.join(features)}) AS features"
        )
    )


def _with_probability(
    model: GeneralizedLinearRegressionModel, features_df: DataFrame
) -> DataFrame:
    terms = "".join(
        f" + {weight!r}D * features[{i}]"
        for i, weight in enumerate(model.coefficients.toArray().tolist())
    )
    return features_df.selectExpr(
        "*", f"1 / (1 + exp(-(double('{model.intercept!r}'){terms}))) AS probability"
    )


def _compute_test_errors(scored_df: DataFrame, train_rate: float) -> DataFrame:
    predictions = {
        "model": "probability",
        "rate_baseline": f"{train_rate!r}D",
        "score_baseline": "baseline",
    }
    mse_exprs = (
        f"avg(pow({prediction} - label, 2)) AS {name}_error"
        for name, prediction in predictions.items()
    )
    return scored_df.where("split = 'test'").selectExpr(
        "count(*) AS test_rows", *mse_exprs
    )


def train_acceptance_model(reviews: DataFrame, output_path: str) -> Store:
    """Train on 80% of the labelled reviews and score every review.

    Commits the ``model`` files, the ``scores`` table and the ``evaluation`` table, which compares the model's
    mean squared error on the held-out 20% with the acceptance rate and name score baselines.
    """
    spark = reviews.sparkSession
    examples, metrics = materialize_with_metrics(
        with_features(repartition_if_few_files(reviews, "review_id")).selectExpr(
            "review_id",
            f"{SPLIT_EXPR} AS split",
            "double(accepted) AS label",
            "IF(src_name IS NULL OR tgt_name IS NULL, 0D, name_score) AS baseline",
            "features",
        ),
        train_rate="avg(IF(split = 'train', label, NULL))",
    )
    store = Store(spark, output_path)
    if metrics["train_rate"] is None:
        log.warning(
            "there are no verdicts to learn from, so every match gets even odds"
        )
        with store.commit() as commit:
            commit.replace(
                "scores",
                examples.selectExpr("review_id", "split", "0.5D AS probability"),
            )
        return store
    estimator = GeneralizedLinearRegression(
        family="binomial", regParam=5e-3, maxIter=10, tol=1e-2
    )
    model = estimator.fit(
        examples.where("split = 'train'").withColumn(
            "features", array_to_vector(F.col("features"))
        )
    )
    scored_df = _with_probability(model, examples)
    with store.commit() as commit:
        evaluation, *_ = run_concurrently(
            spark,
            lambda: commit.replace(
                "evaluation", _compute_test_errors(scored_df, metrics["train_rate"])
            ).first(),
            lambda: commit.replace(
                "scores", scored_df.select("review_id", "split", "probability")
            ),
            lambda: model.save(commit.folder("model")),
        )
    log.info("acceptance model: %s", evaluation.asDict())
    return store


def score_matches(matches: DataFrame, store: Store) -> DataFrame:
    """Add the acceptance ``probability`` to edges or reviews, using the model saved in ``store``."""
    model = GeneralizedLinearRegressionModel.load(store.location("model"))
    return _with_probability(model, with_features(matches)).select(
        *matches.columns, "probability"
    )
