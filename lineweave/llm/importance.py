"""Quality selection by importance resampling (Xie et al., "Data Selection for Language Models", 2023).

One bag-of-hashed-n-grams model is fitted to the target corpus and one to the raw corpus. A document's
importance weight is the ratio of its likelihoods under the two. Adding Gumbel noise to the log weights
and taking the top k samples k documents, without replacement, in proportion to their weights.

A few abusive words have little effect on a log ratio summed over an otherwise fluent text. Toxic documents
are therefore detected by a separate model, in :mod:`lineweave.llm.toxicity`, and excluded from sampling.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lineweave.llm.corpus import (
    ROW_KEY,
    broadcast_object,
    join_on_row_key,
    map_texts,
    get_row_keys,
    texts,
)
from lineweave.llm.summaries import sum_over_partitions, with_partition_offset
from lineweave.llm.toxicity import ToxicityModel, learn_toxicity
from lineweave.llm.words import SPLIT_PUNCTUATION, Hashes, hash_words
from lineweave.runtime.checkpoints import (
    lookup,
    materialize_with_metrics,
    materialize_with_size,
    written,
)
from lineweave.runtime.parallel import run_concurrently

_REPEAT_TOKEN_HASH = np.uint64(1)
# Number of low bits in which monotonically_increasing_id() stores a row's position within its partition.
_POSITION_BITS = 33


def _hash_tokens(batch: pa.RecordBatch) -> Hashes:
    """Hash the lowercased words and punctuation runs of each text.

    A token equal to the previous token is replaced by a sentinel hash, so that repetitive text produces
    similar features regardless of which word is repeated.
    """
    words = hash_words(
        [text.lower() for text in batch["text"].to_pylist()], SPLIT_PUNCTUATION
    )
    is_repeat = (np.diff(words.values) == 0) & (np.diff(words.owners()) == 0)
    words.values[1:][is_repeat] = _REPEAT_TOKEN_HASH
    return words


def _to_buckets(ngrams: Hashes, buckets: int) -> np.ndarray:
    return (ngrams.values % np.uint64(buckets)).view(np.int64)


def _get_ngram_buckets(tokens: Hashes, buckets: int) -> np.ndarray:
    """Return the hash bucket of every unigram and bigram."""
    return np.concatenate(
        [_to_buckets(tokens, buckets), _to_buckets(tokens.grams(2), buckets)]
    )


def _counts(docs: DataFrame, buckets: int) -> np.ndarray:
    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        counts = np.zeros(buckets, np.int64)
        for batch in batches:
            np.add.at(counts, _get_ngram_buckets(_hash_tokens(batch), buckets), 1)
        return counts

    return sum_over_partitions(
        texts(docs).select("text"), count_ngrams, buckets
    ).astype(np.float64)


def _sum_ngram_weights(bucket_weights: np.ndarray, ngrams: Hashes) -> np.ndarray:
    """Sum ``bucket_weights`` over the n-grams of each text."""
    return np.bincount(
        ngrams.owners(),
        bucket_weights[_to_buckets(ngrams, len(bucket_weights))],
        len(ngrams.bounds) - 1,
    ).astype(np.float64)


def compute_importance_weights(
    docs: DataFrame,
    target: DataFrame,
    buckets: int = 1 << 18,
    smoothing: float = 8.0,
    toxicity: ToxicityModel | None = None,
) -> DataFrame:
    """Compute each row's ``log_weight``, the log-likelihood ratio of the ``target`` model to the ``docs`` model.

    Both models count all n-grams in all their documents. Both are mixed with the uniform distribution in the
    same proportion, equivalent to ``smoothing`` target counts per bucket, to limit the influence of rare n-grams.
    The log weight is 0 for texts without words, and for every text if the target is empty.
    A row is marked ``toxic`` if a ``toxicity`` model is provided and flags it.
    """
    target_counts, raw_counts = run_concurrently(
        docs.sparkSession,
        lambda: _counts(target, buckets),
        lambda: _counts(docs, buckets),
    )
    expected_counts = raw_counts * target_counts.sum() / max(raw_counts.sum(), 1)
    log_ratios = docs.sparkSession.sparkContext.broadcast(
        np.log((target_counts + smoothing) / (expected_counts + smoothing))
    )
    broadcast_model = broadcast_object(docs.sparkSession, toxicity)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            tokens = _hash_tokens(batch)
            yield get_row_keys(batch) | {
                "log_weight": _sum_ngram_weights(log_ratios.value, tokens)
                + _sum_ngram_weights(log_ratios.value, tokens.grams(2)),
                "toxic": (
                    broadcast_model.value.flags(batch)
                    if broadcast_model.value
                    else np.zeros(len(batch), bool)
                ),
            }

    return map_texts(
        texts(docs),
        process_batches,
        "doc_id bigint, text_key int, log_weight double, toxic boolean",
    )


def gumbel_top_k(
    weights: DataFrame, keep_fraction: float, seed: int = 0, among: str = "true"
) -> DataFrame:
    """Add ``sample_key`` (``log_weight`` plus Gumbel noise) and mark the top ``keep_fraction`` of rows as ``kept``.

    The sample size is rounded up and the cutoff is exact. The noise depends only on ``doc_id`` and ``seed``, so
    task retries produce the same sample. Rows tied at the cutoff, such as duplicates, are all kept.
    Only rows matching the SQL predicate ``among`` are eligible, and the fraction is relative to those rows.
    """
    if not 0 <= keep_fraction <= 1:
        raise ValueError("the share to keep must lie between 0 and 1")
    uniform_expr = (
        f"(shiftrightunsigned(xxhash64(doc_id, {seed}L), 12) + 0.5D) / {2**52}D"
    )
    keyed, metrics = materialize_with_metrics(
        weights.selectExpr("*", f"log_weight - ln(-ln({uniform_expr})) AS sample_key"),
        written,
        n=f"count_if({among})",
    )
    sample_size = math.ceil(round(keep_fraction * metrics["n"], 6))
    if not sample_size:
        return keyed.withColumn("kept", F.lit(False))
    sort_order = F.desc("sample_key")
    sorted_keys = written(
        keyed.where(among)
        .repartitionByRange(sort_order)
        .sortWithinPartitions(sort_order)
        .selectExpr(
            "sample_key",
            "spark_partition_id() AS slice",
            f"monotonically_increasing_id() % {2**_POSITION_BITS} AS place",
        )
    )
    cutoff_row = (
        with_partition_offset(sorted_keys, "slice", "1")
        .where(f"earlier + place = {sample_size - 1}")
        .first()
    )
    return keyed.withColumn(
        "kept", F.expr(among) & (F.col("sample_key") >= cutoff_row["sample_key"])
    )


def _estimate_keep_fraction(labels: DataFrame, candidates: DataFrame) -> float:
    """Return the good-quality fraction of labelled candidates plus one standard error, or 1 with no good examples."""
    good_fraction, labelled_count, target_count = (
        labels.join(candidates.select("doc_id"), "doc_id", "left_semi")
        .selectExpr("avg(good)", "count(*)", "count_if(good = 1 AND toxic = 0)")
        .first()
    )
    return (
        min(
            good_fraction
            + math.sqrt(good_fraction * (1 - good_fraction) / labelled_count),
            1.0,
        )
        if target_count
        else 1.0
    )


def classify_quality(
    docs: DataFrame,
    labels: DataFrame,
    keep_fraction: float | None = None,
    seed: int = 0,
    max_examples: int = 1_000_000,
) -> DataFrame:
    """Score documents for quality and toxicity, and mark which ones to keep.

    Returns one row per input row: ``doc_id``, ``text_key``, ``log_weight``, ``sample_key``, ``kept`` and ``toxic``.

    ``labels`` has ``doc_id``, ``quality`` and ``toxic`` (0, 1 or null) for a subset of the documents; conflicts
    resolve to the worse label. The target corpus is the good-quality documents that are not labelled toxic.
    If more than ``max_examples`` documents are labelled, about that many are sampled for training, so
    that their labels can be broadcast and no text is shuffled. The raw model is always fitted to all of ``docs``.

    Rows that are labelled toxic or flagged by the trained model are marked ``toxic`` and never kept. For the
    remaining rows, ``keep_fraction`` defaults to the good-quality fraction of those with labels, plus one
    standard error because dropping good text is the costlier error. With no good examples there is no
    basis for selection, so all non-toxic rows are kept. Null and empty texts have log weight 0 and are
    sampled like any other. Duplicate rows tie, so they are all kept or all dropped.
    Texts are never truncated, other columns are ignored, and empty input returns no rows.
    """
    resolved_labels = materialize_with_size(
        labels.groupBy("doc_id")
        .agg(
            F.expr("min(CAST(quality AS int)) AS good"),
            F.expr("coalesce(max(CAST(toxic AS int)), 0) AS toxic"),
        )
        .where("good IS NOT NULL OR toxic = 1")
        .join(docs.select("doc_id"), "doc_id", "left_semi"),
        written,
    )
    sampled_labels = resolved_labels.frame.where(
        f"pmod(xxhash64({seed}L, doc_id), {max(resolved_labels.rows, 1)}) < {max_examples}"
    )
    examples = texts(docs).join(lookup(sampled_labels), "doc_id")
    toxic_labels = resolved_labels.where("toxic = 1").select(
        "doc_id", "true AS reported"
    )
    weights = written(
        compute_importance_weights(
            docs,
            examples.where("good = 1 AND toxic = 0"),
            toxicity=learn_toxicity(examples),
        )
        .join(toxic_labels.joinable, "doc_id", "left")
        .selectExpr(*ROW_KEY, "log_weight", "toxic OR reported IS NOT NULL AS toxic")
    )
    if keep_fraction is None:
        keep_fraction = _estimate_keep_fraction(
            resolved_labels.frame.where("good IS NOT NULL"), weights.where("NOT toxic")
        )
    selection = gumbel_top_k(weights, keep_fraction, seed, among="NOT toxic")
    return selection.select(*ROW_KEY, "log_weight", "sample_key", "kept", "toxic")


def drop_low_quality(
    docs: DataFrame,
    labels: DataFrame,
    keep_fraction: float | None = None,
    seed: int = 0,
) -> DataFrame:
    """Drop the documents rejected by :func:`classify_quality`. Duplicate rows are all kept or all dropped."""
    rejected_keys = (
        classify_quality(docs, labels, keep_fraction, seed)
        .where("NOT kept")
        .select(*ROW_KEY)
        .distinct()
    )
    return join_on_row_key(
        docs, materialize_with_size(rejected_keys, written), "left_anti"
    ).select("document.*")
