"""Classify text as toxic or harmless using a sum of log-likelihood ratios.

A word's features are its own hash and the hashes of its character n-grams, so variants of the same insult
share evidence. Features that strongly indicate toxicity are *markers*. A word's weight is the maximum weight of
its markers, and a text's score is the sum of its word weights. The marker selection rule and the decision
threshold are both calibrated by scoring each example with leave-one-out counts.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lineweave.llm.corpus import map_texts
from lineweave.llm.dictionary import (
    DictionaryEncodedWords,
    bounds_to_parent_indices,
    build_translation_table,
)
from lineweave.llm.summaries import sum_over_partitions
from lineweave.llm.words import (
    JOIN_PUNCTUATION,
    SPLIT_PUNCTUATION,
    Hashes,
    sizes_to_offsets,
    hash_words,
)
from lineweave.runtime.checkpoints import (
    lookup,
    materialize_with_metrics,
    materialize_with_size,
    written,
)

NGRAM_BYTE_LENGTHS = (4, 5, 6)
# Minimum toxic-to-harmless likelihood ratio and G statistic for a feature to qualify as a marker.
MIN_LIKELIHOOD_RATIO = 30
MARKER_SIGNIFICANCE = 28
# Maximum expected fraction of harmless documents that contain any marker.
FALSE_POSITIVE_RATE = 0.005
# (significance, false positive rate) limits. A later pair is chosen only if it has fewer leave-one-out errors.
MARKER_RULES = list(
    product((MARKER_SIGNIFICANCE, 20, 14, 10), (math.inf, FALSE_POSITIVE_RATE))
)

_SMOOTHING_COUNT = 0.1
_THRESHOLDS = np.append(np.arange(2047) / 10, math.inf)
_WORD_TABLE = build_translation_table(string.whitespace.encode())
_PREFILTER_MASK = (1 << 18) - 1


def _deduplicate_pairs(
    first: np.ndarray, second: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    pairs = np.sort(first << 32 | second)
    pairs = pairs[np.diff(pairs, prepend=-1) != 0]
    return pairs >> 32, pairs & 0xFFFFFFFF


class _WordFeatures:
    """Batch features: text ``owners[i]`` contains word ``used[i]``, and word ``holders[j]`` has ``features[j]``."""

    def __init__(self, batch: pa.RecordBatch):
        words = DictionaryEncodedWords.of(
            batch["text"].to_pylist(), _WORD_TABLE, SPLIT_PUNCTUATION
        )
        padded = [
            b" %s " % word for word in words.dictionary.to_numpy(zero_copy_only=False)
        ]
        chars = Hashes(
            np.frombuffer(b"".join(padded), np.uint8).astype(np.uint64),
            sizes_to_offsets([*map(len, padded)]),
        )
        feature_groups = [
            hash_words(padded, JOIN_PUNCTUATION),
            *map(chars.grams, NGRAM_BYTE_LENGTHS),
        ]
        self.n_texts = len(batch)
        self.n_words = len(padded)
        self.owners = bounds_to_parent_indices(words.bounds)
        self.used = words.numbers
        self.holders = np.concatenate([group.owners() for group in feature_groups])
        self.features = np.concatenate([group.values for group in feature_groups]).view(
            np.int64
        )

    def uses(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the distinct features, and the text and feature indices of each distinct (text, feature) pair."""
        distinct, feature_idx = np.unique(
            self.features[np.argsort(self.holders, kind="stable")], return_inverse=True
        )
        sizes = np.bincount(self.holders, minlength=self.n_words)
        text_idx, word_idx = _deduplicate_pairs(self.owners, self.used)
        lengths = sizes[word_idx]
        positions = np.repeat(
            sizes_to_offsets(sizes)[word_idx] - sizes_to_offsets(lengths)[:-1], lengths
        ) + np.arange(lengths.sum())
        return distinct, *_deduplicate_pairs(
            np.repeat(text_idx, lengths), feature_idx[positions]
        )

    def scores(
        self, markers: np.ndarray, weight_sets: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield the per-text scores for each row of marker weights. ``markers`` must be sorted."""
        prefilter = np.zeros(_PREFILTER_MASK + 1, bool)
        prefilter[markers & _PREFILTER_MASK] = True
        candidates = np.flatnonzero(prefilter[self.features & _PREFILTER_MASK])
        marker_idx = np.searchsorted(markers, self.features[candidates])
        hits = markers.take(marker_idx, mode="clip") == self.features[candidates]
        for weights in weight_sets:
            word_weights = np.zeros(self.n_words)
            np.maximum.at(
                word_weights, self.holders[candidates[hits]], weights[marker_idx[hits]]
            )
            yield np.bincount(self.owners, word_weights[self.used], self.n_texts)


def _compute_likelihood_ratios(toxic: np.ndarray, harmless: np.ndarray) -> np.ndarray:
    return (
        (toxic + _SMOOTHING_COUNT)
        / toxic.sum()
        / ((harmless + _SMOOTHING_COUNT) / harmless.sum())
    )


def select_toxic_markers(
    toxic: np.ndarray,
    harmless: np.ndarray,
    n_harmless_docs: int,
    min_significance: float = MARKER_SIGNIFICANCE,
    false_positive_rate: float = FALSE_POSITIVE_RATE,
) -> np.ndarray:
    """Return a mask of the features selected as markers, given their document frequencies in each class.

    Candidates are added by descending likelihood ratio until ``false_positive_rate`` is reached. This prevents even
    thousands of near-duplicates of one toxic text from making its common words flag harmless documents.
    """
    markers = np.zeros(len(toxic), bool)
    if not toxic.any() or not harmless.any():
        return markers
    toxic_idx = np.flatnonzero(toxic)
    observed = np.stack([toxic[toxic_idx], harmless[toxic_idx]])
    totals = np.array([[toxic.sum()], [harmless.sum()]])
    expected = observed.sum(0) * totals / totals.sum()
    g_statistic = 2 * (observed * np.log(np.maximum(observed, 1) / expected)).sum(0)
    ratio = _compute_likelihood_ratios(toxic, harmless)[toxic_idx]
    candidates = np.flatnonzero(
        (ratio >= MIN_LIKELIHOOD_RATIO) & (g_statistic >= min_significance)
    )
    ranked = toxic_idx[candidates[np.argsort(-ratio[candidates], kind="stable")]]
    markers[
        ranked[
            np.cumsum(harmless[ranked] + _SMOOTHING_COUNT)
            <= false_positive_rate * n_harmless_docs
        ]
    ] = True
    return markers


def _compute_marker_weights(
    toxic: np.ndarray, harmless: np.ndarray, totals: dict, n_harmless_docs: int
) -> np.ndarray:
    """Return feature weights for each of ``MARKER_RULES``: the log-likelihood ratio for markers, otherwise 0."""
    toxic = np.append(toxic, totals["toxic"] - toxic.sum())
    harmless = np.append(harmless, totals["harmless"] - harmless.sum())
    markers = np.array(
        [
            select_toxic_markers(toxic, harmless, n_harmless_docs, *rule)
            for rule in MARKER_RULES
        ]
    )
    return np.where(markers, np.log(_compute_likelihood_ratios(toxic, harmless)), 0)[
        :, :-1
    ].astype(np.float32)


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        features, text_idx, feature_idx = _WordFeatures(batch).uses()
        sample_weights = batch["share"].to_numpy()
        labels = batch["toxic"].to_numpy()
        yield {
            "feature": features,
            "toxic": np.bincount(feature_idx, (sample_weights * labels)[text_idx]),
            "harmless": np.bincount(
                feature_idx, (sample_weights * (1 - labels))[text_idx]
            ),
        }


def _weight_duplicate_examples(examples: DataFrame) -> tuple[DataFrame, int]:
    """Return rows of ``text``, ``toxic`` and ``share`` (sums to 1 per distinct text), and the harmless text count."""
    hashed_df = examples.selectExpr("*", "xxhash64(text) AS text_hash")
    canonical_df = lookup(
        hashed_df.groupBy("text_hash", "doc_id")
        .agg(F.expr("max(toxic) AS toxic"), F.expr("1 / count(*) AS share"))
        .groupBy("text_hash")
        .agg(
            F.expr("max(toxic) AS toxic"),
            F.expr("min(doc_id) AS doc_id"),
            F.expr("min_by(share, doc_id) AS share"),
        )
    )
    weighted_df = (
        hashed_df.drop("toxic")
        .join(canonical_df, ["text_hash", "doc_id"])
        .select("text", "toxic", "share")
    )
    return weighted_df, canonical_df.where("toxic = 0").count()


@dataclass(frozen=True)
class ToxicityModel:
    """The sorted hashes of the ``markers``, their ``weights``, and the score above which a text is toxic."""

    markers: np.ndarray
    weights: np.ndarray
    threshold: float

    def flags(self, batch: pa.RecordBatch) -> np.ndarray:
        """Return whether each ``text`` in a batch is classified as toxic."""
        return (
            next(_WordFeatures(batch).scores(self.markers, self.weights[None]))
            > self.threshold
        )


def _calibrate(
    examples: DataFrame, features: np.ndarray, leave_one_out_weights: np.ndarray
) -> tuple[int, float]:
    """Return the first rule and lowest threshold with the fewest errors, given weights indexed by label and rule."""
    broadcast = examples.sparkSession.sparkContext.broadcast(
        (features, leave_one_out_weights)
    )
    shape = (2, len(MARKER_RULES), len(_THRESHOLDS))

    def build_histograms(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        (markers, weight_sets), counts = broadcast.value, np.zeros(shape)
        for batch in batches:
            labels = batch["toxic"].to_numpy()
            for label in np.unique(labels):
                subset = batch.filter(pa.array(labels == label))
                for histogram, scores in zip(
                    counts[label],
                    _WordFeatures(subset).scores(markers, weight_sets[label]),
                ):
                    np.add.at(
                        histogram,
                        np.searchsorted(_THRESHOLDS, scores),
                        subset["share"].to_numpy(),
                    )
        return counts.ravel()

    harmless, toxic = (
        sum_over_partitions(examples, build_histograms, math.prod(shape))
        .reshape(shape)
        .round()
        .cumsum(2)
    )
    broadcast.unpersist()
    errors = toxic + harmless[:, -1:] - harmless
    rule_idx, threshold_idx = np.unravel_index(errors.argmin(), errors.shape)
    return int(rule_idx), float(_THRESHOLDS[threshold_idx])


def learn_toxicity(examples: DataFrame) -> ToxicityModel | None:
    """Train a model on ``doc_id``, ``text`` and ``toxic`` (0 or 1). Return ``None`` if no markers are found.

    Duplicate texts count once, as toxic if any copy is. Features are counted exactly, and only those that
    occur in multiple toxic texts and can reach ``MIN_LIKELIHOOD_RATIO`` are collected. Their size is checked
    first, and ``ValueError`` is raised if there are too many to broadcast.
    """
    examples, n_harmless_docs = _weight_duplicate_examples(examples)
    counts, totals = materialize_with_metrics(
        map_texts(
            examples, _count_features, "feature bigint, toxic double, harmless double"
        )
        .groupBy("feature")
        .agg(
            F.expr("rint(sum(toxic)) AS toxic"),
            F.expr("rint(sum(harmless)) AS harmless"),
        ),
        lambda df: written(df.where("toxic > 1")),
        toxic="sum(toxic)",
        harmless="sum(harmless)",
    )
    if not all(totals.values()):
        return None
    odds = MIN_LIKELIHOOD_RATIO * totals["toxic"] / totals["harmless"]
    candidates = counts.where(
        f"toxic + {_SMOOTHING_COUNT} >= {odds}D * (greatest(harmless - 1, 0) + {_SMOOTHING_COUNT})"
    )
    if not materialize_with_size(candidates).is_small:
        raise ValueError(
            "the examples give too many candidate markers of toxic text; learn from fewer of them"
        )
    features, toxic, harmless = (
        column.to_numpy() for column in candidates.toArrow().sort_by("feature").columns
    )
    # Feature counts over all examples, with one harmless example left out, and with one toxic example left out.
    variants = (
        (toxic, harmless),
        (toxic, np.maximum(harmless - 1, 0)),
        (toxic - 1, harmless),
    )
    weights = np.array(
        [
            _compute_marker_weights(*variant, totals, n_harmless_docs)
            for variant in variants
        ]
    )
    if not weights[0].any():
        return None
    has_weight = weights.any((0, 1))
    rule_idx, threshold = _calibrate(
        examples, features[has_weight], weights[1:, :, has_weight]
    )
    selected = np.flatnonzero(weights[0, rule_idx])
    return (
        ToxicityModel(features[selected], weights[0, rule_idx, selected], threshold)
        if len(selected)
        else None
    )
