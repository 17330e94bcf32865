"""Score documents with a context-mixing language model and an add-one smoothed unigram baseline.

Both models use the same tokenization: split on ASCII whitespace, lowercase A-Z, and append an end-of-text
token. The mixer consumes the tokens as bytes, with a space after each word, so it needs no vocabulary.
"""

from __future__ import annotations

import math
import re
import string
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lineweave.llm.context_mixing import END_OF_TEXT, ContextMixer, MixerConfig
from lineweave.llm.corpus import map_batches, map_texts, texts
from lineweave.llm.dictionary import build_translation_table
from lineweave.llm.summaries import sum_over_partitions
from lineweave.llm.words import sizes_to_offsets
from lineweave.runtime.checkpoints import written

MODEL_BATCH_BYTES = 4 << 20
# Target text size per learner (training partition). A small corpus still gets one per batch, up to FEW_LEARNERS.
BYTES_PER_LEARNER = 48 << 20
FEW_LEARNERS = 8
LESSON_BYTES = 8 << 20
# Size limit for broadcasting the most frequent tokens. All other tokens are looked up with a join.
FREQUENT_BYTES = 8 << 20

_ENTRY_BYTES = 16
_WORD_TRANSLATION = build_translation_table(string.whitespace.encode())
_REPEATED_SPACES = re.compile(b"   *")


def _to_byte_streams(batch: pa.RecordBatch) -> list[bytes]:
    """Normalize each text to words followed by a single space each, and append ``END_OF_TEXT``."""
    normalized = (
        (text + b" ").translate(_WORD_TRANSLATION).lstrip()
        for text in batch["text"].to_pylist()
    )
    return [_REPEATED_SPACES.sub(b" ", text) + END_OF_TEXT for text in normalized]


def _iter_training_batches(
    batches: Iterator[pa.RecordBatch], target_bytes: int
) -> Iterator[list[bytes]]:
    """Yield training batches of about ``target_bytes``, independent of the input batch boundaries."""
    training_batch, batch_bytes = [], 0
    for stream in (stream for batch in batches for stream in _to_byte_streams(batch)):
        if batch_bytes >= target_bytes:
            yield training_batch
            training_batch, batch_bytes = [], 0
        training_batch.append(stream)
        batch_bytes += len(stream)
    yield training_batch


def _count_bytes(token_counts: DataFrame) -> tuple[int, ...]:
    """Count each byte value over all token occurrences, including one trailing space per token."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        totals = np.zeros(256, np.int64)
        for batch in batches:
            token_bytes = np.frombuffer(
                b" ".join([*batch["token"].to_numpy(zero_copy_only=False), b""]),
                np.uint8,
            )
            lengths = pc.binary_length(batch["token"]).to_numpy() + 1
            np.add.at(totals, token_bytes, np.repeat(batch["seen"].to_numpy(), lengths))
        yield {"byte": np.arange(256), "seen": totals}

    byte_counts = dict(
        map_batches(token_counts, count_partition, "byte bigint, seen bigint")
        .groupBy("byte")
        .sum("seen")
        .collect()
    )
    return tuple(byte_counts.get(byte, 0) for byte in range(256))


def _tokenize(streams: list[bytes]) -> pa.ListArray:
    return pc.split_pattern(pa.array(streams, pa.binary()), b" ")


@dataclass(frozen=True)
class Vocabulary:
    """Exact training token counts, with ``frequent`` tokens in memory and ``rare`` tokens in a DataFrame."""

    frequent: pa.Table
    rare: DataFrame
    byte_counts: tuple[int, ...]
    tokens: int
    distinct: int

    @classmethod
    def count(cls, training_texts: DataFrame) -> Vocabulary:
        """Count the tokens in the training texts, pre-aggregating each batch before the shuffle."""

        def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
            for batch in batches:
                yield dict(
                    zip(
                        ("token", "seen"),
                        pc.value_counts(
                            _tokenize(_to_byte_streams(batch)).flatten()
                        ).flatten(),
                    )
                )

        partial_counts = map_texts(
            training_texts, count_tokens, "token binary, seen bigint", LESSON_BYTES
        )
        counts = written(
            partial_counts.groupBy("token").agg(F.expr("sum(seen) AS seen"))
        )
        buckets = (
            counts.groupBy(F.expr("floor(4 * log2(seen))"))
            .agg(
                F.expr("min(seen) AS least"),
                F.expr("sum(seen) AS tokens"),
                F.expr("count(*) AS entries"),
                F.expr(f"sum(length(token) + {_ENTRY_BYTES}) AS bytes"),
            )
            .collect()
        )
        thresholds = [
            a.least
            for a in buckets
            if sum(b.bytes for b in buckets if b.least >= a.least) <= FREQUENT_BYTES
        ]
        is_frequent = F.col("seen") >= min(thresholds) if thresholds else F.lit(False)
        totals = (
            sum(bucket[name] for bucket in buckets) for name in ("tokens", "entries")
        )
        frequent = counts.where(is_frequent).toArrow().combine_chunks()
        return cls(frequent, counts.where(~is_frequent), _count_bytes(counts), *totals)


@dataclass(frozen=True)
class LanguageModel:
    """A context mixer and a vocabulary, both trained on the full corpus without sampling."""

    shape: MixerConfig
    mixer_values: np.ndarray
    vocabulary: Vocabulary

    @classmethod
    def train(
        cls, docs: DataFrame, config: MixerConfig = MixerConfig()
    ) -> LanguageModel:
        """Train on all rows, including duplicates. With empty input, every bit has probability 0.5.

        Rows are partitioned and sorted by a hash of their id and text, so the model depends only
        on the corpus, not on its file layout, its input partitioning or the cluster.
        """
        vocabulary = Vocabulary.count(texts(docs).select("text"))
        config, corpus_bytes = replace(config, byte_counts=vocabulary.byte_counts), sum(
            vocabulary.byte_counts
        )
        num_partitions = (
            max(
                corpus_bytes // BYTES_PER_LEARNER,
                min(corpus_bytes // MODEL_BATCH_BYTES, FEW_LEARNERS - 1),
            )
            + 1
        )
        row_hash = F.xxhash64("doc_id", "text_key")
        partitioned = texts(docs).repartitionById(
            num_partitions, F.pmod(row_hash, F.lit(num_partitions)).cast("int")
        )

        def train_partition(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
            mixer = ContextMixer(config)
            for training_batch in _iter_training_batches(batches, LESSON_BYTES):
                mixer.learn(training_batch)
            return mixer.contribution()

        sorted_texts = partitioned.sortWithinPartitions(row_hash).select("text")
        return cls(
            config,
            sum_over_partitions(sorted_texts, train_partition, config.size),
            vocabulary,
        )

    def _first_pass(self, docs: DataFrame) -> DataFrame:
        """Score each row with the broadcast models, listing tokens outside the frequent set in ``other_tokens``."""
        config = self.shape
        broadcast_model = docs.sparkSession.sparkContext.broadcast(
            (self.mixer_values, self.vocabulary.frequent)
        )

        def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
            mixer_values, frequent = broadcast_model.value
            mixer = ContextMixer(config, mixer_values)
            log_counts = np.append(np.log10(frequent["seen"].to_numpy() + 1), 0)
            for batch in batches:
                streams = _to_byte_streams(batch)
                tokens = _tokenize(streams)
                offsets = tokens.offsets.to_numpy()
                vocab_indices = (
                    pc.index_in(tokens.flatten(), frequent["token"])
                    .fill_null(-1)
                    .to_numpy()
                )
                is_unmatched = vocab_indices < 0
                yield {
                    "doc_id": batch["doc_id"],
                    "n_tokens": np.diff(offsets),
                    "n_bytes": [len(stream) for stream in streams],
                    "bits": mixer.bits(streams),
                    "gain": np.add.reduceat(log_counts[vocab_indices], offsets[:-1]),
                    "other_tokens": pa.ListArray.from_arrays(
                        sizes_to_offsets(is_unmatched)[offsets],
                        tokens.flatten().filter(is_unmatched),
                    ),
                }

        schema = "doc_id bigint, n_tokens bigint, n_bytes bigint, bits double, gain double, other_tokens array<binary>"
        return map_texts(
            texts(docs).drop("text_key"), score_partition, schema, MODEL_BATCH_BYTES
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Score every input row, including duplicates. A null or empty text has only the end-of-text token.

        Returns ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training), the log10 probabilities
        ``base_score`` (unigram baseline) and ``score`` (mixer), and the mixer's ``bits_per_byte``.
        Texts are never truncated, other columns are ignored, and empty input returns no rows.
        """
        partial_scores = written(
            self._first_pass(docs).selectExpr(
                "*",
                "size(other_tokens) AS n_other",
                "monotonically_increasing_id() AS row",
            )
        )
        rare_scores = (
            partial_scores.selectExpr("row", "explode(other_tokens) AS token")
            .join(self.vocabulary.rare.hint("merge"), "token")
            .groupBy("row")
            .agg(
                F.expr("count(*) AS n_rare"),
                F.expr("sum(log10(seen + 1)) AS rare_gain"),
            )
        )
        log_normalizer = math.log10(
            self.vocabulary.tokens + self.vocabulary.distinct + 1
        )
        return partial_scores.join(rare_scores, "row", "left").selectExpr(
            "doc_id",
            "n_tokens",
            "n_tokens - n_other + coalesce(n_rare, 0) AS n_known",
            f"gain + coalesce(rare_gain, 0) - n_tokens * {log_normalizer}D AS base_score",
            "-bits * log10(2) AS score",
            "bits / n_bytes AS bits_per_byte",
        )
