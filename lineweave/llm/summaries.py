"""Corpus-wide summaries whose size is bounded regardless of the row count."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lineweave.llm.corpus import BATCH_BYTES, map_batches, map_texts
from lineweave.runtime.checkpoints import SizedFrame, lookup, written

STRIPE_VALUES = 2048
MARK_WORDS = 1 << 20
FILTER_WORDS = 1 << 22

# Three 6-bit fields of a hash select the bits within a Bloom filter word; the higher bits select the word.
_BIT_FIELDS = (0, 6, 12)
_WORD_FIELD = 18


def sum_over_partitions(
    df: DataFrame,
    agg_fn: Callable[[Iterator[pa.RecordBatch]], np.ndarray],
    size: int,
    batch_bytes: int = BATCH_BYTES,
) -> np.ndarray:
    """Apply ``agg_fn`` to each partition's texts and sum the resulting float32 arrays of length ``size``.

    The arrays are split into stripes that are summed across the cluster, so only the final sum is collected.
    """

    def emit_stripes(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        if (first_batch := next(batches, None)) is None:
            return
        stripes = np.split(
            agg_fn(chain([first_batch], batches)),
            range(STRIPE_VALUES, size, STRIPE_VALUES),
        )
        nonzero_indices = [
            index for index, stripe in enumerate(stripes) if stripe.any()
        ]
        for start in range(0, len(nonzero_indices), 256):
            indices = nonzero_indices[start : start + 256]
            yield {
                "stripe": indices,
                "sums": [stripes[index].astype("<f4").tobytes() for index in indices],
            }

    def sum_stripes(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for index, stripe in zip(batch["stripe"].to_pylist(), batch["sums"]):
                sums[index] = sums.get(index, 0) + np.frombuffer(
                    stripe.as_buffer(), "<f4"
                ).astype(np.float64)
        yield {
            "stripe": list(sums),
            "sums": [stripe.astype("<f4").tobytes() for stripe in sums.values()],
        }

    schema = "stripe int, sums binary"
    total = np.zeros(size, np.float32)
    stripes_df = map_texts(df, emit_stripes, schema, batch_bytes).repartition("stripe")
    for index, stripe in map_batches(stripes_df, sum_stripes, schema).collect():
        total[index * STRIPE_VALUES :][:STRIPE_VALUES] = np.frombuffer(stripe, "<f4")
    return total


def with_partition_offset(df: DataFrame, part_col: str, size_col: str) -> DataFrame:
    """Add ``earlier``, the sum of ``size_col`` over preceding partitions. ``part_col`` identifies a task's output."""
    totals = df.groupBy(part_col).agg(F.expr(f"sum({size_col}) AS total"))
    return df.join(
        lookup(
            totals.selectExpr(
                part_col, f"sum(total) OVER (ORDER BY {part_col}) - total AS earlier"
            )
        ),
        part_col,
    )


@dataclass(frozen=True)
class KeyBitmap:
    """An approximate key set stored as a bitmap of at most ``MARK_WORDS`` rows, so it can always be broadcast.

    Filters wide rows map-side, without a shuffle. There are no false negatives, but the false
    positive rate grows as the bitmap fills, so use it only as a prefilter.
    """

    words: DataFrame
    key: str

    @staticmethod
    def _place(key: str) -> tuple[str, str]:
        return (
            f"pmod(shiftright(xxhash64({key}), 6), {MARK_WORDS}) AS mark_word",
            f"shiftleft(1L, CAST(xxhash64({key}) & 63 AS int)) AS mark_bit",
        )

    @classmethod
    def of(cls, df: DataFrame, key: str) -> KeyBitmap:
        """Build a bitmap from the values of the ``key`` column."""
        words = (
            df.selectExpr(*cls._place(key))
            .groupBy("mark_word")
            .agg(F.expr("bit_or(mark_bit) AS marks"))
        )
        return cls(written(words), key)

    def select(self, df: DataFrame, marked: bool = True) -> DataFrame:
        """Return the rows whose key matches the bitmap, or the non-matching rows if ``marked`` is false."""
        return (
            df.selectExpr("*", *self._place(self.key))
            .join(self.words.hint("broadcast"), "mark_word", "left")
            .where(f"coalesce(marks, 0) & mark_bit {'!=' if marked else '='} 0")
            .select(*df.columns)
        )


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter of at most ``FILTER_WORDS`` words, for testing arrays of well-mixed 64-bit hashes in tasks.

    Like :class:`KeyBitmap`, it has false positives but no false negatives, so use it only as a prefilter.
    """

    words: np.ndarray

    @classmethod
    def of(cls, source: SizedFrame, column: str) -> BloomFilter:
        """Build a filter from ``column``, with a word per value up to the size limit. Only the words are collected."""
        words = np.zeros(min(1 << source.rows.bit_length(), FILTER_WORDS), np.int64)
        mask_expr = " | ".join(
            f"shiftleft(1L, int(shiftright({column}, {shift}) & 63))"
            for shift in _BIT_FIELDS
        )
        word_index = F.expr(
            f"shiftright({column}, {_WORD_FIELD}) & {len(words) - 1} AS word"
        )
        nonzero_words = (
            source.frame.groupBy(word_index)
            .agg(F.expr(f"bit_or({mask_expr}) AS bits"))
            .toArrow()
        )
        words[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
        return cls(words.view(np.uint64))

    def may_hold(self, hashes: np.ndarray) -> np.ndarray:
        """Test each unsigned hash for membership. False means the hash is definitely absent."""
        words = self.words.take(
            (hashes >> _WORD_FIELD & len(self.words) - 1).view(np.int64)
        )
        return np.logical_and.reduce(
            [words >> (hashes >> shift & 63) & 1 for shift in _BIT_FIELDS]
        )
