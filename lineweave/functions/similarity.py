"""Name similarity scoring, and cheap bounds that prune most candidate pairs before scoring.

The score is the Ratcliff/Obershelp ratio ``2M / (length a + length b)`` (J. W. Ratcliff and
D. E. Metzener, "Pattern Matching: The Gestalt Approach", 1988), equal to that of ``difflib``.
It is case-sensitive and asymmetric; the source is always the first argument.
"""

from __future__ import annotations

from difflib import SequenceMatcher
from functools import cache

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

# For targets at least this long, difflib's autojunk heuristic stops frequent characters from starting a matching block.
LONG_NAME_LENGTH = 200
PROFILE_COLUMNS = ("size", "once", "twice")
# Name lengths are bucketed into bands for joining; this is the growth factor between consecutive bands.
LENGTH_BAND_RATIO = 1.2


def _count_matching_characters(source: str, target: str) -> int:
    match_count = 0
    stack = [(source, target)]
    while stack:
        a, b = stack.pop()
        start = size = 0
        for end in range(1, len(a) + 1):
            if a[end - size - 1 : end] in b:
                size += 1
                start = end - size
        if size:
            match_count += size
            b_left, _, b_right = b.partition(a[start : start + size])
            if start and b_left:
                stack.append((a[:start], b_left))
            if b_right and start + size < len(a):
                stack.append((a[start + size :], b_right))
    return match_count


def ratio(source: str | None, target: str | None) -> float | None:
    """Return the similarity score of two names, or ``None`` if either is ``None``."""
    if source is None or target is None:
        return None
    if source == target:
        return 1.0
    if len(target) >= LONG_NAME_LENGTH:
        return SequenceMatcher(None, source, target).ratio()
    return (
        2.0 * _count_matching_characters(source, target) / (len(source) + len(target))
    )


def name_similarity(source: Column | str, target: Column | str) -> Column:
    """Score two name columns with an Arrow UDF, computing each distinct pair once per batch."""

    def score(sources: pa.Array, targets: pa.Array) -> pa.Array:
        return pa.array(
            list(map(cache(ratio), sources.to_pylist(), targets.to_pylist())),
            pa.float64(),
        )

    # Mark the UDF nondeterministic so the optimizer does not evaluate it twice when it is both filtered and selected.
    return F.arrow_udf(score, DoubleType()).asNondeterministic()(source, target)


def profile_exprs(name: str) -> list[str]:
    """Build the ``PROFILE_COLUMNS`` expressions: name length and 64-bit masks of all and of repeated characters."""

    def bitmask_expr(chars: str) -> str:
        return f"IF({name} = '', 0L, aggregate({chars}, 0L, (seen, letter) -> seen | shiftleft(1L, ascii(letter))))"

    chars = f"split({name}, '')"
    repeated_chars = f"filter({chars}, (letter, at) -> instr({name}, letter) <= at)"
    return [
        f"length({name}) AS size",
        f"{bitmask_expr(chars)} AS once",
        f"{bitmask_expr(repeated_chars)} AS twice",
    ]


def bigram_hashes(name: str) -> str:
    """Return the distinct hashes of a name's character bigrams, including the start and end boundary bigrams."""
    bigram = f"substr(concat(' ', {name}), at + 1, 2)"
    return f"array_distinct(transform(sequence(0, length({name})), at -> xxhash64({bigram})))"


def score_upper_bound(a: str, b: str) -> str:
    """Compute an upper bound on the score from the ``PROFILE_COLUMNS`` prefixed with ``a`` and ``b``.

    Each bit set for only one name represents a character of that name that cannot be matched.
    Bit collisions only loosen the bound, so there are no false negatives.
    """

    def max_matches_expr(prefix: str, other_prefix: str) -> str:
        return f"{prefix}size - bit_count({prefix}once & ~{other_prefix}once) - bit_count({prefix}twice & ~{other_prefix}twice)"

    return f"IF({a}size + {b}size = 0, 1D, 2D * least({max_matches_expr(a, b)}, {max_matches_expr(b, a)}) / ({a}size + {b}size))"


def passes_subsequence_filter(a: str, b: str, min_score: str) -> str:
    """Build a predicate that is false only if two names share too short a subsequence to reach ``min_score``.

    ``a`` and ``b`` are the column prefixes of the two names. Deleting the unmatched characters of one name and
    inserting those of the other transforms one into the other, so the edit distance of a matching pair is at most
    the number of unmatched characters that the threshold allows.
    """
    max_distance = f"int((1 - least({min_score}, 1)) * ({a}size + {b}size) + 1e-6)"
    return f"""CASE WHEN {min_score} <= 0 OR {a}name = {b}name THEN true
        ELSE {max_distance} >= greatest({a}size, {b}size) OR levenshtein({a}name, {b}name, {max_distance}) >= 0 END"""


def length_band(length: str) -> str:
    """Return the band index for a name length."""
    return f"floor(log({LENGTH_BAND_RATIO}D, greatest({length}, 1)))"


def candidate_length_bands(length: str, min_score: str) -> str:
    """Return the length bands that can reach a positive ``min_score``, as score <= 2 * shorter length / total length."""
    max_length_ratio = f"least(2 / {min_score} - 1 + 1e-9, 4e9)"
    return f"sequence({length_band(f'{length} / {max_length_ratio}')}, {length_band(f'{length} * {max_length_ratio}')})"


def segment_count(length: str, min_score: str) -> str:
    """Return how many segments to split a name into so that any name reaching ``min_score`` contains one intact.

    By the pigeonhole principle: at threshold ``t``, at most ``2 * length * (1 - t) / t`` characters
    of the two names are unmatched, and each of them breaks at most one segment.
    """
    threshold = f"least(greatest({min_score}, 0.1D), 1D)"
    return (
        f"CAST(floor(2 * {length} * (1 - {threshold}) / {threshold} + 1e-6) + 1 AS int)"
    )
