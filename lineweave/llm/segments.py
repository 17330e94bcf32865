"""Task-level routines for the Jaccard join: segment signatures of shingle sets and exact verification within a tile."""

from __future__ import annotations

import string
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from fractions import Fraction

import numpy as np

from lineweave.llm.dictionary import (
    DictionaryEncodedWords,
    bounds_to_parent_indices,
    build_translation_table,
)
from lineweave.llm.words import sizes_to_offsets, mix64

# Minimum ratio between the upper limits of consecutive set-size bands.
SIZE_BAND_RATIO = Fraction(3, 2)

_WORD_TRANSLATION = build_translation_table(string.whitespace.encode())
_MAX_SET_SIZE = 1 << 31


def _shingle_words(
    words: DictionaryEncodedWords, length: int
) -> tuple[Iterator[np.ndarray], np.ndarray]:
    """Return the word ids of all shingles, one array per word position, and each text's shingle offsets.

    A text with too few words yields one shingle, padded with the first id past the end of the dictionary.
    """
    counts = np.diff(words.bounds)
    offsets = sizes_to_offsets(np.maximum(counts - length + 1, counts > 0))
    padded = np.insert(
        words.numbers, np.repeat(words.bounds[1:], length - 1), len(words.dictionary)
    )
    shifts = words.bounds[:-1] + (length - 1) * np.arange(len(counts)) - offsets[:-1]
    starts = np.arange(offsets[-1]) + np.repeat(shifts, np.diff(offsets))
    return (padded[i:].take(starts) for i in range(length)), offsets


def _distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])


def hash_shingle_sets(texts: Sequence[bytes], shingle_words: int) -> list[np.ndarray]:
    """Return the 64-bit hashes of each text's distinct shingles in ascending order."""
    words = DictionaryEncodedWords.of(texts, _WORD_TRANSLATION)
    columns, offsets = _shingle_words(words, shingle_words)
    word_hashes, shingles = np.append(words.hashes(), np.uint64(1)), np.zeros(
        offsets[-1], np.uint64
    )
    for column in columns:
        shingles = mix64(shingles + word_hashes.take(column))
    return [
        _distinct(text_shingles) for text_shingles in np.split(shingles, offsets[1:-1])
    ]


def encode_shingle_sets(texts: Sequence[bytes], shingle_words: int) -> list[np.ndarray]:
    """Encode each text's distinct shingles as compact, collision-free integer ids."""
    words = DictionaryEncodedWords.of(texts, _WORD_TRANSLATION)
    columns, offsets = _shingle_words(words, shingle_words)
    shingles = next(columns).astype(np.int64)
    for column in columns:
        shingles = np.unique(
            shingles * (len(words.dictionary) + 1) + column, return_inverse=True
        )[1]
    return [
        _distinct(text_shingles) for text_shingles in np.split(shingles, offsets[1:-1])
    ]


class Partitioning:
    """Partitions the shingle hash range into segments for each set-size band.

    Two similar sets are compared in the smaller set's band, where the segment count exceeds the maximum size of
    their symmetric difference. Bands are wide enough that a set needs only its own band and at most the one below.
    """

    def __init__(self, threshold: Fraction):
        self.shared, self.whole = threshold.as_integer_ratio()
        self._limits = [1]
        while self._limits[-1] < _MAX_SET_SIZE:
            self._limits.append(
                int(self._limits[-1] * max(SIZE_BAND_RATIO, 1 / threshold)) + 1
            )

    def differences(self, size: int) -> int:
        """Return the maximum number of shingles by which a set of this size can differ from a similar set."""
        return size * (self.whole - self.shared) // self.shared

    def bands(self, size: int) -> list[tuple[int, int]]:
        """Return ``(band, segment_count)`` for each band where a set of this size may match, its own band first."""
        own_band, min_band = (
            bisect_left(self._limits, n)
            for n in (size, -(-size * self.shared // self.whole))
        )
        return [
            (band, self.differences(self._limits[band]) + 1)
            for band in range(own_band, min_band - 1, -1)
        ]

    def signatures(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return a set's segment signatures, concatenated by band, and each shingle's segment index per band.

        A signature is a sum of shingle hashes, so a one-deletion neighbour's signature is obtained by subtraction.
        """
        bands = self.bands(len(hashes))
        labels = [
            np.arange(count, dtype=np.uint64) + (band + 1 << 40)
            for band, count in bands
        ]
        signatures = mix64(np.concatenate(labels))
        offsets = (0, bands[0][1])
        segments = np.array(
            [
                ((hashes >> 36) * count >> 28) + offset
                for (_, count), offset in zip(bands, offsets)
            ]
        )
        for band_segments in segments.view(np.int64):
            np.add.at(signatures, band_segments, hashes)
        return signatures, segments.view(np.int64)


def _expand_ranges(
    starts: np.ndarray, stops: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated indices of the given ranges and each range's offsets into them."""
    offsets = sizes_to_offsets(stops - starts)
    return (
        np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], stops - starts),
        offsets,
    )


class _JaccardVerifier:
    """Computes exact Jaccard similarities between the texts in a tile.

    Each set is stored as its symmetric difference with the shingles found in a majority of the texts. This
    preserves distances and reduces near duplicates to small deltas.
    """

    def __init__(self, texts: Sequence[bytes], shingle_words: int, threshold: Fraction):
        sets = encode_shingle_sets(texts, shingle_words)
        doc_freqs = np.bincount(np.concatenate(sets))
        majority_shingles = np.flatnonzero(2 * doc_freqs > len(sets))
        deltas = [
            np.setxor1d(shingles, majority_shingles, assume_unique=True)
            for shingles in sets
        ]
        self._threshold = threshold
        self._sizes = np.array([len(shingles) for shingles in sets])
        self._edits = np.concatenate(deltas)
        self._bounds = sizes_to_offsets([len(delta) for delta in deltas])
        self._marked = np.zeros(len(doc_freqs), bool)

    def similar(
        self, text_index: int, candidates: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the ``candidates`` that meet the threshold for the given text, with intersection and union sizes."""
        delta = self._edits[self._bounds[text_index] : self._bounds[text_index + 1]]
        indices, offsets = _expand_ranges(
            self._bounds[candidates], self._bounds[candidates + 1]
        )
        self._marked[delta] = True
        delta_overlap = np.diff(
            sizes_to_offsets(self._marked[self._edits[indices]])[offsets]
        )
        self._marked[delta] = False
        distance = len(delta) + np.diff(offsets) - 2 * delta_overlap
        overlap = (self._sizes[text_index] + self._sizes[candidates] - distance) // 2
        is_similar = (
            overlap * self._threshold.denominator
            >= (overlap + distance) * self._threshold.numerator
        )
        return (
            candidates[is_similar],
            overlap[is_similar],
            (overlap + distance)[is_similar],
        )


def find_tile_links(
    texts: Sequence[bytes],
    probe_keys: Sequence[np.ndarray],
    index_keys: Sequence[np.ndarray],
    shingle_words: int,
    threshold: Fraction,
    forest_only: bool,
) -> Iterator[np.ndarray]:
    """Verify each text against earlier texts whose ``index_keys`` contain one of its ``probe_keys``.

    Yields arrays with four rows: the two text indices, the intersection size and the union size. With
    ``forest_only``, emits a spanning forest: only links that merge previously separate components.
    """
    verifier = _JaccardVerifier(texts, shingle_words, threshold)
    keys = np.concatenate(index_keys)
    order = np.argsort(keys)
    keys = keys[order]
    postings = bounds_to_parent_indices(
        sizes_to_offsets([len(text_keys) for text_keys in index_keys])
    )[order]
    components = np.arange(len(texts))
    for text_index, probes in enumerate(probe_keys):
        hits = postings[
            _expand_ranges(
                np.searchsorted(keys, probes), np.searchsorted(keys, probes, "right")
            )[0]
        ]
        candidates = np.flatnonzero(np.bincount(hits)[:text_index])
        if not len(candidates):
            continue
        links = np.array(verifier.similar(text_index, candidates))
        if forest_only and links.size:
            linked_components, first_indices = np.unique(
                components[links[0]], return_index=True
            )
            components[np.isin(components, linked_components)] = text_index
            links = links[:, first_indices]
        yield np.vstack([np.full(links.shape[1], text_index), links])
