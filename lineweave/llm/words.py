"""Hash the words and word n-grams of a batch of texts into flat arrays of 64-bit values."""

from __future__ import annotations

import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

# Bytes and words are hashed in windows of this size, so temporary arrays do not grow with text length.
WINDOW = 1 << 16

_HASH_BASE = 0x9E3779B97F4A7C15
_HASH_MODULUS = 1 << 64


def _build_byte_class_table(punctuation_class: int) -> bytes:
    """Map each byte to a class. A word is a run of bytes of the same nonzero class."""
    classes = dict.fromkeys(string.whitespace, 0) | dict.fromkeys(
        string.punctuation, punctuation_class
    )
    return bytes(classes.get(chr(byte), 1) for byte in range(256))


DROP_PUNCTUATION = _build_byte_class_table(0)
JOIN_PUNCTUATION = _build_byte_class_table(1)
SPLIT_PUNCTUATION = _build_byte_class_table(2)


def sizes_to_offsets(sizes: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the start offsets of contiguous items with the given sizes, followed by the total size."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:], dtype=np.int64)
    return offsets


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, so that every output bit depends on every input bit."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


@dataclass(frozen=True)
class Hashes:
    """One hash per word or n-gram. The hashes of text ``i`` are ``values[bounds[i]:bounds[i + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    def of_text(self, index: int) -> np.ndarray:
        """Return the hashes of the text at ``index``."""
        return self.values[self.bounds[index] : self.bounds[index + 1]]

    def owners(self) -> np.ndarray:
        """Return the index of the text that each hash belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))

    def grams(self, length: int) -> Hashes:
        """Hash all n-grams of the given ``length`` that do not cross a text boundary."""
        offsets = sizes_to_offsets(np.maximum(np.diff(self.bounds) - length + 1, 0))
        is_valid = np.ones(max(len(self.values) - length + 1, 0), bool)
        invalid_starts = (self.bounds[:, None] - np.arange(1, length)).ravel()
        is_valid[
            invalid_starts[(invalid_starts >= 0) & (invalid_starts < len(is_valid))]
        ] = False
        hashes = np.empty(offsets[-1], np.uint64)
        write_offset = 0
        for start in range(0, len(is_valid), WINDOW):
            window_mask = is_valid[start : start + WINDOW]
            ngrams = self.values[start : start + len(window_mask)].copy()
            for shifted_start in range(start + 1, start + length):
                ngrams *= np.uint64(_HASH_BASE)
                ngrams += self.values[shifted_start : shifted_start + len(window_mask)]
            ngrams = mix64(ngrams[window_mask])
            hashes[write_offset : write_offset + len(ngrams)] = ngrams
            write_offset += len(ngrams)
        return Hashes(hashes, offsets)


def _iter_word_hashes(
    data: bytes, class_table: bytes
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For the words that end in each window, yield the offset of the preceding byte and the word's hash.

    A hash is the difference between the polynomial prefix hashes at the word's two ends, rescaled to be
    position-independent. A word that is incomplete at the end of a window is carried over to the next.
    """
    size = min(WINDOW, len(data))
    powers, inverses = (
        np.cumprod(np.full(size, pow(_HASH_BASE, sign, _HASH_MODULUS), np.uint64))
        for sign in (1, -1)
    )
    carry, pending = np.uint64(0), [
        np.empty(0, dtype) for dtype in (np.int64, np.uint64, np.uint64)
    ]
    for offset in range(0, len(data) - 1, size):
        window = data[offset : offset + size + 1]
        classes = np.frombuffer(window.translate(class_table), np.uint8)
        boundaries = np.flatnonzero(classes[1:] != classes[:-1])
        starts, ends = (
            boundaries[classes[boundaries + 1] != 0],
            boundaries[classes[boundaries] != 0],
        )
        prefixes = np.cumsum(
            powers[: len(window) - 1] * np.frombuffer(window, np.uint8)[:-1]
        )
        prefixes *= np.uint64(pow(_HASH_BASE, offset, _HASH_MODULUS))
        prefixes += carry
        new = (
            starts + offset,
            prefixes[starts],
            inverses[starts] * np.uint64(pow(_HASH_BASE, 1 - offset, _HASH_MODULUS)),
        )
        columns = [np.concatenate(pair) for pair in zip(pending, new)]
        positions, start_prefixes, scales = (column[: len(ends)] for column in columns)
        carry, pending = prefixes[-1], [column[len(ends) :] for column in columns]
        yield positions, mix64(
            (prefixes[ends] - start_prefixes) * scales
            + (ends + offset - positions).astype(np.uint64)
        )


def hash_words(texts: Sequence[bytes], class_table: bytes) -> Hashes:
    """Hash every word in ``texts``. Identical words get the same hash regardless of position."""
    text_offsets = sizes_to_offsets([len(text) + 1 for text in texts])
    values = []
    hash_offsets = np.zeros_like(text_offsets)
    for positions, hashes in _iter_word_hashes(
        b" ".join([b"", *texts, b" "]), class_table
    ):
        values.append(hashes)
        hash_offsets += np.searchsorted(positions, text_offsets)
    return Hashes(np.concatenate(values), hash_offsets)
