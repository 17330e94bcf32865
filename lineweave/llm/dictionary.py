"""Dictionary-encode the words in a batch of texts, so that equal indices mean byte-identical words."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

from lineweave.llm.words import sizes_to_offsets


def build_translation_table(separators: bytes) -> bytes:
    """Build a byte translation table that lowercases A-Z and maps ``separators`` to spaces."""
    return bytes(
        ord(" ") if byte in separators else byte for byte in range(256)
    ).lower()


def hash_words(words: Sequence[bytes]) -> np.ndarray:
    """Return the XXH64 hash of each word."""
    return np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))


def bounds_to_parent_indices(bounds: np.ndarray) -> np.ndarray:
    """Convert list offsets to the index of the parent list of each flattened element."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


@dataclass(frozen=True)
class DictionaryEncodedWords:
    """Tokenized texts, where ``numbers[bounds[i]:bounds[i + 1]]`` holds the ``dictionary`` indices for text ``i``."""

    dictionary: pa.Array
    numbers: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(
        cls,
        texts: Sequence[bytes],
        translation_table: bytes,
        byte_classes: bytes | None = None,
    ) -> DictionaryEncodedWords:
        """Tokenize and dictionary-encode texts.

        Splits at the separators of a table from :func:`build_translation_table`, and between bytes of
        different ``byte_classes``.
        """
        joined = b" ".join([b"", *texts, b""]).translate(translation_table)
        is_word_byte = np.frombuffer(joined, np.uint8) != ord(" ")
        if byte_classes is None:
            starts, ends = (
                np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]).reshape(-1, 2).T
            )
        else:
            transitions = np.flatnonzero(
                np.diff(np.frombuffer(joined.translate(byte_classes), np.uint8)) != 0
            )
            starts = transitions[is_word_byte[transitions + 1]]
            ends = transitions[is_word_byte[transitions]]
        buffers = [
            None,
            pa.py_buffer(sizes_to_offsets(ends - starts)),
            pa.py_buffer(joined.translate(None, b" ")),
        ]
        encoded = pa.Array.from_buffers(
            pa.large_binary(), len(starts), buffers
        ).dictionary_encode()
        bounds = np.searchsorted(
            starts, sizes_to_offsets([len(text) + 1 for text in texts])
        )
        return cls(encoded.dictionary, encoded.indices.to_numpy(), bounds)

    def hashes(self) -> np.ndarray:
        """Return the hash of each word in the dictionary."""
        return hash_words(self.dictionary.to_numpy(zero_copy_only=False))
