"""Simple-8b word-aligned coding (Anh and Moffat, "Index compression using 64-bit words", 2010).

The top 4 bits of a word select the count and bit width of the values in the other 60, packed from the lowest bits up.
No word spans two blocks of ``BLOCK_VALUES`` values, so encoding is vectorized across blocks, and any range
of values can be decoded from the block offsets without reading the rest.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from lineweave.llm.words import sizes_to_offsets

BLOCK_VALUES = 1024
# The largest id that packs four to a word. Used as the escape code for all ids at or above this value.
ESCAPE = (1 << 15) - 1

# Values per word and bits per value, for each selector.
_SELECTOR_COUNTS = np.array([240, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
_SELECTOR_BIT_WIDTHS = (0, 0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60)


def _densest_selectors(values: np.ndarray) -> np.ndarray:
    """Return, for each start position, the selector that packs the most values without crossing a block boundary."""
    max_widths = np.full(-(-len(values) // BLOCK_VALUES) * BLOCK_VALUES, 255, np.uint8)
    max_widths[: len(values)] = np.frexp(values)[1]
    max_widths = max_widths.reshape(-1, BLOCK_VALUES)
    selectors = np.full(max_widths.shape, 15, np.uint8)
    for selector in reversed(range(15)):
        extra_count = _SELECTOR_COUNTS[selector] - _SELECTOR_COUNTS[selector + 1]
        max_widths = np.maximum(
            max_widths[:, :-extra_count], max_widths[:, extra_count:]
        )
        selectors[:, : max_widths.shape[1]] -= (
            max_widths <= _SELECTOR_BIT_WIDTHS[selector]
        )
    return selectors.ravel()


def pack(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode unsigned 32-bit values, returning the packed words and the block offsets into them."""
    selectors = _densest_selectors(values)
    block_starts = np.arange(0, len(values), BLOCK_VALUES)
    is_word_start = np.zeros(len(values), bool)
    cursors = block_starts
    while len(cursors):
        is_word_start[cursors] = True
        cursors = cursors + _SELECTOR_COUNTS[selectors[cursors]]
        cursors = cursors[(cursors % BLOCK_VALUES > 0) & (cursors < len(values))]
    starts = np.flatnonzero(is_word_start)
    selectors = selectors[starts]
    words = selectors.astype(np.uint64) << 60
    for selector, (count, width) in enumerate(
        zip(_SELECTOR_COUNTS, _SELECTOR_BIT_WIDTHS)
    ):
        indices = np.flatnonzero(selectors == selector)
        slots = np.arange(count)[:, None]
        words[indices] |= np.bitwise_or.reduce(
            values[starts[indices] + slots] << (slots * width).astype(np.uint64)
        )
    return words, np.searchsorted(starts, np.append(block_starts, len(values)))


def unpack(words: np.ndarray, offsets: np.ndarray, start: int, stop: int) -> np.ndarray:
    """Return the values in ``[start, stop)``, decoding only the blocks that contain them."""
    words = words[
        offsets[start // BLOCK_VALUES] : offsets[-(-stop // BLOCK_VALUES)]
    ].view(np.uint64)
    selectors = (words >> 60).astype(np.uint8)
    value_offsets = sizes_to_offsets(_SELECTOR_COUNTS[selectors])
    values = np.empty(value_offsets[-1], np.uint32)
    for selector, (count, width) in enumerate(
        zip(_SELECTOR_COUNTS, _SELECTOR_BIT_WIDTHS)
    ):
        indices = np.flatnonzero(selectors == selector)
        slots = np.arange(count)[:, None]
        values[value_offsets[indices] + slots] = (
            words[indices] >> (slots * width).astype(np.uint64)
        ) & ((1 << width) - 1)
    return values[start % BLOCK_VALUES :][: stop - start]


class PackedIds(NamedTuple):
    """Token ids packed into two streams, so that a rare large id does not increase its neighbours' bit width.

    The main stream stores the ids capped at ``ESCAPE``. The escape stream stores ``id - ESCAPE`` for each capped
    id, and ``escapes_before`` gives each main-stream block's start offset in the escape stream.
    """

    words: np.ndarray
    offsets: np.ndarray
    escapes_before: np.ndarray
    escape_words: np.ndarray
    escape_offsets: np.ndarray

    @classmethod
    def of(cls, ids: np.ndarray) -> PackedIds:
        """Pack unsigned 32-bit ids."""
        escape_indices = np.flatnonzero(ids >= ESCAPE)
        escapes_before = np.searchsorted(
            escape_indices, np.arange(0, len(ids) + BLOCK_VALUES, BLOCK_VALUES)
        )
        return cls(
            *pack(np.minimum(ids, ESCAPE)),
            escapes_before,
            *pack(ids[escape_indices] - ESCAPE),
        )

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Decode the ids at positions ``[start, stop)``."""
        block, offset_in_block = divmod(start, BLOCK_VALUES)
        ids = unpack(self.words, self.offsets, start - offset_in_block, stop)
        escape_indices = np.flatnonzero(ids == ESCAPE)
        escape_start = int(self.escapes_before[block])
        ids[escape_indices] += unpack(
            self.escape_words,
            self.escape_offsets,
            escape_start,
            escape_start + len(escape_indices),
        )
        return ids[offset_in_block:]
