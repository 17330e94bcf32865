"""Encode text with a ``tokenizers`` file, caching the token ids of distinct words on each worker."""

from __future__ import annotations

import json
import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from lineweave.llm.words import sizes_to_offsets

ENCODE_BATCH_BYTES = 4 << 20
REMEMBERED_WORDS = 1 << 20
MAX_CACHE_BYTES = 64 << 20
WORD_BATCH_SIZE = 2000

# Tokenizer pipeline steps that are known to process each word independently.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_LEVEL_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
_WORD_LEVEL_PRE_TOKENIZERS = (
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": True,
    },
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
)
# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
_UNICODE_SPACE_BYTES = (0x80, 0x81, 0x9A, 0xA0, 0xC2)


def _find_word_starts(data: np.ndarray) -> np.ndarray:
    """Flag guaranteed token starts: a space or newline after a visible character, and . or , after a letter."""
    previous, byte = data[:-1], data[1:]
    starts = np.zeros(len(data) + 1, bool)
    starts[1:-1] = ((byte == ord(" ")) | (byte == ord("\n"))) & (previous > ord(" "))
    non_ascii = np.flatnonzero(starts[1:-1] & (previous > 127))
    starts[non_ascii + 1] = ~np.isin(data[non_ascii - 1], _UNICODE_SPACE_BYTES)
    starts[1:-1] |= ((byte == ord(".")) | (byte == ord(","))) & (
        (previous | 32) - ord("a") < 26
    )
    return starts


def _supports_word_level_encoding(definition: dict) -> bool:
    def get_steps(component: dict | None, steps_key: str) -> list[dict]:
        return component.get(steps_key, [component]) if component else []

    def is_split_safe(token: dict) -> bool:
        content = np.frombuffer(token["content"].encode(), np.uint8)
        needs_context = token["lstrip"] or token["rstrip"] or token["single_word"]
        return (
            not needs_context
            and (content > ord(" ")).all()
            and not _find_word_starts(content).any()
        )

    pre_tokenizers = get_steps(definition["pre_tokenizer"], "pretokenizers")
    return (
        all(
            step in _WORD_LEVEL_NORMALIZERS
            for step in get_steps(definition["normalizer"], "normalizers")
        )
        and any(step in _WORD_LEVEL_PRE_TOKENIZERS for step in pre_tokenizers[:1])
        and all(step["type"] == "ByteLevel" for step in pre_tokenizers[1:])
        and all(map(is_split_safe, definition["added_tokens"]))
    )


class Encoder:
    """Produces the ids of ``Tokenizer.encode(text, add_special_tokens=False)``, without truncation or padding.

    If the tokenizer is known to process words independently, texts are split into words and their ids are
    stored in a bounded cache. Other tokenizers receive whole texts. Broadcast the encoder before first use:
    executors then do not need the tokenizer file, and each worker reuses its cache across tasks.
    """

    def __init__(self, tokenizer_path: str):
        self._definition = Path(tokenizer_path).read_text(encoding="utf-8")
        self._by_word = _supports_word_level_encoding(json.loads(self._definition))
        self._tokenizer: Tokenizer | None = None
        self._words = pa.array([], pa.large_binary())
        self._ids = pa.array([], pa.large_list(pa.uint32()))

    def _tokenize(self, words: pa.Array) -> pa.Array:
        if self._tokenizer is None:
            # A task has one core, so extra threads would only add per-thread heap overhead.
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            self._tokenizer = Tokenizer.from_str(self._definition)
            self._tokenizer.no_truncation()
            self._tokenizer.no_padding()
        strings = [word.decode(errors="replace") for word in words.to_pylist()]
        encodings = self._tokenizer.encode_batch_fast(strings, add_special_tokens=False)
        return pa.array([encoding.ids for encoding in encodings], self._ids.type)

    def _look_up(self, words: pa.Array) -> pa.Array:
        """Return the ids of distinct words. Frequent words appear early, so a full cache evicts its newest quarter."""
        while (
            len(self._words) > REMEMBERED_WORDS
            or self._words.nbytes + self._ids.nbytes > MAX_CACHE_BYTES
        ):
            retained = slice(len(self._words) * 3 // 4)
            self._words, self._ids = self._words[retained], self._ids[retained]
        input_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        hits = np.flatnonzero(input_indices >= 0)
        cache_indices = np.full(len(words), -1)
        cache_indices[input_indices[hits]] = hits
        misses = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(misses))
        new_ids = [
            self._tokenize(misses[i : i + WORD_BATCH_SIZE])
            for i in range(0, len(misses), WORD_BATCH_SIZE)
        ]
        self._words, self._ids = pa.concat_arrays(
            [self._words, misses]
        ), pa.concat_arrays([self._ids, *new_ids])
        # Arrow's allocator would otherwise retain the memory used by the old copies of both arrays.
        pa.default_memory_pool().release_unused()
        return self._ids.take(cache_indices)

    def encode(self, texts: list[bytes], end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with ``end_id`` after each text, and the text offsets into them."""
        data = b"".join(texts)
        text_offsets = sizes_to_offsets([len(text) for text in texts])
        starts = (
            _find_word_starts(np.frombuffer(data, np.uint8))
            if self._by_word
            else np.zeros(len(data) + 1, bool)
        )
        starts[text_offsets] = True
        word_offsets = np.flatnonzero(starts)
        buffers = [None, pa.py_buffer(word_offsets), pa.py_buffer(data)]
        words = pa.Array.from_buffers(
            pa.large_binary(), len(word_offsets) - 1, buffers
        ).dictionary_encode()
        ids = self._look_up(words.dictionary).take(words.indices)
        id_offsets = ids.offsets.to_numpy()[np.searchsorted(word_offsets, text_offsets)]
        return np.insert(
            ids.flatten().to_numpy(), id_offsets[1:], end_id
        ), id_offsets + np.arange(len(text_offsets))


def ids_to_binary_array(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack the ids between consecutive offsets into binary values of little-endian unsigned 32-bit integers."""
    buffers = [
        None,
        pa.py_buffer(4 * offsets.astype(np.int64)),
        pa.py_buffer(np.ascontiguousarray(ids, "<u4")),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )
