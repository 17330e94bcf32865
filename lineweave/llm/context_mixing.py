"""Online logistic context mixing (Mahoney, "Adaptive Weighing of Context Models", 2005).

Text is predicted one bit at a time, using a prefix code that encodes common bytes in four bits. For each
order, the preceding bytes and the current code prefix are hashed to a slot that counts zeros and ones.
A mixer computes a weighted sum of the slots' log odds, with the weight set gated by context confidence,
and an adaptive probability map corrects the residual bias.

Training is predict-then-update, so the mixer only sees counts from earlier text. Each model replica trains
independently. Replicas are merged by summing their counts and taking a usage-weighted average of their weights.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from lineweave.llm.words import sizes_to_offsets, mix64

END_OF_TEXT = b"\n"
INITIAL_TRAINING_BATCH_BYTES = 256
BITS_PER_STEP = 8192
LEARNING_RATE = 0.08
MAP_DECAY = 0.99

_EVENT_BATCH_SIZE = 6144
_BYTE_BATCH_SIZE = 1 << 15
_SCORING_BATCH_SIZE = 1 << 19
_CACHE_BITS = 22
_REGION_BITS = 6
_PRIOR_COUNT = 0.25
_PRIOR_CURVATURE = 4.0
_MAX_LOGIT = 12
_CONFIDENCE_LEVELS = 10
_MAP_CELLS = 2 * _MAX_LOGIT + 1
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15
_HASH_MULTIPLIER_INVERSE = pow(_HASH_MULTIPLIER, -1, 1 << 64)

# Number of branches in the 16-ary code tree. A *digit* identifies one branch and is encoded in four bits.
_DIGITS = 17 * 16
# Lookup tables by bit position and digit: the bit value, the preceding bits with a leading 1, and the map row centre.
_BIT_POSITIONS = np.arange(4)[:, None]
_DIGIT_BITS = (np.arange(_DIGITS) >> (3 - _BIT_POSITIONS)) & 1
_DIGIT_PREFIXES = (np.arange(_DIGITS) % 16 + 16) >> (4 - _BIT_POSITIONS)
_MAP_CENTRES = (
    (np.arange(_DIGITS) // 16 * 16 + _DIGIT_PREFIXES + 0.5) * _MAP_CELLS
).astype(np.float32)


@dataclass(frozen=True)
class MixerConfig:
    """The context lengths in bytes (ascending, at most 7) and the log2 size of their shared hash table.

    A model uses 8 bytes per slot regardless of corpus size, in every task and in the broadcast.
    ``byte_counts`` determines the prefix code: any values are valid, but accurate counts give shorter codes.
    """

    orders: tuple[int, ...] = (1, 2, 3, 4, 6)
    table_bits: int = 22
    byte_counts: tuple[float, ...] = (0,) * 256

    def __post_init__(self):
        if len(self.orders) < 2 or list(self.orders) != sorted(
            set(self.orders) & set(range(8))
        ):
            raise ValueError(
                "mixing needs two or more ascending orders between 0 and 7"
            )

    @property
    def tables(self) -> list[tuple[int, int]]:
        """The array shapes of the bit counts, weight sets, weight usage counts and adaptive map."""
        num_gates = 4 * (len(self.orders) + _CONFIDENCE_LEVELS)
        return [
            ((1 << self.table_bits) + 16, 2),
            (len(self.orders), num_gates),
            (1, num_gates),
            (2, _DIGITS * _MAP_CELLS),
        ]

    @property
    def size(self) -> int:
        """The number of values in a model."""
        return sum(rows * columns for rows, columns in self.tables)


class _EventSlots(NamedTuple):
    """The hash table slots for a batch of events.

    For each ``digit`` encoding a group's byte, ``shorter`` holds the lower-order slots by order and bit. For each
    digit of each ``event``, ``longest`` holds the highest-order slots and ``link`` holds its index into ``digit``.
    """

    digit: np.ndarray
    shorter: np.ndarray
    link: np.ndarray
    event: np.ndarray
    longest: np.ndarray


class _ContextIndexer:
    """Encodes text as *events* (a byte and its longest context packed into one integer) and maps them to slots.

    An event holds the permuted *near* context, which is all the lower orders use, then the byte, then the
    remaining *far* context. Sorting therefore groups events that are identical for all lower orders.
    """

    def __init__(self, config: MixerConfig):
        self._shape = config
        self._near = 8 * config.orders[-2]
        self._far = 8 * (config.orders[-1] - config.orders[-2])
        codes: list[list[int]] = [[] for _ in range(256)]
        heap = sorted(
            (count + 1, [byte]) for byte, count in enumerate(config.byte_counts)
        )
        for node in range(0, _DIGITS, 16):
            children = [heapq.heappop(heap) for _ in range(16)]
            for digit, (_, symbols) in enumerate(children, node):
                for byte in symbols:
                    codes[byte].insert(0, digit)
            heapq.heappush(
                heap,
                (
                    sum(count for count, _ in children),
                    [byte for _, symbols in children for byte in symbols],
                ),
            )
        self._codes = np.concatenate(codes)
        self._code_bounds = sizes_to_offsets([len(code) for code in codes])

    def events(self, streams: Sequence[bytes]) -> np.ndarray:
        """Return one event per byte. Each stream's initial context is padded with ``END_OF_TEXT``."""
        windows = [
            np.ndarray(len(stream), ">u8", END_OF_TEXT * 7 + stream, strides=(1,))
            for stream in streams
        ]
        events = np.concatenate(windows, dtype=np.uint64)
        for chunk in _slices(len(events), _BYTE_BATCH_SIZE):
            context = events[chunk] >> 8
            byte = events[chunk] & 255
            group_key = _low_bits(context * _HASH_MULTIPLIER, self._near) << 8 | byte
            events[chunk] = group_key << self._far | _low_bits(
                context >> self._near, self._far
            )
        return events

    def locate(self, events: np.ndarray) -> _EventSlots:
        """Return the slots for sorted events. The four slots of a digit are close together in memory."""
        group_starts = np.flatnonzero(_run_start_mask(events >> self._far))
        group_keys = events.take(group_starts) >> self._far
        byte = (group_keys & 255).view(np.int64)
        permuted = group_keys >> 8
        lengths = np.diff(self._code_bounds).take(byte)
        group_ids, code_indices = _expand_ranges(self._code_bounds.take(byte), lengths)
        digit = self._codes.take(code_indices)
        sizes = np.diff(group_starts, append=len(events))
        event_ids, link = _expand_ranges(
            np.repeat(sizes_to_offsets(lengths)[:-1], sizes), np.repeat(lengths, sizes)
        )

        masks = np.array(
            [(1 << (8 * order)) - 1 for order in self._shape.orders[:-1]], np.uint64
        )[:, None]
        permuted = permuted.take(group_ids)
        hash_shift = 64 - self._shape.table_bits
        hashes = mix64(
            (permuted * _HASH_MULTIPLIER_INVERSE & masks)
            + (masks + 1)
            + (digit >> 4).view(np.uint64) * _HASH_MULTIPLIER
        )
        # Lay out the many highest-order contexts roughly in sorted event order to avoid most cache misses.
        region = (permuted << (64 - self._near)).take(link)
        offset = (
            hashes[-1].take(link) + _low_bits(events, self._far).take(event_ids)
        ) * _HASH_MULTIPLIER >> _REGION_BITS
        shorter = (hashes >> hash_shift).view(np.int64)[:, None] + _DIGIT_PREFIXES.take(
            digit, 1
        )
        longest = ((region + offset) >> hash_shift).view(
            np.int64
        ) + _DIGIT_PREFIXES.take(digit.take(link), 1)
        return _EventSlots(digit, shorter, link, event_ids, longest)


class ContextMixer:
    """A context mixing model, initialized from scratch or from the sum of each replica's :meth:`contribution`."""

    def __init__(self, config: MixerConfig, contributions: np.ndarray | None = None):
        self._contexts = _ContextIndexer(config)
        self._values = (
            np.zeros(config.size, np.float32)
            if contributions is None
            else contributions
        )
        parts = np.split(
            self._values,
            sizes_to_offsets([rows * columns for rows, columns in config.tables])[1:-1],
        )
        self._counts, self._used_weights, self._uses, self._map = map(
            np.reshape, parts, config.tables
        )
        self._weights = (self._used_weights + np.float32(1 / len(config.orders))) / (
            self._uses + 1
        )
        self._squared_gradients = np.ones_like(self._weights)
        self._memo: np.ndarray | None = None

    def contribution(self) -> np.ndarray:
        """Return the model state as a flat array that can be summed across replicas."""
        self._used_weights[:] = self._weights * self._uses
        return self._values

    def _inputs(self, event_slots: _EventSlots) -> tuple[np.ndarray, np.ndarray]:
        """Return the per-order log odds and the gate index for each bit of each event."""
        packed_counts = self._counts.view(np.uint64)
        link = event_slots.link
        shorter, longest = (
            packed_counts.take(slots)[..., None].view(np.float32)
            for slots in (event_slots.shorter, event_slots.longest)
        )
        # A longer context cannot have been seen more often than a shorter one: any excess is a hash collision.
        for order in range(1, len(shorter)):
            np.minimum(shorter[order], shorter[order - 1], out=shorter[order])
        np.minimum(longest, shorter[-1].take(link, 1), out=longest)
        inputs = np.concatenate(
            [_log_odds(shorter).take(link, 2), _log_odds(longest)[None]]
        )
        base_gates = (
            4 * (shorter.view(np.uint64)[..., 0] > 0).sum(0, np.uint8) + _BIT_POSITIONS
        )
        confidence = np.minimum(
            np.frexp(longest[..., 0] + longest[..., 1])[1], _CONFIDENCE_LEVELS
        )
        return (
            inputs.reshape(len(inputs), -1),
            (base_gates.take(link, 1) + 4 * confidence).ravel(),
        )

    def _mix(self, inputs: np.ndarray, gates: np.ndarray) -> np.ndarray:
        return np.einsum("kb,kb->b", inputs, self._weights.take(gates, 1)).clip(
            -_MAX_LOGIT, _MAX_LOGIT
        )

    def _adapt(self, events: np.ndarray, counts: np.ndarray) -> None:
        """Update the weights with AdaGrad and accumulate the mixer's recent errors and curvature in the map."""
        event_slots = self._contexts.locate(events)
        inputs, gates = self._inputs(event_slots)
        bits, centres = _outcomes(event_slots)
        counts = np.tile(counts.take(event_slots.event), 4)
        num_gates = self._uses.size
        self._uses += np.bincount(gates, minlength=num_gates)
        for step in _slices(len(gates), BITS_PER_STEP):
            logits = self._mix(inputs[:, step], gates[step])
            probs = 1 / (1 + np.exp(-logits))
            errors = (bits[step] - probs) * counts[step]
            gradients = np.array(
                [
                    np.bincount(gates[step], row, num_gates)
                    for row in inputs[:, step] * errors
                ]
            )
            self._squared_gradients += gradients**2
            self._weights += (
                LEARNING_RATE * gradients / np.sqrt(self._squared_gradients)
            )
            self._map *= MAP_DECAY
            cells = (centres[step] + logits).astype(np.int64)
            np.add.at(self._map[0], cells, errors)
            np.add.at(self._map[1], cells, probs * (1 - probs) * counts[step])

    def _count(self, events: np.ndarray, counts: np.ndarray) -> None:
        digit, shorter, link, event_ids, longest = self._contexts.locate(events)
        counts = counts.take(event_ids)
        for slots, digits, deltas in (
            (shorter, digit, np.bincount(link, counts)),
            (longest, digit.take(link), counts),
        ):
            indices = (2 * slots + _DIGIT_BITS.take(digits, 1)).ravel()
            np.add.at(
                self._counts.reshape(-1),
                indices,
                np.tile(deltas.astype(np.float32), len(indices) // len(deltas)),
            )

    def learn(self, streams: Sequence[bytes]) -> None:
        """Train in batches: predict each batch, update the weights, and only then update the bit counts.

        An untrained model starts with small batches and doubles their size. Events are deduplicated per batch
        and weighted by their counts.
        """
        events, self._memo = self._contexts.events(streams), None
        start = 0
        stop = len(events) if self._uses.any() else INITIAL_TRAINING_BATCH_BYTES
        while len(batch := events[start:stop]):
            batch.sort()
            run_starts = np.flatnonzero(_run_start_mask(batch))
            unique_events = batch[run_starts]
            counts = np.diff(run_starts, append=len(batch)).astype(np.float32)
            for update in (self._adapt, self._count):
                for chunk in _slices(len(unique_events), _EVENT_BATCH_SIZE):
                    update(unique_events[chunk], counts[chunk])
            start, stop = stop, 2 * stop

    def _costs(self, events: np.ndarray) -> np.ndarray:
        """Return the code length in bits of each event. Events must be sorted."""
        corrections = self._map[0] / (
            self._map[1] + _PRIOR_CURVATURE + np.abs(self._map[0]) / 2
        )
        costs = np.empty(len(events), np.float32)
        for chunk in _slices(len(events), _EVENT_BATCH_SIZE):
            event_slots = self._contexts.locate(events[chunk])
            logits = self._mix(*self._inputs(event_slots))
            bits, centres = _outcomes(event_slots)
            error_logits = (
                logits + corrections.take((centres + logits).astype(np.int64))
            ) * (1 - 2 * bits)
            costs[chunk] = np.bincount(
                event_slots.event,
                np.log2(1 + np.exp(error_logits)).reshape(4, -1).sum(0),
            )
        return costs

    def bits(self, streams: Sequence[bytes]) -> np.ndarray:
        """Return the code length in bits of each stream. Streams must be non-empty.

        Scoring does not update the model, so the costs of recent events are cached in a hash table.
        """
        if self._memo is None:
            self._memo = np.zeros(
                1 << _CACHE_BITS, np.dtype([("event", np.uint64), ("cost", np.float64)])
            )
            self._memo["cost"][0] = self._costs(np.zeros(1, np.uint64))[0]
        events = self._contexts.events(streams)
        costs = np.empty(len(events), np.float32)
        for chunk in _slices(len(events), _SCORING_BATCH_SIZE):
            cached = self._memo.take(_cache_indices(events[chunk]))
            misses = np.flatnonzero(cached["event"] != events[chunk])
            unique_events, inverse = np.unique(
                events[chunk].take(misses), return_inverse=True
            )
            new_entries = np.rec.fromarrays(
                [unique_events, self._costs(unique_events)], self._memo.dtype
            )
            self._memo.put(_cache_indices(unique_events), new_entries)
            costs[chunk] = cached["cost"]
            costs[chunk][misses] = new_entries["cost"].take(inverse)
        return np.add.reduceat(
            costs,
            sizes_to_offsets([len(stream) for stream in streams])[:-1],
            dtype=np.float64,
        )


def _cache_indices(events: np.ndarray) -> np.ndarray:
    return (events * _HASH_MULTIPLIER >> 64 - _CACHE_BITS).view(np.int64)


def _outcomes(event_slots: _EventSlots) -> list[np.ndarray]:
    """Return the observed value and the adaptive map row centre for each bit of each event."""
    digit = event_slots.digit.take(event_slots.link)
    return [
        table.take(digit, 1).ravel()
        for table in (_DIGIT_BITS.astype(np.float32), _MAP_CENTRES)
    ]


def _expand_ranges(
    starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Flatten the given ranges, returning the range index and value of each element."""
    range_ids = np.repeat(np.arange(len(lengths)), lengths)
    return range_ids, np.arange(len(range_ids)) + (
        starts - sizes_to_offsets(lengths)[:-1]
    ).take(range_ids)


def _log_odds(counts: np.ndarray) -> np.ndarray:
    smoothed = counts + _PRIOR_COUNT
    return np.log(smoothed[..., 1] / smoothed[..., 0])


def _low_bits(values: np.ndarray, num_bits: int) -> np.ndarray:
    return values & ((1 << num_bits) - 1)


def _run_start_mask(values: np.ndarray) -> np.ndarray:
    return np.concatenate([[True], values[1:] != values[:-1]])


def _slices(count: int, size: int) -> Iterator[slice]:
    return (slice(start, start + size) for start in range(0, count, size))
