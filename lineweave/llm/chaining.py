"""Collinear chaining of the matches between two texts, and word-level alignment along a chain."""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise, product
from typing import NamedTuple

GAP_COST = 0.25
# Extend an alignment if MIN_RESUME_WORDS matching words follow within MAX_EDIT_WORDS, shifted by up to MAX_SHIFT_WORDS.
MAX_EDIT_WORDS = 7
MAX_SHIFT_WORDS = 3
MIN_RESUME_WORDS = 2

_SKIPS = (
    skip
    for skip in product(range(MAX_EDIT_WORDS + 1), repeat=2)
    if max(skip) - min(skip) <= MAX_SHIFT_WORDS
)
_EDITS = sorted(_SKIPS, key=lambda skip: (max(skip), -min(skip)))[1:]


class Match(NamedTuple):
    """An exact match of ``length`` words, starting at position ``x`` in one text and ``y`` in the other."""

    x: int
    y: int
    length: int

    @property
    def x_end(self) -> int:
        return self.x + self.length

    @property
    def y_end(self) -> int:
        return self.y + self.length


class Alignment(NamedTuple):
    """Two aligned word ranges and the number of word-level ``edits`` between them."""

    x: int
    x_end: int
    y: int
    y_end: int
    edits: int

    @property
    def identity(self) -> float:
        return 1 - self.edits / max(self.x_end - self.x, self.y_end - self.y)


class _PrefixMaxTree:
    """A Fenwick tree for prefix-maximum queries over (score, match index) entries."""

    def __init__(self, size: int):
        self._tree = [(float("-inf"), -1)] * (size + 1)

    def offer(self, rank: int, entry: tuple[float, int]) -> None:
        while rank < len(self._tree):
            self._tree[rank] = max(self._tree[rank], entry)
            rank += rank & -rank

    def best(self, rank: int) -> tuple[float, int]:
        max_entry = self._tree[0]
        while rank:
            max_entry = max(max_entry, self._tree[rank])
            rank -= rank & -rank
        return max_entry


def merge_seeds(seeds: Iterable[Match]) -> list[Match]:
    """Merge adjacent or overlapping seeds on the same diagonal and return the sorted matches."""
    matches: list[Match] = []
    for diagonal, x, length in sorted((y - x, x, length) for x, y, length in seeds):
        if matches and (last := matches[-1]).y - last.x == diagonal and x <= last.x_end:
            matches[-1] = Match(last.x, last.y, max(x + length - last.x, last.length))
        else:
            matches.append(Match(x, x + diagonal, length))
    return sorted(matches)


def compute_chain_scores(matches: Sequence[Match]) -> list[tuple[float, int]]:
    """Return the score and predecessor index (or -1) of the best chain ending at each of the sorted matches.

    A chain's score is its matched word count minus ``GAP_COST`` per word skipped in either text. The gap
    penalty separates into one term per match, so a single prefix-maximum query finds the best predecessor.
    """
    y_ends = sorted(match.y_end for match in matches)
    pending = sorted(range(len(matches)), key=lambda index: -matches[index].x_end)
    tree, scores = _PrefixMaxTree(len(matches)), []
    for match in matches:
        while (candidate := matches[pending[-1]]).x_end <= match.x:
            index = pending.pop()
            adjusted_score = scores[index][0] + GAP_COST * (
                candidate.x_end + candidate.y_end
            )
            tree.offer(bisect_right(y_ends, candidate.y_end), (adjusted_score, index))
        adjusted_score, predecessor = tree.best(bisect_right(y_ends, match.y))
        gain = adjusted_score - GAP_COST * (match.x + match.y)
        scores.append(
            (match.length + gain, predecessor) if gain > 0 else (match.length, -1)
        )
    return scores


def build_chains(matches: Sequence[Match], max_gap: int) -> Iterator[list[Match]]:
    """Partition sorted matches into chains, highest score first. No gap in a chain exceeds ``max_gap`` words."""
    scores = compute_chain_scores(matches)
    visited = {-1}
    for index in sorted(range(len(matches)), key=lambda index: -scores[index][0]):
        chain: list[Match] = []
        while index not in visited:
            match = matches[index]
            if (
                chain
                and max(chain[-1].x - match.x_end, chain[-1].y - match.y_end) > max_gap
            ):
                break
            visited.add(index)
            chain.append(match)
            index = scores[index][1]
        if chain:
            yield chain[::-1]


def _count_matching_words(
    left: Sequence, right: Sequence, x: int = 0, y: int = 0
) -> int:
    count = 0
    max_count = min(len(left) - x, len(right) - y)
    while count < max_count and left[x + count] == right[y + count]:
        count += 1
    return count


def _edit_distance(left: Sequence, right: Sequence) -> int:
    row = list(range(len(right) + 1))
    for left_word in left:
        diagonal, row[0] = row[0], row[0] + 1
        for j, right_word in enumerate(right, 1):
            diagonal, row[j] = row[j], min(
                diagonal + (left_word != right_word), row[j] + 1, row[j - 1] + 1
            )
    return row[-1]


def _extend_forward(left: Sequence, right: Sequence) -> list[Match]:
    """Greedily match from the start of both sequences, skipping small edits. The first match may be empty."""
    matches = [Match(0, 0, _count_matching_words(left, right))]
    while True:
        x, y = matches[-1].x_end, matches[-1].y_end
        x_ngrams, y_ngrams = (
            [
                words[i : i + MIN_RESUME_WORDS]
                for i in range(start, start + MAX_EDIT_WORDS + 1)
            ]
            for words, start in ((left, x), (right, y))
        )
        skips = (
            (dx, dy)
            for dx, dy in _EDITS
            if x_ngrams[dx] == y_ngrams[dy] and len(x_ngrams[dx]) == MIN_RESUME_WORDS
        )
        if not (skip := next(skips, None)):
            return matches
        x, y = x + skip[0], y + skip[1]
        matches.append(Match(x, y, _count_matching_words(left, right, x, y)))


def _extend_chain(left: Sequence, right: Sequence, chain: list[Match]) -> list[Match]:
    """Extend each match of a chain in both directions without overlapping its neighbours."""
    extended = [Match(0, 0, 0)]
    for match, next_match in pairwise([*chain, Match(len(left), len(right), 0)]):
        before = _extend_forward(
            left[extended[-1].x_end : match.x][::-1],
            right[extended[-1].y_end : match.y][::-1],
        )
        after = _extend_forward(
            left[match.x_end : next_match.x], right[match.y_end : next_match.y]
        )
        extended += [
            Match(match.x - m.x_end, match.y - m.y_end, m.length)
            for m in reversed(before)
        ]
        extended += [
            match,
            *(
                Match(match.x_end + x, match.y_end + y, length)
                for x, y, length in after
            ),
        ]
    return [match for match in extended if match.length]


def align(
    left: Sequence, right: Sequence, chain: list[Match], min_identity: float
) -> Iterator[Alignment]:
    """Align two word sequences along a chain, after verifying its matches against the words.

    The chain is extended and the remaining gaps are aligned by edit distance. An alignment below
    ``min_identity`` is split at its highest-cost gap, so its high-identity regions are retained.
    """
    matches = _extend_chain(
        left,
        right,
        [
            m
            for m in chain
            if _count_matching_words(left[m.x : m.x_end], right, 0, m.y) == m.length
        ],
    )
    gap_costs = [
        _edit_distance(left[a.x_end : b.x], right[a.y_end : b.y])
        for a, b in pairwise(matches)
    ]
    spans = [(0, len(gap_costs))] if matches else []
    while spans:
        first, last = spans.pop()
        head, tail = matches[first], matches[last]
        alignment = Alignment(
            head.x, tail.x_end, head.y, tail.y_end, sum(gap_costs[first:last])
        )
        if alignment.identity >= min_identity:
            yield alignment
        else:
            split_index = max(range(first, last), key=gap_costs.__getitem__)
            spans += [(split_index + 1, last), (first, split_index)]


def align_exact(left: Sequence, right: Sequence, match: Match) -> Alignment:
    """Return the maximal exact alignment around the start of a match, regardless of the rest of its chain."""
    before = 0
    while (
        before < min(match.x, match.y)
        and left[match.x - before - 1] == right[match.y - before - 1]
    ):
        before += 1
    after = _count_matching_words(left, right, match.x, match.y)
    return Alignment(
        match.x - before, match.x + after, match.y - before, match.y + after, 0
    )
