"""Best-fit decreasing bin packing over a histogram of chunk lengths.

Chunks of equal length are interchangeable, as are sequences with equal free space. Placing chunks
in runs gives exactly the same packing as placing them one at a time, with time and memory costs
that depend only on the capacity.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from typing import NamedTuple


class PackingRun(NamedTuple):
    """``pieces`` equal-length chunks, starting at ``first_rank``, in consecutive sequences."""

    length: int
    first_rank: int
    pieces: int
    first_sequence: int
    per_sequence: int
    first_offset: int


class OpenSequences:
    """Ranges of sequences, indexed by free space with a max segment tree.

    Leaf ``r`` holds ``r`` if any sequence has that much free space, and 0 otherwise. Each internal
    node holds the maximum of its two children.
    """

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._tree = [0] * (2 * self._leaves)
        self._with_room: list[list[range]] = [[] for _ in range(capacity + 1)]

    def add(self, free_space: int, sequences: range) -> None:
        if free_space and sequences:
            self._with_room[free_space].append(sequences)
            self._refresh(free_space)

    def take_tightest(self, length: int) -> tuple[int, range]:
        """Pop a range of sequences with the least free space that still fits ``length``."""
        node = 1
        while node < self._leaves:
            node = 2 * node if self._tree[2 * node] >= length else 2 * node + 1
        free_space = node - self._leaves
        sequences = self._with_room[free_space].pop()
        self._refresh(free_space)
        return free_space, sequences

    def _refresh(self, free_space: int) -> None:
        node = self._leaves + free_space
        self._tree[node] = free_space if self._with_room[free_space] else 0
        while node := node // 2:
            self._tree[node] = max(self._tree[2 * node], self._tree[2 * node + 1])


def plan_runs(histogram: Mapping[int, int], capacity: int) -> Iterator[PackingRun]:
    """Yield packing runs, given the number of chunks of each length. Sequence IDs start at 0.

    Each length splits at most one range in three, and a range that is used in full loses more than
    half its free space, so there are fewer than ``2 * capacity * (log2(capacity) + 2)`` runs.
    """
    open_sequences = OpenSequences(capacity)
    open_sequences.add(capacity, range(sum(histogram.values())))
    for length in sorted(histogram, reverse=True):
        placed = 0
        while remaining := histogram[length] - placed:
            free_space, sequences = open_sequences.take_tightest(length)
            # A sequence remains the best fit as long as it can hold another chunk of this length.
            per_sequence = min(free_space // length, remaining)
            filled = sequences[: remaining // per_sequence]
            yield PackingRun(
                length,
                placed,
                per_sequence * len(filled),
                filled.start,
                per_sequence,
                capacity - free_space,
            )
            placed += per_sequence * len(filled)
            open_sequences.add(free_space, sequences[len(filled) :])
            open_sequences.add(free_space - per_sequence * length, filled)
