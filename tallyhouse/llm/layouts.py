"""Plan sequence packing by piece length: exact fits first, then best-fit decreasing.

Planning works on a histogram of piece lengths. Each layout is repeated as often as the counts
allow, so time and memory depend on the sequence capacity and not on the corpus size.
"""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np

MAX_COMPLEMENT_PIECES = 3


class Layout(NamedTuple):
    """A packing pattern of ordered ``(length, count)`` pairs, shared by ``repeats`` sequences."""

    contents: tuple[tuple[int, int], ...]
    repeats: int


class SubsetSumIndex:
    """An index of the sums that one, two or three of the available pieces can form.

    ``_ways[n, total]`` counts the combinations of n available lengths that sum to ``total``. Sums
    are small integers, so they index the array directly.
    """

    def __init__(self, counts: Mapping[int, int], capacity: int) -> None:
        self.stock = np.zeros(capacity + 1, np.int64)
        self._ways = np.zeros((MAX_COMPLEMENT_PIECES + 1, capacity + 1), np.int64)
        self._ways[0, 0] = 1
        for length, count in counts.items():
            self.add(length, count)

    def add(self, length: int, count: int) -> None:
        """Add pieces to the index, or remove them if ``count`` is negative."""
        previous_count = self.stock[length]
        self.stock[length] += count
        if min(previous_count, self.stock[length]) < MAX_COMPLEMENT_PIECES:
            for size in range(1, MAX_COMPLEMENT_PIECES + 1):
                self._ways[size] -= self._ways_using(length, previous_count, size)
            for size in range(MAX_COMPLEMENT_PIECES, 0, -1):
                self._ways[size] += self._ways_using(length, self.stock[length], size)

    def longest(self, max_length: int) -> int:
        """Return the longest available length up to ``max_length``, or 0 if there is none."""
        return int(np.flatnonzero(self.stock[: max_length + 1]).max(initial=0))

    def complement(self, gap: int) -> list[int] | None:
        """Return the fewest available lengths (at most three) that sum to ``gap``, or None."""
        sizes = np.flatnonzero(self._ways[:, gap])
        return self._choose(int(sizes[0]), gap) if len(sizes) else None

    def _choose(self, size: int, total: int) -> list[int] | None:
        """Pick the subset with the largest minimum length, saving short pieces for small gaps."""
        if not self._ways[size, total]:
            return None
        if size <= 1:
            return [total] * size
        lengths = np.flatnonzero(self.stock[: total // size + 1])[::-1]
        for shortest in lengths[self._ways[size - 1, total - lengths] > 0].tolist():
            self.add(shortest, -1)
            rest = self._choose(size - 1, total - shortest)
            self.add(shortest, 1)
            if rest and rest[0] >= shortest:
                return [shortest, *rest]
        return None

    def _ways_using(self, length: int, count: int, size: int) -> np.ndarray:
        """Count subsets of ``size`` that include ``length``, given smaller ones that exclude it."""
        ways = np.zeros_like(self.stock)
        for copies in range(1, min(count, size, (len(ways) - 1) // length) + 1):
            ways[copies * length :] += self._ways[size - copies, : -copies * length]
        return ways


def plan_layouts(counts: Mapping[int, int], capacity: int) -> list[Layout]:
    """Plan layouts that pack exactly ``counts[length]`` pieces per length from 1 to ``capacity``.

    The last exact fits can leave pieces that pack poorly. While the plan exceeds the lower bound
    on sequence count, exponentially more exact layouts are repacked with best fit. The plan with
    the fewest sequences is returned.
    """
    exact, residual = plan_exact_layouts(counts, capacity)
    total_tokens = sum(length * count for length, count in counts.items())
    best_plan = exact + plan_best_fit_layouts(residual, capacity)
    repack_count = 1
    while exact and (sequence_count(best_plan) - 1) * capacity >= total_tokens:
        for contents, repeats in exact[-repack_count:]:
            residual.update({length: copies * repeats for length, copies in contents})
        exact = exact[:-repack_count]
        repack_count = 2 * repack_count
        best_plan = min(
            best_plan,
            exact + plan_best_fit_layouts(residual, capacity),
            key=sequence_count,
        )
    return best_plan


def sequence_count(layouts: list[Layout]) -> int:
    return sum(layout.repeats for layout in layouts)


def plan_exact_layouts(
    counts: Mapping[int, int], capacity: int
) -> tuple[list[Layout], Counter[int]]:
    """Return the layouts that fill a sequence exactly, and the residual piece counts.

    Each sequence starts with the longest piece, then adds the longest piece that fits until the
    remaining gap has an exact complement. Pieces that reach no exact fit go to the residual.
    """
    index = SubsetSumIndex(counts, capacity)
    layouts, residual = [], Counter()
    while index.longest(capacity):
        prefix, gap, complement = [], capacity, None
        while complement is None and (length := index.longest(gap)):
            index.add(length, -1)
            prefix.append(length)
            gap -= length
            complement = index.complement(gap)
        for length in prefix:
            index.add(length, 1)

        contents = Counter(prefix + (complement or []))
        repeats = int(
            min(index.stock[length] // copies for length, copies in contents.items())
        )
        for length, copies in contents.items():
            index.add(length, -copies * repeats)
        if complement is None:
            residual.update(
                {length: copies * repeats for length, copies in contents.items()}
            )
        else:
            layouts.append(Layout(tuple(contents.items()), repeats))
    return layouts, residual


def plan_best_fit_layouts(counts: Mapping[int, int], capacity: int) -> list[Layout]:
    """Pack pieces longest first into the fullest sequence that has room (best-fit decreasing)."""
    bins = [(capacity, Layout((), sum(counts.values())))]
    for length, remaining in sorted(counts.items(), reverse=True):
        while remaining:
            free_space, (contents, repeats) = bins.pop(bisect_left(bins, (length,)))
            copies = min(free_space // length, remaining)
            filled = min(repeats, remaining // copies)
            remaining -= filled * copies
            insort(
                bins,
                (
                    free_space - copies * length,
                    Layout((*contents, (length, copies)), filled),
                ),
            )
            if filled < repeats:
                insort(bins, (free_space, Layout(contents, repeats - filled)))
    return [layout for _, layout in bins if layout.contents]
