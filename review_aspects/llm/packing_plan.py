"""Bin packing on a histogram of lengths.

Pieces of equal length are interchangeable, so planning needs at most ``capacity`` counts regardless
of the number of pieces, and each step fills a whole run of identical sequences at once.
"""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator, Mapping
from typing import NamedTuple


class PlacementRun(NamedTuple):
    """Placement of ``pieces`` consecutive equal-length pieces, ``per_sequence`` in each sequence."""

    length: int
    first_rank: int
    pieces: int
    first_sequence: int
    per_sequence: int
    first_offset: int


def plan_packing(histogram: Mapping[int, int], capacity: int) -> list[PlacementRun]:
    """Place all dominating sets, then pack the remainder with best-fit decreasing.

    Each length closes or splits only a few groups of identical sequences, so the number of runs
    depends on the capacity and not on the counts.
    """
    fixed_sets, remaining = reduce_by_dominance(histogram, capacity)
    plan = _PackingPlan()
    for lengths, copies in fixed_sets:
        first_sequence, offset = plan.open(copies), 0
        for length in lengths:
            plan.place(length, first_sequence, copies, 1, offset)
            offset += length
    _pack_best_fit(plan, remaining, capacity)
    return plan.runs


def reduce_by_dominance(
    histogram: Mapping[int, int], capacity: int
) -> tuple[list[tuple[tuple[int, ...], int]], Counter]:
    """Apply the reduction procedure of Martello and Toth (1990).

    Returns the dominating sets as ``(lengths, copies)`` pairs, and the remaining histogram.

    A set of up to three pieces dominates if every other way to fill the sequence of its first piece
    can be swapped into it. Some optimal packing then contains that set. Removing pieces only
    removes alternatives, so a set is repeated as many times as the remaining counts allow.
    """
    remaining = +Counter(histogram)
    fixed_sets, changed = [], True
    while changed:
        changed = False
        for length in sorted(remaining, reverse=True):
            while remaining[length] and (
                lengths := _find_dominating_set(length, remaining, capacity)
            ):
                required = Counter(lengths)
                copies = min(
                    remaining[member] // count for member, count in required.items()
                )
                remaining -= Counter(
                    {member: count * copies for member, count in required.items()}
                )
                fixed_sets.append((lengths, copies))
                changed = True
    return fixed_sets, remaining


def _find_dominating_set(
    length: int, remaining: Counter, capacity: int
) -> tuple[int, ...] | None:
    free_space = capacity - length
    if remaining[free_space] > (free_space == length):
        return (length, free_space)
    # Three copies of each length are enough to determine how many more pieces can fit.
    candidates = [
        candidate
        for candidate in sorted(remaining)
        if candidate <= free_space
        for _ in range(min(3, remaining[candidate] - (candidate == length)))
    ]
    if not candidates:
        return (length,)
    if len(candidates) >= 3 and sum(candidates[:3]) <= free_space:
        return None
    largest = candidates[-1]
    pairs = list(_iter_best_fit_pairs(candidates, free_space))
    if all(longer + shorter <= largest for longer, shorter in pairs):
        return (length, largest)
    first, second = pairs[0]
    if first == largest and all(
        shorter <= second or longer + shorter <= first for longer, shorter in pairs
    ):
        return (length, first, second)
    return None


def _iter_best_fit_pairs(
    sorted_lengths: list[int], free_space: int
) -> Iterator[tuple[int, int]]:
    """Yield each length, longest first, paired with the longest preceding length that also fits."""
    for index, longer in reversed(list(enumerate(sorted_lengths))):
        num_fitting = bisect_left(sorted_lengths, free_space - longer + 1, hi=index)
        if num_fitting:
            yield longer, sorted_lengths[num_fitting - 1]


class _PackingPlan:
    """Accumulates placement runs, allocating sequence IDs and per-length piece ranks."""

    def __init__(self):
        self.runs: list[PlacementRun] = []
        self._sequences = 0
        self._placed = Counter()

    def open(self, num_sequences: int) -> int:
        self._sequences += num_sequences
        return self._sequences - num_sequences

    def place(
        self,
        length: int,
        first_sequence: int,
        num_sequences: int,
        per_sequence: int,
        offset: int,
    ) -> None:
        self.runs.append(
            PlacementRun(
                length,
                self._placed[length],
                num_sequences * per_sequence,
                first_sequence,
                per_sequence,
                offset,
            )
        )
        self._placed[length] += num_sequences * per_sequence


def _pack_best_fit(plan: _PackingPlan, histogram: Counter, capacity: int) -> None:
    groups: list[tuple[int, int, int]] = (
        []
    )  # (free_space, first_sequence, num_sequences), ascending
    for length, num_pieces in sorted(histogram.items(), reverse=True):
        while num_pieces:
            best_fit_index = bisect_left(groups, (length,))
            if best_fit_index < len(groups):
                free_space, first_sequence, num_sequences = groups.pop(best_fit_index)
            else:
                free_space = capacity
                num_sequences = max(1, num_pieces // (capacity // length))
                first_sequence = plan.open(num_sequences)
            # After receiving a piece, a sequence remains the best fit as long as another one fits.
            per_sequence = min(free_space // length, num_pieces)
            num_used = min(num_sequences, num_pieces // per_sequence)
            plan.place(
                length, first_sequence, num_used, per_sequence, capacity - free_space
            )
            num_pieces -= num_used * per_sequence
            insort(
                groups, (free_space - per_sequence * length, first_sequence, num_used)
            )
            if num_used < num_sequences:
                insort(
                    groups,
                    (free_space, first_sequence + num_used, num_sequences - num_used),
                )
