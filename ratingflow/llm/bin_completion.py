"""Bin completion (Korf, 2003): branch-and-bound bin packing that fills one bin at a time, run within a single task."""

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np

Bins = list[list[int]]


def best_fit_decreasing(sizes: Iterable[int], capacity: int) -> Bins:
    """Pack items in descending size order, placing each in the fullest bin that has room for it."""
    bins: Bins = []
    bins_by_free_space: dict[int, Bins] = defaultdict(list)
    free_space_mask = 0
    for size in sorted(sizes, reverse=True):
        if fit_mask := free_space_mask >> size:
            free_space = size + _lowest_set_bit(fit_mask)
            target_bin = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                free_space_mask ^= 1 << free_space
        else:
            free_space, target_bin = capacity, []
            bins.append(target_bin)
        target_bin.append(size)
        bins_by_free_space[free_space - size].append(target_bin)
        free_space_mask |= 1 << free_space - size
    return bins


def pack_by_bin_completion(sizes: list[int], capacity: int, steps: int) -> Bins:
    """Pack ``sizes``, each from 1 to ``capacity``, into the fewest bins found within ``steps`` search steps.

    Each search node takes the largest remaining item and branches on the undominated completions of its bin, least
    waste first. A branch is pruned when its waste so far plus a lower bound on future waste rules out beating the
    incumbent. Best fit decreasing provides the initial incumbent and completes the current branch if the step limit
    is exceeded. If the search finishes within the limit, the result is optimal.
    """
    incumbent = best_fit_decreasing(sizes, capacity)
    unpacked = _UnpackedItems(sizes, capacity, steps)
    lower_bound = unpacked.fewest_bins()
    packed_bins: Bins = []
    branch_stack: list[Iterator[list[int]]] = []
    try:
        while len(incumbent) > lower_bound:
            bin_budget = len(incumbent) - 1 - len(packed_bins)
            if unpacked.fewest_bins() <= bin_budget:
                if unpacked.total == 0:
                    incumbent = list(packed_bins)
                    continue
                branch_stack.append(
                    unpacked.completions(
                        most_waste=bin_budget * capacity - unpacked.total
                    )
                )
            while branch_stack and (completion := next(branch_stack[-1], None)) is None:
                branch_stack.pop()
            if not branch_stack:
                break
            packed_bins[len(branch_stack) - 1 :] = [completion]
    except _StepLimitExceeded:
        remaining = Counter(sizes) - Counter(chain.from_iterable(packed_bins))
        return min(
            incumbent,
            packed_bins + best_fit_decreasing(remaining.elements(), capacity),
            key=len,
        )
    return incumbent


def _lowest_set_bit(bits: int) -> int:
    return (bits & -bits).bit_length() - 1


class _StepLimitExceeded(Exception):
    pass


class _UnpackedItems:
    """Multiset of unpacked items. The items a generator yields stay removed from it until that generator resumes."""

    def __init__(self, sizes: list[int], capacity: int, steps: int) -> None:
        self._capacity = capacity
        self._steps = steps
        self._histogram = np.bincount(np.array(sizes, np.int64), minlength=capacity + 1)
        self._counts = memoryview(self._histogram)
        self._present = sum(1 << size for size in set(sizes))
        self._lengths = np.arange(capacity + 1)
        self.total = sum(sizes)

    def fewest_bins(self) -> int:
        """Return the Martello-Toth lower bound: space beside large items is wasted unless small items can fill it."""
        half = (self._capacity + 1) // 2
        unfilled = (
            self._histogram[: -half - 1 : -1] - self._histogram[:half]
        ) * self._lengths[:half]
        return -(-(self.total + int(unfilled.cumsum().max())) // self._capacity)

    def completions(self, most_waste: int) -> Iterator[list[int]]:
        """Yield the undominated bins that contain the largest item, in ascending order of waste."""
        largest = self._present.bit_length() - 1
        self._change(largest, -1)
        free_space = self._capacity - largest
        if self._counts[free_space]:
            # A single item that fills the free space exactly dominates every other completion.
            self._change(free_space, -1)
            yield [largest, free_space]
            self._change(free_space, 1)
        else:
            eligible_total = int(
                self._histogram[: free_space + 1] @ self._lengths[: free_space + 1]
            )
            for waste in range(
                max(free_space - eligible_total, 0), min(free_space, most_waste) + 1
            ):
                for subset in self._exact_sums(free_space - waste, largest):
                    if not self._is_dominated(subset, waste):
                        yield [largest, *subset]
                if self._counts[free_space - waste]:
                    break
        self._change(largest, 1)

    def _change(self, size: int, delta: int) -> None:
        self._counts[size] += delta
        self.total += size * delta
        if self._counts[size] in (0, delta):
            self._present ^= 1 << size

    def _exact_sums(self, target: int, max_size: int) -> Iterator[list[int]]:
        """Yield every subset of items no larger than ``max_size`` that sums to ``target``, largest items first."""
        if target == 0:
            yield []
            return
        candidate_mask = self._present & (2 << min(target, max_size)) - 1
        min_size = _lowest_set_bit(candidate_mask)
        while candidate_mask:
            size = candidate_mask.bit_length() - 1
            candidate_mask ^= 1 << size
            for copies in range(min(self._counts[size], target // size), 0, -1):
                self._steps -= 1
                if self._steps < 0:
                    raise _StepLimitExceeded
                remainder = target - copies * size
                if 0 < remainder < min_size:
                    continue
                self._change(size, -copies)
                for smaller_items in self._exact_sums(remainder, size - 1):
                    yield [size] * copies + smaller_items
                self._change(size, copies)

    def _is_dominated(self, subset: list[int], waste: int) -> bool:
        """Check if an unpacked item could be added to ``subset``, or replace several of its items or a smaller one."""
        single_item_sums = multi_item_sums = 0
        for size in subset:
            multi_item_sums |= (single_item_sums | multi_item_sums) << size
            single_item_sums |= 1 << size
        subset_sums = single_item_sums | multi_item_sums | 1
        return bool(multi_item_sums & self._present) or any(
            subset_sums << gain & self._present for gain in range(1, waste + 1)
        )
