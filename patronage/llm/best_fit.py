"""Best-fit-decreasing bin packing, as in "Fewer Truncations Improve Language Modeling" (Ding et al., 2024)."""

import numpy as np


class OpenBins:
    """Open bins indexed by free space, with O(log capacity) lookup.

    Leaf ``r`` of the segment tree holds ``r`` if some bin has exactly that much free space, and 0 otherwise.
    Each internal node holds the maximum of its children.
    """

    def __init__(self, capacity: int) -> None:
        self._leaves = 1 << capacity.bit_length()
        self._most_room = [0] * (2 * self._leaves)
        self._bins: list[list[int]] = [[] for _ in range(capacity + 1)]

    def add(self, bin_id: int, free_space: int) -> None:
        self._bins[free_space].append(bin_id)
        if len(self._bins[free_space]) == 1:
            self._set_leaf(free_space, free_space)

    def take_tightest(self, size: int) -> tuple[int, int] | None:
        """Pop the best-fit bin for ``size`` and return its id and free space, or None if no bin fits."""
        if self._most_room[1] < size:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._most_room[2 * node] < size)
        free_space = node - self._leaves
        bin_id = self._bins[free_space].pop()
        if not self._bins[free_space]:
            self._set_leaf(free_space, 0)
        return bin_id, free_space

    def _set_leaf(self, free_space: int, value: int) -> None:
        tree = self._most_room
        node = self._leaves + free_space
        tree[node] = value
        while node := node // 2:
            tree[node] = max(tree[2 * node], tree[2 * node + 1])


def best_fit_decreasing(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """Return the zero-based bin id of each item.

    Sizes must be between 1 and ``capacity``. Items of equal size are packed in input order.
    """
    open_bins, num_bins = OpenBins(capacity), 0
    bin_ids = np.empty(len(sizes), np.int64)
    order = np.argsort(-sizes, kind="stable")
    for item_idx, size in zip(order.tolist(), sizes[order].tolist(), strict=True):
        bin_id, free_space = open_bins.take_tightest(size) or (num_bins, capacity)
        bin_ids[item_idx], num_bins = bin_id, max(num_bins, bin_id + 1)
        if free_space > size:
            open_bins.add(bin_id, free_space - size)
    return bin_ids
