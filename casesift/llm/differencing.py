"""Balanced packing of items into windows using multiway differencing (Karmarkar and Karp, 1982)."""

import heapq
import math

import numpy as np

from casesift.tasks import ship_module_to_executors


def partition(lengths: np.ndarray, num_windows: int) -> np.ndarray:
    """Return a window index for each item such that window loads are approximately equal.

    Each item starts as its own partition with a single non-empty window. The two partitions with the largest spread
    between maximum and minimum load are merged, pairing the heaviest windows with the lightest, until one remains. A
    partition is stored as the loads of its non-empty windows in descending order, plus a representative item for each.
    """
    parents = np.arange(len(lengths))
    heap = [
        (-length, item, np.array([length]), np.array([item]))
        for item, length in enumerate(lengths.tolist())
    ]
    heapq.heapify(heap)
    while len(heap) > 1:
        _, partition_id, loads, items = heapq.heappop(heap)
        _, _, other_loads, other_items = heapq.heappop(heap)
        # Fill empty windows with the other partition's heaviest, then merge the rest into the lightest non-empty ones.
        num_empty = num_windows - len(loads)
        num_merged = len(other_loads) - num_empty
        if num_merged > 0:
            loads[-num_merged:] += other_loads[num_empty:][::-1]
            parents[other_items[num_empty:][::-1]] = items[-num_merged:]
        loads = np.concatenate([loads, other_loads[:num_empty]])
        items = np.concatenate([items, other_items[:num_empty]])
        order = np.argsort(-loads, kind="stable")
        loads, items = loads[order], items[order]
        spread = loads[0] - (loads[-1] if len(loads) == num_windows else 0)
        heapq.heappush(heap, (-int(spread), partition_id, loads, items))

    while not np.array_equal(grandparents := parents[parents], parents):
        parents = grandparents
    return np.unique(parents, return_inverse=True)[1]


def assign_windows(
    lengths: np.ndarray, capacity: int, most_windows: float = math.inf
) -> np.ndarray | None:
    """Assign items to windows without exceeding `capacity`. Return None if that takes more than `most_windows`.

    The window count starts at its lower bound and is scaled by the ratio of maximum load to capacity on each retry.
    """
    num_windows = math.ceil(lengths.sum() / capacity)
    while num_windows <= most_windows:
        assignments = partition(lengths, num_windows)
        max_load = np.bincount(assignments, lengths).max(initial=0)
        if max_load <= capacity:
            return assignments
        num_windows = math.ceil(num_windows * max_load / capacity)
    return None


ship_module_to_executors(__name__)
