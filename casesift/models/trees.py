"""NumPy routines that run within a task on a single node, subtree or tree of a forest.

The root has ID 1, and the children of node n are 2n and 2n + 1. `bins` has one row per feature and `counts` one
per label; their columns are profiles, which are the distinct combinations of feature values.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from casesift.tasks import ship_module_to_executors

# Splits are evaluated at bin boundaries. This is enough for one bin per whole year of age.
FEATURE_BINS = 128

LEAF = -1
NODE_DTYPE = np.dtype(
    [
        ("number", "i8"),
        ("feature", "i1"),
        ("last_left_bin", "u1"),
        ("share", "f8"),
        ("gain", "f8"),
    ]
)


class SplitRules(NamedTuple):
    """Parameters for split selection. Each row of `choices` is a possible subset of candidate features for a node."""

    seed: int
    max_depth: int
    min_leaf_rows: int
    choices: np.ndarray
    class_weights: tuple[float, float]

    def offered(self, tree: int, node_ids: np.ndarray) -> np.ndarray:
        """Return each node's candidate features, selected by hash so that every task gets the same result."""
        hashes = node_ids.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        hashes += np.random.SeedSequence([self.seed, tree]).generate_state(1, np.uint64)
        for multiplier in (0xBF58476D1CE4E5B9, 0x94D049BB133111EB):
            hashes = (hashes ^ (hashes >> 30)) * np.uint64(multiplier)
        return self.choices[(hashes >> 32) % len(self.choices)]


class Tree(NamedTuple):
    """A fitted tree stored in level order. The right child is at `left + 1`, and a leaf points to itself."""

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    share: np.ndarray

    def leaves(self, inputs: np.ndarray) -> np.ndarray:
        """Return the leaf index for each row of feature values."""
        values = inputs.ravel()
        row_offsets = np.arange(0, inputs.size, inputs.shape[1])
        node_idx = np.zeros(len(inputs), int)
        while True:
            next_idx = self.left.take(node_idx) + (
                values.take(row_offsets + self.feature.take(node_idx))
                > self.threshold.take(node_idx)
            )
            if np.array_equal(next_idx, node_idx):
                return node_idx
            node_idx = next_idx


def read_trees(table: pa.Table) -> list[Tree]:
    """Deserialize the rows of a forest table into trees."""
    trees = []
    for row in zip(table["feature"], table["threshold"], table["share"]):
        features, thresholds, probabilities = (cell.values.to_numpy() for cell in row)
        is_split = features != LEAF
        left_children = np.where(
            is_split, 2 * is_split.cumsum() - 1, np.arange(len(features))
        )
        trees.append(Tree(features.clip(0), thresholds, left_children, probabilities))
    return trees


def choose_splits(
    rules: SplitRules,
    node_ids: np.ndarray,
    candidate_features: np.ndarray,
    feature_stats: Sequence[tuple],
) -> np.ndarray:
    """Return the nodes with their best splits.

    `feature_stats` holds one tuple of (indices into `node_ids`, bins, counts) per column of `candidate_features`.
    """
    nodes = np.zeros(len(node_ids), NODE_DTYPE)
    nodes["number"], nodes["feature"] = node_ids, LEAF
    for feature, stats in zip(candidate_features.T, feature_stats):
        gain, last_left_bin, nodes["share"] = _find_best_splits(
            rules, len(node_ids), *stats
        )
        is_better = (gain > nodes["gain"]) & (node_ids < 1 << rules.max_depth)
        for name, values in (
            ("feature", feature),
            ("last_left_bin", last_left_bin),
            ("gain", gain),
        ):
            nodes[name][is_better] = values[is_better]
    return nodes


def grow_subtree(
    rules: SplitRules, tree: int, root_id: int, bins: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Build the subtree rooted at `root_id` from the sampled profiles that reach it."""
    num_profiles = bins.shape[1]
    node_ids, profile_idx, node_idx, levels = (
        np.array([root_id]),
        np.arange(num_profiles),
        np.zeros(num_profiles, int),
        [],
    )

    def get_bins(feature: np.ndarray) -> np.ndarray:
        return bins.take(
            (feature.astype(int) * num_profiles).take(node_idx) + profile_idx
        )

    while len(node_ids):
        candidate_features = rules.offered(tree, node_ids)
        nodes = choose_splits(
            rules,
            node_ids,
            candidate_features,
            [(node_idx, get_bins(feature), counts) for feature in candidate_features.T],
        )
        levels.append(nodes)
        is_split = nodes["feature"] != LEAF
        if not is_split.all():
            active_idx = np.flatnonzero(is_split.take(node_idx))
            profile_idx, node_idx, counts = (
                profile_idx.take(active_idx),
                node_idx.take(active_idx),
                counts.take(active_idx, axis=1),
            )
        node_idx = (2 * is_split.cumsum() - 2).take(node_idx) + (
            get_bins(nodes["feature"]) > nodes["last_left_bin"].take(node_idx)
        )
        node_ids = (2 * node_ids[is_split, None] + [0, 1]).ravel()
    return prune_tree(np.concatenate(levels))


def truncate_to_depth(nodes: np.ndarray, depth: int) -> np.ndarray:
    """Truncate a tree to `depth`. This equals training to that depth, since splits do not depend on the depth limit."""
    truncated = nodes[nodes["number"] < 2 << depth]
    truncated["feature"][truncated["number"] >= 1 << depth] = LEAF
    return truncated


def prune_tree(nodes: np.ndarray) -> np.ndarray:
    """Collapse subtrees whose leaves all predict the same label. `nodes` must be sorted by ID."""
    is_leaf = nodes["feature"] == LEAF
    is_severe = nodes["share"] > 0.5
    parents = np.flatnonzero(~is_leaf)
    same_label = is_severe[1::2] == is_severe[2::2]
    while (
        is_redundant := same_label & is_leaf[1::2] & is_leaf[2::2] & ~is_leaf[parents]
    ).any():
        is_leaf[parents[is_redundant]] = True
    keep_mask = np.append(True, np.repeat(~is_leaf[parents], 2))
    pruned = nodes[keep_mask]
    pruned["feature"][is_leaf[keep_mask]] = LEAF
    return pruned


def _find_best_splits(
    rules: SplitRules,
    node_count: int,
    node_idx: np.ndarray,
    bins: np.ndarray,
    counts: np.ndarray,
) -> tuple:
    """Return each node's best weighted Gini gain, the first bin that achieves it, and its severe-class probability."""
    keys, cum_counts = _cumulative_counts(
        node_idx * FEATURE_BINS + bins, counts, node_count * FEATURE_BINS
    )
    key_nodes = keys // FEATURE_BINS
    node_ends = np.flatnonzero(np.diff(key_nodes, append=node_count))
    cum_totals = cum_counts.take(node_ends, axis=1)
    totals = np.diff(cum_totals, prepend=0)
    right = cum_totals.take(key_nodes, axis=1) - cum_counts
    left = totals.take(key_nodes, axis=1) - right

    neg_weight, pos_weight = rules.class_weights
    left_weight, right_weight, total_weight = (
        neg_weight * side[0] + pos_weight * side[1] for side in (left, right, totals)
    )
    is_valid = np.minimum(left[0] + left[1], right[0] + right[1]) >= rules.min_leaf_rows
    numerator = (
        2 * (neg_weight * pos_weight * (left[0] * right[1] - left[1] * right[0])) ** 2
    )
    gain = np.divide(
        numerator,
        left_weight * right_weight * total_weight.take(key_nodes),
        out=np.zeros(len(keys)),
        where=is_valid,
    )

    best_gain = np.maximum.reduceat(gain, np.append(0, node_ends[:-1] + 1))
    best_idx = np.flatnonzero(gain == best_gain.take(key_nodes))
    first_best_idx = best_idx[np.diff(key_nodes.take(best_idx), prepend=-1) > 0]
    return (
        best_gain,
        keys.take(first_best_idx) % FEATURE_BINS,
        pos_weight * totals[1] / total_weight,
    )


def _cumulative_counts(
    keys: np.ndarray, counts: np.ndarray, key_range: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct keys and their cumulative counts.

    Most bins are empty at deep levels, so sparse keys are sorted instead of counted in a dense histogram.
    """
    if key_range <= 2 * len(keys):
        histogram = np.stack([np.bincount(keys, row, key_range) for row in counts])
        nonempty_keys = np.flatnonzero(histogram[0] + histogram[1] > 0)
        return nonempty_keys, histogram.take(nonempty_keys, axis=1).cumsum(axis=1)
    packed_keys = np.sort(keys << 32 | np.arange(len(keys)))
    keys = packed_keys >> 32
    run_ends = np.flatnonzero(np.append(keys[1:] != keys[:-1], True))
    return keys.take(run_ends), counts.take(packed_keys & 0xFFFFFFFF, axis=1).cumsum(
        axis=1
    ).take(run_ends, axis=1)


ship_module_to_executors(__name__)
