"""An R-tree over count vectors that computes upper bounds on set overlap without comparing the sets directly.

Shingles are hashed into buckets, and each set is represented by its vector of per-bucket counts. The overlap of two
sets is at most the sum of their element-wise minima. Using a node's upper corner in that sum bounds the overlap with
every set in the node. See Zhang, Li, Wang, Zhang, Xing and Yuan, "An efficient framework for exact set similarity
search using tree structure indexes" (ICDE 2017).
"""

from collections.abc import Sequence
from fractions import Fraction
from typing import NamedTuple

import numpy as np

from casesift.tasks import ship_module_to_executors

LEAF_SIZE = 16
FAN_OUT = 4


class CountTreeNode(NamedTuple):
    """An R-tree node with its member indices, bounding box upper corner, min and max set sizes, and children."""

    members: np.ndarray
    upper: np.ndarray
    smallest: int
    largest: int
    children: list


def meets_threshold(
    overlap: np.ndarray, sizes: np.ndarray, other_sizes: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Check whether the Jaccard similarity is at least `threshold`, using exact integer arithmetic."""
    return threshold.denominator * overlap >= threshold.numerator * (
        sizes + other_sizes - overlap
    )


def find_candidate_pairs(
    vectors: Sequence[np.ndarray], labels: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Return a symmetric boolean matrix of the pairs that have different labels and pass the overlap bound.

    Vector lengths may be different powers of two. One tree is built per length, with longer vectors folded down to
    that length, so each pair is bounded using as many buckets as its shorter vector has.
    """
    lengths = np.array([len(vector) for vector in vectors])
    is_candidate = labels[:, None] != labels
    for num_buckets in np.unique(lengths):
        rows = np.flatnonzero((lengths >= num_buckets) & is_candidate.any(axis=1))
        if len(rows) > 1:
            folded = np.array(
                [vectors[row].reshape(-1, num_buckets).sum(axis=0) for row in rows]
            )
            is_candidate[rows[:, None], rows] &= _search_tree(
                folded, labels[rows], threshold
            )
    return is_candidate


def _search_tree(
    counts: np.ndarray, labels: np.ndarray, threshold: Fraction
) -> np.ndarray:
    sizes = counts.sum(axis=1, dtype=np.int64)
    counts = counts.astype(np.min_scalar_type(counts.max()))
    is_candidate = np.zeros((len(counts), len(counts)), bool)

    all_indices = np.arange(len(counts))
    stack = [(_bulk_load(counts, sizes, all_indices), all_indices)]
    while stack:
        node, probes = stack.pop()
        # Each pair only needs to be probed from the side with the larger label.
        probes = probes[labels[probes] > labels[node.members].min()]
        bound = (
            np.minimum(counts[probes], node.upper)
            .sum(axis=1, dtype=np.int64)
            .clip(max=node.largest)
        )
        probes = probes[
            meets_threshold(
                bound, sizes[probes], np.maximum(bound, node.smallest), threshold
            )
        ]
        if node.children and len(probes):
            stack += [(child, probes) for child in node.children]
        elif len(probes):
            bounds = np.minimum(counts[probes, None], counts[node.members]).sum(
                axis=2, dtype=np.int64
            )
            is_candidate[probes[:, None], node.members] = meets_threshold(
                bounds, sizes[probes, None], sizes[node.members], threshold
            )
    return is_candidate | is_candidate.T


def _bulk_load(
    counts: np.ndarray, sizes: np.ndarray, members: np.ndarray
) -> CountTreeNode:
    """Build the tree top-down, splitting on set size or a coordinate, whichever has the widest range."""
    points = counts[members]
    member_sizes = sizes[members]
    children = []
    if len(members) > LEAF_SIZE:
        axes = np.column_stack([member_sizes, points])
        order = np.argsort(axes[:, np.ptp(axes, axis=0).argmax()], kind="stable")
        num_children = min(FAN_OUT, -(-len(members) // LEAF_SIZE))
        children = [
            _bulk_load(counts, sizes, subset)
            for subset in np.array_split(members[order], num_children)
        ]
    return CountTreeNode(
        members, points.max(axis=0), member_sizes.min(), member_sizes.max(), children
    )


ship_module_to_executors(__name__)
