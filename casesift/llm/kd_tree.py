"""Exact maximum inner product search over the integer vectors of one shard, using a k-d tree."""

import heapq
from collections.abc import Iterator
from itertools import count
from typing import NamedTuple

import numpy as np

from casesift.tasks import ship_module_to_executors

LEAF_SIZE = 128
# Nearby queries traverse the tree as one batch, so their scores can be computed as matrix products.
QUERY_BATCH_SIZE = 512
MAX_SCORE = 2**63 - 1
MIN_SCORE = -MAX_SCORE


class Node(NamedTuple):
    """A k-d tree node: its sorted row indices, their minimum bounding box, and two children unless it is a leaf."""

    rows: np.ndarray
    low: np.ndarray
    high: np.ndarray
    children: list


def build_tree(
    vectors: np.ndarray, leaf_size: int, rows: np.ndarray | None = None
) -> Node:
    """Build a k-d tree by splitting at the median of the widest dimension until each leaf fits `leaf_size`."""
    rows = np.arange(len(vectors)) if rows is None else np.sort(rows)
    points, children = vectors[rows], []
    low, high = points.min(axis=0), points.max(axis=0)
    if len(rows) > leaf_size:
        order = rows[np.argsort(points[:, np.argmax(high - low)], kind="stable")]
        children = [
            build_tree(vectors, leaf_size, child_rows)
            for child_rows in np.array_split(order, 2)
        ]
    return Node(rows, low, high, children)


def top_k(
    ids: np.ndarray,
    vectors: np.ndarray,
    query_ids: np.ndarray,
    queries: np.ndarray,
    min_scores: np.ndarray,
    k: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return query ids, vector ids and scores of each query's top `k` non-self matches at or above its min score."""
    # Floating point is much faster, and is exact as long as no sum can exceed 2^53.
    fits_float64 = (
        int(np.abs(vectors).max()) * int(np.abs(queries).max()) * vectors.shape[1]
        < 2**53
    )
    order = np.argsort(ids, kind="stable")
    ids, (vectors, queries) = ids[order], (
        matrix.astype(float if fits_float64 else object)
        for matrix in (vectors[order], queries)
    )

    root, results = build_tree(vectors, LEAF_SIZE), []
    for batch in _collect_leaf_rows(build_tree(queries, QUERY_BATCH_SIZE)):
        buffer = _TopKBuffer(min_scores[batch], k, len(ids))
        for leaf, query_idx in _traverse_best_first(root, queries[batch], buffer):
            is_self_match = query_ids[batch[query_idx], None] == ids[leaf.rows]
            buffer.offer(
                query_idx,
                leaf.rows,
                _clip_to_int64(queries[batch[query_idx]] @ vectors[leaf.rows].T),
                is_self_match,
            )
        is_filled = buffer.rows < len(ids)
        results.append(
            (
                np.repeat(query_ids[batch], is_filled.sum(axis=1)),
                ids[buffer.rows[is_filled]],
                buffer.scores[is_filled],
            )
        )
    return tuple(map(np.concatenate, zip(*results)))


class _TopKBuffer:
    """Running top-k rows per query, best first. Empty slots hold the query's min score and an out-of-range row."""

    def __init__(self, min_scores: np.ndarray, k: int, sentinel_row: int):
        self.scores = np.repeat(min_scores[:, None], k, axis=1)
        self.rows = np.full((len(min_scores), k), sentinel_row)
        self._vacant = sentinel_row

    def would_enter(
        self, query_idx: np.ndarray, scores: np.ndarray, min_row: int
    ) -> np.ndarray:
        """Return whether each score, at row `min_row` or later, could displace its query's k-th result."""
        kth_scores = self.scores[query_idx, -1]
        return (scores > kth_scores) | (scores == kth_scores) & (
            min_row < self.rows[query_idx, -1]
        )

    def offer(
        self,
        query_idx: np.ndarray,
        rows: np.ndarray,
        scores: np.ndarray,
        is_excluded: np.ndarray,
    ) -> None:
        """Merge candidate rows and their scores into the top-k results of the given queries."""
        scores[is_excluded] = MIN_SCORE
        can_improve = self.would_enter(query_idx, scores.max(axis=1), rows[0])
        query_idx = query_idx[can_improve]
        scores = np.hstack([self.scores[query_idx], scores[can_improve]])
        rows = np.hstack(
            [
                self.rows[query_idx],
                np.where(is_excluded[can_improve], self._vacant, rows),
            ]
        )
        top_idx = (
            np.arange(len(query_idx))[:, None],
            np.lexsort((rows, -scores))[:, : self.rows.shape[1]],
        )
        self.scores[query_idx], self.rows[query_idx] = scores[top_idx], rows[top_idx]


def _traverse_best_first(
    root: Node, queries: np.ndarray, buffer: _TopKBuffer
) -> Iterator[tuple[Node, np.ndarray]]:
    """Yield leaves by descending upper bound, each with the queries whose current top-k it could still improve."""
    positive = np.maximum(queries, 0)
    negative = np.minimum(queries, 0)
    tie_breaker = count()
    heap = [
        (
            0,
            next(tie_breaker),
            root,
            np.arange(len(queries)),
            np.full(len(queries), MAX_SCORE),
        )
    ]
    while heap:
        _, _, node, query_idx, upper_bounds = heapq.heappop(heap)
        query_idx = query_idx[buffer.would_enter(query_idx, upper_bounds, node.rows[0])]
        if not len(query_idx):
            continue
        if not node.children:
            yield node, query_idx
        for child in node.children:
            # The bounding box corner farthest in the query's direction gives an upper bound on the score.
            upper_bounds = _clip_to_int64(
                positive[query_idx] @ child.high + negative[query_idx] @ child.low
            )
            heapq.heappush(
                heap,
                (
                    -upper_bounds.max(),
                    next(tie_breaker),
                    child,
                    query_idx,
                    upper_bounds,
                ),
            )


def _collect_leaf_rows(node: Node) -> list[np.ndarray]:
    return [rows for child in node.children for rows in _collect_leaf_rows(child)] or [
        node.rows
    ]


def _clip_to_int64(scores: np.ndarray) -> np.ndarray:
    return (
        scores.clip(MIN_SCORE, MAX_SCORE) if scores.dtype == object else scores
    ).astype(np.int64)


ship_module_to_executors(__name__)
