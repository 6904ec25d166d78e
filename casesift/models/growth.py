"""Distributed random forest training on profiles (distinct feature vectors) and their label counts.

Each tree samples each report a Poisson number of times, so the total for n identical reports is Poisson with n times
that mean. One draw per profile and label is therefore equivalent to a per-report bootstrap, and leaf sizes still count
sampled reports. MLlib cannot use pre-aggregated counts: it scans every report for every tree at every level.

Nodes with many profiles are split using a histogram that Spark aggregates across all partitions. For any other node,
the samples are shuffled into a single group, where its whole subtree is built.

Forests that differ only in tree count and depth are trained together: each tree is grown once, to the maximum depth
any of them needs, and truncated for the others.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, field, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp

from casesift.execution import create_literal_df
from casesift.models.trees import (
    LEAF,
    NODE_DTYPE,
    SplitRules,
    truncate_to_depth,
    choose_splits,
    grow_subtree,
    prune_tree,
)
from casesift.tasks import ship_module_to_executors

# Fraction of the training rows that each tree samples, with replacement.
BOOTSTRAP_FRACTION = 0.2

# Building a subtree takes on the order of a hundred bytes per profile.
MAX_BRANCH_PROFILES = 500_000

# Sampled profiles per task: the minimum that justifies a separate task, and the maximum one should process.
MIN_TASK_DRAWS, MAX_TASK_DRAWS = 50_000, 3_000_000

# Leaf probabilities are rounded to multiples of this, so their sum across trees is exact in any order.
SHARE_STEP = 2.0**-40

LABEL_COUNTS = ("negatives", "positives")
TREE_SCHEMA = "tree long, feature array<tinyint>, threshold array<double>, share array<double>, gains array<double>"
SAMPLE_SCHEMA = "tree long, node long, bins binary, counts binary"
HISTOGRAM_SCHEMA = "tree long, node long, feature long, bin long, negatives double, positives double, profiles long"
BRANCH_SCHEMA = "tree long, nodes binary"


@dataclass(frozen=True)
class GrowthState:
    """Training state: `cuts` holds each feature's bin edges and `crown` the upper nodes computed so far.

    `shapes` holds each forest's tree count and maximum depth. `rules` allows the largest of these depths.
    """

    shapes: Sequence[tuple[int, int]]
    rules: SplitRules
    cuts: dict[str, np.ndarray]
    crown: dict[tuple[int, int], np.void] = field(default_factory=dict)

    @property
    def tree_count(self) -> int:
        return max(num_trees for num_trees, _ in self.shapes)

    def depths(self, tree: int) -> dict[int, int]:
        """Return the tree's maximum depth in each forest that includes it."""
        return {
            forest: depth
            for forest, (num_trees, depth) in enumerate(self.shapes)
            if tree < num_trees
        }


def grow_trees(profiles: DataFrame, growth: GrowthState) -> DataFrame:
    """Return one row per `forest` and tree, with its nodes in level order and each feature's Gini gain in `gains`.

    `profiles` holds the feature and `LABEL_COUNTS` columns. Its partitions must have bounded size and deterministic
    row order, each with a unique ID in `block`.
    """
    sample_probability = 1 - exp(
        -BOOTSTRAP_FRACTION * (col("negatives") + col("positives"))
    )
    samples_per_tree = profiles.agg(F.sum(sample_probability)).first()[0] or 0
    large_nodes = {
        (tree, 1)
        for tree in range(growth.tree_count)
        if samples_per_tree > MAX_BRANCH_PROFILES
    }
    while large_nodes:
        growth, large_nodes = _split_large_nodes(profiles, growth, large_nodes)

    total_samples = samples_per_tree * growth.tree_count
    cores = profiles.sparkSession.sparkContext.defaultParallelism
    num_tasks = math.ceil(
        max(
            1,
            min(cores, total_samples / MIN_TASK_DRAWS),
            total_samples / MAX_TASK_DRAWS,
        )
    )
    samples = profiles.mapInArrow(
        partial(_pack_bootstrap_samples, growth), SAMPLE_SCHEMA
    ).repartition(num_tasks, "tree", "node")
    subtrees = samples.groupBy("tree", "node").applyInArrow(
        lambda group: _build_subtree(growth, group), BRANCH_SCHEMA
    )
    if growth.crown:
        upper_nodes = [
            (tree, node.tobytes()) for (tree, _), node in growth.crown.items()
        ]
        subtrees = subtrees.union(
            create_literal_df(profiles.sparkSession, upper_nodes, BRANCH_SCHEMA)
        )
    by_tree = subtrees.repartition(
        math.ceil(min(num_tasks, growth.tree_count) / 4), "tree"
    ).groupBy("tree")
    return by_tree.applyInArrow(
        lambda group: _assemble_trees(growth, group), f"{TREE_SCHEMA}, forest long"
    )


def _split_large_nodes(
    profiles: DataFrame, growth: GrowthState, crowded: set
) -> tuple[GrowthState, set]:
    """Split the nodes in `crowded`. Return the updated state and the children still too large for a single group."""
    histograms = profiles.mapInArrow(
        partial(_build_histograms, growth, crowded), HISTOGRAM_SCHEMA
    )
    agg_exprs = [F.sum(name).alias(name) for name in (*LABEL_COUNTS, "profiles")]
    by_node = (
        histograms.groupBy("tree", "node", "feature", "bin")
        .agg(*agg_exprs)
        .groupBy("tree", "node")
    )
    schema = f"{BRANCH_SCHEMA}, node long, child_profiles array<long>"
    splits = by_node.applyInArrow(
        lambda group: _split_node(growth.rules, group), schema
    ).collect()
    upper_nodes = growth.crown | {
        (row.tree, row.node): np.frombuffer(row.nodes, NODE_DTYPE)[0] for row in splits
    }
    child_sizes = {
        (row.tree, 2 * row.node + side): n
        for row in splits
        for side, n in enumerate(row.child_profiles)
    }
    return replace(growth, crown=upper_nodes), {
        child for child, n in child_sizes.items() if n > MAX_BRANCH_PROFILES
    }


def _draw_bootstrap_samples(
    growth: GrowthState, trees: Iterable[int], batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple]:
    """Sample a partition and yield (tree, node, bins, counts) per pending node. Every pass draws the same samples."""
    if not (batches := list(batches)):
        return
    partition = pa.Table.from_batches(batches)
    bins = np.array(
        [
            bin_edges.searchsorted(partition[name].to_numpy())
            for name, bin_edges in growth.cuts.items()
        ],
        np.uint8,
    )
    means = BOOTSTRAP_FRACTION * _to_matrix(partition, LABEL_COUNTS)
    for tree in trees:
        counts = np.random.default_rng(
            [growth.rules.seed, tree, 1 + partition["block"][0].as_py()]
        ).poisson(means)
        stack = [(1, np.flatnonzero(counts[0] + counts[1] > 0))]
        while stack:
            node_id, indices = stack.pop()
            node = growth.crown.get((tree, node_id))
            if node is None and len(indices):
                yield tree, node_id, bins.take(indices, axis=1), counts.take(
                    indices, axis=1
                )
            elif node is not None and node["feature"] != LEAF:
                is_right = bins[node["feature"]].take(indices) > node["last_left_bin"]
                stack += [
                    (2 * node_id, indices[~is_right]),
                    (2 * node_id + 1, indices[is_right]),
                ]


def _build_histograms(
    growth: GrowthState, crowded: set, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for tree, node_id, bins, counts in _draw_bootstrap_samples(
        growth, sorted({tree for tree, _ in crowded}), batches
    ):
        if (tree, node_id) not in crowded:
            continue
        for feature in growth.rules.offered(tree, np.array([node_id]))[0]:
            profile_counts = np.bincount(bins[feature])
            nonempty_bins = np.flatnonzero(profile_counts)
            group_key = {"tree": tree, "node": node_id, "feature": feature}
            key_columns = {
                name: np.full(len(nonempty_bins), value)
                for name, value in group_key.items()
            }
            label_sums = {
                name: np.bincount(bins[feature], row)[nonempty_bins]
                for name, row in zip(LABEL_COUNTS, counts)
            }
            yield pa.record_batch(
                {
                    **key_columns,
                    "bin": nonempty_bins,
                    **label_sums,
                    "profiles": profile_counts[nonempty_bins],
                }
            )


def _split_node(rules: SplitRules, histogram: pa.Table) -> pa.Table:
    tree = histogram["tree"][0].as_py()
    node_ids = histogram["node"].to_numpy()[:1]
    features, bins, profile_counts = _to_matrix(
        histogram, ("feature", "bin", "profiles")
    )
    counts = _to_matrix(histogram, LABEL_COUNTS)
    candidate_features = rules.offered(tree, node_ids)
    feature_stats = [
        (np.zeros(mask.sum(), int), bins[mask], counts[:, mask])
        for mask in features == candidate_features.T
    ]
    nodes = choose_splits(rules, node_ids, candidate_features, feature_stats)
    is_split_feature = features == nodes["feature"]
    is_right = bins > nodes["last_left_bin"]
    child_sizes = [
        int(profile_counts[is_split_feature & side].sum())
        for side in (~is_right, is_right)
    ]
    return pa.table(
        {
            "tree": [tree],
            "nodes": [nodes.tobytes()],
            "node": node_ids,
            "child_profiles": [child_sizes],
        }
    )


def _pack_bootstrap_samples(
    growth: GrowthState, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for tree, node_id, bins, counts in _draw_bootstrap_samples(
        growth, range(growth.tree_count), batches
    ):
        downcast_counts = counts.astype(np.min_scalar_type(counts.max()))
        yield pa.record_batch(
            {
                "tree": [tree],
                "node": [node_id],
                "bins": [bins.tobytes()],
                "counts": [downcast_counts.tobytes()],
            }
        )


def _build_subtree(growth: GrowthState, samples: pa.Table) -> pa.Table:
    tree = samples["tree"][0].as_py()
    node_id = samples["node"][0].as_py()
    bins = []
    counts = []
    for chunk in samples.to_pylist():
        bins.append(
            np.frombuffer(chunk["bins"], np.uint8).reshape(len(growth.cuts), -1)
        )
        bytes_per_count = len(chunk["counts"]) // (2 * bins[-1].shape[1])
        counts.append(
            np.frombuffer(chunk["counts"], f"u{bytes_per_count}").reshape(2, -1)
        )
    rules = growth.rules._replace(max_depth=max(growth.depths(tree).values()))
    nodes = grow_subtree(
        rules, tree, node_id, np.hstack(bins), np.hstack(counts).astype(float)
    )
    return pa.table({"tree": [tree], "nodes": [nodes.tobytes()]})


def _assemble_trees(growth: GrowthState, subtrees: pa.Table) -> pa.Table:
    tree = subtrees["tree"][0].as_py()
    nodes = np.frombuffer(b"".join(subtrees["nodes"].to_pylist()), NODE_DTYPE)
    nodes = nodes[nodes["number"].argsort(kind="stable")]
    rows = [
        {
            "tree": tree,
            **_tree_columns(growth, prune_tree(truncate_to_depth(nodes, depth))),
            "forest": forest,
        }
        for forest, depth in growth.depths(tree).items()
    ]
    return pa.Table.from_pylist(rows)


def _tree_columns(growth: GrowthState, nodes: np.ndarray) -> dict:
    thresholds = np.full(len(nodes), np.inf)
    gains = []
    for feature, bin_edges in enumerate(growth.cuts.values()):
        uses_feature = nodes["feature"] == feature
        thresholds[uses_feature] = bin_edges[nodes["last_left_bin"][uses_feature]]
        gains.append(nodes["gain"][uses_feature].sum())
    probabilities = np.round(nodes["share"] / SHARE_STEP) * SHARE_STEP
    return {
        "feature": nodes["feature"].copy(),
        "threshold": thresholds,
        "share": probabilities,
        "gains": gains,
    }


def _to_matrix(table: pa.Table, columns: Sequence[str]) -> np.ndarray:
    return np.stack([table[name].to_numpy() for name in columns])


ship_module_to_executors(__name__)
