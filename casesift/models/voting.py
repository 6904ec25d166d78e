"""A fitted random forest, stored as a table of trees, that scores rows by averaging leaf probabilities."""

import math
import uuid
from collections.abc import Sequence
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    explode,
    lit,
    pmod,
    sequence,
    size,
    xxhash64,
)

from casesift.execution import materialize, repartition_if_small
from casesift.models.trees import Tree, read_trees
from casesift.tasks import ship_module_to_executors

# Forests of up to this many nodes are shipped to every task. Larger ones are sharded by tree and joined to the rows.
MAX_SENT_NODES = 500_000
GROVE_NODES = 2_000_000
BLOCK_PROFILES = 500_000

# Rows per tree traversal batch, sized so that the arrays fit in the CPU cache.
TRAVERSAL_BATCH_SIZE = 16_384


class Forest:
    """A model backed by the materialized output of `grow_trees`. `uid` and `getNumTrees` follow MLlib's naming."""

    def __init__(self, table: DataFrame, uid: str | None = None):
        self.table = table
        self.uid = uid or uuid.uuid4().hex
        summaries = sorted(
            table.select("tree", size("feature").alias("nodes"), "gains").collect()
        )
        self.getNumTrees = len(summaries)
        self.node_count = sum(tree.nodes for tree in summaries)
        self._gains = np.array([tree.gains for tree in summaries])

    @cached_property
    def trees(self) -> list[Tree]:
        """All trees, collected to the driver for shipping with tasks. Their size is bounded by the hyperparameters."""
        return read_trees(self.table.toArrow().sort_by("tree"))

    def importances(self) -> list[float]:
        """Return each feature's fraction of a tree's gain, averaged over trees and scaled to sum to 1 unless all are 0."""
        return _normalize_to_proportions(
            _normalize_to_proportions(self._gains).sum(axis=0)
        ).tolist()

    def with_score(self, df: DataFrame, features: Sequence[str]) -> DataFrame:
        """Add `score`, the mean severe-class probability across trees, to a batch or streaming DataFrame.

        In batch mode, each distinct feature vector is scored only once.
        """
        if df.isStreaming:
            return self.score_each(df, features)
        scores = materialize(
            self.score_profiles(materialize(df.select(*features).distinct()), features)
        )
        # Lead the join keys with a hash: sorting is much faster when the first key is nearly unique per profile.
        hashed_df, hashed_scores = (
            side.withColumn("_digest", xxhash64(*features)) for side in (df, scores)
        )
        return hashed_df.join(
            hashed_scores.hint("merge"), ["_digest", *features]
        ).select(*df.columns, "score")

    def score_profiles(self, profiles: DataFrame, features: Sequence[str]) -> DataFrame:
        """Add `score` to a materialized table of distinct rows, skipping the join back that `with_score` needs."""
        if self.node_count <= MAX_SENT_NODES:
            return self.score_each(repartition_if_small(profiles), features)
        return self._profile_votes(profiles, features).withColumn(
            "score", col("score") / self.getNumTrees
        )

    def score_each(self, df: DataFrame, features: Sequence[str]) -> DataFrame:
        """Add `score` without a shuffle by shipping all trees to every task."""
        trees = self.trees

        def sum_votes(*columns: pa.Array) -> pa.Array:
            return _deduplicated_votes(trees, columns)

        return df.withColumn(
            "score", arrow_udf(sum_votes, "double")(*features) / self.getNumTrees
        )

    def _profile_votes(self, profiles: DataFrame, features: Sequence[str]) -> DataFrame:
        """Sum the votes for each distinct profile by cogrouping every block of profiles with every shard of trees."""
        num_blocks = 1 + profiles.count() // BLOCK_PROFILES
        num_shards = math.ceil(self.node_count / GROVE_NODES)
        block_id = pmod(xxhash64(*features), lit(num_blocks))
        shard_id = col("tree") % num_shards
        block_keys = sequence(block_id * num_shards, (block_id + 1) * num_shards - 1)
        shard_keys = sequence(
            shard_id, lit(num_blocks * num_shards - 1), lit(num_shards)
        )
        grouped_profiles, grouped_trees = (
            side.withColumn("meeting", explode(group_keys))
            .repartition(num_blocks * num_shards, "meeting")
            .groupBy("meeting")
            for side, group_keys in ((profiles, block_keys), (self.table, shard_keys))
        )

        def sum_votes(profile_block: pa.Table, trees: pa.Table) -> pa.Table:
            votes = _votes(
                read_trees(trees), profile_block.select(list(features)).columns
            )
            return profile_block.drop_columns("meeting").append_column("score", votes)

        schema = profiles.withColumn("score", lit(None).cast("double")).schema
        shard_votes = grouped_profiles.cogroup(grouped_trees).applyInArrow(
            sum_votes, schema
        )
        return shard_votes.groupBy(profiles.columns).agg(F.sum("score").alias("score"))


def _deduplicated_votes(trees: Sequence[Tree], columns: Sequence[pa.Array]) -> pa.Array:
    """Compute `_votes` once per distinct row and map the results back to all rows."""
    inputs = np.column_stack([column.to_numpy() for column in columns])
    row_bytes = inputs.view(f"V{inputs.itemsize * len(columns)}").ravel()
    _, unique_idx, inverse_idx = np.unique(
        row_bytes, return_index=True, return_inverse=True
    )
    return _votes(trees, [column.take(unique_idx) for column in columns]).take(
        inverse_idx
    )


def _votes(trees: Sequence[Tree], columns: Sequence[pa.Array]) -> pa.Array:
    inputs = np.column_stack([column.to_numpy() for column in columns])
    votes = np.zeros(len(inputs))
    for tree in trees:
        for start in range(0, len(inputs), TRAVERSAL_BATCH_SIZE):
            batch = slice(start, start + TRAVERSAL_BATCH_SIZE)
            votes[batch] += tree.share.take(tree.leaves(inputs[batch]))
    return pa.array(votes)


def _normalize_to_proportions(values: np.ndarray) -> np.ndarray:
    totals = values.sum(axis=-1, keepdims=True)
    return np.divide(values, totals, out=np.zeros(values.shape), where=totals > 0)


ship_module_to_executors(__name__)
