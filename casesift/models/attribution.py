"""Decision-path feature attribution for random forest scores.

Each step from a node to a child changes the fraction of severe reports, and that change is attributed to the node's
split feature. Averaged over the trees, the root value plus a report's feature contributions equals its score.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, lit

from casesift.models.forest import SeverityModel
from casesift.models.trees import Tree
from casesift.tasks import ship_module_to_executors


def with_effects(model: SeverityModel, design: DataFrame) -> DataFrame:
    """Add `score`, `base_score` and `effects` (an array of contributions in model feature order) to a design matrix."""
    trees = model.forest.trees

    def compute_contributions(*columns: pa.Array) -> pa.Array:
        contributions = _compute_path_contributions(
            trees, np.column_stack([column.to_numpy() for column in columns])
        )
        return pa.FixedSizeListArray.from_arrays(
            contributions.ravel(), contributions.shape[1]
        ).cast(pa.list_(pa.float64()))

    contributions = arrow_udf(compute_contributions, "array<double>")(*model.features)
    base_score = lit(float(np.mean([tree.share[0] for tree in trees])))
    return model.forest.score_each(design, model.features).withColumns(
        {"base_score": base_score, "effects": contributions}
    )


def _compute_path_contributions(
    trees: Sequence[Tree], inputs: np.ndarray
) -> np.ndarray:
    contributions = np.zeros(inputs.shape)
    for tree in trees:
        contributions += _compute_node_contributions(tree, inputs.shape[1]).take(
            tree.leaves(inputs), axis=0
        )
    return contributions / len(trees)


def _compute_node_contributions(tree: Tree, feature_count: int) -> np.ndarray:
    """Return the cumulative feature contributions along the path from the root to each node."""
    contributions = np.zeros((len(tree.share), feature_count))
    nodes = np.array([0])
    while len(parents := nodes[tree.left[nodes] != nodes]):
        nodes = (tree.left[parents, None] + [0, 1]).ravel()
        parents = parents.repeat(2)
        contributions[nodes] = contributions[parents]
        contributions[nodes, tree.feature[parents]] += (
            tree.share[nodes] - tree.share[parents]
        )
    return contributions


ship_module_to_executors(__name__)
