"""The class-balanced random forest that scores a report's risk of a severe outcome."""

import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import astuple, dataclass, replace
from itertools import combinations, pairwise

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asinh, col, count_if, floor, spark_partition_id, when

from casesift import paths
from casesift.errors import MissingInputError, TooFewRowsError
from casesift.execution import cached, create_literal_df, materialize
from casesift.functions.codes import is_alert
from casesift.models.growth import LABEL_COUNTS, TREE_SCHEMA, GrowthState, grow_trees
from casesift.models.trees import FEATURE_BINS, SplitRules
from casesift.models.voting import Forest
from casesift.operators.features import encode_features
from casesift.operators.sampling import (
    TrainTestSplit,
    compute_class_weights,
    lookup_by_label,
)
from casesift.vocabulary import DEFAULT_SEED, MODEL_FEATURES, MIN_TRAINING_ROWS

# Values with a relative difference below about 1 / VALUE_RESOLUTION may be merged when computing bin edges.
VALUE_RESOLUTION = 10_000

# A task that samples from profiles holds its entire partition in memory.
MAX_ROWS_PER_TASK = 100_000

MAX_FEATURES_RULES = {"sqrt": math.sqrt, "log2": math.log2}
PARAMS_SCHEMA = "trees int, max_depth int, min_leaf_rows int, max_features string"
METADATA_SCHEMA = f"{PARAMS_SCHEMA}, features array<string>, split_seed long, cohort string, uid string"


@dataclass(frozen=True)
class ForestParams:
    """Random forest hyperparameters."""

    trees: int = 100
    max_depth: int = 10
    min_leaf_rows: int = 10
    max_features: str = "sqrt"

    def features_per_split(self, feature_count: int) -> int:
        """Apply the `max_features` rule, rounding down (MLlib rounds up) but keeping at least two where available."""
        return min(
            feature_count,
            max(2, int(MAX_FEATURES_RULES[self.max_features](feature_count))),
        )

    def split_rule(self, feature_count: int) -> tuple[int, int]:
        """Return the hyperparameters that control node splits: minimum rows per leaf and features per split."""
        return self.min_leaf_rows, self.features_per_split(feature_count)


DEFAULT_PARAMS = ForestParams()


@dataclass(frozen=True)
class SeverityModel:
    """A fitted forest with its hyperparameters, feature order, and the seed and cohort of its train/test split."""

    forest: Forest
    setting: ForestParams
    features: tuple[str, ...]
    split_seed: int | None = None
    cohort: str | None = None

    def score(self, design: DataFrame) -> DataFrame:
        """Add `score`, the probability of a severe outcome, and `prediction` to design matrix rows."""
        scored_df = self.forest.with_score(design, self.features)
        return scored_df.withColumn("prediction", is_alert(col("score")).cast("int"))

    def score_eligible(
        self, features: DataFrame, passthrough_columns: Sequence[str]
    ) -> DataFrame:
        """Score batch or streaming output of `extract_report_features`. Ineligible rows are kept with a null score."""
        key_columns = [*passthrough_columns, "report_id", "eligible"]
        scored_df = self.score(encode_features(features, key_columns))
        result_columns = [
            when(col("eligible"), col(name)).alias(name)
            for name in ("score", "prediction")
        ]
        return scored_df.select(*key_columns, *result_columns)

    def importances(self) -> list[tuple[str, float]]:
        """Return (feature, normalized Gini importance) pairs, sorted by descending importance and then by name."""
        feature_importances = zip(self.features, self.forest.importances())
        return sorted(feature_importances, key=lambda pair: (-pair[1], pair[0]))

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the model, overwriting any existing one. Metadata is written last and marks the save as complete."""
        self.forest.table.write.mode("overwrite").parquet(f"{folder}/forest")
        fields = (
            *astuple(self.setting),
            self.features,
            self.split_seed,
            self.cohort,
            self.forest.uid,
        )
        metadata_df = create_literal_df(spark, [fields], METADATA_SCHEMA)
        metadata_df.write.mode("overwrite").options(
            **paths.SUCCESS_MARKER_OPTIONS
        ).json(f"{folder}/forest/description")

    @staticmethod
    def is_saved(spark: SparkSession, folder: str) -> bool:
        """Return whether `folder` contains a complete saved model."""
        return paths.has_success_marker(spark, f"{folder}/forest/description")

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "SeverityModel":
        """Load a model written by `save`."""
        if not cls.is_saved(spark, folder):
            raise MissingInputError(f"no saved model in {folder}")
        metadata_df = spark.read.schema(METADATA_SCHEMA).json(
            f"{folder}/forest/description"
        )
        *param_values, features, split_seed, cohort, uid = metadata_df.first()
        # Materialize the trees so that this model is unaffected if its files are later overwritten.
        forest = Forest(
            materialize(spark.read.schema(TREE_SCHEMA).parquet(f"{folder}/forest")), uid
        )
        if not forest.getNumTrees:
            raise MissingInputError(
                f"the model in {folder} has no table of trees; train it again"
            )
        return cls(
            forest, ForestParams(*param_values), tuple(features), split_seed, cohort
        )


@dataclass(frozen=True)
class TrainingSet:
    """Weighted design matrix rows, with their aggregated `profiles` cached on the executors for reuse across fits."""

    rows: DataFrame
    seed: int
    profiles: DataFrame
    cuts: dict[str, np.ndarray]
    class_weights: tuple[float, float]

    def fit(
        self,
        params: ForestParams = DEFAULT_PARAMS,
        features: Sequence[str] = MODEL_FEATURES,
    ) -> SeverityModel:
        """Fit a forest on some or all of the features."""
        return self.fit_family([params], features)[0]

    def fit_family(
        self, param_group: Sequence[ForestParams], features: Sequence[str]
    ) -> list[SeverityModel]:
        """Fit a forest per parameter set in a `group_compatible_params` group. Results match independent fits."""
        ((min_leaf_rows, features_per_split),) = {
            params.split_rule(len(features)) for params in param_group
        }
        feature_subsets = np.array(
            list(combinations(range(len(features)), features_per_split))
        )
        shapes = [(params.trees, params.max_depth) for params in param_group]
        rules = SplitRules(
            self.seed % 2**64,
            max(depth for _, depth in shapes),
            min_leaf_rows,
            feature_subsets,
            self.class_weights,
        )
        growth_state = GrowthState(
            shapes, rules, {name: self.cuts[name] for name in features}
        )
        trees_df = materialize(grow_trees(self.profiles, growth_state))
        return [
            SeverityModel(
                Forest(trees_df.filter(col("forest") == forest_id).drop("forest")),
                params,
                tuple(features),
            )
            for forest_id, params in enumerate(param_group)
        ]


def group_compatible_params(
    param_grid: Sequence[ForestParams], feature_count: int
) -> list[list[ForestParams]]:
    """Group parameter sets that differ only in tree count and depth, and so can be trained together."""
    params_by_rule = {}
    for params in param_grid:
        params_by_rule.setdefault(params.split_rule(feature_count), []).append(params)
    return list(params_by_rule.values())


def count_profiles(design: DataFrame) -> DataFrame:
    """Count `negatives` and `positives` per profile (distinct combination of feature values) in a design matrix."""
    counts = [
        count_if(col("label") == label).alias(name)
        for label, name in enumerate(LABEL_COUNTS)
    ]
    return materialize(design.groupBy(*MODEL_FEATURES).agg(*counts))


@contextmanager
def training_set(design: DataFrame, seed: int = DEFAULT_SEED) -> Iterator[TrainingSet]:
    """Yield a `TrainingSet` with balanced class weights and cached report counts per profile.

    Bootstrap sampling is seeded by partition and row position, so partitioning and sort order depend only on the data.
    The same rows produce the same samples on any cluster, and a lost partition is recomputed identically.
    """
    counts_df = count_profiles(design)
    profile_count, *label_counts = counts_df.agg(
        F.count("*"), *map(F.sum, LABEL_COUNTS)
    ).first()
    class_counts = {label: count for label, count in enumerate(label_counts) if count}
    if not class_counts:
        raise TooFewRowsError("there are no reports to train on")
    weights = compute_class_weights(class_counts)
    weighted_df = design.select(
        "report_id", *MODEL_FEATURES, "label", lookup_by_label(weights).alias("weight")
    )
    partitioned_df = counts_df.repartition(
        training_partitions(profile_count), *MODEL_FEATURES
    )
    class_weights = weights.get(0, 0.0), weights.get(1, 0.0)
    with cached(
        partitioned_df.sortWithinPartitions(*MODEL_FEATURES).withColumn(
            "block", spark_partition_id()
        )
    ) as profiles:
        yield TrainingSet(
            weighted_df,
            seed,
            profiles,
            _compute_bin_edges(profiles, class_weights),
            class_weights,
        )


def fit_forest(
    design: DataFrame, params: ForestParams = DEFAULT_PARAMS, seed: int = DEFAULT_SEED
) -> SeverityModel:
    """Fit one forest on all the given design matrix rows."""
    with training_set(design, seed) as train_set:
        return train_set.fit(params)


def fit_on_split(
    split: TrainTestSplit, params: ForestParams = DEFAULT_PARAMS
) -> SeverityModel:
    """Fit one forest on a split's training rows, recording the seed and cohort so the test set can be reproduced."""
    return replace(
        fit_forest(split.train, params, split.seed),
        split_seed=split.seed,
        cohort=split.cohort,
    )


def training_partitions(row_count: int) -> int:
    """Return the number of partitions to use for training.

    Each task emits partial results for every open node, so more tasks speed up the scan but slow down the merge. The
    optimum grows with the square root of the row count, until the per-task memory limit requires more partitions.
    """
    optimal_partitions = 2 ** round(math.log2(max(1.0, row_count / 8000)) / 2)
    return max(optimal_partitions, math.ceil(row_count / MAX_ROWS_PER_TASK))


def require_trainable(row_count: int) -> None:
    """Raise `TooFewRowsError` if the cohort is too small to train on."""
    if row_count <= MIN_TRAINING_ROWS:
        raise TooFewRowsError(
            f"training needs more than {MIN_TRAINING_ROWS} reports, but there are {row_count}"
        )


def _compute_bin_edges(
    profiles: DataFrame, class_weights: tuple[float, float]
) -> dict[str, np.ndarray]:
    """Compute bin edges per feature. The number of ranges collected is bounded by the value span, not the row count."""
    values_df = profiles.unpivot(
        list(LABEL_COUNTS), list(MODEL_FEATURES), "feature", "value"
    )
    buckets = values_df.groupBy("feature", floor(asinh("value") * VALUE_RESOLUTION))
    bucket_stats_df = buckets.agg(
        F.min("value"), F.max("value"), *map(F.sum, LABEL_COUNTS)
    )
    ranges = {name: [] for name in MODEL_FEATURES}
    for name, _, min_value, max_value, negatives, positives in sorted(
        bucket_stats_df.collect()
    ):
        ranges[name].append(
            (
                min_value,
                max_value,
                negatives * class_weights[0] + positives * class_weights[1],
            )
        )
    return {
        name: _bin_edges_from_ranges(feature_ranges)
        for name, feature_ranges in ranges.items()
    }


def _bin_edges_from_ranges(ranges: Sequence[tuple[float, float, float]]) -> np.ndarray:
    """Place edges between all adjacent ranges, or at approximate weighted quantiles if there are too many ranges."""
    target_weight = sum(weight for *_, weight in ranges) / FEATURE_BINS
    cumulative_weight = 0.0
    edges = []
    for (_, current_max, weight), (next_min, _, next_weight) in pairwise(ranges):
        cumulative_weight += weight
        if len(
            ranges
        ) <= FEATURE_BINS or cumulative_weight + next_weight / 2 > target_weight * (
            len(edges) + 1
        ):
            edges.append((current_max + next_min) / 2)
    return np.array(edges)
