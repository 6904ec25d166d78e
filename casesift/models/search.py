"""Random forest hyperparameter search using cross-validated average precision.

MLlib's `CrossValidator` would use the same class weights for all folds and keep only each candidate's mean. Here class
weights are computed from each fit's own training rows, and the metric is reported per fold.
"""

import random
from collections import ChainMap
from collections.abc import Sequence
from contextlib import ExitStack
from dataclasses import astuple, dataclass
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from casesift.execution import run_concurrently, create_literal_df, materialize
from casesift.frames import union_all
from casesift.models.forest import (
    PARAMS_SCHEMA,
    ForestParams,
    count_profiles,
    group_compatible_params,
    training_set,
)
from casesift.models.voting import Forest
from casesift.operators.metrics import compute_ranking_metrics_from_counts
from casesift.operators.sampling import NUM_FOLDS, TrainTestSplit
from casesift.vocabulary import DEFAULT_SEED, MODEL_FEATURES

# Candidate values for each field of `ForestParams`.
SEARCH_SPACE = {
    "trees": (100, 200),
    "max_depth": (10, 15, 20),
    "min_leaf_rows": (2, 5, 10),
    "max_features": ("sqrt", "log2"),
}
NUM_CANDIDATES = 8


@dataclass(frozen=True)
class Trial:
    """A parameter set and its average precision on each fold."""

    setting: ForestParams
    fold_aps: tuple[float, ...]

    @property
    def mean_ap(self) -> float:
        return sum(self.fold_aps) / len(self.fold_aps)


def sample_params(
    seed: int = DEFAULT_SEED, count: int = NUM_CANDIDATES
) -> list[ForestParams]:
    """Randomly sample parameter sets from the search space, deduplicating those that produce the same forest."""
    grid = [
        ForestParams(**dict(zip(SEARCH_SPACE, values)))
        for values in product(*SEARCH_SPACE.values())
    ]
    unique_params = {}
    for params in random.Random(seed).sample(grid, len(grid)):
        dedup_key = (
            params.trees,
            params.max_depth,
            params.min_leaf_rows,
            params.features_per_split(len(MODEL_FEATURES)),
        )
        unique_params.setdefault(dedup_key, params)
    return list(unique_params.values())[:count]


def cross_validate(
    split: TrainTestSplit, param_sets: Sequence[ForestParams], seed: int = DEFAULT_SEED
) -> list[Trial]:
    """Evaluate each parameter set on each training fold, fitting on the other folds. The test set is not used."""
    scored_df = _score_folds(split, param_sets, seed)
    metrics = compute_ranking_metrics_from_counts(
        scored_df, ["candidate", "fold"]
    ).collect()
    ap_scores = {(row.candidate, row.fold): row.average_precision for row in metrics}
    return [
        Trial(params, tuple(ap_scores[candidate, fold] for fold in range(NUM_FOLDS)))
        for candidate, params in enumerate(param_sets)
    ]


def select_best_trial(trials: Sequence[Trial]) -> Trial:
    """Return the trial with the highest mean average precision, taking the first on a tie."""
    return max(trials, key=lambda trial: trial.mean_ap)


def build_trial_table(spark: SparkSession, trials: Sequence[Trial]) -> DataFrame:
    """Return one row per trial, numbered from 1, with the best trial flagged."""
    best_trial = select_best_trial(trials)
    rows = [
        (
            candidate,
            *astuple(trial.setting),
            *trial.fold_aps,
            trial.mean_ap,
            trial is best_trial,
        )
        for candidate, trial in enumerate(trials, 1)
    ]
    fold_schema = ", ".join(f"fold{fold}_ap double" for fold in range(NUM_FOLDS))
    return create_literal_df(
        spark,
        rows,
        f"candidate int, {PARAMS_SCHEMA}, {fold_schema}, mean_ap double, is_best boolean",
    )


def _score_folds(
    split: TrainTestSplit, param_sets: Sequence[ForestParams], seed: int
) -> DataFrame:
    """Score each fold's aggregated profiles with each candidate. Per-candidate work never scans individual reports."""
    spark = split.rows.sparkSession
    train_df = split.train
    fold_col = col("fold")
    # Schedule the largest forests first to avoid stragglers.
    sorted_params = sorted(
        param_sets, key=lambda params: -params.trees * params.max_depth
    )
    fit_jobs = product(
        group_compatible_params(sorted_params, len(MODEL_FEATURES)), range(NUM_FOLDS)
    )
    validation_sets = run_concurrently(
        spark,
        lambda fold: count_profiles(train_df.filter(fold_col == fold)),
        range(NUM_FOLDS),
    )
    with ExitStack() as stack:
        train_sets = [
            stack.enter_context(training_set(train_df.filter(fold_col != fold), seed))
            for fold in range(NUM_FOLDS)
        ]

        def fit_fold(job: tuple[list[ForestParams], int]) -> dict:
            param_group, fold = job
            models = train_sets[fold].fit_family(param_group, MODEL_FEATURES)
            return {(model.setting, fold): model.forest.table for model in models}

        forest_tables = ChainMap(*run_concurrently(spark, fit_fold, fit_jobs))

    def score_fold(job: tuple[int, int]) -> DataFrame:
        candidate, fold = job
        scored_df = Forest(forest_tables[param_sets[candidate], fold]).score_profiles(
            validation_sets[fold], MODEL_FEATURES
        )
        tagged_df = scored_df.withColumns(
            {"candidate": lit(candidate), "fold": lit(fold)}
        )
        # Materialize the scores to release the forest, which may have millions of nodes.
        return materialize(tagged_df.drop(*MODEL_FEATURES))

    return union_all(
        run_concurrently(
            spark, score_fold, product(range(len(param_sets)), range(NUM_FOLDS))
        )
    )
