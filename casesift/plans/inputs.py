"""Shared helpers that build job inputs from a data directory."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession

from casesift.errors import JobError
from casesift.execution import (
    bounded_tasks,
    run_concurrently,
    repartition_for_hash_join,
)
from casesift.models.forest import SeverityModel, fit_on_split, require_trainable
from casesift.operators.features import encode_features, build_feature_matrix
from casesift.operators.sampling import TEST_FRACTION, TrainTestSplit, split_rows
from casesift.sources.tables import is_catalog_source, read_tables
from casesift.vocabulary import WATCHLIST


def read_feature_matrix(
    spark: SparkSession, data_dir: str, watchlist: Sequence[str] = WATCHLIST
) -> DataFrame:
    """Build the feature matrix lazily from the stored tables, so Spark can prune whatever a job does not use."""
    return build_feature_matrix(
        *read_tables(spark, data_dir, "reports", "patients", "drugs", "outcomes"),
        watchlist,
    )


def read_design_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feature matrix encoded for the model."""
    return encode_features(read_feature_matrix(spark, data_dir))


@contextmanager
def whole_feature_matrix(
    spark: SparkSession, data_dir: str, watchlist: Sequence[str] = WATCHLIST
) -> Iterator[DataFrame]:
    """Yield the feature matrix for full evaluation inside the context, with bounded task size and one shuffle per table.

    Published catalog tables are bucketed by report and need no shuffle.
    """
    reports, patients, drugs, outcomes = read_tables(
        spark, data_dir, "reports", "patients", "drugs", "outcomes"
    )
    child_tables = [patients, drugs, outcomes]
    with bounded_tasks(drugs):
        if not is_catalog_source(data_dir):
            child_tables = run_concurrently(
                spark,
                lambda df: repartition_for_hash_join(df, "report_id"),
                child_tables,
            )
        yield build_feature_matrix(reports, *child_tables, watchlist)


def build_training_split(
    spark: SparkSession, data_dir: str, seed: int, test_share: Fraction = TEST_FRACTION
) -> TrainTestSplit:
    """Split the design matrix into training and test sets, raising if it has too few rows to train on."""
    with whole_feature_matrix(spark, data_dir) as matrix:
        split = split_rows(encode_features(matrix), seed, test_share)
    require_trainable(split.row_count)
    return split


def restore_model_split(
    spark: SparkSession, data_dir: str, model: SeverityModel
) -> TrainTestSplit:
    """Rebuild a model's train/test split, raising unless the tables still contain the same reports and labels."""
    split = (
        None
        if model.split_seed is None
        else build_training_split(spark, data_dir, model.split_seed)
    )
    if split is None or split.cohort != model.cohort:
        raise JobError(
            f"the model was not trained on the cohort in {data_dir}, so its held-out reports are unknown"
        )
    return split


def model_folder(output_dir: str) -> str:
    """Return the directory where a job saves its trained model."""
    return f"{output_dir}/model"


def load_or_train_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    model_dir: str | None,
    seed: int,
) -> SeverityModel:
    """Load the model in `model_dir`, defaulting to the one under `output_dir`, which is trained untuned on first use."""
    if model_dir is None:
        model_dir = model_folder(output_dir)
        if not SeverityModel.is_saved(spark, model_dir):
            fit_on_split(build_training_split(spark, data_dir, seed)).save(
                spark, model_dir
            )
    return SeverityModel.load(spark, model_dir)
