"""Jobs that split the cohort, and fit, tune, evaluate and apply the random forest severity model.

Every job that fits a forest fails if the cohort has 500 reports or fewer.
"""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from casesift.execution import (
    run_concurrently,
    create_literal_df,
    materialize,
    new_scratch_path,
    releases_intermediates,
)
from casesift.frames import union_all
from casesift.models.forest import SeverityModel, fit_forest, fit_on_split
from casesift.models.search import (
    NUM_CANDIDATES,
    select_best_trial,
    cross_validate,
    sample_params,
    build_trial_table,
)
from casesift.operators import metrics
from casesift.operators.features import extract_report_features
from casesift.operators.ranking import risk_sort_order, with_rank
from casesift.operators.sampling import (
    NUM_FOLDS,
    TrainTestSplit,
    compute_class_weights,
    count_by_label,
    allocate_test_counts,
    split_rows,
)
from casesift.plans.inputs import (
    model_folder,
    read_design_matrix,
    load_or_train_model,
    restore_model_split,
    build_training_split,
)
from casesift.sources.report_files import StagingArea, scan_reports
from casesift.sources.tables import write_audit_metrics, write_table, write_tables
from casesift.vocabulary import DEFAULT_SEED


def stratified_split(
    spark: SparkSession, data_dir: str, *, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Split the cohort 80/20 at random with exact stratification. Deterministic for the same rows and seed."""
    return _read_split_labels(spark, data_dir, seed).select(
        "report_id", "label", "subset"
    )


def stratified_folds(
    spark: SparkSession, data_dir: str, *, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Assign the training reports to three stratified folds. Test reports have no fold."""
    return _read_split_labels(spark, data_dir, seed).select(
        "report_id", "label", "fold"
    )


def balanced_class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute class weights for training that compensate for severe reports being the minority class."""
    counts = count_by_label(read_design_matrix(spark, data_dir))
    train_counts = {
        label: counts[label] - test_count
        for label, test_count in allocate_test_counts(counts).items()
    }
    rows = [
        (label, counts[label], train_counts[label], weight)
        for label, weight in sorted(compute_class_weights(train_counts).items())
    ]
    return create_literal_df(
        spark, rows, "label int, cohort_rows long, train_rows long, weight double"
    )


def forest_holdout_scores(
    spark: SparkSession, data_dir: str, *, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Fit one class-balanced forest without tuning and score the held-out reports. Training reports get no score."""
    split = build_training_split(spark, data_dir, seed)
    return _with_training_rows(fit_on_split(split).score(split.test), split.train)


@releases_intermediates
def randomized_search_results(
    spark: SparkSession,
    data_dir: str,
    *,
    seed: int = DEFAULT_SEED,
    candidates: int = NUM_CANDIDATES,
) -> DataFrame:
    """Compare randomly sampled hyperparameters by three-fold cross-validated average precision on the training set."""
    split = build_training_split(spark, data_dir, seed)
    return build_trial_table(
        spark, cross_validate(split, sample_params(seed, candidates), seed)
    )


@releases_intermediates
def train_severity_model(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    seed: int = DEFAULT_SEED,
    candidates: int = NUM_CANDIDATES,
) -> DataFrame:
    """Split the cohort, tune the forest, refit the best candidate on the full training set and score the holdout set.

    The model is saved under `model/` for later scoring, alongside `holdout_scores` and `training_reports`. Search
    results, holdout metrics, the classification report and feature importances go to the audit directory and the log.
    """
    output_dir = output_dir or new_scratch_path(spark, "training")
    split = build_training_split(spark, data_dir, seed)
    trials = cross_validate(split, sample_params(seed, candidates), seed)
    model = fit_on_split(split, select_best_trial(trials).setting)
    model.save(spark, model_folder(output_dir))
    scored = _write_holdout_scores(model, split, output_dir)
    audit_metrics = {
        "search_results": build_trial_table(spark, trials),
        "holdout_quality": metrics.compute_ranking_metrics(scored),
        "classification_report": metrics.build_classification_report(
            metrics.compute_confusion_counts(scored)
        ),
        "feature_importances": _build_importance_table(spark, model),
    }
    write_audit_metrics(spark, audit_metrics, output_dir)
    training_reports = write_table(
        split.train.select("report_id", "label", "subset"),
        output_dir,
        "training_reports",
    )
    return _with_training_rows(scored, training_reports)


@releases_intermediates
def evaluate_severity_model(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    model_dir: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Evaluate a forest on its holdout set and return a single row of metrics.

    The forest is loaded from `model_dir`, or else fitted untuned. A saved model is evaluated on its original holdout
    set regardless of `seed`, and the job fails if the cohort has changed since training. Also writes the supporting
    tables: `holdout_scores`, `pr_curve` with the baseline for plotting, and `classification_report`.
    """
    output_dir = output_dir or new_scratch_path(spark, "evaluation")
    if model_dir:
        model = SeverityModel.load(spark, model_dir)
        split = restore_model_split(spark, data_dir, model)
    else:
        split = build_training_split(spark, data_dir, seed)
        model = fit_on_split(split)
    scored = _write_holdout_scores(model, split, output_dir)
    threshold_metrics = metrics.compute_threshold_metrics(scored)
    confusion = metrics.compute_confusion_counts(scored)
    summary = metrics.summarize_threshold_metrics(threshold_metrics).first()
    curve = metrics.compute_pr_curve(threshold_metrics).withColumn(
        "baseline", lit(summary.baseline)
    )
    write_tables(
        spark,
        {
            "pr_curve": curve,
            "classification_report": metrics.build_classification_report(confusion),
        },
        output_dir,
    )

    positive_class_metrics = metrics.class_metric_columns(1)
    return confusion.select(
        lit(split.row_count - split.test_count).cast("long").alias("train_rows"),
        col("report_count").alias("test_rows"),
        col("positives").alias("test_positives"),
        lit(summary.baseline).alias("baseline"),
        col("true_alerts").alias("true_positives"),
        (col("alerts") - col("true_alerts")).alias("false_positives"),
        *[
            positive_class_metrics[name].alias(name)
            for name in ("precision", "recall", "f1")
        ],
        metrics.accuracy().alias("accuracy"),
        *[
            lit(summary[name]).cast("double").alias(name)
            for name in ("average_precision", "pr_auc", "lift")
        ],
    )


@releases_intermediates
def feature_importance_ranking(
    spark: SparkSession, data_dir: str, *, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Rank the seven features by normalized Gini importance in an untuned forest."""
    return _build_importance_table(
        spark, fit_on_split(build_training_split(spark, data_dir, seed))
    )


def score_backlog(
    spark: SparkSession, data_dir: str, *, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Score and rank the full cohort for triage, using out-of-fold predictions to avoid label leakage."""
    split = build_training_split(spark, data_dir, seed, test_share=Fraction(0))

    def score_fold(fold: int) -> DataFrame:
        model = fit_forest(split.rows.filter(col("fold") != fold), seed=seed)
        scored = model.score(split.rows.filter(col("fold") == fold))
        return materialize(scored.select("report_id", "label", "fold", "score"))

    scored_folds = run_concurrently(spark, score_fold, range(NUM_FOLDS))
    return with_rank(union_all(scored_folds), risk_sort_order(), "queue_rank")


@releases_intermediates
def score_report_files(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    staging_dir: str | None = None,
    model_dir: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Score newly received report files with a saved model, without loading them into the tables first.

    Features are computed as in training. A report without usable demographics is marked ineligible.
    The result overwrites the `file_scores` table. Without `model_dir`, a model is trained and saved on first use.
    """
    output_dir = output_dir or new_scratch_path(spark, "scoring")
    reports = scan_reports(
        StagingArea.open(spark, data_dir, staging_dir).report_files()
    )
    model = load_or_train_model(spark, data_dir, output_dir, model_dir, seed)
    keys = ["path", "report_index"]
    return write_table(
        model.score_eligible(extract_report_features(reports, keys), keys),
        output_dir,
        "file_scores",
    )


def _read_split_labels(spark: SparkSession, data_dir: str, seed: int) -> DataFrame:
    return split_rows(
        read_design_matrix(spark, data_dir).select("report_id", "label"), seed
    ).rows


def _write_holdout_scores(
    model: SeverityModel, split: TrainTestSplit, output_dir: str
) -> DataFrame:
    scored = model.score(split.test).select(
        "report_id", "label", "subset", "score", "prediction"
    )
    return write_table(scored, output_dir, "holdout_scores")


def _with_training_rows(scored: DataFrame, train: DataFrame) -> DataFrame:
    return union_all([scored, train]).select(
        "report_id", "label", "subset", "score", "prediction"
    )


def _build_importance_table(spark: SparkSession, model: SeverityModel) -> DataFrame:
    rows = [
        (feature, importance, rank)
        for rank, (feature, importance) in enumerate(model.importances(), 1)
    ]
    return create_literal_df(
        spark, rows, "feature string, importance double, importance_rank int"
    )
