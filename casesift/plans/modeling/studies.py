"""Jobs that interpret the severity model and validate its robustness."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, posexplode, sort_array, struct

from casesift.execution import (
    run_concurrently,
    create_literal_df,
    materialize,
    releases_intermediates,
    repartition_if_small,
)
from casesift.frames import unpivot_records
from casesift.functions.codes import indicator
from casesift.models.attribution import with_effects
from casesift.models.forest import (
    SeverityModel,
    count_profiles,
    fit_forest,
    fit_on_split,
    training_set,
)
from casesift.models.logistic import fit_odds_ratios
from casesift.operators.cuts import find_best_splits
from casesift.operators.features import encode_features
from casesift.operators.metrics import (
    compute_ranking_metrics_from_counts,
    compute_ranking_metrics,
)
from casesift.plans.inputs import (
    read_design_matrix,
    build_training_split,
    whole_feature_matrix,
)
from casesift.vocabulary import (
    DEFAULT_SEED,
    MODEL_FEATURES,
    MIN_TRAINING_ROWS,
    UNKNOWN_VALUE,
)

TEST_YEARS = (2023, 2024, 2025)
SURFACE_AGES = tuple(range(0, 101, 10))
SURFACE_DRUG_COUNTS = (1, 2, 5, 10, 20)
ADJUSTED_TERMS = (
    "patient_age",
    "male",
    "polypharmacy_count",
    "primary_suspect_count",
    "is_high_risk_drug",
)


@releases_intermediates
def out_of_time_validation(
    spark: SparkSession,
    data_dir: str,
    *,
    test_years: Sequence[int] = TEST_YEARS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Evaluate ranking performance on each test year using a forest fitted on all earlier years.

    This mirrors production use and exposes drift that a random split hides. A year is skipped if it has no reports,
    or too few earlier reports to train on.
    """
    year_col = col("report_year")
    with whole_feature_matrix(spark, data_dir) as matrix:
        design = materialize(encode_features(matrix).filter(year_col != UNKNOWN_VALUE))
    year_counts = dict(design.groupBy(year_col).count().collect())
    train_counts = {
        test_year: sum(n for year, n in year_counts.items() if year < test_year)
        for test_year in test_years
    }
    eligible_years = [
        year
        for year, n in train_counts.items()
        if year in year_counts and n > MIN_TRAINING_ROWS
    ]

    def evaluate_year(test_year: int) -> tuple:
        model = fit_forest(design.filter(year_col < test_year), seed=seed)
        metrics = _evaluate_model(model, design.filter(year_col == test_year))
        return (
            test_year,
            train_counts[test_year],
            metrics.report_count,
            metrics.baseline,
            metrics.average_precision,
        )

    results = run_concurrently(spark, evaluate_year, eligible_years)
    schema = "test_year int, train_rows long, test_rows long, baseline double, average_precision double"
    return create_literal_df(spark, results, schema)


@releases_intermediates
def reporter_type_ablation(
    spark: SparkSession, data_dir: str, *, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Measure how much model performance depends on reporter type by fitting with and without that feature.

    Doctors report more severe cases than patients do, so reporter type may predict severity without causing it.
    """
    split = build_training_split(spark, data_dir, seed)
    variants = {
        "all_features": MODEL_FEATURES,
        "without_reporter_type": [
            name for name in MODEL_FEATURES if name != "reporter_type"
        ],
    }
    test_profiles = count_profiles(split.test)
    with training_set(split.train, seed) as training:

        def evaluate_variant(features: Sequence[str]) -> Row:
            scored = training.fit(features=features).forest.score_profiles(
                test_profiles, features
            )
            return compute_ranking_metrics_from_counts(scored).first()

        variant_metrics = run_concurrently(spark, evaluate_variant, variants.values())
    rows = [
        (
            name,
            len(features),
            metrics.report_count,
            metrics.baseline,
            metrics.average_precision,
        )
        for (name, features), metrics in zip(variants.items(), variant_metrics)
    ]
    schema = "model_name string, feature_count int, test_rows long, baseline double, average_precision double"
    ap_change = col("average_precision") - variant_metrics[0].average_precision
    return create_literal_df(spark, rows, schema).withColumn("ap_change", ap_change)


def risk_surface(
    spark: SparkSession,
    data_dir: str,
    *,
    ages: Sequence[int] = SURFACE_AGES,
    medicines: Sequence[int] = SURFACE_DRUG_COUNTS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Compute the two-way partial dependence of predicted risk on age and drug count.

    At each grid point, every held-out report is scored with these two features fixed and the rest unchanged. Reports
    with identical remaining features are scored once and weighted by count, so the grid does not multiply the data.
    """
    split = build_training_split(spark, data_dir, seed)
    grid_cols = ("patient_age", "polypharmacy_count")
    profiles = split.test.groupBy(
        [name for name in MODEL_FEATURES if name not in grid_cols]
    ).count()
    grid = unpivot_records(
        *[dict(zip(grid_cols, map(lit, point))) for point in product(ages, medicines)]
    )
    scored = fit_on_split(split).forest.score_profiles(
        materialize(profiles.select("*", grid)), MODEL_FEATURES
    )
    mean_score = F.sum(col("score") * col("count")) / F.sum("count")
    return scored.groupBy(*grid_cols).agg(
        F.sum("count").alias("test_rows"), mean_score.alias("mean_score")
    )


@releases_intermediates
def backward_feature_elimination(
    spark: SparkSession, data_dir: str, *, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Identify unneeded features by repeatedly dropping the least important one and refitting until two remain.

    Each forest is fitted on two training folds and validated on the third, so the test set stays unseen.
    """
    train = build_training_split(spark, data_dir, seed).train
    features, models = list(MODEL_FEATURES), []
    with training_set(train.filter(col("fold") != 0), seed) as training:
        while len(features) >= 2:
            models.append(training.fit(features=features))
            features.remove(_least_important_feature(models[-1]))

    def summarize_model(model: SeverityModel) -> tuple:
        metrics = _evaluate_model(model, train.filter(col("fold") == 0))
        return (
            len(model.features),
            ",".join(model.features),
            _least_important_feature(model),
            metrics.average_precision,
        )

    schema = "feature_count int, features string, weakest_feature string, validation_ap double"
    return create_literal_df(
        spark, run_concurrently(spark, summarize_model, models), schema
    )


def explain_report_scores(
    spark: SparkSession,
    data_dir: str,
    *,
    model_dir: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Compute per-feature contributions to each report's score, ranked from most positive to most negative.

    `base_score` and a report's effects sum to its score. The forest is loaded from `model_dir`, or else fitted untuned.
    Feature vectors are deduplicated first, so the trees are traversed once per distinct vector.
    """
    if model_dir:
        model = SeverityModel.load(spark, model_dir)
        with whole_feature_matrix(spark, data_dir) as matrix:
            design = materialize(encode_features(matrix))
    else:
        split = build_training_split(spark, data_dir, seed)
        model, design = fit_on_split(split), split.rows
    effect_structs = [
        struct(
            (-col("effects")[index]).alias("lowering"),
            lit(name).alias("feature"),
            col(name).alias("value"),
        )
        for index, name in enumerate(model.features)
    ]
    features = list(model.features)
    sorted_effects = sort_array(array(*effect_structs)).alias("entries")
    profiles = repartition_if_small(materialize(design.select(features).distinct()))
    explained = materialize(
        with_effects(model, profiles).select(
            *features, "score", "base_score", sorted_effects
        )
    )
    ranked = design.join(explained.hint("merge"), features).select(
        "*", posexplode("entries").alias("place", "entry")
    )
    return ranked.select(
        "report_id",
        "entry.feature",
        col("entry.value").alias("feature_value"),
        "score",
        "base_score",
        (-col("entry.lowering")).alias("effect"),
        (col("place") + 1).alias("effect_rank"),
    )


def best_risk_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the split threshold per feature that best separates severe from non-severe reports, as a simple heuristic."""
    return find_best_splits(read_design_matrix(spark, data_dir), MODEL_FEATURES)


def adjusted_odds_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the effect of watchlist drugs on severity after adjusting for age, sex and medication burden.

    Sicker patients take more drugs, so unadjusted rates overstate a drug's effect. Odds ratios are per year or per drug.
    """
    design = read_design_matrix(spark, data_dir).withColumn(
        "male", indicator(col("is_male") == 1)
    )
    return fit_odds_ratios(design, "label", ADJUSTED_TERMS)


def _evaluate_model(model: SeverityModel, design: DataFrame) -> Row:
    return compute_ranking_metrics(model.score(design)).first()


def _least_important_feature(model: SeverityModel) -> str:
    return model.importances()[-1][0]
