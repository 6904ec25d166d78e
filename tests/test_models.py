"""Tests for severity model training, scoring and evaluation on held-out reports."""

from dataclasses import astuple
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, explode, least, lit, sequence

from casesift.catalog import load_sql
from casesift.errors import JobError, MissingInputError, TooFewRowsError
from casesift.execution import create_literal_df
from casesift.models.forest import (
    ForestParams,
    SeverityModel,
    TrainingSet,
    fit_forest,
    fit_on_split,
    require_trainable,
    training_partitions,
    training_set,
)
from casesift.models.logistic import fit_odds_ratios
from casesift.models.search import (
    Trial,
    select_best_trial,
    cross_validate,
    sample_params,
)
from casesift.plans.inputs import build_training_split
from casesift.plans.modeling import studies, training
from casesift.streaming.intake import score_on_arrival
from casesift.vocabulary import MODEL_FEATURES, OUTCOME_CODES
from tests.support import (
    write_parquet_part,
    assert_rows_equal,
    create_data_dir,
    reference_average_precision,
    make_raw_file_row,
    make_report_json,
    collect_sorted_rows,
    run_sql,
    sample_dir,
    read_table_rows,
)

SMALL_FOREST = ForestParams(trees=5, max_depth=4)


@pytest.fixture(scope="module")
def sample():
    return sample_dir("sf0.01")


@pytest.fixture(scope="module")
def design(sample):
    return run_sql(load_sql("design_matrix"), sample).to_pandas()


@pytest.fixture(scope="module")
def trained(spark, sample, tmp_path_factory):
    """Return the result and output directory of a full training run."""
    output_dir = str(tmp_path_factory.mktemp("training"))
    return (
        training.train_severity_model(spark, sample, output_dir=output_dir).toPandas(),
        output_dir,
    )


def collect_report_ids(df):
    return {row.report_id for row in df.select("report_id").collect()}


@pytest.fixture
def fits(monkeypatch):
    """Record each forest's training IDs in `learnt` and how many of them each scoring call receives in `leaked`."""
    calls = SimpleNamespace(learnt={}, leaked=[])
    original_fit = TrainingSet.fit
    original_score = SeverityModel.score

    def spy_fit(train_set, *args, **kwargs):
        model = original_fit(train_set, *args, **kwargs)
        calls.learnt[model.forest.uid] = collect_report_ids(train_set.rows)
        return model

    def spy_score(model, design):
        calls.leaked.append(
            len(calls.learnt[model.forest.uid] & collect_report_ids(design))
        )
        return original_score(model, design)

    monkeypatch.setattr(TrainingSet, "fit", spy_fit)
    monkeypatch.setattr(SeverityModel, "score", spy_score)
    return calls


def assert_valid_holdout(result, design):
    assert sorted(result.report_id) == sorted(design.report_id)
    test = result[result.subset == "test"]
    assert len(test) == -(-len(design) // 5)
    assert result[result.subset == "train"][["score", "prediction"]].isna().all().all()
    assert (
        test.score.between(0, 1).all() and (test.prediction == (test.score > 0.5)).all()
    )
    assert (
        test.label.mean() + 0.1
        < reference_average_precision(test.score, test.label)
        < 0.85
    )
    assert (
        test.merge(design, on="report_id")
        .groupby(list(MODEL_FEATURES))
        .score.nunique()
        .max()
        == 1
    )


def test_untuned_forest_beats_baseline(spark, sample, design, fits):
    assert_valid_holdout(
        training.forest_holdout_scores(spark, sample).toPandas(), design
    )
    assert fits.leaked == [0]


def test_training_refits_and_saves_best_of_eight_trials(spark, trained, design):
    result, output_dir = trained
    assert_valid_holdout(result, design)
    trials = read_table_rows(f"{output_dir}/audit", "search_results")
    (best,) = [trial for trial in trials if trial["is_best"]]
    assert len(trials) == 8 and best["mean_ap"] == max(
        trial["mean_ap"] for trial in trials
    )
    assert min(trial["mean_ap"] for trial in trials) > design.label.mean() + 0.1

    model = SeverityModel.load(spark, f"{output_dir}/model")
    assert astuple(model.setting) == (
        best["trees"],
        best["max_depth"],
        best["min_leaf_rows"],
        best["max_features"],
    )
    assert (
        model.features == MODEL_FEATURES and model.forest.getNumTrees == best["trees"]
    )
    test = result.dropna()
    (metrics,) = read_table_rows(f"{output_dir}/audit", "holdout_quality")
    assert metrics["average_precision"] == pytest.approx(
        reference_average_precision(test.score, test.label)
    )


def test_search_results_report_every_fold(spark):
    trials = training.randomized_search_results(
        spark, sample_dir("sf0.001"), candidates=2
    ).toPandas()
    assert list(trials.candidate) == [1, 2] and trials.is_best.sum() == 1
    assert np.allclose(
        trials[["fold0_ap", "fold1_ap", "fold2_ap"]].mean(axis=1), trials.mean_ap
    )


def test_param_sampling_is_deterministic_and_ties_select_first_trial():
    candidates = sample_params()
    assert len(set(candidates)) == 8 and candidates == sample_params() != sample_params(
        seed=1
    )
    assert {params.features_per_split(7) for params in candidates} == {2}
    assert (
        select_best_trial(
            [Trial(params, (0.5, 0.5, 0.5)) for params in candidates]
        ).setting
        is candidates[0]
    )


def test_training_partition_size_is_bounded():
    assert training_partitions(501) == 1
    assert 10**11 / training_partitions(10**11) <= 250_000


def test_evaluation_metrics_match_output_tables(spark, sample, design, tmp_path):
    result = training.evaluate_severity_model(
        spark, sample, output_dir=str(tmp_path)
    ).first()
    scores = spark.read.parquet(f"{tmp_path}/holdout_scores.parquet").toPandas()
    curve = (
        spark.read.parquet(f"{tmp_path}/pr_curve.parquet")
        .toPandas()
        .sort_values("flagged")
    )
    flagged = scores[scores.score > 0.5]

    assert (result.train_rows + result.test_rows, result.test_positives) == (
        len(design),
        scores.label.sum(),
    )
    assert (result.true_positives, result.false_positives) == (
        flagged.label.sum(),
        (flagged.label == 0).sum(),
    )
    assert result.accuracy == pytest.approx((scores.label == scores.prediction).mean())
    assert result.average_precision == pytest.approx(
        reference_average_precision(scores.score, scores.label)
    )
    assert result.pr_auc == pytest.approx(
        (curve.recall.diff() * curve.precision.rolling(2).mean()).sum()
    )
    assert result.lift == pytest.approx(result.pr_auc / curve.baseline[0] - 1)
    assert (
        result.recall >= 0.45
        and len(read_table_rows(tmp_path, "classification_report")) == 5
    )


def test_saved_model_reproduces_holdout_average_precision(spark, sample, trained):
    test = trained[0].dropna()
    result = training.evaluate_severity_model(
        spark, sample, model_dir=f"{trained[1]}/model"
    ).first()
    assert result.average_precision == pytest.approx(
        reference_average_precision(test.score, test.label)
    )


def test_predictive_features_rank_higher_in_importance(spark, sample):
    ranking = (
        training.feature_importance_ranking(spark, sample)
        .toPandas()
        .set_index("feature")
    )
    assert (
        ranking.importance.sum() == pytest.approx(1)
        and ranking.importance.is_monotonic_decreasing
    )
    risk_factor_ranks = ranking.importance_rank[
        ["patient_age", "polypharmacy_count", "reporter_type"]
    ]
    assert (risk_factor_ranks < ranking.importance_rank["is_male"]).all()


def test_backlog_is_scored_out_of_fold_and_ranked(spark, sample, design, fits):
    backlog = training.score_backlog(spark, sample).toPandas()
    assert fits.leaked == [0, 0, 0]
    queue = backlog.sort_values(["score", "report_id"], ascending=[False, True])
    assert list(queue.queue_rank) == list(range(1, len(design) + 1))
    assert all(
        np.ptp(sizes.to_numpy()) <= 1
        for _, sizes in backlog.groupby(["label", "fold"]).size().groupby("label")
    )
    assert (
        design.label.mean() + 0.1
        < reference_average_precision(backlog.score, backlog.label)
        < 0.85
    )


def test_out_of_time_validation_trains_only_on_earlier_years(
    spark, sample, design, fits
):
    (result,) = studies.out_of_time_validation(
        spark, sample, test_years=[2015, 2025, 2040]
    ).collect()
    years = design.report_year
    assert fits.leaked == [0]
    assert result[:3] == (2025, years.between(0, 2024).sum(), (years == 2025).sum())
    assert result.baseline == pytest.approx(design[years == 2025].label.mean())
    assert result.baseline + 0.1 < result.average_precision < 0.85


def test_reporter_type_ablation_lowers_average_precision_but_beats_baseline(
    spark, sample
):
    full, ablated = studies.reporter_type_ablation(spark, sample).collect()
    assert (full.feature_count, ablated.feature_count, full.ap_change) == (7, 6, 0)
    assert ablated.ap_change == pytest.approx(
        ablated.average_precision - full.average_precision
    )
    assert full.baseline + 0.1 < ablated.average_precision < full.average_precision


def test_risk_surface_matches_mean_of_row_level_scores(spark, sample):
    surface = {
        tuple(row[:2]): row for row in studies.risk_surface(spark, sample).collect()
    }
    split = build_training_split(spark, sample, 42)
    grid_point_df = split.test.withColumns(
        {"patient_age": lit(80.0), "polypharmacy_count": lit(10.0)}
    )
    mean_score = (
        fit_forest(split.train).score(grid_point_df).agg(avg("score")).first()[0]
    )
    assert len(surface) == 55 and {row.test_rows for row in surface.values()} == {
        split.test_count
    }
    assert surface[80, 10].mean_score == pytest.approx(mean_score)
    assert surface[80, 10].mean_score > surface[30, 1].mean_score + 0.15


def test_feature_effects_sum_to_score_and_reflect_risk_factors(spark, sample, design):
    effects = studies.explain_report_scores(spark, sample).toArrow().to_pandas()
    by_report = effects.groupby("report_id")
    assert (
        sorted(by_report.groups) == sorted(design.report_id)
        and effects.base_score.nunique() == 1
    )
    assert np.allclose(
        by_report.effect.sum() + by_report.base_score.first(),
        by_report.score.first(),
        rtol=0,
        atol=1e-9,
    )
    ranked = effects.sort_values(
        ["report_id", "effect", "feature"], ascending=[True, False, True]
    )
    assert list(ranked.effect_rank) == list(range(1, 8)) * len(design)

    def mean_effect(feature, lower, upper):
        return effects.effect[
            (effects.feature == feature) & effects.feature_value.between(lower, upper)
        ].mean()

    assert (
        mean_effect("patient_age", 80, 120) > mean_effect("patient_age", 20, 50) + 0.1
    )
    assert (
        mean_effect("polypharmacy_count", 10, 999)
        > mean_effect("polypharmacy_count", 1, 1) + 0.1
    )
    assert mean_effect("reporter_type", 1, 1) > mean_effect("reporter_type", 5, 5) + 0.1


def test_backward_elimination_drops_weakest_feature_at_each_step(spark, sample, design):
    steps = studies.backward_feature_elimination(spark, sample).collect()
    remaining = list(MODEL_FEATURES)
    for step in steps:
        assert (step.feature_count, step.features) == (
            len(remaining),
            ",".join(remaining),
        )
        assert step.validation_ap > design.label.mean() + 0.05
        remaining.remove(step.weakest_feature)
    assert len(remaining) == 1


def test_forest_is_independent_of_input_partitioning(spark):
    split = build_training_split(spark, sample_dir("sf0.001"), 42)
    model, repartitioned_model = (
        fit_forest(df, SMALL_FOREST) for df in (split.train, split.train.repartition(7))
    )
    assert collect_sorted_rows(model.score(split.test)) == collect_sorted_rows(
        repartitioned_model.score(split.test)
    )


def test_training_set_preserves_rows_with_duplicate_features(spark):
    feature_cols = [least("id", lit(100.0)).alias(name) for name in MODEL_FEATURES]
    label = (col("id") < 100).cast("int").alias("label")
    report_id = col("id").cast("string").alias("report_id")
    with training_set(
        spark.range(5100).select(report_id, *feature_cols, label)
    ) as train_set:
        class_totals_df = train_set.rows.groupBy("label").agg(
            count("*"), F.sum("weight")
        )
        assert_rows_equal(class_totals_df, [(0, 5000, 2550), (1, 100, 2550)])


def test_saved_model_reproduces_test_split_and_rejects_different_cohort(
    spark, tmp_path
):
    data_dir = sample_dir("sf0.001")
    model_dir = f"{tmp_path}/model"
    split = build_training_split(spark, data_dir, seed=1)
    fit_on_split(split, SMALL_FOREST).save(spark, model_dir)
    training.evaluate_severity_model(
        spark, data_dir, model_dir=model_dir, output_dir=f"{tmp_path}/out"
    )
    evaluated_ids = {
        row["report_id"] for row in read_table_rows(f"{tmp_path}/out", "holdout_scores")
    }
    assert evaluated_ids == collect_report_ids(split.test)

    tables = {
        name: read_table_rows(data_dir, name)
        for name in ("reports", "patients", "drugs", "outcomes")
    }
    tables["reports"] = [
        row for row in tables["reports"] if row["report_id"] != min(evaluated_ids)
    ]
    with pytest.raises(JobError, match="not trained on the cohort"):
        training.evaluate_severity_model(
            spark, create_data_dir(tmp_path / "data", **tables), model_dir=model_dir
        )


def test_file_scoring_trains_model_once_and_reuses_it(spark, tmp_path, fits):
    first_run = collect_sorted_rows(
        training.score_report_files(
            spark, sample_dir("sf0.001"), output_dir=str(tmp_path)
        )
    )
    assert_rows_equal(
        training.score_report_files(
            spark, sample_dir("sf0.001"), output_dir=str(tmp_path), seed=1
        ),
        first_run,
    )
    assert (
        len(fits.learnt) == 1
        and SeverityModel.load(spark, f"{tmp_path}/model").split_seed == 42
    )
    assert {(eligible, score is not None) for *_, eligible, score, _ in first_run} == {
        (True, True),
        (False, False),
    }


def test_cross_validation_matches_manual_fit_and_score(spark):
    split = build_training_split(spark, sample_dir("sf0.001"), 42)
    (trial,) = cross_validate(split, [SMALL_FOREST])
    scored = (
        fit_forest(split.train.where("fold != 1"), SMALL_FOREST)
        .score(split.train.where("fold = 1"))
        .toPandas()
    )
    assert trial.fold_aps[1] == pytest.approx(
        reference_average_precision(scored.score, scored.label)
    )


def test_all_negative_labels_yield_zero_scores_and_importances(spark):
    split = build_training_split(spark, sample_dir("sf0.001"), 42)
    model = fit_forest(split.train.where("label = 0"), SMALL_FOREST)
    assert_rows_equal(model.score(split.test).select("score").distinct(), [(0.0,)])
    assert model.importances() == [(name, 0.0) for name in sorted(MODEL_FEATURES)]


def test_training_rejects_small_cohorts(spark, odd_dir):
    require_trainable(501)
    with pytest.raises(TooFewRowsError):
        require_trainable(500)
    with pytest.raises(TooFewRowsError):
        training.train_severity_model(spark, odd_dir)
    assert studies.out_of_time_validation(spark, odd_dir).isEmpty()


def test_batch_and_streaming_scores_match_for_saved_model(
    spark, sample, trained, tmp_path
):
    model_dir = f"{trained[1]}/model"
    deliveries = list(
        {
            row["delivery_id"]: row for row in read_table_rows(sample, "report_feed")
        }.values()
    )
    unlabelled = [
        {
            key: row[key]
            for key in row.keys() - {"arrived_at", "serious", *OUTCOME_CODES}
        }
        for row in deliveries
    ]
    write_parquet_part(
        tmp_path,
        "raw_files",
        [
            make_raw_file_row("feed.json", make_report_json(*unlabelled)),
            make_raw_file_row("cut.json", "{"),
        ],
    )

    batch_rows = training.score_report_files(
        spark, str(tmp_path), model_dir=model_dir
    ).collect()
    expected = [
        (
            deliveries[index]["delivery_id"],
            report_id,
            eligible,
            score,
            None if score is None else prediction == 1,
        )
        for _, index, report_id, eligible, score, prediction in batch_rows
    ]
    assert_rows_equal(score_on_arrival(spark, sample, model_dir=model_dir), expected)

    features = run_sql(load_sql("stream_features_on_arrival"), sample).to_pandas()
    scores = {
        delivery_id: score
        for delivery_id, _, eligible, score, _ in expected
        if eligible
    }
    assert scores.keys() == set(features.delivery_id)
    assert sum(score is not None for *_, score, _ in expected) == len(scores)
    average_precision = reference_average_precision(
        features.delivery_id.map(scores), features.severe_outcome
    )
    assert average_precision > features.severe_outcome.mean() + 0.1


def test_restarted_stream_reuses_trained_model(spark, tmp_path):
    source_dir = sample_dir("sf0.001")
    feed = read_table_rows(source_dir, "report_feed")
    tables = {
        name: read_table_rows(source_dir, name)
        for name in ("reports", "patients", "drugs", "outcomes")
    }
    data_dir = create_data_dir(tmp_path / "data", report_feed=feed, **tables)
    first_run = collect_sorted_rows(
        score_on_arrival(spark, data_dir, output_dir=f"{tmp_path}/out")
    )

    write_parquet_part(
        data_dir,
        "report_feed",
        [{**row, "delivery_id": -1 - row["delivery_id"]} for row in feed] + feed,
    )
    restarted_df = score_on_arrival(
        spark, data_dir, output_dir=f"{tmp_path}/out", seed=1
    )
    assert_rows_equal(
        restarted_df,
        first_run + [(-1 - delivery_id, *rest) for delivery_id, *rest in first_run],
    )
    assert SeverityModel.load(spark, f"{tmp_path}/out/model").features == MODEL_FEATURES


def test_model_dir_without_saved_model_raises(spark, sample, tmp_path):
    with pytest.raises(MissingInputError, match="no saved model"):
        training.score_report_files(spark, sample, model_dir=str(tmp_path))


def test_odds_ratios_match_newton_raphson_reference(spark, sample, design):
    terms = design.assign(intercept=1, male=design.is_male == 1)[
        ["intercept", *studies.ADJUSTED_TERMS]
    ]
    x = terms.to_numpy(float)
    coefficients = np.zeros(terms.shape[1])
    for _ in range(25):
        probs = 1 / (1 + np.exp(-x @ coefficients))
        coefficients += np.linalg.solve(
            x.T * probs * (1 - probs) @ x, x.T @ (design.label.to_numpy() - probs)
        )

    result = studies.adjusted_odds_ratios(spark, sample).toPandas()
    assert list(result.term) == list(terms) and set(result.row_count) == {len(design)}
    assert np.allclose(result.odds_ratio, np.exp(coefficients), rtol=1e-7)


def test_odds_ratio_is_null_for_constant_term_or_empty_input(spark):
    rows = [(0, 0)] * 4 + [(0, 1)] * 2 + [(1, 0)] + [(1, 1)] * 3
    df = create_literal_df(
        spark, [(*row, 1) for row in rows], "exposed int, label int, constant int"
    )
    expected = [("intercept", 0.5, 10), ("exposed", 6.0, 10), ("constant", None, 10)]
    assert_rows_equal(fit_odds_ratios(df, "label", ["exposed", "constant"]), expected)
    assert_rows_equal(
        fit_odds_ratios(df, "label", ["constant"]),
        [("intercept", 1.0, 10), ("constant", None, 10)],
    )
    assert_rows_equal(
        fit_odds_ratios(df.limit(0), "label", ["exposed"]),
        [("intercept", None, 0), ("exposed", None, 0)],
    )


def test_odds_ratios_converge_with_skewed_data_and_outlier(spark):
    cell_counts = [(0, 0, 400_000), (0, 1, 2), (1, 0, 1), (1, 1, 3), (10**6, 1, 1)]
    df = create_literal_df(spark, cell_counts, "x int, y int, n int").select(
        "x", "y", explode(sequence(lit(1), "n"))
    )
    assert_rows_equal(
        fit_odds_ratios(df, "y", ["x"]),
        [("intercept", 5e-6, 400_007), ("x", 600_000.0, 400_007)],
    )


def test_odds_ratios_are_null_under_perfect_separation(spark):
    df = create_literal_df(spark, [(0, 0), (1, 1)], "x int, y int")
    assert_rows_equal(
        fit_odds_ratios(df, "y", ["x"]), [("intercept", None, 2), ("x", None, 2)]
    )
