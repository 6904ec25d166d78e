"""Tests that reports with identical features reuse one score explanation. Reports are synthetic."""

from datetime import date

import pytest

from casesift.models.attribution import with_effects
from casesift.plans.inputs import model_folder, read_design_matrix, load_or_train_model
from casesift.plans.modeling import studies
from tests.support import assert_rows_equal, create_data_dir


@pytest.mark.parametrize("is_saved", [False, True])
def test_explanations_are_computed_once_per_feature_vector_and_returned_per_report(
    spark, tmp_path, monkeypatch, is_saved
):
    report_ids = range(600)
    data_dir = create_data_dir(
        tmp_path / "data",
        reports=[(str(i), date(2024, 1, 1), "1", str(i % 2), "US") for i in report_ids],
        patients=[(str(i), "1", 30.0 * (i % 3)) for i in report_ids],
        outcomes=[(str(i), "DE") for i in report_ids if i % 6 in (0, 1, 3)],
    )
    model = load_or_train_model(spark, data_dir, str(tmp_path), None, 42)
    explained_row_counts = []

    def with_effects_spy(model, df):
        explained_row_counts.append(df.count())
        return with_effects(model, df)

    monkeypatch.setattr(studies, "with_effects", with_effects_spy)
    result = studies.explain_report_scores(
        spark, data_dir, model_dir=model_folder(tmp_path) if is_saved else None
    )
    expected = [
        (row.report_id, feature, row[feature], row.score, row.base_score, effect)
        for row in with_effects(model, read_design_matrix(spark, data_dir)).collect()
        for feature, effect in zip(model.features, row.effects)
    ]
    assert explained_row_counts == [6]
    assert_rows_equal(result.drop("effect_rank"), expected)
