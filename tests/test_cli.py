import inspect

import pytest

from casesift import cli
from casesift.catalog import get_all_jobs
from tests.support import assert_rows_equal


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda master, settings: spark)


def test_every_job_is_documented_and_accepts_session_and_data_dir():
    parser = cli.build_parser()
    for name, job in get_all_jobs().items():
        inspect.signature(job).bind("session", "folder")
        assert job.__doc__ and parser.parse_args([name, "folder"]).job is job
    assert "build_feature_matrix" in parser.format_help()


def test_passes_options_to_job_and_saves_result(spark, odd_dir, tmp_path):
    arguments = [
        "watchlist_exposure",
        odd_dir,
        "--watchlist",
        "insulin",
        "absent",
        "--save",
        f"{tmp_path}/out",
    ]
    assert cli.main(arguments) == 0
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/out").select("term", "spellings"),
        [("INSULIN", 1), ("ABSENT", 0)],
    )


def test_strict_load_failure_prints_error_and_exits_nonzero(odd_dir, capsys):
    assert cli.main(["load_typed_tables", odd_dir, "--strict"]) == 1
    assert capsys.readouterr().err.startswith("casesift: strict load refused")
