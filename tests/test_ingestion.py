"""Tests for ingesting report files into tables and features. Reports and truncated lines are synthetic."""

import json
from collections import Counter
from datetime import date
from pathlib import Path

import pytest

from casesift.errors import IntegrityError, JobError, MissingInputError
from casesift.plans.acquisition.jobs import staged_folder_size
from casesift.plans.cohort.jobs import build_feature_matrix
from casesift.plans.ingestion import jobs
from casesift.plans.quality.jobs import data_dictionary_profile
from casesift.schemas import CASE_TABLE_SCHEMAS
from casesift.sources import report_parts
from casesift.streaming.intake import stream_file_ingestion
from tests.support import (
    write_parquet_part,
    assert_matches_sql,
    assert_rows_equal,
    create_data_dir,
    parse_utc_timestamp,
    make_report_json,
    sample_dir,
    read_table_rows,
)

FILE_READERS = [
    jobs.report_file_status,
    jobs.report_file_scan,
    jobs.flatten_report_files,
    staged_folder_size,
    stream_file_ingestion,
]


def drug(name, characterization):
    return {"medicinalproduct": name, "drugcharacterization": characterization}


def make_patient(sex, age, **extra_fields):
    return {"patientsex": sex, "patientonsetage": age, **extra_fields}


EXAMPLE_REPORT_JSON = make_report_json(
    {
        "safetyreportid": "R1",
        "receivedate": "20200229",
        "seriousnessdeath": "1",
        "seriousnesshospitalization": "1",
        "primarysource": {"qualification": "1", "reportercountry": "US"},
        "patient": make_patient(
            "1", "67", drug=[drug("Warfarin tablet", "1"), drug("warfarin tablet", "2")]
        ),
    },
    {
        "safetyreportid": "R2",
        "receivedate": "20160101",
        "seriousnessdisabling": "1",
        "primarysource": None,
        "patient": make_patient(
            "2", "0.5", drug=drug("INSULIN", "3"), reaction={"reactionmeddrapt": "Rash"}
        ),
    },
    {
        "safetyreportid": "R3",
        "receivedate": "202512",
        "seriousnesslifethreatening": 1,
        "patient": make_patient("0", "120"),
    },
    {
        "safetyreportid": "R4",
        "patient": make_patient(
            "F",
            "0",
            drug=[
                drug("APOMORPHINE", "1"),
                drug("APOMORPHINE", "1"),
                drug(None, "1"),
                None,
            ],
        ),
    },
    {"safetyreportid": "R5", "patient": make_patient("1", "121")},
    {"safetyreportid": "R6", "patient": make_patient("2", "unk", drug={})},
    {"safetyreportid": "R7", "patient": "withheld"},
    {"safetyreportid": "UNKNOWN", "seriousnessdeath": "1"},
    {"patient": make_patient("1", "30", drug=[drug("ASPIRIN", "1")])},
)


def test_end_to_end_from_raw_files_to_feature_matrix(spark, tmp_path):
    (tmp_path / "raw_files").mkdir()
    (tmp_path / "raw_files/good.json").write_text(EXAMPLE_REPORT_JSON)
    (tmp_path / "raw_files/cut.json").write_text(EXAMPLE_REPORT_JSON[:-5])
    (tmp_path / "raw_files/empty.json").touch()
    work_dir = str(tmp_path)

    for _ in ("first run", "rerun"):
        jobs.flatten_report_files(spark, work_dir, output_dir=work_dir)
        loaded = jobs.load_typed_tables(spark, work_dir, output_dir=work_dir)
    expected_counts = [
        ("reports", 7),
        ("patients", 7),
        ("drugs", 7),
        ("reactions", 1),
        ("outcomes", 4),
    ]
    assert_rows_equal(loaded.groupBy("table_name").count(), expected_counts)
    assert_rows_equal(
        build_feature_matrix(spark, work_dir, output_dir=work_dir),
        [
            ("R1", 67.0, "1", "1", "US", 2020, 2, 1, 1, 1),
            ("R2", 0.5, "2", None, None, 2016, 1, 0, 0, 0),
            ("R3", 120.0, "0", None, None, None, 0, 0, 0, 1),
            ("R4", 0.0, "F", None, None, None, 1, 3, 1, 0),
        ],
    )

    drugs_jsonl = "".join(
        part.read_text()
        for part in (tmp_path / "staged_lines/drugs.json").glob("part-*")
    )
    assert {"report_id": "R6", "drug_name": None, "role_cod": "C"} in map(
        json.loads, drugs_jsonl.splitlines()
    )
    statuses = {
        row["path"]: row["status"]
        for row in read_table_rows(f"{work_dir}/audit", "file_status")
    }
    assert statuses == {
        "good.json": "ok",
        "cut.json": "corrupt",
        "empty.json": "corrupt",
    }
    assert read_table_rows(f"{work_dir}/audit", "matrix_balance")[0]["severe_pct"] == 50
    assert [
        row["mean"] for row in read_table_rows(f"{work_dir}/audit", "feature_summary")
    ] == [46.875, 1, 1]


@pytest.mark.parametrize("job", FILE_READERS)
def test_staging_directory_and_raw_files_table_produce_same_results(
    spark, odd_dir, tmp_path, monkeypatch, job
):
    # Lower the part size so larger files are split into multiple parts.
    monkeypatch.setattr(report_parts, "PART_BYTES", 2000)
    staging_dir = tmp_path / "staging 100%"
    for row in read_table_rows(odd_dir, "raw_files"):
        path = staging_dir / row["path"]
        path.parent.mkdir(parents=True, exist_ok=True)
        if row["is_link"]:
            path.symlink_to(tmp_path / row["path"])
        path.write_text(row["content"], encoding="utf-8")
    assert_matches_sql(
        job(spark, str(tmp_path), staging_dir=str(staging_dir)), job.__name__, odd_dir
    )


@pytest.mark.parametrize("source", ["sample", "odd"])
def test_field_inventory_matches_recursive_traversal(spark, odd_dir, source):
    data_dir = odd_dir if source == "odd" else sample_dir("sf0.01")
    json_types = {
        dict: "object",
        list: "array",
        str: "string",
        int: "number",
        bool: "boolean",
        type(None): "null",
    }

    def walk(path, value):
        yield path, json_types[type(value)]
        if isinstance(value, dict):
            for key, child in value.items():
                yield from walk(f"{path}.{key}", child)
        elif isinstance(value, list):
            for child in value:
                yield from walk(f"{path}[]", child)

    valid_paths = {
        row.path
        for row in jobs.report_file_status(spark, data_dir)
        .filter("status = 'ok'")
        .collect()
    }
    value_counts, file_counts = Counter(), Counter()
    for row in read_table_rows(data_dir, "raw_files"):
        reports = (
            json.loads(row["content"])["results"] if row["path"] in valid_paths else []
        )
        fields = [
            field
            for report in reports
            for item in (report or {}).items()
            for field in walk(*item)
        ]
        value_counts.update(fields)
        file_counts.update(set(fields))
    assert_rows_equal(
        jobs.raw_field_inventory(spark, data_dir),
        [(*field, value_counts[field], file_counts[field]) for field in value_counts],
    )


def test_rejected_lines_are_quarantined_with_reason(spark, tmp_path):
    accepted = [
        ("reports", '{"report_id": "A"}'),
        ("drugs", '{"report_id": "A"}'),
        ("drugs", '{"report_id": null}'),
    ]
    rejected = [
        ("reports", "repeated_id", '{"report_id": "B"}'),
        ("reports", "repeated_id", '{"report_id": "B"}'),
        ("reports", "null_id", "{}"),
        ("reports", "malformed_line", '{"report_id": "C", "ser'),
        ("drugs", "rejected_report", '{"report_id": "B"}'),
        ("outcomes", "missing_report", '{"report_id": "C"}'),
        ("notes", "unknown_table", '{"report_id": "A"}'),
    ]
    data_dir = create_data_dir(
        tmp_path / "data",
        staged_lines=accepted + [(table, line) for table, _, line in rejected],
    )
    assert jobs.load_typed_tables(
        spark, data_dir, output_dir=f"{tmp_path}/out"
    ).count() == len(accepted)
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/out/audit/quarantine.parquet"), rejected
    )


@pytest.mark.parametrize(
    "line, flaw",
    [
        ('{"report_id": "A"}', "repeated_id"),
        ('{"report_id": "B", "receive_date": "20230230"}', "bad_date"),
    ],
)
def test_strict_load_fails_before_writing(spark, tmp_path, line, flaw):
    data_dir = create_data_dir(
        tmp_path / "data",
        staged_lines=[("reports", '{"report_id": "A"}'), ("reports", line)],
    )
    with pytest.raises(IntegrityError, match=flaw):
        jobs.load_typed_tables(
            spark, data_dir, output_dir=f"{tmp_path}/out", strict=True
        )
    assert not (tmp_path / "out").exists()


def test_strict_load_tolerates_invalid_age(spark, tmp_path):
    lines = [
        ("reports", '{"report_id": "A"}'),
        ("patients", '{"report_id": "A", "patient_age": "6d"}'),
    ]
    assert (
        jobs.load_typed_tables(
            spark, create_data_dir(tmp_path, staged_lines=lines), strict=True
        ).count()
        == 2
    )


def test_reload_replaces_registered_sql_tables(spark, odd_dir, empty_dir):
    jobs.reload_stored_tables(spark, empty_dir)
    jobs.reload_stored_tables(spark, odd_dir)
    assert spark.sql("SELECT count(*) FROM drugs").first()[0] == len(
        read_table_rows(odd_dir, "drugs")
    )


def test_published_tables_overwrite_existing_and_feed_feature_matrix(
    spark, odd_dir, empty_dir, tmp_path
):
    expected = [
        (name, field.name, position, field.dataType.simpleString(), False, len(rows))
        + (sum(row[field.name] is not None for row in rows),)
        for name, rows in (
            (name, read_table_rows(odd_dir, name)) for name in CASE_TABLE_SCHEMAS
        )
        for position, field in enumerate(CASE_TABLE_SCHEMAS[name], 1)
    ]
    jobs.publish_catalog_tables(
        spark, empty_dir, database="forgotten", location=str(tmp_path)
    )
    assert_rows_equal(
        jobs.publish_catalog_tables(spark, odd_dir, location=str(tmp_path)), expected
    )
    spark.range(3).write.saveAsTable("case_reports.notes")
    assert_rows_equal(
        jobs.publish_catalog_tables(spark, odd_dir, location=str(tmp_path)), expected
    )

    assert spark.table("case_reports.notes").count() == 3
    assert all(
        str(tmp_path) in path for path in spark.table("case_reports.drugs").inputFiles()
    )
    matrix = build_feature_matrix(spark.newSession(), "catalog:case_reports")
    assert_matches_sql(matrix, "build_feature_matrix", odd_dir)


def test_feed_merge_is_idempotent(spark, odd_dir, tmp_path):
    def snapshot_tables(data_dir):
        return {
            name: Counter(map(str, read_table_rows(data_dir, name)))
            for name in CASE_TABLE_SCHEMAS
        }

    input_snapshot = snapshot_tables(odd_dir)
    jobs.merge_feed_into_tables(spark, odd_dir, output_dir=f"{tmp_path}/once")
    write_parquet_part(
        tmp_path / "once",
        "report_feed",
        reversed(read_table_rows(odd_dir, "report_feed")),
    )
    jobs.merge_feed_into_tables(
        spark, f"{tmp_path}/once", output_dir=f"{tmp_path}/twice"
    )
    assert (
        snapshot_tables(f"{tmp_path}/twice")
        == snapshot_tables(f"{tmp_path}/once")
        != input_snapshot
    )
    assert snapshot_tables(odd_dir) == input_snapshot


def test_upsert_replaces_all_rows_of_revised_report_only(spark, tmp_path):
    data_dir = create_data_dir(
        tmp_path / "data",
        reports=[("A", date(2020, 1, 1), "1", "1", "US")],
        drugs=[("A", "OLD", "PS"), (None, "NO ID", "C"), ("Z", "ORPHAN", "C")],
        report_feed=[
            {
                "delivery_id": 1,
                "arrived_at": parse_utc_timestamp("2026-01-01"),
                "safetyreportid": "A",
            }
        ],
    )
    merged = jobs.merge_feed_into_tables(spark, data_dir, output_dir=f"{tmp_path}/out")
    assert_rows_equal(merged, [("A", "updated", None, None, None, None, 1, 0, 0, 0)])
    assert {
        row["drug_name"] for row in read_table_rows(f"{tmp_path}/out", "drugs")
    } == {"NO ID", "ORPHAN"}


def test_merge_rejects_duplicate_keys_and_writing_to_input_dir(spark, tmp_path):
    data_dir = create_data_dir(tmp_path / "data", reports=[{"report_id": "A"}] * 2)
    with pytest.raises(IntegrityError, match="'A'"):
        jobs.merge_feed_into_tables(spark, data_dir, output_dir=f"{tmp_path}/out")
    with pytest.raises(JobError, match="other than the data folder"):
        jobs.merge_feed_into_tables(spark, data_dir, output_dir=f"file://{data_dir}/")
    assert not (tmp_path / "out").exists()


def test_missing_inputs_are_listed_in_error(spark, tmp_path):
    write_parquet_part(tmp_path, "reports", [])
    with pytest.raises(
        MissingInputError, match="patients.parquet, drugs.parquet, outcomes.parquet"
    ):
        build_feature_matrix(spark, str(tmp_path))
    with pytest.raises(MissingInputError, match="no staged files"):
        jobs.flatten_report_files(spark, str(tmp_path))


def test_empty_feature_matrix_is_not_written(spark, empty_dir, tmp_path):
    assert build_feature_matrix(spark, empty_dir, output_dir=str(tmp_path)).isEmpty()
    assert not list(Path(tmp_path).iterdir())


def test_empty_tables_are_still_profiled(spark, empty_dir):
    expected = [
        (table, column, 0, 0, None, 0)
        for table, schema in CASE_TABLE_SCHEMAS.items()
        for column in schema.names
    ]
    assert_rows_equal(data_dictionary_profile(spark, empty_dir), expected)
