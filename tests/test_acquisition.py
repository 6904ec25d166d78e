"""Compare archive jobs with a sequential reference implementation. The corrupt archives are synthetic."""

import io
import json
import zipfile
from pathlib import Path
from urllib.error import HTTPError, URLError

import pytest
from pyspark.sql.functions import col

from casesift.catalog import load_sql
from casesift.execution import create_literal_df
from casesift.operators import staging
from casesift.plans.acquisition import jobs
from casesift.plans.ingestion.jobs import rebuild_from_archives
from casesift.schemas import TABLE_SCHEMAS, TEXT_RELATION_SCHEMAS
from casesift.sources import download, report_parts
from casesift.sources.archives import sanitize_member_path
from casesift.sources.folders import WORK_FOLDER, Folder
from casesift.sources.report_files import StagingArea
from tests.support import (
    assert_rows_equal,
    create_data_dir,
    make_manifest_json,
    make_raw_file_row,
    make_report_json,
    collect_sorted_rows,
    run_sql,
    sample_dir,
    read_table_rows,
    make_zip_archive,
)


def read_archive_members(content):
    """Return an archive's file contents keyed by name, or None if the archive is corrupt."""
    try:
        with zipfile.ZipFile(io.BytesIO(content)) as archive:
            return {
                name: archive.read(name)
                for name in archive.namelist()
                if not name.endswith("/")
            }
    except zipfile.BadZipFile:
        return None


def parse_reports(body):
    """Return the reports in an archive member, or None if it is malformed."""
    try:
        return json.loads(body.decode()).get("results") or []
    except ValueError:
        return None


def reference_staging(data_dir):
    """Return the expected archive statuses and output files for an initial staging run."""
    members_by_url = {
        row["url"]: read_archive_members(row["content"])
        for row in read_table_rows(data_dir, "archives")
    }
    existing_paths = {row["path"] for row in read_table_rows(data_dir, "raw_files")}
    entries = run_sql(load_sql("manifest_entries"), data_dir).to_pylist()
    statuses, files = [], {}
    for url in sorted(
        {entry["url"] for entry in entries if entry["selected"] and entry["url"]}
    ):
        target, members = url.rsplit("/", 1)[-1].replace(
            ".zip", ""
        ), members_by_url.get(url)
        if target in existing_paths or members is None:
            statuses.append(
                (url, target, "skipped" if target in existing_paths else "failed", 0, 0)
            )
        else:
            statuses.append(
                (
                    url,
                    target,
                    "extracted",
                    len(members),
                    sum(map(len, members.values())),
                )
            )
            existing_paths.add(target)
            files |= {
                sanitize_member_path(name): body for name, body in members.items()
            }
    return statuses, files


def read_output_files(output_dir):
    paths = {
        str(path.relative_to(output_dir)): path
        for path in Path(output_dir).rglob("*")
        if path.is_file()
    }
    return {
        name: path.read_bytes()
        for name, path in paths.items()
        if not name.startswith(f"{WORK_FOLDER}/claims")
    }


@pytest.fixture(params=["sample", "odd"])
def data_dir(request, odd_dir):
    return odd_dir if request.param == "odd" else sample_dir("sf0.01")


def test_staging_writes_all_members_and_is_idempotent(spark, data_dir, tmp_path):
    statuses, files = reference_staging(data_dir)
    assert_rows_equal(
        jobs.stage_archives(spark, data_dir, output_dir=str(tmp_path)), statuses
    )
    assert read_output_files(tmp_path / "raw_files") == files
    assert read_table_rows(f"{tmp_path}/audit", "staged_size")[0]["total_bytes"] > sum(
        map(len, files.values())
    )

    rerun_df = jobs.stage_archives(spark, data_dir, output_dir=str(tmp_path))
    assert rerun_df.filter("status = 'extracted'").isEmpty()
    assert read_output_files(tmp_path / "raw_files") == files


@pytest.mark.parametrize(
    "written", [[], ["a2.json", "shared.json"], ["a1.json", "a2.json"]]
)
def test_restart_completes_interrupted_run(
    spark, odd_dir, tmp_path, monkeypatch, written
):
    staging_dir = tmp_path / "raw files"
    staging_dir.mkdir()
    (staging_dir / "shared.json").write_text("an older file that a member replaces")
    original_place_drafts = staging.place_drafts

    def interrupt_after_partial_commit(moves, target):
        original_place_drafts(moves.filter(col("path").isin(written)), target)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(staging, "place_drafts", interrupt_after_partial_commit)
        jobs.stage_archives(spark, odd_dir, staging_dir=str(staging_dir))
    jobs.stage_archives(spark, odd_dir, staging_dir=str(staging_dir))
    assert read_output_files(staging_dir) == reference_staging(odd_dir)[1]


def test_rebuild_matches_running_each_stage_separately(spark, data_dir, tmp_path):
    staged_files = {
        row["path"]: row["content"] for row in read_table_rows(data_dir, "raw_files")
    }
    for path, body in reference_staging(data_dir)[1].items():
        staged_files[path] = "" if parse_reports(body) is None else body.decode()
    files_dir = create_data_dir(
        tmp_path / "files",
        raw_files=[make_raw_file_row(*file) for file in staged_files.items()],
    )
    flattened_rows = run_sql(load_sql("flatten_report_files"), files_dir).to_pylist()
    lines_dir = create_data_dir(
        tmp_path / "lines",
        staged_lines=[(row["table_name"], json.dumps(row)) for row in flattened_rows],
    )
    typed_rows = run_sql(load_sql("load_typed_tables"), lines_dir).to_pylist()
    tables = {
        name: [row for row in typed_rows if row["table_name"] == name]
        for name in TEXT_RELATION_SCHEMAS
    }
    expected = collect_sorted_rows(
        run_sql(
            load_sql("build_feature_matrix"),
            create_data_dir(tmp_path / "tables", **tables),
        )
    )

    assert expected
    for _ in ("first run", "rerun"):
        assert_rows_equal(
            rebuild_from_archives(spark, data_dir, output_dir=str(tmp_path / "out")),
            expected,
        )


def test_archive_integrity_matches_reference(spark, data_dir):
    expected = []
    for url, content in (row.values() for row in read_table_rows(data_dir, "archives")):
        members = read_archive_members(content)
        status, members = ("corrupt", {}) if members is None else ("ok", members)
        parsed = [
            parse_reports(body)
            for name, body in members.items()
            if name.endswith(".json")
        ]
        sizes = len(content), len(members), sum(map(len, members.values()))
        expected.append(
            (
                url,
                status,
                *sizes,
                parsed.count(None),
                sum(len(reports or []) for reports in parsed),
            )
        )
    assert_rows_equal(jobs.archive_integrity(spark, data_dir), expected)


def test_reads_reports_directly_from_archives(spark, data_dir):
    def count_entries(report, field):
        entries = (report.get("patient") or {}).get(field)
        return (
            1
            if isinstance(entries, dict)
            else sum(entry is not None for entry in entries or [])
        )

    expected = [
        (
            row["url"],
            name,
            index,
            report.get("safetyreportid"),
            report.get("receivedate"),
        )
        + (count_entries(report, "drug"), count_entries(report, "reaction"))
        for row in read_table_rows(data_dir, "archives")
        for name, body in (read_archive_members(row["content"]) or {}).items()
        if name.endswith(".json")
        for index, report in enumerate(parse_reports(body) or [])
    ]
    assert_rows_equal(jobs.archive_report_scan(spark, data_dir), expected)


def test_reads_manifests_and_archives_from_plain_files(spark, tmp_path):
    for path, content in {
        "manifests/index.json": make_manifest_json(
            {"display_name": "1999 Q1", "size_mb": "512", "file": "u"}
        ).encode(),
        "archives/q1/a.json.zip": make_zip_archive(
            {"a.json": '{"results": [{"safetyreportid": "R1"}]}'}
        ),
    }.items():
        (tmp_path / path).parent.mkdir(parents=True)
        (tmp_path / path).write_bytes(content)
    assert_rows_equal(
        jobs.manifest_totals(spark, str(tmp_path), years=[1999]), [(1, 0.5)]
    )
    assert_rows_equal(
        jobs.archive_report_scan(spark, str(tmp_path)),
        [("q1/a.json.zip", "a.json", 0, "R1", None, 0, 0)],
    )


def test_sanitize_member_path_prevents_path_traversal():
    assert sanitize_member_path("../../etc/x.json") == "etc/x.json"
    assert sanitize_member_path("/a/./b.json") == "a/b.json"
    assert sanitize_member_path("..") == "unnamed"


def make_single_report_json(report_id):
    return make_report_json(
        {
            "safetyreportid": report_id,
            "patient": {"patientsex": "1", "patientonsetage": "40"},
        }
    )


def create_archive_data_dir(path, archives, **tables):
    manifest_json = make_manifest_json(
        *[{"display_name": "2020", "file": url} for url in archives]
    )
    return create_data_dir(
        path, manifests=[("m", manifest_json)], archives=archives.items(), **tables
    )


def test_stages_and_reads_conflicting_overlong_and_hidden_paths(spark, tmp_path):
    members_by_url = {
        "h/a.zip": {
            "notes": "file",
            "_x.json": make_single_report_json("newer"),
            "in.json/deep.json": make_single_report_json("ignored"),
        },
        "h/b.zip": {
            "notes/readme.txt": "below a file",
            "é" * 300 + ".json": make_single_report_json("long"),
            WORK_FOLDER: "own",
        },
        "h/c.zip": {
            "in.json": make_single_report_json("file"),
            "folder.json": make_single_report_json("blocked"),
            "d/" * 3000 + "e": "deep",
        },
    }
    archives = {url: make_zip_archive(files) for url, files in members_by_url.items()}
    data_dir = create_archive_data_dir(
        tmp_path / "data",
        archives,
        raw_files=[make_raw_file_row("_x.json", make_single_report_json("newer"))],
    )
    (tmp_path / "out/raw_files/folder.json").mkdir(parents=True)
    for status in ("extracted", "skipped"):
        features_df = rebuild_from_archives(
            spark, data_dir, output_dir=f"{tmp_path}/out"
        )
        assert_rows_equal(
            features_df.select("report_id"),
            [("newer",), ("long",), ("file",), ("blocked",)],
        )
        assert [
            row["status"]
            for row in read_table_rows(f"{tmp_path}/out/audit", "archive_status")
        ] == [status] * 3
        staged_contents = sorted(
            body.decode()
            for body in read_output_files(tmp_path / "out/raw_files").values()
        )
        assert staged_contents == sorted(
            body for files in members_by_url.values() for body in files.values()
        )


def test_storage_failure_aborts_run_without_leaving_partial_files(
    spark, tmp_path, monkeypatch
):
    original_write = Folder.write

    def fail_after_partial_write(folder, path, blocks):
        original_write(folder, path, [next(blocks)[:4]])
        raise OSError("storage unavailable")

    monkeypatch.setattr(Folder, "write", fail_after_partial_write)
    data_dir = create_archive_data_dir(
        tmp_path / "data", {"h/a.zip": make_zip_archive({"a": "half a file"})}
    )
    with pytest.raises(Exception, match="storage unavailable"):
        jobs.stage_archives(spark, data_dir, staging_dir=f"{tmp_path}/staged")
    assert read_output_files(tmp_path / "staged") == {}


@pytest.mark.parametrize("job", [jobs.archive_report_scan, jobs.archive_integrity])
def test_splitting_oversized_members_preserves_results(
    spark, odd_dir, monkeypatch, job
):
    expected = collect_sorted_rows(job(spark, odd_dir))
    monkeypatch.setattr(report_parts, "PART_BYTES", 16)
    assert_rows_equal(job(spark, odd_dir), expected)


def test_large_file_is_split_iff_it_is_a_single_json_object(monkeypatch):
    monkeypatch.setattr(report_parts, "PART_BYTES", 16)
    reports = [{"a": 'é " \\ ] } 😀 ' * 4}, None, -1.5e10, [[], {}], True]
    valid_body = json.dumps(
        {"meta": {"results": [1]}, "results": reports, "after": 12345},
        ensure_ascii=False,
    ).encode()
    mutated_bodies = [
        valid_body[:offset] + suffix
        for offset in range(17, len(valid_body))
        for suffix in (b"", valid_body[offset + 1 :])
    ]
    for body in [valid_body, valid_body + b" \n", valid_body + b"{}", *mutated_bodies]:
        parts = list(
            report_parts.split_report_file(lambda: io.BytesIO(body), len(body))
        )
        if parse_reports(body) is None:
            assert parts == [(0, None)]
        else:
            indexed_reports = [
                entry
                for start_index, part in parts
                for entry in enumerate(parse_reports(part), start_index)
            ]
            assert indexed_reports == list(enumerate(parse_reports(body)))


@pytest.mark.parametrize(
    "answers, content, attempts",
    [
        ([503, URLError("reset"), b"zip"], b"zip", 3),
        ([404, b"zip"], None, 1),
        ([500] * 9, None, len(download.PAUSES)),
    ],
)
def test_download_retries_only_transient_errors(
    monkeypatch, answers, content, attempts
):
    pending_responses = list(answers)

    def fake_urlopen(url, timeout):
        response = pending_responses.pop(0)
        if isinstance(response, bytes):
            return io.BytesIO(response)
        raise (
            HTTPError(url, response, "", None, None)
            if isinstance(response, int)
            else response
        )

    monkeypatch.setattr(download, "urlopen", fake_urlopen)
    monkeypatch.setattr(download, "PAUSES", [0] * len(download.PAUSES))
    assert download.fetch("https://host.example/a.zip") == content
    assert len(answers) - len(pending_responses) == attempts


def test_downloads_are_staged_only_from_allowed_schemes(spark, tmp_path, monkeypatch):
    (tmp_path / "a.json.zip").write_bytes(make_zip_archive({"a.json": "{}"}))
    url = (tmp_path / "a.json.zip").as_uri()
    data_dir = create_data_dir(
        tmp_path / "data",
        manifests=[("m", make_manifest_json({"display_name": "2020", "file": url}))],
    )
    assert_rows_equal(
        jobs.stage_archives(spark, data_dir, download=True),
        [(url, "a.json", "failed", 0, 0)],
    )
    monkeypatch.setattr(download, "SCHEMES", ("file",))
    assert_rows_equal(
        jobs.stage_archives(spark, data_dir, download=True),
        [(url, "a.json", "extracted", 1, 2)],
    )


def test_completed_downloads_remain_staged_after_interruption(spark, tmp_path):
    archives_df = create_literal_df(
        spark,
        [(f"h/{n}.zip", make_zip_archive({str(n): "x"})) for n in range(6)],
        TABLE_SCHEMAS["archives"],
    )
    staging_area = StagingArea(spark, str(tmp_path), f"{tmp_path}/staged")
    fetched_urls = []

    def fetch_once(urls_df):
        if fetched_urls:
            raise InterruptedError
        fetched_urls.extend(row.url for row in urls_df.collect())
        return archives_df.join(urls_df, "url")

    with pytest.raises(InterruptedError):
        staging.unpack_archives(
            archives_df, staging.ArchiveSource(fetch_once, at_once=3), staging_area
        )
    assert 0 < len(fetched_urls) == len(read_output_files(staging_area.folder)) < 6
    resumed_df = staging.unpack_archives(
        archives_df, staging.create_table_source(archives_df), staging_area
    )
    assert_rows_equal(
        resumed_df.filter("status = 'skipped'").select("url"),
        [(url,) for url in fetched_urls],
    )
