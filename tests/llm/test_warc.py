"""WARC round-trip tests, independently verified with the standard library. Corrupt inputs are synthetic."""

import base64
import gzip
import hashlib
import re
import zlib
from datetime import UTC, datetime

import pytest

from casesift.execution import create_literal_df
from casesift.llm.jobs import deduplicated_archives
from casesift.llm.warc import read_archives, resolve_revisits, write_archives
from tests.llm.corpus import with_conflicting_columns
from tests.support import assert_rows_equal, sample_dir, read_table_rows

PAGE_SCHEMA = "page_id long, url string, html string"
NESTED_WARC_RECORD = "WARC/1.1\r\nContent-Length: 3\r\n\r\né\0\r\n\r\n"
EDGE_CASE_PAGES = [
    (1, "https://a.example/1", "<p>same</p>"),
    (7, "https://a.example/é 7\r\nWARC-Type: revisit", "<p>same</p>"),
    (3, None, "<p>same</p>"),
    (4, "https://a.example/4", None),
    (5, "https://a.example/5", ""),
    (-6, "", NESTED_WARC_RECORD),
    *[(100 + i, f"https://hot.example/{i}", "<p>not found</p>") for i in range(300)],
]


def expected_listing(pages, min_bytes=0):
    payloads = {page_id: (html or "").encode() for page_id, _, html in pages}
    max_id_by_payload = {
        payload: page_id
        for page_id, payload in sorted(payloads.items())
        if len(payload) >= min_bytes
    }
    for page_id, payload in payloads.items():
        canonical_id = max_id_by_payload.get(payload, page_id)
        type_and_reference = (
            ("response", None) if canonical_id == page_id else ("revisit", canonical_id)
        )
        yield page_id, len(payload), base64.b32encode(
            hashlib.sha1(payload).digest()
        ).decode(), *type_and_reference


def members(archive_dir):
    for path in sorted(archive_dir.glob("part-*")):
        remaining = path.read_bytes()
        while remaining:
            decompressor = zlib.decompressobj(zlib.MAX_WBITS | 16)
            yield decompressor.decompress(remaining)
            remaining = decompressor.unused_data


@pytest.mark.parametrize(
    "pages, min_bytes", [(EDGE_CASE_PAGES, 0), (EDGE_CASE_PAGES, 12), ([], 0)]
)
def test_deduplication_stores_payload_under_max_page_id(
    spark, cluster_plans, tmp_path, pages, min_bytes
):
    pages_df = with_conflicting_columns(
        create_literal_df(spark, pages, PAGE_SCHEMA), "payload", "page", "original"
    )
    pages_df.write.parquet(f"{tmp_path}/pages.parquet")
    assert_rows_equal(
        deduplicated_archives(spark, str(tmp_path), min_bytes=min_bytes),
        expected_listing(pages, min_bytes),
    )


def test_sample_pages_round_trip(spark):
    pages = [
        tuple(row.values()) for row in read_table_rows(sample_dir("sf0.01"), "pages")
    ]
    assert_rows_equal(
        deduplicated_archives(spark, sample_dir("sf0.01")), expected_listing(pages)
    )


def test_restores_all_payloads_with_null_and_duplicate_ids(spark, tmp_path):
    pages = [
        *EDGE_CASE_PAGES,
        EDGE_CASE_PAGES[0],
        EDGE_CASE_PAGES[1],
        (1, "https://a.example/1", "changed"),
        (None, None, "<p>same</p>"),
    ]
    pages.append((9, "https://a.example/huge", "long " * 3_500_000))
    write_archives(create_literal_df(spark, pages, PAGE_SCHEMA), f"{tmp_path}/warc")
    restored_df = resolve_revisits(read_archives(spark, f"{tmp_path}/warc"), "payload")
    assert_rows_equal(
        restored_df.select("page_id", "payload"),
        [(page_id, (html or "").encode()) for page_id, _, html in pages],
    )
    assert_rows_equal(
        restored_df.filter("page_id = 7").select("record_type"), [("response",)] * 2
    )
    assert_rows_equal(restored_df.filter("page_id IS NULL").select("refers_to"), [(7,)])


def test_each_record_is_a_gzip_member_with_consistent_headers(spark, tmp_path):
    write_archives(
        create_literal_df(spark, EDGE_CASE_PAGES, PAGE_SCHEMA),
        f"{tmp_path}/warc",
        date=datetime(2030, 1, 2, tzinfo=UTC),
    )
    records = {}
    for member in members(tmp_path / "warc"):
        header, block = member.split(b"\r\n\r\n", 1)
        fields = dict(re.findall(r"\r\n([\w-]+): ([^\r]*)", header.decode("ascii")))
        assert (
            header.startswith(b"WARC/1.1\r\n")
            and block[int(fields["Content-Length"]) :] == b"\r\n\r\n"
        )
        assert fields["WARC-Date"] == "2030-01-02T00:00:00Z"
        records[fields["WARC-Record-ID"]] = fields
    revisits = [
        fields for fields in records.values() if fields["WARC-Type"] == "revisit"
    ]
    assert (len(records), len(revisits)) == (len(EDGE_CASE_PAGES), 302)
    for revisit in revisits:
        original = records[revisit["WARC-Refers-To"]]
        assert original["WARC-Type"] == "response"
        assert original["WARC-Payload-Digest"] == revisit["WARC-Payload-Digest"]
        assert original["WARC-Target-URI"] == revisit["WARC-Refers-To-Target-URI"]


def test_large_partition_is_split_into_valid_archives_within_size_limit(
    spark, tmp_path
):
    pages = [
        (page_id, None, hashlib.shake_128(bytes(page_id)).hexdigest(page_id + 1))
        for page_id in range(600)
    ]
    write_archives(
        create_literal_df(spark, pages, PAGE_SCHEMA).coalesce(1),
        f"{tmp_path}/warc",
        archive_bytes=64_000,
    )
    sizes = [path.stat().st_size for path in (tmp_path / "warc").glob("part-*")]
    assert sum(sizes) > 5 * 64_000 and 48_000 < max(sizes) <= 64_000
    stored_df = read_archives(spark, f"{tmp_path}/warc").select("page_id", "payload")
    assert_rows_equal(
        stored_df, [(page_id, html.encode()) for page_id, _, html in pages]
    )


def test_dangling_revisit_resolves_to_null_and_truncated_archive_error_names_file(
    spark, tmp_path
):
    record = b"WARC/1.0\r\nWARC-Type: revisit\r\nWARC-Record-ID: <urn:x>\r\nContent-Length: 2\r\n\r\nok\r\n\r\n"
    (tmp_path / "plain.warc").write_bytes(record)
    resolved_df = resolve_revisits(read_archives(spark, str(tmp_path)), "payload")
    assert_rows_equal(
        resolved_df.select("record_id", "payload", "refers_to"),
        [("<urn:x>", None, None)],
    )
    (tmp_path / "torn.warc.gz").write_bytes(gzip.compress(record)[:-12])
    with pytest.raises(Exception, match="damaged web archive .*torn.warc.gz"):
        read_archives(spark, str(tmp_path)).collect()
