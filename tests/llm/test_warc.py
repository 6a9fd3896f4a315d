"""Tests for WARC round trips and capture assembly from hand-written archives. All pages are synthetic."""

import gzip
from collections import Counter

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from isohyet.llm.reports import archive_round_trip
from isohyet.llm.warc import assemble_captures, read_records, write_warc
from isohyet.llm.warc_format import payload_digest

FAKE_RECORD = "é\0\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\nContent-Length: 0\r\n\r\n"
PAGES = [
    (1, "http://example.com/a", "<p>same</p>"),
    (9, "http://example.com/b?q=1", "<p>same</p>"),
    (9, "http://example.com/b?q=1", "<p>same</p>"),
    (None, "http://example.com/c", "<p>same</p>"),
    (2, None, None),
    (3, "", ""),
    (4, "http://[bad\r\nWARC-Type: revisit é", FAKE_RECORD),
    (5, "http://example.com/long", "x" * 2**24),
]


def make_pages_df(spark, rows):
    df = spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(
        3
    )
    return df.withColumns(
        {name: F.lit(0) for name in ("payload", "content", "original")}
    )


def record(record_type, record_id, block=b"", **fields):
    lines = [
        f"WARC-{name.replace('_', '-')}: {value}" for name, value in fields.items()
    ]
    lines += [
        f"warc-type: {record_type}",
        f"WARC-Record-ID: {record_id}",
        f"Content-Length: {len(block)}",
    ]
    return "\r\n".join(["WARC/1.0", *lines, "", ""]).encode() + block + b"\r\n\r\n"


def test_edge_case_pages_round_trip(spark, tmp_path):
    make_pages_df(spark, PAGES).write.parquet(f"{tmp_path}/pages.parquet")
    original_id_by_revisit = {1: 9, None: 9, 2: 3}
    record_types = dict.fromkeys(original_id_by_revisit, "revisit")
    expected = Counter(
        (
            page_id,
            len(html),
            payload_digest(html),
            record_types.get(page_id, "response"),
            original_id_by_revisit.get(page_id),
        )
        for page_id, html in (
            (page_id, (html or "").encode()) for page_id, _, html in PAGES
        )
    )
    assert Counter(archive_round_trip(spark, str(tmp_path)).collect()) == expected


def test_archives_use_standard_gzip_and_deduplicate_payloads(spark, tmp_path):
    archive_dir = tmp_path / "archives"
    write_warc(
        make_pages_df(spark, PAGES[:2] + PAGES[4:7]),
        str(archive_dir),
        1,
        captures_per_file=1,
    )
    files = [
        gzip.decompress(path.read_bytes()) for path in archive_dir.glob("*.warc.gz")
    ]
    assert len(files) == 5
    assert all(
        data.startswith(b"WARC/1.1\r\n") and data.endswith(b"\r\n\r\n")
        for data in files
    )
    assert b"".join(files).count(b"<p>same</p>") == 1

    captures = assemble_captures(read_records(spark, str(archive_dir))).collect()
    by_page = {int(row.metadata[0].fields["page-id"]): row for row in captures}
    assert by_page[1].original.response.payload == b"<p>same</p>"
    assert (
        by_page[2].response.record_type == by_page[3].response.record_type == "response"
    )
    assert by_page[4].response.payload == FAKE_RECORD.encode()
    assert (
        by_page[9].requests[0].http_head == "GET /b?q=1 HTTP/1.1\r\nHost: example.com"
    )
    with pytest.raises(AnalysisException, match="already exists"):
        write_warc(make_pages_df(spark, PAGES[:1]), str(archive_dir))


def test_records_are_joined_across_files_in_either_direction(spark, tmp_path):
    (tmp_path / "one.warc").write_bytes(
        record("warcinfo", "<info>")
        + record("response", "<a>", b"first", Concurrent_To="<a-request>")
        + record("request", "<b-request>", Concurrent_To="<b>")
        + record("metadata", "<a-notes>", Concurrent_To="<a-request>")
        + record("request", "<lost-request>", Concurrent_To="<lost>")
        + record("revisit", "<c>", Refers_To="<elsewhere>")
    )
    second_archive = (
        record("request", "<a-request>")
        + record("response", "<b>", b"second")
        + record("metadata", "<b-notes>", Concurrent_To="<b>")
        + record("metadata", "<b-more>", Concurrent_To="<b-request>")
    )
    (tmp_path / "two.bin").write_bytes(gzip.compress(second_archive))
    captures = assemble_captures(read_records(spark, str(tmp_path))).select(
        "capture_id",
        "response.payload",
        "requests.record_id",
        "metadata.record_id",
        "original",
    )
    assert sorted(captures.collect()) == [
        ("<a>", b"first", ["<a-request>"], ["<a-notes>"], None),
        ("<b>", b"second", ["<b-request>"], ["<b-notes>", "<b-more>"], None),
        ("<c>", b"", [], [], None),
        ("<lost>", None, ["<lost-request>"], [], None),
    ]


def test_duplicate_captures_do_not_cause_join_fanout(spark, tmp_path):
    capture = (
        record("request", "<request>", Concurrent_To="<a>")
        + record("response", "<a>", b"page")
        + record("metadata", "<notes>", Concurrent_To="<request>")
    )
    revisit = record("revisit", "<b>", Refers_To="<a>")
    (tmp_path / "copies.warc").write_bytes(capture * 5000 + revisit)
    captures = assemble_captures(read_records(spark, str(tmp_path))).select(
        "capture_id",
        F.size("requests"),
        F.size("metadata"),
        "original.response.position",
    )
    assert Counter(captures.collect()) == {
        ("<a>", 1, 1, None): 5000,
        ("<b>", 0, 0, 1): 1,
    }


def test_records_without_ids_form_separate_captures(spark, tmp_path):
    records_without_ids = [
        record(record_type, "")
        for record_type in ("response", "response", "request", "metadata")
    ]
    (tmp_path / "old.warc").write_bytes(
        b"".join(records_without_ids).replace(b"WARC-Record-ID: \r\n", b"")
    )
    captures = assemble_captures(read_records(spark, str(tmp_path))).select(
        F.substring_index("capture_id", "/", -1), F.size("requests"), F.size("metadata")
    )
    assert sorted(captures.collect()) == [
        ("old.warc#0", 0, 0),
        ("old.warc#1", 0, 0),
        ("old.warc#2", 1, 0),
        ("old.warc#3", 0, 1),
    ]


def test_corrupt_files_yield_valid_records_and_an_error_row(spark, tmp_path):
    # These files are corrupted on purpose.
    valid_record = record("response", "<a>", b"sound")
    record_to_truncate = record("response", "<b>", b"cut off here")
    (tmp_path / "cut.warc").write_bytes(valid_record + record_to_truncate[:-10])
    (tmp_path / "cut.warc.gz").write_bytes(
        gzip.compress(valid_record) + gzip.compress(record_to_truncate)[:-30]
    )
    (tmp_path / "noise.warc").write_bytes(valid_record + b"not a record")
    actual = read_records(spark, str(tmp_path)).select(
        "record_id", F.col("error").isNotNull()
    )
    assert Counter(actual.collect()) == {("<a>", False): 3, (None, True): 3}


def test_empty_input_returns_no_captures(spark, tmp_path):
    make_pages_df(spark, []).write.parquet(f"{tmp_path}/pages.parquet")
    assert archive_round_trip(spark, str(tmp_path)).collect() == []
