"""Tests for WARC reading, writing and recovery. All pages and archive corruption are synthetic."""

import gzip
import random
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from leadlight.llm.warc import GAP, log_gaps, read_archives, write_archives
from leadlight.llm.warc_format import Gap, Record, encode_record, recover_records
from tests.llm.corpora import pages
from tests.support import assert_same_rows, read_json_records

PAYLOADS = [
    random.Random(n).randbytes(40 * n) + b"WARC/1.0\r\n\x1f\x8b\x08" for n in range(8)
]


def record(payload: bytes) -> bytes:
    fields = {
        "WARC-Type": "resource",
        "WARC-Record-ID": "<urn:x>",
        "WARC-Date": "2025-03-08",
    }
    return encode_record(fields, payload)


def recover_payloads_and_gaps(
    content: bytes, **options
) -> tuple[list[bytes], list[Gap]]:
    entries = list(recover_records(pa.BufferReader(content), **options))
    spans = sorted({entry[:2] for entry in entries})
    assert [start for start, _ in spans] + [len(content)] == [0] + [
        end for _, end in spans
    ]
    payloads = [entry.payload for entry in entries if isinstance(entry, Record)]
    return payloads, [entry for entry in entries if isinstance(entry, Gap)]


@settings(deadline=None, derandomize=True, max_examples=400)
@given(st.booleans(), st.floats(0, 1), st.integers(0, 400), st.binary(max_size=60))
def test_recovers_all_records_outside_corrupted_range(
    gzipped, relative_offset, n_deleted, garbage
):
    records = [
        gzip.compress(record(data), mtime=0) if gzipped else record(data)
        for data in PAYLOADS
    ]
    content = b"".join(records)
    start = int(relative_offset * len(content))
    payloads, _ = recover_payloads_and_gaps(
        content[:start] + garbage + content[start + n_deleted :]
    )
    assert set(payloads) <= set(PAYLOADS)
    for payload, record_bytes in zip(PAYLOADS, records):
        if (
            not start - len(record_bytes)
            < content.index(record_bytes)
            < start + n_deleted
        ):
            assert payload in payloads


@pytest.mark.parametrize(
    ("damaged", "reason"),
    [
        (b"stray bytes", "no_version_line"),
        (record(b"abc").replace(b"Length: 3", b"Length: 30"), "bad_length"),
        (record(b"abc").replace(b"Length: 3", b"Length: 3000"), "truncated"),
        (record(b"abc").replace(b"\r\nabc", b"\r\nabd"), "bad_digest"),
        (record(b"abc").replace(b"WARC-Date:", b"WARC-Date"), "bad_header"),
        (gzip.compress(record(b"abc"))[:-8] + bytes(8), "bad_gzip"),
        (gzip.compress(record(bytes(10**6))), "too_large"),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_validation_failure_reports_one_gap_with_exact_offsets(damaged, reason):
    before = record(b"before")
    after = gzip.compress(record(b"after"))
    payloads, gaps = recover_payloads_and_gaps(
        before + damaged + after, max_bytes=10**5
    )
    assert payloads == [b"before", b"after"]
    assert gaps == [Gap(len(before), len(before) + len(damaged), reason)]


def test_reads_archive_compressed_as_single_gzip_member():
    assert recover_payloads_and_gaps(
        gzip.compress(b"".join(map(record, PAYLOADS)))
    ) == (PAYLOADS, [])


def test_edge_case_pages_round_trip_through_valid_archives(spark, tmp_path):
    large = "é" * 50
    small = "x" * 99
    huge = "long page\r\n\r\n" * 1_400_000
    expected = [
        (7, large, "revisit"),
        (3, large, "response"),
        (3, large, "response"),
        (None, large, "revisit"),
        (8, small, "response"),
        (9, small, "response"),
        (10, None, "response"),
        (11, huge, "response"),
        (12, "\0", "response"),
    ]
    urls = [
        None,
        "http://example.org/a\r\nWARC-Type: forged",
        "http://example.org/ü",
    ] * 3
    archive_dir = str(tmp_path / "my archives")
    rows = [(n, url, html) for (n, html, _), url in zip(expected, urls)]
    write_archives(pages(spark, rows), archive_dir)

    files = Path(archive_dir).glob("*.warc.gz")
    decompressed = b"".join(gzip.decompress(file.read_bytes()) for file in files)
    assert decompressed.count(b"WARC/1.1\r\n") == len(expected)
    page_id = col("fields")["warc-page-id"].cast("long")
    for whole_file_bytes in (0, 10**9):
        entries_df = read_archives(spark, archive_dir, whole_file_bytes)
        assert_same_rows(
            entries_df.select(page_id, col("payload").cast("string"), "record_type"),
            [
                (n, html if html and kind == "response" else "", kind)
                for n, html, kind in expected
            ],
        )


def test_gaps_are_logged_with_file_and_byte_range(spark, tmp_path):
    (archive_dir := tmp_path / "archives").mkdir()
    (archive_dir / "empty.warc").touch()
    (archive_dir / "torn.warc").write_bytes(b"torn" + record(b"kept"))
    entries_df = read_archives(spark, str(archive_dir))
    assert_same_rows(
        entries_df.select("record_type", "payload"),
        [(GAP, None), ("resource", b"kept")],
    )
    log_gaps(entries_df, str(tmp_path / "gaps"))
    expected_gap = {
        "file": f"file:{archive_dir}/torn.warc",
        "start": 0,
        "end": 4,
        "reason": "no_version_line",
    }
    assert read_json_records(tmp_path / "gaps") == [expected_gap]


def test_empty_input_writes_no_records(spark, tmp_path):
    write_archives(pages(spark, []), str(tmp_path / "none"))
    assert read_archives(spark, str(tmp_path / "none")).isEmpty()
