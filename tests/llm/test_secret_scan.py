"""Tests for secret scanning. All credentials here are fake."""

import base64
import bz2
import gzip
import hashlib
import itertools
import lzma
import re
import zlib

import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st

from leadlight.llm import decoding
from leadlight.llm.queries import secret_spans
from leadlight.llm.secret_scan import OPAQUE, find_secrets, redact_secrets, scan_secrets
from tests.llm.corpora import documents
from tests.support import assert_same_rows

FAKE_AWS_KEY = "AKIA" + "MADEUP00" * 2
ENCODERS = {
    "url": lambda data: "".join(f"%{byte:02X}" for byte in data).encode(),
    "escapes": lambda data: "".join(f"\\u{byte:04x}" for byte in data).encode(),
    "references": lambda data: "".join(f"&#{byte};" for byte in data).encode(),
    "base64": base64.b64encode,
    "url-safe base64": lambda data: base64.urlsafe_b64encode(data).rstrip(b"="),
    "gzip": lambda data: base64.b64encode(gzip.compress(data, mtime=0)),
    "zlib": lambda data: base64.encodebytes(zlib.compress(data)).strip(),
    "bzip2": lambda data: base64.b64encode(bz2.compress(data)),
    "xz": lambda data: base64.b64encode(lzma.compress(data, preset=0)),
    "zstd": lambda data: base64.b64encode(zstandard.compress(data)),
}
FRAGMENTS = [
    "token",
    "API_Key",
    "paſſword",
    "=",
    ":",
    " ",
    '"',
    "abc123",
    "0f" * 6,
    "AKIA",
    "Z9" * 4,
]
FRAGMENTS += ["é😀", "%41", "\\u0041", "&amp;", "\n"]


@settings(deadline=None, derandomize=True, max_examples=500)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join))
def test_plaintext_findings_are_leftmost_matches_meeting_min_length(text):
    keyword_pattern = "(?ai:password|passwd|secret|token|api_?key)"
    patterns = {
        "assign": (keyword_pattern + r"""["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""", 6),
        "access": ("(AKIA[A-Z0-9]+)", 20),
        "hex": ("([0-9a-f]+)", 24),
    }
    expected = [
        (kind, *match.span(1))
        for kind, (pattern, min_length) in patterns.items()
        for match in re.finditer(pattern, text)
        if len(match[1]) >= min_length
    ]
    plaintext_findings = [
        finding[:3] for finding in find_secrets(text) if not finding.encodings
    ]
    assert plaintext_findings == sorted(expected, key=lambda span: span[1])


def test_finds_key_under_any_three_nested_encodings():
    for encodings in itertools.product(ENCODERS, repeat=3):
        encoded = f"use {FAKE_AWS_KEY} here".encode()
        for encoding in encodings:
            encoded = ENCODERS[encoding](encoded)
        findings = find_secrets(f"é😀 {encoded.decode()} end")
        spans = [finding[1:3] for finding in findings if finding.kind == "access"]
        assert spans and all(
            3 <= start < end <= 3 + len(encoded) for start, end in spans
        ), encodings


def test_spans_map_to_encoded_secret_in_original_text():
    text = "go to /login?next=a%20b&token%253D%2573esame99%2521 now"
    (finding,) = find_secrets(text)
    assert text[finding.start : finding.end] == "%2573esame99"
    assert finding.encodings == ("url", "url")

    text = "x/" + base64.b64encode(f"héllo {FAKE_AWS_KEY}. bye now".encode()).decode()
    (finding,) = find_secrets(text)
    assert (finding.start, finding.end) == (2 + 7 * 8 // 6, 2 + 27 * 8 // 6)

    text = "ｐａｓｓ​ｗｏｒｄ＝ｈｕｎｔｅｒ２"
    (finding,) = find_secrets(text)
    assert text[finding.start : finding.end] == "ｈｕｎｔｅｒ２"


@pytest.mark.parametrize("encoding", ["utf-16", "utf-16-le", "utf-16-be"])
def test_finds_utf16_encoded_secret(encoding):
    (finding,) = find_secrets(
        "run " + base64.b64encode("token=sesame".encode(encoding)).decode()
    )
    assert (finding.kind, finding.encodings) == ("assign", ("base64", "unicode"))


@pytest.mark.parametrize(
    "compress",
    [gzip.compress, zlib.compress, bz2.compress, lzma.compress, zstandard.compress],
)
def test_finds_key_split_across_concatenated_compressed_streams(compress):
    parts = ["nothing here", "", f" {FAKE_AWS_KEY[:9]}", FAKE_AWS_KEY[9:]]
    compressed = b"".join(compress(part.encode()) for part in parts) + b"stray bytes"
    assert "access" in {
        finding.kind for finding in find_secrets(base64.b64encode(compressed).decode())
    }


@pytest.mark.parametrize("ending", [b"", bytes(8)])
def test_finds_key_despite_missing_or_invalid_checksum(ending):
    for padding in range(8):
        # Simulate corruption by removing or zeroing the gzip trailer.
        compressed = (
            gzip.compress(f"{'ghijklmn'[:padding]} {FAKE_AWS_KEY}".encode(), mtime=0)[
                :-8
            ]
            + ending
        )
        assert [
            finding.kind
            for finding in find_secrets(base64.b64encode(compressed).decode())
        ] == ["access"]


def test_decoding_depth_is_unlimited():
    findings = find_secrets("token%" + "25" * 200 + "3Dsesame99")
    assert [(finding.kind, len(finding.encodings)) for finding in findings] == [
        ("hex", 0),
        ("assign", 201),
    ]


def test_cyclic_decoding_terminates(monkeypatch):
    swapcase_decoder = ("swap", re.compile("[a-zA-Z]"), str.swapcase)
    monkeypatch.setattr(decoding, "_SUBSTITUTIONS", [swapcase_decoder])
    assert {layer.text for layer in decoding.decode_layers("Loop")} == {"Loop", "lOOP"}


def test_decompression_bomb_is_reported_as_opaque():
    bomb = ENCODERS["gzip"](b" " * 10**7 + FAKE_AWS_KEY.encode()).decode()
    assert [finding.kind for finding in find_secrets(bomb, inflate_bytes=10**5)] == [
        OPAQUE
    ]
    assert [finding.kind for finding in find_secrets(bomb)] == ["access"]


def test_edge_case_rows_are_fully_scanned_and_redacted(spark):
    filler = "plain words " * 200_000
    rows = [
        (1, None),
        (2, ""),
        (None, FAKE_AWS_KEY),
        (3, filler + FAKE_AWS_KEY),
        *[(4, f"token={'0f' * 12}!")] * 2,
    ]
    docs_df = documents(spark, rows)
    assert_same_rows(
        scan_secrets(docs_df).select("doc_id", "findings.kind"),
        [
            (1, []),
            (2, []),
            (None, ["access"]),
            (3, ["access"]),
            *[(4, ["assign", "hex"])] * 2,
        ],
    )
    assert_same_rows(
        redact_secrets(docs_df, "#"),
        [(1, ""), (2, ""), (None, "#"), (3, filler + "#"), *[(4, "token=#!")] * 2],
    )
    assert scan_secrets(documents(spark, [])).isEmpty()


def test_secret_spans_lists_full_matches_sorted_by_start_offset(spark, tmp_path):
    cases = [
        (None, (0, 0, 0), "", ""),
        ("token=short paſſword=sesame", (0, 0, 0), "", ""),
        (f'é😀 Token = "{"0f" * 12}"', (1, 0, 1), "assign:3:36,hex:12:36", ""),
        (f"{FAKE_AWS_KEY}TOKEN=sesame", (1, 1, 0), "access:0:25,assign:20:32", ""),
        (
            f"secret:{FAKE_AWS_KEY} token%3Dsesame",
            (1, 1, 0),
            "assign:0:27,access:7:27",
            ",assign:28:42",
        ),
    ]
    docs_df = documents(spark, enumerate(case[0] for case in cases))
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    assert_same_rows(
        secret_spans(spark, str(tmp_path)),
        [
            (
                doc_id,
                *counts,
                hashlib.sha256(plain_spans.encode()).hexdigest(),
                plain_spans + encoded_spans,
            )
            for doc_id, (_, counts, plain_spans, encoded_spans) in enumerate(cases)
        ],
    )
