"""Detect credentials in documents, in plain text or under arbitrarily nested encodings."""

import re
from collections.abc import Iterator
from typing import NamedTuple

from pyspark.sql import DataFrame

from leadlight.llm.decoding import INFLATE_BYTES, Layer, decode_layers
from leadlight.llm.tables import long_id, sanitized_text
from leadlight.llm.tasks import flat_map_rows
from leadlight.parallel import ensure_parallelism


class SecretRule(NamedTuple):
    """A detection rule: a match is a secret if its last group has at least `shortest` characters.

    `clues` is a substring prefilter. Text containing none of them cannot match and skips the regex.
    """

    kind: str
    pattern: re.Pattern
    shortest: int
    clues: tuple[str, ...] = ("",)


class Finding(NamedTuple):
    """A detected secret's span in code points, and its encodings from outermost to innermost.

    The span covers only the secret value. The full match, including the name that the secret is
    assigned to, begins at `match_start`.
    """

    kind: str
    start: int
    end: int
    encodings: tuple[str, ...]
    match_start: int


_ASSIGNMENT = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
RULES = (
    SecretRule(
        "assign", re.compile(_ASSIGNMENT, re.ASCII | re.IGNORECASE), 6, (":", "=")
    ),
    SecretRule("access", re.compile("AKIA[A-Z0-9]+"), 20),
    SecretRule("hex", re.compile("[0-9a-f]{24,}"), 24),
)
# Finding kind for a payload that exceeds the decompression limit and cannot be fully scanned.
OPAQUE = "opaque"
KINDS = [*(rule.kind for rule in RULES), OPAQUE]

_FINDING_SCHEMA = "struct<kind: string, start: long, end: long, encodings: array<string>, match_start: long>"


def scan_secrets(docs: DataFrame, inflate_bytes: int = INFLATE_BYTES) -> DataFrame:
    """Return `doc_id` and the `findings` of `find_secrets` for every row, without a shuffle.

    Null or empty text has no findings. Each row is scanned in full and independently, regardless of
    its id. Other columns are ignored, and empty input produces empty output.
    """

    def scan(doc_id: int | None, text: str) -> Iterator[tuple]:
        yield doc_id, find_secrets(text, inflate_bytes)

    return flat_map_rows(
        _select_texts(docs), scan, f"doc_id long, findings array<{_FINDING_SCHEMA}>"
    )


def redact_secrets(docs: DataFrame, mask: str = "[SECRET]") -> DataFrame:
    """Like `scan_secrets`, but return `text` with findings masked, merging overlapping spans."""

    def redact(doc_id: int | None, text: str) -> Iterator[tuple]:
        clean_parts, cursor = [], 0
        for finding in find_secrets(text):
            if finding.start >= cursor:
                clean_parts.append(text[cursor : finding.start])
            cursor = max(cursor, finding.end)
        yield doc_id, mask.join([*clean_parts, text[cursor:]])

    return flat_map_rows(_select_texts(docs), redact, "doc_id long, text string")


def find_secrets(text: str, inflate_bytes: int = INFLATE_BYTES) -> list[Finding]:
    """Return the secrets in all layers of a text, sorted by start offset and then `RULES` order.

    Within a layer, each rule yields its leftmost non-overlapping matches. A secret in a decoded
    layer is reported at the characters that encode it, and one in compressed data at the whole
    payload, unless a finding of the same kind already covers that span. A decompression bomb is
    reported as `OPAQUE` rather than treated as clean.
    """
    candidates = [
        finding
        for layer in decode_layers(text, inflate_bytes)
        for finding in _scan_layer(layer)
    ]
    findings = []
    max_end_by_kind = dict.fromkeys(KINDS, 0)
    for finding in sorted(
        candidates, key=lambda f: (f.start, KINDS.index(f.kind), -f.end)
    ):
        if finding.end > max_end_by_kind[finding.kind] or not finding.encodings:
            findings.append(finding)
            max_end_by_kind[finding.kind] = max(
                finding.end, max_end_by_kind[finding.kind]
            )
    return findings


def _scan_layer(layer: Layer) -> Iterator[Finding]:
    def build_finding(kind: str, match_start: int, start: int, end: int) -> Finding:
        match_span = layer.origin(match_start, end)
        return Finding(kind, *layer.origin(start, end), layer.encodings, match_span[0])

    for kind, pattern, min_length, prefilter_terms in RULES:
        if any(term in layer.text for term in prefilter_terms):
            for match in pattern.finditer(layer.text):
                if len(match[pattern.groups]) >= min_length:
                    yield build_finding(
                        kind, match.start(), *match.span(pattern.groups)
                    )
    if not layer.complete:
        yield build_finding(OPAQUE, 0, 0, len(layer.text))


def _select_texts(docs: DataFrame) -> DataFrame:
    return ensure_parallelism(docs.select(long_id(), sanitized_text()), "doc_id")
