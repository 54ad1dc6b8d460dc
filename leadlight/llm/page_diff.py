"""Extract main text by diffing each page against its nearest neighbour on the same host.

Pages with neighbouring URL paths usually share a template. Their text lines are aligned by longest
common subsequence (LCS), and the shared lines are removed as boilerplate.

Explicit markup overrides the diff in both directions: a paragraph in a marked article is kept even
if the neighbour quotes it, and a marked advert or comment is removed even if it is unique.
"""

from collections.abc import Iterator, Sequence
from os.path import commonprefix

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lower,
    make_valid_utf8,
    regexp_extract,
    struct,
    xxhash64,
)

from leadlight.llm.html_lines import Role, extract_lines
from leadlight.llm.ranks import with_neighbours
from leadlight.llm.tables import long_id, sanitized_text
from leadlight.llm.tasks import flat_map_rows
from leadlight.operators.joins import join_dimension
from leadlight.parallel import ensure_parallelism
from leadlight.sources.storage import checkpointed

_HOST_AND_PATH = (
    r"^\s*(?:[A-Za-z][\w+.-]*:)?//(?:[^/?#@]*@)?([^/?#]+?)(?::\d*)?(?=[/?#]|$)([^?#]*)"
)
_DUPLICATE_OVERLAP_RATIO = 0.75
_PAGE_KEY = "page struct<page_id: long, content_hash: long>"


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Return `page_id`, `url` and the main `text` (one block per line) for every row.

    Only line hashes are shuffled to pair pages, and large hosts are spread across tasks. Null or
    empty HTML gives empty text. A page with no host, or the only page on its host, is filtered by
    markup alone. Duplicate rows get the same text, and ids may be null or duplicated. Other columns
    are ignored, and empty input gives empty output.
    """
    key = struct(long_id("page_id"), xxhash64("url", "html").alias("content_hash"))
    url = make_valid_utf8("url").alias("url")
    keyed = ensure_parallelism(
        pages.select(key.alias("page"), url, sanitized_text("html")), "page"
    )
    with_url_parts = keyed.select(
        "page",
        lower(regexp_extract("url", _HOST_AND_PATH, 1)).alias("host"),
        regexp_extract("url", _HOST_AND_PATH, 2).alias("path"),
        "html",
    )
    line_hashes = flat_map_rows(
        with_url_parts.filter(col("host") != ""),
        _hash_page_lines,
        f"{_PAGE_KEY}, host string, path string, lines array<long>, roles binary",
    )
    paired = with_neighbours(
        checkpointed(line_hashes),
        ["host", "path", "page"],
        struct("host", "path", "lines"),
    )
    template_lines = flat_map_rows(
        paired, _find_template_lines, f"{_PAGE_KEY}, shared array<int>"
    )
    joined = join_dimension(
        keyed,
        template_lines.groupBy("page").agg(F.max("shared").alias("shared")),
        ["page"],
    )
    return flat_map_rows(
        joined.select("page.page_id", "url", "html", "shared"),
        _remove_template_lines,
        "page_id long, url string, text string",
    )


def longest_common_subsequence(
    source: Sequence[int], target: Sequence[int]
) -> list[int]:
    """Return the indices in `source` of a longest common subsequence with `target`."""
    common = set(source) & set(target)
    positions = [position for position, line in enumerate(source) if line in common]
    left = np.array([source[position] for position in positions], np.int64)
    right = np.array([line for line in target if line in common], np.int64)
    return [positions[index] for index in _align(left, right, 0)]


def _align(left: np.ndarray, right: np.ndarray, offset: int) -> Iterator[int]:
    """Yield LCS indices using Hirschberg's algorithm, which stores only one row of the DP table.

    The common prefix and suffix, which cover most of a template, are matched without the table.
    """
    prefix_len = _common_prefix_length(left, right)
    suffix_len = _common_prefix_length(
        left[prefix_len:][::-1], right[prefix_len:][::-1]
    )
    yield from range(offset, offset + prefix_len)
    left = left[prefix_len : len(left) - suffix_len]
    right = right[prefix_len : len(right) - suffix_len]
    offset += prefix_len
    if len(left) == 1 and left[0] in right:
        yield offset
    elif len(left) > 1 and len(right):
        mid = len(left) // 2
        backward_lengths = _lcs_lengths(left[mid:][::-1], right[::-1])[::-1]
        split = int(np.argmax(_lcs_lengths(left[:mid], right) + backward_lengths))
        yield from _align(left[:mid], right[:split], offset)
        yield from _align(left[mid:], right[split:], offset + mid)
    yield from range(offset + len(left), offset + len(left) + suffix_len)


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    return int(np.argmax(np.append(left[: len(right)] != right[: len(left)], True)))


def _lcs_lengths(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the LCS length of `left` and each prefix of `right`."""
    lengths = np.zeros(len(right) + 1, np.int32)
    for line in left:
        lengths[1:] = np.maximum.accumulate(
            np.maximum(lengths[1:], lengths[:-1] + (right == line))
        )
    return lengths


def _hash_page_lines(page: dict, host: str, path: str, html: str) -> Iterator[tuple]:
    lines = extract_lines(html)
    hashes = [xxhash.xxh3_64_intdigest(line.text.encode()) >> 1 for line in lines]
    if lines:
        yield page, host, path, hashes, bytes(line.role for line in lines)


def _find_template_lines(
    page, host, path, lines, roles, previous, following
) -> Iterator[tuple]:
    """Find lines shared with the nearest neighbour, excluding those already classified by markup.

    A neighbour that shares most of the page may be a duplicate, so each line must then also match
    the other neighbour. If that would still remove every line, no lines are reported.
    """
    neighbours = [
        other for other in (previous, following) if other and other["host"] == host
    ]
    neighbours.sort(key=lambda other: -len(commonprefix([path, other["path"]])))
    n_candidates = len(roles) - roles.count(Role.FURNITURE)
    shared = {
        index for index, role in enumerate(roles) if role == Role.OPEN and neighbours
    }
    for neighbour in neighbours:
        shared.intersection_update(
            longest_common_subsequence(lines, neighbour["lines"])
        )
        if len(shared) < _DUPLICATE_OVERLAP_RATIO * n_candidates:
            break
    if 0 < len(shared) < n_candidates:
        yield page, sorted(shared)


def _remove_template_lines(page_id, url, html, shared) -> Iterator[tuple]:
    template_indices = set(shared or ())
    content_lines = (
        line.text
        for index, line in enumerate(extract_lines(html))
        if index not in template_indices and line.role != Role.FURNITURE
    )
    yield page_id, url, "\n".join(content_lines)
