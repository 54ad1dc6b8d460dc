"""Tests for main-text extraction. All pages are synthetic."""

from functools import cache

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from leadlight.llm.html_lines import Role, extract_lines
from leadlight.llm.page_diff import longest_common_subsequence, extract_main_text
from leadlight.llm.ranks import with_neighbours
from tests.llm.corpora import pages
from tests.support import assert_same_rows

sequences = st.lists(st.integers(0, 5), max_size=25)


def make_non_semantic_page(section: str, *lines: str) -> str:
    """Build a page whose markup does not distinguish boilerplate from article content."""
    blocks = [
        "Welcome to our site",
        f"You are in {section}",
        *lines,
        "All rights reserved",
    ]
    return "".join(f"<div>{block}</div>" for block in blocks)


def extract_page_texts(spark, rows):
    return extract_main_text(pages(spark, rows)).select("page_id", "text")


@settings(deadline=None, derandomize=True, max_examples=300)
@given(sequences, sequences)
def test_alignment_is_longest_common_subsequence(left, right):
    @cache
    def lcs_length(i: int, j: int) -> int:
        if i == len(left) or j == len(right):
            return 0
        diagonal = lcs_length(i + 1, j + 1) + (left[i] == right[j])
        return max(lcs_length(i + 1, j), lcs_length(i, j + 1), diagonal)

    indices = longest_common_subsequence(left, right)
    remaining = iter(right)
    assert indices == sorted(set(indices)) and len(indices) == lcs_length(0, 0)
    assert all(left[index] in remaining for index in indices)


def test_aligns_very_long_pages_with_single_difference():
    left = list(range(300_000))
    right = [*left[:1000], left[1001], left[1000], *left[1002:]]
    assert len(longest_common_subsequence(left, right)) == len(left) - 1


@pytest.mark.parametrize(
    ("page", "expected"),
    [
        ("<p>a &amp; <b>b</b>c\n\t&#100;&nbsp;<p>1 < 2", ["a & bc d", "1 < 2"]),
        (
            "<title>t</title><script>x='</p>'</script><style>p{}</style><!-- <p>c -->body",
            ["body"],
        ),
        (
            "<nav><li>menu</nav><p title='a>b'>text<form>Name</form><footer>end",
            ["text"],
        ),
        (
            "<p class='cookie-notice'>Accept<p>text <span class=ad>Buy</span>on",
            ["text on"],
        ),
        (
            "<p>out<article><header><h1>Title</h1>by me</header>in</article>",
            ["Title", "in"],
        ),
        ("<p>text<section id=comments><article>First!</article></section>", ["text"]),
        ("<body class=sidebar><div class=has-sidebar>text<p hidden>no</div>", ["text"]),
        (
            "<div><a href=/>Home</a> | <a href=/a>More</a></div><p>see <a>this</a>",
            ["see this"],
        ),
        ("<p>&lt;b&gt; &amp;amp;</i></div><script>never closed", ["<b> &amp;"]),
        ("<div>" * 20_000 + "deep" + "<a " * 20_000, ["deep"]),
    ],
    ids=range(10),
)
def test_extracts_content_using_markup_only(page, expected):
    assert [
        line.text for line in extract_lines(page) if line.role != Role.FURNITURE
    ] == expected


def test_finds_neighbours_across_block_and_partition_boundaries(spark, as_if_large):
    result_df = with_neighbours(spark.range(1000), ["id"], col("id"))
    assert_same_rows(
        result_df, zip(range(1000), [None, *range(999)], [*range(1, 1000), None])
    )


def test_removes_per_section_boilerplate_on_large_host(spark, as_if_large):
    rows = [
        (
            n,
            f"https://Big.example/{section}/{n}?a=b",
            make_non_semantic_page(section, f"Story {n}", f"More {n}"),
        )
        for n, section in enumerate(["news", "sport", "food"] * 100)
    ]
    assert_same_rows(
        extract_page_texts(spark, rows),
        [(n, f"Story {n}\nMore {n}") for n in range(300)],
    )


def test_preserves_content_of_duplicates_quotations_and_edge_case_rows(spark):
    def make_semantic_page(text: str) -> str:
        return f"<article><p>{text}<p>A common quote<div>Tell a friend</div></article>"

    long_page_lines = ["Long"] * 50_000
    full_text = "Welcome to our site\nYou are in news\nAlone\nAll rights reserved"
    rows = [
        (1, "http://a.example/1", make_semantic_page("One"), "One\nA common quote"),
        (2, "http://a.example/2", make_semantic_page("Two"), "Two\nA common quote"),
        (3, "http://b.example/1", make_non_semantic_page("news", "Alone"), full_text),
        (4, None, make_non_semantic_page("news", "Alone"), full_text),
        (5, "no url", make_non_semantic_page("news", "Alone"), full_text),
        *[(6, "http://c.example/1", "<p>Twice", "Twice")] * 2,
        (None, "http://d.example/1", make_non_semantic_page("news", "No id"), "No id"),
        (
            7,
            "http://d.example:80/2",
            make_non_semantic_page("news", *long_page_lines),
            "\n".join(long_page_lines),
        ),
        (8, "http://d.example/3", None, ""),
    ]
    assert_same_rows(
        extract_page_texts(spark, [row[:3] for row in rows]), [row[::3] for row in rows]
    )
    assert extract_page_texts(spark, []).isEmpty()
