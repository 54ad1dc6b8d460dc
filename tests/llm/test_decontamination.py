"""Tests for benchmark decontamination, using synthetic benchmark items."""

import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from leadlight.llm.cgk import find_best_match
from leadlight.llm.decontamination import (
    ItemIndex,
    MatchConfig,
    drop_contaminated,
    find_contamination,
)
from leadlight.llm.queries import benchmark_leaks
from tests.llm.corpora import (
    documents,
    apply_random_edits,
    read_table_rows,
    generate_words,
)
from tests.support import assert_same_rows, create_df


def min_substring_edit_distance(pattern: list, text: list) -> int:
    """Return the minimum edit distance to any substring of `text`, computing the full DP table."""
    row = [0] * (len(text) + 1)
    for pattern_token in pattern:
        prev_row, row = row, [row[0] + 1]
        for j, token in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (token != pattern_token),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return min(row)


@settings(deadline=None, derandomize=True, max_examples=300)
@given(
    st.lists(st.integers(0, 3), min_size=1, max_size=80), st.lists(st.integers(0, 3))
)
def test_find_best_match_returns_exact_edit_distance(pattern, text):
    assert find_best_match(pattern, text)[0] == min_substring_edit_distance(
        pattern, text
    )


@pytest.mark.parametrize("sizes", [range(3, 15), range(15, 65), range(150, 156)])
def test_meets_recall_at_edit_threshold_without_false_positives(sizes):
    rng = random.Random(sizes[0])
    items = [generate_words(rng, size) for size in sizes]
    table = pa.table({"item_id": range(len(items)), "text": map(" ".join, items)})
    texts, expected = [], set()
    for doc_id in range(300):
        item = items[item_id := doc_id % len(items)]
        passage = apply_random_edits(rng, item, len(item) // 5 + doc_id // 200)
        texts.append(
            [
                *generate_words(rng, doc_id % 3 * 9),
                *passage,
                *generate_words(rng, doc_id % 2 * 9),
            ]
        )
        if (edits := min_substring_edit_distance(item, texts[-1])) <= len(item) // 5:
            expected.add((doc_id, item_id, len(item), edits))
    matches = {
        hit[:4]
        for hit in ItemIndex(table, MatchConfig()).search(
            pa.array(map(" ".join, texts))
        )
    }
    assert matches <= expected
    assert len(matches) >= 0.98 * len(expected) >= 190


def test_long_item_requires_full_length_match():
    rng = random.Random(1)
    item = generate_words(rng, 20_000)
    edited = [word if pos % 5 else "x" for pos, word in enumerate(item)]
    index = ItemIndex(
        pa.table({"item_id": [7], "text": [" ".join(item)]}), MatchConfig()
    )
    texts = pa.array([" ".join(item[:15_999]), " ".join(edited)])
    assert list(index.search(texts)) == [(1, 7, 20_000, 4000, 20_000)]


@pytest.mark.parametrize("block_bytes", [60, 10**6])
def test_handles_edge_case_documents_and_items(spark, block_bytes):
    question = "Which élan vital keeps the seven old clocks running?"
    items = [
        (1, question),
        (1, question),
        (None, "三个人在河边走路"),
        (2, None),
        (3, ""),
        (4, "Yes"),
    ]
    benchmark_df = create_df(spark, "item_id long, text string", items)
    clean_rows = [(1, None), (2, ""), (3, "Yes " + question[:22]), (4, question[22:])]
    contaminated_rows = [
        (None, "WHICH ÉLAN “vital” keeps\nthe seven—old clocks running"),
        *[(4, "so: which élan vital keeps the nine old clocks running")] * 2,
        (5, "filler " * 400_000 + question),
        (6, "他说三个人在河边走路呢"),
    ]
    docs_df = documents(spark, clean_rows + contaminated_rows)
    matches_df = find_contamination(docs_df, benchmark_df, block_bytes=block_bytes)
    assert_same_rows(
        matches_df.select("document.doc_id", "item_id", "edits", "end_word"),
        [
            (None, 1, 0, 9),
            (4, 1, 1, 10),
            (4, 1, 1, 10),
            (5, 1, 0, 400_009),
            (6, None, 0, 10),
        ],
    )
    assert_same_rows(
        drop_contaminated(docs_df, benchmark_df), documents(spark, clean_rows)
    )


def test_empty_tables(spark):
    benchmark_df = create_df(spark, "item_id long, text string", [(1, "one two three")])
    docs_df = documents(spark, [(1, "one two three")])
    assert find_contamination(documents(spark, []), benchmark_df).isEmpty()
    assert find_contamination(docs_df, benchmark_df.limit(0)).isEmpty()


def test_finds_all_verbatim_matches_in_sample_data(spark, sample_dir):
    items = read_table_rows(sample_dir, "benchmark", "item_id", "text")
    docs = read_table_rows(sample_dir, "documents", "doc_id", "text")
    verbatim_matches = {
        (doc[0], item[0]) for doc in docs for item in items if item[1] in doc[1]
    }
    matches = {row[:2] for row in benchmark_leaks(spark, sample_dir).collect()}
    assert verbatim_matches and verbatim_matches <= matches
