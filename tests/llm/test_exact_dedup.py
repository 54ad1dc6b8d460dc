"""Tests for exact deduplication and its Bloom filter."""

import hashlib

import pytest
from pyspark.sql.functions import col, explode, lit, sequence, sha2

from leadlight.llm import tables
from leadlight.llm.exact_dedup import (
    drop_exact_duplicates,
    find_exact_duplicates,
    flag_candidate_duplicates,
)
from tests.llm.corpora import documents
from tests.support import assert_same_rows, get_physical_plan

LONG_TEXT = "long text " * 300_000
ROWS = [
    (5, "a b"),
    (3, "a \t\r\n b"),
    (4, "a\vb"),
    (None, "a b"),
    (6, " a b"),
    (7, "a b"),
    (8, None),
    (9, ""),
    (10, "twice"),
    (10, "twice"),
    (3, "other text under a used id"),
    (None, "no id"),
    (11, LONG_TEXT),
    (12, LONG_TEXT),
    (13, LONG_TEXT + "."),
]


@pytest.mark.parametrize("rows_per_word", [1, 1000])
def test_groups_by_normalised_text_regardless_of_filter_size(spark, rows_per_word):
    result_df = find_exact_duplicates(documents(spark, ROWS), rows_per_word)
    assert_same_rows(
        result_df.select("document.doc_id", "keep_id", "group_size", "kept"),
        [
            (5, 3, 4, False),
            (3, 3, 4, True),
            (4, 3, 4, False),
            (None, 3, 4, False),
            (6, 6, 1, True),
            (7, 7, 1, True),
            (8, 8, 2, True),
            (9, 8, 2, False),
            (10, 10, 2, True),
            (10, 10, 2, False),
            (3, 3, 1, True),
            (None, None, 1, True),
            (11, 11, 2, True),
            (12, 11, 2, False),
            (13, 13, 1, True),
        ],
    )
    digest = result_df.where("document.doc_id = 4").first().text_sha256
    assert digest == hashlib.sha256(b"a b").hexdigest()
    assert not any(
        node in get_physical_plan(result_df) for node in ("Python", "Arrow", "Pandas")
    )


@pytest.mark.parametrize("broadcast_rows", [0, 100])
def test_dedup_keeps_one_unchanged_row_per_group(spark, monkeypatch, broadcast_rows):
    monkeypatch.setattr(tables, "BROADCAST_ROWS", broadcast_rows)
    deduped_df = drop_exact_duplicates(documents(spark, ROWS))
    expected_df = documents(
        spark, [ROWS[index] for index in (1, 4, 5, 6, 8, 10, 11, 12, 14)]
    )
    assert deduped_df.columns == expected_df.columns
    assert_same_rows(deduped_df, expected_df)


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    # Value v occurs v times, which exercises every counter state, including overflow.
    duplicates_df = (
        spark.range(2, 300).select("id", explode(sequence(lit(1), "id"))).select("id")
    )
    df = duplicates_df.union(spark.range(1000, 41_000))
    flagged_df = flag_candidate_duplicates(
        df.withColumn("digest", sha2(col("id").cast("string"), 256)), 2
    )
    assert flagged_df.where("id < 1000 AND NOT suspect").isEmpty()
    assert flagged_df.where("id >= 1000 AND suspect").count() < 0.04 * 40_000


def test_empty_input_returns_no_rows(spark):
    assert drop_exact_duplicates(documents(spark, [])).isEmpty()
