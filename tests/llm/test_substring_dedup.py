"""Tests for the suffix array and substring deduplication against naive reference implementations."""

import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from leadlight.llm import late_windows, substring_dedup, suffix_array
from leadlight.llm.chunks import split_into_runs
from leadlight.llm.substring_dedup import remove_duplicate_substrings
from leadlight.llm.suffix_array import rank_suffixes, suffix_ranks
from leadlight.llm.tables import scratch_space
from tests.llm.corpora import (
    documents,
    apply_random_edits,
    read_table_rows,
    generate_words,
)
from tests.support import assert_same_rows, create_df


def compute_reference_dedup(rows: list[tuple], window: int) -> list[tuple]:
    texts = [
        (doc_id, float("inf") if doc_id is None else doc_id, text)
        for doc_id, text in rows
    ]
    first_seen, results = {}, []
    for doc_id, sort_key, text in sorted(texts, key=lambda row: row[1]):
        data = (text or "").encode()
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - window + 1):
            if first_seen.setdefault(data[start : start + window], sort_key) < sort_key:
                duplicate_mask[start : start + window] = b"x" * window
        spans = [match.span() for match in re.finditer(b"x+", duplicate_mask)]
        deduped_bytes = bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )
        results.append((doc_id, len(data), spans, deduped_bytes))
    return results


@settings(deadline=None, derandomize=True, max_examples=300)
@given(st.lists(st.sampled_from([1, 2, 2**40]), max_size=200))
def test_ranks_match_sorted_suffixes_of_single_string(body):
    symbols = [*body, 3]
    order = np.argsort(
        rank_suffixes(np.array(symbols), np.arange(len(symbols)))
    ).tolist()
    assert order == sorted(range(len(symbols)), key=lambda start: symbols[start:])


def test_ranks_match_sorted_suffixes_across_strings(spark, monkeypatch):
    monkeypatch.setattr(suffix_array, "RANGE_RECORDS", 100)
    rng = random.Random(1)
    bodies = [
        rng.choices([1, 2], k=length) for length in [*range(7), 100, 101, 102, 300]
    ]
    strings = [
        [*body, 10 + n]
        for n, body in enumerate([*bodies, [1] * 20, [1] * 20, [1, 2] * 9])
    ]
    strings_df = create_df(
        spark, "string_id long, symbols array<long>", enumerate(strings)
    )
    with scratch_space(spark) as scratch:
        ranked_rows = suffix_ranks(
            scratch.store(strings_df), sum(map(len, strings)), scratch
        ).collect()
    suffixes = {
        rank: strings[row.string_id][start:]
        for row in ranked_rows
        for start, rank in enumerate(row.ranks)
    }
    assert len(suffixes) == sum(map(len, strings))
    assert [suffixes[rank] for rank in sorted(suffixes)] == sorted(suffixes.values())


@pytest.mark.parametrize(
    ("window", "task_bytes"), [(50, 10**7), (50, 50_000), (11, 10**7), (99, 0)]
)
def test_dedup_matches_reference(spark, tiny_dir, monkeypatch, window, task_bytes):
    monkeypatch.setattr(late_windows, "TASK_BYTES", task_bytes)
    monkeypatch.setattr(suffix_array, "RANGE_RECORDS", 2000)
    monkeypatch.setattr(late_windows, "STRING_BYTES", 20_000)
    monkeypatch.setattr(substring_dedup, "PART_WINDOWS", 3000)
    rng = random.Random(window)
    source = generate_words(rng, 150, "abcé😀")
    long_text = " ".join(generate_words(rng, 40_000))
    texts = [
        *(text for (text,) in read_table_rows(tiny_dir, "documents", "text")[:60]),
        *(" ".join(apply_random_edits(rng, source, 3)) for _ in range(30)),
        *(f"{n}<{long_text[:window]}>{n}" for n in range(1500)),
        *(f"<{long_text[900 * n :][: window - 1 + n % 3]}>" for n in range(1, 60)),
        long_text,
        long_text[2990:9000],
        None,
        "",
        "a" * 999,
        "b" + "a" * 70,
        "ab" * 400,
        "ba" * 40,
        "\0" * 60,
        "x" + "\0" * 70,
        "q" * (window // 2),
        "q" * (window - 1),
        "q" * window,
    ]
    rng.shuffle(texts)
    edge_case_rows = [
        (None, long_text[500:700]),
        (None, "z" * 80),
        (None, "z" * 80),
        *[(-5, "y" * 80)] * 2,
    ]
    rows = [*enumerate(texts), *edge_case_rows, (-5, long_text[7000:7100] + "y" * 60)]
    assert_same_rows(
        remove_duplicate_substrings(documents(spark, rows), window),
        compute_reference_dedup(rows, window),
    )


def test_dedup_handles_join_skew_from_frequent_passage(spark, as_if_large):
    rng = random.Random(4)
    passage = generate_words(rng, 40)
    rows = [
        (n, " ".join(generate_words(rng, 12) + passage * (n % 3 == 0)))
        for n in range(600)
    ]
    assert_same_rows(
        remove_duplicate_substrings(documents(spark, rows)),
        compute_reference_dedup(rows, 50),
    )


@pytest.mark.parametrize("rows", [[], [(1, "short"), (2, "short"), (3, None)]])
def test_dedup_handles_empty_input_and_texts_shorter_than_window(spark, rows):
    assert_same_rows(
        remove_duplicate_substrings(documents(spark, rows)),
        compute_reference_dedup(rows, 50),
    )


def test_frequent_passage_in_distinct_contexts_avoids_distributed_sort(
    spark, monkeypatch
):
    monkeypatch.setattr(late_windows, "TASK_BYTES", 50_000)
    monkeypatch.setattr(late_windows, "STRING_BYTES", 10_000)
    monkeypatch.setattr(substring_dedup, "BUCKET_CHUNKS", 500)
    monkeypatch.setattr(
        late_windows, "suffix_ranks", lambda *_: pytest.fail("sorted across tasks")
    )
    rng = random.Random(5)
    passage = " ".join(generate_words(rng, 20))[:52]
    rows = [
        (n, " ".join([*generate_words(rng, 5), passage, *generate_words(rng, 5)]))
        for n in range(4000)
    ]
    assert_same_rows(
        remove_duplicate_substrings(documents(spark, rows)),
        compute_reference_dedup(rows, 50),
    )


@pytest.mark.parametrize("finely", [False, True])
@pytest.mark.parametrize("window", [8, 50, 99])
def test_window_anchor_is_independent_of_offset(window, finely):
    text = random.Random(6).randbytes(70_000)
    runs = split_into_runs([text, b"moved" + text], window, finely)
    anchors = np.repeat(runs.anchor, runs.end - runs.first)
    n_windows = len(text) - window + 1
    assert np.array_equal(anchors[:n_windows], anchors[n_windows + len(b"moved") :])
