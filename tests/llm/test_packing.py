"""Tests for tokenization and sequence packing (large-item matching, then best-fit decreasing)."""

import os
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from leadlight.llm.packing import assemble_sequences, pack_pieces, plan_packing
from leadlight.llm.tokens import END_ID, TOKENIZER_FILE, Encoder, tokenize_and_split
from tests.llm.corpora import documents, read_table_rows
from tests.support import assert_same_rows

FRAGMENTS = [
    *" \t\n\r\x0b\x1c\x85\xa0 '.,1²éßЖ漢😀\0",
    "  ",
    "'s",
    "'ll",
    "the",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def definition() -> str:
    return Path(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE).read_text(encoding="utf-8")


@pytest.fixture(scope="module")
def ids_of(definition):
    tokenizer = Tokenizer.from_str(definition)
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encoder(definition) -> Encoder:
    return Encoder(definition)


def compute_reference_bin_loads(lengths: list[int], capacity: int) -> list[int]:
    """Return the bin loads from running the packing algorithm one piece at a time."""
    large_lengths = sorted(
        (length for length in lengths if 3 * length > capacity), reverse=True
    )
    loads = []
    while large_lengths:
        load = large_lengths.pop(0)
        if paired_length := next(
            (other for other in large_lengths if load + other <= capacity), 0
        ):
            large_lengths.remove(paired_length)
        loads.append(load + paired_length)
    for length in sorted(
        (length for length in lengths if 3 * length <= capacity), reverse=True
    ):
        if candidate_loads := [load for load in loads if load + length <= capacity]:
            loads[loads.index(max(candidate_loads))] += length
        else:
            loads.append(length)
    return loads


@settings(deadline=None, derandomize=True, max_examples=300)
@given(st.lists(st.integers(1, 30), max_size=120))
def test_plan_matches_reference_packing(lengths):
    loads = defaultdict(int)
    for placement in plan_packing(Counter(lengths), 30):
        for piece_index in range(placement.n_pieces):
            loads[
                placement.first_sequence + piece_index // placement.per_sequence
            ] += placement.length
    assert sorted(loads) == list(range(len(loads)))
    assert sorted(loads.values()) == sorted(compute_reference_bin_loads(lengths, 30))


def test_plan_size_is_bounded_for_large_corpus():
    assert (
        len(plan_packing({length: 10**9 + length for length in range(1, 1025)}, 1024))
        < 5000
    )


def test_rejects_piece_exceeding_capacity():
    with pytest.raises(ValueError, match="from 1 to 8"):
        plan_packing({9: 1}, 8)


@settings(deadline=None, derandomize=True, max_examples=500)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=4)).map("".join))
)
def test_encoder_matches_tokenizers_library(encoder, ids_of, texts):
    assert [ids.tolist() for ids in encoder.encode(texts)] == list(map(ids_of, texts))


def test_encoder_supports_other_tokenizer_types():
    path = Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    expected = (
        Tokenizer.from_file(str(path))
        .encode("Some  Text", add_special_tokens=False)
        .ids
    )
    assert (
        Encoder(path.read_text(encoding="utf-8")).encode(["Some  Text"])[0].tolist()
        == expected
    )


def test_sequences_contain_every_token_exactly_once(spark, tiny_dir, ids_of):
    edge_case_rows = [
        (-1, None),
        (-2, ""),
        (None, "no id"),
        (-3, "twice"),
        (-3, "twice"),
        (-4, " a" * 63),
    ]
    long_rows = [(-5, "x" * 200_000), (-6, " " * 50_000 + "end")]
    rows = [
        *read_table_rows(tiny_dir, "documents", "doc_id", "text"),
        *edge_case_rows,
        *long_rows,
    ]
    expected = []
    for doc_id, text in rows:
        ids = [*ids_of(text or ""), END_ID]
        bounds = [0, *reversed(range(len(ids), 0, -64))]
        expected += [
            (doc_id, n, start, ids[start:end])
            for n, (start, end) in enumerate(zip(bounds, bounds[1:]))
        ]

    packed_df = pack_pieces(tokenize_and_split(documents(spark, rows), capacity=64), 64)
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4").tolist()
        for row in assemble_sequences(packed_df).collect()
    }
    pieces = [
        (
            row.doc_id,
            row.piece,
            row.start,
            sequences[row.sequence_id][row.offset :][: row.length],
        )
        for row in packed_df.collect()
    ]
    assert_same_rows(pieces, expected)
    lengths = [len(piece[-1]) for piece in expected]
    assert sum(map(len, sequences.values())) == sum(lengths)
    assert max(map(len, sequences.values())) == 64
    assert len(sequences) <= sum(lengths) / 64 * 1.005


def test_empty_input_returns_no_rows(spark):
    assert pack_pieces(tokenize_and_split(documents(spark, []))).isEmpty()
