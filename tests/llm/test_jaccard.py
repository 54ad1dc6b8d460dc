"""Tests for the n-gram Jaccard similarity join against a brute-force all-pairs reference."""

import itertools
import random

import pytest

from leadlight.llm import jaccard, salts, tables
from leadlight.llm.components import connected_components
from leadlight.llm.jaccard import drop_near_duplicates, find_near_duplicates
from leadlight.llm.tables import scratch_space
from tests.llm.corpora import documents, apply_random_edits, generate_words
from tests.support import assert_same_rows, create_df


def find_connected_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            components.update(dict.fromkeys(components[b], components[a]))
    return {node: min(component) for node, component in components.items()}


def cluster_by_brute_force(
    rows: list[tuple], n_words: int, threshold_percent: int
) -> list[tuple]:
    shingles = {}
    for doc_id, text in rows:
        words = text.encode().lower().split()
        starts = range(max(len(words) - n_words + 1, bool(words)))
        shingles[doc_id] = {tuple(words[start : start + n_words]) for start in starts}
    edges = [
        (a, b)
        for a, b in itertools.combinations(shingles, 2)
        if 100 * len(shingles[a] & shingles[b])
        >= threshold_percent * len(shingles[a] | shingles[b])
        > 0
    ]
    component_ids = find_connected_components(shingles, edges)
    return [
        (doc_id, len(shingles[doc_id]), component_ids[doc_id]) for doc_id in shingles
    ]


def make_borderline_corpus() -> list[tuple]:
    """Build pairs of many lengths on both sides of the threshold, a chain and a large loose cluster."""
    rng, texts = random.Random(1), []
    for size in [*range(1, 130), 700, 3000]:
        source = generate_words(rng, size)
        min_match_length = 4 - (4 - size) * 4 // 5
        texts += [source, source[: min_match_length - size % 2]]
        texts += [
            source := generate_words(rng, size + 1),
            apply_random_edits(rng, source, 1 + size // 45),
        ]
    chain = generate_words(rng, 400)
    common = generate_words(rng, 120)
    texts += [chain[start : start + 100] for start in range(0, 300, 10)]
    texts += [apply_random_edits(rng, common, rng.randint(1, 4)) for _ in range(250)]
    texts += [common[:60] + generate_words(rng, 8) for _ in range(40)]
    rng.shuffle(texts)
    return list(enumerate(map(" ".join, texts)))


@pytest.mark.parametrize(
    ("n_words", "percent", "block_sets"), [(5, 80, 512), (5, 80, 4), (2, 50, 16)]
)
def test_components_match_brute_force(spark, monkeypatch, n_words, percent, block_sets):
    monkeypatch.setattr(jaccard, "BLOCK_SETS", block_sets)
    monkeypatch.setattr(tables, "BROADCAST_ROWS", 2 * block_sets)
    monkeypatch.setattr(salts, "PART_ROWS", 4 * block_sets)
    rows = make_borderline_corpus()
    result_df = find_near_duplicates(documents(spark, rows), n_words, percent)
    assert_same_rows(
        result_df.select("document.doc_id", "n_shingles", "component_id"),
        cluster_by_brute_force(rows, n_words, percent),
    )


def test_dedup_handles_edge_case_rows(spark):
    long_doc_words = generate_words(random.Random(2), 150_000)
    retained_rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, "Two words"),
        (5, "É"),
        (6, "é"),
        (7, "two words"),
        (8, " ".join(long_doc_words)),
        (None, "no id"),
        (9, "a a a a a"),
        (10, "a a a a"),
    ]
    duplicate_rows = [
        (4, "Two words"),
        (None, "two words"),
        (5, " TWO\twords\f"),
        (20, " ".join(long_doc_words[999:])),
        (21, "a " * 50),
    ]
    assert_same_rows(
        drop_near_duplicates(documents(spark, retained_rows + duplicate_rows)),
        documents(spark, retained_rows),
    )


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(documents(spark, [])).isEmpty()


def test_connected_components_handles_path_and_star_graphs(spark):
    path = random.Random(3).sample(range(200), 200)
    edges = [
        *zip(path, path[1:]),
        *((1000, leaf) for leaf in range(500, 700)),
        (2000, 2001),
    ]
    with scratch_space(spark) as scratch:
        assignments = connected_components(
            create_df(spark, "a long, b long", edges), scratch, 90
        ).collect()
    nodes = {node for edge in edges for node in edge}
    assert (
        len(assignments) == len(nodes)
        and len({row.component for row in assignments}) == 3
    )
    assert find_connected_components(nodes, assignments) == find_connected_components(
        nodes, edges
    )


def test_shuffle_size_scales_roughly_linearly_for_near_misses(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "BLOCK_SETS", 16)
    shuffled_counts = []
    map_groups = jaccard.map_groups

    def map_groups_spy(tiles_df, *args):
        shuffled_counts[-1] += tiles_df.filter("set_no IS NOT NULL").count()
        return map_groups(tiles_df, *args)

    monkeypatch.setattr(jaccard, "map_groups", map_groups_spy)
    rng = random.Random(4)
    source = generate_words(rng, 200)

    def generate_near_miss() -> str:
        edit_positions = rng.sample(range(5, 195, 5), 6)
        return " ".join(
            f"{rng.random()}" if n in edit_positions else word
            for n, word in enumerate(source)
        )

    for size in (100, 500):
        rows = [(n, generate_near_miss()) for n in range(size)]
        shuffled_counts.append(0)
        result_df = find_near_duplicates(documents(spark, rows))
        assert result_df.filter("kept").count() == size
    assert shuffled_counts[1] <= 8 * shuffled_counts[0]
