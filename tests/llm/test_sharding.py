"""Tests for stratified sharding."""

from collections import Counter

import pyarrow.parquet as pq
from pyspark.sql.functions import col, lit

from leadlight.llm.sharding import assign_shards, write_shards
from tests.llm.corpora import add_conflicting_columns
from tests.support import assert_same_rows, create_df

DOC_COUNTS_BY_SOURCE = {"web": 2003, "books": 701, None: 150, "code": 23}


def make_corpus(spark, extra_rows=()):
    sources = [
        source for source, size in DOC_COUNTS_BY_SOURCE.items() for _ in range(size)
    ]
    rows = [(doc_id, source, f"text {doc_id}") for doc_id, source in enumerate(sources)]
    return add_conflicting_columns(
        create_df(
            spark, "doc_id long, source string, text string", [*rows, *extra_rows]
        )
    )


def test_shards_and_half_shards_match_source_distribution(spark):
    assignments = assign_shards(make_corpus(spark), 7).collect()
    total = sum(DOC_COUNTS_BY_SOURCE.values())
    for shard in range(7):
        rows = sorted(
            (row for row in assignments if row.shard == shard), key=lambda row: row.slot
        )
        assert [row.slot for row in rows] == list(range(len(rows)))
        assert len(rows) in (total // 7, total // 7 + 1)
        for prefix in (rows, rows[: len(rows) // 2]):
            counts = Counter(row.source for row in prefix)
            assert all(
                abs(counts[source] - len(prefix) * n / total) < 3
                for source, n in DOC_COUNTS_BY_SOURCE.items()
            )


def test_order_depends_on_seed_but_not_partitioning(spark):
    def collect_assignments(df, seed):
        return set(
            assign_shards(df, 7, seed).select("doc_id", "shard", "slot").collect()
        )

    baseline = collect_assignments(make_corpus(spark), 1)
    assert baseline == collect_assignments(
        make_corpus(spark).repartition(5, col("doc_id") % 11), 1
    )
    assert len(baseline & collect_assignments(make_corpus(spark), 2)) < 30


def test_writes_all_rows_in_slot_order_including_edge_cases(spark, tmp_path):
    edge_case_rows = [
        (None, None, None),
        (None, None, None),
        (None, "web", "x"),
        (1, "web", "text 1"),
    ]
    docs_df = make_corpus(spark, edge_case_rows)
    write_shards(docs_df.withColumn("slot", lit("old")), str(tmp_path / "shards"), 3)
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "shards")).select(*docs_df.columns), docs_df
    )
    for shard_dir in (tmp_path / "shards").glob("shard=*"):
        files = sorted(shard_dir.glob("*.parquet"))
        slots = [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ]
        assert slots == list(range(len(slots)))


def test_fewer_rows_than_shards(spark):
    assert assign_shards(make_corpus(spark).limit(0)).isEmpty()
    assignments = assign_shards(make_corpus(spark).limit(3)).collect()
    assert len({row.shard for row in assignments}) == 3 and {
        row.slot for row in assignments
    } == {0}
