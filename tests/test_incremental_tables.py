"""Test incremental tables: upserts, deletes, batch replays, failure recovery and compaction."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql.functions import assert_true, col

from leadlight.sources import incremental
from leadlight.sources.incremental import DailyKeyedTable, DailyLog, KeyedTable
from tests.support import assert_same_rows, at, create_df, get_physical_plan

KEY_VALUE_SCHEMA = "key string, value int"
EVENT_SCHEMA = "id bigint, time timestamp_ntz"


def test_keyed_table_matches_reference_dict_across_compactions(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"], compact_every=3)
    rng, expected = random.Random(1), {}
    for batch_id in range(8):
        upserts = {key: batch_id for key in rng.sample([None, *"abcde"], 3)}
        deletes = rng.sample([None, *"abcde"], 2)
        expected_before = dict(expected)
        expected = {
            key: value for key, value in expected.items() if key not in deletes
        } | upserts
        deletes_df = create_df(spark, "key string", zip(deletes))
        table.apply(
            batch_id, create_df(spark, KEY_VALUE_SCHEMA, upserts.items()), deletes_df
        )
        assert_same_rows(table.read(), expected.items())
        assert_same_rows(table.read(before=batch_id), expected_before.items())
        lookup_keys = create_df(spark, "key string", [(None,), ("a",), ("absent",)])
        assert_same_rows(
            table.rows_of(lookup_keys),
            [(k, expected[k]) for k in (None, "a") if k in expected],
        )
    assert {path.name for path in tmp_path.glob("snapshots/*")} == {
        "batch_id=3",
        "batch_id=6",
    }


def test_small_batch_lookup_filters_by_key_before_shuffle(spark, as_if_large, tmp_path):
    table = KeyedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"])
    for batch_id in (0, 1):
        table.apply(
            batch_id,
            create_df(spark, KEY_VALUE_SCHEMA, [("a", batch_id), ("b", batch_id)]),
        )
    matched_rows = table.rows_of(create_df(spark, KEY_VALUE_SCHEMA, [("a", 9)]))
    assert "SortMergeJoin" not in get_physical_plan(matched_rows)
    assert_same_rows(matched_rows, [("a", 1)])


def test_compaction_retains_directories_from_earlier_runs(spark, tmp_path):
    upserts = create_df(spark, KEY_VALUE_SCHEMA, [("a", 1)])
    KeyedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"]).apply(0, upserts)
    reopened_table = KeyedTable(
        spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"], compact_every=1
    )
    for batch_id in (1, 2, 3):
        reopened_table.apply(batch_id, upserts)
    assert sorted(path.name[-1] for path in tmp_path.glob("snapshots/*")) == [
        "0",
        "2",
        "3",
    ]
    assert reopened_table.superseded() == [f"{tmp_path}/snapshots/batch_id=0"]


def test_small_batches_avoid_full_scan_and_rewrite_of_large_snapshot(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(incremental, "BUCKET_ROWS", 1000)
    monkeypatch.setattr(incremental, "SMALL_PART_BYTES", 0)
    table = KeyedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"], compact_every=2)
    table.apply(0, spark.range(40_000).selectExpr("string(id) AS key", "0 AS value"))
    for batch_id in range(1, 8):
        upserts, deletes = (
            create_df(spark, KEY_VALUE_SCHEMA, [(str(key), batch_id)])
            for key in (0, batch_id)
        )
        table.apply(batch_id, upserts, deletes=deletes)
    assert [path.name for path in tmp_path.glob("snapshots/*")] == ["batch_id=0"]
    assert table.read().count() == 40_000 - 7

    matched_rows = table.rows_of(create_df(spark, "key string", zip(["0", "1", "999"])))
    assert_same_rows(matched_rows, [("0", 7), ("999", 0)])
    files = [file.removeprefix("file://") for file in matched_rows.inputFiles()]
    assert (
        len(files) <= 8
        and sum(pq.read_metadata(file).num_rows for file in files) < 3500
    )


def test_batch_writes_are_atomic_and_idempotent(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"])
    table.apply(0, create_df(spark, KEY_VALUE_SCHEMA, [("a", 1)]))
    upserts = create_df(spark, KEY_VALUE_SCHEMA, [("a", 2), ("b", 3)])
    with pytest.raises((PySparkException, Py4JJavaError)):
        table.apply(
            1, upserts.repartition(2).filter(assert_true(col("value") < 3).isNull())
        )
    assert_same_rows(table.read(), [("a", 1)])
    assert table.next_batch_id() == 1

    table.apply(1, upserts)
    table.apply(0, create_df(spark, KEY_VALUE_SCHEMA, [("a", 1)]))
    assert_same_rows(table.read(), upserts)


def test_daily_log_deduplicates_and_is_idempotent_on_replay(spark, tmp_path):
    log = DailyLog(spark, str(tmp_path), EVENT_SCHEMA, "time")
    log.append(
        create_df(spark, EVENT_SCHEMA, [(1, at(days=-400)), (2, at()), (3, None)]), 0
    )
    batch = create_df(
        spark,
        EVENT_SCHEMA,
        [(1, at(days=-400)), (3, None), (4, at(days=1)), (4, at(days=1))],
    )
    for _ in range(2):
        new_events = log.unseen(batch, "id", 1)
        assert_same_rows(new_events, [(4, at(days=1))])
        log.append(new_events, 1)
    assert sorted(row.id for row in spark.read.parquet(str(tmp_path)).collect()) == [
        1,
        2,
        3,
        4,
    ]


def test_daily_log_prunes_partitions_to_batch_dates(spark, tmp_path):
    log = DailyLog(spark, str(tmp_path), EVENT_SCHEMA, "time")
    log.append(
        create_df(spark, EVENT_SCHEMA, [(day, at(days=day)) for day in range(5)]), 0
    )
    (scanned_file,) = log.unseen(
        create_df(spark, EVENT_SCHEMA, [(2, at(days=2))]), "id", 1
    ).inputFiles()
    assert f"day={at(days=2).date()}" in scanned_file


def test_lookback_file_count_is_bounded_regardless_of_batch_count(spark, tmp_path):
    def write_batches(batch_ids):
        for batch_id in batch_ids:
            (
                batch_dir := tmp_path / f"day={at().date()}" / f"batch_id={batch_id}"
            ).mkdir(parents=True)
            pq.write_table(pa.table({"id": [batch_id]}), batch_dir / "part.parquet")

    n_written = 0
    log = DailyLog(spark, str(tmp_path), "id bigint", "time")
    for batch_id in (100, 116, 132, 148, 160):
        write_batches(range(n_written, batch_id + 1))
        n_written = batch_id + 1
        batch = create_df(spark, EVENT_SCHEMA, [(n, at()) for n in range(batch_id + 1)])
        new_events = log.unseen(batch, "id", batch_id)
        assert_same_rows(new_events, [(batch_id, at())])
        assert len(new_events.inputFiles()) < log.merge_every
    assert spark.read.parquet(str(tmp_path)).count() == log.read().count() == 161


def test_daily_keyed_table_applies_deletes_before_upserts(spark, tmp_path):
    schema = f"{EVENT_SCHEMA}, note string"
    table = DailyKeyedTable(spark, str(tmp_path), schema, ["id"], "time")
    initial_rows = [(1, at(), "old"), (2, at(days=1), "old"), (3, at(days=2), "old")]
    table.apply(0, create_df(spark, schema, initial_rows))
    table.apply(
        1,
        create_df(spark, schema, [(1, at(), "new")]),
        deletes=create_df(spark, schema, initial_rows[:2]),
    )
    assert_same_rows(table.read(), [(1, at(), "new"), initial_rows[2]])
    assert_same_rows(table.read(before=1), initial_rows)
    lookup_keys = create_df(spark, "id bigint", [(1,), (2,)])
    assert_same_rows(
        table.rows_of(lookup_keys, table.days(), before=2), [(1, at(), "new")]
    )
    assert_same_rows(
        table.rows_of(lookup_keys, table.days()[1:], before=1), [initial_rows[1]]
    )
