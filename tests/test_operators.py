"""Tests that skew-safe operators match brute-force results and distribute hot keys across tasks."""

import random
from bisect import bisect_right
from datetime import datetime

import numpy as np
import pytest
from pyspark.sql.functions import col, expr, spark_partition_id

from leadlight.functions import times
from leadlight.operators import joins
from leadlight.operators.asof import aggregate_as_of
from leadlight.operators.blocks import Blocks
from leadlight.operators.metrics import approx_auc, evaluate
from leadlight.operators.quantiles import discrete_percentile, quantile, rank_values
from leadlight.operators.rows import get_latest_per_key
from leadlight.operators.running import with_row_number, with_running_aggregates
from tests.support import (
    assert_same_rows,
    at,
    create_df,
    pairwise_auc,
    get_physical_plan,
)

pytestmark = pytest.mark.usefixtures("as_if_large")


def generate_skewed_keys(count, seed=1):
    rng = random.Random(seed)
    return [
        rng.choice(["hot"] * 6 + [None, "", "a", "b", f"rare{i}"]) for i in range(count)
    ]


def get_max_partition_fraction(df):
    """Return the fraction of rows in the largest partition, avoiding column pruning."""
    partition_ids = [
        row[0] for row in df.select(spark_partition_id(), *df.columns).collect()
    ]
    return max(map(partition_ids.count, set(partition_ids))) / len(partition_ids)


def test_block_assignment_matches_bisect_and_boundaries_are_unique(spark):
    df = spark.range(3000)
    blocks = Blocks.of(df, [], ["id"])
    boundaries = sorted(
        boundary.id for level in blocks.levels.collect() for boundary in level.cuts
    )
    assert 64 < blocks.n_cuts == len(boundaries) == len(set(boundaries)) <= 256
    assert_same_rows(
        blocks.assign(df), [(i, bisect_right(boundaries, i)) for i in range(3000)]
    )


def test_running_aggregates_accumulate_across_block_boundaries(spark):
    rng = random.Random(2)
    rows = [
        (key, i, rng.randrange(-9, 9), rng.choice([None, None, rng.random()]))
        for i, key in enumerate(generate_skewed_keys(500))
    ]
    result_df = with_running_aggregates(
        create_df(spark, "key string, id int, amount int, level double", rows),
        ["key"],
        ["id"],
        reverse=True,
        sums={"so_far": "amount"},
        maxima={"highest": "level"},
        minima={"lowest": "level"},
        totals={"total": "amount"},
    )
    expected = []
    for row in rows:
        group = [other for other in rows if other[0] == row[0]]
        window_rows = [other for other in group if other[1] >= row[1]]
        levels = [other[3] for other in window_rows if other[3] is not None]
        running_sum, total = (
            sum(other[2] for other in frame) for frame in (window_rows, group)
        )
        expected.append(
            (
                *row,
                running_sum,
                max(levels, default=None),
                min(levels, default=None),
                total,
            )
        )
    assert_same_rows(result_df, expected)


def test_row_numbering_distributes_single_group_across_partitions(spark):
    ranked_df = with_row_number(spark.range(4000), [], [-col("id")])
    assert_same_rows(ranked_df, [(i, 4000 - i, 4000) for i in range(4000)])
    assert get_max_partition_fraction(ranked_df) < 0.3


def test_quantiles_match_numpy(spark):
    rng = random.Random(3)
    rows = [
        (key, rng.choice([None, 1.0, 1.0, rng.gauss(0, 5)]))
        for key in generate_skewed_keys(400)
    ]
    probabilities = (0.0, 0.05, 0.5, 0.99, 1.0)
    result_df = (
        rank_values(create_df(spark, "key string, x double", rows), ["key"], "x")
        .groupBy("key")
        .agg(*(quantile("x", p) for p in probabilities), discrete_percentile("x", 75))
    )
    expected = []
    for key in {key for key, x in rows if x is not None}:
        values = [x for row_key, x in rows if row_key == key and x is not None]
        discrete_p75 = float(np.quantile(values, 0.75, method="inverted_cdf"))
        expected.append(
            (key, *np.quantile(values, probabilities).tolist(), discrete_p75)
        )
    assert_same_rows(result_df, expected)


def test_auc_matches_pairwise_reference(spark):
    rng = random.Random(4)
    rows = [
        (key, round(rng.random(), 1), rng.choice([0, 1]))
        for key in generate_skewed_keys(400)
    ]
    scored_df = create_df(spark, "key string, score double, contacted bigint", rows)
    expected = [
        (key, pairwise_auc(row[1:] for row in rows if row[0] == key))
        for key in {row[0] for row in rows}
    ]
    assert_same_rows(
        evaluate(scored_df, "score", ["key"]).select("key", "auc"), expected
    )


@pytest.mark.parametrize(
    "score",
    [
        "rand(1) + contacted / 3",
        "1e-12 * (rand(1) + contacted / 3)",
        "round(rand(1) + contacted / 3)",
    ],
)
def test_approx_auc_is_within_tolerance_across_score_distributions(spark, score):
    scored_df = (
        spark.range(0, 60_000, numPartitions=6)
        .selectExpr("'v1' AS version", "bigint(id % 7 = 0) AS contacted")
        .withColumn("score", expr(score))
    )
    estimate = approx_auc(scored_df, "score", ["version"]).first()
    exact = evaluate(scored_df, "score").first()
    assert estimate.approx_auc == pytest.approx(exact.auc, abs=0.003)
    assert (estimate.n_positive, estimate.n_negative) == (
        exact.n_positive,
        exact.n_negative,
    )


@pytest.mark.parametrize("forward", [False, True])
def test_aggregate_as_of_matches_brute_force(spark, forward):
    rng = random.Random(5)
    probes, events = (
        [(key, rng.choice([None, *range(12)]), i) for i, key in enumerate(keys)]
        for keys in (
            generate_skewed_keys(200, seed=6),
            generate_skewed_keys(200, seed=7),
        )
    )
    result_df = aggregate_as_of(
        create_df(spark, "key string, asked int, probe_id int", probes),
        create_df(spark, "key string, happened int, amount int", events),
        "key",
        "asked",
        "happened",
        forward=forward,
        sums={"total": col("amount")},
        maxima={"largest": col("amount")},
    )
    expected = []
    for key, probe_time, probe_id in probes:
        amounts = [
            amount
            for event_key, event_time, amount in events
            if None not in (key, probe_time, event_time)
            and event_key == key
            and (event_time >= probe_time if forward else event_time <= probe_time)
        ]
        expected.append(
            (key, probe_time, probe_id, sum(amounts), max(amounts, default=None))
        )
    assert_same_rows(result_df, expected)


def test_salted_join_distributes_hot_key_and_preserves_rows(spark):
    fact_df = spark.range(3000).selectExpr(
        "if(id % 10 = 0, string(id), 'hot') AS key", "id"
    )
    dim_df = create_df(
        spark, "key string, name string", [("hot", "H"), ("10", "T"), (None, "N")]
    )
    salted_df = joins.join_dimension_salted(fact_df, dim_df, ["key"])
    unsalted_df = fact_df.join(dim_df, "key", "left")
    assert_same_rows(salted_df, unsalted_df)
    assert (
        get_max_partition_fraction(salted_df)
        < 0.4
        < 0.9
        <= get_max_partition_fraction(unsalted_df)
    )


def test_join_dimension_broadcasts_only_below_size_threshold(spark):
    fact_df = create_df(
        spark,
        "key string, id int",
        zip(generate_skewed_keys(100), range(100), strict=True),
    )
    dim_df = create_df(
        spark, "key string, name string", [("hot", "x" * 500), ("", "empty")]
    )
    broadcast_df = joins.join_dimension(fact_df, dim_df, ["key"], max_bytes=1000)
    sort_merge_df = joins.join_dimension(fact_df, dim_df, ["key"], max_bytes=400)
    assert "SortMergeJoin" not in get_physical_plan(broadcast_df)
    assert "SortMergeJoin" in get_physical_plan(sort_merge_df)
    assert_same_rows(broadcast_df, fact_df.join(dim_df, "key", "left"))
    assert_same_rows(sort_merge_df, broadcast_df)


def test_broadcast_if_small_falls_back_to_shuffle_above_threshold(spark):
    stored_df = spark.range(1000)
    batch_df = spark.range(100)
    broadcast_df, shuffle_df = (
        joins.broadcast_if_small(batch_df, max_bytes) for max_bytes in (10_000, 100)
    )
    assert "BroadcastHashJoin" in get_physical_plan(stored_df.join(broadcast_df, "id"))
    assert "BroadcastHashJoin" not in get_physical_plan(
        stored_df.join(shuffle_df, "id")
    )


def test_join_periods_includes_start_and_excludes_end(spark):
    timestamps = [at(hours=hours) for hours in (-1, 0, 30, 9000)]
    df = create_df(spark, "time timestamp_ntz", zip([*timestamps, None]))
    periods_df = create_df(
        spark,
        "name string, period_start timestamp_ntz, period_end timestamp_ntz",
        [
            ("first", at(), at(hours=30)),
            ("open", at(hours=30), None),
            ("future", at(days=999), None),
        ],
    )
    assert_same_rows(
        joins.join_periods(df, "time", periods_df),
        [(at(), "first"), (at(hours=30), "open"), (at(hours=9000), "open")],
    )


def test_latest_per_key_orders_null_times_first_and_preserves_null_values(spark):
    rows = [
        ("a", None, 9, "late id"),
        ("a", 1, 1, "old"),
        ("a", 1, 2, None),
        (None, None, 3, "x"),
    ]
    df = create_df(spark, "k string, t int, id int, v string", rows)
    latest_df = get_latest_per_key(df, ["k"], ["t", "id"])
    assert_same_rows(latest_df, [rows[2], rows[3]])


def test_time_functions_ignore_session_timezone_dst_gap(spark):
    before_gap = datetime(2025, 3, 9, 1, 30)
    in_gap = datetime(2025, 3, 9, 2, 47, 10, 250_000)
    result_df = create_df(
        spark, "a timestamp_ntz, b timestamp_ntz", [(before_gap, in_gap)]
    ).select(
        times.truncate_to_minutes("b"),
        times.truncate_to_minutes("b", 30),
        times.seconds_between(col("a"), col("b")),
    )
    assert_same_rows(
        result_df, [(datetime(2025, 3, 9, 2, 47), datetime(2025, 3, 9, 2, 30), 4630.25)]
    )
