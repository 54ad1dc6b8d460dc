"""Tests for splits and canary arms: proportions, grouping by prospect and layout independence."""

from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from leadlight.operators.leads import is_holdout
from leadlight.plans.curation.selection import split_counts, split_leads
from leadlight.plans.ingest.exports import csv_read_typed
from leadlight.plans.ingest.prepare import prepare_lead_data
from leadlight.plans.rollout.canary import canary_assignment
from leadlight.schema import WORKING_COLUMNS
from tests.support import (
    assert_same_rows,
    assert_share,
    append_to_tables,
    get_physical_plan,
)


def get_assignments_by_unit(pairs):
    splits_by_unit = defaultdict(set)
    for unit, split in pairs:
        splits_by_unit[unit].add(split)
    assert all(len(splits) == 1 for splits in splits_by_unit.values())
    return {unit: splits.pop() for unit, splits in splits_by_unit.items()}


def test_split_groups_by_prospect_and_matches_target_fractions(spark, sample_dir):
    split_df = split_leads(spark, sample_dir)
    rows = split_df.collect()
    assignments = get_assignments_by_unit(
        (row.record_id if row.prospect_id is None else row.prospect_id, row.side)
        for row in rows
    )
    counts = Counter(assignments.values())
    for split, fraction in {"fit": 0.56, "holdout": 0.14, "stream": 0.3}.items():
        assert_share(counts[split], len(assignments), fraction)
    assert "Exchange" not in get_physical_plan(split_df)
    counts_df = split_counts(spark, sample_dir).select("side", "n")
    assert_same_rows(counts_df, Counter(row.side for row in rows).items())


def test_split_assignment_depends_only_on_unit_and_seed(
    spark, awkward, awkward_dir, tmp_path
):
    id_columns = ("record_id", "prospect_id")
    subset = [
        {name: lead[name] for name in id_columns} for lead in awkward["leads"][::-3]
    ]
    all_assignments = set(split_leads(spark, awkward_dir).collect())
    assert (
        set(split_leads(spark, append_to_tables(tmp_path, leads=subset)).collect())
        < all_assignments
    )
    assert set(split_leads(spark, awkward_dir, seed=1).collect()) != all_assignments


def test_holdout_matches_target_fraction_with_single_prospect(spark):
    leads_df = spark.range(5000).selectExpr("id AS record_id", "'p' AS prospect_id")
    assert_share(leads_df.filter(is_holdout(leads_df)).count(), 5000, 0.2)


def test_preparation_writes_each_labelled_row_to_one_split(
    spark, sample_dir, tmp_path, capsys
):
    prepared_df = prepare_lead_data(spark, sample_dir, str(tmp_path))
    labelled_df = csv_read_typed(spark, sample_dir).filter("contacted IS NOT NULL")
    assert_same_rows(prepared_df.drop("side"), labelled_df.select(*WORKING_COLUMNS))

    rows = prepared_df.collect()
    assignments = get_assignments_by_unit(
        (row.prospect_id, row.side) for row in rows if row.prospect_id
    )
    assert_share(Counter(assignments.values())["training"], len(assignments), 0.7)
    assert len(list(tmp_path.glob("stream/*.parquet"))) == 100
    report = capsys.readouterr().out
    for split, count in Counter(row.side for row in rows).items():
        assert pq.read_table(tmp_path / split).num_rows == count
        assert f"{split}: {count} rows" in report


def test_preparation_splits_are_independent_of_file_layout(
    spark, awkward, awkward_dir, tmp_path
):
    single_file_dir = append_to_tables(
        tmp_path / "data", lead_csv_lines=awkward["lead_csv_lines"][::-1]
    )
    expected = prepare_lead_data(spark, awkward_dir, str(tmp_path / "out")).collect()
    assert_same_rows(
        prepare_lead_data(spark, single_file_dir, str(tmp_path / "out")), expected
    )


@pytest.fixture(scope="module")
def crowd_dir(tmp_path_factory):
    prospect_ids = [f"p{i}" for i in range(3000)]
    feed_prospect_ids = [None, "p0", *prospect_ids]
    feed = [
        {"message_id": i, "prospect_id": prospect_id}
        for i, prospect_id in enumerate(feed_prospect_ids)
    ]
    leads = [
        {"record_id": i, "prospect_id": prospect_id}
        for i, prospect_id in enumerate(prospect_ids)
    ]
    return append_to_tables(
        tmp_path_factory.mktemp("crowd"), leads=leads, lead_feed=feed + feed[:9]
    )


def test_challenger_assignment_is_sticky_as_canary_traffic_ramps_up(spark, crowd_dir):
    rows = canary_assignment(spark, crowd_dir).collect()
    assert len(rows) == 4 * 3000
    assert {
        (row.prospect_id, row.n_messages) for row in rows if row.n_messages != 1
    } == {("p0", 2)}
    previous_challengers = set()
    for pct in (10, 25, 50, 100):
        challengers = {
            r.prospect_id for r in rows if (r.traffic_pct, r.arm) == (pct, "challenger")
        }
        assert_share(len(challengers), 3000, pct / 100)
        assert previous_challengers <= challengers
        previous_challengers = challengers


def test_canary_assignment_is_independent_of_split(spark, crowd_dir):
    arms_df = canary_assignment(spark, crowd_dir, steps=[25])
    grouped_by_split = (
        split_leads(spark, crowd_dir).join(arms_df, "prospect_id").groupBy("side")
    )
    counts_df = grouped_by_split.agg(expr("count_if(arm = 'challenger')"), F.count("*"))
    for _, n_challengers, total in counts_df.collect():
        assert_share(n_challengers, total, 0.25)
