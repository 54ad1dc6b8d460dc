"""Tests that the pseudonymized export detects hot keys without rescanning every exported table."""

import pytest
from pyspark.sql.functions import count, spark_partition_id

from leadlight.operators.blocks import Blocks
from leadlight.plans.curation.pseudonyms import pseudonymize_history
from tests.support import assert_same_rows, append_to_tables

pytestmark = pytest.mark.usefixtures("as_if_large")

EMPTY_TABLES = dict.fromkeys(
    ("leads", "score_log", "site_activity", "agent_contacts"), ()
)


def get_max_partition_size(df):
    return max(size for _, size in df.groupBy(spark_partition_id()).count().collect())


@pytest.mark.parametrize("hot", ["crawler", None])
def test_activity_sample_is_sufficient_to_distribute_hot_key(
    spark, tmp_path, monkeypatch, hot
):
    sample_sizes, original_blocks_of = [], Blocks.of

    def spy_blocks_of(df, *args):
        sample_sizes.append(df.count())
        return original_blocks_of(df, *args)

    monkeypatch.setattr(Blocks, "of", spy_blocks_of)
    events = [
        {"event_id": i, "prospect_id": hot if i >= 1000 else str(i)}
        for i in range(4000)
    ]
    tables = {"leads": [{"record_id": 9, "prospect_id": hot}], "site_activity": events}
    result_df = pseudonymize_history(
        spark, append_to_tables(tmp_path, **EMPTY_TABLES | tables)
    )
    assert tuple(result_df.agg(count("*"), count("current_record_id")).first()) == (
        4001,
        3001 if hot else 0,
    )
    assert get_max_partition_size(result_df) < 1500
    assert 0 < sum(sample_sizes) < 1000


def test_hot_key_in_single_leads_file_is_distributed(spark, tmp_path):
    unique_key_leads = [{"record_id": i, "prospect_id": str(i)} for i in range(2000)]
    hot_key_leads = [{"record_id": i, "prospect_id": "hot"} for i in range(2000, 4000)]
    append_to_tables(tmp_path, **EMPTY_TABLES | {"leads": unique_key_leads})
    assert (
        get_max_partition_size(
            pseudonymize_history(spark, append_to_tables(tmp_path, leads=hot_key_leads))
        )
        < 1500
    )


def test_export_handles_nulls_duplicate_ids_and_empty_tables(
    spark, tmp_path, empty_dir
):
    leads = [
        {"record_id": i, "prospect_id": prospect_id}
        for i, prospect_id in enumerate(["p", "p", "", None])
    ]
    attempts = [(1, "p"), (1, "p"), (1, ""), (2, None), (3, "stranger")]
    scores = [
        {"score_id": score_id, "prospect_id": prospect_id}
        for score_id, prospect_id in attempts
    ]
    data_dir = append_to_tables(
        tmp_path, **EMPTY_TABLES | {"leads": leads, "score_log": scores}
    )
    result_df = pseudonymize_history(spark, data_dir, f"{tmp_path}/for analysts")
    assert_same_rows(
        result_df.drop("pseudonym"),
        [("leads", *ids) for ids in [(0, 1), (1, 1), (2, 2), (3, None)]]
        + [("score_log", *ids) for ids in [(1, 1), (1, 2), (2, None), (3, None)]],
    )
    assert_same_rows(pseudonymize_history(spark, empty_dir), [])
