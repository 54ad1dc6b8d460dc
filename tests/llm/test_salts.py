"""Tests for salted joins on skewed keys."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, spark_partition_id, when

from leadlight.llm import salts
from leadlight.llm.salts import join_salted, with_salts
from tests.support import assert_same_rows


def make_skewed_data(spark, n_rows: int):
    key = when(col("id") % 3 == 0, -1).otherwise(col("id") % 1000)
    df = spark.range(n_rows).withColumn("key", key)
    return df, df.groupBy("key").agg(
        count("*").alias("n_rows"), F.max("id").alias("last")
    )


def test_salted_join_spreads_hot_key_across_partitions(spark, as_if_large, monkeypatch):
    monkeypatch.setattr(salts, "PART_ROWS", 50)
    df, key_stats_df = make_skewed_data(spark, 9000)
    joined_df = join_salted(
        *with_salts(df, key_stats_df, ["key"]), ["key", "n_salts"], "id"
    )
    assert_same_rows(
        joined_df.select("id", "last"),
        df.join(key_stats_df, "key").select("id", "last"),
    )
    partition_counts_df = (
        joined_df.select(spark_partition_id().alias("task")).groupBy("task").count()
    )
    assert max(n_rows for _, n_rows in partition_counts_df.collect()) < 2000


@pytest.mark.parametrize(("n_rows", "expected"), [(9000, [(-1, 4)]), (0, [])])
def test_salted_key_count_is_bounded(spark, monkeypatch, n_rows, expected):
    monkeypatch.setattr(salts, "PART_ROWS", 1)
    monkeypatch.setattr(salts, "MOST_SPLIT_GROUPS", 10)
    salted_df, _ = with_salts(*make_skewed_data(spark, n_rows), ["key"])
    assert_same_rows(
        salted_df.filter("n_salts > 1").select("key", "n_salts").distinct(), expected
    )
