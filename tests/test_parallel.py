"""Tests for running steps concurrently and repartitioning small inputs across cores."""

import threading
import time

import pytest

from leadlight.parallel import ensure_parallelism, run_parallel_steps
from tests.support import assert_same_rows, get_physical_plan


def test_steps_run_concurrently_and_inherit_job_group(spark):
    sc = spark.sparkContext
    barrier = threading.Barrier(2, timeout=30)

    def get_job_group_id():
        barrier.wait()
        return sc.getLocalProperty("spark.jobGroup.id")

    sc.setLocalProperty("spark.jobGroup.id", "nightly")
    try:
        assert run_parallel_steps(spark, get_job_group_id, get_job_group_id) == [
            "nightly",
            "nightly",
        ]
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)


def test_exception_propagates_after_other_steps_complete(spark):
    completed = []

    def run_slow_step():
        time.sleep(0.3)
        completed.append("slow")

    with pytest.raises(ZeroDivisionError):
        run_parallel_steps(spark, lambda: 1 / 0, run_slow_step)
    assert completed == ["slow"]


def test_ensure_parallelism_shuffles_only_underpartitioned_input(spark):
    n_cores = spark.sparkContext.defaultParallelism
    single_partition_df, parallel_df = (
        spark.range(0, 1000, numPartitions=n) for n in (1, n_cores)
    )
    assert ensure_parallelism(single_partition_df, "id").rdd.getNumPartitions() == min(
        n_cores, 8
    )
    assert_same_rows(ensure_parallelism(single_partition_df, "id"), single_partition_df)
    assert "Exchange" not in get_physical_plan(ensure_parallelism(parallel_df, "id"))
