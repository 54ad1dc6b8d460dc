"""Parallelism helpers for when sequential jobs or small inputs would leave cores idle."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

CONCURRENT_JOBS = 4
_MAX_SPLITS_PER_PARTITION = 8


def in_parallel(
    spark: SparkSession,
    job: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int = CONCURRENT_JOBS,
) -> list[Result]:
    """Run one Spark job per item, up to `max_workers` concurrently, to make use of idle cores.

    An exception is raised only after all jobs have finished, so no job outlives the call.
    """
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
        return [future.result() for future in futures]


def run_parallel_steps(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps with `in_parallel` and return their results in order."""
    return in_parallel(spark, lambda step: step(), steps)


def ensure_parallelism(df: DataFrame, id_col: str) -> DataFrame:
    """Repartition an input that would leave most cores idle, before expensive per-row work.

    An input with enough partitions is returned unchanged, so a large table is never shuffled.
    """
    n_partitions = df.rdd.getNumPartitions()
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    if not 0 < 2 * n_partitions <= n_cores:
        return df
    return df.repartition(
        min(n_cores, _MAX_SPLITS_PER_PARTITION * n_partitions), id_col
    )
