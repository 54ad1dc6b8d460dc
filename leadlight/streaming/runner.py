"""Helpers for starting, triggering and stopping streaming queries."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from leadlight.parallel import run_parallel_steps
from leadlight.schema import TABLE_SCHEMAS
from leadlight.sources.incremental import DailyLog
from leadlight.sources.storage import checkpointed, list_names
from leadlight.sources.tables import read_folders

BatchHandler = Callable[[DataFrame, int], object]

_SHUFFLE_PARTITIONS_CONF_KEY = "spark.sql.shuffle.partitions"


@dataclass(frozen=True)
class TriggerConfig:
    """Maximum files per micro-batch (None for no limit) and the trigger interval.

    Without an interval, the query uses the `availableNow` trigger: it processes all available
    input and then terminates.
    """

    files_per_batch: int | None = 1
    interval: str | None = "30 seconds"


LIVE_TRIGGER = TriggerConfig()
CATCH_UP_TRIGGER = TriggerConfig(files_per_batch=1000, interval=None)


def stream_files(
    spark: SparkSession, path: str, schema: StructType, trigger: TriggerConfig
) -> DataFrame:
    """Read Parquet files as a stream. Columns are matched by name; missing columns are null."""
    reader = spark.readStream.schema(schema)
    if trigger.files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", trigger.files_per_batch)
    return reader.parquet(path)


def stream_table(
    spark: SparkSession, data_dir: str, name: str, trigger: TriggerConfig
) -> DataFrame:
    """Read a warehouse table as a stream, without staging a copy."""
    # File sources require a directory or a glob. Using a glob also supports single-file tables.
    return stream_files(
        spark, f"{data_dir}/{{{name}.parquet}}", TABLE_SCHEMAS[name], trigger
    )


def start(
    writer: DataStreamWriter, checkpoint_dir: str, trigger: TriggerConfig
) -> StreamingQuery:
    """Start a streaming query with `trigger`, resuming from `checkpoint_dir` if it exists."""
    trigger_kwargs = (
        {"processingTime": trigger.interval}
        if trigger.interval
        else {"availableNow": True}
    )
    return (
        writer.option("checkpointLocation", checkpoint_dir)
        .trigger(**trigger_kwargs)
        .start()
    )


def append_to_files(
    stream_df: DataFrame,
    out_dir: str,
    table: str,
    trigger: TriggerConfig,
    name: str | None = None,
) -> StreamingQuery:
    """Append a stream to the Parquet table `<out_dir>/<table>` with exactly-once semantics."""
    writer = stream_df.writeStream.format("parquet").option(
        "path", f"{out_dir}/{table}"
    )
    return start(
        writer.queryName(name) if name else writer, f"{out_dir}/checkpoint", trigger
    )


def read_committed_rows(
    spark: SparkSession, out_dir: str, table: str, schema: StructType
) -> DataFrame:
    """Read the rows that `append_to_files` has committed so far."""
    path = f"{out_dir}/{table}"
    return read_folders(spark, schema, [path] if list_names(spark, path) else [])


def run_batches(
    stream_df: DataFrame, handler: BatchHandler, out_dir: str, trigger: TriggerConfig
) -> None:
    """Call `handler` with each micro-batch and its ID until the query ends. Errors propagate."""
    await_termination(
        start(
            stream_df.writeStream.foreachBatch(handler),
            f"{out_dir}/checkpoint",
            trigger,
        )
    )


def run_deduplicated_batches(
    stream_df: DataFrame,
    id_col: str,
    arrival_col: str,
    handler: BatchHandler,
    out_dir: str,
    trigger: TriggerConfig,
    within: Sequence[Column | str] = (),
) -> None:
    """Like `run_batches`, but deduplicate on `id_col` across all batches, with no time limit.

    Seen IDs are stored partitioned by the date of `arrival_col`. A replayed batch yields the same
    rows again, and rows with a null ID always pass through.
    If `within` is given, rows that share those keys reach `handler` in the same partition.
    """
    spark = stream_df.sparkSession
    seen_ids = DailyLog(spark, f"{out_dir}/seen_ids", f"{id_col} bigint", arrival_col)

    def deduplicate_and_process(batch_df: DataFrame, batch_id: int) -> None:
        new_df = checkpointed(seen_ids.unseen(batch_df, id_col, batch_id, within))
        with_id_df = new_df.filter(new_df[id_col].isNotNull())
        run_parallel_steps(
            spark,
            lambda: seen_ids.append(with_id_df, batch_id),
            lambda: handler(new_df, batch_id),
        )

    run_batches(stream_df, deduplicate_and_process, out_dir, trigger)


def run_update_batches(
    agg_df: DataFrame,
    handler: BatchHandler,
    out_dir: str,
    trigger: TriggerConfig,
    state_partitions: int | None = None,
) -> None:
    """Like `run_batches`, but for an aggregation: `handler` receives each batch's updated groups.

    Every batch commits every state store partition, so low-cardinality aggregations should set a
    small `state_partitions` instead of using the session's shuffle partition count.
    """

    # Spark only commits state while the batch is being computed, so materialize it fully and
    # exactly once, regardless of what `handler` reads.
    def materialize_and_process(batch_df: DataFrame, batch_id: int) -> None:
        handler(checkpointed(batch_df), batch_id)

    writer = agg_df.writeStream.outputMode("update").foreachBatch(
        materialize_and_process
    )
    conf = agg_df.sparkSession.conf
    original_partitions = conf.get(_SHUFFLE_PARTITIONS_CONF_KEY)
    # A query copies the session config at startup, so the override can be reverted afterwards.
    conf.set(_SHUFFLE_PARTITIONS_CONF_KEY, state_partitions or original_partitions)
    try:
        query = start(writer, f"{out_dir}/checkpoint", trigger)
    finally:
        conf.set(_SHUFFLE_PARTITIONS_CONF_KEY, original_partitions)
    await_termination(query)


def await_termination(*queries: StreamingQuery) -> None:
    """Block until all queries terminate. Stop them all if one fails or the wait is interrupted."""
    running = queries
    try:
        while running:
            running = [
                query for query in running if not query.awaitTermination(timeout=1)
            ]
    finally:
        for query in queries:
            query.stop()


def stop_by_name(spark: SparkSession, name: str) -> bool:
    """Stop only the session's active query named `name`. Return whether it was found."""
    matching_queries = [query for query in spark.streams.active if query.name == name]
    for query in matching_queries:
        query.stop()
    return bool(matching_queries)
