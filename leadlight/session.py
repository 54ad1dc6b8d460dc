"""SparkSession setup for the CLI."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

_SPARK_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Streams checkpoint every batch to truncate lineage; clean up the files once unreferenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Every batch rebuilds the same plans, so cache their generated code and skip capturing the
    # Python call site of each expression.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Avoid writing all files from a single task when a small batch spans many day partitions.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # Keep per-prospect streaming state on disk, and upload only each batch's changelog.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    app_name: str, overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Master, memory and shuffle partitions are left to spark-submit."""
    builder = SparkSession.builder.appName(app_name)
    return builder.config(map={**_SPARK_CONFIG, **(overrides or {})}).getOrCreate()
