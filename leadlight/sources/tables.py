"""Parquet readers and writers for warehouse inputs and job outputs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from leadlight.policy import N_STAGED_FILES
from leadlight.schema import TABLE_SCHEMAS


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the warehouse table `<data_dir>/<name>.parquet` (file or directory) with its schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_folders(
    spark: SparkSession,
    schema: StructType | str,
    paths: Sequence[str],
    root: str | None = None,
) -> DataFrame:
    """Read zero or more Parquet directories, discovering partitions from `root` if given."""
    reader = spark.read.schema(schema)
    if not paths:
        # limit(0) marks the relation as empty, so the optimizer can eliminate joins against it.
        return reader.parquet().limit(0)
    return (reader.option("basePath", root) if root else reader).parquet(*paths)


def write_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write `df` as Parquet, overwriting any previous output, and return the stored table."""
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def stage_files(df: DataFrame, path: str, n_files: int = N_STAGED_FILES) -> DataFrame:
    """Write `df` as up to `n_files` Parquet files of similar size for a streaming file source."""
    return write_table(df.repartition(n_files), path)


def write_alerts(alerts: DataFrame, out_dir: str) -> None:
    """Write one JSON record per row to `<out_dir>/alerts`, overwriting the last run's alerts."""
    alerts.write.mode("overwrite").option("ignoreNullFields", False).json(
        f"{out_dir}/alerts"
    )
