"""Shared storage utilities: output directories, DataFrame checkpoints and small JSON records.

Paths are resolved through the Hadoop FileSystem API, so they can point to any storage that is
accessible from the cluster.
"""

import json
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from typing import Any

from pyspark.sql import DataFrame, SparkSession

_SHARED_DIR_CONF_KEY = "spark.checkpoint.dir"


def get_shared_dir(spark: SparkSession) -> str:
    """The folder, visible to every executor, that the session names in `spark.checkpoint.dir`.

    Only a single-machine session may leave it unset; it then gets a temporary folder.
    """
    shared_dir = (
        spark.conf.get(_SHARED_DIR_CONF_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if shared_dir:
        return shared_dir.rstrip("/")
    if spark.sparkContext.master.split("[")[0] != "local":
        raise ValueError(
            f"set {_SHARED_DIR_CONF_KEY} to a folder that all executors can reach"
        )
    shared_dir = tempfile.mkdtemp(prefix="leadlight-")
    spark.conf.set(_SHARED_DIR_CONF_KEY, shared_dir)
    return shared_dir


def new_temp_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared directory, for jobs with no output directory."""
    return f"{get_shared_dir(spark)}/leadlight/{purpose}-{uuid.uuid4().hex}"


@contextmanager
def working_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Create a temporary directory at a `new_temp_path` and delete it recursively on exit."""
    temp_dir = new_temp_path(spark, purpose)
    fs, hadoop_path = resolve_hadoop_path(spark, temp_dir)
    fs.mkdirs(hadoop_path)
    try:
        yield temp_dir
    finally:
        fs.delete(hadoop_path, True)


def checkpointed(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to the shared directory, so the result survives executor loss."""
    sc = rows.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_shared_dir(rows.sparkSession))
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` for the duration of a `with` block. Lost cache blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted names of non-hidden entries, or an empty list if `directory` is missing."""
    fs, hadoop_path = resolve_hadoop_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    # Fetch all paths from the JVM as one string to avoid several Py4J calls per path.
    statuses = fs.listStatus(hadoop_path)
    jvm_paths = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
        statuses
    )
    paths = (
        getattr(spark._jvm, "scala.Predef")
        .genericWrapArray(jvm_paths)
        .mkString("\0")
        .split("\0")
    )
    names = (path.rpartition("/")[2] for path in paths)
    return sorted(name for name in names if name and not name.startswith(("_", ".")))


def get_dir_size(spark: SparkSession, directory: str) -> int:
    """Return the total size in bytes of all files under a directory, recursively."""
    fs, hadoop_path = resolve_hadoop_path(spark, directory)
    return fs.getContentSummary(hadoop_path).getLength()


def write_record(spark: SparkSession, path: str, record: Mapping[str, Any]) -> None:
    """Write a small JSON file, creating parent directories. Raises if the write fails."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(bytearray(json.dumps(record, default=str) + "\n", "utf-8"))
    finally:
        stream.close()


def publish_record(spark: SparkSession, path: str, record: Mapping[str, Any]) -> None:
    """Atomically create a JSON file. Never overwrites an existing file."""
    parent_dir, name = path.rsplit("/", 1)
    temp_path = f"{parent_dir}/_{name}.{uuid.uuid4().hex}"
    write_record(spark, temp_path, record)
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    if fs.exists(hadoop_path) or not fs.rename(
        resolve_hadoop_path(spark, temp_path)[1], hadoop_path
    ):
        raise FileExistsError(path)


def read_record(spark: SparkSession, path: str) -> dict[str, Any]:
    """Read a file written by `write_record` or `publish_record`."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def load_or_compute(spark: SparkSession, path: str, compute: Callable[[], Any]) -> Any:
    """Return the value stored at `path`, first computing and saving it if it is missing."""
    if not exists(spark, path):
        publish_record(spark, path, {"value": compute()})
    return read_record(spark, path)["value"]


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop `FileSystem` and `Path` for a path string."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
