"""Helpers for reading corpus tables, storing intermediate results and filtering documents."""

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    octet_length,
    struct,
    xxhash64,
)

from leadlight.sources.storage import checkpointed, resolve_hadoop_path, new_temp_path

# Broadcast threshold for rows of a few numeric fields: at most about 100 MB as a hash table.
BROADCAST_ROWS = 1_500_000
DOCUMENT_KEY = "document struct<doc_id: long, text_hash: long>"

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_corpus(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<data_dir>/<name>.parquet`, where `name` is `documents`, `pages` or `benchmark`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def sanitized_text(name: str = "text") -> Column:
    """Replace nulls in a text column with empty strings, and invalid UTF-8 with U+FFFD."""
    return coalesce(make_valid_utf8(col(name).cast("string")), lit("")).alias(name)


def long_id(name: str = "doc_id") -> Column:
    """Cast an id column of any integer type to bigint."""
    return col(name).cast("long").alias(name)


def document_key() -> Column:
    """Build a join key from `doc_id` and a text hash that works even with null or duplicate ids."""
    return struct(long_id(), xxhash64("text").alias("text_hash")).alias("document")


def text_bytes(docs: DataFrame) -> DataFrame:
    """Select the `document` key and `text` as UTF-8 bytes, treating null text as empty."""
    return docs.select(
        document_key(), coalesce("text", lit("")).cast("binary").alias("text")
    )


def total_bytes(docs: DataFrame) -> int:
    """Return the total text size in bytes, which jobs use to choose partition counts."""
    return docs.agg(F.sum(octet_length("text"))).first()[0] or 0


def document_sort_key() -> Column:
    """Build a key that sorts by id, nulls last. Requires a `document` key and a unique `row_no`."""
    doc_id = col("document.doc_id")
    return struct(
        doc_id.isNull().alias("nameless"), doc_id, "document.text_hash", "row_no"
    )


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized table of at most `BROADCAST_ROWS` fixed-width rows."""
    return broadcast(rows) if rows.count() <= BROADCAST_ROWS else rows


def keyed_rows(docs: DataFrame) -> DataFrame:
    """Select the `document` key and nest all columns in a `row` struct to avoid name collisions."""
    return docs.select(document_key(), struct("*").alias("row"))


def exclude_documents(docs: DataFrame, excluded_df: DataFrame) -> DataFrame:
    """Return the rows of `docs` whose key is not in the `document` column of `excluded_df`."""
    keys_df = broadcast_if_small(
        checkpointed(excluded_df.select("document").distinct())
    )
    return keyed_rows(docs).join(keys_df, "document", "left_anti").select("row.*")


def filter_kept_documents(docs: DataFrame, decisions_df: DataFrame) -> DataFrame:
    """Filter `docs` using one keep/drop decision (`document`, `kept`) per row.

    Rows with the same id and text share a key. If one of them is kept, exactly one is returned.
    """
    dropped_keys_df = decisions_df.filter(~col("kept")).select("document")
    retained_df = exclude_documents(docs, dropped_keys_df)
    conflicts_df = checkpointed(
        decisions_df.filter("kept").select("document").intersect(dropped_keys_df)
    )
    if conflicts_df.isEmpty():
        return retained_df
    duplicates_df = keyed_rows(docs).join(
        broadcast_if_small(conflicts_df), "document", "left_semi"
    )
    return retained_df.union(duplicates_df.dropDuplicates(["document"]).select("row.*"))


class ScratchDir:
    """A temporary directory for intermediate tables, in shared storage to survive executor loss."""

    def __init__(self, spark: SparkSession):
        self.folder = new_temp_path(spark, "scratch")
        self._spark, self._numbers = spark, count()
        self._paths: dict[DataFrame, str] = {}

    def store(self, rows: DataFrame) -> DataFrame:
        """Materialize `rows` as Parquet and return a DataFrame that reads them back."""
        path = f"{self.folder}/{next(self._numbers)}"
        options = {"compression": "zstd", "parquet.block.size": str(16 * 2**20)}
        # Rows can be large, so check the row group size starting from the first row.
        rows.write.options(**options).option(
            "parquet.page.size.row.check.min", 1
        ).parquet(path)
        table = self._spark.read.schema(rows.schema).parquet(path)
        self._paths[table] = path
        return table

    def discard(self, table: DataFrame) -> None:
        """Delete the files of a table returned by `store`. The table must not be read again."""
        file_system, hadoop_path = resolve_hadoop_path(
            self._spark, self._paths.pop(table)
        )
        file_system.delete(hadoop_path, True)


@contextmanager
def scratch_space(spark: SparkSession) -> Iterator[ScratchDir]:
    """Yield a `ScratchDir` that is deleted on exit; checkpoint any result that must outlive it.

    Within the block Spark deletes each query's shuffle files as soon as its result is stored.
    """
    scratch = ScratchDir(spark)
    previous_cleanup = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield scratch
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_cleanup)
        file_system, scratch_path = resolve_hadoop_path(spark, scratch.folder)
        file_system.delete(scratch_path, True)
