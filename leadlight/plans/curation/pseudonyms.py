"""Exports of historical data for analysts, with prospect ids replaced by keyed pseudonyms."""

import hashlib
import logging
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, sha2, unhex

from leadlight.operators.joins import join_dimension_salted
from leadlight.parallel import in_parallel
from leadlight.sources.storage import list_names, new_temp_path
from leadlight.sources.tables import read_folders, read_table, write_table

# This key is public, so use it only for demo runs.
DEMO_KEY = "not a secret"

_TABLES = ("leads", "score_log", "site_activity", "agent_contacts")
# The SHA-256 block size and the HMAC ipad and opad bytes (RFC 2104).
_BLOCK_BYTES = 64
_MASKS = {"inner": 0x36, "outer": 0x5C}
# Sample every Nth file of a shuffled export to detect hot keys.
_FILE_SAMPLE_INTERVAL = 16

_log = logging.getLogger(__name__)


def pseudonym(spark: SparkSession, text: Column, key: str) -> Column:
    """Return the hex-encoded HMAC-SHA256 of `text`, or null for null input.

    The key is sent to tasks as data, not as a literal, to keep it out of plans and event logs.
    """
    key_bytes = key.encode()
    key_block = (
        hashlib.sha256(key_bytes).digest()
        if len(key_bytes) > _BLOCK_BYTES
        else key_bytes
    )
    key_block = key_block.ljust(_BLOCK_BYTES, b"\0")
    padded_keys = {
        name: [bytes(byte ^ mask for byte in key_block)]
        for name, mask in _MASKS.items()
    }
    keys_df = spark.createDataFrame(pa.table(padded_keys))
    inner_hash = sha2(
        concat(keys_df.select("inner").scalar(), text.cast("binary")), 256
    )
    return sha2(concat(keys_df.select("outer").scalar(), unhex(inner_hash)), 256)


def pseudonymize_history(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    key: str = DEMO_KEY,
) -> DataFrame:
    """Export leads, scores, activity and contacts with pseudonyms that still work as join keys.

    The tables in `out_dir` form a standalone warehouse, without lead numbers or duplicate rows.
    The same `key` always produces the same pseudonyms. Returns each exported row's pseudonym and
    the record id of its current lead.
    """
    if key == DEMO_KEY:
        _log.warning(
            "no key was given: anybody can compute the pseudonyms of known prospects"
        )
    out_dir = out_dir or new_temp_path(spark, "pseudonymized")

    def export_table(table_name: str) -> tuple[DataFrame, DataFrame]:
        source_df = read_table(spark, data_dir, table_name).drop("lead_number")
        # Lead records are never redelivered, so they need no deduplication.
        deduplicated_df = source_df if table_name == "leads" else source_df.distinct()
        pseudonymized_df = deduplicated_df.withColumn(
            "prospect_id", pseudonym(spark, col("prospect_id"), key)
        )
        path = f"{out_dir}/{table_name}.parquet"
        exported_df = write_table(pseudonymized_df, path)
        # `distinct` hash-partitions rows across files, so a few files reveal a table's hot keys.
        # Leads keep their original order, so a hot key may be missing from most of their files.
        sample_df = _sample_every_nth_file(
            exported_df,
            path,
            1 if deduplicated_df is source_df else _FILE_SAMPLE_INTERVAL,
        )
        output_cols = (
            lit(table_name).alias("source"),
            col(source_df.columns[0]).alias("row_id"),
            col("prospect_id").alias("pseudonym"),
        )
        return exported_df.select(*output_cols), sample_df.select(
            *output_cols, "weight"
        )

    (leads, *other_exports), samples = zip(
        *in_parallel(spark, export_table, _TABLES), strict=True
    )
    current_leads = leads.groupBy("pseudonym").agg(
        F.max("row_id").alias("current_record_id")
    )
    combined_df = reduce(DataFrame.union, other_exports, leads)
    joined_df = join_dimension_salted(
        combined_df, current_leads, ["pseudonym"], reduce(DataFrame.union, samples)
    )
    return joined_df.select(*leads.columns, "current_record_id")


def _sample_every_nth_file(df: DataFrame, path: str, n: int) -> DataFrame:
    """Read every `n`th file of the table at `path`, with the inverse sampling rate as `weight`."""
    spark = df.sparkSession
    files = [f"{path}/{name}" for name in list_names(spark, path)]
    weight = lit(len(files) / max(len(files[::n]), 1))
    return read_folders(spark, df.schema, files[::n]).withColumn("weight", weight)
