"""Write pages to WARC archives and read them back, tolerating corrupt records."""

import gzip
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, length, lit, sha2, struct

from leadlight.llm.tables import long_id, sanitized_text
from leadlight.llm.tasks import SLICE_BYTES, Columns, flat_map_rows, map_slices
from leadlight.llm.warc_format import (
    MAX_RECORD_BYTES,
    Gap,
    encode_record,
    recover_records,
)
from leadlight.operators.joins import join_dimension
from leadlight.parallel import ensure_parallelism
from leadlight.sources.storage import list_names, resolve_hadoop_path

REVISIT_BYTES = 100
# Spark loads files up to this size in full. Larger files are streamed via pyarrow filesystems.
WHOLE_FILE_BYTES = 64 * 2**20
GAP = "gap"

_RECORDS_PER_FILE = 2000
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_ENTRY_SCHEMA = (
    "file string, start long, end long, record_type string, reason string, "
    "fields map<string, string>, payload binary"
)


def write_archives(
    pages_df: DataFrame,
    directory: str,
    min_revisit_bytes: int = REVISIT_BYTES,
    date: datetime | None = None,
) -> None:
    """Write one gzipped WARC record per row (`page_id`, `url`, `html`) to a new directory.

    Payloads of at least `min_revisit_bytes` are deduplicated: the smallest page id is stored as a
    response and the rest as revisit records. All rows sharing that id are responses, and null ids
    sort last. Null html becomes an empty payload and a null url becomes `about:blank`. Other
    columns are ignored.
    """
    timestamp = (date or datetime.now(UTC)).strftime("%Y-%m-%dT%H:%M:%SZ")
    captures_df = pages_df.select(
        long_id("page_id"),
        sanitized_text("url"),
        sanitized_text("html").cast("binary").alias("payload"),
    ).withColumn("digest", sha2("payload", 256))
    originals_df = (
        captures_df.filter(length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.min("page_id").alias("original_id"), count("*").alias("n_pages"))
        .filter(col("n_pages") > 1)
        .drop("n_pages")
    )

    def encode_gzip_member(
        page_id, url, payload, digest, original_id
    ) -> Iterator[tuple[bytes]]:
        record = _encode_capture_record(
            page_id, url, payload, digest, original_id, timestamp
        )
        gzipped = gzip.compress(record, compresslevel=3, mtime=0)
        yield (
            (
                gzipped
                if gzipped.endswith(b"\0")
                else gzipped + gzip.compress(b"", mtime=0)
            )[:-1],
        )

    # A gzip member under 16 MB ends in a zero byte. Using that byte as the line separator lets
    # Spark's text writer produce valid archives on any filesystem and commit them exactly once,
    # even with task retries.
    joined_df = join_dimension(
        ensure_parallelism(captures_df, "page_id"), originals_df, ["digest"]
    )
    records_df = joined_df.select(*captures_df.columns, "original_id")
    members_df = flat_map_rows(records_df, encode_gzip_member, "value binary")
    writer = members_df.select(col("value").cast("string")).write
    writer.option("maxRecordsPerFile", _RECORDS_PER_FILE).text(
        directory, "none", lineSep="\0"
    )
    _rename_to_warc(pages_df.sparkSession, directory)


def read_archives(
    spark: SparkSession,
    directory: str,
    max_whole_file_bytes: int = WHOLE_FILE_BYTES,
    max_record_bytes: int = MAX_RECORD_BYTES,
) -> DataFrame:
    """Read archives into one row per valid record or corrupt byte range, without a shuffle.

    Every row has its source `file` and `start` and `end` offsets. Records also have `record_type`,
    header `fields` keyed by lowercase name, and `payload`. Corrupt ranges have type `GAP` and a
    `reason`; subsequent records are still recovered. Empty files and directories yield no rows.
    """

    def parse_files(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for path, content in zip(batch["path"].to_pylist(), batch["content"]):
                with _open(path, content) as file:
                    yield from _batch_entries(
                        path, recover_records(file, max_record_bytes)
                    )

    files_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(directory)
    )
    is_small = col("length") <= max_whole_file_bytes
    small_df = files_df.filter(is_small).select("path", "content")
    large_df = files_df.filter(~is_small)
    return map_slices(
        small_df.union(large_df.select("path", lit(None))), parse_files, _ENTRY_SCHEMA
    )


def log_gaps(entries_df: DataFrame, path: str) -> None:
    """Write the quarantined byte ranges in `entries_df` to a new directory as JSON Lines."""
    gaps_df = entries_df.filter(col("reason").isNotNull())
    gaps_df.select("file", "start", "end", "reason").write.json(path)


def resolve_revisits(records_df: DataFrame, *columns: str) -> DataFrame:
    """Add an `original` struct with `columns` of the record whose `record_id` matches `refers_to`.

    The struct is null for responses and for revisits whose response is missing.
    """
    referenced_ids_df = records_df.select("refers_to").distinct()
    originals_df = records_df.select(
        col("record_id").alias("refers_to"), struct(*columns).alias("original")
    ).join(referenced_ids_df, "refers_to", "left_semi")
    return join_dimension(
        records_df, originals_df.dropDuplicates(["refers_to"]), ["refers_to"]
    )


def _encode_capture_record(
    page_id: int | None,
    url: str,
    payload: bytes,
    digest: str,
    original_id: int | None,
    timestamp: str,
) -> bytes:
    def build_record_id(target_page_id: int | None) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{target_page_id}:{digest}').urn}>"

    is_revisit = original_id not in (None, page_id)
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": build_record_id(page_id),
        "WARC-Date": timestamp,
        "WARC-Target-URI": quote(url, safe="%/:?#[]@!$&'()*+,;=") or "about:blank",
        "WARC-Page-ID": page_id,
        "WARC-Profile": _REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": build_record_id(original_id) if is_revisit else None,
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Content-Type": "application/http; msgtype=response",
    }
    return encode_record(
        fields, _HTTP_HEADER % len(payload) + (b"" if is_revisit else payload)
    )


def _rename_to_warc(spark: SparkSession, directory: str) -> None:
    for name in list_names(spark, directory):
        file_system, source_path = resolve_hadoop_path(spark, f"{directory}/{name}")
        target_path = resolve_hadoop_path(
            spark, f"{directory}/{name.removesuffix('.txt')}.warc.gz"
        )[1]
        if not file_system.rename(source_path, target_path):
            raise OSError(f"could not rename {directory}/{name}")


def _open(path: str, content: pa.BinaryScalar) -> pa.NativeFile:
    if content.is_valid:
        return pa.BufferReader(content.as_buffer())
    file_system, location = FileSystem.from_uri(
        quote(path, safe="/:@").replace("s3a:", "s3:", 1)
    )
    return file_system.open_input_file(location)


def _batch_entries(path: str, entries: Iterator) -> Iterator[Columns]:
    rows, n_bytes = [], 0
    for entry in entries:
        if isinstance(entry, Gap):
            rows.append((path, entry.start, entry.end, GAP, entry.reason, None, None))
        else:
            record_type = entry.fields["warc-type"]
            rows.append(
                (
                    path,
                    entry.start,
                    entry.end,
                    record_type,
                    None,
                    entry.fields,
                    entry.payload,
                )
            )
        n_bytes += 512 + len(rows[-1][-1] or b"")
        if n_bytes >= SLICE_BYTES:
            yield list(zip(*rows))
            rows, n_bytes = [], 0
    if rows:
        yield list(zip(*rows))
