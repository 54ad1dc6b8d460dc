"""Run Python functions inside Spark tasks on Arrow batches of bounded size."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from leadlight.sources.storage import resolve_hadoop_path, new_temp_path

# Vectorized text processing uses tens of bytes per input byte and is fastest within the CPU cache.
SLICE_BYTES = 2**19

Columns = Sequence[Sequence]

_contexts_with_library = WeakSet()


def map_slices(
    rows: DataFrame,
    work: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply `work` to each partition in slices of about `SLICE_BYTES`; it yields output columns."""
    arrow_schema = _prepare_executors(rows.sparkSession, schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in work(
            batch_slice for batch in batches for batch_slice in _slice_batch(batch)
        ):
            yield _to_record_batch(columns, arrow_schema)
        # The worker is reused across tasks, and its memory pools would otherwise retain freed memory.
        pa.default_memory_pool().release_unused()
        pa.system_memory_pool().release_unused()

    return rows.mapInArrow(process_partition, schema)


def flat_map_rows(
    rows: DataFrame, work: Callable[..., Iterable[tuple]], schema: str
) -> DataFrame:
    """Call `work` with the values of each row; it yields zero or more output rows."""

    def process_slices(slices: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in slices:
            input_rows = zip(*(column.to_pylist() for column in batch.columns))
            if results := [result for row in input_rows for result in work(*row)]:
                yield list(zip(*results))

    return map_slices(rows, process_slices, schema)


def map_groups(
    rows: DataFrame, by: Sequence[str], work: Callable[[pa.Table], Columns], schema: str
) -> DataFrame:
    """Apply `work` to each group; it returns output columns. Group sizes must be bounded."""
    arrow_schema = _prepare_executors(rows.sparkSession, schema)

    def process_group(group: pa.Table) -> pa.Table:
        return pa.Table.from_batches([_to_record_batch(work(group), arrow_schema)])

    return rows.groupBy(*by).applyInArrow(process_group, schema)


def flatten_list_column(
    lists: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values of a list column and the length of each list."""
    lengths = pc.list_value_length(lists).fill_null(0).to_numpy().astype(np.int64)
    return pc.list_flatten(lists).to_numpy(zero_copy_only=False), lengths


def build_list_column(
    values: np.ndarray | pa.Array, lengths: np.ndarray
) -> pa.ListArray:
    """Build a list column from flat values and lengths; the inverse of `flatten_list_column`."""
    return pa.ListArray.from_arrays(
        np.r_[0, np.cumsum(lengths)].astype(np.int32), values
    )


def _slice_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    row_bytes = np.full(batch.num_rows, 64, np.int64)
    for column in batch.columns:
        if pa.types.is_list(column.type):
            row_bytes += 8 * pc.list_value_length(column).fill_null(0).to_numpy()
        elif column.type in (
            pa.string(),
            pa.binary(),
            pa.large_string(),
            pa.large_binary(),
        ):
            row_bytes += pc.binary_length(column).fill_null(0).to_numpy()
    slice_ids = (np.cumsum(row_bytes) - row_bytes) // SLICE_BYTES
    for start, length in zip(
        *np.unique(slice_ids, return_index=True, return_counts=True)[1:]
    ):
        yield batch.slice(start, length)


def _to_record_batch(columns: Columns, arrow_schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        (
            column.cast(data_type)
            if isinstance(column, pa.Array)
            else pa.array(column, data_type)
        )
        for column, data_type in zip(columns, arrow_schema.types, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=arrow_schema)


def _prepare_executors(spark: SparkSession, schema: str) -> pa.Schema:
    """Make this library importable on the executors and convert the DDL schema to Arrow."""
    if spark.sparkContext not in _contexts_with_library:
        spark.sparkContext.addPyFile(_write_library(spark))
        _contexts_with_library.add(spark.sparkContext)
    return to_arrow_schema(StructType.fromDDL(schema))


def _write_library(spark: SparkSession) -> str:
    package_dir = Path(__file__).parents[1]
    buffer = io.BytesIO()
    if not package_dir.is_dir():
        return str(package_dir.parent)
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for source in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                str(source.relative_to(package_dir.parent)), source.read_bytes()
            )
    path = f"{new_temp_path(spark, 'library')}.zip"
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    stream = file_system.create(hadoop_path, False)
    try:
        stream.write(bytearray(buffer.getvalue()))
    finally:
        stream.close()
    return file_system.makeQualified(hadoop_path).toString()
