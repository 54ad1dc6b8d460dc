"""Helpers for building small tables and comparing results."""

import itertools
import json
import math
import threading
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from leadlight.catalog import Job, load_job_sql
from leadlight.models.features import get_feature_slots
from leadlight.schema import TABLE_SCHEMAS
from leadlight.sources.incremental import DailyLog, KeyedTable
from leadlight.streaming.runner import TriggerConfig

START = datetime(2025, 3, 8)
ONE_FILE_PER_BATCH = TriggerConfig(files_per_batch=1, interval=None)


def at(**offset: float) -> datetime:
    """Return `START` plus an offset given as `timedelta` keyword arguments."""
    return START + timedelta(**offset)


def create_df(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from a DDL schema string and row tuples."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def append_to_tables(data_dir: Path, **tables: Sequence[Mapping]) -> str:
    """Append one Parquet file to each named warehouse table. Missing fields are written as null."""
    for name, rows in tables.items():
        table_dir = data_dir / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        table = pa.Table.from_pylist(list(rows), to_arrow_schema(TABLE_SCHEMAS[name]))
        pq.write_table(
            table, table_dir / f"part-{len(list(table_dir.iterdir())):04d}.parquet"
        )
    return str(data_dir)


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the warehouse tables in `data_dir`."""
    with duckdb.connect() as conn:
        for name in TABLE_SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                conn.execute(f"CREATE VIEW {name} AS FROM read_parquet('{files}')")
        return conn.sql(sql).to_arrow_table()


def assert_matches_sql(result_df: DataFrame, job: Job, data_dir: str) -> None:
    """Assert that `result_df` has the same columns, types and rows as the job's reference SQL."""
    expected = run_sql(data_dir, load_job_sql(job))
    actual = result_df.toArrow()
    assert actual.schema.names == expected.schema.names
    assert _types(actual) == _types(expected)
    assert_same_rows(_to_tuples(actual), _to_tuples(expected))


def assert_same_rows(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    """Assert that both inputs have the same rows in any order, within floating-point tolerance."""
    left, right = (
        sorted(
            map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
            key=_row_sort_key,
        )
        for rows in (actual, expected)
    )
    assert len(left) == len(right)
    mismatches = [
        pair for pair in zip(left, right, strict=True) if not _is_close(*pair)
    ]
    assert not mismatches, f"{len(mismatches)} rows differ, first: {mismatches[0]}"


def pairwise_auc(pairs: Iterable[tuple[float, int | None]]) -> float | None:
    """Compute the AUC of (score, label) pairs by brute force, ignoring labels other than 0 and 1."""
    pairs = list(pairs)
    positives, negatives = (
        [score for score, label in pairs if label == target] for target in (1, 0)
    )
    if not positives or not negatives:
        return None
    u_statistic = sum(
        (pos > neg) + (pos == neg) / 2 for pos in positives for neg in negatives
    )
    return u_statistic / (len(positives) * len(negatives))


def assert_share(
    count: int, total: int, proportion: float, max_std_errors: float = 4
) -> None:
    """Assert that `count / total` is within `max_std_errors` standard errors of `proportion`."""
    assert abs(count / total - proportion) <= max_std_errors * math.sqrt(
        proportion * (1 - proportion) / total
    )


def get_slot_names(model: PipelineModel) -> list[tuple[str, str | None]]:
    """Return the (feature, label) pair for each slot of the model's feature vector, in order."""
    slots = get_feature_slots(SparkSession.active(), model).orderBy("slot").collect()
    assert [row.slot for row in slots] == list(range(len(slots)))
    return [(row.feature, row.label) for row in slots]


def read_json_records(directory: Path) -> list[dict]:
    """Read all records from the JSON Lines files in a directory."""
    files = sorted(directory.glob("*.json"))
    return [
        json.loads(line) for file in files for line in file.read_text().splitlines()
    ]


@contextmanager
def crash_in_second_batch(after_writes: int) -> Iterator[None]:
    """Fail a streaming query after exactly `after_writes` table writes in its second micro-batch.

    Concurrent writes are serialized so that the remaining ones are lost in the crash.
    """
    write_counter = itertools.count(1)
    lock = threading.Lock()

    def inject_failure(write, batch_id_position):
        def write_until_crash(table, *args, **kwargs):
            with lock:
                write_number = (
                    next(write_counter) if args[batch_id_position] == 1 else 0
                )
                if write_number <= after_writes:
                    write(table, *args, **kwargs)
                if write_number >= after_writes:
                    raise ConnectionError("the cluster went away")

        return write_until_crash

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DailyLog, "append", inject_failure(DailyLog.append, 1))
        patch.setattr(KeyedTable, "apply", inject_failure(KeyedTable.apply, 0))
        with pytest.raises(StreamingQueryException, match="the cluster went away"):
            yield


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def _types(table: pa.Table) -> list:
    return [
        [dtype.value_type] if pa.types.is_list(dtype) else dtype
        for dtype in table.schema.types
    ]


def _to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*table.to_pydict().values(), strict=True))


def _row_sort_key(row: tuple) -> tuple:
    exact_values = [repr(value) for value in row if not isinstance(value, float | list)]
    return exact_values, [
        f"{value + 0.0:.6g}" for value in row if isinstance(value, float)
    ]


def _is_close(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    if isinstance(left, list | tuple) and isinstance(right, list | tuple):
        return len(left) == len(right) and all(map(_is_close, left, right))
    return left == right
