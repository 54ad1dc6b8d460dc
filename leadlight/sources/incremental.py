"""Incrementally maintained Parquet tables with idempotent batch writes.

After a crash, Spark replays the same batch to `foreachBatch` with the same id. Two rules make this
idempotent: a batch writes only to directories named after its id, and it reads only what earlier
batches wrote (`before=batch_id`). A replay therefore sees the same state and writes the same rows.

Earlier batches are compacted into progressively larger, sorted parts. Reading history therefore
opens few files regardless of the stream's age, and each row is rewritten only O(log n) times.
"""

from collections.abc import Collection, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    format_string,
    lit,
    pmod,
    xxhash64,
)
from pyspark.sql.types import StructType

from leadlight.operators.joins import broadcast_if_small, join_null_safe
from leadlight.operators.rows import (
    AggregationSpecs,
    distinct_within_groups,
    aggregate_by_key,
    get_latest_per_key,
)
from leadlight.sources.storage import (
    checkpointed,
    exists,
    list_names,
    resolve_hadoop_path,
    publish_record,
    read_record,
    get_dir_size,
)
from leadlight.sources.tables import read_folders

# Per-batch limits on the 64-bit ids to broadcast and the keys to fetch by point lookup.
_MAX_BROADCAST_IDS = 1_000_000
_MAX_POINT_LOOKUPS = 500
# Target rows per bucket in a large part, and the size up to which a part is cheap to rewrite.
BUCKET_ROWS = 500_000
SMALL_PART_BYTES = 8 * 2**20
_PAGE_ROWS = 2_000

_CHANGE = "changed_in bigint, present boolean"
_CHANGE_ORDER = ("changed_in", "present")
_LAYOUT_FILE = "_layout.json"


def day_name(time: Column) -> Column:
    """Return the day partition value for a timestamp, or 'unknown' if it is null."""
    return coalesce(time.cast("date").cast("string"), lit("unknown"))


def collect_distinct_days(rows: DataFrame, *time_cols: Column) -> set[str]:
    """Collect the distinct days in `time_cols` to the driver; the date range bounds the size."""
    days = rows.select(explode(array(*map(day_name, time_cols)))).distinct()
    return {day for (day,) in days.collect()}


class _TablePart(NamedTuple):
    """A directory containing the rows of batches `first` through `last`."""

    first: int
    last: int
    folder: str


class _PartWriter:
    """Writes table parts, and deletes superseded ones only if this instance wrote them."""

    def __init__(self, spark: SparkSession):
        self.spark, self._own = spark, set()

    def write(self, writer: DataFrameWriter, path: str) -> None:
        writer = writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)
        writer.option("partitionOverwriteMode", "static").mode("overwrite").parquet(
            path
        )
        self._own.add(path)

    def expire(self, superseded_paths: Collection[str]) -> None:
        for path in self._own.intersection(superseded_paths):
            file_system, hadoop_path = resolve_hadoop_path(self.spark, path)
            file_system.delete(hadoop_path, True)
            self._own.remove(path)

    def parts_in(self, parent: str) -> list[_TablePart]:
        """List the parts under `parent`, which are named `batch_id=<n>` or `<first>-<last>`."""
        id_ranges = {
            name: name.split("=")[-1].split("-")
            for name in list_names(self.spark, parent)
        }
        return [
            _TablePart(int(ids[0]), int(ids[-1]), f"{parent}/{name}")
            for name, ids in id_ranges.items()
        ]

    def chain(self, parts: list[_TablePart], before: int | None) -> list[_TablePart]:
        """Return the fewest committed parts covering the batch ids below `before`, oldest first."""
        active_parts = []
        for part in sorted(parts, key=lambda part: (-part.last, part.first)):
            is_earlier = before is None or part.last < before
            if is_earlier and exists(self.spark, f"{part.folder}/_SUCCESS"):
                active_parts = [part, *active_parts]
                before = part.first
        return active_parts


class DailyLog:
    """An append-only table partitioned as `day=<date>/batch_id=<n>`, readable as plain Parquet.

    The day is derived from the `time` column, which is stored only if it is in `schema`. History
    reads scan only the requested days. When one finds `merge_every` uncompacted batches in a day,
    it copies them into one part under `_merged`, sorted by the first column, for later batches.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        time: str,
        merge_every: int = 16,
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.time = time
        self.columns = StructType.fromDDL(schema).fieldNames()
        self.merge_every = merge_every
        self._folders = _PartWriter(spark)

    def append(self, rows: DataFrame, batch_id: int) -> None:
        """Write a batch, overwriting any partial output from an interrupted attempt."""
        day = day_name(col(self.time)).alias("day")
        (
            rows.select(*self.columns, day, lit(batch_id).alias("batch_id"))
            .hint("rebalance", "day")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("day", "batch_id")
            .parquet(self.path)
        )

    def read(self) -> DataFrame:
        """Read all rows."""
        return self._read_partitions([f"{self.path}/day={day}" for day in self.days()])

    def read_batch(self, batch_id: int) -> DataFrame:
        """Read the rows written by one batch."""
        paths = (f"{self.path}/day={day}/batch_id={batch_id}" for day in self.days())
        return self._read_partitions(
            [path for path in paths if exists(self.spark, path)]
        )

    def look_back(self, days: Collection[str], before: int) -> DataFrame:
        """Read the rows for `days` from batch ids below `before`, which must all be complete."""
        paths = [part.folder for day in days for part in self._parts_of(day, before)]
        return read_folders(self.spark, self.schema, paths)

    def days(self) -> list[str]:
        """List the day partitions in order."""
        return [name.removeprefix("day=") for name in list_names(self.spark, self.path)]

    def unseen(
        self,
        rows: DataFrame,
        id_col: str,
        batch_id: int,
        within: Sequence[Column | str] = (),
    ) -> DataFrame:
        """Deduplicate `rows` and drop those whose `id_col` was logged by an earlier batch.

        Duplicates share a timestamp, so only their day partition is scanned, however late they
        arrive. Unlike a watermark this never expires an id, and unlike `dropDuplicates` it keeps no
        executor state. Rows with equal `within` values stay colocated; see `distinct_within_groups`.
        """
        if batch_id == 0:
            return distinct_within_groups(rows, within) if within else rows.distinct()
        days, min_id, max_id, n_rows = rows.agg(
            collect_set(day_name(col(self.time))),
            F.min(id_col),
            F.max(id_col),
            count("*"),
        ).first()
        seen = self.look_back(days, batch_id).filter(
            col(id_col).between(min_id, max_id)
        )
        if n_rows <= _MAX_BROADCAST_IDS:
            seen = seen.join(broadcast(rows.select(id_col)), id_col, "left_semi")
        if within:
            # Join before deduplicating, because the join may repartition the rows by id.
            return distinct_within_groups(
                rows.join(seen.select(id_col), id_col, "left_anti"), within
            )
        return rows.distinct().join(seen.select(id_col), id_col, "left_anti")

    def _read_partitions(self, paths: list[str]) -> DataFrame:
        full_schema = f"{self.schema}, day string, batch_id bigint"
        return read_folders(self.spark, full_schema, paths, root=self.path).select(
            *self.columns
        )

    def _parts_of(self, day: str, before: int) -> list[_TablePart]:
        merged_dir = f"{self.path}/_merged/{day}"
        parts = self._folders.chain(self._folders.parts_in(merged_dir), before)
        first_id = parts[-1].last + 1 if parts else 0
        batches = self._folders.parts_in(f"{self.path}/day={day}")
        pending = sorted(batch for batch in batches if first_id <= batch.last < before)
        if len(pending) < self.merge_every:
            return parts + pending
        while parts and parts[-1].last - parts[-1].first <= 2 * (
            pending[-1].last - pending[0].first
        ):
            pending.insert(0, parts.pop())
        first_id, last_id, source_paths = (
            pending[0].first,
            pending[-1].last,
            [part.folder for part in pending],
        )
        rows = read_folders(self.spark, self.schema, source_paths).hint("rebalance")
        compacted = _TablePart(first_id, last_id, f"{merged_dir}/{first_id}-{last_id}")
        self._folders.write(
            rows.sortWithinPartitions(self.columns[0]).write, compacted.folder
        )
        self._folders.expire(source_paths)
        return [*parts, compacted]


class DailyKeyedTable:
    """A table with one row per `key`, for rows that only change within days of their `time`.

    Changes are logged to the row's day partition, and reads resolve the latest change per key.
    A key must always have the same `time`.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, key: Sequence[str], time: str
    ):
        self.key = key
        self._changes = DailyLog(spark, path, f"{schema}, {_CHANGE}", time)

    def apply(
        self, batch_id: int, upserts: DataFrame, deletes: DataFrame | None = None
    ) -> None:
        """Apply `deletes`, then `upserts`."""
        self._changes.append(_build_change_log(batch_id, upserts, deletes), batch_id)

    def read(self, before: int | None = None) -> DataFrame:
        """Read the table state prior to batch `before` (default: latest)."""
        changes = self._changes.read()
        prior_changes = (
            changes if before is None else changes.filter(col("changed_in") < before)
        )
        return _resolve_current_rows(prior_changes, self.key)

    def rows_of(
        self, lookup: DataFrame, days: Collection[str], before: int
    ) -> DataFrame:
        """Like `read`, but return only rows in `days` that match `lookup` on all its columns."""
        changes = self._changes.look_back(days, before)
        matching = changes.join(lookup, lookup.columns, "left_semi").select(
            *changes.columns
        )
        return _resolve_current_rows(matching, self.key)

    def days(self) -> list[str]:
        """List the day partitions that have ever contained rows, in order."""
        return self._changes.days()


class KeyedTable:
    """A table with one row per `key`, where a batch can upsert or delete any row.

    A batch writes only its changes, which become visible once its directory is committed. Every
    `compact_every` batches are compacted, together with earlier parts that are not much larger; a
    compaction that includes the oldest part produces a new snapshot. Compacted parts are bucketed
    and sorted by key hash, so a small batch reads only the Parquet pages that contain its keys.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        compact_every: int = 16,
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.key = key
        self._types = {
            field.name: field.dataType for field in StructType.fromDDL(schema)
        }
        self.compact_every = compact_every
        self._folders = _PartWriter(spark)

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "KeyedTable | None":
        """Open the existing table at `path`, or return None if it is not a keyed table."""
        layout_path = f"{path}/{_LAYOUT_FILE}"
        return (
            cls(spark, path, **read_record(spark, layout_path))
            if exists(spark, layout_path)
            else None
        )

    def apply(
        self, batch_id: int, upserts: DataFrame, deletes: DataFrame | None = None
    ) -> None:
        """Apply `deletes`, then `upserts`, which must contain one row per key.

        A batch that has already been applied is skipped.
        """
        if not exists(self.spark, layout_path := f"{self.path}/{_LAYOUT_FILE}"):
            publish_record(
                self.spark, layout_path, {"schema": self.schema, "key": self.key}
            )
        active_parts = self._chain()
        changes = _build_change_log(
            batch_id, upserts, deletes if active_parts else None
        ).select(
            *(col(name).cast(data_type) for name, data_type in self._types.items()),
            "changed_in",
            "present",
            self._key_hash(),
        )
        if not active_parts:
            self._write_sorted(changes, f"{self.path}/snapshots/batch_id={batch_id}")
        elif batch_id > active_parts[-1].last:
            self._folders.write(
                changes.write, f"{self.path}/changes/batch_id={batch_id}"
            )
            self._merge_if_due()

    def read(self, before: int | None = None) -> DataFrame:
        """Read the table state prior to batch `before` (default: latest)."""
        active_parts = self._chain(before)
        snapshot = self._changes_in(active_parts[:1])
        changes = self._changes_in(active_parts[1:])
        unchanged = join_null_safe(
            snapshot, changes.select(*self.key), self.key, "left_anti"
        )
        return unchanged.select(*self._types).union(self._surviving(changes))

    def rows_of(self, lookup: DataFrame, before: int | None = None) -> DataFrame:
        """Like `read`, but only for keys in `lookup`. Small lookups shuffle only matching rows."""
        keys, active_parts = lookup.select(*self.key), self._chain(before)
        hashes = [
            row.key_hash
            for row in keys.select(self._key_hash()).take(_MAX_POINT_LOOKUPS + 1)
        ]
        if len(hashes) <= _MAX_POINT_LOOKUPS:
            history, keys = self._changes_in(active_parts, hashes), broadcast(keys)
        else:
            history, keys = self._changes_in(active_parts), broadcast_if_small(keys)
        return self._surviving(join_null_safe(history, keys, self.key, "left_semi"))

    def folded(
        self, rows: DataFrame, batch_id: int, agg_specs: AggregationSpecs
    ) -> DataFrame:
        """Aggregate `rows` by key and return the result merged with those keys' stored values."""
        batch_aggs = aggregate_by_key(rows, self.key, agg_specs)
        if not self._chain(before=batch_id):
            return batch_aggs
        batch_aggs = checkpointed(batch_aggs)
        stored_aggs = self.rows_of(batch_aggs, before=batch_id)
        merge_specs = {
            name: (agg_fn, col(name)) for name, (agg_fn, _) in agg_specs.items()
        }
        return aggregate_by_key(
            stored_aggs.select(*batch_aggs.columns).unionByName(batch_aggs),
            self.key,
            merge_specs,
        )

    def next_batch_id(self) -> int:
        """Return the id following the last committed batch, for non-streaming writers."""
        return max((part.last for part in self._chain()), default=-1) + 1

    def superseded(self) -> list[str]:
        """List the directories no longer needed by readers or by a replay of the last batch.

        A run deletes only the directories it wrote. Those left by earlier runs must be cleaned up
        manually.
        """
        last_id = self.next_batch_id() - 1
        required = {*self._chain(), *self._chain(before=last_id)}
        return [
            part.folder
            for part in self._parts()
            if part.last < last_id and part not in required
        ]

    def _key_hash(self) -> Column:
        key_cols = (col(name).cast(self._types[name]) for name in self.key)
        return xxhash64(*key_cols).alias("key_hash")

    def _surviving(self, changes: DataFrame) -> DataFrame:
        return _resolve_current_rows(changes.drop("key_hash"), self.key)

    def _parts(self) -> list[_TablePart]:
        snapshots, compacted, changes = (
            self._folders.parts_in(f"{self.path}/{subdir}")
            for subdir in ("snapshots", "merged", "changes")
        )
        return [
            *(snapshot._replace(first=0) for snapshot in snapshots),
            *compacted,
            *changes,
        ]

    def _chain(self, before: int | None = None) -> list[_TablePart]:
        """Return the latest committed snapshot, followed by the parts with subsequent changes."""
        return self._folders.chain(self._parts(), before)

    def _changes_in(
        self, parts: list[_TablePart], hashes: list[int] | None = None
    ) -> DataFrame:
        paths = [path for part in parts for path in self._buckets_of(part, hashes)]
        rows = read_folders(
            self.spark, f"{self.schema}, {_CHANGE}, key_hash bigint", paths
        )
        if hashes is None:
            return rows
        return rows.filter(f"key_hash IN ({', '.join(map(str, hashes)) or 'NULL'})")

    def _buckets_of(self, part: _TablePart, hashes: list[int] | None) -> list[str]:
        """List a part's paths that may contain `hashes`; buckets are named `<index>-of-<count>`."""
        names = {
            name
            for name in list_names(self.spark, part.folder)
            if name.startswith("bucket=")
        }
        if not names:
            return [part.folder]
        if hashes is not None:
            n_buckets = int(min(names).rpartition("-")[2])
            names &= {
                f"bucket={key_hash % n_buckets}-of-{n_buckets}" for key_hash in hashes
            }
        return [f"{part.folder}/{name}" for name in sorted(names)]

    def _merge_if_due(self) -> None:
        snapshot, *deltas = self._chain()
        to_compact = [
            part for part in deltas if part.folder.startswith(f"{self.path}/changes/")
        ]
        if len(to_compact) < self.compact_every:
            return
        older_parts = [snapshot, *deltas[: -len(to_compact)]]
        n_bytes = sum(get_dir_size(self.spark, part.folder) for part in to_compact)
        while older_parts:
            part_bytes = get_dir_size(self.spark, older_parts[-1].folder)
            if part_bytes > max(2 * n_bytes, SMALL_PART_BYTES):
                break
            to_compact, n_bytes = [older_parts.pop(), *to_compact], n_bytes + part_bytes
        first_id = to_compact[0].first
        last_id = to_compact[-1].last
        latest = get_latest_per_key(
            self._changes_in(to_compact), self.key, _CHANGE_ORDER
        )
        if older_parts:
            self._write_sorted(latest, f"{self.path}/merged/{first_id}-{last_id}")
        else:
            self._write_sorted(
                latest.filter("present"), f"{self.path}/snapshots/batch_id={last_id}"
            )
        self._folders.expire(self.superseded())

    def _write_sorted(self, changes: DataFrame, path: str) -> None:
        changes = checkpointed(changes)
        n_buckets = 1 + changes.count() // BUCKET_ROWS
        bucket = format_string(f"%d-of-{n_buckets}", pmod("key_hash", lit(n_buckets)))
        bucketed = changes.withColumn("bucket", bucket).repartition(n_buckets, "bucket")
        writer = bucketed.sortWithinPartitions("bucket", "key_hash").write.partitionBy(
            "bucket"
        )
        self._folders.write(
            writer.option("parquet.page.row.count.limit", _PAGE_ROWS), path
        )


def _build_change_log(
    batch_id: int, upserts: DataFrame, deletes: DataFrame | None
) -> DataFrame:
    changes = upserts.withColumn("present", lit(True))
    if deletes is not None:
        tombstones = deletes.withColumn("present", lit(False))
        changes = changes.unionByName(tombstones, allowMissingColumns=True)
    return changes.withColumn("changed_in", lit(batch_id).cast("bigint"))


def _resolve_current_rows(changes: DataFrame, key: Sequence[str]) -> DataFrame:
    return (
        get_latest_per_key(changes, key, _CHANGE_ORDER)
        .filter("present")
        .drop(*_CHANGE_ORDER)
    )
