"""Parquet table store with atomic multi-table commits.

Spark cannot update Parquet in place, and overwriting a folder is not atomic. Each write therefore
goes to a new folder, and a small JSON commit file in `_commits/` lists the folders of each table.
A job that fails before creating that file has no visible effect. Files are never overwritten or deleted.

Upserts are merge-on-read: only changed rows are written, to patch folders next to their partitions.
Readers merge the patches with the base rows until the partition is next replaced.
"""

import copy
import json
import math
import uuid
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from datetime import UTC, datetime
from functools import reduce
from itertools import chain, count
from typing import Any, NamedTuple, Self

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from closebell.errors import ConcurrentWriteError
from closebell.operators.key_ranges import range_pruned_join, filter_by_key_ranges
from closebell.operators.lookup import can_broadcast_rows
from closebell.operators.merge import (
    deduplicate_by_latest,
    get_changed_rows,
    upsert,
    with_defaults,
)
from closebell.sinks.files import Folder, escape_glob
from closebell.tables import STORED_TABLES, Table

_UNPARTITIONED = "all"

# Patches are listed under the partition value plus this suffix. The column identifies the latest patch.
_PATCH, _PATCH_NUMBER = ".patch", "patch_no"

# Rows flagged in this column are written without a shuffle, even in a clustered table.
_IN_PLACE_COLUMN = "_in_place"

# Target rows per task for those writes, and the average rows per file below which they are shuffled instead.
ROWS_PER_WRITER, ROWS_PER_FILE = 2**20, 2**14

_MAX_RESTAGE_ATTEMPTS = 10


def utc_now() -> datetime:
    return datetime.now(UTC)


class Snapshot(NamedTuple):
    """Contents of a commit file: table locations and job progress markers."""

    version: int
    tables: dict[str, dict]
    marks: dict[str, Any]


class TableWrite(NamedTuple):
    """A write that overwrites the `replaced` partitions of a table, or the whole table if `replaced` is None."""

    table: Table
    rows: DataFrame
    replaced: Sequence[str] | None
    on_written: Callable[[list[str]], None] | None = None
    folders: dict[str, str] | None = None


class Store:
    """The tables under `root`, as of the last commit this instance read or wrote.

    A new store is seeded with any `seed_tables` found in `seed_dir`, which may be a plain folder or
    another store. Seed data is read in place and never modified; a partition moves into the store
    when it is first rewritten. `clock` supplies every timestamp that jobs write.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        seed_dir: str | None = None,
        seed_tables: Sequence[Table] = STORED_TABLES,
        clock: Callable[[], datetime] = utc_now,
    ):
        self.spark = spark
        self.folder = Folder(spark, root)
        self.clock = clock
        self._snapshot = Snapshot(0, {}, {})
        self.refresh()
        if self._snapshot.version == 0 and seed_dir is not None:
            self._adopt(Store(spark, seed_dir), seed_tables)

    def refresh(self) -> None:
        """Load the latest commit, which may come from another writer."""
        if latest_commit := self.folder.last_match("_commits/*.json"):
            self._snapshot = Snapshot(
                **json.loads(self.folder.read_text(f"_commits/{latest_commit}"))
            )

    def has(self, table: Table) -> bool:
        return table.name in self._snapshot.tables

    def written_together(self, left: Table, right: Table) -> bool:
        """Return whether both tables were last written by the same commit, or neither exists."""
        entries = [
            self._snapshot.tables.get(table.name, {"commit": "none"})
            for table in (left, right)
        ]
        return entries[0].get("commit") == entries[1].get("commit") is not None

    def mark(self, name: str) -> Any:
        """Return the progress marker that a job committed with its data, or None."""
        return self._snapshot.marks.get(name)

    def read(
        self, table: Table, partitions: Iterable[object] | None = None
    ) -> DataFrame:
        """Read a table, or only the given partitions. A table that was never written is empty."""
        entry = self._snapshot.tables.get(table.name, _new_table_entry())
        requested = None if partitions is None else set(map(str, partitions))
        selected = [
            value
            for value in entry["folders"]
            if requested is None or value.removesuffix(_PATCH) in requested
        ]
        patches = [
            entry["folders"][value] for value in selected if value.endswith(_PATCH)
        ]
        patched = [value for value in selected if value + _PATCH in entry["folders"]]
        unpatched = [
            value
            for value in selected
            if value not in patched and not value.endswith(_PATCH)
        ]
        dfs = self._scans(table, entry, patched) + self._seed_scans(
            table, entry, requested
        )
        if patches:
            patch_table = replace(
                table, columns={**table.columns, _PATCH_NUMBER: "bigint"}
            )
            patch_df = self.read_files(patch_table, *chain(*patches))
            unchanged_df = _exclude_keys(
                reduce(DataFrame.unionByName, dfs), patch_df.select(*table.key), table
            )
            latest_df = (
                deduplicate_by_latest(patch_df, table.key, _PATCH_NUMBER)
                if max(map(len, patches)) > 1
                else patch_df
            )
            dfs = [df.select(*table.columns) for df in (unchanged_df, latest_df)]
        dfs += self._scans(table, entry, unpatched)
        return reduce(DataFrame.unionByName, dfs) if dfs else table.empty(self.spark)

    def folders_in_use(self) -> set[str]:
        return {
            name
            for entry in self._snapshot.tables.values()
            for name in chain(*entry["folders"].values())
        }

    def changes(self) -> "Changes":
        """Begin a transaction. As a context manager, it commits on exit unless the block raises."""
        return Changes(self, self._snapshot)

    def write_all(self, writes: Sequence[TableWrite]) -> list[TableWrite]:
        """Run the writes concurrently and return them with `folders` set. Skip those where it is already set."""

        def run_write(write: TableWrite) -> TableWrite:
            is_written = write.folders is not None
            return (
                write
                if is_written
                else write._replace(folders=self.write_files(write.table, write.rows))
            )

        with ThreadPoolExecutor() as pool:
            futures = [
                pool.submit(inheritable_thread_target(self.spark)(run_write), write)
                for write in writes
            ]
        return [future.result() for future in futures]

    def commit(
        self, base: Snapshot, writes: Sequence[TableWrite], marks: dict[str, Any]
    ) -> None:
        """Commit completed writes. Raise `ConcurrentWriteError` if their tables or markers changed since `base`."""
        commit_id = uuid.uuid4().hex
        entries = {
            write.table.name: _entry_after_write(base, write) | {"commit": commit_id}
            for write in writes
        }
        while True:
            latest = self._snapshot
            conflicts = [
                name
                for name in entries
                if latest.tables.get(name) != base.tables.get(name)
            ]
            conflicts += [
                name for name in marks if latest.marks.get(name) != base.marks.get(name)
            ]
            if conflicts:
                raise ConcurrentWriteError(*conflicts)
            next_snapshot = Snapshot(
                latest.version + 1, latest.tables | entries, latest.marks | marks
            )
            if self.folder.create_text(
                f"_commits/{next_snapshot.version:012}.json",
                json.dumps(next_snapshot._asdict()),
            ):
                break
            self.refresh()
        self._snapshot = next_snapshot
        for write in writes:
            if write.on_written:
                write.on_written(sorted(write.folders))

    def read_files(self, table: Table, *names: str) -> DataFrame:
        """Read files or folders under the root using the table's declared schema."""
        return self.spark.read.schema(table.ddl).parquet(
            *(escape_glob(self.folder.path(name)) for name in names)
        )

    def write_files(self, table: Table, df: DataFrame) -> dict[str, str]:
        """Write rows to a new, uncommitted location and return the folder of each partition."""
        folder = f"{table.name}/{uuid.uuid4().hex}"
        partitioning = table.partitioning
        if partitioning is None:
            df.write.parquet(self.folder.path(folder))
            return {_UNPARTITIONED: folder}
        partition_expr = partitioning.expression
        if _PATCH_NUMBER in df.columns:
            partition_expr = (
                f"concat({partition_expr}, if({_PATCH_NUMBER} IS NULL, '', '{_PATCH}'))"
            )
        df = df.selectExpr("*", f"{partition_expr} AS {partitioning.name}")
        if partitioning.clustered:
            df = _repartition_for_write(df, partitioning.name).sortWithinPartitions(
                partitioning.name, *table.key
            )
        df.write.partitionBy(partitioning.name).parquet(self.folder.path(folder))
        return {
            name.partition("=")[2]: f"{folder}/{name}"
            for name in self.folder.children(folder)
            if "=" in name
        }

    def _scans(
        self, table: Table, entry: dict, partitions: Sequence[str]
    ) -> list[DataFrame]:
        partition_folders = [entry["folders"][value] for value in partitions]
        # Scan appended files separately. Mixed with many small files, the large ones would be packed into one task.
        scan_groups = [folders[0] for folders in partition_folders], [
            name for folders in partition_folders for name in folders[1:]
        ]
        return [self.read_files(table, *names) for names in scan_groups if names]

    def _seed_scans(
        self, table: Table, entry: dict, partitions: set[str] | None
    ) -> list[DataFrame]:
        if not entry["seed"] or (
            partitions is not None and partitions.issubset(entry["rewritten"])
        ):
            return []
        seed_df = self.read_files(table, entry["seed"])
        if partitions is not None:
            seed_df = seed_df.filter(_partition_predicate(table, partitions))
        return [
            (
                seed_df.filter(
                    f"{_partition_predicate(table, entry['rewritten'])} IS NOT TRUE"
                )
                if entry["rewritten"]
                else seed_df
            )
        ]

    def _adopt(self, source: "Store", tables: Sequence[Table]) -> None:
        for table in tables:
            if entry := source._snapshot.tables.get(table.name):
                folders = {
                    value: list(map(source.folder.path, names))
                    for value, names in entry["folders"].items()
                }
                self._snapshot.tables[table.name] = entry | {"folders": folders}
            elif source.folder.exists(table.file_name):
                self._snapshot.tables[table.name] = _new_table_entry(
                    source.folder.path(table.file_name)
                )


class Changes:
    """A transaction with at most one staged write per table. `publish` runs the writes and commits them atomically."""

    def __init__(self, store: Store, base: Snapshot):
        self._store = store
        self._base = base
        self._now = store.clock()
        self._writes: list[TableWrite] = []
        self._marks: dict[str, Any] = {}
        self._last_steps: list[Callable[[Changes], None]] = []

    def __enter__(self) -> Self:
        return self

    def __exit__(self, error_type, error, traceback) -> None:
        if error_type is None:
            self.publish()

    def append(
        self,
        table: Table,
        df: DataFrame,
        on_written: Callable[[list[str]], None] | None = None,
    ) -> None:
        """Append rows without modifying existing files. `on_written` is called with the partitions written to."""
        self._stage(TableWrite(table, df, [], on_written))

    def append_new(
        self,
        table: Table,
        df: DataFrame,
        on_written: Callable[[list[str]], None] | None = None,
    ) -> None:
        """Like `append`, but skip rows whose key already exists, if the table has a key."""
        if table.key and self._store.has(table):
            df = df.join(self._store.read(table), list(table.key), "left_anti")
        self.append(table, df, on_written)

    def replace(
        self, table: Table, df: DataFrame, partitions: Iterable[object] | None = None
    ) -> None:
        """Drop the whole table, or only the given partitions, and append `df`."""
        self._stage(
            TableWrite(
                table, df, None if partitions is None else list(map(str, partitions))
            )
        )

    def extent(self, table: Table, may_exist: Column | str = "true") -> Column:
        """Build the batch statistics aggregate for `upsert`: counts and partitions of lookup and insert-only rows."""
        needs_lookup = self._is_sought(table, may_exist)
        partition = F.expr(table.partitioning.expression)
        return F.struct(
            F.count_if(needs_lookup).alias("keys"),
            F.collect_set(F.when(needs_lookup, partition)).alias("partitions"),
            F.count_if(~needs_lookup).alias("others"),
            F.size(F.collect_set(F.when(~needs_lookup, partition))).alias(
                "other_partitions"
            ),
        )

    def upsert(
        self,
        table: Table,
        batch: DataFrame,
        may_exist: Column | str = "true",
        batch_stats: Row | None = None,
    ) -> None:
        """Insert or update rows by key, preserving stored timestamps. Keys must be unique in `batch`.

        Existing files of a partitioned table are never rewritten: new keys are appended, changed rows are
        written as patches, and unchanged rows are skipped. Keys are looked up only for rows matching
        `may_exist`, and only in their partitions. If there are many other rows, they are appended without a
        shuffle. `batch` is evaluated several times, so materialize it first. A caller that already aggregates
        it can save a pass by supplying `batch_stats`, computed with `extent` for the same table and `may_exist`.
        """

        def conform_with_defaults(df: DataFrame) -> DataFrame:
            return table.conform(with_defaults(df, table, self._now))

        preserved_columns = [table.stamp] if table.stamp else []
        table_exists = self._store.has(table)
        if table.partitioning is None:
            df = conform_with_defaults(batch)
            self.replace(
                table,
                (
                    upsert(self._store.read(table), df, table.key, preserved_columns)
                    if table_exists
                    else df
                ),
            )
            return

        if batch_stats is None:
            batch_stats = batch.agg(self.extent(table, may_exist)).first()[0]
        lookup_count, partitions, insert_count, insert_partition_count = batch_stats
        needs_lookup = self._is_sought(table, may_exist)
        num_writers = math.ceil(insert_count / ROWS_PER_WRITER)
        skip_shuffle = (
            table.partitioning.clustered
            and insert_count > num_writers * insert_partition_count * ROWS_PER_FILE
        )
        lookup_df = batch.filter(needs_lookup)
        df = conform_with_defaults(lookup_df if skip_shuffle else batch)
        if table_exists:
            stored_df = self._store.read(table, partitions)
            if can_broadcast_rows(lookup_count, table):
                stored_df = F.broadcast(
                    stored_df.join(
                        F.broadcast(lookup_df.select(*table.key)),
                        list(table.key),
                        "left_semi",
                    )
                )
            else:
                stored_df = filter_by_key_ranges(stored_df, lookup_df, table.key)
            write_count = self._base.tables.get(table.name, {}).get("writes", 0)
            patch_number_expr = (
                f"if(is_stored, {write_count + 1}L, NULL) AS {_PATCH_NUMBER}"
            )
            df = get_changed_rows(
                stored_df, df, table.key, preserved_columns
            ).selectExpr("*", patch_number_expr)
        if skip_shuffle:
            inserts_df = (
                conform_with_defaults(batch.filter(~needs_lookup))
                .coalesce(num_writers)
                .withColumn(_IN_PLACE_COLUMN, F.lit(True))
            )
            df = df.withColumn(_IN_PLACE_COLUMN, F.lit(False)).unionByName(
                inserts_df, allowMissingColumns=True
            )
        self.append(table, df)

    def mark(self, name: str, value: Any) -> None:
        """Stage a JSON progress marker. It is committed atomically with the data, so the two stay consistent."""
        self._marks[name] = value

    def stage_last(self, step: Callable[["Changes"], None]) -> None:
        """Defer `step` until publish time, when it stages writes to shared tables against the latest commit.

        On a write conflict in those tables, only the deferred steps are retried; the other writes are reused.
        """
        self._last_steps.append(step)

    def publish(self) -> None:
        staged_writes = self._writes
        for attempt in count(1):
            if self._last_steps:
                self._store.refresh()
            deferred = self._store.changes()
            for step in self._last_steps:
                step(deferred)
            shared_names = {
                write.table.name for write in deferred._writes
            } | deferred._marks.keys()
            writes = self._store.write_all([*staged_writes, *deferred._writes])
            staged_writes = writes[: len(staged_writes)]
            try:
                return self._store.commit(
                    _rebase_snapshot(self._base, deferred._base, shared_names),
                    writes,
                    self._marks | deferred._marks,
                )
            except ConcurrentWriteError as conflict:
                if (
                    not conflict.changed <= shared_names
                    or attempt == _MAX_RESTAGE_ATTEMPTS
                ):
                    raise

    def _is_sought(self, table: Table, may_exist: Column | str) -> Column:
        condition = F.expr(may_exist) if isinstance(may_exist, str) else may_exist
        return condition.eqNullSafe(True) & F.lit(self._store.has(table))

    def _stage(self, write: TableWrite) -> None:
        if any(staged.table.name == write.table.name for staged in self._writes):
            raise ValueError(f"{write.table.name} is already written by this commit")
        internal_columns = {_PATCH_NUMBER, _IN_PLACE_COLUMN}.intersection(
            write.rows.columns
        )
        df = write.table.conform(
            with_defaults(write.rows, write.table, self._now), *internal_columns
        )
        self._writes.append(write._replace(rows=df))


def _new_table_entry(seed: str | None = None) -> dict:
    """Create a table entry: a `seed` path, the `rewritten` partitions to exclude from it, and `folders` by partition."""
    return {"seed": seed, "rewritten": [], "folders": {}}


def _repartition_for_write(df: DataFrame, partition_column: str) -> DataFrame:
    """Rebalance rows by `partition_column`, except those flagged to be written without a shuffle."""
    if _IN_PLACE_COLUMN not in df.columns:
        return df.hint("rebalance", partition_column)
    rebalanced_df = df.filter(f"NOT {_IN_PLACE_COLUMN}").hint(
        "rebalance", partition_column
    )
    return rebalanced_df.unionByName(df.filter(_IN_PLACE_COLUMN)).drop(_IN_PLACE_COLUMN)


def _exclude_keys(df: DataFrame, keys_df: DataFrame, table: Table) -> DataFrame:
    """Anti-join `df` with `keys_df`. Broadcast a small key set; otherwise shuffle only rows in the key ranges."""
    if can_broadcast_rows(
        keys_df.count(), replace(table, columns=table.pick(*table.key))
    ):
        return df.join(F.broadcast(keys_df), list(table.key), "left_anti")
    return range_pruned_join(df, keys_df, table.key, "left_anti")


def _rebase_snapshot(base: Snapshot, newer: Snapshot, names: set[str]) -> Snapshot:
    """Return `base` with the named tables and markers taken from `newer`."""

    def merge_entries(old: dict, new: dict) -> dict:
        return old | {name: new[name] for name in names & new.keys()}

    return Snapshot(
        base.version,
        merge_entries(base.tables, newer.tables),
        merge_entries(base.marks, newer.marks),
    )


def _entry_after_write(base: Snapshot, write: TableWrite) -> dict:
    """Return the table's snapshot entry after applying a completed write."""
    entry = (
        _new_table_entry()
        if write.replaced is None
        else copy.deepcopy(base.tables.get(write.table.name, _new_table_entry()))
    )
    for partition in write.replaced or ():
        entry["folders"].pop(partition, None)
        entry["folders"].pop(partition + _PATCH, None)
        if entry["seed"] and partition not in entry["rewritten"]:
            entry["rewritten"].append(partition)
    for partition, folder in write.folders.items():
        entry["folders"].setdefault(partition, []).append(folder)
    return entry | {"writes": entry.get("writes", 0) + 1}


def _partition_predicate(table: Table, partitions: Iterable[str]) -> str:
    return f"({table.partitioning.holds(partitions)})"
