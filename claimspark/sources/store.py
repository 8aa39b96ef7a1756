"""A snapshot-based table store with atomic multi-table commits.

Spark's overwrite mode deletes a table before writing the new data, so a failed job leaves
nothing to read, and it cannot replace two tables atomically. Here, a job writes new directories
and then commits a small JSON manifest that lists the directories of every table::

    <root>/000002-9f3c51d0/claims/discharge_year=2024/part-....parquet
    <root>/_editions/0000000002.json

The highest-numbered manifest is the current snapshot. Files are immutable. Row-level upserts and
deletes are written to change files alongside their table and merged on read, until they are large
enough to be worth compacting. Only ``Store.expire`` deletes files.
"""

import json
import re
import uuid
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import partial, reduce
from itertools import groupby
from posixpath import basename, dirname
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from claimspark.operators.joins import anti_join_on_keys
from claimspark.operators.versions import get_latest_per_key
from claimspark.session import run_concurrently, create_small_df
from claimspark.sources.files import SharedPath
from claimspark.sources.formats import MissingTableError, save, scan

WRITE_ORDER_COLUMNS = ("_metadata.file_name", "_metadata.row_index")

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_SNAPSHOT_DIR_PATTERN = re.compile(r"(\d{6,})-[0-9a-f]{8}")

# Compact change files once they exceed this fraction of the base table's size, which keeps amortized
# write amplification constant. Merge the change directories into one when they reach the limit.
_COMPACTION_THRESHOLD = 0.5
_MAX_CHANGE_FOLDERS = 32


class TableFiles(NamedTuple):
    """Storage metadata for a table. All directories are relative to the store root.

    ``changes`` holds upserts and deletes for the base rows in ``folders``, matched on ``key``.
    ``rows`` is the row count of ``folders``, if the writer recorded it.
    """

    folders: list[str]
    file_format: str
    partition_by: str | None
    schema: dict
    key: str | None = None
    changes: Sequence[str] = ()
    rows: int | None = None

    def folders_except(self, partition_values: Iterable[int | None]) -> list[str]:
        """Return the partition directories, excluding those for ``partition_values``."""
        excluded = {
            f"{self.partition_by}={_NULL_PARTITION if v is None else v}"
            for v in partition_values
        }
        return [folder for folder in self.folders if basename(folder) not in excluded]


class Snapshot:
    """A consistent set of tables, with job progress metadata in ``notes``."""

    def __init__(self, spark: SparkSession, root: str, version: int):
        self.spark = spark
        self.root = root
        self.number = version
        self.tables: dict[str, TableFiles] = {}
        self.notes: dict = {}

    def __contains__(self, name: str) -> bool:
        return name in self.tables

    def paths(self, name: str) -> list[str]:
        """Return the table's base directories followed by its change directories."""
        table = self._files(name)
        return self._absolute([*table.folders, *table.changes])

    def read(self, name: str, schema: StructType | None = None) -> DataFrame:
        """Read a table with ``schema``, defaulting to the schema it was written with."""
        table = self._files(name)
        schema = schema or StructType.fromJson(table.schema)
        base_df = self._scan_folders(table, schema)
        return (
            _merge_changes(base_df, self._scan_changes(table), table.key)
            if table.changes
            else base_df
        )

    def read_in_order(self, name: str) -> DataFrame:
        """Read an unpartitioned Parquet table in the order its rows were written."""
        return self.read(name).orderBy(*WRITE_ORDER_COLUMNS)

    def row_count(self, name: str) -> int:
        """Return the table's row count, skipping the scan if the recorded count is still valid."""
        table = self._files(name)
        return (
            self.read(name).count()
            if table.rows is None or table.changes
            else table.rows
        )

    def _files(self, name: str) -> TableFiles:
        if name not in self:
            raise MissingTableError(f"{self.root} named {name}")
        return self.tables[name]

    def _absolute(self, folders: Iterable[str]) -> list[str]:
        return [f"{self.root}/{folder}" for folder in folders]

    def _scan_changes(self, table: TableFiles) -> DataFrame:
        schema = StructType.fromJson(table.schema)
        schema.add("_is_removed", "boolean").add("_turn", "long")
        return scan(self.spark, self._absolute(table.changes), schema)

    def _scan_folders(self, table: TableFiles, schema: StructType) -> DataFrame:
        paths = self._absolute(table.folders)
        if not paths:
            return create_small_df(self.spark, [], schema)
        if not table.partition_by:
            return scan(self.spark, paths, schema, table.file_format)
        scans = [
            scan(
                self.spark, list(partitions), schema, table.file_format, basePath=parent
            )
            for parent, partitions in groupby(sorted(paths), key=dirname)
        ]
        return reduce(DataFrame.union, scans)


class PendingSnapshot(Snapshot):
    """An uncommitted snapshot that can read its own writes."""

    def __init__(self, base: Snapshot):
        super().__init__(base.spark, base.root, base.number + 1)
        self._folder = f"{self.number:06d}-{uuid.uuid4().hex[:8]}"
        self._writes: Counter[str] = Counter()
        SharedPath(self.spark, f"{self.root}/{self._folder}").make_folder()

    def write(
        self,
        name: str,
        df: DataFrame,
        file_format: str = "parquet",
        partition_by: str | None = None,
    ) -> None:
        """Create or replace a whole table."""
        self.tables[name] = self._save(name, df, file_format, partition_by)

    def write_all(
        self,
        tables: Mapping[str, DataFrame],
        file_format: str = "parquet",
        partition_by: Mapping[str, str] | None = None,
    ) -> None:
        """Create or replace tables concurrently; ``partition_by`` is keyed by table name."""
        write_tasks = [
            partial(self._save, name, df, file_format, (partition_by or {}).get(name))
            for name, df in tables.items()
        ]
        self.tables.update(zip(tables, run_concurrently(self.spark, write_tasks)))

    def note_row_count(self, name: str, row_count: int) -> None:
        """Record the row count of a newly written table. A later write invalidates it."""
        self.tables[name] = self._files(name)._replace(rows=row_count)

    def drop(self, *names: str) -> None:
        """Remove tables from the snapshot without deleting their files."""
        for name in names:
            self.tables.pop(name, None)

    def append(self, name: str, df: DataFrame) -> DataFrame:
        """Append to a new or existing unpartitioned Parquet table and return a scan of the new rows."""
        existing_folders = self.tables[name].folders if name in self else []
        self.write(name, df)
        appended_df = self.read(name)
        self.tables[name].folders.extend(existing_folders)
        return appended_df

    def replace_partitions(
        self, name: str, df: DataFrame, partition_values: Iterable[int | None]
    ) -> None:
        """Overwrite the given partitions with ``df``, dropping those it has no rows for."""
        self.fold_changes(name)
        previous = self.tables[name]
        self.write(name, df, previous.file_format, previous.partition_by)
        self.tables[name].folders.extend(previous.folders_except(partition_values))

    def amend(
        self, name: str, df: DataFrame, key: str, is_removed: str = "false"
    ) -> None:
        """Upsert ``df`` (one row per ``key``), deleting the keys where ``is_removed`` is true.

        Only ``df`` is written, unless the accumulated change files trigger compaction.
        """
        table = self._files(name)._replace(key=key)
        changes_name = f"{name}.changes"
        prior_folders = list(table.changes)
        if len(prior_folders) >= _MAX_CHANGE_FOLDERS:
            latest_df = get_latest_per_key(self._scan_changes(table), [key], ["_turn"])
            prior_folders = self._save(
                changes_name, latest_df.withColumn("_turn", F.expr("0L"))
            ).folders
        columns = StructType.fromJson(table.schema).names
        metadata_exprs = (
            f"({is_removed}) IS TRUE AS _is_removed",
            f"{len(prior_folders)}L AS _turn",
        )
        changes_df = df.selectExpr(*columns, *metadata_exprs)
        self.tables[name] = table._replace(
            changes=prior_folders + self._save(changes_name, changes_df).folders
        )
        if self._size(self.tables[name].changes) > _COMPACTION_THRESHOLD * self._size(
            table.folders
        ):
            self.fold_changes(name)

    def fold_changes(self, name: str) -> None:
        """Compact change files by rewriting the affected partitions, so reads need no merge."""
        table = self._files(name)
        if not table.changes:
            return
        merged_df = self.read(name)
        changes_df = self._scan_changes(table)
        self.tables[name] = table._replace(changes=())
        if not table.partition_by:
            self.write(name, merged_df, table.file_format)
            return
        partition_col = F.col(table.partition_by)
        values = self._touched_partitions(table, changes_df)
        is_affected = F.when(partition_col.isNull(), None in values).otherwise(
            partition_col.isin(values)
        )
        self.replace_partitions(name, merged_df.filter(is_affected), values)

    def _touched_partitions(
        self, table: TableFiles, changes_df: DataFrame
    ) -> list[int | None]:
        """Return the partitions that receive upserts, plus any others that contain a changed key."""

        def collect_partition_values(df: DataFrame) -> list[int | None]:
            # Safe to collect: bounded by the number of directories in the snapshot.
            return [
                value for (value,) in df.select(table.partition_by).distinct().collect()
            ]

        upsert_partitions = collect_partition_values(
            changes_df.filter("NOT _is_removed")
        )
        remaining_files = table._replace(
            folders=table.folders_except(upsert_partitions)
        )
        remaining_df = self._scan_folders(
            remaining_files, StructType.fromJson(table.schema)
        )
        return upsert_partitions + collect_partition_values(
            remaining_df.join(changes_df, table.key, "left_semi")
        )

    def _size(self, folders: Iterable[str]) -> int:
        return sum(
            SharedPath(self.spark, path).size() for path in self._absolute(folders)
        )

    def _save(
        self,
        name: str,
        df: DataFrame,
        file_format: str = "parquet",
        partition_by: str | None = None,
    ) -> TableFiles:
        self._writes[name] += 1
        suffix = f".{self._writes[name]}" if self._writes[name] > 1 else ""
        folder = f"{self._folder}/{name}{suffix}"
        save(df, f"{self.root}/{folder}", file_format, partition_by)
        folders = [folder]
        if partition_by:
            entries = SharedPath(self.spark, f"{self.root}/{folder}").names()
            folders = [
                f"{folder}/{e}" for e in entries if e.startswith(f"{partition_by}=")
            ]
        return TableFiles(folders, file_format, partition_by, df.schema.jsonValue())


class Store(Snapshot):
    """The current snapshot of the tables under ``root``; ``number`` is 0 before the first commit."""

    def __init__(self, spark: SparkSession, root: str):
        root = root.rstrip("/")
        latest_manifest = (
            SharedPath(spark, f"{root}/_editions").last_name("*.json") or "0.json"
        )
        super().__init__(spark, root, int(latest_manifest.removesuffix(".json")))
        if self.number:
            manifest = json.loads(self._listing_file(self.number).read_text())
            self.tables = {
                name: TableFiles(**files) for name, files in manifest["tables"].items()
            }
            self.notes = manifest["notes"]

    @contextmanager
    def new_edition(
        self, carry_over: bool = True, **notes: object
    ) -> Iterator[PendingSnapshot]:
        """Yield a pending snapshot and commit it with ``notes`` if the block succeeds.

        With ``carry_over``, unmodified tables and notes are retained. If another writer has
        committed since this store was opened, their commit wins and ``FileExistsError`` is raised.
        """
        pending = PendingSnapshot(self)
        if carry_over:
            pending.tables.update(self.tables)
            pending.notes.update(self.notes)
        pending.notes.update(notes)
        yield pending
        tables = {name: files._asdict() for name, files in pending.tables.items()}
        manifest = json.dumps({"tables": tables, "notes": pending.notes}, indent=1)
        if self._was_expired():
            raise FileExistsError(
                f"{self.root} has a later edition than {self.number}."
            )
        self._listing_file(pending.number).create(manifest.encode())
        self.number, self.tables, self.notes = (
            pending.number,
            pending.tables,
            pending.notes,
        )

    def publish(
        self,
        tables: Mapping[str, DataFrame],
        file_format: str = "parquet",
        **notes: object,
    ) -> "Store":
        """Create or replace the given tables in one atomic commit."""
        with self.new_edition(**notes) as pending:
            pending.write_all(tables, file_format)
        return self

    def superseded_folders(self) -> list[str]:
        """Return unreferenced table and partition directories left by earlier or failed writes."""
        referenced = {path for name in self.tables for path in self.paths(name)}

        def find_unreferenced(folder: str) -> Iterator[str]:
            if any(path.startswith(f"{folder}/") for path in referenced):
                for entry in SharedPath(self.spark, folder).names():
                    if not entry.startswith(("_", ".")):
                        yield from find_unreferenced(f"{folder}/{entry}")
            elif folder not in referenced:
                yield folder

        unreferenced = []
        for entry in SharedPath(self.spark, self.root).names():
            # Skip higher versions, which may belong to a job that is still writing.
            if (match := _SNAPSHOT_DIR_PATTERN.fullmatch(entry)) and int(
                match[1]
            ) <= self.number:
                unreferenced.extend(find_unreferenced(f"{self.root}/{entry}"))
        return unreferenced

    def expire(self) -> list[str]:
        """Purge replaced and deleted rows from disk and return the superseded directories retained.

        Change files are compacted first, so no current file contains such rows. Superseded
        directories and manifests are then deleted, but only those written by this run. Files from
        earlier runs or other writers are left to a retention policy. The current tables remain
        readable throughout, but a reader still scanning an older snapshot will fail.
        """
        if tables_to_compact := [
            name for name, table in self.tables.items() if table.changes
        ]:
            with self.new_edition() as pending:
                for name in tables_to_compact:
                    pending.fold_changes(name)
        folders = self.superseded_folders()
        retained = [
            folder
            for folder in folders
            if not SharedPath(self.spark, folder).remove_own()
        ]
        for manifest_path in SharedPath(self.spark, f"{self.root}/_editions").matches(
            "*.json"
        ):
            version = int(basename(manifest_path).removesuffix(".json"))
            if version >= self.number or not self._listing_file(version).remove_own():
                break
        return retained

    def read_all_files(self, name: str) -> DataFrame:
        """Read all of a Parquet table's files on disk, including those no snapshot references."""
        schema = StructType.fromJson(self._files(name).schema)
        folders = SharedPath(self.spark, self.root).matches(
            f"[0-9]*-*/{{{name},{name}.*}}"
        )
        return scan(self.spark, folders, schema, recursiveFileLookup=True)

    def _was_expired(self) -> bool:
        """Return whether this snapshot has expired, or for version 0, whether any manifest exists.

        Manifests expire oldest first, so while this one exists, no successor has been deleted.
        """
        if self.number:
            return not self._listing_file(self.number).exists()
        return bool(
            SharedPath(self.spark, f"{self.root}/_editions").last_name("*.json")
        )

    def _listing_file(self, version: int) -> SharedPath:
        return SharedPath(self.spark, f"{self.root}/_editions/{version:010d}.json")


def _merge_changes(base_df: DataFrame, changes_df: DataFrame, key: str) -> DataFrame:
    """Apply upserts and deletes to ``base_df``. Shuffle volume is proportional to the changes."""
    upserts_df = get_latest_per_key(changes_df, [key], ["_turn"]).filter(
        "NOT _is_removed"
    )
    return anti_join_on_keys(base_df, changes_df, key).union(
        upserts_df.select(base_df.columns)
    )
