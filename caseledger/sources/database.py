"""A folder of versioned Parquet tables with atomic multi-table transactions.

A plain folder of ``<table>.parquet`` files or folders is treated as a database at version 0.
"""

from __future__ import annotations

import dataclasses
import posixpath
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from caseledger.schema import DELIVERIES, TABLES, Table
from caseledger.session import run_concurrently
from caseledger.sources.files import Folder
from caseledger.sources.scratch import new_scratch_path
from caseledger.sources.table_files import TableFiles, to_schema_ddl
from caseledger.sources.versions import (
    UNIQUE_NAME_GLOB,
    VersionLog,
    generate_unique_name,
    parse_version,
)

Tables = Mapping[str, DataFrame]

# Compact an upserted partition's newest folders once its folder count exceeds this limit.
MAX_UPSERT_FOLDERS = 16


class UnknownTable(KeyError):
    """Raised when the requested table does not exist in the database."""


class Snapshot(Mapping[str, DataFrame]):
    """A mapping of table names to DataFrames at one version, isolated from later commits."""

    def __init__(
        self,
        spark: SparkSession,
        version: int,
        files: dict[str, TableFiles],
        notes: dict,
    ):
        self.spark = spark
        self.version = version
        self.files = files
        self.notes = notes

    @property
    def declared(self) -> dict[str, Table]:
        """Built-in and user-defined table definitions, with parents before their children."""
        user_tables = map(Table.from_dict, self.notes.get("own_tables", ()))
        return TABLES | {table.name: table for table in user_tables}

    def in_partitions(self, name: str, values: DataFrame) -> DataFrame:
        """Read only the partitions of an upserted table listed in the single-column ``values``."""
        partitions = values.select(values[0].cast("string")).distinct().collect()
        partition_dirs = {f"_part={value}" for (value,) in partitions}
        files = self.files[name]
        folders = [
            folder
            for folder in files.folders
            if posixpath.basename(folder) in partition_dirs
        ]
        return dataclasses.replace(files, folders=folders).read(self.spark)

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self.files:
            raise UnknownTable(
                f"No table {name}; there are: {', '.join(self.files) or 'none'}."
            )
        return self.files[name].read(self.spark)

    def __contains__(self, name: object) -> bool:
        return name in self.files

    def __iter__(self) -> Iterator[str]:
        return iter(self.files)

    def __len__(self) -> int:
        return len(self.files)


class Transaction(Snapshot):
    """A writable snapshot that reads its own writes. Other readers see them after ``commit``.

    Different tables may be written from different threads. ``notes`` is committed with the
    tables, so a job can record its progress atomically with its results.
    """

    def __init__(self, log: VersionLog, base: Snapshot):
        super().__init__(
            base.spark, base.version + 1, dict(base.files), dict(base.notes)
        )
        self._log = log
        self.base = base

    def create(self, *tables: Table) -> None:
        """Create empty tables with the given schemas, leaving existing tables unchanged.

        Definitions of user-defined tables are persisted so that later runs can load them.
        """
        for table in tables:
            if table.name not in (*self.declared, *self.files, *DELIVERIES):
                table.check_against(self.declared)
                user_tables = [
                    *self.notes.get("own_tables", ()),
                    dataclasses.asdict(table),
                ]
                self.notes["own_tables"] = user_tables
            elif self.declared.get(table.name) != table:
                raise ValueError(f"The name {table.name} belongs to another table.")
            self.files.setdefault(table.name, TableFiles(table.ddl))

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a table with ``df`` and return the written rows."""
        self.files[name] = self._write(name, df)
        return self[name]

    def replace_all(self, tables: Tables) -> None:
        """Overwrite several tables concurrently."""
        run_concurrently(
            self.spark, [partial(self.replace, *table) for table in tables.items()]
        )

    def append(self, name: str, df: DataFrame) -> DataFrame:
        """Append ``df`` to a table, matching columns by position, and return the written rows."""
        files = self.files.setdefault(name, TableFiles(to_schema_ddl(df)))
        if files.partitioned or files.upsert_key:
            raise ValueError(
                f"{name} is changed by partition or by key, not by appending."
            )
        existing_df = self[name]
        return self._add(
            name, files, df.toDF(*existing_df.columns).to(existing_df.schema)
        )

    def append_all(self, tables: Tables) -> Tables:
        """Append to several tables concurrently and return the written rows by table name."""
        appends = [partial(self.append, *table) for table in tables.items()]
        return dict(zip(tables, run_concurrently(self.spark, appends)))

    def bucket(self, name: str, column: str, buckets: int) -> None:
        """Rewrite a table bucketed by ``column``. Later overwrites preserve the bucketing.

        After an append, readers cannot use the bucketing until the table is next overwritten.
        """
        df = self[name]
        self.files[name] = TableFiles(
            to_schema_ddl(df), bucket_column=column, buckets=buckets
        )
        self.replace(name, df)

    def upsert(
        self,
        name: str,
        df: DataFrame,
        key: Sequence[str],
        partition: Column | None = None,
    ) -> DataFrame:
        """Upsert ``df``, replacing all stored rows with the same ``key``; return the written rows.

        ``partition`` is a date or a small number derived from the key. Only the new rows are
        written, and other partitions are untouched. A partition's small, recent folders are
        compacted periodically. An older folder is included only once the newer data is at least
        as large, so each row is rewritten a logarithmic number of times.
        """
        files = self.files.get(name) or TableFiles(to_schema_ddl(df))
        if files.folders and not files.upserts:
            raise ValueError(f"{name} holds rows that were not upserted.")
        files = dataclasses.replace(
            files, upsert_key=list(key), upserts=files.upserts + 1
        )
        df = df.withColumn("_write", lit(files.upserts).cast("bigint"))
        if partition is None:
            new_folders = self._write_parts(
                name, df.withColumn("_part", lit(0)), "_part"
            )
        else:
            partitioned_df = df.withColumn("_part", partition).hint(
                "rebalance", "_part"
            )
            new_folders = self._write_parts(name, partitioned_df, "_part")
        self.files[name] = dataclasses.replace(
            files, folders=[*files.folders, *new_folders]
        )
        for folder in new_folders:
            self._merge_newest(name, posixpath.basename(folder))
        return TableFiles(files.ddl, new_folders).read(self.spark)

    def replace_partitions(
        self,
        name: str,
        df: DataFrame,
        column: str,
        values: Iterable[object] | None = None,
    ) -> None:
        """Write ``df`` partitioned by ``column``, overwriting partitions ``values`` (default: all).

        Other partitions are neither read nor modified.
        """
        retained_folders: list[str] = []
        if values is not None:
            values = list(values)
            df = df.filter(col(column).cast("string").isin([*map(str, values)]))
            replaced_dirs = {f"{column}={value}" for value in values}
            existing_folders = self.files[name].folders if name in self else ()
            retained_folders = [
                folder
                for folder in existing_folders
                if posixpath.basename(folder) not in replaced_dirs
            ]
        new_folders = self._write_parts(name, df, column)
        self.files[name] = TableFiles(
            to_schema_ddl(df), [*retained_folders, *new_folders], partitioned=True
        )

    def commit(self) -> None:
        """Publish all changes as the next version. Do nothing if there are no changes."""
        if self.files == self.base.files and self.notes == self.base.notes:
            return
        root = f"{self._log.folder.path}/"
        tables = {
            name: {
                **vars(files),
                "folders": [path.removeprefix(root) for path in files.folders],
            }
            for name, files in self.files.items()
        }
        self._log.publish(self.version, {"tables": tables, "notes": self.notes})

    def _new_folder(self, name: str) -> str:
        return self._log.folder.claim(f"{name}/{generate_unique_name(self.version)}")

    def _write_parts(self, name: str, df: DataFrame, column: str) -> list[str]:
        base_path = self._new_folder(name)
        df.write.partitionBy(column).parquet(base_path)
        return [
            f"{base_path}/{partition_dir}"
            for partition_dir in Folder(self.spark, base_path).names(f"{column}=*")
        ]

    def _merge_newest(self, name: str, partition_dir: str) -> None:
        files = self.files[name]
        partition_folders = [
            folder
            for folder in files.folders
            if posixpath.basename(folder) == partition_dir
        ]
        if len(partition_folders) <= MAX_UPSERT_FOLDERS:
            return
        sizes = [
            Folder(self.spark, posixpath.dirname(folder)).size(partition_dir)
            for folder in partition_folders
        ]
        start_candidates = (
            i for i, size in enumerate(sizes) if size <= sum(sizes[i + 1 :])
        )
        if not (
            to_compact := partition_folders[
                next(start_candidates, len(partition_folders)) :
            ]
        ):
            return
        target = f"{self._new_folder(name)}/{partition_dir}"
        dataclasses.replace(files, folders=to_compact).read_newest(
            self.spark
        ).write.parquet(target)
        retained_folders = [
            folder for folder in files.folders if folder not in to_compact
        ]
        self.files[name] = dataclasses.replace(
            files, folders=[*retained_folders, target]
        )

    def _write(self, name: str, df: DataFrame) -> TableFiles:
        layout = self.files.get(name) or TableFiles(to_schema_ddl(df))
        return layout.write(df, self._new_folder(name))

    def _add(self, name: str, files: TableFiles, df: DataFrame) -> DataFrame:
        new_files = self._write(name, df)
        written_df = new_files.read(self.spark)
        if not written_df.isEmpty():
            files = dataclasses.replace(
                files, folders=[*files.folders, *new_files.folders]
            )
        self.files[name] = files
        return written_df


class Database:
    """Versioned tables stored under ``root``. The first commit creates the folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self._log = VersionLog(spark, root)
        self.root = self._log.folder.path

    def snapshot(self, version: int | None = None) -> Snapshot:
        """Return a snapshot of ``version``, or of the latest version by default."""
        version = self._log.latest() if version is None else version
        if version == 0:
            return Snapshot(self.spark, 0, self._plain_files(), {})
        manifest = self._log.read(version)
        files = {
            name: TableFiles(
                **{**entry, "folders": list(map(self._locate, entry["folders"]))}
            )
            for name, entry in manifest["tables"].items()
        }
        return Snapshot(self.spark, version, files, manifest["notes"])

    def begin(self) -> Transaction:
        return Transaction(self._log, self.snapshot())

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Yield a transaction and commit it unless the block raises."""
        txn = self.begin()
        yield txn
        txn.commit()

    def free_replaced(self) -> list[str]:
        """Vacuum table folders that the current version does not use, invalidating older versions.

        Only folders written by this process are deleted. The library never deletes data from
        earlier runs, so those paths are returned for their owner to remove. Folders of an
        in-progress transaction are neither deleted nor returned.
        """
        snapshot, root = self.snapshot(), self._log.folder
        referenced = [
            folder for files in snapshot.files.values() for folder in files.folders
        ]
        referenced = {*referenced, *map(posixpath.dirname, referenced)}
        unreferenced = [
            f"{table}/{name}"
            for table in snapshot
            for name in root.names(f"{table}/{UNIQUE_NAME_GLOB}")
            if parse_version(name) <= snapshot.version
            and f"{self.root}/{table}/{name}" not in referenced
        ]
        return [
            f"{self.root}/{name}" for name in unreferenced if not root.remove_own(name)
        ]

    def _locate(self, folder: str) -> str:
        """Resolve a manifest path. Paths under the root are relative so the database can move."""
        return folder if ":/" in folder else f"{self.root}/{folder}"

    def _plain_files(self) -> dict[str, TableFiles]:
        parquet_names = self._log.folder.names("*.parquet")
        return {
            name: TableFiles(table.ddl, [f"{self.root}/{name}.parquet"])
            for name, table in (TABLES | DELIVERIES).items()
            if f"{name}.parquet" in parquet_names
        }


def open_tables(spark: SparkSession, folder: str) -> Snapshot:
    """Return the latest snapshot of a database or a plain folder of Parquet tables."""
    return Database(spark, folder).snapshot()


def create_shallow_clone(
    source: Snapshot, names: Iterable[str] | None = None
) -> Database:
    """Clone the source's declared tables, or those in ``names``, into a scratch database.

    No data is copied: the clone references the source's files and never modifies them.
    """
    database = Database(source.spark, new_scratch_path(source.spark, "database"))
    names = (
        [name for name in source.declared if name in source] if names is None else names
    )
    with database.transaction() as txn:
        txn.files.update({name: source.files[name] for name in names})
        if "own_tables" in source.notes:
            txn.notes["own_tables"] = source.notes["own_tables"]
    return database


def is_load_pending(tables: Tables, delivery: Table, target: Table) -> bool:
    """Return whether a raw delivery exists while its target table is missing or empty."""
    return delivery.name in tables and (
        target.name not in tables or tables[target.name].isEmpty()
    )


def row_counts(tables: Tables, names: Iterable[str]) -> DataFrame:
    """Return ``(table_name, row_count)`` for each named table."""
    count_dfs = (
        tables[name].select(
            lit(name).alias("table_name"), count("*").alias("row_count")
        )
        for name in names
    )
    return reduce(DataFrame.unionByName, count_dfs)
