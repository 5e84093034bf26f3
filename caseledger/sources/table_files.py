"""Storage layout of a table's Parquet folders, with methods to read and write them."""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import desc, rank


@dataclass(frozen=True)
class TableFiles:
    """A table's schema, layout and data folders, listed oldest first.

    If ``partitioned``, each folder is a partition. With an ``upsert_key``, ``upserts`` counts the
    writes, ``_write`` holds each row's write sequence number, and reads return only the rows from
    the latest write for each key. Tables with the same ``buckets`` join without a shuffle.
    """

    ddl: str
    folders: list[str] = field(default_factory=list)
    bucket_column: str | None = None
    buckets: int = 0
    partitioned: bool = False
    upsert_key: list[str] = field(default_factory=list)
    upserts: int = 0

    def write(self, df: DataFrame, folder: str) -> TableFiles:
        """Write ``df`` to a new folder, applying this table's bucketing if it has any."""
        column = self.bucket_column
        if not self.buckets:
            df.write.parquet(folder)
        else:
            writer = df.repartition(self.buckets, column).write.bucketBy(
                self.buckets, column
            )
            with _temporary_table_name(df.sparkSession) as name:
                writer.sortBy(column).saveAsTable(name, format="parquet", path=folder)
        return TableFiles(to_schema_ddl(df), [folder], column, self.buckets)

    def read(self, spark: SparkSession) -> DataFrame:
        if self.upsert_key and self.upserts > 1:
            return self.read_newest(spark).drop("_write")
        if self.partitioned and self.folders:
            return self._read_partitions(spark)
        # Spark 4.1 fails to join a union of bucketed scans, so multiple folders are read unbucketed.
        if self.buckets and len(self.folders) == 1:
            return self._read_buckets(spark, self.folders[0])
        return spark.read.schema(self.ddl).parquet(*self.folders)

    def read_newest(self, spark: SparkSession) -> DataFrame:
        df = spark.read.schema(f"{self.ddl}, _write bigint").parquet(*self.folders)
        newest_first = Window.partitionBy(*self.upsert_key).orderBy(desc("_write"))
        return (
            df.withColumn("_age", rank().over(newest_first))
            .filter("_age = 1")
            .drop("_age")
        )

    def _read_partitions(self, spark: SparkSession) -> DataFrame:
        folders_by_base_path: dict[str, list[str]] = {}
        for folder in self.folders:
            folders_by_base_path.setdefault(posixpath.dirname(folder), []).append(
                folder
            )
        dfs = (
            spark.read.schema(self.ddl).option("basePath", base_path).parquet(*folders)
            for base_path, folders in folders_by_base_path.items()
        )
        return reduce(DataFrame.union, dfs)

    def _read_buckets(self, spark: SparkSession, folder: str) -> DataFrame:
        with _temporary_table_name(spark) as name:
            spark.sql(
                f"CREATE TABLE {name} ({self.ddl}) USING parquet LOCATION :folder "
                f"CLUSTERED BY (`{self.bucket_column}`) INTO {self.buckets} BUCKETS",
                args={"folder": folder},
            )
            return spark.table(name)


def to_schema_ddl(df: DataFrame) -> str:
    return ", ".join(f"`{name}` {sql_type}" for name, sql_type in df.dtypes)


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a name for a temporary external table, and drop the table on exit.

    Spark supports bucketing only through its catalog. Dropping an external table does not affect
    its files or any DataFrame created from it.
    """
    name = f"caseledger_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
