"""Dump and restore a database as CSV files, with one folder per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, isnull, length, lit

from caseledger.functions.arithmetic import coalesce_zero, total
from caseledger.jobs.build import REJECTED_ROWS_TABLE, load_dimensions
from caseledger.operators.changes import union_with_label
from caseledger.session import run_concurrently
from caseledger.sources.csv_files import write_csv
from caseledger.sources.database import (
    Snapshot,
    Tables,
    Transaction,
    open_tables,
    create_shallow_clone,
)
from caseledger.sources.deliveries import read_table_csv
from caseledger.sources.files import Folder
from caseledger.sources.scratch import new_scratch_path


def dump_tables(tables: Snapshot, target: str) -> None:
    """Write each declared table as CSV to a new ``<target>/<table name>`` folder."""
    names = [name for name in tables.declared if name in tables]
    write_tasks = [
        lambda name=name: write_csv(tables[name], f"{target}/{name}") for name in names
    ]
    run_concurrently(tables.spark, write_tasks)


def restore_tables(changes: Transaction, dump: str) -> Tables:
    """Load the declared tables found in a dump, parents first, and return the inserted rows.

    Rows that violate a constraint are logged in ``rejected_dimension_rows``, along with the rows
    that reference them. Existing keys are never overwritten, so the restore is idempotent.
    """
    spark = changes.spark
    dumped_names = Folder(changes.spark, dump).names("*")
    tables = [
        table for table in changes.declared.values() if table.name in dumped_names
    ]
    if not tables:
        raise FileNotFoundError(f"No table of this database has a folder in {dump}.")
    read_tasks = [
        lambda table=table: read_table_csv(spark, f"{dump}/{table.name}", table)
        for table in tables
    ]
    sources = zip(tables, run_concurrently(spark, read_tasks))
    return load_dimensions(changes, {table.name: df for table, df in sources})


def import_database_dump(spark: SparkSession, folder: str) -> DataFrame:
    """Dump and restore the stored tables, and summarize rejected and restored rows per table."""
    tables = open_tables(spark, folder)
    dump = new_scratch_path(spark, "dump")
    dump_tables(tables, dump)
    with create_shallow_clone(tables, names=[]).transaction() as changes:
        names = list(restore_tables(changes, dump))

    def compute_checksums(df: DataFrame) -> DataFrame:
        lengths = [
            coalesce_zero(length(name))
            for name, dtype in df.dtypes
            if dtype == "string"
        ]
        return df.agg(
            count("*").alias("restored_rows"),
            total(sum(isnull(name).cast("int") for name in df.columns)).alias(
                "null_cells"
            ),
            total(sum(lengths, lit(0))).alias("text_length"),
            total("anzahl" if "anzahl" in df.columns else lit(0)).alias("total_anzahl"),
        )

    reason_prefixes = {"too_long_rows": "too_long_", "orphan_rows": "unknown_"}
    reject_counts = [
        count_if(col("reason").startswith(prefix)).alias(name)
        for name, prefix in reason_prefixes.items()
    ]
    restored_df = union_with_label(
        {name: compute_checksums(changes[name]) for name in names}
    )
    rejected_df = changes[REJECTED_ROWS_TABLE].groupBy("table_name").agg(*reject_counts)
    summary_df = restored_df.join(rejected_df, "table_name", "left").fillna(0)
    return summary_df.select("table_name", *reason_prefixes, *restored_df.columns[1:])
