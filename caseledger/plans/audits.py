"""Consistency checks across the stored tables and raw files."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, lit, struct

from caseledger.functions.arithmetic import coalesce_zero
from caseledger.functions.parsing import parse_integer
from caseledger.operators.skew import (
    aggregate_by,
    with_group_aggregates,
    anti_join_parent,
)
from caseledger.plans.feed import validate_lines, is_well_formed, resolve_reports
from caseledger.schema import ForeignKey, Table
from caseledger.session import run_concurrently
from caseledger.sources.database import open_tables
from caseledger.sources.scratch import materialize


def audit_stored_references(spark: SparkSession, folder: str) -> DataFrame:
    """Return each orphaned foreign key value with its row count.

    The result is empty when referential integrity holds.
    """
    tables = open_tables(spark, folder)

    def find_orphans(table: Table, foreign_key: ForeignKey) -> DataFrame:
        child_rows = tables[table.name].filter(isnotnull(foreign_key.column))
        key_counts = aggregate_by(
            child_rows, [foreign_key.column], count("*").alias("row_count")
        )
        return anti_join_parent(
            key_counts, tables[foreign_key.parent], foreign_key.column
        ).select(
            lit(table.name).alias("table_name"),
            lit(foreign_key.column).alias("column_name"),
            col(foreign_key.column).cast("string").alias("missing_value"),
            "row_count",
        )

    existing_tables = [
        table for table in tables.declared.values() if table.name in tables
    ]
    audits = [
        partial(find_orphans, table, fk)
        for table in existing_tables
        for fk in table.foreign_keys
    ]
    return reduce(DataFrame.unionByName, run_concurrently(spark, audits))


def postcode_file_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return all variants of districts that have conflicting states or names in the postcode file.

    A load keeps the first variant, so review districts where that is not the most frequent one.
    """
    variants = (
        open_tables(spark, folder)["postcode_file"]
        .groupBy(
            parse_integer(col("community_code")).alias("krs"), "state_code", "community"
        )
        .agg(F.min("line_no").alias("first_line_no"), count("*").alias("line_count"))
        .filter(isnotnull("krs"))
    )
    most_frequent_first = struct((-col("line_count")).alias("falling"), "first_line_no")
    districts = with_group_aggregates(
        variants,
        ["krs"],
        "first_line_no",
        variants=(F.sum, lit(1)),
        first=(F.min, "first_line_no"),
        commonest=(F.min, most_frequent_first),
    )
    return districts.filter("variants > 1").select(
        "krs",
        "first_line_no",
        "state_code",
        "community",
        "line_count",
        (col("first_line_no") == col("first")).alias("is_first"),
        (col("first_line_no") == col("commonest.first_line_no")).alias("is_commonest"),
    )


def feed_load_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile per-district case totals of well-formed feed lines with those a load keeps.

    Rejected and duplicate lines lower the loaded total; dropped negative corrections raise it.
    """
    tables = open_tables(spark, folder)
    lines = materialize(validate_lines(tables["case_feed"], tables)).filter(
        is_well_formed()
    )
    feed_totals = lines.groupBy("krs").agg(
        count("*").alias("line_count"), F.sum("faelle").alias("feed_faelle")
    )
    loaded_totals = (
        resolve_reports(lines, tables)
        .groupBy("krs")
        .agg(count("*").alias("reports"), F.sum("faelle").alias("loaded_faelle"))
    )
    return (
        feed_totals.join(loaded_totals, "krs", "left")
        .withColumns(
            {name: coalesce_zero(name) for name in ("reports", "loaded_faelle")}
        )
        .withColumn("difference", col("loaded_faelle") - col("feed_faelle"))
    )
