"""Delete districts, states and groups while preserving referential integrity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from caseledger.functions.arithmetic import coalesce_zero, total
from caseledger.functions.parsing import parse_integer
from caseledger.operators.cascade import DeletionPlan, plan_deletion
from caseledger.operators.changes import union_with_label
from caseledger.schema import DISTRICTS, GROUPS, STATES, Table
from caseledger.sources.database import (
    Tables,
    Transaction,
    open_tables,
    row_counts,
    create_shallow_clone,
)


def delete(changes: Transaction, table: Table, keys_df: DataFrame) -> DeletionPlan:
    """Cascade-delete the rows with the given keys, skipping keys blocked by a child row."""
    plan = plan_deletion(changes, table, keys_df)
    if not plan.requests.filter("blocking_rows = 0").isEmpty():
        changes.replace_all(plan.remaining)
    return plan


def find_unlisted_districts(tables: Tables, postcodes: DataFrame) -> DataFrame:
    """Return the stored districts that no longer appear in the postcode file."""
    listed_df = postcodes.select(
        parse_integer(col("community_code")).alias("krs")
    ).distinct()
    return tables["kreis"].join(listed_df, "krs", "left_anti")


def cascade_delete_districts(spark: SparkSession, folder: str) -> DataFrame:
    """Delete the unlisted districts and summarize the deleted and remaining rows per table."""
    tables = open_tables(spark, folder)
    unlisted_df = find_unlisted_districts(tables, tables["postcode_file"])
    with create_shallow_clone(tables).transaction() as changes:
        affected_tables = list(delete(changes, DISTRICTS, unlisted_df).remaining)

    def summarize_remaining(df: DataFrame) -> DataFrame:
        count_col = "anzahl" if "anzahl" in df.columns else lit(0)
        return df.agg(count("*"), total(count_col)).toDF(
            "remaining_rows", "remaining_anzahl"
        )

    deleted_rows = (col("row_count") - col("remaining_rows")).alias("deleted_rows")
    return (
        union_with_label(
            {name: summarize_remaining(changes[name]) for name in affected_tables}
        )
        .join(row_counts(tables, affected_tables), "table_name")
        .select("table_name", deleted_rows, "remaining_rows", "remaining_anzahl")
    )


def preview_district_deletion(spark: SparkSession, folder: str) -> DataFrame:
    """Return, by table, the keys of all rows that deleting the unlisted districts would remove."""
    tables = open_tables(spark, folder)
    plan = plan_deletion(
        tables, DISTRICTS, find_unlisted_districts(tables, tables["postcode_file"])
    )
    return union_with_label(plan.removed).select("table_name", "krs", "bev", "ref")


def delete_unless_referenced(spark: SparkSession, folder: str) -> DataFrame:
    """Try to delete every state and group, and return blocking and cascaded row counts for each.

    Districts block the deletion of their state, and reports block the deletion of their group.
    Deleting a group cascades to its population rows.
    """
    with create_shallow_clone(open_tables(spark, folder)).transaction() as changes:
        state_plan = delete(changes, STATES, changes["land"])
        group_plan = delete(changes, GROUPS, changes["bev_gruppe"])
    cascaded_df = group_plan.removed["bevoelkerung"].groupBy("bev").count()
    results = {
        STATES.name: state_plan.requests.withColumnRenamed("land", "code"),
        GROUPS.name: group_plan.requests.join(
            cascaded_df, "bev", "left"
        ).withColumnRenamed("bev", "code"),
    }
    return union_with_label(results).select(
        "table_name",
        "code",
        "blocking_rows",
        (col("blocking_rows") == 0).alias("deleted"),
        coalesce_zero("count").alias("cascaded_rows"),
    )
