"""Append or merge a new delivery into existing tables and report the changes."""

from __future__ import annotations

import dataclasses

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnull, lit, when

from caseledger.operators.changes import compute_change_set, union_with_label
from caseledger.operators.constraints import validate_rows
from caseledger.plans.dimensions import unpivot_population
from caseledger.plans.facts import with_counts
from caseledger.plans.feed import split_into_fact_tables, build_feed_reports
from caseledger.schema import POPULATION, REPORTS
from caseledger.sources.database import (
    Tables,
    Transaction,
    open_tables,
    create_shallow_clone,
)
from caseledger.sources.scratch import materialize

REPORT_CHANGES_TABLE = "report_changes"
REJECTED_CELLS_TABLE = "rejected_population_cells"


def append_feed(changes: Transaction, feed: DataFrame) -> Tables:
    """Append feed rows with new ids to each fact table and return the appended rows by table.

    Each table is checked independently, so an existing report can gain a count it was missing.
    """
    incoming_facts = split_into_fact_tables(
        materialize(build_feed_reports(feed, changes))
    )
    new_rows = {
        name: df.join(changes[name], "ref", "left_anti")
        for name, df in incoming_facts.items()
    }
    return changes.append_all(new_rows)


def merge_feed(changes: Transaction, feed: DataFrame) -> DataFrame:
    """Insert, update and delete reports to match a full refresh, and return the change set.

    The change set is committed with the facts as ``report_changes``, so that a downstream replica
    can sync with ``apply_changes``. Existing counts that are non-positive or orphaned are dropped.
    If nothing differs, no fact table is written.
    """
    reports = materialize(build_feed_reports(feed, changes).sortWithinPartitions("ref"))
    existing_df = with_counts(changes["meldung"], changes)
    change_set = changes.replace(
        REPORT_CHANGES_TABLE, compute_change_set(existing_df, reports, REPORTS.key)
    )
    facts = split_into_fact_tables(reports)
    if change_set.isEmpty():
        # No rows are missing, so a table can only differ by extra rows; comparing counts is enough.
        facts = {
            name: df
            for name, df in facts.items()
            if df.count() != changes[name].count()
        }
    changes.replace_all(facts)
    return change_set


def merge_population(changes: Transaction, wide: DataFrame) -> DataFrame:
    """Upsert population counts, leaving all other rows unchanged.

    Returns every cell with its ``old_anzahl`` and ``change_kind``. An empty cell never overwrites
    a count; like other invalid cells, it is logged in ``rejected_population_cells``.
    """
    strict_schema = dataclasses.replace(POPULATION, required=("anzahl",))
    valid_df, rejected_df = validate_rows(
        unpivot_population(wide), strict_schema, changes
    )
    existing_df = changes[POPULATION.name].select(
        *POPULATION.key, col("anzahl").alias("old_anzahl"), lit(True).alias("stored")
    )
    merged_count = coalesce("anzahl", "old_anzahl")
    change_kind = (
        when(isnull("stored"), "insert")
        .when(merged_count.eqNullSafe(col("old_anzahl")), "keep")
        .otherwise("update")
    )
    merged_df = materialize(
        existing_df.join(valid_df, list(POPULATION.key), "full").select(
            *POPULATION.key,
            "old_anzahl",
            merged_count.alias("anzahl"),
            change_kind.alias("change_kind"),
        )
    )
    changes.replace_all(
        {
            POPULATION.name: merged_df.select(*POPULATION.columns),
            REJECTED_CELLS_TABLE: rejected_df,
        }
    )
    return merged_df


def append_feed_stored_wins(spark: SparkSession, folder: str) -> DataFrame:
    """Append the folder's feed and return the rows added to the four fact tables."""
    tables = open_tables(spark, folder)
    with create_shallow_clone(tables).transaction() as changes:
        return union_with_label(append_feed(changes, tables["case_feed"]))


def cases_after_append(spark: SparkSession, folder: str) -> DataFrame:
    """Append the folder's feed and return the full case table, including existing rows."""
    tables = open_tables(spark, folder)
    with create_shallow_clone(tables).transaction() as changes:
        append_feed(changes, tables["case_feed"])
    return changes["fall"]


def merge_snapshot_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the folder's feed and return the inserted, updated and deleted reports."""
    tables = open_tables(spark, folder)
    with create_shallow_clone(tables).transaction() as changes:
        return merge_feed(changes, tables["case_feed"])


def upsert_population(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the folder's population file and return every count before and after."""
    tables = open_tables(spark, folder)
    with create_shallow_clone(tables).transaction() as changes:
        return merge_population(changes, tables["population_wide"])
