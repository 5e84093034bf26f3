"""Track district names and states as a type 2 slowly changing dimension (SCD)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    equal_null,
    greatest,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from caseledger.jobs.build import REJECTED_ROWS_TABLE
from caseledger.jobs.deletions import find_unlisted_districts
from caseledger.operators.constraints import validate_rows
from caseledger.plans.dimensions import extract_geography_rows
from caseledger.schema import DISTRICTS
from caseledger.sources.database import Transaction, open_tables, create_shallow_clone
from caseledger.sources.scratch import materialize

HISTORY_TABLE = "district_history"


def update_districts(changes: Transaction, postcodes: DataFrame) -> DataFrame:
    """Upsert ``kreis`` from a postcode file and return the updated ``district_history``.

    A version is valid from edition ``valid_from`` (inclusive) to ``valid_to`` (exclusive). Rows
    stored before the first update are edition 1. A version is closed when its district is 'moved'
    to another state, 'renamed', or 'dissolved' (missing from the file). Dissolved districts stay in
    ``kreis`` so that their reports remain queryable. Reapplying the same file adds no versions.
    """
    valid_df, rejected_df = validate_rows(
        extract_geography_rows(postcodes)[DISTRICTS.name], DISTRICTS, changes
    )
    valid_df = materialize(valid_df)
    existing_df = changes[DISTRICTS.name]
    history = (
        changes[HISTORY_TABLE]
        if HISTORY_TABLE in changes
        else _build_open_versions(existing_df, 1)
    )
    latest_edition = (
        history.agg(F.max(greatest("valid_from", "valid_to"))).first()[0] or 1
    )
    history = history.unionByName(
        _build_open_versions(
            existing_df.join(history, "krs", "left_anti"), latest_edition
        )
    )

    new_values = struct("land", "kreis_name").alias("new")
    dissolved_df = find_unlisted_districts(changes, postcodes).select(
        "krs", lit(True).alias("dissolved")
    )
    end_reason = (
        when(col("dissolved"), "dissolved")
        .when(isnull("new"), None)
        .when(~equal_null("land", "new.land"), "moved")
        .when(~equal_null("kreis_name", "new.kreis_name"), "renamed")
    )
    compared_df = (
        history.filter(isnull("valid_to"))
        .join(valid_df.select("krs", new_values), "krs", "left")
        .join(dissolved_df, "krs", "left")
        .withColumns(
            {
                "end_reason": end_reason,
                "valid_to": when(end_reason.isNotNull(), latest_edition + 1),
            }
        )
        .select(history.columns)
    )
    new_or_changed_df = valid_df.join(
        compared_df.filter(isnull("valid_to")), "krs", "left_anti"
    )
    closed_df = history.filter(isnotnull("valid_to"))
    versions = closed_df.union(compared_df).union(
        _build_open_versions(new_or_changed_df, latest_edition + 1)
    )
    current_df = existing_df.join(valid_df, "krs", "left_anti").unionByName(valid_df)
    changes.replace_all(
        {
            HISTORY_TABLE: versions,
            DISTRICTS.name: current_df,
            REJECTED_ROWS_TABLE: rejected_df,
        }
    )
    return changes[HISTORY_TABLE]


def _build_open_versions(districts: DataFrame, edition: int) -> DataFrame:
    return districts.select(
        "krs",
        lit(edition).alias("valid_from"),
        lit(None).cast("int").alias("valid_to"),
        "land",
        "kreis_name",
        lit(None).cast("string").alias("end_reason"),
    )


def district_history(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the folder's postcode file and return every version of every district."""
    tables = open_tables(spark, folder)
    with create_shallow_clone(tables).transaction() as changes:
        return update_districts(changes, tables["postcode_file"])
