"""Load hospital capacity data atomically per delivery."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnull

from caseledger.functions.arithmetic import coalesce_zero
from caseledger.operators.skew import join_dimension
from caseledger.plans.hospitals import validate_hospitals, summarize_delivery_validation
from caseledger.schema import HOSPITALS
from caseledger.sources.database import Transaction, open_tables, create_shallow_clone
from caseledger.sources.scratch import materialize

DELIVERY_STATUS_TABLE = "hospital_deliveries"


def add_hospitals(changes: Transaction, lines: DataFrame) -> DataFrame:
    """Load valid deliveries into ``krankenhaeuser`` and return each delivery's validation status.

    A valid delivery overwrites an earlier one with the same file name; an invalid one is skipped.
    The statuses are also written to ``hospital_deliveries``.
    """
    changes.create(HOSPITALS)
    validated_df = materialize(validate_hospitals(lines, changes["kreis"]))
    status_df = changes.replace(
        DELIVERY_STATUS_TABLE, summarize_delivery_validation(validated_df)
    )
    accepted_files = status_df.filter("accepted").select("file_name")

    retained_df = join_dimension(
        changes[HOSPITALS.name], accepted_files, ["file_name"], "left_anti", "krs"
    )
    new_df = join_dimension(
        validated_df.filter(isnull("reason")),
        accepted_files,
        ["file_name"],
        "left_semi",
        "line_no",
    )
    changes.replace(
        HOSPITALS.name, retained_df.unionByName(new_df.select(*HOSPITALS.columns))
    )
    return status_df


def load_hospitals(spark: SparkSession, folder: str) -> DataFrame:
    """Load the folder's deliveries and return the hospital table."""
    tables = open_tables(spark, folder)
    with create_shallow_clone(tables).transaction() as changes:
        add_hospitals(changes, tables["hospital_lines"])
    return changes[HOSPITALS.name]


def hospital_load_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Count the valid lines and stored rows per delivery; either all are stored or none."""
    tables = open_tables(spark, folder)
    with create_shallow_clone(tables).transaction() as changes:
        status_df = add_hospitals(changes, tables["hospital_lines"])
    loaded_counts = changes[HOSPITALS.name].groupBy("file_name").count()
    return status_df.join(loaded_counts, "file_name", "left").select(
        "file_name",
        "accepted",
        "good_lines",
        coalesce_zero("count").alias("stored_rows"),
    )
