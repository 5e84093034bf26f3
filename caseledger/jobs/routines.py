"""End-to-end pipelines from raw input to an exported report: initial load and daily update."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from caseledger.jobs.build import build
from caseledger.jobs.exports import export_and_read_back
from caseledger.jobs.hospitals import add_hospitals
from caseledger.jobs.refresh import refresh
from caseledger.plans.reports import Level, ReportRequest, case_report
from caseledger.sources.database import (
    Database,
    Transaction,
    open_tables,
    create_shallow_clone,
)

_COMPLETED_STEPS_TABLE = "installation_steps"


def install(
    database: Database, read_input: Callable[[str], DataFrame], strict: bool = True
) -> DataFrame:
    """Build the dimensions, load the feed and the hospitals, and return the state report.

    ``read_input`` returns a raw input by table name. Each step is committed together with a
    completion marker, so a rerun skips completed steps without reading their input.
    """

    def build_dimensions(changes: Transaction) -> None:
        inputs = (
            read_input("postcode_file"),
            read_input("population_wide"),
            read_input("bev_gruppe"),
        )
        build(changes, *inputs, log_rejects=True)

    steps = {
        "dimensions": build_dimensions,
        "facts": lambda changes: refresh(changes, read_input("case_feed"), strict),
        "hospitals": lambda changes: add_hospitals(
            changes, read_input("hospital_lines")
        ),
    }
    for name, step in steps.items():
        with database.transaction() as changes:
            completed_steps = changes.notes.get(_COMPLETED_STEPS_TABLE, [])
            if name not in completed_steps:
                step(changes)
                changes.notes[_COMPLETED_STEPS_TABLE] = [*completed_steps, name]
    return case_report(database.snapshot(), ReportRequest(Level.STATE))


def daily_update(database: Database, feed: DataFrame, strict: bool = True) -> DataFrame:
    """Refresh the fact tables and return the national report for the version just committed."""
    with database.transaction() as changes:
        refresh(changes, feed, strict)
    return case_report(database.snapshot(changes.version), ReportRequest(Level.NATION))


def raw_files_to_report(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Build a database from only the folder's raw files and export its state report."""
    raw_tables = open_tables(spark, folder)
    report = install(
        create_shallow_clone(raw_tables, names=[]), raw_tables.__getitem__, strict=False
    )
    return export_and_read_back(report, target).orderBy("land", "datum")


def refresh_then_report(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Load the folder's feed in non-strict mode and export the national running totals."""
    tables = open_tables(spark, folder)
    report = daily_update(
        create_shallow_clone(tables), tables["case_feed"], strict=False
    )
    return export_and_read_back(report, target).orderBy("datum")
