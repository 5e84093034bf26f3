"""Overwrite the four fact tables with the latest full snapshot of the case feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from caseledger.operators.changes import union_with_label
from caseledger.plans.facts import with_counts
from caseledger.plans.feed import (
    MALFORMED,
    validate_lines,
    split_into_fact_tables,
    build_feed_reports,
    rejected_lines,
    resolve_reports,
)
from caseledger.schema import FACTS
from caseledger.session import run_concurrently
from caseledger.sources.database import (
    Transaction,
    open_tables,
    row_counts,
    create_shallow_clone,
)
from caseledger.sources.scratch import materialize

REJECTED_LINES_TABLE = "rejected_feed_lines"

_FACT_TABLE_NAMES = [table.name for table in FACTS]


class MalformedFeed(ValueError):
    """Raised when a strict refresh cannot parse a date, district id or count."""

    def __init__(self, malformed_lines: int, first_line_no: int):
        super().__init__(
            f"The feed has {malformed_lines} malformed line(s); the first is line {first_line_no}."
        )
        self.malformed_lines = malformed_lines
        self.first_line_no = first_line_no


def refresh(changes: Transaction, feed: DataFrame, strict: bool = True) -> None:
    """Overwrite the fact tables from the feed and log rejected lines in ``rejected_feed_lines``.

    If ``strict``, a malformed line raises ``MalformedFeed`` before any table is written, as it
    suggests a corrupt file. Invalid or duplicate ids and unknown districts or groups never raise.
    """
    lines = validate_lines(feed, changes)
    if strict:
        malformed_line_no = when(col("reason") == MALFORMED, col("line_no")).alias("at")
        malformed_count, first_line_no = (
            lines.select(malformed_line_no).agg(count("at"), F.min("at")).first()
        )
        if malformed_count:
            raise MalformedFeed(malformed_count, first_line_no)
    # Sort by id to enable data skipping when looking up specific reports.
    reports = materialize(resolve_reports(lines, changes).sortWithinPartitions("ref"))
    run_concurrently(
        changes.spark,
        [
            lambda: changes.replace_all(split_into_fact_tables(reports)),
            lambda: changes.replace(
                REJECTED_LINES_TABLE, rejected_lines(feed, reports, changes)
            ),
        ],
    )


def refresh_case_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Run a non-strict refresh and return every committed report with its counts."""
    tables = open_tables(spark, folder)
    database = create_shallow_clone(tables)
    with database.transaction() as changes:
        refresh(changes, tables["case_feed"], strict=False)
    snapshot = database.snapshot()
    return with_counts(snapshot["meldung"], snapshot)


def refresh_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count each fact table's rows before and after a non-strict refresh, plus rejected lines."""
    tables = open_tables(spark, folder)
    database = create_shallow_clone(tables)
    with database.transaction() as changes:
        refresh(changes, tables["case_feed"], strict=False)
    counts_after = row_counts(
        database.snapshot(), [*_FACT_TABLE_NAMES, REJECTED_LINES_TABLE]
    )
    return union_with_label(
        {"before": row_counts(tables, _FACT_TABLE_NAMES), "after": counts_after},
        "phase",
    )


def refresh_strict_or_abort(spark: SparkSession, folder: str) -> DataFrame:
    """Run a strict refresh; return per table the outcome and the count of old rows still visible."""
    tables = open_tables(spark, folder)
    database = create_shallow_clone(tables)
    malformed_lines, first_line_no = 0, None
    try:
        with database.transaction() as changes:
            refresh(changes, tables["case_feed"])
    except MalformedFeed as error:
        malformed_lines, first_line_no = error.malformed_lines, error.first_line_no

    snapshot = database.snapshot()
    unchanged_tables = [
        name for name in _FACT_TABLE_NAMES if snapshot.files[name] == tables.files[name]
    ]
    old_row_count = when(
        col("table_name").isin(unchanged_tables), col("row_count")
    ).otherwise(0)
    return row_counts(snapshot, _FACT_TABLE_NAMES).select(
        "table_name",
        lit("aborted" if malformed_lines else "published").alias("outcome"),
        lit(malformed_lines).cast("bigint").alias("malformed_lines"),
        lit(first_line_no).cast("bigint").alias("first_malformed"),
        old_row_count.alias("old_rows_kept"),
    )


def refresh_reject_log(spark: SparkSession, folder: str) -> DataFrame:
    """Write only the reject log of a refresh and return each rejected line's id and reason."""
    tables = open_tables(spark, folder)
    feed = tables["case_feed"]
    with create_shallow_clone(tables).transaction() as changes:
        reports = resolve_reports(validate_lines(feed, changes), changes)
        reject_log = changes.replace(
            REJECTED_LINES_TABLE, rejected_lines(feed, reports, changes)
        )
    return reject_log.select("line_no", "fid", "reason", "kept_line_no")


def refresh_restart_after_stop(spark: SparkSession, folder: str) -> DataFrame:
    """Test failure recovery: count visible rows after an interrupted refresh and after its retry.

    The first attempt writes two of the four tables and never commits.
    """
    tables = open_tables(spark, folder)
    feed = tables["case_feed"]
    database = create_shallow_clone(tables)

    uncommitted_changes = database.begin()
    facts = split_into_fact_tables(
        materialize(build_feed_reports(feed, uncommitted_changes))
    )
    uncommitted_changes.replace_all(
        {name: facts[name] for name in _FACT_TABLE_NAMES[:2]}
    )
    counts_after_stop = row_counts(database.snapshot(), _FACT_TABLE_NAMES)

    with database.transaction() as changes:
        refresh(changes, feed, strict=False)
    counts_after_restart = row_counts(database.snapshot(), _FACT_TABLE_NAMES)
    return union_with_label(
        {"stopped": counts_after_stop, "restarted": counts_after_restart}, "phase"
    )


def free_replaced_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh a copy of the facts twice, vacuum old snapshots and count the rows left on disk."""
    tables = open_tables(spark, folder)
    database = create_shallow_clone(tables)
    with database.transaction() as changes:
        changes.replace_all({name: tables[name] for name in _FACT_TABLE_NAMES})
    for _ in range(2):
        with database.transaction() as changes:
            refresh(changes, tables["case_feed"], strict=False)
    database.free_replaced()

    def read_all_files(name: str) -> DataFrame:
        return spark.read.parquet(f"{database.root}/{name}", recursiveFileLookup=True)

    on_disk = {name: read_all_files(name) for name in _FACT_TABLE_NAMES}
    table_sets = {
        "old_rows": tables,
        "live_rows": database.snapshot(),
        "rows_on_disk": on_disk,
    }
    counts = union_with_label(
        {
            label: row_counts(dfs, _FACT_TABLE_NAMES)
            for label, dfs in table_sets.items()
        },
        "state",
    )
    return (
        counts.groupBy("table_name").pivot("state", list(table_sets)).sum("row_count")
    )
