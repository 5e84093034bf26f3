"""Streaming jobs for the case feed. Results are independent of order, batching and restarts."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, greatest, isnull, lit

from caseledger.functions.arithmetic import sum_columns
from caseledger.operators.calendar import truncate_to_month
from caseledger.plans.feed import (
    validate_lines_with_raw_fields,
    validate_lines,
    build_feed_reports,
    invalid_lines,
)
from caseledger.schema import MEASURES, REPORTS
from caseledger.sources.database import Tables, Transaction, open_tables
from caseledger.streaming.runner import (
    StreamJob,
    merge_batch_sums,
    cached,
    read_table_stream,
    run_in_scratch_database,
)

CLEAN_LINES = "clean_feed_lines"
QUARANTINE = "quarantined_feed_lines"


def ingest_lines(feed: DataFrame, tables: Tables) -> StreamJob:
    """Append valid lines, typed and with negative counts clamped to 0, and quarantine the rest.

    Quarantined lines keep their raw fields and rejection reason. Duplicate ids are allowed here.
    """
    clamped_measures = [greatest(name, lit(0)).alias(name) for name in MEASURES]

    def write_batch(txn: Transaction, batch_df: DataFrame) -> None:
        with cached(batch_df):
            valid_df = batch_df.filter(isnull("reason")).select(
                "line_no", *REPORTS.columns, *clamped_measures
            )
            txn.append_all({CLEAN_LINES: valid_df, QUARANTINE: invalid_lines(batch_df)})

    return StreamJob(
        CLEAN_LINES, validate_lines_with_raw_fields(feed, tables), write_batch
    )


def upsert_reports(feed: DataFrame, tables: Tables) -> StreamJob:
    """Upsert one report per id. As in a refresh, the lowest line number wins, even if late."""
    return StreamJob.upserting(
        "current_reports", build_feed_reports(feed, tables), REPORTS.key
    )


def count_district_days(feed: DataFrame, tables: Tables) -> StreamJob:
    """Maintain totals per district and day, counting redelivered lines only once.

    Spark's state store holds every distinct line. Each task deduplicates its Arrow batches before
    the shuffle, so that a heavily duplicated line does not cause skew.
    """
    table = "district_day_totals"
    key = ["krs", "datum"]

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grouped = pa.table(batch).group_by(batch.column_names, use_threads=False)
            yield from grouped.aggregate([]).to_batches()

    valid_df = (
        validate_lines(feed, tables)
        .filter(isnull("reason"))
        .select(*REPORTS.columns, *MEASURES)
    )
    clamped_measures = [greatest(name, lit(0)).alias(name) for name in MEASURES]
    deduplicated_df = (
        valid_df.mapInArrow(deduplicate_batches, valid_df.schema)
        .dropDuplicates()
        .select(*key, *clamped_measures)
    )

    def write_batch(txn: Transaction, batch_df: DataFrame) -> None:
        batch_totals_df = batch_df.groupBy(*key).agg(
            count("*").alias("line_count"), *sum_columns(*MEASURES)
        )
        merge_batch_sums(txn, table, batch_totals_df, key, truncate_to_month())

    return StreamJob(table, deduplicated_df, write_batch)


def stream_feed_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the feed in ``folder`` and return the clean lines."""
    tables = open_tables(spark, folder)
    return run_in_scratch_database(
        tables, ingest_lines(read_table_stream(tables, "case_feed"), tables)
    )


def stream_report_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the feed in ``folder`` and return the current reports."""
    tables = open_tables(spark, folder)
    return run_in_scratch_database(
        tables, upsert_reports(read_table_stream(tables, "case_feed"), tables)
    )


def stream_daily_district_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the feed in ``folder`` and return the totals per district and day."""
    tables = open_tables(spark, folder)
    return run_in_scratch_database(
        tables, count_district_days(read_table_stream(tables, "case_feed"), tables)
    )
