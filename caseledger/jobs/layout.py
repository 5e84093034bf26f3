"""Bucket the fact tables so that reports can join them without a shuffle."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from caseledger.plans.reports import Level, ReportRequest, case_report
from caseledger.schema import FACTS
from caseledger.session import run_concurrently
from caseledger.sources.database import Transaction, open_tables, create_shallow_clone


def bucket_facts(changes: Transaction, buckets: int) -> None:
    """Bucket the report and count tables identically by id; later refreshes keep this layout.

    Joining them is the largest shuffle in nearly every analysis. Bucketing incurs that cost once
    per load. Choose ``buckets`` so that each bucket of reports is a few hundred megabytes.
    """
    if buckets < 1:
        raise ValueError(f"There must be at least one bucket, not {buckets}.")
    rewrite_tasks = [
        partial(changes.bucket, table.name, "ref", buckets) for table in FACTS
    ]
    run_concurrently(changes.spark, rewrite_tasks)


def bucket_then_report(spark: SparkSession, folder: str) -> DataFrame:
    """Bucket the fact tables, one bucket per shuffle partition, and report district totals."""
    database = create_shallow_clone(open_tables(spark, folder))
    with database.transaction() as changes:
        bucket_facts(changes, int(spark.conf.get("spark.sql.shuffle.partitions")))
    return case_report(database.snapshot(), ReportRequest(Level.DISTRICT))
