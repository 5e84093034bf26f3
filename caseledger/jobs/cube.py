"""Publish daily totals per district and group, partitioned by month."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, last_day

from caseledger.functions.arithmetic import sum_columns
from caseledger.operators.calendar import date_literal, truncate_to_month
from caseledger.plans.facts import with_counts
from caseledger.schema import MEASURES
from caseledger.sources.database import Transaction, open_tables, create_shallow_clone

CUBE_TABLE = "daily_cube"

_CUBE_KEYS = ("krs", "bev", "datum")


def publish_cube(changes: Transaction, month: date | None = None) -> None:
    """Overwrite all of ``daily_cube``, or only the partition for the given date's month.

    Reports with a null district, group or date are dropped, and gaps are not filled.
    """
    reports_df = changes["meldung"].dropna(subset=_CUBE_KEYS)
    months = None
    if month is not None:
        months = [month.replace(day=1)]
        month_start = date_literal(months[0])
        reports_df = reports_df.filter(
            col("datum").between(month_start, last_day(month_start))
        )
    cube_df = (
        with_counts(reports_df, changes)
        .groupBy(*_CUBE_KEYS)
        .agg(count("*").alias("reports"), *sum_columns(*MEASURES))
        .select("*", truncate_to_month())
    )
    # Rebalance to write evenly sized files per month and split skewed months across tasks.
    changes.replace_partitions(
        CUBE_TABLE, cube_df.hint("rebalance", "month_start"), "month_start", months
    )


def publish_daily_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Publish all months, overwrite the latest partition, and return the committed table."""
    database = create_shallow_clone(open_tables(spark, folder))
    with database.transaction() as changes:
        publish_cube(changes)
    (latest_month,) = database.snapshot()[CUBE_TABLE].agg(F.max("month_start")).first()
    with database.transaction() as changes:
        publish_cube(changes, latest_month)
    return database.snapshot()[CUBE_TABLE].select(
        *_CUBE_KEYS, "month_start", "reports", *MEASURES
    )
