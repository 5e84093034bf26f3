"""Revisions between the stored snapshot and a new feed snapshot, and a nowcast based on them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    date_sub,
    explode,
    isnotnull,
    lit,
    map_from_entries,
    sequence,
    struct,
    when,
)

from caseledger.functions.arithmetic import coalesce_zero, safe_rate
from caseledger.plans.facts import CASE_MEASURES, get_dated_reports, with_counts
from caseledger.plans.feed import build_feed_reports
from caseledger.sources.database import Tables, open_tables


def _join_old_and_new_cases(tables: Tables, *keys: str) -> DataFrame:
    """Sum stored (``old``) and feed (``new``) cases by ``keys``; a side with no reports is null."""
    stored_df = with_counts(get_dated_reports(tables), tables, CASE_MEASURES)
    feed_df = build_feed_reports(tables["case_feed"], tables)
    return (
        stored_df.select(*keys, col("faelle").alias("old"))
        .unionByName(
            feed_df.select(*keys, col("faelle").alias("new")), allowMissingColumns=True
        )
        .groupBy(*keys)
        .agg(F.sum("old").alias("old"), F.sum("new").alias("new"))
    )


def snapshot_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the daily district case counts revised by the feed, up to the last stored date."""
    tables = open_tables(spark, folder)
    is_published = col("datum") <= tables["meldung"].agg(F.max("datum")).scalar()
    old_cases = coalesce_zero("old")
    new_cases = coalesce_zero("new")
    return (
        _join_old_and_new_cases(tables, "krs", "datum")
        .filter(isnotnull("krs") & is_published & (old_cases != new_cases))
        .select(
            "krs",
            "datum",
            old_cases.alias("old_faelle"),
            new_cases.alias("new_faelle"),
            (new_cases - old_cases).alias("revision"),
        )
    )


def nowcast_recent_days(spark: SparkSession, folder: str, days: int = 28) -> DataFrame:
    """Estimate case counts for the feed's last ``days`` days, adjusted for late-arriving reports.

    Each count is scaled by the revision factor (feed cases / stored cases) of the date at the
    same lag from the end of the stored snapshot.
    """
    daily_df = _join_old_and_new_cases(open_tables(spark, folder), "datum")
    series_df = daily_df.agg(
        map_from_entries(collect_list(struct("datum", struct("old", "new")))).alias(
            "sums"
        ),
        F.max(when(isnotnull("old"), col("datum"))).alias("last_old"),
        F.max(when(isnotnull("new"), col("datum"))).alias("last_new"),
    )

    def get_lagged_cases(last_date_col: str, snapshot: str) -> Column:
        return coalesce_zero(col("sums")[date_sub(last_date_col, "lag_days")][snapshot])

    factor = coalesce(safe_rate("now", "then"), lit(1.0))
    return (
        series_df.select(
            "*", explode(sequence(lit(0), lit(days - 1))).alias("lag_days")
        )
        .select(
            "lag_days",
            date_sub("last_new", "lag_days").alias("datum"),
            get_lagged_cases("last_new", "new").alias("faelle"),
            get_lagged_cases("last_old", "old").alias("then"),
            get_lagged_cases("last_old", "new").alias("now"),
        )
        .withColumns({"factor": factor, "nowcast": col("faelle") * factor})
        .drop("then", "now")
    )
