"""Incrementally maintained report tables, independent of arrival order, batching and restarts.

Each micro-batch is partially aggregated per task before the shuffle, then merged into the stored
sums of the affected months or districts. A late-arriving report simply updates an existing sum.
"""

from __future__ import annotations

import operator
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    date_add,
    explode,
    isnotnull,
    lit,
    max_by,
    min_by,
    pmod,
    shiftright,
    struct,
    try_divide,
    xxhash64,
)

from caseledger.functions.arithmetic import incidence, coalesce_zero, sum_columns
from caseledger.operators.calendar import DAYS_PER_WEEK, truncate_to_month
from caseledger.operators.changes import union_with_label
from caseledger.operators.series import assign_run_ids
from caseledger.operators.skew import join_dimension
from caseledger.plans.cohorts import AGED_80_PLUS
from caseledger.plans.facts import (
    get_measure_counts,
    get_district_states,
    filter_stored_districts,
    sum_by_state,
)
from caseledger.plans.shares import join_daily_totals, population_shares
from caseledger.sources.database import Tables, Transaction, open_tables
from caseledger.sources.scratch import materialize
from caseledger.streaming.runner import (
    BatchWriter,
    StreamJob,
    merge_batch_sums,
    cached,
    read_table_stream,
    run_in_scratch_database,
)

_ID_RANGES = 32
_DISTRICT_PARTITIONS = 16


def _build_case_stream_job(
    table: str, reports: DataFrame, tables: Tables, writer: BatchWriter
) -> StreamJob:
    """Build a job that joins each batch of dated reports with its ``faelle`` and writes the result.

    The batch's id ranges are pushed down to the case table scan, which skips files and pages
    outside them. A semi join then keeps only the counts that belong to the batch.
    """

    def write_with_cases(txn: Transaction, batch: DataFrame) -> None:
        with cached(batch):
            min_ref, max_ref = batch.agg(
                coalesce_zero(F.min("ref")), coalesce_zero(F.max("ref"))
            ).first()
            id_bucket = shiftright(
                "ref", ((max_ref - min_ref) // _ID_RANGES).bit_length()
            )
            id_ranges = (
                batch.groupBy(id_bucket).agg(F.min("ref"), F.max("ref")).collect()
            )
            range_filters = [
                col("ref").between(low, high) for _, low, high in id_ranges
            ]
            counts = get_measure_counts(tables, "faelle").filter(
                reduce(operator.or_, range_filters, lit(False))
            )
            cases = batch.join(counts.join(batch, "ref", "left_semi"), "ref", "left")
            writer(txn, cases.withColumn("faelle", coalesce_zero("faelle")))

    return StreamJob(table, reports.filter(isnotnull("datum")), write_with_cases)


def _build_daily_sums_writer(
    table: str, group_col: str, key_col: str, derive: Callable[[DataFrame], DataFrame]
) -> BatchWriter:
    """Build a writer that maintains daily sums and a table derived from them.

    ``reports`` and ``faelle`` are summed per ``group_col`` and day. When a sum changes, all derived
    rows with the same ``key_col`` value are recomputed and replace the stored ones.
    """
    daily_table = f"{table}_daily_sums"
    daily_key = [group_col, "datum"]
    partition = (
        truncate_to_month()
        if key_col == "datum"
        else pmod(xxhash64(key_col), lit(_DISTRICT_PARTITIONS))
    )

    def write_batch(txn: Transaction, cases: DataFrame) -> None:
        batch_sums = cases.groupBy(*daily_key).agg(
            count("*").alias("reports"), *sum_columns("faelle")
        )
        affected_keys = (
            merge_batch_sums(txn, daily_table, batch_sums, daily_key, partition)
            .select(key_col)
            .distinct()
        )
        daily_sums = txn.in_partitions(daily_table, affected_keys.select(partition))
        txn.upsert(
            table,
            derive(daily_sums.join(affected_keys, key_col, "left_semi")),
            [key_col],
            partition,
        )

    return write_batch


def track_state_incidence(reports: DataFrame, tables: Tables) -> StreamJob:
    """Maintain each state's incidence per seven-day window that has a report, keyed by end date."""
    table = "state_incidence_7d"
    key_cols = ["land", "datum"]
    populations = materialize(
        sum_by_state(tables["bevoelkerung"], tables, [], ["anzahl"])
    )

    def write_batch(txn: Transaction, cases: DataFrame) -> None:
        batch_sums = (
            join_dimension(cases, get_district_states(tables), ["krs"], "inner", "ref")
            .withColumn("ahead", explode(lit(list(range(DAYS_PER_WEEK)))))
            .groupBy("land", date_add("datum", "ahead").alias("datum"))
            .agg(F.sum("faelle").alias("faelle_7d"))
        )
        updated_sums = merge_batch_sums(
            txn, f"{table}_sums", batch_sums, key_cols, truncate_to_month()
        )
        incidence_df = updated_sums.join(populations, "land", "left").select(
            *key_cols, "faelle_7d", incidence("faelle_7d", "anzahl").alias("incidence")
        )
        txn.upsert(table, incidence_df, key_cols, truncate_to_month())

    return _build_case_stream_job(table, reports, tables, write_batch)


def track_daily_shares(reports: DataFrame, tables: Tables) -> StreamJob:
    """Maintain each group's share of every reported day's cases, adding 1 to the denominator."""
    groups = materialize(population_shares(tables)).agg(collect_list("bev")).scalar()

    def compute_shares(daily_sums: DataFrame) -> DataFrame:
        grid = (
            daily_sums.select("datum")
            .distinct()
            .select("datum", explode(groups).alias("bev"))
        )
        share = try_divide("faelle", col("all_faelle") + 1).alias("caseshare")
        return join_daily_totals(daily_sums, grid).select(
            "datum", "bev", "faelle", share
        )

    table = "daily_shares"
    return _build_case_stream_job(
        table,
        reports,
        tables,
        _build_daily_sums_writer(table, "bev", "datum", compute_shares),
    )


def track_district_status(reports: DataFrame, tables: Tables) -> StreamJob:
    """Maintain each district's running totals, latest reported day and peak day."""

    def compute_status(daily_sums: DataFrame) -> DataFrame:
        return (
            filter_stored_districts(daily_sums, tables)
            .groupBy("krs")
            .agg(
                *sum_columns("reports", "faelle"),
                F.max("datum").alias("last_day"),
                max_by("faelle", "datum").alias("last_day_faelle"),
                min_by("datum", struct(-col("faelle"), "datum")).alias("peak_day"),
                F.max("faelle").alias("peak_faelle"),
            )
        )

    table = "district_status"
    return _build_case_stream_job(
        table,
        reports,
        tables,
        _build_daily_sums_writer(table, "krs", "krs", compute_status),
    )


def track_elderly_outbreaks(
    reports: DataFrame, tables: Tables, max_gap: int = 14
) -> StreamJob:
    """Maintain each district's outbreaks among people aged 80 and over, including ongoing ones.

    Cases at most ``max_gap`` days apart belong to the same outbreak, so a late-arriving report can
    merge two outbreaks.
    """

    def compute_outbreaks(daily_sums: DataFrame) -> DataFrame:
        return (
            assign_run_ids(
                filter_stored_districts(daily_sums, tables),
                ["krs"],
                "datum",
                "datum",
                max_gap,
            )
            .groupBy("krs", "run")
            .agg(
                F.min("datum").alias("first_day"),
                F.max("datum").alias("last_day"),
                *sum_columns("reports", "faelle"),
            )
            .drop("run")
        )

    def write_batch(txn: Transaction, cases: DataFrame) -> None:
        _build_daily_sums_writer(table, "krs", "krs", compute_outbreaks)(
            txn, cases.filter("faelle > 0")
        )

    table = "elderly_outbreaks"
    return _build_case_stream_job(
        table, AGED_80_PLUS.members(reports, tables), tables, write_batch
    )


def match_fatal_reports(
    reports: DataFrame, cases: DataFrame, deaths: DataFrame
) -> StreamJob:
    """Upsert a report once it, its case count and its death count have all arrived, in any order.

    Ids are unique in each stream, so a union grouped by id joins the three with one shuffle and one
    state entry per id. Chained stream-stream joins would keep every row of every side in state.
    """
    streams = {
        "report": reports.select("ref", struct("krs", "bev", "datum").alias("report")),
        "faelle": cases.select("ref", coalesce_zero("anzahl").alias("faelle")),
        "todesfaelle": deaths.select(
            "ref", coalesce_zero("anzahl").alias("todesfaelle")
        ),
    }
    matches = (
        union_with_label(streams)
        .groupBy("ref")
        .agg(*[F.max(name).alias(name) for name in streams])
        .dropna()
        .select("ref", "report.*", "faelle", "todesfaelle")
    )
    return StreamJob.upserting("fatal_reports", matches, ["ref"])


def stream_incidence_7d_state(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the folder's reports and return the seven-day incidence per state."""
    tables = open_tables(spark, folder)
    return run_in_scratch_database(
        tables, track_state_incidence(read_table_stream(tables, "meldung"), tables)
    )


def stream_daily_shares(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the folder's reports and return the daily case shares per population group."""
    tables = open_tables(spark, folder)
    return run_in_scratch_database(
        tables, track_daily_shares(read_table_stream(tables, "meldung"), tables)
    )


def stream_district_status(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the folder's reports and return the status of each district."""
    tables = open_tables(spark, folder)
    return run_in_scratch_database(
        tables, track_district_status(read_table_stream(tables, "meldung"), tables)
    )


def stream_elderly_outbreaks(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the folder's reports and return the outbreaks among people aged 80 and over."""
    tables = open_tables(spark, folder)
    return run_in_scratch_database(
        tables, track_elderly_outbreaks(read_table_stream(tables, "meldung"), tables)
    )


def stream_fatal_report_join(spark: SparkSession, folder: str) -> DataFrame:
    """Join the report, case and death streams and return the reports with deaths."""
    tables = open_tables(spark, folder)
    streams = [
        read_table_stream(tables, name) for name in ("meldung", "fall", "todesfall")
    ]
    return run_in_scratch_database(tables, match_fatal_reports(*streams))
