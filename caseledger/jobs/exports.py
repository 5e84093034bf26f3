"""Export reports, user SQL query results and feed archives."""

from __future__ import annotations

from contextlib import suppress

from pyspark.errors import SparkRuntimeException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, lit, raise_error, when

from caseledger.functions.arithmetic import sum_columns
from caseledger.operators.changes import union_with_label
from caseledger.operators.skew import aggregate_by, with_group_aggregates
from caseledger.plans.reports import FIRST_WEEK_OF_APRIL, ReportRequest, case_report
from caseledger.schema import MEASURE_FIELDS
from caseledger.sources.catalog import run_query
from caseledger.sources.csv_files import (
    DEFAULT_CSV_FORMAT,
    CsvFormat,
    export_csv,
    columns_by_name,
    read_csv,
    read_export,
    rename_first_column,
    write_csv,
)
from caseledger.sources.database import Transaction, open_tables, create_shallow_clone
from caseledger.sources.scratch import materialize, new_scratch_path

DISTINCT_LINES_TABLE = "distinct_feed_lines"

# Pre-aggregate by district so that the largest district does not skew the subsequent join.
LARGE_REPORTS = """
WITH large AS (
    SELECT krs, bev, count(*) AS reports,
           sum(coalesce(fall.anzahl, 0)) AS faelle,
           sum(coalesce(todesfall.anzahl, 0)) AS todesfaelle,
           max(coalesce(fall.anzahl, 0)) AS largest
    FROM meldung LEFT JOIN fall USING (ref) LEFT JOIN todesfall USING (ref)
    WHERE coalesce(fall.anzahl, 0) >= :min_cases AND bev IS NOT NULL
    GROUP BY krs, bev)
SELECT land, bev, sum(reports) AS reports, count(*) AS districts, sum(faelle) AS faelle,
       sum(todesfaelle) AS todesfaelle, max(largest) AS largest
FROM large JOIN kreis USING (krs) JOIN land USING (land)
GROUP BY land, bev
"""

_ARCHIVED_FIELDS = (
    "line_no",
    "objectid",
    "idlandkreis",
    "landkreis",
    "geschlecht",
    "altersgruppe",
    "meldedatum",
    *MEASURE_FIELDS.values(),
    "hinweis",
)


def export_and_read_back(df: DataFrame, target: str | None = None) -> DataFrame:
    """Export ``df`` as CSV to ``target`` (a scratch folder by default) and read it back."""
    target = target or new_scratch_path(df.sparkSession, "export")
    export_csv(df, target)
    return read_export(df.sparkSession, target)


def report_cohort_csv_export(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    request: ReportRequest = FIRST_WEEK_OF_APRIL,
) -> DataFrame:
    """Export a report, by default the state totals for ages 15 to 79 in early April 2020."""
    report = case_report(open_tables(spark, folder), request)
    sort_columns = [name for name in ("land", "krs", "datum") if name in report.columns]
    return export_and_read_back(report, target).orderBy(*sort_columns)


def export_districts(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Export the districts with their states, as a lookup table for exported reports."""
    tables = open_tables(spark, folder)
    return export_and_read_back(
        tables["kreis"].join(tables["land"], "land", "left").orderBy("krs"), target
    )


def large_reports(spark: SparkSession, folder: str, min_cases: int = 10) -> DataFrame:
    """Aggregate reports with at least ``min_cases`` by state and group, via the user SQL API."""
    return run_query(
        open_tables(spark, folder), LARGE_REPORTS, {"min_cases": min_cases}
    )


def user_sql_export(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Export the result of a user SQL query, using the large reports query as the example."""
    return export_and_read_back(large_reports(spark, folder), target)


def export_at_fixed_path(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Test failure recovery: summarize the CSV output per district after each of three exports.

    The first writes daily cases, the second writes daily deaths with an injected failure, and the
    third retries the second successfully. The output is read with a plain CSV reader.
    """
    tables, target = open_tables(spark, folder), target or new_scratch_path(
        spark, "export"
    )

    def aggregate_daily(table_name: str) -> DataFrame:
        reports = (
            tables["meldung"]
            .dropna(subset=["krs", "datum"])
            .join(tables[table_name], "ref")
        )
        return reports.groupBy("krs", "datum").agg(*sum_columns("anzahl"))

    def summarize_export() -> DataFrame:
        df = spark.read.csv(
            str(target), deaths.schema, header=True, recursiveFileLookup=True
        )
        aggregates = (
            count("*").alias("row_count"),
            *sum_columns("anzahl"),
            F.max("datum").alias("last_day"),
        )
        return materialize(df.groupBy("krs").agg(*aggregates))

    deaths = aggregate_daily("todesfall")
    export_csv(aggregate_daily("fall"), target)
    after_first = summarize_export()
    with suppress(SparkRuntimeException):
        failing_df = spark.range(1).select(
            raise_error("The drill stops this export.").alias("krs")
        )
        export_csv(deaths.unionByName(failing_df, allowMissingColumns=True), target)
    after_failure = summarize_export()
    export_csv(deaths, target)
    return union_with_label(
        {"first": after_first, "failed": after_failure, "replaced": summarize_export()},
        "phase",
    )


def archive_feed(
    feed: DataFrame, target: str, csv_format: CsvFormat = DEFAULT_CSV_FORMAT
) -> None:
    """Write the raw feed to a new folder of CSV files, with the id first and ``line_no`` last."""
    other_columns = feed.drop("fid", "line_no").columns
    write_csv(feed.select("fid", *other_columns, "line_no"), target, csv_format)


def read_feed_archive(
    spark: SparkSession, path: str, csv_format: CsvFormat = DEFAULT_CSV_FORMAT
) -> DataFrame:
    """Read an archived feed as strings, with column one as ``objectid`` and nulls as ``''``."""
    lines = rename_first_column(read_csv(spark, path, csv_format), "objectid")
    selected_df = lines.select(columns_by_name(lines, _ARCHIVED_FIELDS))
    return selected_df.withColumn("line_no", col("line_no").cast("bigint")).fillna("")


def feed_csv_round_trip(
    spark: SparkSession, folder: str, separator: str = ",", encoding: str = "UTF-8"
) -> DataFrame:
    """Archive the folder's feed and read it back, to show that the round trip corrupts no field."""
    archive_path = new_scratch_path(spark, "archive")
    csv_format = CsvFormat(separator, encoding)
    archive_feed(open_tables(spark, folder)["case_feed"], archive_path, csv_format)
    return read_feed_archive(spark, archive_path, csv_format)


def store_distinct_lines(changes: Transaction, feed: DataFrame) -> DataFrame:
    """Deduplicate into ``distinct_feed_lines``, keeping first lines and counting ``copies``."""
    dedup_columns = feed.drop("line_no").columns
    aggregates = F.min("line_no").alias("line_no"), count("*").alias("copies")
    distinct_df = aggregate_by(feed, dedup_columns, *aggregates).select(
        "line_no", *dedup_columns, "copies"
    )
    return changes.replace(DISTINCT_LINES_TABLE, distinct_df)


def feed_distinct_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate the feed's lines and count the remaining ``versions`` of each raw id."""
    tables = open_tables(spark, folder)
    with create_shallow_clone(tables, names=[]).transaction() as changes:
        distinct_df = store_distinct_lines(changes, tables["case_feed"])
    counted_df = with_group_aggregates(
        distinct_df, ["fid"], "line_no", versions=(F.sum, lit(1))
    )
    versions = when(isnull("fid"), 1).otherwise(col("versions")).alias("versions")
    return counted_df.select("line_no", "fid", "copies", versions)
