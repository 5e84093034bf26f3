import pytest
from pyspark.errors import AnalysisException, ParseException

from caseledger import Database, open_tables
from caseledger.jobs import exports, exports_sql
from caseledger.operators import skew
from caseledger.plans import reports_sql
from caseledger.plans.report_steps_sql import TOTAL_RUNNING_CASES
from caseledger.sources.catalog import NotReadOnly, run_query
from tests.made_up import make_feed_line
from tests.support import (
    assert_matches_sql,
    parametrize_queries,
    collect_sorted,
    write_tables,
)


@parametrize_queries(
    {
        exports.export_districts: exports_sql.DISTRICT_LIST,
        exports.export_at_fixed_path: exports_sql.EXPORTS_AROUND_FAILURE,
        exports.large_reports: exports_sql.LARGE_REPORTS,
        exports.user_sql_export: exports_sql.LARGE_REPORTS,
        exports.feed_csv_round_trip: exports_sql.ARCHIVED_FEED,
        exports.feed_distinct_lines: exports_sql.DISTINCT_LINES,
    }
)
def test_matches_sql(spark, folder, query, sql):
    assert_matches_sql(query(spark, folder), sql, folder)


def test_exported_report_matches_sql_in_order(spark, folder):
    report = exports.report_cohort_csv_export(spark, folder)
    assert_matches_sql(report, reports_sql.STATE_COHORT_WEEK, folder, ordered=True)


def test_csv_round_trip_supports_custom_separator_and_encoding(spark, tmp_path):
    folder = write_tables(
        tmp_path, case_feed=[make_feed_line(1, " 01", note='Süd; "Öst"\r\n\\')]
    )
    archived_df = exports.feed_csv_round_trip(
        spark, folder, separator=";", encoding="ISO-8859-1"
    )
    assert_matches_sql(archived_df, exports_sql.ARCHIVED_FEED, folder)


def test_user_sql_can_build_dense_time_series(spark, awkward):
    sql = """
        SELECT datum, coalesce(sum(sum(anzahl)) OVER (ORDER BY datum), 0) AS faelle
        FROM meldung NATURAL JOIN fall RIGHT JOIN kalender USING (datum) GROUP BY datum"""
    assert_matches_sql(
        run_query(open_tables(spark, awkward), sql), TOTAL_RUNNING_CASES, awkward
    )


@pytest.fixture
def tables(spark, tmp_path):
    return open_tables(spark, write_tables(tmp_path / "tables", land=[("SH", "North")]))


def test_query_parameters_prevent_sql_injection(tables):
    sql = "WITH named AS (SELECT * FROM land) SELECT land FROM named WHERE land_name = :name;"
    assert collect_sorted(run_query(tables, sql, {"name": "North"})) == [("SH",)]
    assert collect_sorted(run_query(tables, sql, {"name": "x' OR 'a' = 'a"})) == []


@pytest.mark.parametrize(
    "statement",
    [
        "INSERT INTO land VALUES ('XX', 'New')",
        "INSERT INTO land VALUES ('XX', :name)",
        "/* SELECT */ INSERT OVERWRITE land SELECT 'XX', 'New'",
        "WITH new AS (SELECT 'XX', 'New') INSERT INTO land SELECT * FROM new",
        "FROM VALUES ('XX', 'New') INSERT INTO land SELECT *",
        "FROM land INSERT INTO land SELECT *",
        "FROM land AS old INSERT INTO land SELECT *",
        "EXECUTE IMMEDIATE 'INSERT INTO land SELECT * FROM land'",
        "BEGIN INSERT INTO land SELECT * FROM land; END",
        "DELETE FROM land",
        "DROP VIEW land",
        "CREATE TABLE copy AS SELECT * FROM land",
        "SET spark.sql.ansi.enabled = false",
        "SELECT TRANSFORM(land) USING 'cat' AS (x) FROM land",
        "SELECT * FROM land WHERE land IN (SELECT TRANSFORM(land) USING 'cat' AS (x) FROM land)",
        "SELECT reflect('java.lang.Math', 'abs', -1)",
        "WITH one AS (SELECT `Try_Reflect`('java.lang.Math', 'abs', -1)) SELECT * FROM one",
        "SELECT (SELECT IDENTIFIER('java_' || 'method')('java.lang.Math', 'abs', -1))",
    ],
)
def test_rejects_statements_that_are_not_read_only(tables, statement):
    with pytest.raises(NotReadOnly):
        run_query(tables, statement, {"name": "New"})
    assert collect_sorted(tables["land"]) == [("SH", "North")]


def test_invalid_query_propagates_spark_exception(tables):
    with pytest.raises(ParseException):
        run_query(tables, "SELEKT 1")
    with pytest.raises(AnalysisException, match="no_such_column"):
        run_query(tables, "SELECT no_such_column FROM land")


def test_deduplication_limits_distinct_lines_per_task(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(skew, "GROUPS_PER_TASK", 50)
    unique_lines = [make_feed_line(i, str(i)) for i in range(300)]
    duplicates = [
        make_feed_line(i, None, note=[None, ""][i % 2]) for i in range(300, 500)
    ]
    folder = write_tables(
        tmp_path, case_feed=[*unique_lines, *duplicates, make_feed_line(500, "0")]
    )
    with Database(spark, folder).transaction() as txn:
        distinct_df = exports.store_distinct_lines(txn, txn["case_feed"])
    expected = zip(
        [*unique_lines, *duplicates[:2]], [2, *[1] * 299, 100, 100], strict=True
    )
    assert collect_sorted(distinct_df) == [(*line, count) for line, count in expected]
    assert (
        max(
            size
            for _, size in distinct_df.groupBy("_metadata.file_path").count().collect()
        )
        <= 50
    )
