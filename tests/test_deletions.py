from datetime import date

from caseledger import Database, open_tables
from caseledger.jobs import deletions, deletions_sql
from caseledger.jobs.routines import install
from caseledger.schema import DISTRICTS, GROUPS
from tests import made_up
from tests.support import (
    assert_matches_sql,
    parametrize_queries,
    collect_sorted,
    write_tables,
)

QUERY_TO_SQL = {
    deletions.cascade_delete_districts: deletions_sql.DISTRICT_DELETION_SUMMARY,
    deletions.preview_district_deletion: deletions_sql.DELETED_WITH_DISTRICTS,
    deletions.delete_unless_referenced: deletions_sql.UNREFERENCED_DELETIONS,
}


@parametrize_queries(QUERY_TO_SQL)
def test_matches_sql(compare, query, sql):
    compare(query, sql)


@parametrize_queries(QUERY_TO_SQL)
def test_matches_sql_without_broadcasts(spread_out, awkward, query, sql):
    assert_matches_sql(query(spread_out, awkward), sql, awkward)


def test_district_delete_cascades_to_links_and_hospitals_but_not_postcodes(
    spark, tmp_path
):
    raw_tables = open_tables(
        spark, write_tables(tmp_path / "raw", **made_up.make_small_deliveries())
    )
    database = Database(spark, tmp_path / "database")
    install(database, raw_tables.__getitem__)
    with database.transaction() as txn:
        deletions.delete(txn, DISTRICTS, txn["kreis"].filter("krs = 1001"))

    tables = database.snapshot()
    assert collect_sorted(tables["kreis_2_gebiet"]) == [(1002, 24103), (11000, 10115)]
    assert collect_sorted(tables["fall"]) == [(3, 4), (4, 1)]
    assert (tables["krankenhaeuser"].count(), tables["gebiet"].count()) == (0, 3)


def test_delete_blocked_by_foreign_key_commits_no_version(spark, tmp_path):
    folder = write_tables(
        tmp_path,
        bev_gruppe=made_up.GROUPS,
        bevoelkerung=[(1, "m15_34", 10)],
        meldung=[(1, None, "m15_34", date(2020, 3, 1))],
    )
    database = Database(spark, folder)
    with database.transaction() as txn:
        deletion = deletions.delete(
            txn, GROUPS, txn["bev_gruppe"].filter("bev = 'm15_34'")
        )
    assert collect_sorted(deletion.requests) == [("m15_34", 1)]
    assert database.snapshot().version == 0
