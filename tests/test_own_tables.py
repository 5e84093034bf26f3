import dataclasses
from datetime import date

import pytest

from caseledger import Database, ForeignKey, Table
from caseledger.jobs import own_tables, own_tables_sql
from caseledger.jobs.build import REJECTED_ROWS_TABLE
from caseledger.jobs.deletions import delete
from caseledger.plans.audits import audit_stored_references
from caseledger.schema import DISTRICTS
from caseledger.sources.catalog import run_query
from tests import made_up
from tests.support import collect_sorted, write_tables

VISITS = Table(
    "visits",
    {"visit": "bigint", "krs": "bigint", "ref": "bigint", "day": "date"},
    key=("visit",),
    foreign_keys=(ForeignKey("krs", "kreis", True), ForeignKey("ref", "meldung", True)),
)


@pytest.fixture
def database(spark, tmp_path):
    facts = made_up.make_fact_tables([(1, None, None, 1), (2, None, None, 1)])
    return Database(
        spark, write_tables(tmp_path, kreis=[(1, None, "A"), (2, None, "B")], **facts)
    )


def load_rows(database, table, *raw_rows):
    ddl = "line_no bigint, visit string, krs string, ref string, day string"
    raw_df = database.spark.createDataFrame(
        [(i, *row) for i, row in enumerate(raw_rows)], ddl
    )
    with database.transaction() as txn:
        own_tables.load_table(txn, table, raw_df)


def test_places_match_sql(compare):
    compare(own_tables.add_own_table, own_tables_sql.PLACES_AROUND_DELETION)


def test_custom_table_can_be_queried_and_audited_after_reopening(spark, database):
    raw_rows = (
        ("1", "1", None, "2020-03-01"),
        ("2", "7", None, None),
        ("3", "1", None, "soon"),
    )
    load_rows(database, VISITS, *raw_rows, ("01", "2", None, None))
    with Database(spark, database.root).transaction() as txn:
        assert txn.declared["visits"] == VISITS
        assert collect_sorted(run_query(txn, "SELECT * FROM visits")) == [
            (1, 1, None, date(2020, 3, 1))
        ]
        reasons = [row[2] for row in collect_sorted(txn[REJECTED_ROWS_TABLE])]
        assert reasons == ["unknown_krs", "invalid_day", "duplicate_key"]
        txn.append("visits", spark.sql("SELECT 9, 77, NULL, NULL"))
    assert collect_sorted(audit_stored_references(spark, database.root)) == [
        ("visits", "krs", "77", 1)
    ]


def test_delete_cascades_through_either_foreign_key(database):
    load_rows(
        database,
        VISITS,
        ("1", "1", "2", None),
        ("2", "2", "1", None),
        ("3", "2", "2", None),
    )
    with database.transaction() as txn:
        deletion = delete(txn, DISTRICTS, txn["kreis"].filter("krs = 1"))
    assert collect_sorted(txn["visits"]) == [(3, 2, 2, None)]
    assert deletion.removed["visits"].count() == 2


def test_non_cascading_reference_to_report_blocks_district_deletion(database):
    non_cascading_table = dataclasses.replace(
        VISITS, foreign_keys=(ForeignKey("ref", "meldung"),)
    )
    load_rows(database, non_cascading_table, ("1", None, "1", None))
    with database.transaction() as txn:
        assert collect_sorted(delete(txn, DISTRICTS, txn["kreis"]).requests) == [
            (1, 1),
            (2, 0),
        ]
    assert collect_sorted(txn["fall"]) == [(1, 1)]


@pytest.mark.parametrize(
    "fault",
    [
        {"name": "kreis"},
        {"name": "../visits"},
        {"key": ()},
        {"key": ("other",)},
        {"foreign_keys": (ForeignKey("visit", "kreis"),)},
    ],
)
def test_rejects_invalid_table_definition(database, fault):
    with pytest.raises(ValueError):
        database.begin().create(dataclasses.replace(VISITS, **fault))
