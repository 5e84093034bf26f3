from datetime import date

import pytest

from caseledger import (
    Cohort,
    Database,
    ReportRequest,
    case_report,
    case_shares,
    open_tables,
)
from caseledger.jobs import routines, routines_sql
from caseledger.jobs.refresh import REJECTED_LINES_TABLE
from tests import made_up
from tests.support import parametrize_queries, collect_sorted, write_tables


@parametrize_queries(
    {
        routines.refresh_then_report: routines_sql.REPORT_AFTER_REFRESH,
        routines.raw_files_to_report: routines_sql.REPORT_AFTER_INSTALLATION,
    }
)
def test_matches_sql_in_order(compare, query, sql):
    compare(query, sql, ordered=True)


@pytest.fixture
def raw(spark, tmp_path):
    return open_tables(
        spark, write_tables(tmp_path / "raw", **made_up.make_small_deliveries())
    )


def test_install_produces_expected_results(spark, raw, tmp_path):
    database = Database(spark, tmp_path / "database")
    assert routines.install(database, raw.__getitem__).count() == 18
    tables = database.snapshot()

    assert collect_sorted(tables[REJECTED_LINES_TABLE].select("line_no", "reason")) == [
        (7, "unknown_group"),
        (8, "unknown_group"),
        (9, "unknown_district"),
        (10, "duplicate"),
    ]
    national_rows = collect_sorted(case_report(tables, ReportRequest()))
    assert [row[1:4] for row in national_rows] == [(5, 1, 1)] * 2 + [(10, 3, 2)] * 5 + [
        (15, 3, 2)
    ] * 2
    male_rows = collect_sorted(
        case_report(tables, ReportRequest(cohort=Cohort(14, 80, "m")))
    )
    assert male_rows[-1] == (date(2020, 3, 9), 8, 0, 2, 2400, 420)

    for days, expected_share in [(None, 8 / 15), (7, 6 / 11), (1, 5 / 6)]:
        row = (
            case_shares(tables, days)
            .filter("bev = 'm15_34' AND datum = '2020-03-08'")
            .first()
        )
        assert (row.caseshare, row.popshare) == (expected_share, 140 / 2400)


def test_install_resumes_after_last_completed_step(spark, raw, tmp_path):
    database = Database(spark, tmp_path / "database")
    requested_tables = []

    def read_with_missing_feed(name):
        if name == "case_feed":
            raise FileNotFoundError(name)
        return raw[name]

    def read_and_record(name):
        requested_tables.append(name)
        return raw[name]

    with pytest.raises(FileNotFoundError):
        routines.install(database, read_with_missing_feed)
    assert database.snapshot()["kreis"].count() == 3

    assert routines.install(database, read_and_record).count() == 18
    assert requested_tables == ["case_feed", "hospital_lines"]
