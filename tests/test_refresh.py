from datetime import date

import pytest

from caseledger import Database, open_tables
from caseledger.jobs import refresh, refresh_sql
from caseledger.plans import feed_sql
from caseledger.schema import FACTS
from caseledger.sources.database import create_shallow_clone
from tests import made_up
from tests.made_up import make_feed_line
from tests.support import (
    assert_matches_sql,
    parametrize_queries,
    collect_sorted,
    write_tables,
)

ROW_LEVEL_QUERY_TO_SQL = {
    refresh.refresh_case_snapshot: feed_sql.LOADED_REPORTS,
    refresh.refresh_reject_log: refresh_sql.REJECT_LOG,
}


@parametrize_queries(
    {
        **ROW_LEVEL_QUERY_TO_SQL,
        refresh.refresh_row_counts: refresh_sql.ROW_COUNTS,
        refresh.free_replaced_snapshots: refresh_sql.ROW_COUNTS_AFTER_FREEING,
        refresh.refresh_strict_or_abort: refresh_sql.STRICT_OUTCOME,
        refresh.refresh_restart_after_stop: refresh_sql.ROW_COUNTS_AROUND_RESTART,
    }
)
def test_matches_sql(compare, query, sql):
    compare(query, sql)


@parametrize_queries(ROW_LEVEL_QUERY_TO_SQL)
def test_matches_sql_without_broadcasts(spread_out, awkward, query, sql):
    assert_matches_sql(query(spread_out, awkward), sql, awkward)


def make_database_with_feed(spark, folder, lines):
    existing_facts = made_up.make_fact_tables(
        [(1001, "w00_04", date(2020, 1, 1), 9, 9, 9)]
    )
    districts = [(1001, "SH", "One"), (11000, "BE", "Capital")]
    write_tables(
        folder,
        kreis=districts,
        bev_gruppe=made_up.GROUPS,
        case_feed=lines,
        **existing_facts
    )
    return Database(spark, folder)


def collect_fact_tables(tables):
    return {table.name: collect_sorted(tables[table.name]) for table in FACTS}


def test_refresh_keeps_first_positive_count_per_id(spark, tmp_path):
    lines = [
        make_feed_line(1, "7", counts=(50, "k.A.", 50)),
        make_feed_line(2, "7", district="9999", counts=(0, 0, 4)),
        make_feed_line(3, "+7", district="11005", counts=(-2, 0, 1)),
        make_feed_line(4, " 07", sex="W", counts=(3, 0, 2)),
    ]
    database = make_database_with_feed(spark, tmp_path, lines)
    with database.transaction() as txn:
        refresh.refresh(txn, txn["case_feed"], strict=False)

    assert collect_fact_tables(database.snapshot()) == {
        "meldung": [(7, 11000, "m15_34", date(2020, 3, 1))],
        "fall": [(7, 3)],
        "todesfall": [],
        "genesen": [(7, 4)],
    }
    assert collect_sorted(database.snapshot()[refresh.REJECTED_LINES_TABLE]) == [
        (*lines[0], "malformed", None),
        (*lines[1], "unknown_district", None),
        (*lines[3], "duplicate", 3),
    ]


def test_strict_refresh_reports_malformed_line_and_rolls_back(spark, tmp_path):
    lines = [
        make_feed_line(1, "1"),
        make_feed_line(8, "2", day="2020/02/30"),
        make_feed_line(5, "3", district=""),
    ]
    database = make_database_with_feed(spark, tmp_path, lines)
    paths_before = sorted(tmp_path.rglob("*"))
    with pytest.raises(refresh.MalformedFeed, match="2 malformed .* line 5"):
        with database.transaction() as txn:
            refresh.refresh(txn, txn["case_feed"])
    assert sorted(tmp_path.rglob("*")) == paths_before


def test_strict_refresh_tolerates_bad_ids_and_unknown_codes(spark, tmp_path):
    lines = [
        make_feed_line(1, "1"),
        make_feed_line(2, "1"),
        make_feed_line(3, "x"),
        make_feed_line(4, "4", sex=None),
    ]
    make_database_with_feed(spark, tmp_path, lines)
    outcome_df = refresh.refresh_strict_or_abort(spark, str(tmp_path))
    assert {row[1:] for row in collect_sorted(outcome_df)} == {
        ("published", 0, None, 0)
    }


def test_refresh_is_idempotent(spark, awkward):
    source_tables = open_tables(spark, awkward)
    database = create_shallow_clone(source_tables)
    results = []
    for _ in range(2):
        with database.transaction() as txn:
            refresh.refresh(txn, source_tables["case_feed"], strict=False)
        results.append(collect_fact_tables(database.snapshot()))
    assert results[0] == results[1]

    rejected_count = database.snapshot()[refresh.REJECTED_LINES_TABLE].count()
    assert (
        rejected_count + len(results[0]["meldung"])
        == source_tables["case_feed"].count()
    )
