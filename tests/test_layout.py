from caseledger import open_tables
from caseledger.jobs.layout import bucket_facts, bucket_then_report
from caseledger.jobs.merges import append_feed
from caseledger.jobs.refresh import refresh
from caseledger.plans.facts import with_counts
from caseledger.plans.feed_sql import LOADED_REPORTS
from caseledger.plans.reports_sql import DISTRICT_CUMULATIVE
from caseledger.sources.database import create_shallow_clone
from tests.support import assert_matches_sql, physical_plan, collect_sorted


def test_matches_sql_in_order(spark, folder):
    assert_matches_sql(
        bucket_then_report(spark, folder), DISTRICT_CUMULATIVE, folder, ordered=True
    )
    assert all(table.isTemporary for table in spark.catalog.listTables())


def test_bucketed_facts_join_without_shuffle_after_refresh(spread_out, awkward):
    source_tables = open_tables(spread_out, awkward)
    database = create_shallow_clone(source_tables)
    with database.transaction() as txn:
        bucket_facts(txn, 3)
    with database.transaction() as txn:
        refresh(txn, source_tables["case_feed"], strict=False)

    reports_df = with_counts(database.snapshot()["meldung"], database.snapshot())
    assert "Exchange" not in physical_plan(reports_df)
    assert_matches_sql(reports_df, LOADED_REPORTS, awkward)


def test_bucketed_join_matches_unbucketed_join_after_append(spread_out, awkward):
    source_tables = open_tables(spread_out, awkward)
    unbucketed_txn = create_shallow_clone(source_tables).begin()
    bucketed_txn = create_shallow_clone(source_tables).begin()
    bucket_facts(bucketed_txn, 3)
    results = []
    for txn in (unbucketed_txn, bucketed_txn):
        append_feed(txn, source_tables["case_feed"])
        results.append(collect_sorted(with_counts(txn["meldung"], txn)))
    assert results[0] == results[1]
