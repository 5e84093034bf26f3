from caseledger import open_tables
from caseledger.jobs import merges, merges_sql
from caseledger.jobs.refresh import refresh
from caseledger.schema import FACTS
from caseledger.sources.database import create_shallow_clone
from tests.support import parametrize_queries, collect_sorted


@parametrize_queries(
    {
        merges.append_feed_stored_wins: merges_sql.APPENDED_ROWS,
        merges.cases_after_append: merges_sql.CASES_AFTER_APPEND,
        merges.merge_snapshot_changes: merges_sql.REPORT_CHANGES,
        merges.upsert_population: merges_sql.MERGED_POPULATION,
    }
)
def test_matches_sql(compare, query, sql):
    compare(query, sql)


def test_append_preserves_existing_rows_and_is_idempotent(spark, sample):
    source_tables = open_tables(spark, sample)
    database = create_shallow_clone(source_tables)
    with database.transaction() as txn:
        inserted_by_table = merges.append_feed(txn, source_tables["case_feed"])
    snapshot = database.snapshot()
    for name, inserted_df in inserted_by_table.items():
        assert collect_sorted(snapshot[name]) == collect_sorted(
            source_tables[name].union(inserted_df)
        )

    with database.transaction() as txn:
        merges.append_feed(txn, source_tables["case_feed"])
    assert database.snapshot().version == snapshot.version


def test_merge_matches_full_refresh_and_is_idempotent(spark, awkward):
    source_tables = open_tables(spark, awkward)
    with create_shallow_clone(source_tables).transaction() as refresh_txn:
        refresh(refresh_txn, source_tables["case_feed"], strict=False)

    database = create_shallow_clone(source_tables)
    change_counts = []
    for _ in range(2):
        with database.transaction() as txn:
            change_counts.append(
                merges.merge_feed(txn, source_tables["case_feed"]).count()
            )
        for table in FACTS:
            assert collect_sorted(database.snapshot()[table.name]) == collect_sorted(
                refresh_txn[table.name]
            )
    assert change_counts[0] > 0 == change_counts[1]


def test_population_merge_is_idempotent(spark, awkward):
    source_tables = open_tables(spark, awkward)
    database = create_shallow_clone(source_tables)
    with database.transaction() as txn:
        first_df = merges.merge_population(txn, source_tables["population_wide"])
    with database.transaction() as txn:
        second_df = merges.merge_population(txn, source_tables["population_wide"])

    assert collect_sorted(second_df.select("change_kind").distinct()) == [("keep",)]
    assert collect_sorted(txn["bevoelkerung"]) == collect_sorted(
        first_df.select("krs", "bev", "anzahl")
    )
    assert (
        txn[merges.REJECTED_CELLS_TABLE].filter("reason = 'missing_anzahl'").count() > 0
    )


def test_merge_without_changes_rewrites_only_tables_with_orphan_rows(spark, awkward):
    source_tables = open_tables(spark, awkward)
    database = create_shallow_clone(source_tables)
    with database.transaction() as first_txn:
        merges.merge_feed(first_txn, source_tables["case_feed"])
        expected_cases = collect_sorted(first_txn["fall"])
        first_txn.append("fall", spark.sql("SELECT -12345, 1"))
    with database.transaction() as second_txn:
        assert merges.merge_feed(second_txn, source_tables["case_feed"]).isEmpty()
    rewritten_tables = [
        table.name
        for table in FACTS
        if second_txn.files[table.name] != first_txn.files[table.name]
    ]
    assert rewritten_tables == ["fall"]
    assert collect_sorted(second_txn["fall"]) == expected_cases
