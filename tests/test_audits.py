import re

from caseledger import Database, open_tables
from caseledger.jobs.routines import install
from caseledger.operators import skew
from caseledger.plans import audits, audits_sql, revisions, revisions_sql
from tests.support import (
    parametrize_queries,
    physical_plan,
    collect_sorted,
    write_tables,
)


@parametrize_queries(
    {
        audits.audit_stored_references: audits_sql.MISSING_PARENTS,
        audits.postcode_file_conflicts: audits_sql.POSTCODE_FILE_CONFLICTS,
        audits.feed_load_reconciliation: audits_sql.LOAD_RECONCILIATION,
        revisions.snapshot_revisions: revisions_sql.SNAPSHOT_REVISIONS,
        revisions.nowcast_recent_days: revisions_sql.NOWCAST,
    }
)
def test_matches_sql(compare, query, sql):
    compare(query, sql)


def test_install_from_dirty_files_leaves_no_orphans(spark, awkward, tmp_path):
    install(
        Database(spark, tmp_path), open_tables(spark, awkward).__getitem__, strict=False
    )
    assert audits.audit_stored_references(spark, str(tmp_path)).isEmpty()


def test_high_cardinality_foreign_keys_are_repartitioned_not_broadcast(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(skew, "GROUPS_PER_TASK", 20)
    reports = [(ref, 7 if ref % 2 else ref, None, None) for ref in range(2, 240)]
    districts = [(krs, None, None) for krs in range(4, 240, 2)]
    cases = [(ref, 1) for ref in range(240)]
    folder = write_tables(tmp_path, kreis=districts, meldung=reports, fall=cases)
    orphans = audits.audit_stored_references(spark, folder)
    assert "BroadcastHashJoin [ref" not in physical_plan(orphans)
    assert re.search(
        r"hashpartitioning\(ref#\w+, 16\), REPARTITION", physical_plan(orphans)
    )
    assert collect_sorted(orphans) == [
        ("fall", "ref", "0", 1),
        ("fall", "ref", "1", 1),
        ("meldung", "krs", "2", 1),
        ("meldung", "krs", "7", 119),
    ]
