from datetime import date

import pytest
from pyspark.errors import StreamingQueryException

from caseledger import Database, open_tables
from caseledger.plans.feed_sql import LOADED_REPORTS
from caseledger.sources.database import Transaction
from caseledger.streaming import feed, feed_sql, reports, reports_sql
from caseledger.streaming.runner import arrivals
from tests import made_up
from tests.support import (
    INPUT_TABLES,
    assert_matches_sql,
    parametrize_queries,
    collect_sorted,
    write_rows,
    write_tables,
)


@parametrize_queries(
    {
        feed.stream_feed_ingest: feed_sql.CLEAN_LINES,
        feed.stream_report_upsert: LOADED_REPORTS,
        feed.stream_daily_district_counts: feed_sql.DISTRICT_DAY_TOTALS,
        reports.stream_incidence_7d_state: reports_sql.STATE_INCIDENCE,
        reports.stream_daily_shares: reports_sql.DAILY_SHARES,
        reports.stream_district_status: reports_sql.DISTRICT_STATUS,
        reports.stream_elderly_outbreaks: reports_sql.ELDERLY_OUTBREAKS,
        reports.stream_fatal_report_join: reports_sql.FATAL_REPORTS,
    }
)
def test_matches_sql(compare, query, sql):
    compare(query, sql)


class StreamFeeder:
    """Writes the randomly ordered edge-case tables to stream source directories in three parts."""

    def __init__(self, spark, folder):
        self.spark = spark
        self.folder = folder
        self.rows = made_up.make_edge_case_tables()

    def deliver(self, part):
        for name in ("case_feed", "meldung", "fall", "todesfall"):
            write_rows(
                self.folder / name / f"{part}.parquet", name, self.rows[name][part::3]
            )

    def stream(self, name):
        (self.folder / name).mkdir(parents=True, exist_ok=True)
        return arrivals(
            self.spark, self.folder / name, INPUT_TABLES[name].ddl, batch_bytes=1
        )

    def job(self, make_job, tables):
        if make_job is reports.match_fatal_reports:
            return make_job(*map(self.stream, ("meldung", "fall", "todesfall")))
        source_table = (
            "case_feed" if make_job.__module__ == feed.__name__ else "meldung"
        )
        return make_job(self.stream(source_table), tables)


@pytest.fixture
def inbox(spark, tmp_path):
    return StreamFeeder(spark, tmp_path / "inbox")


@pytest.fixture
def target(spark, tmp_path):
    return Database(spark, tmp_path / "target")


@parametrize_queries(
    {
        feed.ingest_lines: feed_sql.CLEAN_LINES,
        feed.upsert_reports: LOADED_REPORTS,
        feed.count_district_days: feed_sql.DISTRICT_DAY_TOTALS,
        reports.track_state_incidence: reports_sql.STATE_INCIDENCE,
        reports.track_daily_shares: reports_sql.DAILY_SHARES,
        reports.track_district_status: reports_sql.DISTRICT_STATUS,
        reports.track_elderly_outbreaks: reports_sql.ELDERLY_OUTBREAKS,
        reports.match_fatal_reports: reports_sql.FATAL_REPORTS,
    }
)
def test_writes_exactly_once_despite_crashes_before_and_after_commit(
    spark, awkward, inbox, target, monkeypatch, query, sql
):
    tables = open_tables(spark, awkward)
    original_commit = Transaction.commit

    def crash_before_commit(txn):
        raise OSError("made-up crash")

    def crash_after_commit(txn):
        original_commit(txn)
        raise OSError("made-up crash")

    for part, failing_commit in enumerate([crash_before_commit, crash_after_commit]):
        inbox.deliver(part)
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="crash"
        ):
            patch.setattr(Transaction, "commit", failing_commit)
            inbox.job(query, tables).catch_up(target)
        assert target.snapshot().version == part

    inbox.deliver(2)
    assert_matches_sql(inbox.job(query, tables).catch_up(target), sql, awkward)
    assert target.snapshot().version == 3


def test_every_line_is_either_clean_or_quarantined_unchanged(
    spread_out, awkward, inbox, target
):
    for part in range(3):
        inbox.deliver(part)
    clean_df = inbox.job(feed.ingest_lines, open_tables(spread_out, awkward)).catch_up(
        target
    )
    assert_matches_sql(clean_df, feed_sql.CLEAN_LINES, awkward)

    clean_line_nos = {row.line_no for row in clean_df.collect()}
    quarantined_rows = collect_sorted(target.snapshot()[feed.QUARANTINE])
    invalid_lines = sorted(
        line for line in inbox.rows["case_feed"] if line[0] not in clean_line_nos
    )
    assert [row[:-1] for row in quarantined_rows] == invalid_lines
    assert {row[-1] for row in quarantined_rows} == {
        "malformed",
        "bad_id",
        "unknown_district",
        "unknown_group",
    }


def test_creates_empty_table_before_first_batch(spark, awkward, inbox, target):
    job = inbox.job(reports.track_district_status, open_tables(spark, awkward))
    assert collect_sorted(job.catch_up(target)) == []


def test_rejects_checkpoint_out_of_sync_with_table(spark, awkward, inbox, target):
    job = inbox.job(feed.ingest_lines, open_tables(spark, awkward))
    with target.transaction() as txn:
        txn.notes[f"last_batch.{job.table}"] = 5
    inbox.deliver(0)
    with pytest.raises(StreamingQueryException, match="checkpoint is at batch 0"):
        job.catch_up(target)


def test_replays_all_rows_of_multi_directory_table(spark, awkward, target):
    source_tables = open_tables(spark, awkward)
    with target.transaction() as txn:
        txn.replace_all({name: source_tables[name] for name in ("fall", "todesfall")})
        for predicate in ("krs = 1010", "NOT krs <=> 1010"):
            txn.append(
                "meldung", source_tables["meldung"].filter(predicate).repartition(2)
            )
    joined_df = reports.stream_fatal_report_join(spark, target.root)
    assert_matches_sql(joined_df, reports_sql.FATAL_REPORTS, awkward)


def test_late_report_merges_two_outbreaks_in_running_stream(
    spark, inbox, target, tmp_path
):
    facts = made_up.make_fact_tables(
        [(1, "w80_pl", date(2020, 3, day), 2) for day in (1, 29, 15)]
    )
    data_dir = write_tables(
        tmp_path, kreis=[(1, None, None)], bev_gruppe=made_up.GROUPS, **facts
    )
    job = inbox.job(reports.track_elderly_outbreaks, open_tables(spark, data_dir))
    streaming_query = job.start(target, every="100 milliseconds")

    def ingest_and_collect(filename, rows):
        write_rows(tmp_path / filename, "meldung", rows)
        (tmp_path / filename).rename(inbox.folder / "meldung" / filename)
        streaming_query.processAllAvailable()
        return [
            (row[1].day, row[2].day, row[4])
            for row in collect_sorted(target.snapshot()[job.table])
        ]

    try:
        assert ingest_and_collect("early.parquet", facts["meldung"][:2]) == [
            (1, 1, 2),
            (29, 29, 2),
        ]
        assert ingest_and_collect("late.parquet", facts["meldung"][2:]) == [(1, 29, 6)]
    finally:
        streaming_query.stop()


def test_repeated_batches_do_not_rewrite_other_month_partitions(
    spark, inbox, target, tmp_path
):
    data_dir = write_tables(
        tmp_path, kreis=[(1001, None, None)], bev_gruppe=made_up.GROUPS
    )
    job = inbox.job(feed.count_district_days, open_tables(spark, data_dir))

    def write_batch(batch_id, day):
        lines = [
            made_up.make_feed_line(batch_id, str(fid), day=day)
            for fid in (0, 0, batch_id)
        ]
        write_rows(
            inbox.folder / "case_feed" / f"{batch_id}.parquet", "case_feed", lines
        )

    write_batch(0, "2020/03/01")
    job.catch_up(target)
    (march_dir,) = target.snapshot().files[job.table].folders
    for batch_id in range(1, 19):
        write_batch(batch_id, "2020/04/01")
    assert [row[2] for row in collect_sorted(job.catch_up(target))] == [1, 19]
    table_dirs = target.snapshot().files[job.table].folders
    assert target.snapshot().version == 19
    assert table_dirs[0] == march_dir and len(table_dirs) == 3
