"""Load regional case reports into a database of Parquet tables, and report on them."""

from __future__ import annotations

import argparse
import inspect
import json
import sys
from collections.abc import Callable, Sequence
from datetime import date
from functools import cached_property
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import to_json

from caseledger.analyses import discover_analyses
from caseledger.jobs.build import build
from caseledger.jobs.cube import publish_cube
from caseledger.jobs.deletions import delete, find_unlisted_districts
from caseledger.jobs.dumps import dump_tables, restore_tables
from caseledger.jobs.history import update_districts
from caseledger.jobs.hospitals import DELIVERY_STATUS_TABLE, add_hospitals
from caseledger.jobs.layout import bucket_facts
from caseledger.jobs.merges import append_feed, merge_feed, merge_population
from caseledger.jobs.own_tables import load_table
from caseledger.jobs.refresh import MalformedFeed, refresh
from caseledger.jobs.routines import daily_update, install
from caseledger.plans.cohorts import Cohort
from caseledger.plans.reports import Level, ReportRequest, case_report
from caseledger.plans.shares import case_shares
from caseledger.schema import DELIVERIES, DISTRICTS, TABLES, Table
from caseledger.session import start_session
from caseledger.sources import deliveries
from caseledger.sources.catalog import NotReadOnly, run_query
from caseledger.sources.csv_files import CsvFormat, MissingColumns, export_csv
from caseledger.sources.database import Database, UnknownTable
from caseledger.sources.quotes import UnclosedQuote
from caseledger.sources.scratch import clear_scratch
from caseledger.streaming import feed as feed_streams
from caseledger.streaming import reports as report_streams
from caseledger.streaming.runner import arrivals

# Raw input table -> the CLI option that specifies its path.
_INPUT_OPTIONS = {
    "postcode_file": "--postcodes",
    "population_wide": "--population",
    "bev_gruppe": "--groups",
    "case_feed": "--feed",
    "hospital_lines": "--hospitals",
}

# Streaming job -> its source tables.
_STREAM_INPUTS = {
    feed_streams.ingest_lines: ["case_feed"],
    feed_streams.upsert_reports: ["case_feed"],
    feed_streams.count_district_days: ["case_feed"],
    report_streams.track_state_incidence: ["meldung"],
    report_streams.track_daily_shares: ["meldung"],
    report_streams.track_district_status: ["meldung"],
    report_streams.track_elderly_outbreaks: ["meldung"],
    report_streams.match_fatal_reports: ["meldung", "fall", "todesfall"],
}
_STREAM_JOBS = {job.__name__: job for job in _STREAM_INPUTS}


class Commands:
    """CLI command handlers. Each docstring is the help text and each return value the exit code."""

    def __init__(self, args: argparse.Namespace):
        self.args = args

    @cached_property
    def spark(self) -> SparkSession:
        return start_session(self.args.master)

    @cached_property
    def database(self) -> Database:
        return Database(self.spark, self.args.database)

    def install(self) -> int:
        """Set up a database from raw files and export the state report; resumes if interrupted."""
        self._export(install(self.database, self._read, strict=not self.args.lenient))
        return _report_rejected_files(self.database.snapshot()[DELIVERY_STATUS_TABLE])

    def build(self) -> None:
        """Create the tables and load geography and population; existing rows are unchanged."""
        raw_dfs = map(self._read, ("postcode_file", "population_wide", "bev_gruppe"))
        self._change(build, *raw_dfs, log_rejects=self.args.log_rejects)

    def refresh(self) -> None:
        """Replace all reports with those of a new snapshot of the feed."""
        self._change(refresh, self._read("case_feed"), strict=not self.args.lenient)

    def daily(self) -> None:
        """Refresh the reports, then export the national running totals."""
        feed_df = self._read("case_feed")
        self._export(daily_update(self.database, feed_df, strict=not self.args.lenient))

    def append(self) -> None:
        """Append the feed's new reports and counts; existing rows are unchanged."""
        self._change(append_feed, self._read("case_feed"))

    def merge(self) -> None:
        """Merge a new snapshot of the feed into the reports and record the changes."""
        self._change(merge_feed, self._read("case_feed"))

    def recount(self) -> None:
        """Merge a new population file into the stored counts."""
        self._change(merge_population, self._read("population_wide"))

    def hospitals(self) -> int:
        """Load each hospital file atomically; fails if any file is rejected."""
        return _report_rejected_files(
            self._change(add_hospitals, self._read("hospital_lines"))
        )

    def prune(self) -> None:
        """Delete districts missing from the postcode file, cascading to their dependent rows."""
        with self.database.transaction() as changes:
            delete(
                changes,
                DISTRICTS,
                find_unlisted_districts(changes, self._read("postcode_file")),
            )

    def districts(self) -> None:
        """Update districts from a new postcode file, keeping a history of names and states."""
        self._change(update_districts, self._read("postcode_file"))

    def add(self) -> None:
        """Load rows into a custom table declared in a JSON file."""
        table = Table.from_dict(json.loads(self.args.declaration.read_text()))
        source_df = deliveries.read_table_csv(
            self.spark, self.args.offers, table, self._csv
        )
        self._change(load_table, table, source_df)

    def dump(self) -> None:
        """Write every table to a folder of CSV files."""
        dump_tables(self.database.snapshot(), self.args.target)

    def restore(self) -> None:
        """Restore a dump, quarantining constraint violations; existing rows are unchanged."""
        self._change(restore_tables, self.args.target)

    def replaced(self) -> None:
        """List the folders used only by earlier versions, which can be deleted to free space."""
        for folder in self.database.free_replaced():
            print(folder)

    def receive(self) -> None:
        """Ingest raw files unchanged as tables, for analyses that inspect the raw data."""
        input_names = [name for name in DELIVERIES if getattr(self.args, name)]
        with self.database.transaction() as changes:
            changes.replace_all({name: self._read(name) for name in input_names})

    def bucket(self) -> None:
        """Bucket the fact tables by report id so that they can be joined without a shuffle."""
        self._change(bucket_facts, self.args.buckets)

    def cube(self) -> None:
        """Publish daily totals per district and group, for all months or for one."""
        self._change(publish_cube, self.args.month)

    def report(self) -> None:
        """Export gap-filled cases, deaths and recoveries. A blank option applies no filter."""
        self._export(
            case_report(self.database.snapshot(), _build_report_request(self.args))
        )

    def shares(self) -> None:
        """Export each group's share of cases alongside its share of the population."""
        self._export(case_shares(self.database.snapshot(), self.args.days))

    def sql(self) -> None:
        """Export the result of a read-only query on the stored tables."""
        self._export(
            run_query(self.database.snapshot(), self.args.query, dict(self.args.values))
        )

    def analyse(self) -> None:
        """Run one of the analyses shown by the list command and export its result."""
        analysis = discover_analyses()[self.args.name]
        self._export(analysis(self.spark, self.args.database, **dict(self.args.values)))

    def list(self) -> None:
        """List the available analyses."""
        for name, analysis in discover_analyses().items():
            print(f"{name}: {inspect.getdoc(analysis).splitlines()[0]}")

    def stream(self) -> None:
        """Run a streaming job that updates a table from new Parquet files in ARRIVALS/<table>."""
        job = _STREAM_JOBS[self.args.job]
        table_defs = TABLES | DELIVERIES
        inputs = [
            arrivals(self.spark, f"{self.args.arrivals}/{name}", table_defs[name].ddl)
            for name in _STREAM_INPUTS[job]
        ]
        if "tables" in inspect.signature(job).parameters:
            inputs.append(self.database.snapshot())
        target = Database(self.spark, self.args.target)
        job(*inputs).start(target, self.args.every).awaitTermination()

    @property
    def _csv(self) -> CsvFormat:
        return CsvFormat(
            self.args.separator, self.args.encoding, not self.args.one_line_records
        )

    def _read(self, name: str) -> DataFrame:
        return deliveries.READERS[name](self.spark, getattr(self.args, name), self._csv)

    def _change(
        self, job: Callable, *inputs: object, **options: object
    ) -> DataFrame | None:
        with self.database.transaction() as changes:
            return job(changes, *inputs, **options)

    def _export(self, df: DataFrame) -> None:
        json_cols = {
            name: to_json(name)
            for name, dtype in df.dtypes
            if dtype.startswith("array")
        }
        print(export_csv(df.withColumns(json_cols), self.args.target))


def _report_rejected_files(status_df: DataFrame) -> int:
    exit_code = 0
    for row in status_df.filter("NOT accepted").orderBy("file_name").toLocalIterator():
        print(f"Refused: {json.dumps(row.asDict())}", file=sys.stderr)
        exit_code = 1
    return exit_code


def _build_report_request(args: argparse.Namespace) -> ReportRequest:
    level = args.level or Level.NATION
    cohort = Cohort(args.older_than, args.younger_than, args.sex)
    return ReportRequest(level, args.date_from, args.date_to, cohort, args.daily)


def _allow_blank(parse: Callable[[str], object]) -> Callable[[str], object]:
    def parse_optional(text: str) -> object:
        try:
            return parse(text.strip()) if text.strip() else None
        except ValueError as error:
            raise argparse.ArgumentTypeError(error) from None

    return parse_optional


def _named_value(text: str) -> tuple[str, object]:
    """Parse ``name=value``, trying the value as JSON, then as an ISO date, then as a string."""
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    for parse in (json.loads, date.fromisoformat):
        try:
            return name, parse(value)
        except ValueError:
            continue
    return name, value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="caseledger", description=__doc__)
    parser.add_argument(
        "--master", help="where Spark runs, unless spark-submit decides that"
    )
    commands = parser.add_subparsers(dest="command", required=True)

    def add_command(name: str, *inputs: str, target: str = "", required: bool = True):
        summary = getattr(Commands, name).__doc__
        command = commands.add_parser(name, help=summary, description=summary)
        command.add_argument("database", help="the database's folder")
        if target:
            command.add_argument("target", help=f"the folder of the {target}")
        for table in inputs:
            option = _INPUT_OPTIONS.get(table, f"--{table}")
            command.add_argument(option, dest=table, metavar="CSV", required=required)
        if inputs:
            command.add_argument(
                "--separator", default=",", help="of files with a header"
            )
            command.add_argument("--encoding", default="UTF-8")
            one_line_help = (
                "no field holds a line break, so the check of quotes can be skipped"
            )
            command.add_argument(
                "--one-line-records", action="store_true", help=one_line_help
            )
        return command

    add_command("build", "postcode_file", "population_wide", "bev_gruppe").add_argument(
        "--log-rejects",
        action="store_true",
        help="store the rejected rows with their reasons",
    )
    for command in (
        add_command("install", *_INPUT_OPTIONS, target="export"),
        add_command("refresh", "case_feed"),
        add_command("daily", "case_feed", target="export"),
    ):
        command.add_argument(
            "--lenient", action="store_true", help="set malformed lines aside"
        )
    add_command("append", "case_feed")
    add_command("merge", "case_feed")
    add_command("recount", "population_wide")
    add_command("hospitals", "hospital_lines")
    add_command("prune", "postcode_file")
    add_command("districts", "postcode_file")
    add_command("add", "offers").add_argument(
        "declaration", type=Path, help="the table as a JSON file"
    )
    add_command("dump", target="dump")
    add_command("restore", target="dump")
    add_command("replaced")
    add_command("receive", *DELIVERIES, required=False)
    add_command("bucket").add_argument("buckets", type=int)
    add_command("cube").add_argument(
        "--month", type=date.fromisoformat, help="any date in the month"
    )

    report = add_command("report", target="export")
    date_type = _allow_blank(date.fromisoformat)
    age_type = _allow_blank(int)
    report.add_argument(
        "--level", type=_allow_blank(Level), help="Bund (default), Land or Kreis"
    )
    report.add_argument(
        "--from", dest="date_from", type=date_type, help="first day shown, YYYY-MM-DD"
    )
    report.add_argument(
        "--to", dest="date_to", type=date_type, help="last day shown, YYYY-MM-DD"
    )
    report.add_argument(
        "--older-than", type=age_type, help="bands end at 4, 14, 34, 59 and 79"
    )
    report.add_argument(
        "--younger-than", type=age_type, help="bands start at 5, 15, 35, 60 and 80"
    )
    report.add_argument("--sex", type=_allow_blank(str), help="m, w or d")
    report.add_argument(
        "--daily", action="store_true", help="increases instead of running totals"
    )
    add_command("shares", target="export").add_argument(
        "--days", type=int, help="length of the period; without it, all cases to date"
    )

    sql = add_command("sql", target="export")
    analyse = add_command("analyse", target="export")
    sql.add_argument("query", help="SQL with :name markers for values")
    analyse.add_argument("name", choices=discover_analyses(), metavar="name")
    for command in (sql, analyse):
        command.set_defaults(values=[])
        command.add_argument(
            "--set",
            dest="values",
            type=_named_value,
            action="append",
            metavar="NAME=VALUE",
        )
    commands.add_parser("list", help=Commands.list.__doc__)

    stream = add_command("stream", target="database that the job writes")
    stream.add_argument("job", choices=_STREAM_JOBS)
    stream.add_argument("--arrivals", required=True)
    stream.add_argument(
        "--every", help="such as '1 minute'; without it, stop when caught up"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command. The exit code is 2 for invalid arguments and 1 for rejected data or SQL."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    try:
        if args.command == "report":
            _build_report_request(args)
        elif args.command == "analyse":
            inspect.signature(discover_analyses()[args.name]).bind_partial(
                **dict(args.values)
            )
    except (TypeError, ValueError) as error:
        parser.error(str(error))
    try:
        return getattr(Commands(args), args.command)() or 0
    except (
        MalformedFeed,
        MissingColumns,
        NotReadOnly,
        UnclosedQuote,
        UnknownTable,
    ) as error:
        print(*error.args, file=sys.stderr)
        return 1
    finally:
        if spark := SparkSession.getActiveSession():
            clear_scratch(spark)
