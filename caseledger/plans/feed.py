"""Parse, validate and deduplicate case feed lines into one report per id."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    inline,
    isnotnull,
    isnull,
    lit,
    min_by,
    struct,
    when,
    xxhash64,
)

from caseledger.functions.arithmetic import coalesce_zero
from caseledger.functions.codes import normalize_district_id, parse_group_code
from caseledger.functions.parsing import parse_date, parse_integer
from caseledger.operators.skew import flag_key_exists, join_dimension
from caseledger.schema import MEASURE_FIELDS, MEASURE_TABLES, MEASURES, REPORTS
from caseledger.sources.database import Tables
from caseledger.sources.scratch import materialize

MALFORMED = "malformed"


def parse_lines(feed: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Parse the feed into the report columns and the three measures.

    ``line_no`` and the raw fields in ``keep`` are passed through. Unparseable values become null.
    """
    return feed.select(
        "line_no",
        *keep,
        parse_integer(col("fid")).alias("ref"),
        normalize_district_id(parse_integer(col("idlandkreis"))).alias("krs"),
        parse_group_code(col("geschlecht"), col("altersgruppe")).alias("bev"),
        parse_date(col("meldedatum")).alias("datum"),
        *[
            parse_integer(col(field)).alias(name)
            for name, field in MEASURE_FIELDS.items()
        ],
    )


def _is_malformed() -> Column:
    return reduce(operator.or_, map(isnull, ("krs", "datum", *MEASURES)))


def is_well_formed() -> Column:
    """Check that a line's numeric fields and date all parsed. Foreign keys are not checked."""
    return isnotnull("ref") & ~_is_malformed()


def validate_lines(
    feed: DataFrame, tables: Tables, keep: Sequence[str] = ()
) -> DataFrame:
    """Parse the feed and add each line's first rejection ``reason``, or null if it is valid.

    Each line is validated independently, so ``feed`` may be a streaming DataFrame.
    """
    parsed = parse_lines(feed, keep)
    lines = flag_key_exists(parsed, tables["kreis"], "krs", "known_district", "line_no")
    lines = flag_key_exists(
        lines, tables["bev_gruppe"], "bev", "known_group", "line_no"
    )
    reason = (
        when(_is_malformed(), MALFORMED)
        .when(isnull("ref"), "bad_id")
        .when(~col("known_district"), "unknown_district")
        .when(~col("known_group"), "unknown_group")
    )
    return lines.select(*parsed.columns, reason.alias("reason"))


def validate_lines_with_raw_fields(feed: DataFrame, tables: Tables) -> DataFrame:
    """Run ``validate_lines``, keeping the raw fields of invalid lines in an ``original`` struct."""
    fields = feed.drop("line_no").columns
    original = when(isnotnull("reason"), struct("line_no", *fields))
    return (
        validate_lines(feed, tables, fields)
        .withColumn("original", original)
        .drop(*fields)
    )


def invalid_lines(lines: DataFrame) -> DataFrame:
    """Return the raw fields and ``reason`` of each invalid line.

    ``lines`` must be the output of ``validate_lines_with_raw_fields``.
    """
    return lines.filter(isnotnull("reason")).select("original.*", "reason")


def resolve_reports(lines: DataFrame, tables: Tables) -> DataFrame:
    """Deduplicate validated lines (batch or streaming) into one report per id, with its measures.

    The first valid line of each id is kept; if it has valid duplicates, ``kept_line_no`` holds its
    line number. Each measure is the id's first positive count on any well-formed line, or 0:
    negative corrections are dropped rather than netted, and a duplicate can supply a count that
    the kept line lacks.
    """

    def first_where(value: Column, condition: Column) -> Column:
        return min_by(value, when(condition, col("line_no")))

    is_valid = isnull("reason")
    # Aggregate the group code as a hash: a string in the buffer would force a sort aggregate.
    report_cols = {
        "krs": col("krs"),
        "group_hash": xxhash64("bev"),
        "datum": col("datum"),
    }
    groups = tables["bev_gruppe"].select(
        "bev", report_cols["group_hash"].alias("group_hash")
    )
    # A filter on well-formed lines would be pushed down and evaluate the parsing twice. The other
    # lines are grouped under a null id instead, which produces no report.
    deduplicated = lines.groupBy(when(is_well_formed(), col("ref")).alias("ref")).agg(
        *[
            first_where(value, is_valid).alias(name)
            for name, value in report_cols.items()
        ],
        *[
            coalesce_zero(first_where(col(name), col(name) > 0)).alias(name)
            for name in MEASURES
        ],
        when(count_if(is_valid) > 1, F.min(when(is_valid, col("line_no")))).alias(
            "kept_line_no"
        ),
    )
    reports = join_dimension(deduplicated, groups, ["group_hash"], "inner", "ref")
    return reports.select(*REPORTS.columns, *MEASURES, "kept_line_no")


def build_feed_reports(feed: DataFrame, tables: Tables) -> DataFrame:
    """Validate and deduplicate ``feed`` into reports with their measures."""
    return resolve_reports(validate_lines(feed, tables), tables).drop("kept_line_no")


def rejected_lines(feed: DataFrame, reports: DataFrame, tables: Tables) -> DataFrame:
    """Return the raw fields and rejection ``reason`` of every line not kept as a report.

    A valid line whose id appears on an earlier valid line is rejected as a duplicate, with
    ``kept_line_no`` pointing to the line that was kept.
    """
    fields = feed.drop("line_no").columns
    duplicate_ids = materialize(reports.select("ref", "kept_line_no").dropna())
    lines = join_dimension(
        validate_lines(feed, tables, fields), duplicate_ids, ["ref"], "left", "line_no"
    )
    is_duplicate = isnull("reason") & (col("line_no") > col("kept_line_no"))
    rejection = struct(
        coalesce("reason", lit("duplicate")).alias("reason"),
        when(is_duplicate, col("kept_line_no")).alias("kept_line_no"),
    )
    # Select rows with a generator: a filter would be pushed down and evaluate the parsing twice.
    rejections = when(isnotnull("reason") | is_duplicate, array(rejection))
    return lines.select("line_no", *fields, inline(rejections))


def split_into_fact_tables(reports: DataFrame) -> dict[str, DataFrame]:
    """Split reports into the four fact tables. The count tables hold only positive counts."""
    count_tables = {
        table: reports.filter(col(measure) > 0).select(
            "ref", col(measure).alias("anzahl")
        )
        for measure, table in MEASURE_TABLES.items()
    }
    return {REPORTS.name: reports.select(*REPORTS.columns), **count_tables}
