"""Read-only views of each load stage, for tracing an input line through the pipeline."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, col, count, get, lit

from caseledger.functions.codes import extract_digit_groups
from caseledger.operators.changes import union_with_label
from caseledger.operators.constraints import (
    validate_rows,
    check_foreign_keys,
    conform_to_schema,
    deduplicate_by_key,
)
from caseledger.plans.dimensions import extract_geography_rows, unpivot_population
from caseledger.plans.feed import (
    split_into_fact_tables,
    build_feed_reports,
    parse_lines,
)
from caseledger.plans.hospitals import NO_HOSPITAL, extract_hospital_fields
from caseledger.schema import (
    DISTRICTS,
    MEASURE_FIELDS,
    MEASURE_TABLES,
    MEASURES,
    POPULATION,
    REPORTS,
)
from caseledger.sources.csv_files import columns_by_name, rename_first_column
from caseledger.sources.database import open_tables
from caseledger.sources.scratch import materialize

_DISTRICT_FIELDS = ("community_code", "state_code", "community")


def _select_raw_and_parsed(
    spark: SparkSession, folder: str, raw_cols: list[str], *parsed_cols: str
) -> DataFrame:
    lines = parse_lines(open_tables(spark, folder)["case_feed"], keep=raw_cols)
    return lines.select("line_no", *raw_cols, *parsed_cols)


def feed_with_named_id(spark: SparkSession, folder: str) -> DataFrame:
    """Return the feed with its first field renamed to ``objectid``."""
    feed = open_tables(spark, folder)["case_feed"]
    return rename_first_column(
        feed.select(*feed.drop("line_no").columns, "line_no"), "objectid"
    )


def age_label_numbers(spark: SparkSession, folder: str) -> DataFrame:
    """Count the digit groups in each line's age label and extract the first two."""
    digit_groups = extract_digit_groups(col("altersgruppe"))
    return open_tables(spark, folder)["case_feed"].select(
        "line_no",
        "altersgruppe",
        array_size(digit_groups).alias("run_count"),
        get(digit_groups, 0).alias("first_run"),
        get(digit_groups, 1).alias("second_run"),
    )


def line_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each line's sex and age label with the derived group code."""
    return _select_raw_and_parsed(spark, folder, ["geschlecht", "altersgruppe"], "bev")


def line_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each line's raw and parsed date."""
    return _select_raw_and_parsed(spark, folder, ["meldedatum"], "datum")


def line_districts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each line's raw and normalized district id (Berlin's boroughs map to one id)."""
    return _select_raw_and_parsed(spark, folder, ["idlandkreis"], "krs")


def line_numbers(spark: SparkSession, folder: str) -> DataFrame:
    """Return each line's id and counts as raw strings and as parsed integers."""
    return _select_raw_and_parsed(
        spark, folder, ["fid", *MEASURE_FIELDS.values()], "ref", *MEASURES
    )


def line_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Return the report columns parsed from each line, before validation."""
    return _select_raw_and_parsed(spark, folder, [], *REPORTS.columns)


def positive_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Unpivot the parsed counts to one row per line and measure, keeping only positive counts."""
    lines = parse_lines(open_tables(spark, folder)["case_feed"])
    counts = lines.unpivot(["line_no", "ref"], list(MEASURES), "measure", "anzahl")
    return counts.filter("anzahl > 0")


def first_line_per_id(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate by report id, keeping the first line whether or not it is valid."""
    return deduplicate_by_key(
        line_reports(spark, folder).dropna(subset="ref"), REPORTS.key
    )


def loaded_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the rows that a refresh writes to the three count tables."""
    tables = open_tables(spark, folder)
    facts = split_into_fact_tables(
        materialize(build_feed_reports(tables["case_feed"], tables))
    )
    return union_with_label({name: facts[name] for name in MEASURE_TABLES.values()})


def district_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Select the district fields from each line of the postcode file."""
    lines = open_tables(spark, folder)["postcode_file"]
    return lines.select(columns_by_name(lines, ["line_no", *_DISTRICT_FIELDS]))


def district_descriptions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distinct district records in the postcode file, compared as raw strings."""
    return district_fields(spark, folder).drop("line_no").distinct()


def typed_district_offers(spark: SparkSession, folder: str) -> DataFrame:
    """Cast each postcode line's district record to the schema, flagging type and length errors."""
    geography_rows = extract_geography_rows(open_tables(spark, folder)["postcode_file"])
    return conform_to_schema(geography_rows[DISTRICTS.name], DISTRICTS).drop("offered")


def population_file_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Unpivot the population file to one row per cell, leaving the values as strings."""
    return unpivot_population(open_tables(spark, folder)["population_wide"])


def checked_population_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Return each population cell with its first schema or foreign key violation, if any."""
    tables = open_tables(spark, folder)
    typed = conform_to_schema(unpivot_population(tables["population_wide"]), POPULATION)
    return check_foreign_keys(typed, POPULATION, tables).drop("offered")


def population_load_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Count the population cells a load into an empty table accepts, and rejects per reason."""
    tables = open_tables(spark, folder)
    accepted, rejected = validate_rows(
        unpivot_population(tables["population_wide"]), POPULATION, tables
    )
    outcomes = accepted.select(lit("accepted").alias("outcome")).union(
        rejected.select("reason")
    )
    return outcomes.groupBy("outcome").agg(count("*").alias("cells"))


def hospital_lines_to_load(spark: SparkSession, folder: str) -> DataFrame:
    """Return the raw hospital fields, excluding lines marked as having no hospital."""
    fields = extract_hospital_fields(open_tables(spark, folder)["hospital_lines"])
    return fields.filter(~col("anzahl").eqNullSafe(NO_HOSPITAL))
