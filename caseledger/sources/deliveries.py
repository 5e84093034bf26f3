"""Raw file readers. Each takes a file, folder or glob and returns strings plus a ``line_no``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, decode, lit, replace, url_decode

from caseledger.schema import (
    CASE_FEED,
    GROUPS,
    MEASURE_FIELDS,
    POPULATION_COLUMNS,
    Table,
)
from caseledger.sources.csv_files import (
    DEFAULT_CSV_FORMAT,
    CsvFormat,
    columns_by_position,
    columns_by_name,
    with_line_numbers,
    read_csv,
)

_FEED_FIELDS = (
    "idlandkreis",
    "geschlecht",
    "altersgruppe",
    "meldedatum",
    *MEASURE_FIELDS.values(),
)
_FEED_DESCRIPTIVE_FIELDS = ("bundesland", "landkreis", "hinweis")
_POSTCODE_FIELDS = ("zipcode", "state", "state_code", "community", "community_code")


def read_feed(
    spark: SparkSession, path: str, csv: CsvFormat = DEFAULT_CSV_FORMAT
) -> DataFrame:
    """Read the case feed, treating the first column as the report id regardless of its header.

    The descriptive columns, which loads ignore, are optional and default to null.
    """
    raw_df = read_csv(spark, path, csv)
    headers = {header.lower() for header in raw_df.columns}
    present_fields = [name for name in _FEED_DESCRIPTIVE_FIELDS if name in headers]
    null_columns = {
        name: lit(None).cast("string")
        for name in _FEED_DESCRIPTIVE_FIELDS
        if name not in headers
    }
    fields = columns_by_position(raw_df, ["fid"]) + columns_by_name(
        raw_df, [*_FEED_FIELDS, *present_fields]
    )
    return (
        with_line_numbers(raw_df, fields)
        .withColumns(null_columns)
        .select(*CASE_FEED.columns)
    )


def read_postcodes(
    spark: SparkSession, path: str, csv: CsvFormat = DEFAULT_CSV_FORMAT
) -> DataFrame:
    """Read the postcode file: one row per place, with its postcode, district and state."""
    raw_df = read_csv(spark, path, csv)
    return with_line_numbers(raw_df, columns_by_name(raw_df, _POSTCODE_FIELDS))


def read_population(
    spark: SparkSession, path: str, csv: CsvFormat = DEFAULT_CSV_FORMAT
) -> DataFrame:
    """Read the wide-format population file: the district, then count columns ``m.0`` to ``w.5``."""
    raw_df = read_csv(spark, path, csv)
    count_columns = columns_by_name(raw_df, list(POPULATION_COLUMNS))
    return with_line_numbers(
        raw_df, columns_by_position(raw_df, ["krs"]) + count_columns
    )


def read_groups(
    spark: SparkSession, path: str, csv: CsvFormat = DEFAULT_CSV_FORMAT
) -> DataFrame:
    """Read the group file by column position: code, sex, minimum age and maximum age."""
    raw_df = read_csv(spark, path, csv)
    return with_line_numbers(raw_df, columns_by_position(raw_df, list(GROUPS.columns)))


def read_table_csv(
    spark: SparkSession, path: str, table: Table, csv: CsvFormat = DEFAULT_CSV_FORMAT
) -> DataFrame:
    """Read CSV files whose header contains the columns of ``table``."""
    raw_df = read_csv(spark, path, csv)
    return with_line_numbers(raw_df, columns_by_name(raw_df, list(table.columns)))


def read_hospital_lines(
    spark: SparkSession, path: str, csv: CsvFormat = DEFAULT_CSV_FORMAT
) -> DataFrame:
    """Read headerless hospital files as unparsed lines. Each file name identifies one delivery.

    The separator is always a semicolon, so only the encoding from ``csv`` is used.
    """
    # Spark URL-encodes file names but leaves "+" as is; escape it so it is not decoded as a space.
    file_name = url_decode(replace(col("_metadata.file_name"), lit("+"), lit("%2B")))
    line_text = decode(col("value").cast("binary"), csv.encoding)
    fields = [file_name.alias("file_name"), line_text.alias("line_text")]
    return with_line_numbers(spark.read.text(str(path)), fields)


READERS = {
    "case_feed": read_feed,
    "postcode_file": read_postcodes,
    "population_wide": read_population,
    "bev_gruppe": read_groups,
    "hospital_lines": read_hospital_lines,
}
