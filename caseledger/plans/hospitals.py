"""Parse hospital delivery files and validate whether each delivery can be loaded."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, get, isnull, when

from caseledger.functions.parsing import parse_integer, split_semicolon_fields, unquote
from caseledger.operators.constraints import deduplicate_by_key, mark_rejected
from caseledger.operators.skew import flag_key_exists, with_group_aggregates
from caseledger.schema import HOSPITAL_LINES, HOSPITALS
from caseledger.sources.database import Tables, is_load_pending, open_tables

# Zero-based field index of each stored column, and the placeholder for a district with no hospital.
FIELD_POSITIONS = {"krs": 1, "anzahl": 3, "betten": 4}
NO_HOSPITAL = "-"

_REJECT_REASONS = ("short", "skipped", "bad_number", "unknown_district", "duplicate")


def extract_hospital_fields(lines: DataFrame) -> DataFrame:
    """Extract the district, hospital count and bed count as strings; missing fields are null."""
    fields = {
        name: unquote(get("fields", index)) for name, index in FIELD_POSITIONS.items()
    }
    return (
        lines.select(
            "line_no",
            "file_name",
            split_semicolon_fields(col("line_text")).alias("fields"),
        )
        .withColumns(fields)
        .drop("fields")
    )


def parse_hospitals(lines: DataFrame) -> DataFrame:
    """Parse the three fields as integers, setting ``reason`` if any is missing or unparseable."""
    fields = extract_hospital_fields(lines)
    reason = when(isnull("betten"), "short").when(
        col("anzahl") == NO_HOSPITAL, "skipped"
    )
    integer_cols = {name: parse_integer(col(name)) for name in FIELD_POSITIONS}
    parsed = fields.withColumns({"reason": reason, **integer_cols})
    return mark_rejected(
        parsed, isnull("krs") | isnull("anzahl") | isnull("betten"), "bad_number"
    )


def validate_hospitals(lines: DataFrame, districts: DataFrame) -> DataFrame:
    """Run ``parse_hospitals``, then reject unknown districts and duplicates within a delivery."""
    parsed = parse_hospitals(lines)
    flagged = flag_key_exists(parsed, districts, "krs", "known", "line_no")
    validated = mark_rejected(flagged, ~col("known"), "unknown_district")
    valid_line_no = when(isnull("reason"), col("line_no"))
    with_first_line = with_group_aggregates(
        validated, HOSPITALS.key, "line_no", first_line=(F.min, valid_line_no)
    )
    is_duplicate = col("line_no") > col("first_line")
    return mark_rejected(with_first_line, is_duplicate, "duplicate").select(
        *parsed.columns
    )


def summarize_delivery_validation(validated: DataFrame) -> DataFrame:
    """Count each delivery's lines by outcome. One invalid line rejects the whole delivery."""
    reason = col("reason")
    first_bad_line = F.min(when(reason != "skipped", col("line_no")))
    return validated.groupBy("file_name").agg(
        *[count_if(reason == name).alias(f"{name}_lines") for name in _REJECT_REASONS],
        count_if(reason.isNull()).alias("good_lines"),
        first_bad_line.alias("first_bad_line"),
        first_bad_line.isNull().alias("accepted"),
    )


def hospital_delivery_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether the all-or-nothing load accepts each hospital delivery, with error counts."""
    tables = open_tables(spark, folder)
    return summarize_delivery_validation(
        validate_hospitals(tables["hospital_lines"], tables["kreis"])
    )


def get_latest_bed_counts(tables: Tables) -> DataFrame:
    """Return ``(krs, betten)`` from the latest loaded delivery, ordered by file name.

    Falls back to the raw lines until a delivery has been loaded. In that case each district's
    first complete line is used, even if the delivery fails validation.
    """

    def filter_latest_delivery(df: DataFrame) -> DataFrame:
        return df.filter(col("file_name") == df.agg(F.max("file_name")).scalar())

    if not is_load_pending(tables, HOSPITAL_LINES, HOSPITALS):
        return filter_latest_delivery(tables[HOSPITALS.name]).select("krs", "betten")
    complete_lines = parse_hospitals(
        filter_latest_delivery(tables[HOSPITAL_LINES.name])
    ).filter(isnull("reason"))
    return deduplicate_by_key(
        complete_lines.select("line_no", "krs", "betten"), ["krs"]
    ).drop("line_no")
