"""Derive the demographic group and district keys of a feed record."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat,
    lit,
    lower,
    regexp_extract_all,
    size,
    when,
)

from caseledger.schema import AGE_BANDS, AGE_LABELS

# The capital reports by borough, using ids in this range, but is stored as a single district.
CAPITAL_DISTRICT_ID = 11000
CAPITAL_BOROUGH_ID_RANGE = (11000, 11999)


def extract_digit_groups(text: Column) -> Column:
    """Extract every run of ASCII digits as a string, e.g. ``[05, 14]`` from ``A05-A14``."""
    return regexp_extract_all(text, lit("[0-9]+"), 0)


def parse_group_code(sex: Column, age_label: Column) -> Column:
    """Return the group code for a sex and an age label, such as ``m15_34``, or null.

    A label with two numbers maps to the band between them, and a label with one maps to the
    open-ended oldest band. Values are not trimmed or padded, so the code for ``5-14`` matches
    no group.
    """
    numbers = extract_digit_groups(age_label)
    parsed_band = when(size(numbers) == 2, array_join(numbers, "_")).when(
        size(numbers) == 1, AGE_BANDS[-1]
    )
    # Fast path: nearly all records have a standard label, and equality is much cheaper than regex.
    standard_bands = [
        when(age_label == label, band) for label, band in zip(AGE_LABELS, AGE_BANDS)
    ]
    return concat(lower(sex), coalesce(*standard_bands, parsed_band))


def normalize_district_id(district_id: Column) -> Column:
    """Map the capital's borough ids to its district id, leaving other ids unchanged."""
    return when(
        district_id.between(*CAPITAL_BOROUGH_ID_RANGE), CAPITAL_DISTRICT_ID
    ).otherwise(district_id)
