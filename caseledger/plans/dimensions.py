"""Extract candidate dimension rows, still as strings, from raw geography and population files."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from caseledger.schema import (
    DISTRICT_POSTCODES,
    DISTRICTS,
    POPULATION_COLUMNS,
    POSTCODES,
    STATES,
)

# Source field in the postcode file -> target column.
_POSTCODE_COLUMNS = {
    "state_code": "land",
    "state": "land_name",
    "community_code": "krs",
    "community": "kreis_name",
    "zipcode": "plz",
}


def extract_geography_rows(postcodes: DataFrame) -> dict[str, DataFrame]:
    """Split each postcode file line into state, district, postcode and district-postcode rows."""
    lines = postcodes.withColumnsRenamed(_POSTCODE_COLUMNS)
    return {
        table.name: lines.select("line_no", *table.columns)
        for table in (STATES, DISTRICTS, POSTCODES, DISTRICT_POSTCODES)
    }


def unpivot_population(
    wide_df: DataFrame, column_to_group: Mapping[str, str] = POPULATION_COLUMNS
) -> DataFrame:
    """Unpivot to ``(line_no, krs, bev, anzahl)``, taking ``bev`` from ``column_to_group``."""
    value_columns = [
        col(column).alias(group) for column, group in column_to_group.items()
    ]
    return wide_df.unpivot(["line_no", "krs"], value_columns, "bev", "anzahl")


def extract_group_rows(groups: DataFrame) -> DataFrame:
    """Return the rows of a group file or stored group table with a ``line_no`` column.

    A stored table gets a constant ``line_no``, since its keys are unique and need no tie-breaker.
    """
    if "line_no" in groups.columns:
        return groups
    return groups.withColumn("line_no", lit(0).cast("bigint"))
