"""Base aggregations shared by the reports and analyses.

Reports are joined to their counts on ``ref``, which is unique on both sides, and aggregated right
away. Districts are joined only after aggregation, so high-volume districts cause no join skew.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull

from caseledger.functions.arithmetic import coalesce_zero, total, sum_columns
from caseledger.operators.calendar import Calendar
from caseledger.schema import MEASURE_TABLES, MEASURES
from caseledger.sources.database import Tables

CASE_MEASURES = ("faelle",)


def get_daily_calendar(tables: Tables) -> Calendar:
    """Return a daily calendar spanning all reports, regardless of district, group or counts."""
    return Calendar.spanning(tables["meldung"])


def get_weekly_calendar(tables: Tables) -> Calendar:
    return get_daily_calendar(tables).whole_weeks()


def get_measure_counts(tables: Tables, measure: str) -> DataFrame:
    """Return ``ref`` and the stored count, with the count column renamed to ``measure``."""
    return tables[MEASURE_TABLES[measure]].withColumnRenamed("anzahl", measure)


def with_counts(
    reports: DataFrame,
    tables: Tables,
    measures: Sequence[str] = MEASURES,
    how: str = "left",
) -> DataFrame:
    """Add one column per measure to ``reports``, filling missing or null counts with 0."""
    for measure in measures:
        reports = reports.join(get_measure_counts(tables, measure), "ref", how)
    return reports.withColumns(
        {measure: coalesce_zero(measure) for measure in measures}
    )


def sum_counts(
    reports: DataFrame,
    tables: Tables,
    keys: Sequence[Column | str],
    measures: Sequence[str] = CASE_MEASURES,
) -> DataFrame:
    """Sum the measures of ``reports`` by ``keys``. Keys without reports are omitted."""
    return (
        with_counts(reports, tables, measures)
        .groupBy(*keys)
        .agg(*sum_columns(*measures))
    )


def get_dated_reports(tables: Tables) -> DataFrame:
    return tables["meldung"].filter(isnotnull("datum"))


def sum_district_cases(tables: Tables, calendar: Calendar, *group_by: str) -> DataFrame:
    """Sum ``faelle`` by district, calendar period and any report columns in ``group_by``."""
    reports = tables["meldung"].filter(calendar.covers())
    return sum_counts(reports, tables, ["krs", *group_by, calendar.period_of()])


def get_district_states(tables: Tables) -> DataFrame:
    """Return ``(krs, land)`` for districts with a non-null state."""
    return tables["kreis"].filter(isnotnull("land")).select("krs", "land")


def get_state_codes(tables: Tables) -> DataFrame:
    """Return the distinct state codes referenced by districts."""
    return get_district_states(tables).select("land").distinct()


def sum_by_state(
    district_sums: DataFrame,
    tables: Tables,
    group_by: Sequence[str],
    measures: Sequence[str] = CASE_MEASURES,
) -> DataFrame:
    """Roll up district-level sums by state and the ``group_by`` columns."""
    sums_with_state = district_sums.join(get_district_states(tables), "krs")
    return sums_with_state.groupBy("land", *group_by).agg(*sum_columns(*measures))


def get_district_populations(tables: Tables) -> DataFrame:
    """Return ``(krs, population)`` for districts that have population rows."""
    return (
        tables["bevoelkerung"].groupBy("krs").agg(total("anzahl").alias("population"))
    )


def get_inhabited_districts(tables: Tables) -> DataFrame:
    """Return ``(krs, population)`` for stored districts with a positive population.

    Per-capita rates are only defined for these districts.
    """
    inhabited = get_district_populations(tables).filter(col("population") > 0)
    return filter_stored_districts(inhabited, tables)


def filter_stored_districts(district_sums: DataFrame, tables: Tables) -> DataFrame:
    """Keep only rows whose district exists in ``kreis``."""
    return district_sums.join(tables["kreis"], "krs", "left_semi")


def population_cells(tables: Tables) -> DataFrame:
    """Return ``(krs, bev, anzahl, faelle)`` with total cases per populated district and group."""
    group_populations = filter_stored_districts(
        tables["bevoelkerung"].filter(col("anzahl") > 0), tables
    )
    cases = sum_counts(tables["meldung"], tables, ["krs", "bev"])
    return group_populations.join(cases, ["krs", "bev"], "left").withColumn(
        "faelle", coalesce_zero("faelle")
    )
