"""Case reports: dense time series of cases, deaths and recoveries per area, with population."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date
from enum import Enum

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, coalesce, col, greatest, isnotnull, lit, when

from caseledger.functions.arithmetic import total, sum_columns
from caseledger.operators.calendar import truncate_to_month
from caseledger.operators.series import (
    build_dense_series,
    explode_steps,
    rolling_sum_steps,
)
from caseledger.plans.cohorts import AGED_15_TO_79, EVERYONE, Cohort
from caseledger.plans.facts import (
    get_dated_reports,
    get_daily_calendar,
    sum_counts,
    with_counts,
)
from caseledger.schema import MEASURES
from caseledger.sources.database import Tables, open_tables


class Level(Enum):
    """Geographic aggregation level of a report. ``Level("Land")`` is ``Level("state")``."""

    NATION = "Bund"
    STATE = "Land"
    DISTRICT = "Kreis"

    @classmethod
    def _missing_(cls, value: object) -> Level | None:
        normalized = str(value).upper()
        return next(
            (level for level in cls if normalized in (level.name, level.value.upper())),
            None,
        )


_AREA_COLUMNS = {
    Level.STATE: ("land", "land_name"),
    Level.DISTRICT: ("land", "land_name", "krs", "kreis_name"),
}


@dataclass(frozen=True)
class ReportRequest:
    """Report parameters. Counts are cumulative unless ``daily`` requests daily increments.

    The inclusive date bounds only filter the output; cumulative totals include earlier reports.
    """

    level: Level = Level.NATION
    date_from: date | None = None
    date_to: date | None = None
    cohort: Cohort = EVERYONE
    daily: bool = False

    def __post_init__(self) -> None:
        object.__setattr__(self, "level", Level(self.level))
        for bound in (self.date_from, self.date_to):
            if bound is not None and type(bound) is not date:
                raise ValueError(f"A date bound must be a date, not {bound!r}.")
        if self.date_from and self.date_to and self.date_from > self.date_to:
            raise ValueError(
                f"The first day {self.date_from} is after the last, {self.date_to}."
            )
        if not isinstance(self.daily, bool):
            raise ValueError(f"daily must be True or False, not {self.daily!r}.")


def reported_districts(tables: Tables, cohort: Cohort = EVERYONE) -> DataFrame:
    """Return the districts that have a matching state and a population row for the cohort.

    Rows include the area names, ``gesamtpopulation`` and, for a restricted cohort,
    ``zielpopulation``.
    """
    population_df = tables["bevoelkerung"]
    total_population = total("anzahl").alias("gesamtpopulation")
    if cohort.restricts:
        district_population_df = (
            population_df.join(tables["bev_gruppe"], "bev", "left")
            .groupBy("krs")
            .agg(
                total_population,
                total(when(cohort.holds(), col("anzahl"))).alias("zielpopulation"),
                bool_or(cohort.holds()).alias("has_cohort"),
            )
            .filter("has_cohort")
            .drop("has_cohort")
        )
    else:
        district_population_df = population_df.groupBy("krs").agg(total_population)
    return (
        tables["kreis"].join(tables["land"], "land").join(district_population_df, "krs")
    )


def case_report(tables: Tables, request: ReportRequest) -> DataFrame:
    """Build the case report with one row per area and date, sorted by area and date.

    Dates span the first to the last report in the database, including days without reports.
    Deaths and recoveries are attributed to the report date of their case.
    """
    cohort, level = request.cohort, request.level
    calendar = get_daily_calendar(tables).within(request.date_from, request.date_to)
    population_cols = [
        "gesamtpopulation",
        *(["zielpopulation"] if cohort.restricts else []),
    ]

    # Cumulative totals only need the sum of earlier history, so clamp it to the start date.
    date_filter = calendar.covers() if request.daily else col("datum") <= calendar.end
    clamped_date = greatest("datum", calendar.start).alias("datum")
    reports_df = cohort.members(tables["meldung"].filter(date_filter), tables)
    areas_df = reported_districts(tables, cohort)
    counts_df = sum_counts(reports_df, tables, ["krs", clamped_date], MEASURES).join(
        areas_df, "krs"
    )

    keys = ["land", "krs"]
    periods = 1 if request.daily else None
    if level is not Level.DISTRICT:
        keys = ["land"]
        counts_df = counts_df.groupBy("land", "datum").agg(*sum_columns(*MEASURES))
        areas_df = areas_df.groupBy("land", "land_name").agg(
            *sum_columns(*population_cols)
        )

    if level is Level.NATION:
        state_series_df = build_dense_series(
            counts_df, areas_df, keys, MEASURES, calendar, periods
        )
        return (
            state_series_df.groupBy("datum")
            .agg(*sum_columns(*MEASURES, *population_cols))
            .orderBy("datum")
        )
    steps_df = rolling_sum_steps(
        counts_df, areas_df, keys, MEASURES, calendar, periods, sort=True
    )
    return explode_steps(steps_df, calendar).select(
        *_AREA_COLUMNS[level], "datum", *MEASURES, *population_cols
    )


FIRST_WEEK_OF_APRIL = ReportRequest(
    Level.STATE, date(2020, 4, 1), date(2020, 4, 7), AGED_15_TO_79
)


def report_state_cumulative(spark: SparkSession, folder: str) -> DataFrame:
    """Return the main report: cumulative totals per state and date."""
    return case_report(open_tables(spark, folder), ReportRequest(Level.STATE))


def report_state_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Return new cases, deaths and recoveries per state and date."""
    return case_report(
        open_tables(spark, folder), ReportRequest(Level.STATE, daily=True)
    )


def report_state_cohort(spark: SparkSession, folder: str) -> DataFrame:
    """Return cumulative totals per state and date for ages 15 to 79."""
    return case_report(
        open_tables(spark, folder), ReportRequest(Level.STATE, cohort=AGED_15_TO_79)
    )


def report_nation_cumulative(spark: SparkSession, folder: str) -> DataFrame:
    """Return national cumulative totals per date."""
    return case_report(open_tables(spark, folder), ReportRequest(Level.NATION))


def report_nation_cohort_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Return national daily increments for men aged 60 and over, starting in October 2020."""
    cohort = Cohort(older_than=59, sex="m")
    request = ReportRequest(Level.NATION, date(2020, 10, 1), cohort=cohort, daily=True)
    return case_report(open_tables(spark, folder), request)


def report_district_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Return new cases, deaths and recoveries per district and date, zero-filling gaps."""
    return case_report(
        open_tables(spark, folder), ReportRequest(Level.DISTRICT, daily=True)
    )


def report_district_cohort_cumulative(spark: SparkSession, folder: str) -> DataFrame:
    """Return cumulative totals per district and date for women under 35."""
    request = ReportRequest(Level.DISTRICT, cohort=Cohort(younger_than=35, sex="w"))
    return case_report(open_tables(spark, folder), request)


def report_monthly_all_levels(spark: SparkSession, folder: str) -> DataFrame:
    """Return monthly totals per district, rolled up to state and national level."""
    tables = open_tables(spark, folder)
    counts_df = sum_counts(
        get_dated_reports(tables), tables, ["krs", truncate_to_month()], MEASURES
    )
    grid_df = reported_districts(tables).select(
        "land", "krs", "gesamtpopulation", get_daily_calendar(tables).each_month()
    )
    grouping_sets = [["krs", "month_start"], ["land", "month_start"], ["month_start"]]
    level = (
        when(isnotnull("krs"), Level.DISTRICT.value)
        .when(isnotnull("land"), Level.STATE.value)
        .otherwise(Level.NATION.value)
    )
    area = coalesce(col("krs").cast("string"), "land", lit("all"))
    value_cols = [*MEASURES, "gesamtpopulation"]
    return (
        grid_df.join(counts_df, ["krs", "month_start"], "left")
        .groupingSets(grouping_sets, "land", "krs", "month_start")
        .agg(*sum_columns(*value_cols))
        .select(level.alias("ebene"), area.alias("area"), "month_start", *value_cols)
    )


def reports_with_measures(spark: SparkSession, folder: str) -> DataFrame:
    """Full outer join the reports and their three count tables into one wide table."""
    tables = open_tables(spark, folder)
    reports_df = tables["meldung"].withColumn("has_report", lit(True))
    has_report = isnotnull("has_report").alias("has_report")
    wide_df = with_counts(reports_df, tables, how="full")
    return wide_df.select("ref", has_report, "krs", "bev", "datum", *MEASURES)
