"""Intermediate views of the report and share calculations, for tracing a figure's lineage."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    date_sub,
    explode,
    greatest,
    lit,
    sequence,
    try_divide,
)

from caseledger.functions.arithmetic import coalesce_zero, total
from caseledger.operators.calendar import (
    DAYS_PER_WEEK,
    get_date_range,
    generate_date_spine,
)
from caseledger.operators.series import build_dense_series
from caseledger.operators.skew import join_dimension
from caseledger.plans.cohorts import AGED_15_TO_79, Cohort
from caseledger.plans.facts import (
    CASE_MEASURES,
    get_dated_reports,
    get_district_populations,
    filter_stored_districts,
    get_daily_calendar,
    sum_by_state,
    sum_counts,
    with_counts,
)
from caseledger.plans.reports import reported_districts
from caseledger.plans.shares import join_daily_totals, population_shares
from caseledger.schema import FACTS, MEASURES
from caseledger.sources.database import open_tables
from caseledger.sources.scratch import materialize


def report_date_bounds(spark: SparkSession, folder: str) -> DataFrame:
    """Return the earliest and latest report dates."""
    return get_date_range(open_tables(spark, folder)["meldung"])


def calendar_days(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per day from the earliest report date to the latest."""
    return generate_date_spine(open_tables(spark, folder)["meldung"])


def trailing_period_days(
    spark: SparkSession, folder: str, days: int = DAYS_PER_WEEK
) -> DataFrame:
    """Pair each day with the days in its trailing window, clipped to the start of the calendar."""
    period_start = greatest(date_sub("datum", days - 1), "first_day")
    return (
        report_date_bounds(spark, folder)
        .withColumn("datum", explode(sequence("first_day", "last_day")))
        .select("datum", explode(sequence(period_start, "datum")).alias("period_day"))
    )


def district_day_grid(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per stored district and calendar day."""
    tables = open_tables(spark, folder)
    return tables["kreis"].select("krs", get_daily_calendar(tables).each_period())


def reports_between(
    spark: SparkSession,
    folder: str,
    date_from: date | None = date(2020, 4, 1),
    date_to: date | None = date(2021, 3, 31),
) -> DataFrame:
    """Filter reports by optional inclusive date bounds, by default April 2020 to March 2021."""
    tables = open_tables(spark, folder)
    return tables["meldung"].filter(
        get_daily_calendar(tables).within(date_from, date_to).covers()
    )


def cohort_reports(
    spark: SparkSession, folder: str, cohort: Cohort = AGED_15_TO_79
) -> DataFrame:
    """Return the reports whose population group belongs to ``cohort``."""
    tables = open_tables(spark, folder)
    return cohort.members(tables["meldung"], tables).select(*tables["meldung"].columns)


def located_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Inner-join reports to the reported districts, adding district name, state and population."""
    tables = open_tables(spark, folder)
    districts = materialize(reported_districts(tables))
    return join_dimension(tables["meldung"], districts, ["krs"], "inner", "ref")


def reports_with_cases(spark: SparkSession, folder: str) -> DataFrame:
    """Inner-join reports to their case counts."""
    tables = open_tables(spark, folder)
    return tables["meldung"].join(tables["fall"], "ref")


def zero_filled_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Return every report with its three measures, filling missing values with 0."""
    tables = open_tables(spark, folder)
    return with_counts(tables["meldung"], tables)


def fact_table_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Count report IDs by the combination of the four fact tables they appear in."""
    tables = open_tables(spark, folder)
    flags = {table.name: f"in_{table.name}" for table in FACTS}
    ids, *others = (
        tables[name].select("ref", lit(True).alias(flags[name])) for name in flags
    )
    for other in others:
        ids = ids.join(other, "ref", "full")
    return ids.fillna(False).groupBy(*flags.values()).agg(count("*").alias("refs"))


def district_day_sums(spark: SparkSession, folder: str) -> DataFrame:
    """Sum the measures for each district and day that has a report."""
    tables = open_tables(spark, folder)
    return sum_counts(tables["meldung"], tables, ["krs", "datum"], MEASURES)


def sorted_district_day_sums(spark: SparkSession, folder: str) -> DataFrame:
    """Return ``district_day_sums`` sorted by district and date, with nulls last."""
    sort_keys = asc_nulls_last("krs"), asc_nulls_last("datum")
    return district_day_sums(spark, folder).orderBy(*sort_keys)


def state_day_sums(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up the daily district sums to state level."""
    tables = open_tables(spark, folder)
    district_sums = sum_counts(
        get_dated_reports(tables), tables, ["krs", "datum"], MEASURES
    )
    return sum_by_state(district_sums, tables, ["datum"], MEASURES)


def district_running_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Compute running totals of the measures per stored district and calendar day."""
    tables = open_tables(spark, folder)
    sums = sum_counts(tables["meldung"], tables, ["krs", "datum"], MEASURES)
    districts = tables["kreis"].select("krs")
    return build_dense_series(
        sums, districts, ["krs"], MEASURES, get_daily_calendar(tables), periods=None
    )


def group_cases(spark: SparkSession, folder: str, days: int | None = 1) -> DataFrame:
    """Sum cases over the trailing ``days`` per stored group and calendar day, filling with 0."""
    tables = open_tables(spark, folder)
    sums = sum_counts(tables["meldung"], tables, ["bev", "datum"])
    groups = tables["bev_gruppe"].select("bev")
    return build_dense_series(
        sums, groups, ["bev"], CASE_MEASURES, get_daily_calendar(tables), days
    )


def group_running_cases(spark: SparkSession, folder: str) -> DataFrame:
    """Compute cumulative cases per stored group and calendar day."""
    return group_cases(spark, folder, days=None)


def group_trailing_cases(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the trailing 7-day sum of cases per stored group and calendar day."""
    return group_cases(spark, folder, days=DAYS_PER_WEEK)


def all_running_cases(spark: SparkSession, folder: str) -> DataFrame:
    """Compute total cumulative cases per calendar day, the denominator of the cumulative shares."""
    tables = open_tables(spark, folder)
    daily_cases = sum_counts(get_dated_reports(tables), tables, ["datum"])
    # The unpartitioned window is safe: its input is one row per day, regardless of report volume.
    running_total = coalesce_zero(F.sum("faelle").over(Window.orderBy("datum")))
    return (
        calendar_days(spark, folder)
        .join(daily_cases, "datum", "left")
        .withColumn("faelle", running_total)
    )


def group_day_ratios(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each group's fraction of daily cases, with and without the shares' +1 denominator."""
    tables = open_tables(spark, folder)
    cases = sum_counts(get_dated_reports(tables), tables, ["bev", "datum"])
    grid = tables["bev_gruppe"].select("bev", get_daily_calendar(tables).each_period())
    return join_daily_totals(cases, grid).withColumns(
        {
            "plain_ratio": try_divide("faelle", "all_faelle"),
            "damped_ratio": try_divide("faelle", col("all_faelle") + 1),
        }
    )


def stored_district_populations(spark: SparkSession, folder: str) -> DataFrame:
    """Return the total population of each stored district that has population rows."""
    tables = open_tables(spark, folder)
    return filter_stored_districts(get_district_populations(tables), tables)


def district_population_shares(spark: SparkSession, folder: str) -> DataFrame:
    """Return each district's population and its share of the total population."""
    tables = open_tables(spark, folder)
    total_population = tables["bevoelkerung"].agg(F.sum("anzahl")).scalar()
    return get_district_populations(tables).withColumn(
        "popshare", try_divide("population", total_population)
    )


def group_population_shares(spark: SparkSession, folder: str) -> DataFrame:
    """Return each stored group's share of the total population."""
    return population_shares(open_tables(spark, folder))


def cohort_cells(
    spark: SparkSession, folder: str, cohort: Cohort = AGED_15_TO_79
) -> DataFrame:
    """Return the population counts of a cohort's groups, with their sex and age range."""
    tables = open_tables(spark, folder)
    return (
        tables["bevoelkerung"].join(tables["bev_gruppe"], "bev").filter(cohort.holds())
    )


def cohort_populations(
    spark: SparkSession, folder: str, cohort: Cohort = AGED_15_TO_79
) -> DataFrame:
    """Sum a cohort's population for each stored district that has rows for it."""
    tables = open_tables(spark, folder)
    cohort_counts = filter_stored_districts(
        cohort.members(tables["bevoelkerung"], tables), tables
    )
    return cohort_counts.groupBy("krs").agg(total("anzahl").alias("zielpopulation"))
