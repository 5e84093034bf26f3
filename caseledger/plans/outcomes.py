"""Case outcome analyses: deaths, recoveries and hospital bed pressure."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, try_divide

from caseledger.functions.arithmetic import coalesce_zero, safe_rate, total, sum_columns
from caseledger.operators.calendar import truncate_to_month
from caseledger.operators.series import build_dense_series
from caseledger.operators.skew import with_group_aggregates
from caseledger.plans.cohorts import AGED_60_PLUS
from caseledger.plans.facts import (
    CASE_MEASURES,
    get_dated_reports,
    get_district_states,
    filter_stored_districts,
    get_weekly_calendar,
    sum_by_state,
    sum_counts,
)
from caseledger.plans.hospitals import get_latest_bed_counts
from caseledger.schema import MEASURES
from caseledger.sources.database import Tables, open_tables


def _dated_reports_with_known_group(tables: Tables) -> DataFrame:
    return get_dated_reports(tables).join(tables["bev_gruppe"], "bev", "left_semi")


def case_fatality_by_group_month(spark: SparkSession, folder: str) -> DataFrame:
    """Compute fatality, recovery and cumulative fatality ratios per group and report month."""
    tables = open_tables(spark, folder)
    reports = _dated_reports_with_known_group(tables)
    running_window = Window.partitionBy("bev").orderBy("month_start")
    deaths = F.sum("todesfaelle").over(running_window)
    cases = F.sum("faelle").over(running_window)
    return sum_counts(
        reports, tables, ["bev", truncate_to_month()], MEASURES
    ).withColumns(
        {
            "fatality_ratio": try_divide("todesfaelle", "faelle"),
            "recovery_ratio": try_divide("genesen", "faelle"),
            "fatality_to_date": try_divide(deaths, cases),
        }
    )


def standardized_fatality_ratio(spark: SparkSession, folder: str) -> DataFrame:
    """Divide each district's deaths by those expected at the national rates per group and month."""
    tables = open_tables(spark, folder)
    reports = _dated_reports_with_known_group(tables)
    measures = ["faelle", "todesfaelle"]
    counts = sum_counts(reports, tables, ["krs", "bev", truncate_to_month()], measures)
    strata = with_group_aggregates(
        filter_stored_districts(counts, tables),
        ["bev", "month_start"],
        "krs",
        all_cases=(F.sum, "faelle"),
        all_deaths=(F.sum, "todesfaelle"),
    )
    expected = total(col("faelle") * try_divide("all_deaths", "all_cases"))
    districts = strata.groupBy("krs").agg(
        *sum_columns(*measures), expected.alias("expected_deaths")
    )
    return districts.withColumn("ratio", try_divide("todesfaelle", "expected_deaths"))


def open_cases_per_bed(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each district's open cases (cases minus deaths and recoveries) per hospital bed."""
    tables = open_tables(spark, folder)
    open_cases = coalesce_zero(col("faelle") - col("todesfaelle") - col("genesen"))
    return (
        tables["kreis"]
        .join(sum_counts(tables["meldung"], tables, ["krs"], MEASURES), "krs", "left")
        .join(get_latest_bed_counts(tables), "krs", "left")
        .select("krs", open_cases.alias("open_cases"), "betten")
        .withColumn("open_per_bed", safe_rate("open_cases", "betten"))
    )


def weekly_bed_pressure(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each state's weekly cases among people aged 60 and over, per 100 hospital beds."""
    tables = open_tables(spark, folder)
    weeks = get_weekly_calendar(tables)
    reports = AGED_60_PLUS.members(tables["meldung"].filter(weeks.covers()), tables)
    district_cases = sum_counts(reports, tables, ["krs", weeks.period_of()])
    state_cases = sum_by_state(district_cases, tables, ["week_start"])
    district_beds = get_district_states(tables).join(
        get_latest_bed_counts(tables), "krs", "left"
    )
    state_beds = district_beds.groupBy("land").agg(*sum_columns("betten"))
    pressure = safe_rate("faelle", "betten", per=100).alias("per_100_beds")
    series = build_dense_series(state_cases, state_beds, ["land"], CASE_MEASURES, weeks)
    return series.select("land", "week_start", "faelle", "betten", pressure)
