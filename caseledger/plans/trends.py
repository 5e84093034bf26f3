"""Trend analyses: growth rates, reproduction numbers, milestones and lead-lag correlations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    covar_pop,
    datediff,
    dayofmonth,
    exp,
    explode,
    greatest,
    inline,
    lag,
    last_day,
    least,
    lit,
    log1p,
    log2,
    sequence,
    stddev_pop,
    struct,
    try_divide,
    when,
)

from caseledger.functions.arithmetic import coalesce_zero, safe_rate, total
from caseledger.operators.calendar import (
    DAYS_PER_WEEK,
    count_days_inclusive,
    truncate_to_month,
)
from caseledger.operators.series import build_dense_series
from caseledger.plans.cohorts import AGED_60_PLUS, YOUNG_ADULTS
from caseledger.plans.facts import (
    CASE_MEASURES,
    get_dated_reports,
    sum_district_cases,
    get_daily_calendar,
    get_weekly_calendar,
    get_state_codes,
    sum_by_state,
    sum_counts,
    with_counts,
)
from caseledger.sources.database import open_tables


def weekly_growth_district(spark: SparkSession, folder: str) -> DataFrame:
    """Compute week-over-week case growth and the implied doubling time per district."""
    tables = open_tables(spark, folder)
    calendar = get_weekly_calendar(tables)
    districts_df = tables["kreis"].select("krs")
    growth_factor = col("growth_factor")
    district_window = Window.partitionBy("krs").orderBy("week_start")
    return (
        build_dense_series(
            sum_district_cases(tables, calendar),
            districts_df,
            ["krs"],
            CASE_MEASURES,
            calendar,
        )
        .withColumn("previous_faelle", lag("faelle").over(district_window))
        .withColumn("growth_factor", safe_rate("faelle", "previous_faelle"))
        .withColumn(
            "doubling_days",
            when(growth_factor > 1, DAYS_PER_WEEK / log2(growth_factor)),
        )
    )


def reproduction_number_state(
    spark: SparkSession, folder: str, generation_days: int = 4
) -> DataFrame:
    """Estimate the daily reproduction number per state.

    The estimate is the 7-day rolling case sum divided by its value ``generation_days`` earlier.
    It is null until both windows are complete.
    """
    tables = open_tables(spark, folder)
    calendar = get_daily_calendar(tables)
    cases_df = sum_by_state(sum_district_cases(tables, calendar), tables, ["datum"])
    lagged_cases = lag("faelle", generation_days).over(
        Window.partitionBy("land").orderBy("datum")
    )
    has_full_windows = calendar.position() >= DAYS_PER_WEEK - 1 + generation_days
    return (
        build_dense_series(
            cases_df,
            get_state_codes(tables),
            ["land"],
            CASE_MEASURES,
            calendar,
            periods=DAYS_PER_WEEK,
        )
        .withColumn("earlier", lagged_cases)
        .select(
            "land",
            "datum",
            col("faelle").alias("faelle_7d"),
            when(has_full_windows, safe_rate("faelle", "earlier")).alias("r_value"),
        )
    )


def district_milestones(spark: SparkSession, folder: str) -> DataFrame:
    """Return the dates of each district's first case, first death, 50% of total cases and peak."""
    tables = open_tables(spark, folder)
    daily_df = sum_counts(
        get_dated_reports(tables), tables, ["krs", "datum"], ["faelle", "todesfaelle"]
    )
    district_window = Window.partitionBy("krs")
    cases = col("faelle")
    total_cases = F.sum(cases).over(district_window)
    milestone_conditions = {
        "first_case_day": cases > 0,
        "first_death_day": col("todesfaelle") > 0,
        "half_day": (total_cases > 0)
        & (2 * F.sum(cases).over(district_window.orderBy("datum")) >= total_cases),
        "peak_day": (cases > 0) & (cases == F.max(cases).over(district_window)),
    }
    milestones_df = (
        daily_df.withColumns(milestone_conditions)
        .groupBy("krs")
        .agg(
            F.sum(cases).alias("total_faelle"),
            *[
                F.min(when(col(name), col("datum"))).alias(name)
                for name in milestone_conditions
            ],
            F.max(when(cases > 0, cases)).alias("peak_faelle"),
        )
    )
    districts_df = tables["kreis"].select("krs").join(milestones_df, "krs", "left")
    return districts_df.withColumn("total_faelle", coalesce_zero("total_faelle"))


def age_band_lead_lag(spark: SparkSession, folder: str, max_lag: int = 21) -> DataFrame:
    """Cross-correlate the daily cases of young adults and ages 60+ per state and lag.

    The lag with the highest correlation is the number of days by which young adults lead.
    """
    tables = open_tables(spark, folder)
    calendar = get_daily_calendar(tables)
    cohorts = {"young": YOUNG_ADULTS, "old": AGED_60_PLUS}
    groups_df = tables["bev_gruppe"].filter(YOUNG_ADULTS.holds() | AGED_60_PLUS.holds())
    reports_df = with_counts(
        get_dated_reports(tables).join(groups_df, "bev"), tables, CASE_MEASURES
    )
    district_cases_df = reports_df.groupBy("krs", "datum").agg(
        *[
            total(when(cohort.holds(), col("faelle"))).alias(name)
            for name, cohort in cohorts.items()
        ]
    )
    state_cases_df = sum_by_state(district_cases_df, tables, ["datum"], list(cohorts))

    lag_window = (
        Window.partitionBy("land").orderBy("datum").rowsBetween(-max_lag, max_lag)
    )
    old_cases_in_window = collect_list(
        struct(col("datum").alias("old_day"), "old")
    ).over(lag_window)
    # Compute the correlation manually: ``F.corr`` fails on a constant column in ANSI mode.
    stddev_product = stddev_pop("young") * stddev_pop("old")
    correlations_df = (
        build_dense_series(
            state_cases_df, get_state_codes(tables), ["land"], list(cohorts), calendar
        )
        .withColumn("old_nearby", old_cases_in_window)
        .select("land", "datum", "young", inline("old_nearby"))
        .groupBy("land", datediff("old_day", "datum").alias("lag_days"))
        .agg(
            count("*").alias("pair_count"),
            try_divide(covar_pop("young", "old"), stddev_product).alias("correlation"),
        )
    )
    lags = explode(sequence(lit(-max_lag), lit(max_lag))).alias("lag_days")
    all_lags_df = (
        get_state_codes(tables)
        .select("land", lags)
        .join(correlations_df, ["land", "lag_days"], "left")
    )
    return all_lags_df.withColumn("pair_count", coalesce_zero("pair_count"))


def district_growth_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Fit an exponential trend per district and month by least squares on ln(1 + daily cases).

    Only days with cases are aggregated: other days contribute 0 to ``sum_y`` and ``sum_xy``, and
    the terms in x have a closed form. Months with fewer than seven days in range are excluded.
    """
    tables = open_tables(spark, folder)
    calendar = get_daily_calendar(tables)
    x = dayofmonth("datum") - 1
    y = log1p("faelle")
    sums_df = (
        sum_district_cases(tables, calendar)
        .filter("faelle > 0")
        .groupBy("krs", truncate_to_month())
        .agg(F.sum(y).alias("sum_y"), F.sum(x * y).alias("sum_xy"))
    )

    start_date = greatest("month_start", calendar.start)
    n = count_days_inclusive(start_date, least(last_day("month_start"), calendar.end))
    mean_x = dayofmonth(start_date) - 1 + (n - 1) / 2
    slope = (coalesce_zero("sum_xy") - mean_x * coalesce_zero("sum_y")) / (
        n * (n * n - 1) / 12
    )
    return (
        tables["kreis"]
        .select("krs", calendar.each_month())
        .filter(n >= DAYS_PER_WEEK)
        .join(sums_df, ["krs", "month_start"], "left")
        .select(
            "krs",
            "month_start",
            n.alias("day_count"),
            exp(slope).alias("daily_factor"),
            exp(coalesce_zero("sum_y") / n - slope * mean_x).alias("start_level"),
        )
    )
