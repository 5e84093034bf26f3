"""Case shares and population shares per demographic group."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    date_format,
    datediff,
    explode,
    greatest,
    lit,
    sort_array,
    struct,
    try_divide,
)

from caseledger.functions.arithmetic import total, sum_columns
from caseledger.operators.calendar import get_date_range, month_starts_between
from caseledger.operators.series import build_dense_series
from caseledger.plans.facts import (
    CASE_MEASURES,
    get_dated_reports,
    sum_district_cases,
    get_daily_calendar,
    get_weekly_calendar,
    sum_by_state,
    sum_counts,
)
from caseledger.sources.database import Tables, open_tables


def population_shares(tables: Tables) -> DataFrame:
    """Return ``(bev, popshare)`` for each group in ``bev_gruppe`` that has population rows."""
    population_df = tables["bevoelkerung"]
    total_population = population_df.agg(F.sum("anzahl")).scalar()
    groups_df = population_df.groupBy("bev").agg(total("anzahl").alias("population"))
    matched_df = groups_df.join(tables["bev_gruppe"], "bev")
    return matched_df.select(
        "bev", try_divide("population", total_population).alias("popshare")
    )


def join_daily_totals(cases_df: DataFrame, grid_df: DataFrame) -> DataFrame:
    """Add ``faelle`` and the daily total ``all_faelle`` to each ``(bev, datum)`` grid row.

    The daily total includes cases from null and unknown groups, which have no row in the grid.
    """
    extra_cols = [name for name in grid_df.columns if name not in ("bev", "datum")]
    counts_df = (
        grid_df.withColumn("in_grid", lit(True))
        .unionByName(cases_df, allowMissingColumns=True)
        .repartition("datum")
        .groupBy("datum", "bev")
        .agg(
            *sum_columns("faelle"),
            *[F.max(name).alias(name) for name in ("in_grid", *extra_cols)],
        )
    )
    totals_df = counts_df.withColumn(
        "all_faelle", F.sum("faelle").over(Window.partitionBy("datum"))
    )
    return totals_df.filter("in_grid").drop("in_grid")


def case_shares(tables: Tables, days: int | None = None) -> DataFrame:
    """Return ``(datum, bev, caseshare, popshare)`` per group and date, sorted by group and date.

    Without ``days``, the share is cumulative, and null while the total is zero. Otherwise it is
    computed over a trailing window of ``days`` days, with 1 added to the denominator so that a
    window without cases yields 0.
    """
    if days is not None and days < 1:
        raise ValueError(f"A period must have at least one day, not {days}.")
    cases_df = sum_counts(get_dated_reports(tables), tables, ["bev", "datum"])
    grid_df = population_shares(tables).select(
        "*", get_daily_calendar(tables).each_period()
    )

    frame_start = Window.unboundedPreceding if days is None else 1 - days
    window = (
        Window.partitionBy("bev")
        .orderBy("datum")
        .rowsBetween(frame_start, Window.currentRow)
    )
    denominator = F.sum("all_faelle").over(window) + (0 if days is None else 1)
    share = try_divide(F.sum("faelle").over(window), denominator)
    return (
        join_daily_totals(cases_df, grid_df)
        .select("datum", "bev", share.alias("caseshare"), "popshare")
        .orderBy("bev", "datum")
    )


def share_cumulative(spark: SparkSession, folder: str) -> DataFrame:
    """Return each group's cumulative case share and its population share."""
    return case_shares(open_tables(spark, folder))


def share_trailing_7d(spark: SparkSession, folder: str) -> DataFrame:
    """Return each group's trailing 7-day case share and its population share."""
    return case_shares(open_tables(spark, folder), days=7)


def share_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Return each group's share of daily new cases and its population share."""
    return case_shares(open_tables(spark, folder), days=1)


def share_series_by_group(
    spark: SparkSession, folder: str, days: int | None = 1
) -> DataFrame:
    """Collect each group's case shares into a date-ordered array for charting."""
    sorted_shares = sort_array(collect_list(struct("datum", "caseshare")))
    return (
        case_shares(open_tables(spark, folder), days)
        .groupBy("bev")
        .agg(
            F.min("datum").alias("first_day"),
            sorted_shares["caseshare"].alias("caseshares"),
            F.max("popshare").alias("popshare"),
        )
    )


def trailing_share_series(spark: SparkSession, folder: str) -> DataFrame:
    """Return the chart series of trailing 7-day shares, which smooths out weekly seasonality."""
    return share_series_by_group(spark, folder, days=7)


def month_markers(spark: SparkSession, folder: str) -> DataFrame:
    """Return each month's name and its start offset in a daily series."""
    month_starts = month_starts_between(col("first_day"), col("last_day"))
    return (
        get_date_range(open_tables(spark, folder)["meldung"])
        .select("first_day", explode(month_starts).alias("month_start"))
        .select(
            "month_start",
            date_format("month_start", "MMMM").alias("month_name"),
            greatest(datediff("month_start", "first_day"), lit(0)).alias("day_offset"),
        )
    )


def share_by_state_week(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each group's ratio of case share to population share per state and week.

    Only groups with a positive population in the state are included, so both shares sum to 1.
    """
    tables = open_tables(spark, folder)
    calendar = get_weekly_calendar(tables)
    groups_df = sum_by_state(
        tables["bevoelkerung"], tables, ["bev"], ["anzahl"]
    ).filter("anzahl > 0")
    cases_df = sum_by_state(
        sum_district_cases(tables, calendar, "bev"), tables, ["bev", "week_start"]
    )

    state_week_window = Window.partitionBy("land", "week_start")
    return (
        build_dense_series(
            cases_df, groups_df, ["land", "bev"], CASE_MEASURES, calendar
        )
        .select(
            "land",
            "bev",
            "week_start",
            "faelle",
            try_divide("faelle", F.sum("faelle").over(state_week_window)).alias(
                "caseshare"
            ),
            try_divide("anzahl", F.sum("anzahl").over(state_week_window)).alias(
                "popshare"
            ),
        )
        .withColumn("representation", try_divide("caseshare", "popshare"))
    )
