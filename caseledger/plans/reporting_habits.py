"""District reporting patterns: gaps, backlog spikes, weekday effects and late-arriving data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    collect_list,
    concat,
    count,
    datediff,
    lit,
    size,
    sort_array,
    try_divide,
    unix_date,
    weekday,
)

from caseledger.functions.arithmetic import sum_columns
from caseledger.functions.parsing import parse_date
from caseledger.operators.arrival import with_running_max_date
from caseledger.operators.calendar import count_days_inclusive
from caseledger.operators.series import build_dense_series, rolling_sum_steps
from caseledger.plans.facts import (
    CASE_MEASURES,
    sum_district_cases,
    filter_stored_districts,
    get_daily_calendar,
    get_state_codes,
    sum_by_state,
)
from caseledger.sources.database import open_tables


def reporting_gaps(spark: SparkSession, folder: str, min_days: int = 7) -> DataFrame:
    """Find gaps of at least ``min_days`` consecutive days in which a district sent no reports."""
    tables = open_tables(spark, folder)
    days = get_daily_calendar(tables)
    report_counts = tables["meldung"].groupBy("krs", "datum").count()
    steps = rolling_sum_steps(
        report_counts, tables["kreis"].select("krs"), ["krs"], ["count"], days, 1
    )
    day_count = count_days_inclusive("datum", "until")
    return steps.filter((col("count") == 0) & (day_count >= min_days)).select(
        "krs",
        col("datum").alias("first_day"),
        col("until").alias("last_day"),
        day_count.alias("day_count"),
        (col("until") == days.end).alias("ongoing"),
    )


def backlog_spike_days(
    spark: SparkSession,
    folder: str,
    min_cases: int = 20,
    factor: float = 5,
    norm_days: int = 28,
) -> DataFrame:
    """Find district-days whose cases exceed ``factor`` times the median of the preceding days.

    Only candidate days need a median, so only their baseline windows are zero-filled.
    """
    tables = open_tables(spark, folder)
    days = get_daily_calendar(tables)
    baseline_window = (
        Window.partitionBy("krs")
        .orderBy(unix_date("datum"))
        .rangeBetween(-norm_days, -1)
    )
    zero_padding = array_repeat(lit(0).cast("bigint"), norm_days - size("norm"))
    sorted_cases = sort_array(concat("norm", zero_padding))
    median = (sorted_cases[(norm_days - 1) // 2] + sorted_cases[norm_days // 2]) / 2
    return (
        filter_stored_districts(sum_district_cases(tables, days), tables)
        .withColumn("norm", collect_list("faelle").over(baseline_window))
        .filter((col("faelle") >= min_cases) & (days.position() >= norm_days))
        .select("krs", "datum", "faelle", median.alias("baseline"))
        .filter(col("faelle") > factor * col("baseline"))
    )


def weekday_reporting_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each state's mean cases per weekday (1 is Monday) relative to its overall mean."""
    tables = open_tables(spark, folder)
    days = get_daily_calendar(tables)
    cases = sum_by_state(sum_district_cases(tables, days), tables, ["datum"])
    state_window = Window.partitionBy("land")
    daily_mean = F.sum("faelle").over(state_window) / F.sum("day_count").over(
        state_window
    )
    return (
        build_dense_series(
            cases, get_state_codes(tables), ["land"], CASE_MEASURES, days
        )
        .groupBy("land", (weekday("datum") + 1).alias("weekday_no"))
        .agg(count("*").cast("int").alias("day_count"), *sum_columns("faelle"))
        .withColumn("factor", try_divide(col("faelle") / col("day_count"), daily_mean))
    )


def feed_lateness_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Count feed lines by how many days they lag behind the running maximum report date.

    The distribution shows how long a day's figures remain incomplete.
    """
    feed = open_tables(spark, folder)["case_feed"]
    dated_lines = feed.select(
        "line_no", parse_date(col("meldedatum")).alias("datum")
    ).dropna()
    # The unpartitioned windows are safe: their input is one row per lag, regardless of feed size.
    running_window = Window.orderBy("lag_days")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    line_total = F.sum("line_count")
    return (
        with_running_max_date(dated_lines)
        .groupBy(datediff("latest", "datum").alias("lag_days"))
        .agg(count("*").alias("line_count"))
        .withColumn(
            "cumulative_share",
            line_total.over(running_window) / line_total.over(full_window),
        )
    )
