"""Incidence (cases per 100,000 inhabitants): time series, age bands, peaks and concentration."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    count,
    count_if,
    date_add,
    desc,
    explode,
    min_by,
    row_number,
    struct,
    when,
)

from caseledger.functions.arithmetic import incidence, coalesce_zero, sum_columns
from caseledger.operators.calendar import DAYS_PER_WEEK, Calendar, count_days_inclusive
from caseledger.operators.series import (
    build_dense_series,
    explode_steps,
    assign_run_ids,
    rolling_sum_steps,
)
from caseledger.operators.skew import with_group_aggregates, with_preceding_sums
from caseledger.plans.facts import (
    CASE_MEASURES,
    sum_district_cases,
    get_inhabited_districts,
    population_cells,
    get_daily_calendar,
    get_weekly_calendar,
    sum_by_state,
)
from caseledger.sources.database import Tables, open_tables
from caseledger.sources.scratch import materialize


def incidence_steps(tables: Tables, days: Calendar) -> DataFrame:
    """Compute the rolling seven-day ``faelle_7d`` and ``incidence`` per inhabited district.

    Each row is a step: a date range from ``datum`` to ``until`` over which the values are constant.
    """
    cases = sum_district_cases(tables, days)
    districts = get_inhabited_districts(tables)
    return rolling_sum_steps(
        cases, districts, ["krs"], CASE_MEASURES, days, DAYS_PER_WEEK
    ).select(
        "krs",
        "datum",
        "until",
        col("faelle").alias("faelle_7d"),
        "population",
        incidence().alias("incidence"),
    )


def weekly_incidence(tables: Tables, weeks: Calendar) -> DataFrame:
    """Return ``faelle``, ``population`` and ``incidence`` for each district-week with a report."""
    cases = sum_district_cases(tables, weeks).join(
        get_inhabited_districts(tables), "krs"
    )
    return cases.withColumn("incidence", incidence())


def incidence_7d_district(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the seven-day incidence per district and day; the first six windows are partial."""
    tables = open_tables(spark, folder)
    days = get_daily_calendar(tables)
    return explode_steps(incidence_steps(tables, days), days)


def high_incidence_episodes(
    spark: SparkSession, folder: str, threshold: float = 100
) -> DataFrame:
    """Find each district's runs of consecutive days with seven-day incidence >= ``threshold``."""
    tables = open_tables(spark, folder)
    days = get_daily_calendar(tables)
    high_incidence = incidence_steps(tables, days).filter(col("incidence") >= threshold)
    return (
        assign_run_ids(high_incidence, ["krs"], "datum", "until", max_gap=1)
        .groupBy("krs", "run")
        .agg(
            F.min("datum").alias("first_day"),
            F.max("until").alias("last_day"),
            count_days_inclusive(F.min("datum"), F.max("until")).alias("day_count"),
            min_by("datum", struct(-col("faelle_7d"), "datum")).alias("peak_day"),
            F.max("incidence").alias("peak_incidence"),
            (F.max("until") == days.end).alias("ongoing"),
        )
        .drop("run")
    )


def incidence_by_age_week(spark: SparkSession, folder: str) -> DataFrame:
    """Compute weekly incidence per state and age band, all sexes combined, for a heat map."""
    tables = open_tables(spark, folder)
    weeks = get_weekly_calendar(tables)
    band_cols = ["alter_von", "alter_bis"]
    age_bands = tables["bev_gruppe"].dropna(subset=band_cols)
    cells = (
        tables["bevoelkerung"]
        .withColumnRenamed("anzahl", "population")
        .join(age_bands, "bev")
    )
    band_population = sum_by_state(cells, tables, band_cols, ["population"]).filter(
        "population > 0"
    )
    cases_by_group = sum_district_cases(tables, weeks, "bev").join(age_bands, "bev")
    cases = sum_by_state(cases_by_group, tables, [*band_cols, "week_start"])
    return build_dense_series(
        cases, band_population, ["land", *band_cols], CASE_MEASURES, weeks
    ).select(
        "land",
        *band_cols,
        "week_start",
        "faelle",
        "population",
        incidence().alias("incidence"),
    )


def age_standardized_incidence(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each district's crude and age- and sex-standardized cumulative incidence.

    The weights come from the national population and exclude groups absent from the district.
    """
    cells = population_cells(open_tables(spark, folder))
    weighted = with_group_aggregates(cells, ["bev"], "krs", weight=(F.sum, "anzahl"))
    standardized_rate = F.sum(incidence("faelle", "anzahl") * col("weight")) / F.sum(
        "weight"
    )
    districts = weighted.groupBy("krs").agg(
        *sum_columns("faelle"),
        F.sum("anzahl").alias("population"),
        standardized_rate.alias("standardized_rate"),
    )
    crude_rate = incidence().alias("crude_rate")
    return districts.select(
        "krs", "faelle", "population", crude_rate, "standardized_rate"
    )


def weekly_hotspots(spark: SparkSession, folder: str, places: int = 10) -> DataFrame:
    """Each week's districts with the highest incidence, and their place the week before.

    No week is ever ranked in full. Every task keeps its own best before the shuffle, and an
    earlier place is found by counting the districts that were ahead.
    """
    tables = open_tables(spark, folder)
    weekly_rates = materialize(
        weekly_incidence(tables, get_weekly_calendar(tables)).filter("faelle > 0")
    )
    rank_window = Window.partitionBy("week_start").orderBy(desc("incidence"), "krs")
    top_n = weekly_rates.withColumn("place", row_number().over(rank_window)).filter(
        col("place") <= places
    )

    previous_week = weekly_rates.select(
        date_add("week_start", DAYS_PER_WEEK).alias("week_start"),
        "krs",
        struct((-col("incidence")).alias("falling"), "krs").alias("standing"),
    )
    top_n_sort_keys = (
        top_n.join(previous_week, ["week_start", "krs"])
        .groupBy("week_start")
        .agg(collect_list("standing").alias("leaders"))
    )
    # Safe to broadcast: one row per week, each with at most ``places`` sort keys.
    previous_ranks = (
        previous_week.join(broadcast(top_n_sort_keys), "week_start")
        .select("week_start", "standing", explode("leaders").alias("leader"))
        .filter(col("standing") <= col("leader"))
        .groupBy("week_start", "leader.krs")
        .agg(count("*").cast("int").alias("previous_place"))
    )
    return top_n.join(previous_ranks, ["week_start", "krs"], "left").select(
        "week_start", "place", "krs", "faelle", "incidence", "previous_place"
    )


def case_concentration_weekly(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the weekly population-weighted Gini coefficient of district incidence.

    It is 0 when cases are proportional to population, and approaches 1 when they are concentrated
    in a few districts. The sum of pairwise differences is derived from a single sort: a district's
    cases are weighted by the population with a lower incidence minus the population with a higher
    one. Sorting by descending absolute incidence lets districts without cases be omitted.
    """
    tables = open_tables(spark, folder)
    weeks = get_weekly_calendar(tables)
    affected = weekly_incidence(tables, weeks).filter("faelle <> 0")
    cumulative = with_preceding_sums(
        affected.withColumn("positive", col("faelle") > 0),
        ["week_start", "positive"],
        [F.abs("incidence").desc(), "krs"],
        beyond=col("population"),
    )
    abs_cases = F.abs("faelle").cast("decimal(19,0)")
    weekly_sums = cumulative.groupBy("week_start").agg(
        *sum_columns("faelle"),
        count_if("positive").alias("affected_districts"),
        F.sum(abs_cases).alias("size"),
        F.sum(abs_cases * (2 * col("beyond") + col("population"))).alias("offset"),
    )
    national_population = get_inhabited_districts(tables).agg(
        *sum_columns("population")
    )
    pairwise_diff_sum = (col("size") * col("population") - col("offset")).cast("double")
    gini = when(
        col("faelle") > 0, pairwise_diff_sum / col("faelle") / col("population")
    )
    return (
        national_population.select("population", weeks.each_period())
        .join(weekly_sums, "week_start", "left")
        .select(
            "week_start",
            coalesce_zero("faelle").alias("faelle"),
            coalesce_zero("affected_districts").alias("affected_districts"),
            gini.alias("gini"),
        )
    )
