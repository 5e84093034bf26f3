"""Outbreak detection: space-time clusters, epidemic waves and significant case excesses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    bool_or,
    col,
    collect_list,
    count,
    count_distinct,
    date_sub,
    exp,
    explode,
    greatest,
    inline,
    least,
    lit,
    log,
    min_by,
    monotonically_increasing_id,
    sequence,
    size,
    sort_array,
    sqrt,
    struct,
    try_divide,
    when,
)

from caseledger.functions.arithmetic import coalesce_zero, sum_columns
from caseledger.operators.calendar import DAYS_PER_WEEK, Calendar
from caseledger.operators.components import label_components
from caseledger.operators.neighbours import (
    NeighbourAggregator,
    max_over_neighbours,
    build_spanning_edges,
)
from caseledger.operators.series import build_dense_series, assign_run_ids
from caseledger.operators.skew import join_dimension
from caseledger.plans.facts import (
    CASE_MEASURES,
    sum_district_cases,
    get_inhabited_districts,
    get_daily_calendar,
    get_weekly_calendar,
)
from caseledger.plans.incidence import weekly_incidence
from caseledger.plans.regions import build_district_week_grid, get_postcode_links
from caseledger.sources.database import open_tables
from caseledger.sources.scratch import materialize


def outbreak_clusters_space_time(
    spark: SparkSession, folder: str, threshold: float = 200
) -> DataFrame:
    """Find connected components of district-weeks with an incidence of at least ``threshold``.

    Two district-weeks are connected if they are neighbouring districts in the same week, or the
    same district in consecutive weeks.
    """
    tables = open_tables(spark, folder)
    weeks = get_weekly_calendar(tables)
    hotspots = weekly_incidence(tables, weeks).filter(col("incidence") >= threshold)
    runs = materialize(
        assign_run_ids(
            hotspots, ["krs"], "week_start", "week_start", max_gap=DAYS_PER_WEEK
        )
        .groupBy("krs", "run")
        .agg(
            F.min("week_start").alias("first_week"),
            F.max("week_start").alias("last_week"),
            count("*").alias("district_weeks"),
            *sum_columns("faelle"),
        )
        .withColumn("spell", monotonically_increasing_id())
    )
    run_postcodes = join_dimension(
        get_postcode_links(tables), runs, ["krs"], "inner", "plz"
    )
    run_postcodes = run_postcodes.select("spell", "plz", _explode_weeks(weeks))
    return (
        label_components(
            runs,
            "spell",
            build_spanning_edges(run_postcodes, "spell", ["plz", "week_start"]),
        )
        .groupBy("component")
        .agg(
            F.min("first_week").alias("first_week"),
            min_by("krs", struct("first_week", "krs")).alias("first_krs"),
            F.max("last_week").alias("last_week"),
            count_distinct("krs").alias("districts"),
            *sum_columns("district_weeks", "faelle"),
        )
        .drop("component")
    )


def _explode_weeks(weeks: Calendar) -> Column:
    return explode(sequence("first_week", "last_week", weeks.interval)).alias(
        "week_start"
    )


def detect_epidemic_waves(
    spark: SparkSession,
    folder: str,
    half_width: int = 10,
    factor: float = 2,
    margin: float = 2.5,
) -> DataFrame:
    """Return each district's waves, numbered in order, with first, peak and last day and cases.

    A day's level is the centred rolling sum of cases over ``half_width`` days on either side. A
    wave starts at the trough before a significant rise and is ``ongoing`` until the level has
    fallen significantly from its peak. A change is significant if the levels differ by a ratio of
    at least ``factor`` and their square roots differ by at least ``margin``. The square root
    stabilizes the variance of counts, so the same margin suits small and large districts.

    Each of a district's cases is assigned to exactly one wave. Districts without a significant
    rise have no waves.
    """
    tables = open_tables(spark, folder)
    days = get_daily_calendar(tables)
    window_size = 2 * half_width + 1
    daily_cases = sum_district_cases(tables, days).filter("faelle > 0")
    centred_window = (
        Window.partitionBy("krs").orderBy("datum").rowsBetween(-half_width, half_width)
    )
    level = (
        F.sum("faelle").over(centred_window)
        * window_size
        / count("*").over(centred_window)
    )
    series = (
        build_dense_series(
            daily_cases, tables["kreis"].select("krs"), ["krs"], CASE_MEASURES, days
        )
        .withColumn("level", level)
        .groupBy("krs")
        .agg(sort_array(collect_list(struct("datum", "level", "faelle"))).alias("days"))
    )

    waves_started = size(F.filter("turns.starts", lambda start: start <= col("datum")))
    wave_count = size("turns.starts")
    return (
        series.withColumn("turns", _find_turning_points(col("days"), factor, margin))
        .select("krs", "turns", inline(F.filter("days", lambda day: day["faelle"] > 0)))
        .withColumn("wave", greatest(waves_started, lit(1)))
        .groupBy("krs", "wave")
        .agg(
            F.min("datum").alias("first_day"),
            min_by("datum", struct(-col("level"), "datum")).alias("peak_day"),
            F.max("datum").alias("last_day"),
            *sum_columns("faelle"),
            (F.max("level") / window_size).alias("peak_daily_mean"),
            bool_or(col("turns.rising") & (col("wave") == wave_count)).alias("ongoing"),
            F.max(wave_count).alias("waves"),
        )
        .filter("waves > 0")
        .drop("waves")
    )


def _find_turning_points(days: Column, factor: float, margin: float) -> Column:
    """Track a series' peaks and troughs, recording the trough date before each significant rise."""

    def make_state(
        rising: Column, extreme: Column, day: Column, starts: Column
    ) -> Column:
        fields = {"rising": rising, "extreme": extreme, "day": day, "starts": starts}
        return struct(*[value.alias(name) for name, value in fields.items()])

    def update_state(acc: Column, current: Column) -> Column:
        rising = acc["rising"]
        extreme = acc["extreme"]
        level = current["level"]
        low = least(level, extreme)
        high = greatest(level, extreme)
        is_significant = (high >= factor * low) & (sqrt(high) - sqrt(low) >= margin)
        is_new_extreme = when(rising, level > extreme).otherwise(level <= extreme)
        starts_with_trough = array_append(acc["starts"], acc["day"])
        starts = when(rising, acc["starts"]).otherwise(starts_with_trough)
        return (
            when(
                is_new_extreme,
                make_state(rising, level, current["datum"], acc["starts"]),
            )
            .when(is_significant, make_state(~rising, level, current["datum"], starts))
            .otherwise(acc)
        )

    initial = make_state(
        lit(False), lit(0.0), days[0]["datum"], array().cast("array<date>")
    )
    return aggregate(days, initial, update_state)


def space_time_scan(
    spark: SparkSession, folder: str, max_weeks: int = 4, significance: float = 0.05
) -> DataFrame:
    """Find areas and periods with significantly more cases than expected at the national rate.

    An area is the district ``krs``, alone or with all its neighbours, and a period is up to
    ``max_weeks`` consecutive weeks. Expected cases are the period's national cases times the area's
    population share. ``score`` is the Poisson log-likelihood ratio, divided by the case-weighted
    mean report size to correct for overdispersion, since cases are reported in batches.
    ``p_value`` is a Chernoff bound on the probability of such a score, Bonferroni-corrected for
    the number of areas and periods tested.

    A cluster is returned only if it outranks every other cluster it shares a district-week with.
    """
    tables = open_tables(spark, folder)
    weeks = get_weekly_calendar(tables)
    neighbours = NeighbourAggregator(
        get_postcode_links(tables, get_inhabited_districts(tables))
    )
    grid = build_district_week_grid(tables, weeks)
    neighbour_sums = neighbours.with_sums(
        grid, ["week_start"], cases="faelle", heads="population"
    )
    areas = grid.withColumn("districts", lit(1)).unionByName(
        neighbour_sums.selectExpr(
            "krs",
            "week_start",
            "faelle + cases AS faelle",
            "population + heads AS population",
            "neighbours + 1 AS districts",
        )
    )
    national_totals = grid.groupBy("week_start").agg(
        F.sum("faelle").alias("national"),
        F.sum("population").alias("everyone"),
        (count("*") * (2.0 * max_weeks * len(weeks))).alias("tries"),
    )

    def sum_period(length: int) -> Column:
        area_window = Window.partitionBy("krs", "districts").orderBy("week_start")
        period_window = area_window.rowsBetween(1 - length, Window.currentRow)
        population_share = col("population") / col("everyone")
        return struct(
            date_sub("week_start", DAYS_PER_WEEK * (length - 1)).alias("first_week"),
            col("week_start").alias("last_week"),
            F.sum("faelle").over(period_window).alias("faelle"),
            (F.sum("national").over(period_window) * population_share).alias(
                "expected_faelle"
            ),
        )

    report_sizes = tables["fall"].filter("anzahl > 0")
    dispersion = report_sizes.agg(F.sum(F.pow("anzahl", 2)) / F.sum("anzahl")).scalar()
    observed = col("faelle")
    expected = col("expected_faelle")
    has_excess = (observed > expected) & (expected > 0)
    score = coalesce_zero(
        when(
            has_excess,
            (observed * log(observed / expected) - observed + expected) / dispersion,
        )
    )
    clusters = (
        join_dimension(
            areas, materialize(national_totals), ["week_start"], "inner", "krs"
        )
        .withColumn(
            "periods", array(*[sum_period(length + 1) for length in range(max_weeks)])
        )
        .select("krs", "districts", "population", "tries", inline("periods"))
        .withColumns({"relative_risk": try_divide(observed, expected), "score": score})
        .withColumn("p_value", col("tries") * exp(-col("score")))
        .filter((col("first_week") >= weeks.start) & (col("p_value") <= significance))
        .drop("tries")
    )
    return _suppress_weaker_overlaps(materialize(clusters), neighbours.links, weeks)


def _suppress_weaker_overlaps(
    clusters: DataFrame, links: DataFrame, weeks: Calendar
) -> DataFrame:
    """Keep only the clusters that rank highest on every district-week they cover."""
    key_columns = ["krs", "districts", "first_week", "last_week"]
    rank_key = struct("score", *key_columns).alias("strength")
    cluster_weeks = clusters.select("*", rank_key, _explode_weeks(weeks))
    is_multi_district = col("districts") > 1

    neighbour_max = max_over_neighbours(
        links, cluster_weeks.filter(is_multi_district), "week_start", "strength"
    )
    district_max = (
        neighbour_max.unionByName(cluster_weeks.select(*neighbour_max.columns))
        .groupBy("krs", "week_start")
        .agg(F.max("strength").alias("best"))
    )
    district_max = materialize(district_max)
    area_max = max_over_neighbours(links, district_max, "week_start", "best")
    maxima = district_max.selectExpr("*", "false AS wide").union(
        area_max.selectExpr("*", "true")
    )
    suppressed = (
        cluster_weeks.withColumn("wide", is_multi_district)
        .join(maxima, ["krs", "week_start", "wide"])
        .filter(col("best") > col("strength"))
    )
    return clusters.join(suppressed, key_columns, "left_anti")
