"""Analyses based on the many-to-many relationship between districts and postcodes.

Two districts are neighbours if they share a postcode.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count,
    date_add,
    lit,
    posexplode,
    sqrt,
    transform,
    zip_with,
)

from caseledger.functions.arithmetic import incidence, coalesce_zero, total
from caseledger.functions.parsing import parse_integer
from caseledger.functions.vectors import l2_norm
from caseledger.operators.calendar import Calendar, truncate_to_month
from caseledger.operators.components import label_components
from caseledger.operators.neighbours import (
    NeighbourAggregator,
    find_nearest_source,
    build_spanning_edges,
)
from caseledger.operators.series import (
    steps_to_arrays,
    build_dense_series,
    rolling_sum_steps,
)
from caseledger.operators.skew import join_dimension, with_group_aggregates
from caseledger.plans.facts import (
    CASE_MEASURES,
    get_dated_reports,
    sum_district_cases,
    get_district_populations,
    filter_stored_districts,
    get_inhabited_districts,
    get_weekly_calendar,
    sum_counts,
)
from caseledger.plans.hospitals import get_latest_bed_counts
from caseledger.schema import DISTRICT_POSTCODES, POSTCODE_FILE
from caseledger.sources.database import Tables, is_load_pending, open_tables
from caseledger.sources.scratch import materialize


def get_postcode_links(tables: Tables, districts: DataFrame | None = None) -> DataFrame:
    """Return the distinct ``(krs, plz)`` pairs, optionally restricted to ``districts``.

    Reads the loaded link table, falling back to the raw postcode file only until links are loaded.
    """
    if is_load_pending(tables, POSTCODE_FILE, DISTRICT_POSTCODES):
        parsed_codes = [
            parse_integer(col(field)) for field in ("community_code", "zipcode")
        ]
        links = (
            tables[POSTCODE_FILE.name]
            .select(parsed_codes)
            .toDF("krs", "plz")
            .dropna()
            .distinct()
        )
    else:
        links = tables[DISTRICT_POSTCODES.name]
    if districts is None:
        return links
    return join_dimension(links, districts.select("krs"), ["krs"], "left_semi", "plz")


def build_district_week_grid(tables: Tables, weeks: Calendar) -> DataFrame:
    """Materialize ``(krs, population, week_start, faelle)`` per inhabited district and week."""
    cases = sum_district_cases(tables, weeks)
    return materialize(
        build_dense_series(
            cases, get_inhabited_districts(tables), ["krs"], CASE_MEASURES, weeks
        )
    )


def postcode_monthly_cases(spark: SparkSession, folder: str) -> DataFrame:
    """Sum monthly cases per postcode, splitting a district's cases equally among its postcodes."""
    tables = open_tables(spark, folder)
    links = with_group_aggregates(
        get_postcode_links(tables), ["krs"], "plz", postcodes=(F.sum, lit(1))
    )
    allocated_cases = col("faelle") / col("postcodes")
    monthly_cases = sum_counts(
        get_dated_reports(tables), tables, ["krs", truncate_to_month()]
    )
    return (
        join_dimension(links, materialize(monthly_cases), ["krs"], "inner", "plz")
        .groupBy("plz", "month_start")
        .agg(count("*").alias("districts"), F.sum(allocated_cases).alias("faelle"))
    )


def neighbour_incidence(spark: SparkSession, folder: str) -> DataFrame:
    """Return each district's weekly incidence and the pooled incidence of its neighbours."""
    tables = open_tables(spark, folder)
    neighbours = NeighbourAggregator(
        get_postcode_links(tables, get_inhabited_districts(tables))
    )
    grid = build_district_week_grid(tables, get_weekly_calendar(tables))
    return neighbours.with_sums(
        grid, ["week_start"], cases="faelle", heads="population"
    ).select(
        "krs",
        "week_start",
        "neighbours",
        incidence().alias("incidence"),
        incidence("cases", "heads").alias("neighbour_incidence"),
    )


def smooth_incidence_over_neighbours(
    spark: SparkSession, folder: str, tolerance: float = 0.005
) -> DataFrame:
    """Iteratively smooth weekly incidence over neighbouring districts.

    At the fixed point, a district's smoothed value is the average of its raw incidence and its
    neighbours' mean smoothed value. The result is within ``tolerance`` of that fixed point.
    Districts without neighbours are unchanged. Each district's weeks are packed into one array,
    so an iteration shuffles one row per pair of neighbours.
    """
    tables = open_tables(spark, folder)
    weeks = get_weekly_calendar(tables)
    districts = get_inhabited_districts(tables)
    neighbours = NeighbourAggregator(get_postcode_links(tables, districts))
    steps = rolling_sum_steps(
        sum_district_cases(tables, weeks), districts, ["krs"], CASE_MEASURES, weeks, 1
    )
    incidence_arrays = steps_to_arrays(
        steps.withColumn("incidence", incidence()), "krs", "incidence", weeks
    )
    initial_state = materialize(incidence_arrays).withColumn(
        "smoothed", col("incidence")
    )

    def blend_with_neighbours(index: Column) -> Column:
        return (col("incidence")[index] + col("nearby")[index] / col("neighbours")) / 2

    def with_residual(state: DataFrame) -> DataFrame:
        residual = transform(
            "smoothed", lambda value, index: blend_with_neighbours(index) - value
        )
        neighbour_sums = neighbours.with_sums(state, [], nearby="smoothed")
        return materialize(
            neighbour_sums.withColumn("residual", residual).drop("nearby")
        )

    def apply_step(state: DataFrame, step_size: float) -> DataFrame:
        smoothed = zip_with(
            "smoothed", "residual", lambda value, residual: value + step_size * residual
        )
        return state.withColumn("smoothed", smoothed).select(*initial_state.columns)

    state = with_residual(initial_state)
    weighted_squares = col("neighbours") * F.pow(l2_norm("residual"), 2)
    (residual_norm,) = state.agg(sqrt(total(weighted_squares))).first()
    *step_sizes, last_step_size = _chebyshev_step_sizes(2 * residual_norm / tolerance)
    for step_size in step_sizes:
        state = with_residual(apply_step(state, step_size))

    converged = apply_step(state, last_step_size).unionByName(
        initial_state.join(state, "krs", "left_anti")
    )
    exploded_weeks = posexplode(arrays_zip("incidence", "smoothed")).alias("at", "week")
    week_start = date_add(weeks.start, col("at") * weeks.step).alias("week_start")
    return converged.select("krs", exploded_weeks).select("krs", week_start, "week.*")


def _chebyshev_step_sizes(reduction_factor: float) -> list[float]:
    """Return Chebyshev step sizes that reduce the smoothing error by ``reduction_factor``.

    This takes half as many iterations as a constant step size of 1. Smoothing solves a linear
    system whose eigenvalues lie between 1/2 and 3/2. It is symmetric when districts are weighted
    by their neighbour count, and in that norm the error is at most twice the residual and at
    least the error of any single district.
    """
    num_steps = max(1, math.ceil(math.acosh(max(reduction_factor, 1)) / math.acosh(2)))
    return [
        1 / (1 + math.cos(math.pi * (step + 0.5) / num_steps) / 2)
        for step in range(num_steps)
    ]


def postcode_linked_regions(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each district to a region: a connected component of districts sharing postcodes."""
    tables = open_tables(spark, folder)
    edges = build_spanning_edges(
        get_postcode_links(tables, tables["kreis"]), "krs", ["plz"]
    )
    districts = (
        tables["kreis"]
        .select("krs")
        .join(get_district_populations(tables), "krs", "left")
    )
    return with_group_aggregates(
        label_components(districts, "krs", edges).withColumnRenamed(
            "component", "region_id"
        ),
        ["region_id"],
        "krs",
        region_districts=(F.sum, lit(1)),
        region_population=(F.sum, coalesce_zero("population")),
    ).drop("population")


def nearest_hospital_district(spark: SparkSession, folder: str) -> DataFrame:
    """For each district, find the nearest one with hospital beds, measured in neighbour hops."""
    tables = open_tables(spark, folder)
    beds = materialize(
        filter_stored_districts(get_latest_bed_counts(tables), tables).filter(
            "betten > 0"
        )
    )
    nearest = find_nearest_source(get_postcode_links(tables, tables["kreis"]), beds)
    nearest_beds = join_dimension(
        nearest, beds.withColumnRenamed("krs", "source"), ["source"], "inner", "krs"
    )
    return (
        tables["kreis"]
        .join(nearest_beds, "krs", "left")
        .select("krs", "hops", col("source").alias("hospital_krs"), "betten")
    )
