"""Fast approximate analyses that use sketches and sampling to run in bounded memory."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    length,
    lit,
    percentile_approx,
    spark_partition_id,
    sqrt,
    struct,
    when,
    xxhash64,
)

from caseledger.functions.arithmetic import coalesce_zero, total, sum_columns
from caseledger.operators.series import explode_steps
from caseledger.plans.facts import (
    CASE_MEASURES,
    get_daily_calendar,
    sum_by_state,
    with_counts,
)
from caseledger.plans.incidence import incidence_steps
from caseledger.sources.database import open_tables

KEY_FIELDS = ("fid", "idlandkreis", "geschlecht", "altersgruppe", "meldedatum")

# HyperLogLog sketches use 2**14 registers, for a standard error of 0.8%.
_REGISTER_BITS = 14

# Pre-merge the sketches of a large scan in this many buckets so no single task merges them all.
_MERGE_BUCKETS = 256


def _merge_bucket() -> Column:
    return (spark_partition_id() % _MERGE_BUCKETS).alias("lane")


def approx_feed_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile each feed column: nulls, empty strings, max length and approximate distinct count."""
    feed = open_tables(spark, folder)["case_feed"].drop("line_no")

    def profile_column(name: str) -> Column:
        value = col(name)
        # Hash the values so that empty strings are counted; the sketch would skip them.
        hashed = when(value.isNotNull(), xxhash64(value))
        return struct(
            lit(name).alias("column_name"),
            count_if(value.isNull()).alias("null_count"),
            count_if(value == "").alias("empty_count"),
            F.max(length(value)).alias("max_length"),
            hll_sketch_agg(hashed, _REGISTER_BITS).alias("sketch"),
        )

    profiles = array(*map(profile_column, feed.columns)).alias("profiles")
    partial_profiles = feed.groupBy(_merge_bucket()).agg(profiles).drop("lane")
    empty_profiles = feed.filter(lit(False)).agg(profiles)
    return (
        partial_profiles.union(empty_profiles)
        .select(inline("profiles"))
        .groupBy("column_name")
        .agg(
            *sum_columns("null_count", "empty_count"),
            F.max("max_length").alias("max_length"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("distinct_estimate"),
        )
    )


def approx_frequent_feed_values(
    spark: SparkSession, folder: str, min_share: float = 0.005
) -> DataFrame:
    """Find heavy hitters in the feed's key fields, such as a hot district or a placeholder ID.

    Returns every value with a frequency of at least ``min_share``, and none below half of that.
    """
    feed = open_tables(spark, folder)["case_feed"]
    # The sketch's error is at most 3.5 / max_tracked of the row count, i.e. min_share / 8.
    max_tracked = math.ceil(28 / min_share)
    top_k = math.ceil(2 / min_share)
    sketch_exprs = [
        f"approx_top_k_accumulate({name}, {max_tracked}) AS {name}"
        for name in KEY_FIELDS
    ]
    top_k_expr = f"approx_top_k_estimate(approx_top_k_combine(sketch, {max_tracked}), {top_k}) AS top"
    return (
        feed.groupBy(_merge_bucket())
        .agg(count("*").alias("lines"), *map(expr, sketch_exprs))
        .unpivot("lines", list(KEY_FIELDS), "column_name", "sketch")
        .groupBy("column_name")
        .agg(*sum_columns("lines"), expr(top_k_expr))
        .select(
            "column_name", "lines", inline("top").alias("field_value", "count_estimate")
        )
        .filter(col("count_estimate") >= 0.75 * min_share * col("lines"))
        .filter(isnotnull("field_value"))
        .drop("lines")
    )


def approx_incidence_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily percentiles of district seven-day incidence, with at most 0.1% rank error."""
    tables = open_tables(spark, folder)
    days = get_daily_calendar(tables)
    percents = (10, 50, 90, 99)
    percentiles = percentile_approx(
        "incidence", [percent / 100 for percent in percents], 1000
    )
    return (
        explode_steps(incidence_steps(tables, days), days)
        .groupBy("datum")
        .agg(
            count("*").alias("districts"),
            *[
                percentiles[i].alias(f"p{percent}")
                for i, percent in enumerate(percents)
            ],
        )
    )


def approx_affected_districts(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the number of districts with cases in the last 7 and 28 days, per group and day.

    Builds one HyperLogLog sketch per group and day, then unions them over each rolling window.
    """
    tables = open_tables(spark, folder)
    daily_sketches = (
        tables["meldung"]
        .join(tables["fall"].filter("anzahl > 0"), "ref", "left_semi")
        .groupBy("bev", "datum")
        .agg(hll_sketch_agg("krs", _REGISTER_BITS).alias("sketch"))
    )

    def count_districts(days: int) -> Column:
        window = (
            Window.partitionBy("bev")
            .orderBy("datum")
            .rowsBetween(1 - days, Window.currentRow)
        )
        estimate = hll_sketch_estimate(hll_union_agg("sketch").over(window))
        return coalesce_zero(estimate).alias(f"districts_{days}d")

    date_spine = tables["bev_gruppe"].select(
        "bev", get_daily_calendar(tables).each_period()
    )
    dense_sketches = date_spine.join(daily_sketches, ["bev", "datum"], "left")
    return dense_sketches.select(
        "bev", "datum", count_districts(7), count_districts(28)
    )


def approx_state_totals_from_sample(
    spark: SparkSession, folder: str, one_in: int = 10
) -> DataFrame:
    """Estimate each state's cases and standard error from a ``1 / one_in`` sample of reports.

    Sampling uses a hash of the report ID. This makes it deterministic and lets the same filter
    apply to the counts table, so both sides are sampled before the join.
    """
    tables = open_tables(spark, folder)
    in_sample = xxhash64("ref") <= -(2**63) + (2**64 - 1) // one_in
    sampled_tables = {
        name: tables[name].filter(in_sample) for name in ("meldung", "fall")
    }
    sample = with_counts(sampled_tables["meldung"], sampled_tables, CASE_MEASURES)
    sample_sums = sample.groupBy("krs").agg(
        count("*").alias("sampled"),
        *sum_columns("faelle"),
        total(F.pow("faelle", 2)).alias("squares"),
    )
    report_counts = tables["meldung"].groupBy("krs").agg(count("*").alias("reports"))
    measures = ["reports", "sampled", "faelle", "squares"]
    return sum_by_state(
        report_counts.join(sample_sums, "krs", "left"), tables, [], measures
    ).select(
        "land",
        "reports",
        "sampled",
        (col("faelle") * one_in).alias("faelle_estimate"),
        sqrt(col("squares") * (one_in * (one_in - 1))).alias("standard_error"),
    )
