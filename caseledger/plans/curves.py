"""Scale-invariant similarity and clustering of districts' weekly case curves."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, exists, lit, transform, try_element_at

from caseledger.operators.clustering import cluster
from caseledger.operators.series import steps_to_arrays, rolling_sum_steps
from caseledger.operators.similarity import find_most_similar
from caseledger.plans.facts import (
    CASE_MEASURES,
    sum_district_cases,
    get_weekly_calendar,
)
from caseledger.sources.database import Tables, open_tables


def build_weekly_curves(tables: Tables, cumulative: bool) -> DataFrame:
    """Return ``(krs, curve)`` with an array of weekly or cumulative cases for each district."""
    weeks = get_weekly_calendar(tables)
    districts = tables["kreis"].select("krs")
    periods = None if cumulative else 1
    steps = rolling_sum_steps(
        sum_district_cases(tables, weeks),
        districts,
        ["krs"],
        CASE_MEASURES,
        weeks,
        periods,
    )
    return steps_to_arrays(steps, "krs", "faelle", weeks).toDF("krs", "curve")


def approx_similar_districts(
    spark: SparkSession, folder: str, top_k: int = 5
) -> DataFrame:
    """For each district with cases, find its nearest neighbours by weekly cosine similarity."""
    curves = build_weekly_curves(open_tables(spark, folder), cumulative=False)
    similar = find_most_similar(
        curves.filter(exists("curve", lambda cases: cases != 0)), top_k
    )
    return similar.toDF("krs", "place", "similar_krs", "similarity")


def cluster_district_curves(
    spark: SparkSession, folder: str, num_clusters: int = 5
) -> DataFrame:
    """Cluster districts by their cumulative weekly case curves, normalised by total cases."""
    normalized_curves = (
        build_weekly_curves(open_tables(spark, folder), cumulative=True)
        .select("krs", try_element_at("curve", lit(-1)).alias("faelle"), "curve")
        .filter("faelle > 0")
        .withColumn(
            "curve",
            transform("curve", lambda running_total: running_total / col("faelle")),
        )
    )
    return cluster(normalized_curves, "krs", "curve", num_clusters).drop("curve")
