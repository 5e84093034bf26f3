import random

import pytest

from caseledger.operators.components import label_components
from caseledger.operators.neighbours import NeighbourAggregator, find_nearest_source
from caseledger.plans import regions, regions_sql
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    parametrize_queries,
    sort_rows,
    collect_sorted,
    run_sql,
)

QUERY_TO_SQL = {
    regions.postcode_monthly_cases: regions_sql.POSTCODE_MONTHLY_CASES,
    regions.neighbour_incidence: regions_sql.NEIGHBOUR_INCIDENCE,
    regions.postcode_linked_regions: regions_sql.LINKED_REGIONS,
    regions.nearest_hospital_district: regions_sql.NEAREST_HOSPITALS,
}


@parametrize_queries(QUERY_TO_SQL)
def test_matches_sql(compare, query, sql):
    compare(query, sql)


@parametrize_queries(QUERY_TO_SQL)
def test_matches_sql_without_broadcasts(spread_out, awkward, query, sql):
    assert_matches_sql(query(spread_out, awkward), sql, awkward)


def test_smoothing_converges_to_fixed_point_within_tolerance(spark, folder):
    smoothed_df = regions.smooth_incidence_over_neighbours(spark, folder)
    expected_dtypes, converged_rows = run_sql(regions_sql.SMOOTHED_INCIDENCE, folder)
    assert smoothed_df.dtypes == expected_dtypes
    assert_same_rows(
        collect_sorted(smoothed_df), sort_rows(converged_rows), tolerance=0.005
    )


def test_connected_components_of_long_chains_and_star_across_partitions(spread_out):
    keys = random.Random(3).sample(range(-(2**61), 2**61), 3000)
    chains = [keys[:1500], keys[1500:2000]]
    star = keys[2000:-1]
    isolated = keys[-1:]
    edges = [edge for chain in chains for edge in zip(chain, chain[1:])]
    edges += [(key, star[0]) for key in star] + edges[:50]

    labelled_df = label_components(
        spread_out.createDataFrame([(key,) for key in keys], "key bigint"),
        "key",
        spread_out.createDataFrame(edges, "a bigint, b bigint"),
    )
    expected = [
        (key, min(component))
        for component in (*chains, star, isolated)
        for key in component
    ]
    assert collect_sorted(labelled_df) == sorted(expected)


@pytest.mark.parametrize(
    ("crowd", "overlap"), [(1, 8), (1, 2), (4, 8), (4, 0), (100, 8)]
)
def test_neighbours_are_counted_once_regardless_of_pooling_thresholds(
    spark, crowd, overlap
):
    rng = random.Random(5)
    sizes = [30, 20, 20, 8, 5, 5, 4, 3, 3, 2, 2, 2, 1]
    districts_by_postcode = [set(rng.sample(range(70), size)) for size in sizes]
    links = [
        (krs, plz)
        for plz, districts in enumerate(districts_by_postcode)
        for krs in districts
    ]
    values = {krs: rng.randrange(10**9) for krs in range(70)}

    aggregator = NeighbourAggregator(
        spark.createDataFrame(links, "krs bigint, plz bigint"), crowd, overlap
    )
    values_df = spark.createDataFrame(list(values.items()), "krs bigint, value bigint")
    expected = []
    for krs, value in values.items():
        if neighbours := set().union(
            *[districts for districts in districts_by_postcode if krs in districts]
        ) - {krs}:
            expected.append(
                (
                    krs,
                    value,
                    sum(values[neighbour] for neighbour in neighbours),
                    len(neighbours),
                )
            )
    assert (
        collect_sorted(aggregator.with_sums(values_df, [], nearby="value")) == expected
    )


def test_row_count_scales_linearly_with_overlapping_hot_postcodes(spark):
    rng, row_counts = random.Random(2), []
    for num_districts in (300, 600):
        postcodes_by_district = [
            set(rng.sample(range(40), 8)) for _ in range(num_districts)
        ]
        links = [
            (krs, plz)
            for krs, postcodes in enumerate(postcodes_by_district)
            for plz in postcodes
        ]
        aggregator = NeighbourAggregator(
            spark.createDataFrame(links, "krs bigint, plz bigint")
        )
        row_counts.append(sum(df.count() for df in vars(aggregator).values()))
    assert row_counts[1] <= 2.1 * row_counts[0]

    adjacency = [
        [i for i, other in enumerate(postcodes_by_district) if postcodes & other]
        for postcodes in postcodes_by_district
    ]
    sums_df = aggregator.with_sums(
        spark.range(num_districts).toDF("krs"), [], ids="krs"
    )
    assert collect_sorted(sums_df) == [
        (krs, sum(ids) - krs, len(ids) - 1) for krs, ids in enumerate(adjacency)
    ]


def test_nearest_source_avoids_per_hop_iteration_on_long_chain(spark, monkeypatch):
    monkeypatch.delattr("caseledger.operators.neighbours._through_postcodes")
    links_df = spark.range(999).selectExpr(
        "explode(array(id, id + 1)) AS krs", "id AS plz"
    )
    nearest_df = find_nearest_source(links_df, spark.range(1).toDF("krs"))
    assert collect_sorted(nearest_df) == [(krs, 0, krs) for krs in range(1000)]


@pytest.mark.parametrize("per_task", [1, 100])
def test_nearest_source_breaks_ties_by_smallest_id(spark, monkeypatch, per_task):
    monkeypatch.setattr("caseledger.operators.neighbours._DISTRICTS_PER_TASK", per_task)
    chain = [9, 5, 6, 7, 2, 8]
    links = [(krs, plz) for plz in range(5) for krs in chain[plz : plz + 2]] + [
        (1, 50),
        (3, 50),
    ]
    nearest_df = find_nearest_source(
        spark.createDataFrame(links, "krs bigint, plz bigint"),
        spark.createDataFrame([(9,), (2,)], "krs bigint"),
    )
    assert collect_sorted(nearest_df) == [
        (2, 2, 0),
        (5, 9, 1),
        (6, 2, 2),
        (7, 2, 1),
        (8, 2, 1),
        (9, 9, 0),
    ]
