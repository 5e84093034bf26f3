import math
from bisect import bisect_left, bisect_right

import pytest

from caseledger.plans import estimates, estimates_sql
from tests import made_up
from tests.support import sort_rows, collect_sorted, run_sql, sql_rows, write_tables


def zip_with_exact(df, sql, folder):
    expected_dtypes, exact_rows = run_sql(sql, folder)
    assert df.dtypes == expected_dtypes
    return zip(collect_sorted(df), sort_rows(exact_rows), strict=True)


def approx_count(count):
    return pytest.approx(count, abs=max(0.05 * count, 2) if count else 0)


def test_feed_profile_is_exact_except_for_distinct_counts(spark, folder):
    profile_df = estimates.approx_feed_profile(spark, folder)
    for actual, exact in zip_with_exact(profile_df, estimates_sql.FEED_PROFILE, folder):
        assert actual == (*exact[:4], approx_count(exact[4]))


def test_frequent_values_include_all_heavy_hitters_and_no_rare_values(spark, folder):
    [(row_count,)] = sql_rows("SELECT count(*) FROM case_feed", folder)
    expected_dtypes, exact_rows = run_sql(estimates_sql.KEY_FIELD_COUNTS, folder)
    frequent_df = estimates.approx_frequent_feed_values(spark, folder)
    assert frequent_df.dtypes == expected_dtypes

    exact_counts = {(field, value): count for field, value, count in exact_rows}
    estimated_counts = {
        (field, value): count for field, value, count in frequent_df.collect()
    }
    assert {
        key for key, count in exact_counts.items() if count >= 0.005 * row_count
    } <= estimated_counts.keys()
    for key, estimate in estimated_counts.items():
        assert (
            exact_counts[key] >= 0.0025 * row_count >= abs(estimate - exact_counts[key])
        )


def test_percentiles_are_within_rank_tolerance(spark, folder):
    sorted_incidences = dict(sql_rows(estimates_sql.SORTED_INCIDENCES, folder))
    rows = collect_sorted(estimates.approx_incidence_quantiles(spark, folder))
    assert [row[0] for row in rows] == sorted(sorted_incidences)
    for day, num_districts, *percentiles in rows:
        assert num_districts == len(sorted_incidences[day]) and percentiles == sorted(
            percentiles
        )
        tolerance = 0.005 * num_districts + 1
        for quantile, value in zip((0.1, 0.5, 0.9, 0.99), percentiles, strict=True):
            min_rank = bisect_left(sorted_incidences[day], value) + 1
            max_rank = bisect_right(sorted_incidences[day], value)
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= quantile * num_districts
                <= max_rank + tolerance
            )


def test_affected_district_counts_are_within_tolerance_and_zero_for_empty_periods(
    spark, folder
):
    affected_df = estimates.approx_affected_districts(spark, folder)
    for actual, exact in zip_with_exact(
        affected_df, estimates_sql.AFFECTED_DISTRICTS, folder
    ):
        assert actual == (*exact[:2], approx_count(exact[2]), approx_count(exact[3]))


def test_sampled_totals_are_within_six_standard_errors(spark, folder):
    actual = collect_sorted(estimates.approx_state_totals_from_sample(spark, folder))
    exact = sort_rows(sql_rows(estimates_sql.STATE_TOTALS, folder))
    assert [row[:2] for row in actual] == [row[:2] for row in exact]
    for (_, num_reports, sample_size, estimate, _), (
        _,
        _,
        cases,
        sum_of_squares,
    ) in zip(actual, exact):
        assert abs(sample_size - num_reports / 10) <= 2 * math.sqrt(num_reports) + 1
        assert abs(estimate - cases) <= 18 * math.sqrt(sum_of_squares)


def test_sample_is_independent_of_row_order_and_determines_standard_error(
    spark, tmp_path
):
    fact_tables = made_up.make_fact_tables([(1, None, None, 3)] * 500)
    results = []
    for step in (1, -1):
        reordered_tables = {name: rows[::step] for name, rows in fact_tables.items()}
        folder = write_tables(
            tmp_path / str(step), kreis=[(1, "SH", None)], **reordered_tables
        )
        results.append(estimates.approx_state_totals_from_sample(spark, folder).first())
    assert results[0] == results[1]
    assert results[0].faelle_estimate == 30 * results[0].sampled
    assert results[0].standard_error == math.sqrt(90 * 9 * results[0].sampled)
