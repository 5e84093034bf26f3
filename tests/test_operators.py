"""Test the generic operators against plain Python reference implementations on generated data."""

from datetime import date, timedelta
from itertools import accumulate

import pyarrow as pa
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, spark_partition_id

from caseledger.operators import skew
from caseledger.operators.arrival import with_running_max_date
from caseledger.operators.calendar import Calendar
from caseledger.operators.changes import apply_changes, compute_change_set
from caseledger.operators.series import build_dense_series
from caseledger.operators.skew import (
    aggregate_by,
    join_dimension,
    with_group_aggregates,
    with_preceding_sums,
)
from tests.support import sort_rows, physical_plan, collect_sorted

fast_settings = settings(
    max_examples=10,
    deadline=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
days = st.dates(date(2020, 2, 20), date(2020, 3, 20))
count_strategy = st.integers(-5, 20)


def make_df(spark, rows, ddl):
    names = [field.split()[0] for field in ddl.split(",")]
    columns = {name: [row[i] for row in rows] for i, name in enumerate(names)}
    return spark.createDataFrame(pa.table(columns), ddl)


def date_range(start, end):
    return [start + timedelta(offset) for offset in range((end - start).days + 1)]


@given(days, days)
def test_whole_weeks_lie_within_date_range(start, end):
    mondays = [
        day for day in date_range(start, end - timedelta(6)) if day.weekday() == 0
    ]
    weeks = Calendar(start, end).whole_weeks()
    assert date_range(weeks.first, weeks.last)[::7] == mondays and len(weeks) == len(
        mondays
    )


@fast_settings
@given(
    st.dictionaries(st.tuples(st.integers(0, 2), days), count_strategy, min_size=10),
    days,
    st.integers(-1, 25),
    st.sampled_from([None, 1, 2, 7]),
)
def test_dense_series_matches_rolling_sums(spark, counts, start, span_days, periods):
    calendar = Calendar(start, start + timedelta(span_days))
    sparse_df = make_df(
        spark,
        [(*key, n) for key, n in counts.items()],
        "id bigint, datum date, n bigint",
    )
    window_size = periods or 99
    expected = [
        (
            entity,
            day,
            sum(
                counts.get((entity, day - timedelta(lag)), 0)
                for lag in range(window_size)
            ),
        )
        for entity in (1, 2, 3)
        for day in date_range(calendar.first, calendar.last)
    ]
    series_df = build_dense_series(
        sparse_df, spark.range(1, 4), ["id"], ["n"], calendar, periods
    )
    assert collect_sorted(series_df) == expected


@fast_settings
@given(*[st.dictionaries(st.integers(0, 8), st.none() | st.integers(0, 1))] * 2)
def test_applying_change_set_reproduces_new_table(spark, old, new):
    old_df, new_df = (
        make_df(spark, list(rows.items()), "id bigint, n bigint") for rows in (old, new)
    )
    changes_df = compute_change_set(old_df, new_df, ["id"])
    assert {row.id for row in changes_df.collect()} == {
        key for key, _ in old.items() ^ new.items()
    }
    assert collect_sorted(apply_changes(old_df, changes_df, ["id"])) == sorted(
        new.items()
    )


@fast_settings
@given(st.dictionaries(st.integers(-(2**63), 2**63 - 1), days, max_size=40))
def test_running_max_date_handles_arbitrary_line_numbers(spark, lines):
    sorted_lines = sorted(lines.items())
    running_max = accumulate((day for _, day in sorted_lines), max)
    result_df = with_running_max_date(
        make_df(spark, list(lines.items()), "line_no bigint, datum date")
    )
    assert collect_sorted(result_df) == [
        (*line, day) for line, day in zip(sorted_lines, running_max)
    ]


SKEWED_ROWS = [(i, [1, 1, None, i % 7][i % 4], i * i % 11) for i in range(400)]


def test_group_aggregates_handle_hot_and_null_keys(spread_out):
    df = make_df(spread_out, SKEWED_ROWS, "id bigint, key bigint, n bigint")
    result_df = with_group_aggregates(
        df, ["key"], "id", total=(F.sum, "n"), first=(F.min, "id")
    )
    groups = [
        [other for other in SKEWED_ROWS if other[1] == row[1]] for row in SKEWED_ROWS
    ]
    assert collect_sorted(result_df) == [
        (*row, sum(n for _, _, n in group), group[0][0])
        for row, group in zip(SKEWED_ROWS, groups)
    ]


def test_preceding_sums_accumulate_across_range_partitions(spread_out):
    df = make_df(spread_out, SKEWED_ROWS, "id bigint, key bigint, n bigint")
    result_df = with_preceding_sums(df, ["key"], [desc("id")], before=col("n"))
    assert collect_sorted(result_df) == [
        (i, key, n, sum(row[2] for row in SKEWED_ROWS[i + 1 :] if row[1] == key))
        for i, key, n in SKEWED_ROWS
    ]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(spread_out, how):
    fact_df = make_df(spread_out, SKEWED_ROWS, "id bigint, key bigint, n bigint")
    dimension_df = make_df(
        spread_out, [(1, "hot"), (3, None), (50, "idle")], "key bigint, name string"
    )
    joined_df = join_dimension(fact_df, dimension_df, ["key"], how, "id")
    assert "Broadcast" not in physical_plan(joined_df)
    assert collect_sorted(joined_df) == sort_rows(
        fact_df.join(dimension_df, "key", how).collect()
    )


def test_salted_join_distributes_hot_key_across_partitions(spread_out):
    fact_df = spread_out.range(8000).selectExpr("id", "if(id % 10 = 0, id, 1) AS key")
    joined_df = join_dimension(
        fact_df, spread_out.range(8000).toDF("key"), ["key"], "inner", "id"
    )
    partition_sizes = [
        size for _, size in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 8000 and max(partition_sizes) < 2000


def test_join_without_hot_keys_does_not_replicate_dimension_rows(spread_out):
    fact_df = spread_out.range(8000).selectExpr("id", "id % 100 AS key")
    joined_df = join_dimension(
        fact_df, spread_out.range(8000).toDF("key"), ["key"], "inner", "id"
    )
    assert "Generate" not in physical_plan(joined_df)


@pytest.mark.parametrize("groups_per_task", [300, 1000])
def test_aggregate_by_handles_high_cardinality_with_hot_and_null_keys(
    spark, monkeypatch, groups_per_task
):
    monkeypatch.setattr(skew, "GROUPS_PER_TASK", groups_per_task)
    df = spark.range(8000).selectExpr("id", "array(id, id, 1, NULL)[id % 4] AS key")
    agg_exprs = count("*").alias("size"), F.min("id").alias("first")
    result_df = aggregate_by(df, ["key"], *agg_exprs)
    expected_df = df.groupBy("key").agg(*agg_exprs)
    assert collect_sorted(result_df) == collect_sorted(expected_df)
    partition_sizes = [
        size for _, size in result_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) <= groups_per_task

    keys_df = spark.range(10, 8000).toDF("key").hint("merge")
    assert collect_sorted(result_df.join(keys_df, "key", "anti")) == collect_sorted(
        expected_df.join(keys_df, "key", "anti")
    )
