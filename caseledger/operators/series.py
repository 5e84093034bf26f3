"""Build dense time series from sparse aggregates.

Most entities have no data on most days, so the computation uses *steps*: date ranges over which an
entity's values are constant. The number of steps is proportional to the sparse input. They are
exploded into dense entity-by-day rows last, so those rows are never shuffled or sorted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    coalesce,
    col,
    collect_list,
    date_add,
    date_sub,
    datediff,
    explode,
    first,
    flatten,
    greatest,
    inline,
    isnotnull,
    isnull,
    lag,
    lead,
    sequence,
    sort_array,
    struct,
    when,
)

from caseledger.functions.arithmetic import coalesce_zero
from caseledger.operators.calendar import Calendar


def rolling_sum_steps(
    sums_df: DataFrame,
    entities_df: DataFrame,
    key_cols: Sequence[str],
    measure_cols: Sequence[str],
    calendar: Calendar,
    periods: int | None,
    sort: bool = False,
) -> DataFrame:
    """Return each entity's rolling sums over ``periods`` periods (cumulative if None) as steps.

    ``sums_df`` holds ``key_cols``, the calendar column and integer ``measure_cols``, with at most
    one row per key and period. The result has the columns of ``entities_df``, the step's first
    period in the calendar column, its last in ``until``, and the measures. An entity's steps cover
    the whole calendar. Values dated before the calendar count while they are inside the window.

    Each value is added on its own date and subtracted when it leaves the window. The entity row
    sorts before these deltas, so one shuffle handles the join, the sums and the optional ``sort``.
    """
    date_col = calendar.column
    start_date = calendar.start
    end_date = calendar.end
    entity_rows_df = entities_df.select(
        *key_cols, struct(*entities_df.columns).alias("entity")
    )
    filtered_df = sums_df.filter(col(date_col) <= end_date).select(
        *key_cols, date_col, *measure_cols
    )
    combined_df = entity_rows_df.unionByName(filtered_df, allowMissingColumns=True)
    combined_df = (
        combined_df.repartitionByRange(*key_cols)
        if sort
        else combined_df.repartition(*key_cols)
    )

    def build_delta(effective_date: Column, sign: int) -> Column:
        amounts = [
            (coalesce_zero(measure) * sign).alias(measure) for measure in measure_cols
        ]
        return struct(greatest(effective_date, start_date).alias(date_col), *amounts)

    deltas = [build_delta(col(date_col), 1)]
    if periods is not None:
        deltas.append(build_delta(date_add(date_col, periods * calendar.step), -1))

    window = Window.partitionBy(*key_cols).orderBy(date_col, isnull("entity"))
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    attribute_cols = [
        f"entity.{name}" for name in entities_df.columns if name not in key_cols
    ]
    steps_df = (
        combined_df.select(*key_cols, "entity", inline(array(*deltas)))
        .filter(col(date_col) <= end_date)
        .select(
            *key_cols,
            date_col,
            first("entity").over(cumulative_window).alias("entity"),
            coalesce(
                date_sub(lead(date_col).over(window), calendar.step), end_date
            ).alias("until"),
            *[
                F.sum(measure).over(cumulative_window).alias(measure)
                for measure in measure_cols
            ],
        )
        .filter(isnotnull("entity") & (col(date_col) <= col("until")))
        .select(*key_cols, *attribute_cols, date_col, "until", *measure_cols)
    )
    return steps_df.sortWithinPartitions(*key_cols, date_col) if sort else steps_df


def explode_steps(steps_df: DataFrame, calendar: Calendar) -> DataFrame:
    """Explode each step into one row per period, preserving the order of the steps."""
    periods = sequence(calendar.column, "until", calendar.interval)
    return steps_df.withColumn(calendar.column, explode(periods)).drop("until")


def build_dense_series(
    sums_df: DataFrame,
    entities_df: DataFrame,
    key_cols: Sequence[str],
    measure_cols: Sequence[str],
    calendar: Calendar,
    periods: int | None = 1,
) -> DataFrame:
    """Return ``rolling_sum_steps`` as one row per entity and period, with 0 for empty windows."""
    return explode_steps(
        rolling_sum_steps(
            sums_df, entities_df, key_cols, measure_cols, calendar, periods
        ),
        calendar,
    )


def assign_run_ids(
    df: DataFrame, key_cols: Sequence[str], start_col: str, end_col: str, max_gap: int
) -> DataFrame:
    """Add a ``run`` column that numbers each key's runs of consecutive rows (gaps and islands).

    A row continues a run if it starts at most ``max_gap`` days after the previous row ended. A
    key's date ranges must not overlap, so that the calendar length bounds its row count.
    """
    window = Window.partitionBy(*key_cols).orderBy(start_col)
    continues_run = datediff(start_col, lag(end_col).over(window)) <= max_gap
    flagged_df = df.withColumn("run", when(continues_run, 0).otherwise(1))
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return flagged_df.withColumn("run", F.sum("run").over(cumulative_window))


def steps_to_arrays(
    steps_df: DataFrame, key_col: str, measure_col: str, calendar: Calendar
) -> DataFrame:
    """Return one row per key, with ``measure_col`` as an array of one element per period."""
    num_periods = (datediff("until", calendar.column) / calendar.step).cast("int") + 1
    segment = struct(
        calendar.column, array_repeat(measure_col, num_periods).alias("values")
    )
    sorted_segments = sort_array(collect_list(segment))["values"]
    return steps_df.groupBy(key_col).agg(flatten(sorted_segments).alias(measure_col))
