"""Compute the running maximum of a date over a whole table without sorting or shuffling it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, explode, expr, sequence

from caseledger.operators.skew import join_dimension
from caseledger.sources.scratch import materialize

_NUM_BLOCKS = 4096


def with_running_max_date(lines: DataFrame) -> DataFrame:
    """Add ``latest``, the maximum ``datum`` over this row and all rows with a lower ``line_no``.

    A date is the running maximum from its first line until the first line of any later date. These
    ranges, at most one per date, are joined back with a range join binned into equal-width blocks
    of line numbers, so each line is compared only with the ranges that overlap its block.
    """
    dates_df = lines.groupBy(col("datum").alias("latest")).agg(
        F.min("line_no").alias("from_line"), F.max("line_no").alias("last_line")
    )
    desc_window = Window.orderBy(desc("latest"))
    superseded_at = F.min("from_line").over(
        desc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    full_window = desc_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranges_df = materialize(
        dates_df.withColumns(
            {"overtaken": superseded_at, "end": F.max("last_line").over(full_window)}
        )
        .filter("overtaken IS NULL OR from_line < overtaken")
        .selectExpr("latest", "from_line", "coalesce(overtaken - 1, end) AS to_line")
    )

    min_line, max_line = ranges_df.agg(F.min("from_line"), F.max("to_line")).first()
    block_size = 1 if min_line is None else (max_line - min_line) // _NUM_BLOCKS + 1

    def get_block_id(line_col: str) -> Column:
        return expr(f"{line_col} DIV {block_size}")

    range_blocks = explode(sequence(get_block_id("from_line"), get_block_id("to_line")))
    binned_df = lines.withColumn("_block", get_block_id("line_no"))
    joined_df = join_dimension(
        binned_df,
        ranges_df.withColumn("_block", range_blocks),
        ["_block"],
        "inner",
        "line_no",
    )
    return joined_df.filter("line_no BETWEEN from_line AND to_line").select(
        *lines.columns, "latest"
    )
