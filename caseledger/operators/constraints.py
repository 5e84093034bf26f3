"""Validate type, length, primary key and foreign key constraints on whole tables.

Parquet enforces none of these. Input rows are ordered by ``line_no``. Each check sets ``reason``
on the rows that fail it, unless an earlier check has already done so.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    isnotnull,
    isnull,
    length,
    lit,
    min_by,
    struct,
    to_json,
    when,
)

from caseledger.functions.parsing import parse_integer
from caseledger.operators.skew import flag_key_exists, join_dimension
from caseledger.schema import Table
from caseledger.sources.scratch import materialize


class ValidationResult(NamedTuple):
    """The accepted rows, cast to the table schema, and a log of the rejected rows."""

    accepted: DataFrame
    rejected: DataFrame


def mark_rejected(df: DataFrame, condition: Column, reason: str) -> DataFrame:
    """Set ``reason`` on the rows that match ``condition`` and are not already rejected."""
    return df.withColumn("reason", coalesce("reason", when(condition, reason)))


def conform_to_schema(
    input_df: DataFrame, table: Table, terse: bool = False
) -> DataFrame:
    """Cast to the table schema, keeping ``line_no`` and adding ``offered`` and ``reason``.

    ``offered`` holds the raw input values as JSON. With ``terse``, it is null where they can be
    reconstructed exactly from the cast values. Only key and required columns must be non-null.
    """
    cast_cols = {
        name: (
            F.col(name).try_cast(sql_type)
            if sql_type not in ("int", "bigint")
            else parse_integer(F.col(name).cast("string")).try_cast(sql_type)
        )
        for name, sql_type in table.columns.items()
    }
    violations = [
        *[
            when(isnull(name), f"missing_{name}")
            for name in (*table.key, *table.required)
        ],
        *[
            when(
                isnotnull(name) & isnull(cast_cols[name]),
                (
                    f"non_integer_{name}"
                    if sql_type in ("int", "bigint")
                    else f"invalid_{name}"
                ),
            )
            for name, sql_type in table.columns.items()
            if sql_type != "string"
        ],
        *[
            when(length(name) > max_length, f"too_long_{name}")
            for name, max_length in table.max_lengths.items()
        ],
    ]
    raw_json = to_json(struct(*table.columns))
    if terse:
        round_trip_checks = [
            (
                cast_cols[name].cast(source_type).eqNullSafe(F.col(name))
                if source_type == "string"
                else lit(source_type == table.columns[name])
            )
            for name, source_type in _get_source_types(input_df, table).items()
        ]
        raw_json = when(~reduce(and_, round_trip_checks), raw_json)
    return input_df.select(
        "line_no",
        *[col.alias(name) for name, col in cast_cols.items()],
        raw_json.alias("offered"),
        coalesce(*violations).alias("reason"),
    )


def check_foreign_keys(
    df: DataFrame, table: Table, parent_dfs: Mapping[str, DataFrame]
) -> DataFrame:
    """Reject rows that reference a missing parent row. Null foreign keys are allowed."""
    for fk in table.foreign_keys:
        flagged_df = flag_key_exists(
            df, parent_dfs[fk.parent], fk.column, "_known", "line_no"
        )
        is_orphan = isnotnull(fk.column) & ~F.col("_known")
        df = mark_rejected(flagged_df, is_orphan, f"unknown_{fk.column}").select(
            *df.columns
        )
    return df


def deduplicate_by_key(
    df: DataFrame, key_cols: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Keep the row with the lowest ``line_no`` per key, adding any per-key ``aggregates``.

    Using an aggregation lets each task reduce hot keys map-side, before the shuffle.
    """
    value_cols = [name for name in df.columns if name not in (*key_cols, "line_no")]
    first_values = [min_by(name, "line_no").alias(name) for name in value_cols]
    extra_aggs = [agg.alias(name) for name, agg in aggregates.items()]
    deduped_df = df.groupBy(*key_cols).agg(
        F.min("line_no").alias("line_no"), *first_values, *extra_aggs
    )
    return deduped_df.select(*df.columns, *aggregates)


def validate_rows(
    input_df: DataFrame,
    table: Table,
    parent_dfs: Mapping[str, DataFrame],
    stored: DataFrame | None = None,
) -> ValidationResult:
    """Validate rows for ``table``, accepting the first valid row of each key not in ``stored``.

    An invalid row never blocks a later one with its key. Every row is either accepted or rejected.

    A single pass materializes the first row per key and reason, from which both outputs are
    derived. The input is only read again if there are duplicates, to add them to the rejected rows.
    """
    key_cols = list(table.key)
    dedup_cols = [*table.key, "reason"]
    checked_df = check_foreign_keys(
        conform_to_schema(input_df, table, terse=True), table, parent_dfs
    )
    deduped_df = materialize(
        deduplicate_by_key(checked_df, dedup_cols, _offers=count("*"))
    )
    accepted_df = deduped_df.filter(isnull("reason"))
    rejected_df = deduped_df.filter(isnotnull("reason"))
    if stored is not None:
        rejected_df = rejected_df.unionByName(
            accepted_df.join(stored, key_cols, "left_semi")
        )
        accepted_df = accepted_df.join(stored, key_cols, "left_anti")

    has_duplicates = F.col("_offers") > 1
    rejected_df = rejected_df.filter(~has_duplicates).drop("_offers")
    if not deduped_df.filter(has_duplicates).isEmpty():
        # Wrapping the join key in a struct makes the join null-safe.
        join_key = struct(*dedup_cols).alias("_group")
        dup_keys_df = materialize(deduped_df.filter(has_duplicates).select(join_key))
        dups_df = join_dimension(
            checked_df.select("*", join_key),
            dup_keys_df,
            ["_group"],
            "left_semi",
            "line_no",
        )
        rejected_dups_df = dups_df.join(
            accepted_df.filter(has_duplicates), [*key_cols, "line_no"], "left_anti"
        )
        rejected_df = rejected_df.unionByName(rejected_dups_df.drop("_group"))

    raw_cols = [
        F.col(name).cast(source_type).alias(name) if source_type == "string" else name
        for name, source_type in _get_source_types(input_df, table).items()
    ]
    rejection_log_df = rejected_df.select(
        lit(table.name).alias("table_name"),
        "line_no",
        coalesce("reason", lit("duplicate_key")).alias("reason"),
        coalesce("offered", to_json(struct(*raw_cols))).alias("offered"),
    )
    return ValidationResult(accepted_df.select(*table.columns), rejection_log_df)


def _get_source_types(input_df: DataFrame, table: Table) -> dict[str, str]:
    return dict(input_df.select(*table.columns).toDF(*table.columns).dtypes)
