"""Compute and apply change sets between two versions of a keyed table."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, isnull, lit, struct, when


def compute_change_set(
    old_df: DataFrame, new_df: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Return one row per changed key, with ``change_kind`` 'insert', 'update' or 'delete'.

    Inserts and updates carry the new values, deletes the old ones. The comparison is null-safe.
    """
    value_cols = [name for name in new_df.columns if name not in key_cols]
    joined_df = old_df.select(*key_cols, struct(*value_cols).alias("old")).join(
        new_df.select(*key_cols, struct(*value_cols).alias("new")),
        list(key_cols),
        "full",
    )
    change_kind = (
        when(isnull("old"), "insert").when(isnull("new"), "delete").otherwise("update")
    )
    return (
        joined_df.filter(~col("old").eqNullSafe(col("new")))
        .select(
            *key_cols,
            change_kind.alias("change_kind"),
            coalesce("new", "old").alias("row"),
        )
        .select(*key_cols, "change_kind", "row.*")
    )


def apply_changes(
    target_df: DataFrame, changes_df: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Apply the upserts and deletes from ``compute_change_set`` to ``target_df``, idempotently."""
    unchanged_df = target_df.join(changes_df, list(key_cols), "left_anti")
    return unchanged_df.unionByName(
        changes_df.filter("change_kind <> 'delete'").drop("change_kind")
    )


def union_with_label(
    dfs_by_name: Mapping[str, DataFrame], label_col: str = "table_name"
) -> DataFrame:
    """Union the DataFrames, labelling each row with its source's name. Missing columns are null."""
    labelled_dfs = (
        df.select(lit(name).alias(label_col), "*") for name, df in dfs_by_name.items()
    )
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        labelled_dfs,
    )
