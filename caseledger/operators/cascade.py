"""Cascading deletes that follow the schema's foreign keys."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from caseledger.functions.arithmetic import coalesce_zero
from caseledger.operators.skew import join_dimension
from caseledger.schema import ForeignKey, Table
from caseledger.sources.database import Snapshot
from caseledger.sources.scratch import materialize


@dataclass(frozen=True)
class DeletionPlan:
    """Requested keys with their ``blocking_rows`` count, and remaining and removed rows per table."""

    requests: DataFrame
    remaining: dict[str, DataFrame] = field(default_factory=dict)
    removed: dict[str, DataFrame] = field(default_factory=dict)


def plan_deletion(snapshot: Snapshot, table: Table, keys_df: DataFrame) -> DeletionPlan:
    """Plan the deletion of the distinct keys in ``keys_df`` from ``table``, each independently.

    Child rows with a cascading foreign key are deleted recursively. A non-cascading reference to
    any affected row blocks the deletion of that key. Rows with a null foreign key are kept.
    """
    (key_col,) = table.key
    requests_df = keys_df.select(key_col, lit(0).cast("bigint").alias("blocking_rows"))
    for blocking_keys_df in _find_blocking_keys(snapshot, table):
        counts_df = blocking_keys_df.toDF(key_col).groupBy(key_col).count()
        blocking_count = (col("blocking_rows") + coalesce_zero("count")).alias(
            "blocking_rows"
        )
        requests_df = requests_df.join(counts_df, key_col, "left").select(
            key_col, blocking_count
        )

    plan = DeletionPlan(materialize(requests_df))
    _cascade_delete(
        plan, snapshot, table, plan.requests.filter("blocking_rows = 0").select(key_col)
    )
    return plan


def _find_blocking_keys(
    snapshot: Snapshot, table: Table, root_keys_df: DataFrame | None = None
) -> Iterator[DataFrame]:
    """Yield DataFrames with the root key of each descendant row that blocks a cascading delete.

    In recursive calls, ``root_keys_df`` maps the rows of ``table`` to their root key in ``_root``.
    """
    for child, fk in _iter_child_tables(snapshot, table):
        if fk.cascade and not _can_be_blocked(snapshot, child):
            continue
        child_df = snapshot[child.name]
        if root_keys_df is None:
            child_df = child_df.withColumn("_root", col(fk.column))
        else:
            child_df = join_dimension(
                child_df, root_keys_df, [fk.column], "inner", child.key[-1]
            )
        if fk.cascade:
            yield from _find_blocking_keys(
                snapshot, child, child_df.select(*child.key, "_root")
            )
        else:
            yield child_df.select("_root")


def _can_be_blocked(snapshot: Snapshot, table: Table) -> bool:
    children = _iter_child_tables(snapshot, table)
    return any(
        not fk.cascade or _can_be_blocked(snapshot, child) for child, fk in children
    )


def _cascade_delete(
    plan: DeletionPlan, snapshot: Snapshot, table: Table, keys_df: DataFrame
) -> None:
    (join_key,) = keys_df.columns
    other_key_cols = [name for name in table.key if name != join_key]
    # A table with multiple parents may already have had rows deleted through another foreign key.
    df = plan.remaining.get(table.name, snapshot[table.name])

    def join_with_keys(how: str) -> DataFrame:
        if other_key_cols:
            return join_dimension(
                df, keys_df, [join_key], how, other_key_cols[0]
            ).select(*df.columns)
        return df.join(keys_df, join_key, how).select(*df.columns)

    removed_df = join_with_keys("left_semi")
    prev_removed_df = plan.removed.get(table.name)
    plan.remaining[table.name] = join_with_keys("left_anti")
    plan.removed[table.name] = (
        removed_df if prev_removed_df is None else prev_removed_df.union(removed_df)
    )
    for child, fk in _iter_child_tables(snapshot, table):
        if fk.cascade:
            _cascade_delete(plan, snapshot, child, removed_df.select(fk.column))


def _iter_child_tables(
    snapshot: Snapshot, parent: Table
) -> Iterator[tuple[Table, ForeignKey]]:
    for table in snapshot.declared.values():
        for fk in table.foreign_keys:
            if fk.parent == parent.name and table.name in snapshot:
                yield table, fk
