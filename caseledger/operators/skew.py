"""Skew-resistant joins and aggregations for data with hot keys."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    broadcast,
    col,
    count,
    desc,
    explode,
    lit,
    map_from_arrays,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from caseledger.functions.arithmetic import coalesce_zero
from caseledger.sources.scratch import materialize

# Key frequencies of a stream are unknown up front, so every key gets this many salt buckets.
STREAM_SALT_BUCKETS = 64

# Maximum salt buckets per group in ``with_group_aggregates``. Empty buckets cost nothing.
GROUP_SALT_BUCKETS = 4096

# Approximate maximum number of keys per task in ``aggregate_by`` and ``anti_join_parent``.
GROUPS_PER_TASK = 500_000

# Hash bins per shuffle partition when counting keys, so that few keys collide with a hot key.
_BINS_PER_PARTITION = 256


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether the estimated size of ``rows`` is within the broadcast join threshold.

    For a stored table the estimate is its file size. For a join Spark assumes the product of
    both sides, so the check is conservative for derived DataFrames.
    """
    size_bytes = int(
        str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    )
    conf = rows.sparkSession._jsparkSession.sessionState().conf()
    return size_bytes <= conf.autoBroadcastJoinThreshold()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's initial number of shuffle partitions."""
    return spark._jsparkSession.sessionState().conf().numShufflePartitions()


def join_dimension(
    rows: DataFrame,
    dimension: DataFrame,
    keys: Sequence[str],
    how: str,
    salt_column: str,
) -> DataFrame:
    """Join a large batch or streaming DataFrame to a dimension with few rows per key.

    A small dimension is broadcast. Otherwise hot keys (all keys, for a stream) are salted by the
    high-cardinality ``salt_column`` and their dimension rows are replicated per salt bucket.
    ``how`` must not keep unmatched dimension rows.
    """
    if fits_broadcast(dimension):
        return rows.join(broadcast(dimension), list(keys), how)
    buckets = (
        lit(STREAM_SALT_BUCKETS)
        if rows.isStreaming
        else _salt_buckets_per_key(rows, keys)
    )
    if buckets is None:
        return rows.join(dimension, list(keys), how)
    replicated = dimension.withColumn("_salt", explode(sequence(lit(0), buckets - 1)))
    salted = rows.withColumn("_salt", _salt(salt_column, buckets))
    return salted.join(replicated, [*keys, "_salt"], how).drop("_salt")


def flag_key_exists(
    rows: DataFrame, parent: DataFrame, key: str, flag: str, salt_column: str
) -> DataFrame:
    """Add a boolean ``flag`` for whether ``key`` exists in ``parent``, where it must be unique."""
    parent_keys = parent.select(key, lit(True).alias(flag))
    return join_dimension(rows, parent_keys, [key], "left", salt_column).withColumn(
        flag, col(flag).isNotNull()
    )


def aggregate_by(rows: DataFrame, keys: Sequence[str], *values: Column) -> DataFrame:
    """Run ``groupBy(*keys).agg(*values)`` in bounded memory, even for high-cardinality keys.

    Spark's partial aggregation makes a task hold every key of its input split, which can be
    millions for well-compressed files. With that many keys, the rows are repartitioned first, with
    the partition count scaled to the row count. Only hot keys are still pre-aggregated.
    """
    row_count, group_count = rows.agg(
        count("*"), approx_count_distinct(xxhash64(*keys))
    ).first()
    if group_count <= GROUPS_PER_TASK:
        return rows.groupBy(*keys).agg(*values)
    num_partitions = _estimate_partitions(rows.sparkSession, row_count)
    buckets = _salt_buckets_per_key(rows, keys)
    cold_rows = rows if buckets is None else rows.filter(buckets == 1)
    cold_agg = cold_rows.repartition(num_partitions, *keys).groupBy(*keys).agg(*values)
    return (
        cold_agg
        if buckets is None
        else cold_agg.union(rows.filter(buckets > 1).groupBy(*keys).agg(*values))
    )


def anti_join_parent(rows: DataFrame, parent: DataFrame, key: str) -> DataFrame:
    """Return the ``rows`` whose ``key`` is missing from ``parent``. Expects few rows per key.

    The join strategy depends on the parent's row count, not its file size. IDs compress so well
    that Spark would otherwise broadcast millions of them, at many times their size on disk.
    """
    if (parent_count := parent.count()) > GROUPS_PER_TASK:
        num_partitions = _estimate_partitions(rows.sparkSession, parent_count)
        rows = rows.repartition(num_partitions, key)
        parent = parent.select(key).repartition(num_partitions, key).hint("merge")
    return rows.join(parent, key, "left_anti")


def _estimate_partitions(spark: SparkSession, rows: int) -> int:
    """Return a partition count for the given row count, at least the session's default.

    The estimate is rounded up to a power of two so that similarly sized tables can be joined
    without another shuffle.
    """
    return max(
        get_shuffle_partitions(spark), 1 << (rows // GROUPS_PER_TASK).bit_length()
    )


def with_group_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    salt_column: str,
    **values: tuple[Callable[[Column | str], Column], Column | str],
) -> DataFrame:
    """Add group-level aggregates to each row, specified as ``name=(F.min, "line_no")``.

    Equivalent to a window partitioned by ``keys``, but avoids sending a whole group to one task:
    each salt bucket is aggregated first and the partial results are then merged. The function must
    therefore be able to merge its own results: ``F.min``, ``F.max`` or ``F.sum``.
    """
    salted = rows.withColumn("_salt", _salt(salt_column, GROUP_SALT_BUCKETS))
    group_window = Window.partitionBy(*keys)
    aggregates = salted.groupBy(*keys, "_salt").agg(
        *[
            agg_fn(agg_fn(value)).over(group_window).alias(name)
            for name, (agg_fn, value) in values.items()
        ]
    )
    return _join_null_safe(salted, aggregates, [*keys, "_salt"]).drop("_salt")


def with_preceding_sums(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    **values: Column,
) -> DataFrame:
    """Add a per-group running sum of each named value, excluding the current row.

    Supports groups too large for one task. The rows are range-partitioned, summed within each
    partition, and offset by the totals of the preceding partitions. ``order_by`` must have no
    ties within a group.
    """
    range_partitioned = rows.repartitionByRange(*keys, *order_by)
    materialized = materialize(
        range_partitioned.withColumns({**values, "_range": spark_partition_id()})
    )

    preceding = Window.rowsBetween(Window.unboundedPreceding, -1)
    preceding_ranges = preceding.partitionBy(*keys).orderBy("_range")
    preceding_rows = preceding.partitionBy(*keys, "_range").orderBy(*order_by)
    offsets = materialized.groupBy(*keys, "_range").agg(
        *[
            coalesce_zero(F.sum(F.sum(name)).over(preceding_ranges)).alias(f"_{name}")
            for name in values
        ]
    )
    sums = [
        (col(f"_{name}") + coalesce_zero(F.sum(name).over(preceding_rows))).alias(name)
        for name in values
    ]
    return _join_null_safe(materialized, offsets, [*keys, "_range"]).select(
        *rows.columns, *sums
    )


def _salt_buckets_per_key(rows: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return an expression for each key's number of salt buckets, or None if no key is hot.

    A key is hot if it fills over half an average partition, so there are few enough to collect.
    Buckets are much smaller than a partition because several may hash to the same one. Keys are
    counted by hash bin, which bounds memory and shuffle size at any cardinality; keys that share
    a bin with a hot key are salted too.
    """
    num_partitions = get_shuffle_partitions(rows.sparkSession)
    key_hash = xxhash64(*[col(name).cast("string") for name in keys])
    key_bin = pmod(key_hash, lit(_BINS_PER_PARTITION * num_partitions))
    bin_counts = rows.select(key_bin.alias("key")).rollup("key").count()
    top_bins = dict(bin_counts.orderBy(desc("count")).take(2 * num_partitions + 1))
    total_rows = top_bins.pop(None, 0)
    fill_ratios = {
        bin_id: size * num_partitions / total_rows for bin_id, size in top_bins.items()
    }
    hot_bins = {
        bin_id: math.ceil(16 * ratio)
        for bin_id, ratio in fill_ratios.items()
        if ratio > 0.5
    }
    if not hot_bins:
        return None
    hot_bin_ids = lit(list(hot_bins)).cast("array<bigint>")
    buckets_by_bin = map_from_arrays(hot_bin_ids, lit(list(hot_bins.values())))
    return when(key_bin.isin(*hot_bins), buckets_by_bin[key_bin]).otherwise(1)


def _salt(column: str, buckets: int | Column) -> Column:
    return pmod(xxhash64(column), lit(buckets)).cast("int")


def _join_null_safe(
    rows: DataFrame, aggregates: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Join rows to their own aggregates on ``keys`` using null-safe equality."""
    aliases = {key: f"_of_{key}" for key in keys}
    conditions = [col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
    return rows.join(aggregates.withColumnsRenamed(aliases), conditions).drop(
        *aliases.values()
    )
