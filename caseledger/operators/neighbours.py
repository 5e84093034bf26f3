"""Aggregation and search over districts that share a postcode, given distinct ``(krs, plz)`` links.

The links can be heavily skewed: one postcode, such as a placeholder, may cover a large share of all
districts. Such a postcode is processed as a single group, without dropping any of its districts.
"""

from __future__ import annotations

import operator
from collections import defaultdict, deque
from collections.abc import Callable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_get,
    bit_xor,
    ceil,
    col,
    collect_list,
    count,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    sort_array,
    when,
    xxhash64,
)

from caseledger.functions.vectors import elementwise_sum, scaled
from caseledger.operators.components import label_components
from caseledger.operators.skew import join_dimension, with_group_aggregates
from caseledger.session import configure_worker_pythonpath
from caseledger.sources.scratch import materialize

# Postcodes with more districts than this are treated as large (hot keys).
MAX_SMALL_POSTCODE_DISTRICTS = 32
# Inclusion-exclusion is used for districts in up to this many large postcodes.
MAX_POOL_OVERLAP = 8

_DISTRICTS_PER_TASK = 100_000


def filter_shared_postcodes(links: DataFrame) -> DataFrame:
    """Keep the links whose postcode has multiple districts, adding the count as ``districts``."""
    return with_group_aggregates(
        links, ["plz"], "krs", districts=(F.sum, lit(1))
    ).filter("districts > 1")


def build_spanning_edges(
    members_df: DataFrame, key_col: str, group_cols: Sequence[str]
) -> DataFrame:
    """Return edges that connect each group's smallest member to all its other members."""
    with_min_df = with_group_aggregates(
        members_df.select(key_col, *group_cols),
        group_cols,
        key_col,
        smallest=(F.min, key_col),
    )
    return with_min_df.filter(col(key_col) != col("smallest")).select(
        key_col, "smallest"
    )


def _through_postcodes(
    links: DataFrame,
    values_df: DataFrame,
    agg_func: Callable[[str], Column],
    value_col: str,
) -> DataFrame:
    """Aggregate ``value_col`` by postcode and then by district, grouped by the remaining columns.

    The join back to districts is salted to avoid skew: each postcode's aggregate is replicated once
    per ``_DISTRICTS_PER_TASK`` districts.
    """
    group_cols = values_df.drop("krs", value_col).columns
    agg_expr = agg_func(value_col).alias(value_col)
    num_salts = ceil(col("districts") / _DISTRICTS_PER_TASK)
    postcode_aggs_df = (
        join_dimension(links, values_df, ["krs"], "inner", "plz")
        .groupBy("plz", "districts", *group_cols)
        .agg(agg_expr)
        .withColumn("slice", explode(sequence(lit(0), num_salts - 1)))
    )
    salted_df = links.select(
        "krs", "plz", pmod(xxhash64("krs"), num_salts).alias("slice")
    )
    return (
        salted_df.join(postcode_aggs_df, ["plz", "slice"])
        .groupBy("krs", *group_cols)
        .agg(agg_expr)
    )


def max_over_neighbours(
    shared_links_df: DataFrame, values_df: DataFrame, group_col: str, value_col: str
) -> DataFrame:
    """Return the maximum ``value_col`` over each district and its neighbours, per ``group_col``."""
    values_df = values_df.select("krs", group_col, value_col)
    candidates_df = _through_postcodes(
        shared_links_df, values_df, F.max, value_col
    ).union(values_df)
    return candidates_df.groupBy("krs", group_col).agg(
        F.max(value_col).alias(value_col)
    )


def find_nearest_source(links: DataFrame, sources_df: DataFrame) -> DataFrame:
    """Return ``(krs, source, hops)`` for every district that can reach one in ``sources_df``.

    Ties go to the smallest source. A connected component that fits in one task is searched locally,
    regardless of path length. Larger components use a distributed BFS, one hop per iteration.
    """
    sources_df = materialize(sources_df.select("krs", col("krs").alias("source")))
    links = materialize(filter_shared_postcodes(links))
    districts_df = links.groupBy("krs").count().join(sources_df, "krs", "left")
    components_df = label_components(
        districts_df, "krs", build_spanning_edges(links, "krs", ["plz"])
    )
    components_df = materialize(
        with_group_aggregates(
            components_df, ["component"], "krs", size=(F.sum, "count")
        )
    )
    labelled_df = join_dimension(links, components_df, ["krs"], "inner", "plz")
    fits_in_task = col("size") <= _DISTRICTS_PER_TASK

    configure_worker_pythonpath(links.sparkSession)
    small_components = labelled_df.filter(fits_in_task).groupBy("component")
    result_dfs = [
        sources_df.withColumn("hops", lit(0)),
        small_components.applyInArrow(
            _multi_source_bfs, "krs bigint, source bigint, hops int"
        ),
    ]
    unvisited_df = materialize(labelled_df.filter(~fits_in_task).select(links.columns))
    frontier_df = sources_df
    hops = 0
    while not (unvisited_df.isEmpty() or frontier_df.isEmpty()):
        reached_df = _through_postcodes(unvisited_df, frontier_df, F.min, "source")
        unvisited_df = materialize(
            join_dimension(unvisited_df, frontier_df, ["krs"], "left_anti", "plz")
        )
        frontier_df = materialize(reached_df.join(frontier_df, "krs", "left_anti"))
        hops = hops + 1
        result_dfs.append(frontier_df.withColumn("hops", lit(hops)))
    return reduce(DataFrame.union, result_dfs)


def _multi_source_bfs(links: pa.Table) -> pa.Table:
    """Run a breadth-first search from all sources, queued in order so ties go to the smallest."""
    postcodes_by_district = defaultdict(list)
    districts_by_postcode = defaultdict(list)
    for krs, plz in zip(links["krs"].to_pylist(), links["plz"].to_pylist()):
        postcodes_by_district[krs].append(plz)
        districts_by_postcode[plz].append(krs)
    visited = set(links["source"].drop_null().to_pylist())
    queue = deque((krs, krs, 0) for krs in sorted(visited))
    results = []
    while queue:
        krs, source, hops = queue.popleft()
        for plz in postcodes_by_district[krs]:
            for neighbour in set(districts_by_postcode.pop(plz, ())) - visited:
                visited.add(neighbour)
                queue.append((neighbour, source, hops + 1))
                results.append({"krs": neighbour, "source": source, "hops": hops + 1})
    schema = pa.schema({"krs": pa.int64(), "source": pa.int64(), "hops": pa.int32()})
    return pa.Table.from_pylist(results, schema)


class NeighbourAggregator:
    """Sum values over each district's distinct neighbours, however many postcodes they share.

    Small postcodes are expanded into district pairs, at most ``max_districts`` per link. Large
    postcodes use inclusion-exclusion instead. Districts with the same set of large postcodes form
    an equivalence class (``kind``), and each non-empty subset of that set is a ``pool``. Adding
    odd-sized pools and subtracting even-sized ones counts each neighbour once, with a row count
    linear rather than quadratic in the number of kinds. A kind in more than ``max_overlap`` large
    postcodes has too many subsets, so it is paired directly with the kinds it overlaps.
    """

    def __init__(
        self,
        links: DataFrame,
        max_districts: int = MAX_SMALL_POSTCODE_DISTRICTS,
        max_overlap: int = MAX_POOL_OVERLAP,
    ):
        self.links = materialize(filter_shared_postcodes(links))
        small_postcodes_df = self.links.filter(
            col("districts") <= max_districts
        ).select("krs", "plz")
        large_postcodes_df = self.links.filter(col("districts") > max_districts).select(
            "krs", "plz"
        )

        # Each district is also paired with itself to carry its own columns through. The self-pair
        # has weight 0, or -1 to subtract the district's contribution to its own pools.
        pairs_df = (
            small_postcodes_df.join(small_postcodes_df.toDF("other", "plz"), "plz")
            .select("krs", "other")
            .distinct()
        )
        pairs_df = pairs_df.withColumn(
            "weight", (col("krs") != col("other")).cast("int")
        )
        self._pairs = materialize(pairs_df)
        self._kinds = None
        if not large_postcodes_df.isEmpty():
            self._kinds = _kinds(large_postcodes_df)
            self._pools, self._reach = _build_pools_and_weights(
                large_postcodes_df, self._kinds, max_overlap
            )
            pair_postcodes_df = join_dimension(
                self._pairs, large_postcodes_df, ["krs"], "inner", "other"
            )
            pooled_df = pair_postcodes_df.join(
                large_postcodes_df.toDF("other", "plz"), ["other", "plz"], "left_semi"
            )
            unpooled_df = self._pairs.join(pooled_df, ["krs", "other"], "left_anti")
            self._pairs = materialize(
                unpooled_df.union(self._kinds.select("krs", "krs", lit(-1)))
            )

    def with_sums(
        self, values_df: DataFrame, group_cols: Sequence[str], **sums: str
    ) -> DataFrame:
        """Add the sum over neighbours for each ``name="column"``, and a ``neighbours`` count.

        ``values_df`` must have one row per linked district and combination of ``group_cols``.
        Arrays are summed element-wise. Districts without neighbours are dropped.
        """
        passthrough_cols = [
            name for name in values_df.columns if name not in ("krs", *group_cols)
        ]
        summands = {name: col(column) for name, column in sums.items()} | {
            "neighbours": lit(1)
        }
        values_df = values_df.withColumns(summands)
        weighted_cols, sum_exprs = [], []
        for name, sql_type in values_df.select(*summands).dtypes:
            is_array = sql_type.startswith("array")
            mul_func, sum_func = (
                (scaled, elementwise_sum) if is_array else (operator.mul, F.sum)
            )
            weighted_cols.append(mul_func(col(name), col("weight")).alias(name))
            sum_exprs.append(sum_func(name).alias(name))

        is_self_pair = col("krs") == col("other")
        neighbours_df = values_df.withColumnRenamed("krs", "other")
        terms_df = join_dimension(
            self._pairs, neighbours_df, ["other"], "inner", "krs"
        ).select(
            "krs",
            *group_cols,
            *[when(is_self_pair, col(name)).alias(name) for name in passthrough_cols],
            *weighted_cols,
        )
        if self._kinds is not None:
            kind_sums_df = (
                self._kinds.join(values_df, "krs")
                .groupBy("kind", *group_cols)
                .agg(*sum_exprs)
            )
            pool_sums_df = (
                self._pools.join(kind_sums_df, "kind")
                .groupBy("pool", *group_cols)
                .agg(*sum_exprs)
            )
            pool_terms_df = join_dimension(
                self._reach, pool_sums_df, ["pool"], "inner", "kind"
            )
            net_sums_df = (
                pool_terms_df.select("kind", *group_cols, *weighted_cols)
                .groupBy("kind", *group_cols)
                .agg(*sum_exprs)
            )
            net_sums_df = join_dimension(
                self._kinds, materialize(net_sums_df), ["kind"], "inner", "krs"
            )
            terms_df = terms_df.unionByName(
                net_sums_df.drop("kind", "postcodes"), allowMissingColumns=True
            )
        return terms_df.groupBy("krs", *group_cols).agg(
            *[F.max(name).alias(name) for name in passthrough_cols], *sum_exprs
        )


def _kinds(large_postcodes_df: DataFrame) -> DataFrame:
    """Group districts by their set of large postcodes, returning ``(krs, kind, postcodes)``.

    ``kind`` is the smallest district with the same set, and ``postcodes`` is the set's size. Sets
    are compared by a 128-bit hash, since one district may have very many postcodes.
    """
    hashes = array(*[bit_xor(xxhash64(lit(seed), "plz")) for seed in range(2)])
    hashed_df = large_postcodes_df.groupBy("krs").agg(
        hashes.alias("hashes"), count("*").alias("postcodes")
    )
    return materialize(
        with_group_aggregates(hashed_df, ["hashes"], "krs", kind=(F.min, "krs")).drop(
            "hashes"
        )
    )


def _build_pools_and_weights(
    large_postcodes_df: DataFrame, kinds_df: DataFrame, max_overlap: int
) -> list[DataFrame]:
    """Return the pool memberships ``(kind, pool)`` and the terms to sum ``(kind, pool, weight)``."""
    links = materialize(
        join_dimension(
            large_postcodes_df, kinds_df.filter("krs = kind"), ["krs"], "inner", "plz"
        )
    )
    within_limit = col("postcodes") <= max_overlap

    postcode_sets_df = (
        links.filter(within_limit)
        .groupBy("kind")
        .agg(sort_array(collect_list("plz")).alias("own"))
    )
    bitmasks = explode(expr("sequence(1, shiftleft(1, size(own)) - 1)"))
    subsets_df = postcode_sets_df.withColumn("choice", bitmasks).select(
        "kind",
        F.filter("own", lambda _, i: bit_get("choice", i) == 1).alias("pool"),
        (bit_count("choice") % 2 * 2 - 1).alias("weight"),
    )

    other_kinds_df = links.select(col("kind").alias("other"), "plz")
    overlaps_df = join_dimension(
        other_kinds_df, links.filter(~within_limit), ["plz"], "inner", "other"
    ).select("kind", "other")
    overlaps_df = materialize(
        overlaps_df.union(overlaps_df.select("other", "kind")).distinct()
    )
    # The leading null keeps a single-kind pool from colliding with any pool of postcodes.
    singleton_pool = array(lit(None), "other").alias("pool")
    pools_df = subsets_df.drop("weight").union(
        overlaps_df.select("other", singleton_pool).distinct()
    )
    return [
        materialize(pools_df),
        materialize(
            subsets_df.union(overlaps_df.select("kind", singleton_pool, lit(1)))
        ),
    ]
