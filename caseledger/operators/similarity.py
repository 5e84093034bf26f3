"""Approximate nearest neighbours by cosine similarity.

Vectors are sorted by random-hyperplane LSH signatures, which places similar ones close together
(Charikar, "Similarity Estimation Techniques from Rounding Algorithms", 2002). Each ordering is
split into equal-sized blocks that are searched by brute force. Blocks are assigned by position
rather than by hash value, so duplicate vectors cannot skew the block sizes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    desc,
    floor,
    lit,
    posexplode,
    row_number,
    xxhash64,
)

from caseledger.functions.vectors import l2_norm, scaled
from caseledger.operators.skew import with_preceding_sums
from caseledger.sources.scratch import materialize

_NUM_HYPERPLANES = 48


def find_most_similar(
    vectors_df: DataFrame,
    k: int,
    block_size: int = 512,
    num_orderings: int | None = None,
) -> DataFrame:
    """Return ``(key, place, other, similarity)`` for each key's top ``k`` matches, or all if fewer.

    ``vectors_df`` has a 64-bit key and a non-zero numeric array of fixed length. Similarities are
    exact, but a better match may be missed. Raising ``num_orderings`` improves recall. Its default
    scales with the cube root of the number of blocks, which keeps recall stable as the input grows.
    """
    if block_size < 2 * (k + 1):
        raise ValueError(
            f"Blocks of {block_size} are too small to hold {k} neighbours each."
        )
    # Keep the norm as a column until materialized, or Spark would recompute it for each element.
    normalized_df = materialize(
        vectors_df.toDF("key", "vector")
        .withColumn("length", l2_norm("vector"))
        .select("key", scaled("vector", 1 / col("length")).alias("unit"), "length")
    ).drop("length")
    dim_stats_df = (
        normalized_df.select(posexplode("unit"))
        .groupBy("pos")
        .agg(avg("col"), count("*"))
    )
    dim_stats = sorted(dim_stats_df.collect())
    centroid = np.array([mean for _, mean, _ in dim_stats])
    num_vectors = dim_stats[0][2] if dim_stats else 1

    num_blocks = math.ceil(num_vectors / block_size)
    num_orderings = num_orderings or (
        1 if num_blocks == 1 else math.ceil(4 * num_blocks ** (1 / 3))
    )
    tie_breakers = [xxhash64("key", "order"), "key"]
    ranked_df = with_preceding_sums(
        _compute_lsh_signatures(normalized_df, centroid, num_orderings),
        ["order"],
        ["signature", *tie_breakers],
        at=lit(1),
    )
    blocks_df = ranked_df.select(
        "key", "order", floor(col("at") / num_vectors * num_blocks).alias("block")
    )
    candidates_df = _search_blocks(blocks_df.join(normalized_df, "key"), k)

    rank_window = Window.partitionBy("key").orderBy(desc("similarity"), "other")
    return (
        candidates_df.repartition("key")
        .groupBy("key", "other")
        .agg(F.max("similarity").alias("similarity"))
        .select(
            "key", row_number().over(rank_window).alias("place"), "other", "similarity"
        )
        .filter(col("place") <= k)
    )


def _compute_lsh_signatures(
    normalized_df: DataFrame, centroid: np.ndarray, num_orderings: int
) -> DataFrame:
    """Return a signature per key and ordering, with one bit per hyperplane through the centroid."""

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            centred = (
                batch["unit"].flatten().to_numpy().reshape(-1, len(centroid)) - centroid
            )
            for ordering in range(num_orderings):
                hyperplanes = np.random.default_rng(ordering).normal(
                    size=(len(centroid), _NUM_HYPERPLANES)
                )
                signature = (centred @ hyperplanes > 0) @ (
                    1 << np.arange(_NUM_HYPERPLANES)
                )
                columns = [batch["key"], np.full(len(batch), ordering), signature]
                yield pa.record_batch(columns, ["key", "order", "signature"])

    return normalized_df.mapInArrow(
        hash_batches, "key bigint, order bigint, signature bigint"
    )


def _search_blocks(blocks_df: DataFrame, k: int) -> DataFrame:
    def find_top_k(block: pa.Table) -> pa.Table:
        keys = block["key"].to_numpy()
        num_neighbours = min(k, len(block) - 1)
        unit_vectors = (
            block["unit"].combine_chunks().flatten().to_numpy().reshape(len(keys), -1)
        )
        similarities = np.clip(unit_vectors @ unit_vectors.T, -1, 1)
        np.fill_diagonal(similarities, -np.inf)
        top_indices = np.argpartition(-similarities, num_neighbours, axis=1)[
            :, :num_neighbours
        ]
        columns = [
            keys.repeat(num_neighbours),
            keys[top_indices],
            np.take_along_axis(similarities, top_indices, axis=1),
        ]
        return pa.table(
            [column.ravel() for column in columns], ["key", "other", "similarity"]
        )

    schema = "key bigint, other bigint, similarity double"
    return blocks_df.groupBy("order", "block").applyInArrow(find_top_k, schema)
