"""SimHash near-duplicate detection with pigeonhole blocking (Manku et al., 2007).

Fingerprints within Hamming distance d differ in at most d of their blocks. They are therefore
bucketed on every combination of all but d blocks and compared only within a bucket. Oversized
buckets are split recursively in the same way, on the bits that vary among their members, until
they fit in one task.
"""

from __future__ import annotations

from functools import partial, reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_sort,
    bit_and,
    bit_or,
    bitwise_not,
    col,
    collect_list,
    count,
    explode,
    isnull,
    lit,
    monotonically_increasing_id,
    row_number,
    shiftleft,
    size,
    struct,
    xxhash64,
)

from caseledger.llm.batches import (
    map_batches,
    sanitize_text,
    temp_column_name,
    with_computed_columns,
)
from caseledger.llm.hashing import shingle_hashes
from caseledger.operators.components import label_components, merge_trees
from caseledger.operators.skew import join_dimension, with_group_aggregates
from caseledger.sources.scratch import materialize, short_lived_shuffles

# Number of blocks per bucket key. With a distance of 3, this gives 20 keys of about 32 bits.
KEY_BLOCKS = 3


def with_simhash(
    docs: DataFrame, *, text: str = "text", shingle_words: int = 3
) -> DataFrame:
    """Add ``fingerprint``, whose bits are those set in more than half of the shingle hashes.

    The fingerprint is zero if the text is null or has no words.
    """

    def compute_fingerprints(texts: pa.Array):
        return [
            [
                _bitwise_majority(shingle_hashes(doc, shingle_words))
                for doc in texts.to_pylist()
            ]
        ]

    return with_computed_columns(
        docs, compute_fingerprints, "fingerprint bigint", sanitize_text(text)
    )


def near_duplicate_groups(
    docs: DataFrame,
    *,
    key: str = "doc_id",
    text: str = "text",
    shingle_words: int = 3,
    max_distance: int = 3,
) -> DataFrame:
    """Return ``(key, fingerprint, component_id)`` for every row, including duplicate rows.

    Fingerprints within Hamming distance ``max_distance`` are connected. ``component_id`` is the
    smallest key in the connected component; it is null only if all the component's keys are null.
    Texts without words are connected through their zero fingerprint like any others. Sharing a key
    does not connect rows.
    """
    hashed_df = with_simhash(
        docs.select(key, text).toDF("key", "text"), shingle_words=shingle_words
    )
    hashed_df = materialize(
        hashed_df.drop("text").withColumn("row", monotonically_increasing_id())
    )
    distinct_df = materialize(
        hashed_df.groupBy("fingerprint").agg(F.min("key").alias("smallest"))
    )
    clustered_df = materialize(cluster_fingerprints(distinct_df, max_distance))
    components_df = with_group_aggregates(
        clustered_df, ["component"], "fingerprint", component_id=(F.min, "smallest")
    )
    labelled_df = join_dimension(
        hashed_df, components_df, ["fingerprint"], "inner", "row"
    )
    return labelled_df.select(col("key").alias(key), "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    *,
    key: str = "doc_id",
    text: str = "text",
    shingle_words: int = 3,
    max_distance: int = 3,
) -> DataFrame:
    """Deduplicate to exactly one row, with all its columns, per ``near_duplicate_groups`` group.

    The row with the smallest key is retained. Null keys sort last and a hash of the text breaks
    ties. Among rows with the same key and text, the choice is arbitrary.
    """
    sort_key_col = temp_column_name()
    row_number_col = temp_column_name()
    sort_key = struct(isnull(key), col(key).alias("key"), xxhash64(text))
    docs = docs.withColumn(sort_key_col, sort_key)
    keyed_df = docs.select(sort_key_col, col(text).alias("text"))
    keyed_df = with_simhash(keyed_df, shingle_words=shingle_words)
    distinct_df = materialize(
        keyed_df.groupBy("fingerprint").agg(F.min(sort_key_col).alias(sort_key_col))
    )
    by_component = cluster_fingerprints(distinct_df, max_distance).groupBy("component")
    retained_keys_df = materialize(
        by_component.agg(F.min(sort_key_col).alias(sort_key_col)).select(sort_key_col)
    )
    dedup_window = Window.partitionBy(sort_key_col).orderBy(sort_key_col)
    deduped_df = docs.withColumn(
        row_number_col, row_number().over(dedup_window)
    ).filter(col(row_number_col) == 1)
    return deduped_df.join(retained_keys_df, sort_key_col, "left_semi").drop(
        sort_key_col, row_number_col
    )


def cluster_fingerprints(
    distinct_df: DataFrame, max_distance: int, bucket_size: int = 1024
) -> DataFrame:
    """Add ``component``, the smallest fingerprint in each row's connected component.

    The input must be unique on ``fingerprint``. ``bucket_size`` limits how many fingerprints are
    compared pairwise at once and does not affect the result.
    """
    if not 0 <= max_distance < bucket_size.bit_length():
        raise ValueError(
            "max_distance must lie between 0 and the binary logarithm of bucket_size."
        )
    masks = lit(_build_key_masks(max_distance)).cast("array<bigint>")
    bucketed_df = _assign_buckets(distinct_df, masks)
    edge_dfs = []
    with short_lived_shuffles(distinct_df.sparkSession):
        while True:
            varying_bits = bit_or("fingerprint").bitwiseXOR(bit_and("fingerprint"))
            sizes_df = bucketed_df.groupBy("mask", "bits").agg(
                count("*"), varying_bits.alias("varying")
            )
            oversized_df = materialize(
                sizes_df.filter(sizes_df[2] > bucket_size).drop(sizes_df[2])
            )
            if oversized_df.isEmpty():
                edge_dfs.append(_find_verified_edges(bucketed_df, max_distance))
                break
            bucketed_df = materialize(
                join_dimension(
                    bucketed_df, oversized_df, ["mask", "bits"], "left", "fingerprint"
                )
            )
            edge_dfs.append(
                _find_verified_edges(
                    bucketed_df.filter("varying IS NULL"), max_distance
                )
            )
            bucketed_df = _assign_buckets(
                bucketed_df.filter("varying IS NOT NULL"), _extend_masks(max_distance)
            )
            bucketed_df = materialize(bucketed_df.distinct())
        return label_components(
            distinct_df, "fingerprint", reduce(DataFrame.union, edge_dfs)
        )


def _bitwise_majority(hashes: np.ndarray) -> int:
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 0xFFFF):
        bits = np.unpackbits(hashes[start : start + 0xFFFF].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > len(hashes)).view(np.int64).item()


def _build_key_masks(max_distance: int) -> list[int]:
    num_blocks = max_distance + KEY_BLOCKS
    blocks = [
        sum(1 << bit for bit in range(first_bit, 64, num_blocks))
        for first_bit in range(num_blocks)
    ]
    masks = [sum(key_blocks) for key_blocks in combinations(blocks, KEY_BLOCKS)]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _extend_masks(max_distance: int) -> Column:
    """Extend a bucket's mask with each of ``max_distance + 1`` blocks of its varying bits."""
    varying_mask = col("varying")
    single_bit_masks = array(
        *[shiftleft(lit(1).cast("bigint"), bit) for bit in range(64)]
    )
    varying_bits = F.filter(
        single_bit_masks, lambda bit: bit.bitwiseAND(varying_mask) != 0
    )

    def build_mask(block: int) -> Column:
        block_bits = F.filter(
            varying_bits, lambda _, index: index % (max_distance + 1) == block
        )
        return aggregate(
            block_bits, bitwise_not(varying_mask), lambda mask, bit: mask.bitwiseOR(bit)
        )

    return array(*map(build_mask, range(max_distance + 1)))


def _assign_buckets(df: DataFrame, masks: Column) -> DataFrame:
    exploded_df = df.select("fingerprint", explode(masks).alias("mask"))
    return exploded_df.withColumn("bits", col("fingerprint").bitwiseAND(col("mask")))


def _find_verified_edges(bucketed_df: DataFrame, max_distance: int) -> DataFrame:
    buckets_df = bucketed_df.groupBy("mask", "bits").agg(
        collect_list("fingerprint").alias("members")
    )
    candidates_df = buckets_df.filter(size("members") > 1).select(array_sort("members"))
    build_forest = partial(_build_spanning_forest, max_distance=max_distance)
    return materialize(
        map_batches(candidates_df, build_forest, "node bigint, parent bigint", 1 << 15)
    )


def _build_spanning_forest(buckets: pa.ListArray, max_distance: int):
    """Return edges, at most one per member, that connect all near duplicates in each bucket."""
    members = buckets.flatten().to_numpy()
    sizes = buckets.value_lengths().to_numpy()
    bucket_ends = np.repeat(np.cumsum(sizes), sizes)
    left = np.arange(len(members))
    root = np.arange(len(members))
    for offset in range(1, sizes.max()):
        left = left[left + offset < bucket_ends[left]]
        distances = np.bitwise_count(
            (members[left] ^ members[left + offset]).view(np.uint64)
        )
        matches = left[distances <= max_distance]
        root = merge_trees(root, matches, matches + offset)
    has_parent = members != members[root]
    return members[has_parent], members[root][has_parent]
