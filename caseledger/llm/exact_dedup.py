"""Incremental exact deduplication of a corpus that is ingested in batches.

Each batch is written as an immutable snapshot containing its distinct texts bucketed by SHA-256,
binary fuse filters over the digests first seen in that batch, and the digest of every row. A new
batch's digests are probed against the filters of all snapshots. Only the filter hits are shuffled
to the buckets, and only the matching texts are returned for a byte-for-byte comparison, so the
stored corpus is never shuffled. Duplicates within a batch are grouped separately, with map-side
partial aggregation.
"""

from __future__ import annotations

from dataclasses import asdict
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    explode,
    get,
    isnull,
    lit,
    lower,
    monotonically_increasing_id,
    pmod,
    raise_error,
    sequence,
    sha2,
    size,
    struct,
    unhex,
    when,
    xxhash64,
)

from caseledger.llm.fuse_filter import FuseFilter
from caseledger.operators.skew import join_dimension, get_shuffle_partitions
from caseledger.session import configure_worker_pythonpath
from caseledger.sources.database import Database, Snapshot
from caseledger.sources.scratch import (
    materialize,
    new_scratch_path,
    short_lived_shuffles,
)
from caseledger.sources.table_files import TableFiles, to_schema_ddl

_FILTER_SCHEMA = "shard bigint, seed bigint, segment_length bigint, cells binary"


class TextStore:
    """A store of deduplicated text snapshots under ``root``.

    Each task builds or probes a filter with about ``shard_keys`` keys at a time. Texts are
    compared byte for byte, and null is treated as the empty string.
    """

    def __init__(self, spark: SparkSession, root: str, shard_keys: int = 1 << 20):
        self.spark = spark
        self.shard_keys = shard_keys
        self._database = Database(spark, root)
        configure_worker_pythonpath(spark)

    def add_batch(
        self, docs: DataFrame, *, key: str = "doc_id", text: str = "text"
    ) -> int:
        """Atomically commit ``docs`` as the next snapshot and return its batch ID.

        A SHA-256 collision within the batch raises an error instead of merging different texts.
        """
        rows = docs.select(key, coalesce(text, lit(""))).toDF("key", "text")
        rows = rows.withColumn("digest", _digest("text"))
        with self._database.transaction() as txn, short_lived_shuffles(self.spark):
            shard_counts = txn.notes.get("filter_shards", [])
            batch_id = len(shard_counts)
            members = rows.select(
                "key", "digest", monotonically_increasing_id().alias("row")
            )
            members = txn.replace(f"members_{batch_id}", members)
            num_shards = max(
                get_shuffle_partitions(self.spark),
                members.count() // self.shard_keys + 1,
            )

            groups = _group_duplicates(rows).withColumn("home", lit(batch_id))
            if shard_counts:
                digests = materialize(members.select("digest").distinct())
                stored = (
                    _read_stored_texts(txn, prior_id, digests, num_shards)
                    for prior_id in range(batch_id)
                )
                groups = _reference_stored_texts(
                    groups, reduce(DataFrame.union, stored)
                )
            table_name = f"texts_{batch_id}"
            num_buckets = get_shuffle_partitions(self.spark)
            txn.files[table_name] = TableFiles(
                to_schema_ddl(groups), bucket_column="digest", buckets=num_buckets
            )
            new_digests = (
                txn.replace(table_name, groups)
                .filter(col("home") == batch_id)
                .select("digest")
            )

            keys_by_shard = (
                _assign_shards(new_digests, num_shards).drop("digest").groupBy("shard")
            )
            txn.replace(
                f"filters_{batch_id}",
                keys_by_shard.applyInArrow(_build_filter, _FILTER_SCHEMA),
            )
            txn.notes["filter_shards"] = [*shard_counts, num_shards]
        return batch_id

    def verdicts(self, key: str = "doc_id") -> DataFrame:
        """Return ``(key, keep_id, group_size, kept, text_sha256, batch)`` for every ingested row.

        Exactly one row is kept per duplicate group: the one with the largest key, where null
        sorts lowest. Ties go to the most recently added row.
        """
        snapshot = self._database.snapshot()
        batch_ids = range(len(snapshot.notes.get("filter_shards", [])))
        if not batch_ids:
            raise ValueError("No batch has been added to this store.")

        def read_all_batches(table: str) -> DataFrame:
            # Spark 4.1 fails to join a union of bucketed scans, so read the files as plain Parquet.
            parts = (snapshot.files[f"{table}_{batch_id}"] for batch_id in batch_ids)
            parts = (
                self.spark.read.schema(part.ddl).parquet(*part.folders)
                for part in parts
            )
            tagged = (
                part.withColumn("batch", lit(batch_id))
                for batch_id, part in enumerate(parts)
            )
            return reduce(DataFrame.union, tagged)

        members = read_all_batches("members")
        group_window = Window.partitionBy("digest", "home")
        sort_key = struct("key", "batch", "row")
        batch_groups = members.groupBy("batch", "digest")
        batch_stats = batch_groups.agg(
            F.max(sort_key).alias("top"), count("*").alias("rows")
        )
        group_stats = batch_stats.join(
            read_all_batches("texts"), ["batch", "digest"]
        ).select(
            "batch",
            "digest",
            F.max("top").over(group_window).alias("keeper"),
            F.sum("rows").over(group_window).alias("group_size"),
        )
        return join_dimension(
            members, group_stats, ["batch", "digest"], "inner", "row"
        ).select(
            col("key").alias(key),
            col("keeper.key").alias("keep_id"),
            "group_size",
            (sort_key == col("keeper")).alias("kept"),
            lower(F.hex("digest")).alias("text_sha256"),
            "batch",
        )


def find_exact_duplicates(
    docs: DataFrame, *, key: str = "doc_id", text: str = "text", batches: int = 2
) -> DataFrame:
    """Ingest ``docs`` in several batches and return the resulting ``TextStore.verdicts``.

    The result does not depend on ``batches``. More batches mean more scans, but less text in each
    shuffle. Empty input returns no rows.
    """
    store = TextStore(docs.sparkSession, new_scratch_path(docs.sparkSession, "texts"))
    for batch_id in range(batches):
        store.add_batch(
            docs.filter(pmod(xxhash64(key), batches) == batch_id), key=key, text=text
        )
    return store.verdicts(key).drop("batch")


def _digest(text: str) -> Column:
    return unhex(sha2(text, 256))


def _group_duplicates(rows: DataFrame) -> DataFrame:
    groups = rows.groupBy("digest").agg(collect_set("text").alias("texts"))
    collision_error = raise_error(
        concat(lit("Different texts have the digest "), F.hex("digest"))
    )
    unique_text = when(size("texts") == 1, col("texts")[0]).otherwise(collision_error)
    return groups.select("digest", unique_text.alias("text"))


def _assign_shards(digests: DataFrame, num_shards: int) -> DataFrame:
    keyed = digests.withColumn("filter_key", xxhash64("digest"))
    return keyed.withColumn("shard", pmod("filter_key", lit(num_shards)))


def _read_stored_texts(
    snapshot: Snapshot, batch_id: int, digests: DataFrame, min_probe_shards: int
) -> DataFrame:
    """Return ``(digest, text, home)`` for the texts stored by one batch that match ``digests``."""
    num_shards = snapshot.notes["filter_shards"][batch_id]
    # Replicate a small snapshot's filters so that probe size does not grow with the incoming batch.
    num_probe_shards = -(-min_probe_shards // num_shards) * num_shards
    replica_shards = explode(
        sequence("shard", lit(num_probe_shards - 1), lit(num_shards))
    )
    filters = snapshot[f"filters_{batch_id}"].withColumn("shard", replica_shards)
    probes = (
        _assign_shards(digests, num_probe_shards)
        .groupBy("shard")
        .cogroup(filters.groupBy("shard"))
    )
    filter_hits = materialize(probes.applyInArrow(_probe_filter, "digest binary"))
    texts = snapshot[f"texts_{batch_id}"].filter(col("home") == batch_id)
    return texts.join(filter_hits.hint("shuffle_hash"), "digest", "left_semi")


def _reference_stored_texts(groups: DataFrame, stored: DataFrame) -> DataFrame:
    """For texts that are already stored, point ``home`` at that snapshot and null out ``text``."""
    candidates = collect_list(struct("text", "home")).alias("candidates")
    joined = groups.join(
        materialize(stored.groupBy("digest").agg(candidates)), "digest", "left"
    )
    exact_match = get(
        F.filter("candidates", lambda candidate: candidate["text"] == col("text")), 0
    )
    return joined.withColumn("same", exact_match["home"]).select(
        "digest",
        when(isnull("same"), col("text")).alias("text"),
        coalesce("same", "home").alias("home"),
    )


def _build_filter(keys: pa.Table) -> pa.Table:
    fuse_filter = FuseFilter.of(keys["filter_key"].to_numpy())
    return pa.Table.from_pylist(
        [{"shard": keys["shard"][0].as_py(), **asdict(fuse_filter)}]
    )


def _probe_filter(probes: pa.Table, filters: pa.Table) -> pa.Table:
    if not len(filters):
        return probes.select(["digest"]).slice(0, 0)
    fuse_filter = FuseFilter(**filters.drop_columns("shard").to_pylist()[0])
    return probes.select(["digest"]).filter(
        fuse_filter.may_contain(probes["filter_key"].to_numpy())
    )
