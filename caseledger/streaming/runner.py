"""Write streams to a database with exactly-once semantics for each micro-batch."""

from __future__ import annotations

import posixpath
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from caseledger.functions.arithmetic import sum_columns
from caseledger.sources.database import (
    Database,
    Snapshot,
    Transaction,
    create_shallow_clone,
)
from caseledger.sources.scratch import new_scratch_path

# There is no watermark, so state is never evicted and must be stored on disk, not on the heap.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

BatchWriter = Callable[[Transaction, DataFrame], object]


@dataclass(frozen=True)
class StreamJob:
    """A stream of new or changed ``rows`` and a callback to ``write`` each batch to ``table``."""

    table: str
    rows: DataFrame
    write: BatchWriter

    @classmethod
    def upserting(
        cls, table: str, rows: DataFrame, key_cols: Sequence[str]
    ) -> StreamJob:
        return cls(table, rows, lambda txn, batch: txn.upsert(table, batch, key_cols))

    def start(self, target: Database, every: str | None = None) -> StreamingQuery:
        """Start the query, resuming from its checkpoint if there is one.

        ``every`` is the trigger interval. Without it, the query stops once all available data is
        processed. The checkpoint is stored in ``target``, which must have no concurrent writers.
        """
        trigger = {"processingTime": every} if every else {"availableNow": True}
        with _with_default_settings(self.rows.sparkSession, _STATE_STORE_SETTINGS):
            return (
                self.rows.writeStream.outputMode("update")
                .option(
                    "checkpointLocation", f"{target.root}/_checkpoints/{self.table}"
                )
                .foreachBatch(partial(self._write_once, target))
                .trigger(**trigger)
                .start()
            )

    def catch_up(self, target: Database) -> DataFrame:
        """Process all available data and return the output table."""
        self.start(target).awaitTermination()
        with target.transaction() as txn:
            if self.table not in txn:
                self.write(txn, target.spark.createDataFrame([], self.rows.schema))
        return txn[self.table]

    def _write_once(self, target: Database, batch: DataFrame, batch_id: int) -> None:
        """Write a batch idempotently, committing its id with its rows to detect crash replays."""
        progress_key = f"last_batch.{self.table}"
        with target.transaction() as txn:
            last_committed_id = txn.notes.get(progress_key, -1)
            if batch_id == last_committed_id + 1:
                self.write(txn, batch)
                txn.notes[progress_key] = batch_id
            elif batch_id == last_committed_id:
                # Consume the replayed batch, since Spark only updates its state when it is read.
                batch.write.format("noop").mode("append").save()
            else:
                raise RuntimeError(
                    f"The checkpoint is at batch {batch_id}, but {self.table} at {last_committed_id}."
                )


def merge_batch_sums(
    txn: Transaction,
    table: str,
    batch_sums: DataFrame,
    key_cols: Sequence[str],
    partition: Column,
) -> DataFrame:
    """Add a batch's sums to the stored sums by ``key_cols`` and return the updated totals.

    Only the partitions affected by the batch are read.
    """
    if table not in txn:
        return txn.upsert(table, batch_sums, key_cols, partition)
    with cached(batch_sums):
        stored = txn.in_partitions(table, batch_sums.select(partition))
        combined = stored.join(
            batch_sums,
            _null_safe_join_condition(stored, batch_sums, key_cols),
            "left_semi",
        ).unionByName(batch_sums)
        totals = combined.groupBy(*key_cols).agg(
            *sum_columns(*batch_sums.drop(*key_cols).columns)
        )
        return txn.upsert(table, totals, key_cols, partition)


def _null_safe_join_condition(
    left: DataFrame, right: DataFrame, key_cols: Sequence[str]
) -> list[Column]:
    return [left[name].eqNullSafe(right[name]) for name in key_cols]


@contextmanager
def cached(rows: DataFrame) -> Iterator[None]:
    """Persist ``rows`` for reuse within the block and unpersist them on exit."""
    rows.persist()
    try:
        yield
    finally:
        rows.unpersist()


def arrivals(
    spark: SparkSession, path: str, ddl: str, batch_bytes: int = 2**36
) -> DataFrame:
    """Stream the Parquet files at ``path``, with a soft limit of ``batch_bytes`` per batch."""
    return (
        spark.readStream.schema(ddl)
        .option("maxBytesPerTrigger", batch_bytes)
        .parquet(str(path))
    )


def read_table_stream(tables: Snapshot, name: str) -> DataFrame:
    """Read a stored table's files as a stream."""
    files = tables.files[name]
    folders = files.folders or [new_scratch_path(tables.spark, "no-files")]
    # A glob pattern lets the path be either a single file or a directory.
    patterns = ["{}/{{{}}}".format(*posixpath.split(folder)) for folder in folders]
    return reduce(
        DataFrame.union, [arrivals(tables.spark, path, files.ddl) for path in patterns]
    )


def run_in_scratch_database(tables: Snapshot, job: StreamJob) -> DataFrame:
    """Run the job on all available data in an empty scratch database and return its table."""
    return job.catch_up(create_shallow_clone(tables, names=[]))


@contextmanager
def _with_default_settings(
    spark: SparkSession, settings: dict[str, str]
) -> Iterator[None]:
    """Temporarily apply the settings the user has not set. A query copies them when it starts."""
    unset_keys = [name for name in settings if spark.conf.get(name, None) is None]
    for name in unset_keys:
        spark.conf.set(name, settings[name])
    try:
        yield
    finally:
        for name in unset_keys:
            spark.conf.unset(name)
