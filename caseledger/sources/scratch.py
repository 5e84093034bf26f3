"""Scratch space for intermediate results, kept on shared storage to survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache

from pyspark.sql import DataFrame, SparkSession

_created_folders: list[str] = []


@cache
def _local_scratch_root() -> str:
    return tempfile.mkdtemp(prefix="caseledger-")


def _get_scratch_root(spark: SparkSession) -> str:
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    if folder := configured_dir or spark.sparkContext.getCheckpointDir():
        return folder.rstrip("/")
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach."
        )
    return _local_scratch_root()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """An unused path below ``spark.checkpoint.dir``, grouped by application."""
    app_id = spark.sparkContext.applicationId
    folder = (
        f"{_get_scratch_root(spark)}/caseledger-{app_id}/{label}-{uuid.uuid4().hex}"
    )
    _created_folders.append(folder)
    return folder


def clear_scratch(spark: SparkSession) -> None:
    """Delete this process's scratch folders. Call only once no result depends on them."""
    while _created_folders:
        path = spark._jvm.org.apache.hadoop.fs.Path(_created_folders.pop())
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to a scratch table and read it back, so that it is computed only once.

    This truncates lineage in loops, pins nondeterministic values that could change on a task
    retry, and gives Spark accurate size statistics for join planning.
    """
    folder = new_scratch_path(df.sparkSession, "rows")
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Have Spark clean up shuffle files as soon as each action in the block finishes.

    Otherwise they remain until the next garbage collection, even though nothing reads them once
    a step has been written to a table.
    """
    conf_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    previous_value = spark.conf.get(conf_key)
    spark.conf.set(conf_key, "true")
    try:
        yield
    finally:
        spark.conf.set(conf_key, previous_value)
