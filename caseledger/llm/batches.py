"""Run vectorized Python functions over text in size-bounded Arrow batches."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    explode,
    lit,
    make_valid_utf8,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from caseledger.session import configure_worker_pythonpath

BATCH_BYTES = 1 << 20

# Takes one Arrow array per input column; returns one array or list per output column.
BatchFunction = Callable[..., Iterable[Sequence]]


def sanitize_text(column: Column | str) -> Column:
    """Replace nulls with empty strings and invalid UTF-8 bytes with U+FFFD."""
    return make_valid_utf8(coalesce(column, lit("")))


def temp_column_name() -> str:
    """Return a unique temporary column name that will not collide with the caller's columns."""
    return f"_{uuid.uuid4().int}"


def with_computed_columns(
    df: DataFrame,
    batch_fn: BatchFunction,
    ddl: str,
    *inputs: Column,
    slice_size: int = BATCH_BYTES,
) -> DataFrame:
    """Add the columns in ``ddl``, computed by ``batch_fn`` with one output row per input row.

    Only ``inputs`` are serialized to Python. Each slice holds about ``slice_size`` bytes or list
    elements of the first input, plus at most one row that exceeds the limit.
    """
    schema = StructType.fromDDL(ddl)
    mapper = _make_batch_mapper(df.sparkSession, batch_fn, schema, slice_size)

    def compute_columns(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in mapper(map(pa.RecordBatch.from_struct_array, batches)):
            yield batch.to_struct_array()

    # explode() blocks predicate pushdown, so filtering on the result does not re-evaluate the UDF.
    udf_result = explode(array(arrow_udf(compute_columns, schema)(struct(*inputs))))
    temp_column = temp_column_name()
    output_columns = {name: col(temp_column)[name] for name in schema.names}
    return (
        df.withColumn(temp_column, udf_result)
        .withColumns(output_columns)
        .drop(temp_column)
    )


def map_batches(
    df: DataFrame, batch_fn: BatchFunction, ddl: str, slice_size: int = BATCH_BYTES
) -> DataFrame:
    """Apply ``batch_fn`` to each slice of ``df``; it may return any number of rows."""
    schema = StructType.fromDDL(ddl)
    return df.mapInArrow(
        _make_batch_mapper(df.sparkSession, batch_fn, schema, slice_size), schema
    )


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the strings' concatenated bytes and their start offsets, with the total length last."""
    values = values.cast(pa.binary())
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int32)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def unflatten_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Split ``data`` at ``offsets`` into a binary array; the inverse of ``flatten_bytes``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def _make_batch_mapper(
    spark: SparkSession, batch_fn: BatchFunction, schema: StructType, slice_size: int
):
    configure_worker_pythonpath(spark)
    output_schema = to_arrow_schema(schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length_fn = (
                pc.list_value_length
                if pa.types.is_list(batch[0].type)
                else pc.binary_length
            )
            row_sizes = length_fn(batch[0]).fill_null(0).to_numpy()
            slice_ids = (np.cumsum(row_sizes) - row_sizes) // slice_size
            for start, stop in pairwise(
                [*np.flatnonzero(np.diff(slice_ids, prepend=-1)), len(batch)]
            ):
                columns = zip(
                    batch_fn(*batch[start:stop].columns),
                    output_schema.types,
                    strict=True,
                )
                yield pa.record_batch(
                    [pa.array(*column) for column in columns], schema=output_schema
                )

    return process_batches
