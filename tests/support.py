"""Helpers for writing test tables and comparing DataFrames with DuckDB SQL over the same files."""

from __future__ import annotations

import csv
import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from caseledger.schema import DELIVERIES, TABLES

INPUT_TABLES = {
    name: table
    for name, table in (TABLES | DELIVERIES).items()
    if name not in ("gebiet", "kreis_2_gebiet", "krankenhaeuser")
}

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "date": pa.date32(),
}
_SPARK_TYPES = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "DOUBLE[]": "array<double>",
    "VARCHAR[]": "array<string>",
}


def write_rows(path: Path, table_name: str, rows: Iterable[Sequence]) -> None:
    columns = INPUT_TABLES[table_name].columns
    schema = pa.schema(
        [(name, _ARROW_TYPES[sql_type]) for name, sql_type in columns.items()]
    )
    records = [dict(zip(columns, row, strict=True)) for row in rows]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_tables(folder: Path, **rows_by_table: Iterable[Sequence]) -> str:
    """Write each input table to ``folder`` as a Parquet file; unspecified tables are empty."""
    for name in INPUT_TABLES:
        write_rows(folder / f"{name}.parquet", name, rows_by_table.pop(name, []))
    assert not rows_by_table
    return str(folder)


def write_csv_file(
    path: Path, rows: Iterable[Sequence], encoding: str = "utf-8", **dialect
) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    with path.open("w", newline="", encoding=encoding) as file:
        csv.writer(file, **dialect).writerows(rows)
    return str(path)


def run_sql(sql: str, folder: str) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run ``sql`` in DuckDB and return the schema, in Spark ``dtypes`` format, and the rows."""
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(path.stem)
        result = connection.sql(sql)
        types = [
            _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in result.types
        ]
        return list(zip(result.columns, types)), result.fetchall()


def sql_rows(sql: str, folder: str) -> list[tuple]:
    return run_sql(sql, folder)[1]


def collect_sorted(df: DataFrame) -> list[tuple]:
    return sort_rows(df.collect())


def sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    """Sort rows by exact-valued columns first, so floating-point error cannot reorder results."""

    def sort_key(row: tuple) -> tuple:
        exact = [
            (v is None, 0 if v is None else v)
            for v, is_inexact in zip(row, inexact_mask)
            if not is_inexact
        ]
        return exact, [v if isinstance(v, float) else -math.inf for v in row]

    rows = [tuple(row) for row in rows]
    inexact_mask = [
        any(isinstance(v, (float, list)) for v in column) for column in zip(*rows)
    ]
    return sorted(rows, key=sort_key)


def assert_same_rows(
    actual: Sequence[tuple],
    expected: Sequence[tuple],
    tolerance: float = 1e-9,
    place: str = "",
) -> None:
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)} {place}"
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row == expected_row or _is_close(
            actual_row, expected_row, tolerance
        ), f"{actual_row} != {expected_row} {place}"


def _is_close(actual: object, expected: object, tolerance: float) -> bool:
    if isinstance(actual, (tuple, list)) and isinstance(expected, (tuple, list)):
        pairs = zip(actual, expected)
        return len(actual) == len(expected) and all(
            _is_close(*pair, tolerance) for pair in pairs
        )
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=tolerance)
    return actual == expected


def assert_matches_sql(
    df: DataFrame, sql: str, folder: str, ordered: bool = False
) -> None:
    expected_dtypes, expected_rows = run_sql(sql, folder)
    assert df.dtypes == expected_dtypes, f"{df.dtypes} != {expected_dtypes}"
    if ordered:
        assert_same_rows(
            [tuple(row) for row in df.collect()], expected_rows, place=folder
        )
    else:
        assert_same_rows(collect_sorted(df), sort_rows(expected_rows), place=folder)


def parametrize_queries(sql_by_query: dict):
    """Parametrize a test over each ``query`` and its reference ``sql``."""
    names = [query.__name__ for query in sql_by_query]
    return pytest.mark.parametrize(
        ("query", "sql"), list(sql_by_query.items()), ids=names
    )


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
