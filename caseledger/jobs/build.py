"""Create the database and load its geography and population tables from the raw files."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial, reduce
from graphlib import TopologicalSorter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from caseledger.operators.changes import union_with_label
from caseledger.operators.constraints import ValidationResult, validate_rows
from caseledger.plans.dimensions import (
    extract_geography_rows,
    extract_group_rows,
    unpivot_population,
)
from caseledger.schema import DIMENSIONS, FACTS, TABLES, Table
from caseledger.session import run_concurrently
from caseledger.sources.database import (
    Tables,
    Transaction,
    open_tables,
    row_counts,
    create_shallow_clone,
)

REJECTED_ROWS_TABLE = "rejected_dimension_rows"


def load_dimensions(
    changes: Transaction, source_dfs: Tables, log_rejects: bool = True
) -> Tables:
    """Append valid source rows, parent tables first, and return the inserted rows by table.

    Existing keys are never overwritten, so the load is idempotent. With ``log_rejects``, this
    load's rejected rows are written to ``rejected_dimension_rows`` with their table, line and reason.
    """

    def validate_and_append(name: str) -> ValidationResult:
        valid_df, rejected_df = validate_rows(
            source_dfs[name], tables[name], changes, stored=changes[name]
        )
        return ValidationResult(changes.append(name, valid_df), rejected_df)

    tables = {name: changes.declared[name] for name in source_dfs}
    changes.create(*tables.values())
    results: dict[str, ValidationResult] = {}
    for batch in _topological_batches(tables.values()):
        results.update(
            zip(
                batch,
                run_concurrently(
                    changes.spark, [partial(validate_and_append, n) for n in batch]
                ),
            )
        )
    if log_rejects:
        rejected_dfs = (result.rejected for result in results.values())
        changes.replace(
            REJECTED_ROWS_TABLE, reduce(DataFrame.unionByName, rejected_dfs)
        )
    return {name: result.accepted for name, result in results.items()}


def _topological_batches(tables: Iterable[Table]) -> Iterator[tuple[str, ...]]:
    """Yield batches of table names such that each batch depends only on earlier batches."""
    parents = {table.name: {fk.parent for fk in table.foreign_keys} for table in tables}
    sorter = TopologicalSorter(
        {name: deps & parents.keys() for name, deps in parents.items()}
    )
    sorter.prepare()
    while ready := sorter.get_ready():
        yield ready
        sorter.done(*ready)


def build(
    changes: Transaction,
    postcodes: DataFrame,
    population: DataFrame,
    groups: DataFrame,
    log_rejects: bool = False,
) -> None:
    """Create any of the ten tables that do not exist, and load the six dimension tables."""
    changes.create(*DIMENSIONS, *FACTS)
    source_dfs = {
        **extract_geography_rows(postcodes),
        "bev_gruppe": extract_group_rows(groups),
        "bevoelkerung": unpivot_population(population),
    }
    load_dimensions(changes, source_dfs, log_rejects)


def build_database(spark: SparkSession, folder: str) -> DataFrame:
    """Build a new database from the folder's raw files and return its ten tables' row counts."""
    raw = open_tables(spark, folder)
    database = create_shallow_clone(raw, names=[])
    with database.transaction() as changes:
        build(changes, raw["postcode_file"], raw["population_wide"], raw["bev_gruppe"])
    return row_counts(
        database.snapshot(), [table.name for table in (*DIMENSIONS, *FACTS)]
    )


def describe_database(spark: SparkSession, folder: str) -> DataFrame:
    """Create any missing tables and return each table's schema, primary key and row count."""
    with create_shallow_clone(open_tables(spark, folder)).transaction() as changes:
        changes.create(*TABLES.values())

    def describe_table(name: str) -> DataFrame:
        df = changes[name]
        return df.select(
            lit(", ".join(map(" ".join, df.dtypes))).alias("column_types"),
            lit(", ".join(changes.declared[name].key)).alias("key_columns"),
            count("*").alias("row_count"),
        )

    return union_with_label({name: describe_table(name) for name in changes.declared})


def load_geography(spark: SparkSession, folder: str) -> DataFrame:
    """Load the postcode file into an empty database and return the inserted geography rows."""
    raw = open_tables(spark, folder)
    with create_shallow_clone(raw, names=[]).transaction() as changes:
        inserted_dfs = load_dimensions(
            changes, extract_geography_rows(raw["postcode_file"])
        )
    return _union_with_labels(inserted_dfs).select(
        "table_name", "land", "krs", "plz", "label"
    )


def load_population(spark: SparkSession, folder: str) -> DataFrame:
    """Load the population file into an empty table and return the counts per district and group."""
    raw = open_tables(spark, folder)
    with create_shallow_clone(raw, ["kreis", "bev_gruppe"]).transaction() as changes:
        load_dimensions(
            changes, {"bevoelkerung": unpivot_population(raw["population_wide"])}
        )
    return changes["bevoelkerung"]


def load_demographics(spark: SparkSession, folder: str) -> DataFrame:
    """Load the groups, then the population, and return each count with its sex and age range."""
    raw = open_tables(spark, folder)
    source_dfs = {
        "bev_gruppe": extract_group_rows(raw["bev_gruppe"]),
        "bevoelkerung": unpivot_population(raw["population_wide"]),
    }
    with create_shallow_clone(raw, ["kreis"]).transaction() as changes:
        load_dimensions(changes, source_dfs)
    return changes["bev_gruppe"].join(changes["bevoelkerung"], "bev")


def rerun_build_on_stored(spark: SparkSession, folder: str) -> DataFrame:
    """Return the states, districts and population counts the raw files add to existing tables."""
    raw = open_tables(spark, folder)
    geography = extract_geography_rows(raw["postcode_file"])
    source_dfs = {
        "land": geography["land"],
        "kreis": geography["kreis"],
        "bevoelkerung": unpivot_population(raw["population_wide"]),
    }
    with create_shallow_clone(raw).transaction() as changes:
        inserted_dfs = load_dimensions(changes, source_dfs, log_rejects=False)
    return _union_with_labels(inserted_dfs).select(
        "table_name", "land", "krs", "bev", "label", "anzahl"
    )


def _union_with_labels(inserted_dfs: Tables) -> DataFrame:
    """Union the inserted rows of all tables, with state and district names in ``label``."""
    renames = {"land_name": "label", "kreis_name": "label"}
    return union_with_label(
        {name: df.withColumnsRenamed(renames) for name, df in inserted_dfs.items()}
    )
