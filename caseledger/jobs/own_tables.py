"""Add user-defined tables that are validated, queried, audited and pruned like built-in ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from caseledger.jobs.build import load_dimensions
from caseledger.jobs.deletions import delete
from caseledger.schema import DISTRICTS, ForeignKey, Table
from caseledger.sources.database import Transaction, open_tables, create_shallow_clone

PLACES = Table(
    "ort",
    {"plz": "bigint", "place": "string", "krs": "bigint"},
    key=("plz", "place"),
    foreign_keys=(ForeignKey("krs", "kreis", cascade=True),),
    max_lengths={"place": 255},
)


def load_table(changes: Transaction, table: Table, offers: DataFrame) -> DataFrame:
    """Create ``table`` if needed, append the valid rows of ``offers`` and return the added rows.

    ``offers`` holds the candidate rows: a ``line_no`` and the table's columns, typed or as strings.
    Rejected rows are logged in ``rejected_dimension_rows``.
    """
    changes.create(table)
    return load_dimensions(changes, {table.name: offers})[table.name]


def add_own_table(spark: SparkSession, folder: str, state: str = "KX") -> DataFrame:
    """Load the postcode file's places and flag those left after deleting a state's districts."""
    tables = open_tables(spark, folder)
    database = create_shallow_clone(tables)
    offers = tables["postcode_file"].withColumnsRenamed(
        {"zipcode": "plz", "community_code": "krs"}
    )
    with database.transaction() as changes:
        loaded_df = load_table(changes, PLACES, offers)
    with database.transaction() as changes:
        delete(changes, DISTRICTS, changes["kreis"].filter(col("land") == state))
    remaining_df = database.snapshot()[PLACES.name].select(
        *PLACES.key, lit(True).alias("remains")
    )
    return loaded_df.join(remaining_df, list(PLACES.key), "left").fillna(
        {"remains": False}
    )
