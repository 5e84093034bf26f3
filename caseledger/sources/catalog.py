"""Spark SQL views of the stored tables and read-only query execution."""

from __future__ import annotations

import json
from collections.abc import Mapping

from pyspark.errors import ParseException
from pyspark.sql import DataFrame

from caseledger.operators.calendar import generate_date_spine
from caseledger.schema import REPORTS
from caseledger.sources.database import Snapshot

# Plan nodes that let a query run external programs or call arbitrary Java methods.
_CODE_EXECUTION_NODES = {
    "ScriptTransformation",
    "CallMethodViaReflection",
    "TryReflect",
}


class NotReadOnly(ValueError):
    """Raised when a statement is valid SQL but could have side effects."""


def register_views(snapshot: Snapshot) -> None:
    """Register each table as a temporary view pinned to this snapshot.

    The ``kalender`` view is a date spine with one ``datum`` per day from the first report to the
    last, for queries that need to fill gaps in a time series.
    """
    for name, df in snapshot.items():
        df.createOrReplaceTempView(name)
    if REPORTS.name in snapshot:
        generate_date_spine(snapshot[REPORTS.name]).createOrReplaceTempView("kalender")


def run_query(
    snapshot: Snapshot, sql: str, parameters: Mapping[str, object] | None = None
) -> DataFrame:
    """Run a read-only user query, binding ``parameters`` to ``:name`` markers as values, not SQL.

    Spark's parser must accept the statement as a query, and the analyzed plan must not contain
    script transformations or Java reflection calls. Both checks happen before execution. This is
    not a substitute for file permissions.
    """
    sql = sql.rstrip("; \t\r\n")
    parser = snapshot.spark._jsparkSession.sessionState().sqlParser()
    try:
        parser.parseQuery(sql)
    except ParseException:
        parser.parsePlan(sql)
        raise NotReadOnly(
            "Only queries are allowed, not commands or changes."
        ) from None
    register_views(snapshot)
    result_df = snapshot.spark.sql(sql, args=dict(parameters or {}))
    if _collect_plan_class_names(result_df) & _CODE_EXECUTION_NODES:
        raise NotReadOnly("A query must not run scripts or call Java methods.")
    return result_df


def _collect_plan_class_names(df: DataFrame) -> set[str]:
    """Return the plan's operator and expression class names, including subqueries and views."""
    nodes: list[dict] = []
    json.loads(df._jdf.queryExecution().analyzed().toJSON(), object_hook=nodes.append)
    return {node["class"].rpartition(".")[2] for node in nodes if "class" in node}
