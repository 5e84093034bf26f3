"""DuckDB reference query for the rows rejected and restored from a dump of the eight tables."""

from caseledger.schema import TABLES

# Table -> (maximum length by string column, parent table by foreign key column).
_TABLE_CONSTRAINTS = {
    "land": ({"land": 2, "land_name": 255}, {}),
    "bev_gruppe": ({"bev": 6, "geschlecht": 1}, {}),
    "kreis": ({"land": 2, "kreis_name": 255}, {"land": "land"}),
    "bevoelkerung": ({"bev": 6}, {"krs": "kreis", "bev": "bev_gruppe"}),
    "meldung": ({"bev": 6}, {"krs": "kreis", "bev": "bev_gruppe"}),
    "fall": ({}, {"ref": "meldung"}),
    "todesfall": ({}, {"ref": "meldung"}),
    "genesen": ({}, {"ref": "meldung"}),
}


def _build_validation_ctes(table: str) -> str:
    max_lengths, foreign_keys = _TABLE_CONSTRAINTS[table]
    length_checks = [
        f"WHEN length({name}) > {max_length} THEN 'long'"
        for name, max_length in max_lengths.items()
    ]
    orphan_checks = [
        f"WHEN {name} IS NOT NULL "
        f"AND {name} NOT IN (SELECT {name} FROM kept_{parent}) THEN 'orphan'"
        for name, parent in foreign_keys.items()
    ]
    return f"""
judged_{table} AS (SELECT *, CASE {" ".join(length_checks + orphan_checks)} END AS fault FROM {table}),
kept_{table} AS (SELECT * EXCLUDE (fault) FROM judged_{table} WHERE fault IS NULL)"""


def _build_summary_query(table: str) -> str:
    string_cols = ", ".join(["''", *_TABLE_CONSTRAINTS[table][0]])
    null_count_expr = " + ".join(
        f"({name} IS NULL)::INT" for name in TABLES[table].columns
    )
    count_col = "anzahl" if "anzahl" in TABLES[table].columns else "0"
    return f"""
SELECT '{table}' AS table_name,
       (SELECT count(*) FROM judged_{table} WHERE fault = 'long') AS too_long_rows,
       (SELECT count(*) FROM judged_{table} WHERE fault = 'orphan') AS orphan_rows,
       count(*) AS restored_rows,
       coalesce(sum({null_count_expr}), 0)::BIGINT AS null_cells,
       coalesce(sum(length(concat({string_cols}))), 0)::BIGINT AS text_length,
       coalesce(sum({count_col}), 0)::BIGINT AS total_anzahl
FROM kept_{table}"""


RESTORE_SUMMARY = f"""
WITH {",".join(map(_build_validation_ctes, _TABLE_CONSTRAINTS))}
{" UNION ALL".join(map(_build_summary_query, _TABLE_CONSTRAINTS))}"""
