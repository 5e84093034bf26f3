"""DuckDB reference SQL for the audits."""

from caseledger.plans.dimensions_sql import PLACES_CTE
from caseledger.plans.feed_sql import FEED

MISSING_PARENTS = "\nUNION ALL".join(
    f"""
SELECT '{table}' AS table_name, '{column}' AS column_name, {column}::VARCHAR AS missing_value,
       count(*) AS row_count
FROM {table} ANTI JOIN {parent} USING ({column}) WHERE {column} IS NOT NULL GROUP BY {column}"""
    for table, column, parent in [
        ("kreis", "land", "land"),
        ("bevoelkerung", "krs", "kreis"),
        ("bevoelkerung", "bev", "bev_gruppe"),
        ("meldung", "krs", "kreis"),
        ("meldung", "bev", "bev_gruppe"),
        ("fall", "ref", "meldung"),
        ("todesfall", "ref", "meldung"),
        ("genesen", "ref", "meldung"),
    ]
)

POSTCODE_FILE_CONFLICTS = f"""
WITH {PLACES_CTE}
SELECT *, row_number() OVER (PARTITION BY krs ORDER BY first_line_no) = 1 AS is_first,
       row_number() OVER (PARTITION BY krs ORDER BY line_count DESC, first_line_no) = 1 is_commonest
FROM (
    SELECT krs, min(line_no) AS first_line_no, state_code, community, count(*) AS line_count
    FROM places WHERE krs IS NOT NULL GROUP BY ALL)
QUALIFY count(*) OVER (PARTITION BY krs) > 1"""

LOAD_RECONCILIATION = f"""
WITH {FEED}
SELECT krs, line_count, feed_faelle, count(ref) AS reports,
       coalesce(sum(faelle), 0)::BIGINT AS loaded_faelle, loaded_faelle - feed_faelle AS difference
FROM (
    SELECT krs, count(*) AS line_count, sum(faelle)::BIGINT AS feed_faelle
    FROM readable GROUP BY krs)
LEFT JOIN loaded USING (krs) GROUP BY krs, line_count, feed_faelle"""
