"""DuckDB SQL equivalents of the append and merge jobs."""

from caseledger.plans.dimensions_sql import TYPED_CELLS_CTE, qualify_first_line
from caseledger.plans.facts_sql import FACTS
from caseledger.plans.feed_sql import FEED

APPENDED_ROWS = f"""
WITH {FEED},
stored_counts AS (
    SELECT 'fall' AS table_name, ref FROM fall
    UNION ALL SELECT 'todesfall', ref FROM todesfall
    UNION ALL SELECT 'genesen', ref FROM genesen)
SELECT 'meldung' AS table_name, ref, krs, bev, datum, NULL::BIGINT AS anzahl
FROM loaded ANTI JOIN meldung USING (ref)
UNION ALL SELECT table_name, ref, NULL, NULL, NULL, anzahl
FROM loaded_counts ANTI JOIN stored_counts USING (table_name, ref)"""

CASES_AFTER_APPEND = f"""
SELECT ref, anzahl FROM ({APPENDED_ROWS}) WHERE table_name = 'fall' UNION ALL FROM fall"""

REPORT_CHANGES = f"""
WITH {FEED}, {FACTS},
previous AS (SELECT ref, krs, bev, datum, faelle, todesfaelle, genesen FROM facts)
SELECT ref, if(ref IN (SELECT ref FROM previous), 'update', 'insert') AS change_kind,
       * EXCLUDE (ref)
FROM (FROM loaded EXCEPT FROM previous)
UNION ALL SELECT ref, 'delete', * EXCLUDE (ref) FROM previous ANTI JOIN loaded USING (ref)"""

MERGED_POPULATION = f"""
WITH {TYPED_CELLS_CTE},
winners AS (
    SELECT krs, bev, anzahl FROM typed_cells JOIN kreis USING (krs) JOIN bev_gruppe USING (bev)
    WHERE anzahl IS NOT NULL {qualify_first_line("krs, bev")})
SELECT krs, bev, previous.anzahl::BIGINT AS old_anzahl,
       coalesce(winners.anzahl, previous.anzahl) AS anzahl,
       CASE WHEN previous.krs IS NULL THEN 'insert'
            WHEN winners.anzahl IS NULL OR winners.anzahl = previous.anzahl THEN 'keep'
            ELSE 'update' END AS change_kind
FROM bevoelkerung previous FULL JOIN winners USING (krs, bev)"""
