"""DuckDB reference queries for the deletion jobs."""

from caseledger.plans.dimensions_sql import PLACES_CTE

_DELETION_CTES = f"""{PLACES_CTE},
unlisted AS (SELECT krs FROM kreis ANTI JOIN places USING (krs)),
all_rows AS (
    SELECT 'kreis' AS table_name, krs FROM kreis
    UNION ALL BY NAME SELECT 'bevoelkerung' AS table_name, * FROM bevoelkerung
    UNION ALL BY NAME SELECT 'meldung' AS table_name, * FROM meldung
    UNION ALL BY NAME SELECT 'fall' AS table_name, * FROM fall
    UNION ALL BY NAME SELECT 'todesfall' AS table_name, * FROM todesfall
    UNION ALL BY NAME SELECT 'genesen' AS table_name, * FROM genesen),
marked AS (
    SELECT *, (krs IN (FROM unlisted)
               OR ref IN (SELECT ref FROM meldung JOIN unlisted USING (krs))) IS TRUE AS gone
    FROM all_rows)"""

DISTRICT_DELETION_SUMMARY = f"""
WITH {_DELETION_CTES}
SELECT table_name, count(*) FILTER (gone) AS deleted_rows,
       count(*) FILTER (NOT gone) AS remaining_rows,
       coalesce(sum(anzahl) FILTER (NOT gone), 0)::BIGINT AS remaining_anzahl
FROM unnest(['kreis', 'bevoelkerung', 'meldung', 'fall', 'todesfall', 'genesen']) _(table_name)
LEFT JOIN marked USING (table_name) GROUP BY table_name"""

DELETED_WITH_DISTRICTS = (
    f"WITH {_DELETION_CTES} SELECT table_name, krs, bev, ref FROM marked WHERE gone"
)

UNREFERENCED_DELETIONS = """
SELECT 'land' AS table_name, land AS code, count(krs) AS blocking_rows, count(krs) = 0 AS deleted,
       0::BIGINT AS cascaded_rows
FROM land LEFT JOIN kreis USING (land) GROUP BY land
UNION ALL
SELECT 'bev_gruppe', bev, count(ref), count(ref) = 0, if(count(ref) = 0, coalesce(cells, 0), 0)
FROM bev_gruppe LEFT JOIN meldung USING (bev)
LEFT JOIN (SELECT bev, count(*) AS cells FROM bevoelkerung GROUP BY bev) USING (bev)
GROUP BY bev, cells"""
