"""DuckDB SQL for the district history after applying one postcode file."""

from caseledger.plans.dimensions_sql import PLACES_CTE, qualify_first_line

DISTRICT_VERSIONS = f"""
WITH {PLACES_CTE},
described AS (
    SELECT krs, state_code, community FROM places
    WHERE krs IS NOT NULL AND coalesce(length(community), 0) <= 255
      AND (state_code IS NULL OR state_code IN (SELECT land FROM land))
    {qualify_first_line("krs")}),
judged AS (
    SELECT kreis.*, CASE
        WHEN NOT EXISTS (FROM places WHERE places.krs = kreis.krs) THEN 'dissolved'
        WHEN described.krs IS NULL THEN NULL
        WHEN land IS DISTINCT FROM state_code THEN 'moved'
        WHEN kreis_name IS DISTINCT FROM community THEN 'renamed' END AS end_reason
    FROM kreis LEFT JOIN described USING (krs))
SELECT krs, 1 AS valid_from, if(end_reason IS NULL, NULL, 2) AS valid_to, land, kreis_name,
       end_reason
FROM judged
UNION ALL
SELECT krs, 2, NULL, state_code, community, NULL FROM (FROM described EXCEPT FROM kreis)"""
