"""DuckDB reference SQL for the demographic analyses."""

from caseledger.plans.feed_sql import FEED

AGE_STRUCTURE = """
SELECT *, rank() OVER (PARTITION BY land ORDER BY old_share DESC) AS old_rank
FROM (
    SELECT krs, land, sum(anzahl)::BIGINT AS population,
           coalesce(sum(anzahl) FILTER (alter_bis < 15), 0) / sum(anzahl) AS young_share,
           coalesce(sum(anzahl) FILTER (alter_von > 59), 0) / sum(anzahl) AS old_share,
           coalesce(sum(anzahl) FILTER (geschlecht = 'w'), 0) / sum(anzahl) AS women_share
    FROM kreis JOIN bevoelkerung USING (krs) LEFT JOIN bev_gruppe USING (bev)
    GROUP BY krs, land HAVING sum(anzahl) > 0)"""

ALLOCATED_CASES = f"""
WITH RECURSIVE {FEED},
labels AS (SELECT ['A00-A04', 'A05-A14', 'A15-A34', 'A35-A59', 'A60-A79', 'A80+'] AS ages),
usable AS (
    SELECT line_no, krs, faelle,
           CASE WHEN geschlecht IN ('m', 'w', 'M', 'W') THEN lower(geschlecht) END AS sex,
           CASE WHEN list_contains((FROM labels), altersgruppe) THEN altersgruppe END AS age
    FROM parsed JOIN case_feed USING (line_no) JOIN kreis USING (krs)
    WHERE ref IS NOT NULL AND faelle > 0
    QUALIFY row_number() OVER (PARTITION BY ref ORDER BY line_no) = 1),
grid AS (
    SELECT *, unnest((FROM labels)) AS altersgruppe
    FROM (SELECT DISTINCT krs, unnest(['m', 'w']) AS geschlecht FROM usable)),
fits AS (
    SELECT grid.*, line_no, faelle, sex IS NOT NULL AND age IS NOT NULL AS known
    FROM grid LEFT JOIN usable ON usable.krs = grid.krs
        AND coalesce(sex = geschlecht, true) AND coalesce(age = altersgruppe, true)),
estimates AS (
    SELECT 0 AS iteration, *, 1::DOUBLE AS estimate FROM grid
    UNION ALL
    SELECT iteration + 1, krs, geschlecht, altersgruppe, coalesce(sum(portion), 0)
    FROM (
        SELECT *, faelle * estimate / sum(estimate) OVER (PARTITION BY line_no) AS portion
        FROM estimates JOIN fits USING (krs, geschlecht, altersgruppe) WHERE iteration < 20)
    GROUP BY ALL)
SELECT krs, geschlecht, altersgruppe, coalesce(sum(faelle) FILTER (known), 0)::BIGINT known_faelle,
       estimate AS estimated_faelle
FROM estimates JOIN fits USING (krs, geschlecht, altersgruppe) WHERE iteration = 20 GROUP BY ALL"""
