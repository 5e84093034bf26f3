"""DuckDB SQL equivalents of the export jobs."""

from caseledger.plans.facts_sql import CASE_SUM, FACTS

DISTRICT_LIST = (
    "SELECT land, krs, kreis_name, land_name FROM kreis LEFT JOIN land USING (land)"
)

LARGE_REPORTS = f"""
WITH {FACTS}
SELECT land, bev, count(*) AS reports, count(DISTINCT krs) AS districts, {CASE_SUM},
       sum(todesfaelle)::BIGINT AS todesfaelle, max(faelle) AS largest
FROM state_facts JOIN land USING (land) WHERE faelle >= 10 AND bev IS NOT NULL GROUP BY land, bev"""

ARCHIVED_FEED = """
SELECT line_no, coalesce(COLUMNS(* EXCLUDE (line_no)), '') FROM (
    SELECT line_no, fid AS objectid, idlandkreis, landkreis, geschlecht, altersgruppe, meldedatum,
           anzahlfall, anzahltodesfall, anzahlgenesen, hinweis
    FROM case_feed)"""

DISTINCT_LINES = """
SELECT line_no, fid, copies, if(fid IS NULL, 1, count(*) OVER (PARTITION BY fid)) AS versions
FROM (
    SELECT * EXCLUDE (line_no), min(line_no) AS line_no, count(*) AS copies
    FROM case_feed GROUP BY ALL)"""

EXPORTS_AROUND_FAILURE = """
WITH counts AS (
    SELECT unnest(['first', 'failed']) AS phase, * FROM fall
    UNION ALL SELECT 'replaced', * FROM todesfall)
SELECT phase, krs, count(DISTINCT datum) AS row_count, coalesce(sum(anzahl), 0)::BIGINT AS anzahl,
       max(datum) AS last_day
FROM meldung JOIN counts USING (ref) WHERE krs IS NOT NULL AND datum IS NOT NULL GROUP BY ALL"""
