"""Case feed parsing and validation in DuckDB SQL."""

from caseledger.plans.facts_sql import parse_integer_sql

FEED = f"""
parsed AS (
    SELECT line_no, fid, {parse_integer_sql("fid")} AS ref, {parse_integer_sql("idlandkreis")} AS district_id,
           CASE WHEN district_id BETWEEN 11000 AND 11999 THEN 11000 ELSE district_id END AS krs,
           regexp_extract_all(altersgruppe, '[0-9]+') AS numbers,
           lower(geschlecht) || CASE len(numbers)
               WHEN 1 THEN '80_pl' WHEN 2 THEN numbers[1] || '_' || numbers[2] END AS bev,
           CASE WHEN regexp_full_match(left(meldedatum, 10), '[0-9]{{4}}(/[0-9][0-9]?){{2}}')
                     AND meldedatum NOT LIKE '0000%'
                THEN try_strptime(left(meldedatum, 10), '%Y/%m/%d')::DATE END AS datum,
           {parse_integer_sql("anzahlfall")} AS faelle,
           {parse_integer_sql("anzahltodesfall")} AS todesfaelle,
           {parse_integer_sql("anzahlgenesen")} AS genesen
    FROM case_feed),
checked AS (
    SELECT *, CASE
        WHEN krs IS NULL OR datum IS NULL
            OR faelle IS NULL OR todesfaelle IS NULL OR genesen IS NULL THEN 'malformed'
        WHEN ref IS NULL THEN 'bad_id'
        WHEN krs NOT IN (SELECT krs FROM kreis) THEN 'unknown_district'
        WHEN bev IS NULL OR bev NOT IN (SELECT bev FROM bev_gruppe) THEN 'unknown_group'
    END AS reason
    FROM parsed),
readable AS (FROM checked WHERE reason IS NULL OR reason LIKE 'unknown%'),
first_counts AS (
    SELECT ref,
           coalesce(first(faelle ORDER BY line_no) FILTER (faelle > 0), 0) AS faelle,
           coalesce(first(todesfaelle ORDER BY line_no) FILTER (todesfaelle > 0), 0) AS todesfaelle,
           coalesce(first(genesen ORDER BY line_no) FILTER (genesen > 0), 0) AS genesen
    FROM readable GROUP BY ref),
first_lines AS (
    SELECT line_no, ref, krs, bev, datum FROM checked WHERE reason IS NULL
    QUALIFY row_number() OVER (PARTITION BY ref ORDER BY line_no) = 1),
loaded AS (SELECT * EXCLUDE (line_no) FROM first_lines JOIN first_counts USING (ref)),
loaded_counts AS (
    SELECT 'fall' AS table_name, ref, faelle AS anzahl FROM loaded WHERE faelle > 0
    UNION ALL SELECT 'todesfall', ref, todesfaelle FROM loaded WHERE todesfaelle > 0
    UNION ALL SELECT 'genesen', ref, genesen FROM loaded WHERE genesen > 0)"""

LOADED_REPORTS = f"WITH {FEED} FROM loaded"
