"""DuckDB reference SQL for the exact values that the estimates approximate."""

from caseledger.plans.facts_sql import CASE_SUM, UNNEST_DAYS, FACTS
from caseledger.plans.incidence_sql import SEVEN_DAY_INCIDENCE
from caseledger.schema import CASE_FEED

FEED_PROFILE = "\nUNION ALL".join(f"""
SELECT '{field}' AS column_name, count(*) FILTER ({field} IS NULL) AS null_count,
       count(*) FILTER ({field} = '') AS empty_count, max(length({field}))::INT AS max_length,
       count(DISTINCT {field}) AS distinct_estimate
FROM case_feed""" for field in CASE_FEED.columns if field != "line_no")

KEY_FIELD_COUNTS = """
SELECT column_name, field_value, count(*) AS count_estimate
FROM case_feed
UNPIVOT (field_value FOR column_name IN (fid, idlandkreis, geschlecht, altersgruppe, meldedatum))
GROUP BY ALL"""

SORTED_INCIDENCES = f"""
SELECT datum, list(incidence ORDER BY incidence) FROM ({SEVEN_DAY_INCIDENCE}) GROUP BY datum"""

AFFECTED_DISTRICTS = f"""
WITH {FACTS}
SELECT grid.bev, grid.datum,
       count(DISTINCT krs) FILTER (facts.datum > grid.datum - 7) AS districts_7d,
       count(DISTINCT krs) AS districts_28d
FROM (SELECT bev, {UNNEST_DAYS} FROM bev_gruppe) grid
LEFT JOIN facts
    ON facts.bev = grid.bev AND faelle > 0 AND facts.datum BETWEEN grid.datum - 27 AND grid.datum
GROUP BY grid.bev, grid.datum"""

STATE_TOTALS = f"""
WITH {FACTS}
SELECT land, count(*) AS reports, {CASE_SUM}, sum(pow(faelle, 2)) AS squares
FROM state_facts GROUP BY land"""
