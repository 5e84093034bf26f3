"""DuckDB reference queries for the streaming tables once all reports have been processed."""

from caseledger.plans.facts_sql import CASE_SUM, FACTS

STATE_INCIDENCE = f"""
WITH {FACTS}
SELECT land, datum, sum(faelle)::BIGINT AS faelle_7d,
       CASE WHEN population > 0 THEN 100000 * sum(faelle) / population END AS incidence
FROM (SELECT land, faelle, datum + unnest(range(7))::INT AS datum FROM state_facts)
LEFT JOIN (
    SELECT land, sum(anzahl) AS population FROM kreis JOIN bevoelkerung USING (krs) GROUP BY land)
    USING (land)
WHERE datum IS NOT NULL GROUP BY land, datum, population"""

DAILY_SHARES = f"""
WITH {FACTS},
grid AS (
    SELECT datum, sum(faelle) AS all_faelle,
           unnest((SELECT list(bev) FROM bev_gruppe SEMI JOIN bevoelkerung USING (bev))) AS bev
    FROM facts WHERE datum IS NOT NULL GROUP BY datum)
SELECT datum, bev, {CASE_SUM}, coalesce(sum(faelle), 0) / nullif(all_faelle + 1, 0) AS caseshare
FROM grid LEFT JOIN facts USING (datum, bev) GROUP BY datum, bev, all_faelle"""

DISTRICT_STATUS = f"""
WITH {FACTS},
daily AS (
    SELECT krs, datum, count(*) AS reports, {CASE_SUM}
    FROM facts JOIN kreis USING (krs) WHERE datum IS NOT NULL GROUP BY ALL)
SELECT krs, sum(reports)::BIGINT AS reports, {CASE_SUM}, max(datum) AS last_day,
       arg_max(faelle, datum) AS last_day_faelle,
       first(datum ORDER BY faelle DESC, datum) AS peak_day, max(faelle) AS peak_faelle
FROM daily GROUP BY krs"""

ELDERLY_OUTBREAKS = f"""
WITH {FACTS},
spaced AS (
    SELECT *, datum - lag(datum) OVER (PARTITION BY krs ORDER BY datum) AS gap
    FROM facts JOIN kreis USING (krs) JOIN bev_gruppe USING (bev)
    WHERE datum IS NOT NULL AND alter_von > 79 AND faelle > 0)
SELECT krs, min(datum) AS first_day, max(datum) AS last_day, count(*) AS reports, {CASE_SUM}
FROM (
    SELECT *, count(*) FILTER (gap > 14) OVER (PARTITION BY krs ORDER BY datum) AS outbreak
    FROM spaced)
GROUP BY krs, outbreak"""

FATAL_REPORTS = """
SELECT ref, krs, bev, datum, coalesce(fall.anzahl, 0)::BIGINT AS faelle,
       coalesce(todesfall.anzahl, 0)::BIGINT AS todesfaelle
FROM meldung JOIN fall USING (ref) JOIN todesfall USING (ref)"""
