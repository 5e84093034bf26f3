"""DuckDB SQL for the analyses of deaths, recoveries and hospital bed pressure."""

from caseledger.plans.facts_sql import CASE_SUM, UNNEST_WEEKS, FACTS, MEASURE_SUMS
from caseledger.plans.hospitals_sql import HOSPITAL_LINES

FATALITY_BY_GROUP_MONTH = f"""
WITH {FACTS}
SELECT *, todesfaelle / nullif(faelle, 0) AS fatality_ratio,
       genesen / nullif(faelle, 0) AS recovery_ratio,
       sum(todesfaelle) OVER to_date / nullif(sum(faelle) OVER to_date, 0) AS fatality_to_date
FROM (
    SELECT bev, month_start, {MEASURE_SUMS}
    FROM facts JOIN bev_gruppe USING (bev) WHERE datum IS NOT NULL GROUP BY ALL)
WINDOW to_date AS (PARTITION BY bev ORDER BY month_start)"""

STANDARDIZED_FATALITY = f"""
WITH {FACTS},
rated AS (
    SELECT *, coalesce(sum(todesfaelle) OVER stratum / nullif(sum(faelle) OVER stratum, 0), 0) rate
    FROM facts JOIN kreis USING (krs) JOIN bev_gruppe USING (bev) WHERE datum IS NOT NULL
    WINDOW stratum AS (PARTITION BY bev, month_start))
SELECT krs, {CASE_SUM}, sum(todesfaelle)::BIGINT AS todesfaelle,
       sum(faelle * rate) AS expected_deaths,
       sum(todesfaelle) / nullif(expected_deaths, 0) AS ratio
FROM rated GROUP BY krs"""

OPEN_CASES_PER_BED = f"""
WITH {FACTS}, {HOSPITAL_LINES}
SELECT krs, coalesce(sum(faelle - todesfaelle - genesen), 0)::BIGINT AS open_cases, betten,
       CASE WHEN betten > 0 THEN open_cases / betten END AS open_per_bed
FROM kreis LEFT JOIN facts USING (krs) LEFT JOIN beds USING (krs) GROUP BY krs, betten"""

WEEKLY_BED_PRESSURE = f"""
WITH {FACTS}, {HOSPITAL_LINES},
state_beds AS (
    SELECT land, coalesce(sum(betten), 0)::BIGINT AS betten
    FROM kreis LEFT JOIN beds USING (krs) WHERE land IS NOT NULL GROUP BY land),
weekly AS (
    SELECT land, week_start, {CASE_SUM}, betten
    FROM (SELECT *, {UNNEST_WEEKS} FROM state_beds)
    LEFT JOIN (FROM state_facts JOIN bev_gruppe USING (bev) WHERE alter_von > 59)
        USING (land, week_start)
    GROUP BY ALL)
SELECT *, CASE WHEN betten > 0 THEN 100 * faelle / betten END AS per_100_beds FROM weekly"""
