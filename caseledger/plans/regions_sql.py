"""Brute-force DuckDB SQL for the postcode and neighbour analyses, intended for small tables."""

from caseledger.plans.dimensions_sql import PLACES_CTE
from caseledger.plans.facts_sql import CASE_SUM, DISTRICT_WEEKS, FACTS
from caseledger.plans.hospitals_sql import HOSPITAL_LINES

_LINKS = f"""{PLACES_CTE},
links AS (SELECT DISTINCT krs, plz FROM places WHERE krs IS NOT NULL AND plz IS NOT NULL)"""


def neighbours_cte(district_table: str) -> str:
    return f"""{_LINKS},
neighbours AS (
    SELECT DISTINCT one.krs, another.krs AS other FROM links one JOIN links another USING (plz)
    WHERE one.krs <> another.krs
      AND one.krs IN (SELECT krs FROM {district_table})
      AND another.krs IN (SELECT krs FROM {district_table}))"""


POSTCODE_MONTHLY_CASES = f"""
WITH {FACTS}, {_LINKS}
SELECT plz, month_start, count(*) AS districts, sum(faelle / postcodes) AS faelle
FROM (SELECT *, count(*) OVER (PARTITION BY krs) AS postcodes FROM links)
JOIN (SELECT krs, month_start, {CASE_SUM} FROM facts WHERE datum IS NOT NULL GROUP BY ALL)
    USING (krs)
GROUP BY ALL"""

NEIGHBOUR_INCIDENCE = f"""
WITH {DISTRICT_WEEKS}, {neighbours_cte("inhabited")}
SELECT own.krs, own.week_start, count(*) AS neighbours, own.incidence,
       100000 * sum(near.faelle) / sum(near.population) AS neighbour_incidence
FROM weekly_incidence own JOIN neighbours USING (krs)
JOIN weekly_incidence near ON near.krs = other AND near.week_start = own.week_start
GROUP BY own.krs, own.week_start, own.incidence"""

SMOOTHED_INCIDENCE = f"""
WITH RECURSIVE {DISTRICT_WEEKS}, {neighbours_cte("inhabited")},
blends AS (
    SELECT 0 AS iteration, krs, week_start, incidence AS smoothed FROM weekly_incidence
    UNION ALL
    SELECT iteration + 1, own.krs, own.week_start, (incidence + avg(smoothed)) / 2
    FROM weekly_incidence own JOIN neighbours USING (krs)
    JOIN blends ON blends.krs = other AND blends.week_start = own.week_start
    WHERE iteration < 50 GROUP BY iteration, own.krs, own.week_start, incidence)
SELECT krs, week_start, incidence, arg_max(smoothed, iteration) AS smoothed
FROM weekly_incidence JOIN blends USING (krs, week_start) GROUP BY ALL"""

LINKED_REGIONS = f"""
WITH RECURSIVE {neighbours_cte("kreis")},
reaches AS (
    SELECT krs, krs AS origin FROM kreis
    UNION SELECT other, origin FROM reaches JOIN neighbours USING (krs) WHERE origin < other)
SELECT krs, region_id, count(*) OVER region AS region_districts,
       coalesce(sum(population) OVER region, 0)::BIGINT AS region_population
FROM (SELECT krs, min(origin) AS region_id FROM reaches GROUP BY krs)
LEFT JOIN (SELECT krs, sum(anzahl) AS population FROM bevoelkerung GROUP BY krs) USING (krs)
WINDOW region AS (PARTITION BY region_id)"""

NEAREST_HOSPITALS = f"""
WITH RECURSIVE {neighbours_cte("kreis")}, {HOSPITAL_LINES},
walks AS (
    SELECT krs, 0 AS hops, krs AS hospital_krs FROM beds JOIN kreis USING (krs) WHERE betten > 0
    UNION ALL
    SELECT other, hops + 1, min(hospital_krs) FROM walks JOIN neighbours USING (krs)
    WHERE hops < (SELECT count(*) FROM kreis) GROUP BY other, hops)
SELECT kreis.krs, hops, hospital_krs, betten
FROM kreis LEFT JOIN walks USING (krs) LEFT JOIN beds ON beds.krs = hospital_krs
QUALIFY row_number() OVER (PARTITION BY kreis.krs ORDER BY hops) = 1"""
