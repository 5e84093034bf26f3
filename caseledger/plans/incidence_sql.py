"""The incidence analyses in DuckDB SQL."""

from caseledger.plans.facts_sql import (
    CASE_SUM,
    DISTRICT_DAYS,
    DISTRICT_WEEKS,
    UNNEST_WEEKS,
    FACTS,
    POPULATION_CELLS,
)

SEVEN_DAY_INCIDENCE = f"""
WITH {DISTRICT_DAYS}
SELECT krs, datum,
       (sum(faelle) OVER (PARTITION BY krs ORDER BY datum ROWS 6 PRECEDING))::BIGINT AS faelle_7d,
       population, 100000 * faelle_7d::DOUBLE / population AS incidence
FROM district_days JOIN inhabited USING (krs)"""

HIGH_INCIDENCE_EPISODES = f"""
SELECT krs, min(datum) AS first_day, max(datum) AS last_day, count(*)::INT AS day_count,
       first(datum ORDER BY incidence DESC, datum) AS peak_day, max(incidence) AS peak_incidence,
       max(datum) = (SELECT max(datum) FROM meldung) AS ongoing
FROM (
    SELECT *, datum - (row_number() OVER (PARTITION BY krs ORDER BY datum))::INT AS episode
    FROM ({SEVEN_DAY_INCIDENCE}) WHERE incidence >= 100)
GROUP BY krs, episode"""

INCIDENCE_BY_AGE_WEEK = f"""
WITH {FACTS},
bands AS (
    SELECT land, alter_von, alter_bis, sum(anzahl)::BIGINT AS population
    FROM bevoelkerung JOIN kreis USING (krs) JOIN bev_gruppe USING (bev)
    WHERE land IS NOT NULL AND alter_von IS NOT NULL AND alter_bis IS NOT NULL
    GROUP BY ALL HAVING sum(anzahl) > 0),
weekly AS (
    SELECT land, alter_von, alter_bis, week_start, {CASE_SUM}, population
    FROM (SELECT *, {UNNEST_WEEKS} FROM bands)
    LEFT JOIN (FROM state_facts JOIN bev_gruppe USING (bev))
        USING (land, alter_von, alter_bis, week_start)
    GROUP BY ALL)
SELECT *, 100000 * faelle::DOUBLE / population AS incidence FROM weekly"""

AGE_STANDARDIZED_INCIDENCE = f"""
WITH {POPULATION_CELLS}
SELECT krs, {CASE_SUM}, sum(anzahl)::BIGINT AS population,
       100000 * sum(faelle) / sum(anzahl) AS crude_rate,
       100000 * sum(weight * faelle / anzahl) / sum(weight) AS standardized_rate
FROM (SELECT *, sum(anzahl) OVER (PARTITION BY bev) AS weight FROM cells) GROUP BY krs"""

WEEKLY_HOTSPOTS = f"""
WITH {DISTRICT_WEEKS},
placed AS (
    SELECT *, (row_number() OVER (PARTITION BY week_start ORDER BY incidence DESC, krs))::INT place
    FROM weekly_incidence WHERE faelle > 0)
SELECT week_start, place, krs, faelle, incidence, previous_place
FROM placed LEFT JOIN (
    SELECT krs, week_start + 7 AS week_start, place AS previous_place FROM placed)
    USING (krs, week_start)
WHERE place <= 10"""

WEEKLY_CONCENTRATION = f"""
WITH {DISTRICT_WEEKS},
terms AS (
    SELECT week_start, faelle,
           faelle * sum(population) OVER lower - population * sum(faelle) OVER lower AS differences,
           population
    FROM weekly_incidence WINDOW lower AS (PARTITION BY week_start ORDER BY incidence, krs))
SELECT week_start, {CASE_SUM}, count(*) FILTER (faelle > 0) AS affected_districts,
       CASE WHEN sum(faelle) > 0 THEN sum(differences) / sum(faelle) / sum(population) END AS gini
FROM weeks LEFT JOIN terms USING (week_start) GROUP BY week_start"""
