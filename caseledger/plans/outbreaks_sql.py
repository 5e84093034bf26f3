"""Brute-force DuckDB SQL for outbreak detection, intended for small tables."""

from caseledger.plans.facts_sql import CASE_SUM, DISTRICT_WEEKS
from caseledger.plans.regions_sql import neighbours_cte

OUTBREAK_CLUSTERS = f"""
WITH RECURSIVE {DISTRICT_WEEKS}, {neighbours_cte("inhabited")},
hot AS (
    SELECT *, row_number() OVER (ORDER BY week_start, krs) AS node
    FROM weekly_incidence WHERE incidence >= 200),
touches AS (
    SELECT origin AS node, node AS touched FROM (
        SELECT node AS origin, other AS krs, week_start FROM hot JOIN neighbours USING (krs)
        UNION ALL SELECT node, krs, week_start + unnest([-7, 7]) FROM hot)
    JOIN hot USING (krs, week_start)),
reaches AS (
    SELECT node, node AS origin FROM hot
    UNION SELECT touched, origin FROM reaches JOIN touches USING (node) WHERE origin < touched)
SELECT min(week_start) AS first_week, arg_min(krs, node) AS first_krs, max(week_start) AS last_week,
       count(DISTINCT krs) AS districts, count(*) AS district_weeks, {CASE_SUM}
FROM hot JOIN (SELECT node, min(origin) AS outbreak FROM reaches GROUP BY node) USING (node)
GROUP BY outbreak"""

SIGNIFICANT_EXCESSES = f"""
WITH {DISTRICT_WEEKS}, {neighbours_cte("inhabited")},
areas AS (
    SELECT krs AS centre, [krs] AS members FROM inhabited
    UNION ALL SELECT krs, list_append(list(other), krs) FROM neighbours GROUP BY krs),
covers AS (
    SELECT centre, len(members) AS districts, first_week, last_week, week_start,
           unnest(members) AS krs
    FROM (
        SELECT *, last_week - 7 * (span - 1) AS first_week,
               last_week - 7 * unnest(range(span))::INT AS week_start
        FROM (
            SELECT areas.*, week_start AS last_week, unnest([1, 2, 3, 4]) AS span
            FROM areas JOIN weekly_incidence ON krs = centre))
    WHERE first_week >= (SELECT min(week_start) FROM weeks)),
national AS (
    SELECT *, sum(faelle) OVER (PARTITION BY week_start) AS everywhere FROM weekly_incidence),
sums AS (
    SELECT centre, districts, first_week, last_week,
           (sum(population) // count(DISTINCT week_start))::BIGINT AS heads, {CASE_SUM},
           (sum(everywhere) // districts) * (heads / (SELECT sum(population) FROM inhabited))
               AS expected_faelle
    FROM covers JOIN national USING (krs, week_start)
    GROUP BY centre, districts, first_week, last_week),
scored AS (
    SELECT *, faelle / expected_faelle AS relative_risk,
           (faelle * ln(greatest(relative_risk, 1)) - faelle + expected_faelle)
               / (SELECT sum(pow(anzahl, 2)) / sum(anzahl) FROM fall WHERE anzahl > 0) AS score
    FROM sums WHERE faelle > expected_faelle AND expected_faelle > 0),
findings AS (
    SELECT *, row_number() OVER (ORDER BY score, centre, districts, first_week, last_week) strength
    FROM (SELECT *, 8 * (SELECT count(*) FROM national) * exp(-score) AS p_value FROM scored)
    WHERE p_value <= 0.05),
beaten AS (
    SELECT strength FROM findings JOIN covers USING (centre, districts, first_week, last_week)
    QUALIFY strength < max(strength) OVER (PARTITION BY krs, week_start))
SELECT * EXCLUDE (strength) RENAME (centre AS krs, heads AS population)
FROM findings ANTI JOIN beaten USING (strength)"""
