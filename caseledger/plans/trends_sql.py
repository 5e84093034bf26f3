"""DuckDB SQL implementations of the trend analyses."""

from caseledger.plans.facts_sql import (
    CASE_SUM,
    DISTRICT_DAYS,
    DISTRICT_WEEKS,
    UNNEST_DAYS,
    FACTS,
)

WEEKLY_GROWTH = f"""
WITH {DISTRICT_WEEKS}
SELECT *, CASE WHEN previous_faelle > 0 THEN faelle / previous_faelle END AS growth_factor,
       CASE WHEN growth_factor > 1 THEN 7 * ln(2) / ln(growth_factor) END AS doubling_days
FROM (
    SELECT *, lag(faelle) OVER (PARTITION BY krs ORDER BY week_start) AS previous_faelle
    FROM district_weeks)"""

STATE_DAYS = f"""{FACTS},
state_days AS (
    SELECT land, datum, {CASE_SUM}
    FROM (SELECT land, {UNNEST_DAYS} FROM states) LEFT JOIN state_facts USING (land, datum)
    GROUP BY ALL)"""

REPRODUCTION_NUMBERS = f"""
WITH {STATE_DAYS},
periods AS (
    SELECT land, datum, row_number() OVER by_day AS day_no,
           sum(faelle) OVER (by_day ROWS 6 PRECEDING) AS recent,
           sum(faelle) OVER (by_day ROWS BETWEEN 10 PRECEDING AND 4 PRECEDING) AS earlier
    FROM state_days WINDOW by_day AS (PARTITION BY land ORDER BY datum))
SELECT land, datum, recent::BIGINT AS faelle_7d,
       CASE WHEN day_no > 10 AND earlier > 0 THEN recent / earlier END AS r_value
FROM periods"""

MILESTONES = f"""
WITH {DISTRICT_DAYS},
running AS (
    SELECT *, sum(faelle) OVER (PARTITION BY krs ORDER BY datum) AS to_date,
           sum(faelle) OVER (PARTITION BY krs) AS overall
    FROM district_days)
SELECT krs, coalesce(sum(faelle), 0)::BIGINT AS total_faelle,
       min(datum) FILTER (faelle > 0) AS first_case_day,
       min(datum) FILTER (todesfaelle > 0) AS first_death_day,
       min(datum) FILTER (overall > 0 AND to_date >= overall / 2) AS half_day,
       first(datum ORDER BY faelle DESC, datum) FILTER (faelle > 0) AS peak_day,
       max(faelle) FILTER (faelle > 0) AS peak_faelle
FROM kreis LEFT JOIN running USING (krs) GROUP BY krs"""

LEAD_LAG_CORRELATIONS = f"""
WITH {FACTS},
series AS (
    SELECT land, datum,
           coalesce(sum(faelle) FILTER (alter_von > 14 AND alter_bis < 35), 0) AS young,
           coalesce(sum(faelle) FILTER (alter_von > 59), 0) AS elderly
    FROM (SELECT land, {UNNEST_DAYS} FROM states)
    LEFT JOIN (FROM state_facts JOIN bev_gruppe USING (bev)) USING (land, datum)
    GROUP BY ALL),
lags AS (SELECT land, unnest(range(-21, 22))::INT AS lag_days FROM states)
SELECT lags.land, lag_days, count(later.datum) AS pair_count,
       nullif(corr(series.young, later.elderly), 'NaN') AS correlation
FROM lags LEFT JOIN series ON series.land = lags.land
LEFT JOIN series later ON later.land = lags.land AND later.datum = series.datum + lag_days
GROUP BY ALL"""

MONTHLY_TRENDS = f"""
WITH {DISTRICT_DAYS}
SELECT krs, date_trunc('month', datum)::DATE AS month_start, count(*)::INT AS day_count,
       exp(regr_slope(y, x)) AS daily_factor, exp(regr_intercept(y, x)) AS start_level
FROM (SELECT *, day(datum) - 1 AS x, ln(1 + greatest(faelle, 0)) AS y FROM district_days)
GROUP BY ALL HAVING count(*) >= 7"""
