"""DuckDB SQL implementations of the case and population share queries."""

from caseledger.plans.facts_sql import (
    CALENDAR,
    CASE_SUM,
    UNNEST_DAYS,
    UNNEST_WEEKS,
    FACTS,
)

POPULATION_SHARES = """
SELECT bev,
       coalesce(sum(anzahl), 0) / nullif((SELECT sum(anzahl) FROM bevoelkerung), 0) AS popshare
FROM bev_gruppe JOIN bevoelkerung USING (bev) GROUP BY bev"""


def case_shares(days: int | None) -> str:
    lookback_filter = f"AND daily.datum > grid.datum - {days}" if days else ""
    return f"""
WITH {FACTS},
daily AS (SELECT bev, datum, {CASE_SUM} FROM facts GROUP BY ALL),
grid AS (SELECT *, {UNNEST_DAYS} FROM ({POPULATION_SHARES}))
SELECT grid.datum, grid.bev,
       coalesce(sum(faelle) FILTER (daily.bev = grid.bev), 0)
           / nullif(coalesce(sum(faelle), 0) + {1 if days else 0}, 0) AS caseshare,
       popshare
FROM grid LEFT JOIN daily ON daily.datum <= grid.datum {lookback_filter}
GROUP BY grid.datum, grid.bev, popshare ORDER BY grid.bev, grid.datum"""


CUMULATIVE_SHARES = case_shares(None)
TRAILING_SHARES = case_shares(7)
DAILY_SHARES = case_shares(1)


def _share_series_sql(shares_query: str) -> str:
    return f"""
SELECT bev, min(datum) AS first_day, list(caseshare ORDER BY datum) AS caseshares, popshare
FROM ({shares_query}) GROUP BY bev, popshare"""


DAILY_SHARE_SERIES = _share_series_sql(DAILY_SHARES)
TRAILING_SHARE_SERIES = _share_series_sql(TRAILING_SHARES)

MONTH_MARKERS = f"""
WITH {CALENDAR}
SELECT date_trunc('month', datum)::DATE AS month_start, monthname(datum) AS month_name,
       (min(datum) - (SELECT first_day FROM bounds))::INT AS day_offset
FROM days GROUP BY 1, 2"""

SHARES_BY_STATE_WEEK = f"""
WITH {FACTS},
grid AS (
    SELECT *, {UNNEST_WEEKS} FROM (
        SELECT land, bev, sum(anzahl) AS population FROM kreis JOIN bevoelkerung USING (krs)
        WHERE land IS NOT NULL GROUP BY ALL HAVING sum(anzahl) > 0)),
weekly AS (
    SELECT land, bev, week_start, population, {CASE_SUM}
    FROM grid LEFT JOIN state_facts USING (land, bev, week_start) GROUP BY ALL)
SELECT land, bev, week_start, faelle,
       faelle / nullif(sum(faelle) OVER state_week, 0) AS caseshare,
       population / sum(population) OVER state_week AS popshare,
       caseshare / popshare AS representation
FROM weekly WINDOW state_week AS (PARTITION BY land, week_start)"""
