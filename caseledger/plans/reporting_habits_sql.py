"""DuckDB SQL for the reporting pattern analyses."""

from caseledger.plans.facts_sql import CASE_SUM, DISTRICT_DAYS
from caseledger.plans.feed_sql import FEED
from caseledger.plans.trends_sql import STATE_DAYS

REPORTING_GAPS = f"""
WITH {DISTRICT_DAYS}
SELECT krs, min(datum) AS first_day, max(datum) AS last_day, count(*)::INT AS day_count,
       max(datum) = (SELECT max(datum) FROM days) AS ongoing
FROM (
    SELECT *, datum - (row_number() OVER (PARTITION BY krs ORDER BY datum))::INT AS gap
    FROM district_days WHERE reports = 0)
GROUP BY krs, gap HAVING count(*) >= 7"""

SPIKE_DAYS = f"""
WITH {DISTRICT_DAYS}
SELECT krs, datum, faelle, median(faelle) OVER norm AS baseline
FROM district_days
WINDOW norm AS (PARTITION BY krs ORDER BY datum ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING)
QUALIFY count(*) OVER norm = 28 AND faelle >= 20 AND faelle > 5 * baseline"""

WEEKDAY_PROFILE = f"""
WITH {STATE_DAYS}
SELECT land, isodow(datum)::INT AS weekday_no, count(*)::INT AS day_count, {CASE_SUM},
       avg(faelle) / nullif(any_value(usual), 0) AS factor
FROM (SELECT *, avg(faelle) OVER (PARTITION BY land) AS usual FROM state_days) GROUP BY ALL"""

REPORTING_LAG_PROFILE = f"""
WITH {FEED}
SELECT lag_days, count(*) AS line_count,
       sum(count(*)) OVER (ORDER BY lag_days) / sum(count(*)) OVER () AS cumulative_share
FROM (
    SELECT (max(datum) OVER (ORDER BY line_no) - datum)::INT AS lag_days
    FROM parsed WHERE datum IS NOT NULL)
GROUP BY lag_days"""
