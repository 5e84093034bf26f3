"""DuckDB reference query for the daily cube."""

from caseledger.plans.facts_sql import FACTS, MEASURE_SUMS

DAILY_CUBE = f"""
WITH {FACTS}
SELECT krs, bev, datum, month_start, count(*) AS reports, {MEASURE_SUMS}
FROM facts WHERE krs IS NOT NULL AND bev IS NOT NULL AND datum IS NOT NULL GROUP BY ALL"""
