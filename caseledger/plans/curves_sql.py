"""DuckDB reference SQL for the weekly district curves."""

from caseledger.plans.facts_sql import DISTRICT_WEEKS

WEEKLY_CURVES = f"""
WITH {DISTRICT_WEEKS}
SELECT krs, list(faelle ORDER BY week_start) FROM district_weeks GROUP BY krs ORDER BY krs"""
