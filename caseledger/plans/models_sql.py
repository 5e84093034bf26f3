"""Training data and evaluation baselines for the models, in DuckDB SQL."""

from caseledger.plans.facts_sql import DISTRICT_WEEKS, FACTS, POPULATION_CELLS

FITTED_CASE_RATES = f"""
WITH RECURSIVE {POPULATION_CELLS},
fits AS (
    SELECT 0 AS iteration, krs, bev, greatest(faelle, 0) AS faelle, anzahl::DOUBLE AS expected
    FROM cells
    UNION ALL
    SELECT iteration + 1, krs, bev, faelle,
           coalesce(expected * sum(faelle) OVER margin / nullif(sum(expected) OVER margin, 0), 0)
    FROM fits WHERE iteration < 400
    WINDOW margin AS (PARTITION BY if(iteration % 2 = 0, bev, krs::VARCHAR)))
SELECT krs, bev, faelle, expected AS expected_faelle, faelle / nullif(expected, 0) AS excess_ratio
FROM fits WHERE iteration = 400"""

REPORTS_WITH_OUTCOME = f"""
WITH {FACTS}
SELECT ref, bev, datum, faelle, todesfaelle FROM facts JOIN bev_gruppe USING (bev)
WHERE datum IS NOT NULL AND faelle > 0 AND todesfaelle BETWEEN 0 AND faelle"""

PREVIOUS_WEEK_FORECAST = f"""
WITH {DISTRICT_WEEKS}
SELECT krs, week_start + 7 AS week_start,
       lead(faelle) OVER (PARTITION BY krs ORDER BY week_start) AS faelle,
       district_weeks.faelle::DOUBLE AS forecast
FROM district_weeks
QUALIFY row_number() OVER (PARTITION BY krs ORDER BY week_start DESC) <= 9"""
