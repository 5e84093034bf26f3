"""DuckDB SQL for the intermediate views of the report and share calculations."""

from caseledger.plans.facts_sql import (
    CALENDAR,
    CASE_SUM,
    DISTRICT_DAYS,
    UNNEST_DAYS,
    FACTS,
    MEASURE_SUMS,
)
from caseledger.plans.reports_sql import reported_districts

_COHORT_FILTER = "JOIN bev_gruppe USING (bev) WHERE alter_von > 14 AND alter_bis < 80"

DATE_BOUNDS = f"WITH {CALENDAR} FROM bounds"

CALENDAR_DAYS = f"WITH {CALENDAR} FROM days"

TRAILING_PERIOD_DAYS = f"""
WITH {CALENDAR}
FROM days JOIN days period(period_day) ON period_day BETWEEN datum - 6 AND datum"""

DISTRICT_DAY_GRID = f"WITH {CALENDAR} SELECT krs, {UNNEST_DAYS} FROM kreis"

REPORTS_IN_DATE_RANGE = "FROM meldung WHERE datum BETWEEN '2020-04-01' AND '2021-03-31'"

COHORT_REPORTS = f"SELECT meldung.* FROM meldung {_COHORT_FILTER}"

LOCATED_REPORTS = f"""
WITH {reported_districts()}
SELECT krs, ref, bev, datum, land, kreis_name, land_name, gesamtpopulation
FROM meldung JOIN reported USING (krs)"""

REPORTS_WITH_CASES = (
    "SELECT meldung.*, anzahl::BIGINT AS anzahl FROM meldung JOIN fall USING (ref)"
)

ZERO_FILLED_REPORTS = (
    f"WITH {FACTS} SELECT * EXCLUDE (week_start, month_start) FROM facts"
)

FACT_TABLE_OVERLAP = """
SELECT meldung.ref IS NOT NULL AS in_meldung, fall.ref IS NOT NULL AS in_fall,
       todesfall.ref IS NOT NULL AS in_todesfall, genesen.ref IS NOT NULL AS in_genesen,
       count(*) AS refs
FROM meldung
FULL JOIN fall USING (ref) FULL JOIN todesfall USING (ref) FULL JOIN genesen USING (ref)
GROUP BY ALL"""

DISTRICT_DAY_SUMS = (
    f"WITH {FACTS} SELECT krs, datum, {MEASURE_SUMS} FROM facts GROUP BY ALL"
)

SORTED_DISTRICT_DAY_SUMS = (
    f"{DISTRICT_DAY_SUMS} ORDER BY krs NULLS LAST, datum NULLS LAST"
)

STATE_DAY_SUMS = f"""
WITH {FACTS}
SELECT land, datum, {MEASURE_SUMS} FROM state_facts WHERE datum IS NOT NULL GROUP BY ALL"""

DISTRICT_RUNNING_TOTALS = f"""
WITH {DISTRICT_DAYS}
SELECT krs, datum, (sum(faelle) OVER to_date)::BIGINT AS faelle,
       (sum(todesfaelle) OVER to_date)::BIGINT AS todesfaelle,
       (sum(genesen) OVER to_date)::BIGINT AS genesen
FROM district_days WINDOW to_date AS (PARTITION BY krs ORDER BY datum)"""

GROUP_CASES = f"""
WITH {FACTS}
SELECT bev, datum, {CASE_SUM}
FROM (SELECT bev, {UNNEST_DAYS} FROM bev_gruppe) LEFT JOIN facts USING (bev, datum) GROUP BY ALL"""


def _windowed_group_cases(frame: str) -> str:
    return f"""
SELECT bev, datum, (sum(faelle) OVER (PARTITION BY bev ORDER BY datum {frame}))::BIGINT AS faelle
FROM ({GROUP_CASES})"""


GROUP_RUNNING_CASES = _windowed_group_cases("ROWS UNBOUNDED PRECEDING")
GROUP_TRAILING_CASES = _windowed_group_cases("ROWS 6 PRECEDING")

TOTAL_RUNNING_CASES = f"""
WITH {FACTS}
SELECT datum, coalesce(sum(sum(faelle)) OVER (ORDER BY datum), 0)::BIGINT AS faelle
FROM days LEFT JOIN facts USING (datum) GROUP BY datum"""

GROUP_DAY_RATIOS = f"""
WITH {FACTS}
SELECT datum, bev, faelle, all_faelle, faelle / nullif(all_faelle, 0) AS plain_ratio,
       faelle / nullif(all_faelle + 1, 0) AS damped_ratio
FROM ({GROUP_CASES})
JOIN (SELECT datum, {CASE_SUM} FROM days LEFT JOIN facts USING (datum) GROUP BY datum)
    everyone(datum, all_faelle) USING (datum)"""

STORED_DISTRICT_POPULATIONS = """
SELECT krs, coalesce(sum(anzahl), 0)::BIGINT AS population
FROM bevoelkerung SEMI JOIN kreis USING (krs) GROUP BY krs"""

DISTRICT_POPULATION_SHARES = """
SELECT krs, coalesce(sum(anzahl), 0)::BIGINT AS population,
       population / nullif(sum(sum(anzahl)) OVER (), 0) AS popshare
FROM bevoelkerung GROUP BY krs"""

COHORT_CELLS = f"""
SELECT bev, krs, anzahl::BIGINT AS anzahl, geschlecht, alter_von, alter_bis
FROM bevoelkerung {_COHORT_FILTER}"""

COHORT_POPULATIONS = f"""
SELECT krs, coalesce(sum(anzahl), 0)::BIGINT AS zielpopulation
FROM ({COHORT_CELLS}) SEMI JOIN kreis USING (krs) GROUP BY krs"""
