"""DuckDB SQL implementations of the case reports."""

from caseledger.plans.facts_sql import UNNEST_DAYS, UNNEST_MONTHS, FACTS, MEASURE_SUMS


def reported_districts(cohort: str | None = None) -> str:
    """Build the CTE of reportable districts; ``cohort`` is an optional ``bev_gruppe`` predicate."""
    cohort_filter = _cohort_predicate(cohort)
    return f"""
reported AS (
    SELECT land, land_name, krs, kreis_name,
           coalesce(sum(anzahl), 0)::BIGINT AS gesamtpopulation,
           coalesce(sum(anzahl) FILTER ({cohort_filter}), 0)::BIGINT AS zielpopulation
    FROM kreis JOIN land USING (land) JOIN bevoelkerung USING (krs)
    GROUP BY land, land_name, krs, kreis_name HAVING bool_or({cohort_filter}))"""


def case_report(
    area_cols: str,
    cohort: str | None = None,
    date_filter: str = "true",
    daily: bool = False,
) -> str:
    """Build the report query for ``area_cols``, filtered by cohort and ``datum`` predicates."""
    keys = f"{area_cols}, datum" if area_cols else "datum"
    frame = "CURRENT ROW" if daily else "UNBOUNDED PRECEDING"
    cohort_population = (
        ", sum(zielpopulation)::BIGINT AS zielpopulation" if cohort else ""
    )
    return f"""
WITH {FACTS}, {reported_districts(cohort)},
increases AS (
    SELECT krs, datum, {MEASURE_SUMS}
    FROM (SELECT krs, {UNNEST_DAYS} FROM reported)
    LEFT JOIN (SELECT * FROM facts WHERE {_cohort_predicate(cohort)}) USING (krs, datum)
    GROUP BY krs, datum),
series AS (
    SELECT krs, datum, sum(faelle) OVER span AS faelle,
           sum(todesfaelle) OVER span AS todesfaelle, sum(genesen) OVER span AS genesen
    FROM increases WINDOW span AS (PARTITION BY krs ORDER BY datum ROWS {frame}))
SELECT {keys}, {MEASURE_SUMS}, sum(gesamtpopulation)::BIGINT AS gesamtpopulation {cohort_population}
FROM series JOIN reported USING (krs) WHERE {date_filter} GROUP BY {keys} ORDER BY {keys}"""


def _cohort_predicate(cohort: str | None) -> str:
    return f"bev IN (SELECT bev FROM bev_gruppe WHERE {cohort})" if cohort else "true"


NATION = ""
STATE = "land, land_name"
DISTRICT = "land, land_name, krs, kreis_name"

STATE_CUMULATIVE = case_report(STATE)
STATE_DAILY = case_report(STATE, daily=True)
STATE_COHORT = case_report(STATE, "alter_von > 14 AND alter_bis < 80")
STATE_COHORT_WEEK = case_report(
    STATE,
    "alter_von > 14 AND alter_bis < 80",
    "datum BETWEEN '2020-04-01' AND '2020-04-07'",
)
NATION_CUMULATIVE = case_report(NATION)
NATION_COHORT_DAILY = case_report(
    NATION, "alter_von > 59 AND geschlecht = 'm'", "datum >= '2020-10-01'", daily=True
)
DISTRICT_CUMULATIVE = case_report(DISTRICT)
DISTRICT_DAILY = case_report(DISTRICT, daily=True)
DISTRICT_COHORT_CUMULATIVE = case_report(
    DISTRICT, "alter_bis < 35 AND geschlecht = 'w'"
)

MONTHLY_ALL_LEVELS = f"""
WITH {FACTS}, {reported_districts()},
monthly AS (
    SELECT land, krs, month_start, gesamtpopulation, {MEASURE_SUMS}
    FROM (SELECT *, {UNNEST_MONTHS} FROM reported) LEFT JOIN facts USING (krs, month_start)
    GROUP BY ALL),
areas AS (
    SELECT 'Kreis' AS ebene, krs::VARCHAR AS area, * FROM monthly
    UNION ALL SELECT 'Land', land, * FROM monthly
    UNION ALL SELECT 'Bund', 'all', * FROM monthly)
SELECT ebene, area, month_start, {MEASURE_SUMS}, sum(gesamtpopulation)::BIGINT AS gesamtpopulation
FROM areas GROUP BY ALL"""

REPORTS_WITH_MEASURES = """
SELECT ref, meldung.ref IS NOT NULL AS has_report, krs, bev, datum,
       coalesce(fall.anzahl, 0)::BIGINT AS faelle,
       coalesce(todesfall.anzahl, 0)::BIGINT AS todesfaelle,
       coalesce(genesen.anzahl, 0)::BIGINT AS genesen
FROM meldung
FULL JOIN fall USING (ref) FULL JOIN todesfall USING (ref) FULL JOIN genesen USING (ref)"""
