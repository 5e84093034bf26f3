"""Common table expressions (CTEs) and SQL fragments shared by the result queries."""


def parse_integer_sql(expr: str) -> str:
    """Return SQL that parses the string ``expr`` as a 64-bit integer, or null if it is invalid."""
    return (
        f"CASE WHEN regexp_full_match({expr}, ' *[+-]?[0-9]+ *') "
        f"THEN TRY_CAST(trim({expr}) AS BIGINT) END"
    )


CALENDAR = """
bounds AS (SELECT min(datum) AS first_day, max(datum) AS last_day FROM meldung),
days AS (SELECT first_day + unnest(range(last_day - first_day + 1))::INT AS datum FROM bounds),
weeks AS (
    SELECT datum AS week_start FROM days
    WHERE isodow(datum) = 1 AND datum + 6 <= (SELECT last_day FROM bounds)),
months AS (SELECT DISTINCT date_trunc('month', datum)::DATE AS month_start FROM days)"""

UNNEST_DAYS = "unnest((SELECT list(datum) FROM days)) AS datum"
UNNEST_WEEKS = "unnest((SELECT list(week_start) FROM weeks)) AS week_start"
UNNEST_MONTHS = "unnest((SELECT list(month_start) FROM months)) AS month_start"

FACTS = f"""{CALENDAR},
facts AS (
    SELECT ref, krs, bev, datum,
           date_trunc('week', datum)::DATE AS week_start,
           date_trunc('month', datum)::DATE AS month_start,
           coalesce(fall.anzahl, 0)::BIGINT AS faelle,
           coalesce(todesfall.anzahl, 0)::BIGINT AS todesfaelle,
           coalesce(genesen.anzahl, 0)::BIGINT AS genesen
    FROM meldung
    LEFT JOIN fall USING (ref) LEFT JOIN todesfall USING (ref) LEFT JOIN genesen USING (ref)),
states AS (SELECT DISTINCT land FROM kreis WHERE land IS NOT NULL),
state_facts AS (SELECT * FROM facts JOIN kreis USING (krs) WHERE land IS NOT NULL),
inhabited AS (
    SELECT krs, sum(anzahl)::BIGINT AS population
    FROM kreis JOIN bevoelkerung USING (krs) GROUP BY krs HAVING sum(anzahl) > 0)"""

CASE_SUM = "coalesce(sum(faelle), 0)::BIGINT AS faelle"
MEASURE_SUMS = f"""{CASE_SUM},
    coalesce(sum(todesfaelle), 0)::BIGINT AS todesfaelle,
    coalesce(sum(genesen), 0)::BIGINT AS genesen"""

DISTRICT_DAYS = f"""{FACTS},
district_days AS (
    SELECT krs, datum, {MEASURE_SUMS}, count(ref) AS reports
    FROM (SELECT krs, {UNNEST_DAYS} FROM kreis) LEFT JOIN facts USING (krs, datum)
    GROUP BY krs, datum)"""

DISTRICT_WEEKS = f"""{FACTS},
district_weeks AS (
    SELECT krs, week_start, {CASE_SUM}
    FROM (SELECT krs, {UNNEST_WEEKS} FROM kreis) LEFT JOIN facts USING (krs, week_start)
    GROUP BY krs, week_start),
weekly_incidence AS (
    SELECT *, 100000 * faelle::DOUBLE / population AS incidence
    FROM district_weeks JOIN inhabited USING (krs))"""

POPULATION_CELLS = f"""{FACTS},
cells AS (
    SELECT krs, bev, anzahl::BIGINT AS anzahl, {CASE_SUM}
    FROM bevoelkerung JOIN kreis USING (krs) LEFT JOIN facts USING (krs, bev)
    WHERE anzahl > 0 GROUP BY krs, bev, anzahl)"""
