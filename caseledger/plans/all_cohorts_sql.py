"""DuckDB reference SQL for the all-cohorts report."""

from caseledger.plans.facts_sql import CASE_SUM, UNNEST_DAYS, FACTS
from caseledger.plans.reports_sql import reported_districts

ALL_COHORTS = f"""
WITH {FACTS}, {reported_districts()},
cohorts AS (
    SELECT *, row_number() OVER (ORDER BY older_than, younger_than, sex) AS cohort FROM (
        SELECT *, unnest(['any', 'm', 'w']) AS sex FROM (
            SELECT *, unnest(['any', '5', '15', '35', '60', '80']) AS younger_than FROM (
                SELECT unnest(['any', '4', '14', '34', '59', '79']) AS older_than)))),
codes AS (
    FROM (SELECT bev FROM meldung UNION SELECT bev FROM bevoelkerung)
    LEFT JOIN bev_gruppe USING (bev)),
members AS (
    SELECT cohort, bev FROM cohorts JOIN codes
        ON (older_than = 'any' OR alter_von > TRY_CAST(older_than AS INT))
       AND (younger_than = 'any' OR alter_bis < TRY_CAST(younger_than AS INT))
       AND (sex = 'any' OR geschlecht = sex)),
counted AS (
    SELECT cohort, krs, gesamtpopulation, coalesce(sum(anzahl), 0) AS target
    FROM reported JOIN bevoelkerung USING (krs) JOIN members USING (bev) GROUP BY ALL),
populations AS (
    SELECT cohort, sum(gesamtpopulation)::BIGINT AS gesamtpopulation,
           sum(target)::BIGINT AS zielpopulation
    FROM counted GROUP BY cohort),
daily AS (
    SELECT cohort, datum, {CASE_SUM}
    FROM facts JOIN members ON members.bev IS NOT DISTINCT FROM facts.bev
    JOIN counted USING (cohort, krs) GROUP BY ALL)
SELECT older_than, younger_than, sex, datum,
       coalesce(sum(faelle) OVER (PARTITION BY cohort ORDER BY datum), 0)::BIGINT AS faelle,
       gesamtpopulation, zielpopulation
FROM (SELECT *, {UNNEST_DAYS} FROM populations JOIN cohorts USING (cohort))
LEFT JOIN daily USING (cohort, datum)"""
