"""DuckDB SQL implementations of the snapshot revision and nowcast queries."""

from caseledger.plans.facts_sql import CASE_SUM, FACTS
from caseledger.plans.feed_sql import FEED

SNAPSHOT_REVISIONS = f"""
WITH {FEED}, {FACTS}
SELECT krs, datum, coalesce(earlier.faelle, 0) AS old_faelle, coalesce(fed.faelle, 0) AS new_faelle,
       new_faelle - old_faelle AS revision
FROM (SELECT krs, datum, {CASE_SUM} FROM facts GROUP BY ALL) earlier
FULL JOIN (SELECT krs, datum, {CASE_SUM} FROM loaded GROUP BY ALL) fed USING (krs, datum)
WHERE krs IS NOT NULL AND datum <= (SELECT last_day FROM bounds) AND revision <> 0"""

NOWCAST = f"""
WITH {FEED}, {FACTS},
lags AS (
    SELECT range::INT AS lag_days, (SELECT max(datum) FROM loaded) - lag_days AS recent_day,
           (SELECT last_day FROM bounds) - lag_days AS model_day
    FROM range(28)),
sums AS (
    SELECT lag_days, recent_day,
           (SELECT {CASE_SUM} FROM loaded WHERE datum = recent_day) AS faelle,
           (SELECT {CASE_SUM} FROM loaded WHERE datum = model_day) AS revised,
           (SELECT {CASE_SUM} FROM facts WHERE datum = model_day) AS published
    FROM lags)
SELECT lag_days, recent_day AS datum, faelle, if(published > 0, revised / published, 1) AS factor,
       faelle * factor AS nowcast
FROM sums"""
