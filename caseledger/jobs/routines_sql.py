"""DuckDB SQL for the reports produced by the initial load and the daily update.

CTEs shadow the stored tables of the same name to represent their contents after the load.
"""

from caseledger.jobs.build_sql import BUILD_CTES
from caseledger.plans.feed_sql import FEED
from caseledger.plans.reports_sql import NATION_CUMULATIVE, STATE_CUMULATIVE

_REFRESH_CTES = f"""{FEED},
meldung AS (SELECT ref, krs, bev, datum FROM loaded),
fall AS (SELECT ref, faelle AS anzahl FROM loaded),
todesfall AS (SELECT ref, todesfaelle AS anzahl FROM loaded),
genesen AS (SELECT ref, genesen AS anzahl FROM loaded)"""

REPORT_AFTER_REFRESH = f"WITH {_REFRESH_CTES} FROM ({NATION_CUMULATIVE}) ORDER BY datum"

REPORT_AFTER_INSTALLATION = f"""
WITH {BUILD_CTES}
FROM (
    WITH land AS (FROM new_land), kreis AS (FROM new_kreis), bev_gruppe AS (FROM new_groups),
         bevoelkerung AS (FROM new_population), {_REFRESH_CTES}
    FROM ({STATE_CUMULATIVE}))
ORDER BY land, datum"""
