"""DuckDB SQL for the expected streaming output once the entire feed has been processed."""

from caseledger.plans.facts_sql import MEASURE_SUMS
from caseledger.plans.feed_sql import FEED

_NON_NEGATIVE_MEASURES = """
greatest(faelle, 0) AS faelle, greatest(todesfaelle, 0) AS todesfaelle,
greatest(genesen, 0) AS genesen"""

CLEAN_LINES = f"""
WITH {FEED}
SELECT line_no, ref, krs, bev, datum, {_NON_NEGATIVE_MEASURES} FROM checked WHERE reason IS NULL"""

DISTRICT_DAY_TOTALS = f"""
WITH {FEED},
once AS (
    SELECT DISTINCT ref, krs, bev, datum, faelle, todesfaelle, genesen
    FROM checked WHERE reason IS NULL)
SELECT krs, datum, count(*) AS line_count, {MEASURE_SUMS}
FROM (SELECT krs, datum, {_NON_NEGATIVE_MEASURES} FROM once) GROUP BY krs, datum"""
