"""DuckDB SQL equivalents of the refresh jobs."""

from caseledger.plans.feed_sql import FEED

_ROW_COUNT_CTES = f"""{FEED},
stored_sizes AS (
    SELECT 'meldung' AS table_name, count(*) AS row_count FROM meldung
    UNION ALL SELECT 'fall', count(*) FROM fall
    UNION ALL SELECT 'todesfall', count(*) FROM todesfall
    UNION ALL SELECT 'genesen', count(*) FROM genesen),
loaded_sizes AS (
    SELECT 'meldung' AS table_name, count(*) AS row_count FROM loaded
    UNION ALL SELECT 'fall', count(*) FROM loaded WHERE faelle > 0
    UNION ALL SELECT 'todesfall', count(*) FROM loaded WHERE todesfaelle > 0
    UNION ALL SELECT 'genesen', count(*) FROM loaded WHERE genesen > 0)"""

ROW_COUNTS = f"""
WITH {_ROW_COUNT_CTES}
SELECT 'before' AS phase, * FROM stored_sizes
UNION ALL SELECT 'after', * FROM loaded_sizes
UNION ALL SELECT 'after', 'rejected_feed_lines', count(*) - (SELECT count(*) FROM loaded)
FROM case_feed"""

STRICT_OUTCOME = f"""
WITH {_ROW_COUNT_CTES},
malformed AS (FROM checked WHERE reason = 'malformed')
SELECT table_name, if(EXISTS (FROM malformed), 'aborted', 'published') AS outcome,
       (SELECT count(*) FROM malformed) AS malformed_lines,
       (SELECT min(line_no) FROM malformed) AS first_malformed,
       if(EXISTS (FROM malformed), row_count, 0) AS old_rows_kept
FROM stored_sizes"""

REJECT_LOG = f"""
WITH {FEED}
SELECT checked.line_no, fid, coalesce(reason, 'duplicate') AS reason,
       CASE WHEN checked.reason IS NULL THEN first_lines.line_no END AS kept_line_no
FROM checked LEFT JOIN first_lines USING (ref)
WHERE checked.line_no IS DISTINCT FROM first_lines.line_no"""

ROW_COUNTS_AROUND_RESTART = f"""
WITH {_ROW_COUNT_CTES}
SELECT 'stopped' AS phase, * FROM stored_sizes UNION ALL SELECT 'restarted', * FROM loaded_sizes"""

ROW_COUNTS_AFTER_FREEING = f"""
WITH {_ROW_COUNT_CTES}
SELECT table_name, stored_sizes.row_count AS old_rows, loaded_sizes.row_count AS live_rows,
       loaded_sizes.row_count AS rows_on_disk
FROM stored_sizes JOIN loaded_sizes USING (table_name)"""
