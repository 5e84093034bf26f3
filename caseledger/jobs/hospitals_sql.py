"""DuckDB SQL equivalents of the hospital load jobs."""

from caseledger.plans.hospitals_sql import HOSPITAL_LINES

LOADED_HOSPITALS = f"""
WITH {HOSPITAL_LINES}
SELECT file_name, krs, anzahl, betten FROM outcomes JOIN verdicts USING (file_name)
WHERE accepted AND outcome = 'good'"""

LOAD_SUMMARY = f"""
WITH {HOSPITAL_LINES}
SELECT file_name, accepted, good_lines, if(accepted, good_lines, 0) AS stored_rows FROM verdicts"""
