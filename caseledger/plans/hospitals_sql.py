"""Hospital delivery parsing and validation in DuckDB SQL."""

from caseledger.plans.facts_sql import parse_integer_sql

HOSPITAL_LINES = f"""
records AS (
    SELECT line_no, file_name,
           [regexp_replace(field, '^"((?:[^"]|"")*)"?', '\\1') FOR field IN regexp_extract_all(
               ';' || line_text, ';((?:"(?:[^"]|"")*"?)?[^;]*)', 1)] AS fields
    FROM hospital_lines),
capacities AS (
    SELECT *, {parse_integer_sql("fields[2]")} AS krs, {parse_integer_sql("fields[4]")} AS anzahl,
           {parse_integer_sql("fields[5]")} AS betten
    FROM records),
beds AS (
    SELECT krs, first(betten ORDER BY line_no) AS betten FROM capacities
    WHERE file_name = (SELECT max(file_name) FROM hospital_lines)
      AND krs IS NOT NULL AND anzahl IS NOT NULL AND betten IS NOT NULL
    GROUP BY krs),
faults AS (
    SELECT *, CASE
        WHEN fields IS NULL OR len(fields) < 5 THEN 'short'
        WHEN fields[4] = '-' THEN 'skipped'
        WHEN krs IS NULL OR anzahl IS NULL OR betten IS NULL THEN 'bad_number'
        WHEN krs NOT IN (SELECT krs FROM kreis) THEN 'unknown_district'
    END AS fault
    FROM capacities),
outcomes AS (
    SELECT *, coalesce(fault, CASE
        WHEN row_number() OVER (PARTITION BY file_name, krs, fault ORDER BY line_no) > 1
        THEN 'duplicate' ELSE 'good' END) AS outcome
    FROM faults),
verdicts AS (
    SELECT file_name,
           count(*) FILTER (outcome = 'short') AS short_lines,
           count(*) FILTER (outcome = 'skipped') AS skipped_lines,
           count(*) FILTER (outcome = 'bad_number') AS bad_number_lines,
           count(*) FILTER (outcome = 'unknown_district') AS unknown_district_lines,
           count(*) FILTER (outcome = 'duplicate') AS duplicate_lines,
           count(*) FILTER (outcome = 'good') AS good_lines,
           min(line_no) FILTER (outcome NOT IN ('skipped', 'good')) AS first_bad_line,
           first_bad_line IS NULL AS accepted
    FROM outcomes GROUP BY file_name)"""

DELIVERY_VALIDATION_SUMMARY = f"WITH {HOSPITAL_LINES} FROM verdicts"
