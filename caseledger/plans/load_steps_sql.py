"""The load stages in DuckDB SQL."""

from caseledger.plans.dimensions_sql import UNPIVOTED_POPULATION, qualify_first_line
from caseledger.plans.facts_sql import parse_integer_sql
from caseledger.plans.feed_sql import FEED
from caseledger.plans.hospitals_sql import HOSPITAL_LINES


def _select_from_parsed_lines(columns: str) -> str:
    return f"""
WITH {FEED}
SELECT line_no, {columns}
FROM case_feed JOIN (SELECT * EXCLUDE (fid) FROM parsed) USING (line_no)"""


FEED_WITH_NAMED_ID = (
    "SELECT fid AS objectid, * EXCLUDE (line_no, fid), line_no FROM case_feed"
)

AGE_LABEL_NUMBERS = _select_from_parsed_lines(
    "altersgruppe, len(numbers)::INT AS run_count, numbers[1] first_run, numbers[2] second_run"
)
LINE_GROUPS = _select_from_parsed_lines("geschlecht, altersgruppe, bev")
LINE_DATES = _select_from_parsed_lines("meldedatum, datum")
LINE_DISTRICTS = _select_from_parsed_lines("idlandkreis, krs")
LINE_NUMBERS = _select_from_parsed_lines(
    "fid, anzahlfall, anzahltodesfall, anzahlgenesen, ref, faelle, todesfaelle, genesen"
)
LINE_REPORTS = _select_from_parsed_lines("ref, krs, bev, datum")

POSITIVE_COUNTS = f"""
WITH {FEED}
SELECT line_no, ref, measure, anzahl
FROM parsed UNPIVOT (anzahl FOR measure IN (faelle, todesfaelle, genesen)) WHERE anzahl > 0"""

FIRST_LINE_PER_ID = f"{LINE_REPORTS} WHERE ref IS NOT NULL {qualify_first_line('ref')}"

LOADED_COUNTS = f"WITH {FEED} FROM loaded_counts"

DISTRICT_FIELDS = (
    "SELECT line_no, community_code, state_code, community FROM postcode_file"
)

DISTRICT_DESCRIPTIONS = (
    "SELECT DISTINCT community_code, state_code, community FROM postcode_file"
)

TYPED_DISTRICT_RECORDS = f"""
SELECT line_no, {parse_integer_sql("community_code")} AS krs, state_code AS land, community AS kreis_name,
       CASE WHEN community_code IS NULL THEN 'missing_krs'
            WHEN krs IS NULL THEN 'non_integer_krs'
            WHEN length(state_code) > 2 THEN 'too_long_land'
            WHEN length(community) > 255 THEN 'too_long_kreis_name' END AS reason
FROM postcode_file"""

VALIDATED_POPULATION_CELLS = f"""
SELECT line_no, {parse_integer_sql("district")} AS krs, bev, {parse_integer_sql("cell")} AS anzahl,
       CASE WHEN district IS NULL THEN 'missing_krs'
            WHEN krs IS NULL THEN 'non_integer_krs'
            WHEN anzahl IS NULL AND cell IS NOT NULL THEN 'non_integer_anzahl'
            WHEN krs NOT IN (SELECT krs FROM kreis) THEN 'unknown_krs'
            WHEN bev NOT IN (SELECT bev FROM bev_gruppe) THEN 'unknown_bev' END AS reason
FROM ({UNPIVOTED_POPULATION}) offer(line_no, district, bev, cell)"""

POPULATION_LOAD_OUTCOMES = f"""
SELECT coalesce(reason, if(turn = 1, 'accepted', 'duplicate_key')) AS outcome, count(*) AS cells
FROM (
    SELECT reason, row_number() OVER (PARTITION BY krs, bev, reason ORDER BY line_no) AS turn
    FROM ({VALIDATED_POPULATION_CELLS}))
GROUP BY outcome"""

HOSPITAL_FIELDS = f"""
WITH {HOSPITAL_LINES}
SELECT line_no, file_name, fields[2] AS krs, fields[4] AS anzahl, fields[5] AS betten
FROM records"""

HOSPITAL_LINES_TO_LOAD = f"{HOSPITAL_FIELDS} WHERE anzahl IS DISTINCT FROM '-'"
