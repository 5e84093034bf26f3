"""DuckDB reference SQL for candidate dimension rows from the geography and population files."""

from caseledger.plans.facts_sql import parse_integer_sql

PLACES_CTE = f"""
places AS (
    SELECT line_no, state_code, state, community,
           {parse_integer_sql("community_code")} AS krs, {parse_integer_sql("zipcode")} AS plz
    FROM postcode_file)"""

UNPIVOTED_POPULATION = """
SELECT line_no, krs,
       field[1] || ['00_04', '05_14', '15_34', '35_59', '60_79', '80_pl'][field[3]::INT + 1] AS bev,
       anzahl
FROM population_wide UNPIVOT INCLUDE NULLS (anzahl FOR field IN (COLUMNS('^[mw]_')))"""

TYPED_CELLS_CTE = f"""
typed_cells AS (
    SELECT line_no, {parse_integer_sql("offer.krs")} AS krs, bev, {parse_integer_sql("offer.anzahl")} AS anzahl
    FROM ({UNPIVOTED_POPULATION}) offer
    WHERE offer.anzahl IS NULL OR {parse_integer_sql("offer.anzahl")} IS NOT NULL)"""


def qualify_first_line(key: str) -> str:
    return f"QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY line_no) = 1"
