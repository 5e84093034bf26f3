"""DuckDB reference queries for the dimension loads."""

from caseledger.plans.dimensions_sql import (
    PLACES_CTE,
    TYPED_CELLS_CTE,
    qualify_first_line,
)

BUILD_CTES = f"""{PLACES_CTE}, {TYPED_CELLS_CTE},
new_land AS (
    SELECT state_code AS land, state AS land_name FROM places
    WHERE length(state_code) <= 2 AND coalesce(length(state), 0) <= 255
    {qualify_first_line("state_code")}),
district_offers AS (
    SELECT line_no, krs, state_code AS land, community AS kreis_name FROM places
    WHERE krs IS NOT NULL
      AND coalesce(length(state_code), 0) <= 2 AND coalesce(length(community), 0) <= 255),
new_kreis AS (
    SELECT krs, land, kreis_name FROM district_offers
    WHERE land IS NULL OR land IN (SELECT land FROM new_land) {qualify_first_line("krs")}),
new_gebiet AS (SELECT DISTINCT plz FROM places WHERE plz IS NOT NULL),
new_links AS (
    SELECT DISTINCT krs, plz FROM places JOIN new_kreis USING (krs) WHERE plz IS NOT NULL),
new_groups AS (FROM bev_gruppe WHERE length(bev) <= 6 AND coalesce(length(geschlecht), 0) <= 1),
new_population AS (
    SELECT krs, bev, anzahl FROM typed_cells JOIN new_kreis USING (krs) JOIN new_groups USING (bev)
    {qualify_first_line("krs, bev")})"""

BUILT_ROW_COUNTS = f"""
WITH {BUILD_CTES}
SELECT 'land' AS table_name, count(*) AS row_count FROM new_land
UNION ALL SELECT 'kreis', count(*) FROM new_kreis
UNION ALL SELECT 'gebiet', count(*) FROM new_gebiet
UNION ALL SELECT 'kreis_2_gebiet', count(*) FROM new_links
UNION ALL SELECT 'bev_gruppe', count(*) FROM new_groups
UNION ALL SELECT 'bevoelkerung', count(*) FROM new_population
UNION ALL SELECT unnest(['meldung', 'fall', 'todesfall', 'genesen']), 0"""

DATABASE_DESCRIPTION = """
SELECT 'land' AS table_name, 'land string, land_name string' AS column_types, 'land' AS key_columns,
       count(*) AS row_count FROM land
UNION ALL SELECT 'kreis', 'krs bigint, land string, kreis_name string', 'krs', count(*) FROM kreis
UNION ALL SELECT 'gebiet', 'plz bigint', 'plz', 0
UNION ALL SELECT 'kreis_2_gebiet', 'krs bigint, plz bigint', 'krs, plz', 0
UNION ALL SELECT 'bev_gruppe', 'bev string, geschlecht string, alter_von int, alter_bis int', 'bev',
       count(*) FROM bev_gruppe
UNION ALL SELECT 'bevoelkerung', 'krs bigint, bev string, anzahl bigint', 'krs, bev',
       count(*) FROM bevoelkerung
UNION ALL SELECT 'meldung', 'ref bigint, krs bigint, bev string, datum date', 'ref',
       count(*) FROM meldung
UNION ALL SELECT 'fall', 'ref bigint, anzahl bigint', 'ref', count(*) FROM fall
UNION ALL SELECT 'todesfall', 'ref bigint, anzahl bigint', 'ref', count(*) FROM todesfall
UNION ALL SELECT 'genesen', 'ref bigint, anzahl bigint', 'ref', count(*) FROM genesen
UNION ALL SELECT 'krankenhaeuser', 'file_name string, krs bigint, anzahl bigint, betten bigint',
       'file_name, krs', 0"""

LOADED_GEOGRAPHY = f"""
WITH {BUILD_CTES}
SELECT 'land' AS table_name, land, NULL::BIGINT AS krs, NULL::BIGINT AS plz, land_name AS label
FROM new_land
UNION ALL SELECT 'kreis', land, krs, NULL, kreis_name FROM new_kreis
UNION ALL SELECT 'gebiet', NULL, NULL, plz, NULL FROM new_gebiet
UNION ALL SELECT 'kreis_2_gebiet', NULL, krs, plz, NULL FROM new_links"""

LOADED_POPULATION = f"""
WITH {TYPED_CELLS_CTE}
SELECT krs, bev, anzahl FROM typed_cells JOIN kreis USING (krs) JOIN bev_gruppe USING (bev)
{qualify_first_line("krs, bev")}"""

LOADED_DEMOGRAPHICS = f"""
WITH {BUILD_CTES}
SELECT bev, geschlecht, alter_von, alter_bis, krs, anzahl
FROM typed_cells JOIN kreis USING (krs) JOIN new_groups USING (bev) {qualify_first_line("krs, bev")}"""

ADDED_DIMENSION_ROWS = f"""
WITH {BUILD_CTES},
added_land AS (FROM new_land ANTI JOIN land USING (land)),
added_kreis AS (
    FROM district_offers ANTI JOIN kreis USING (krs)
    WHERE land IS NULL OR land IN (SELECT land FROM land UNION SELECT land FROM added_land)
    {qualify_first_line("krs")}),
added_population AS (
    FROM typed_cells ANTI JOIN bevoelkerung USING (krs, bev) SEMI JOIN bev_gruppe USING (bev)
    WHERE krs IN (SELECT krs FROM kreis UNION SELECT krs FROM added_kreis)
    {qualify_first_line("krs, bev")})
SELECT 'land' AS table_name, land, NULL::BIGINT AS krs, NULL::VARCHAR AS bev, land_name AS label,
       NULL::BIGINT AS anzahl
FROM added_land
UNION ALL SELECT 'kreis', land, krs, NULL, kreis_name, NULL FROM added_kreis
UNION ALL SELECT 'bevoelkerung', NULL, krs, bev, NULL, anzahl FROM added_population"""
