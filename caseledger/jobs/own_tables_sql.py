"""DuckDB SQL for the user-defined table of places loaded from the postcode file."""

from caseledger.plans.dimensions_sql import qualify_first_line
from caseledger.plans.facts_sql import parse_integer_sql

PLACES_AROUND_DELETION = f"""
WITH offers AS (
    SELECT *, {parse_integer_sql("zipcode")} AS plz, {parse_integer_sql("community_code")} AS krs FROM postcode_file)
SELECT plz, place, offers.krs, land IS DISTINCT FROM 'KX' AS remains
FROM offers LEFT JOIN kreis USING (krs)
WHERE plz IS NOT NULL AND length(place) <= 255 AND (community_code IS NULL OR kreis.krs IS NOT NULL)
{qualify_first_line("plz, place")}"""
