-- The linked panel keeps every panel row with fsj2 = 0 (joins on unique keys never fan out).
-- Eligible: revenue >= 10, GDP >= 100 and population > 300; a null means not eligible.
SELECT count(*) AS n_rows,
       count(DISTINCT city_code) AS n_units,
       min(year) AS first_year,
       max(year) AS last_year,
       count(DISTINCT city_code) FILTER (WHERE rev >= 10 AND gdp >= 100 AND per_pop > 300) AS n_eligible_units
FROM city_panel
WHERE fsj2 = 0
