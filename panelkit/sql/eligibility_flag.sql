-- Eligible to apply for a subway: revenue >= 10, GDP >= 100, population > 300.
SELECT city_code, year,
       CASE WHEN rev >= 10 AND gdp >= 100 AND per_pop > 300 THEN 'eligible' ELSE 'not eligible' END
         AS eligibility
FROM city_panel
