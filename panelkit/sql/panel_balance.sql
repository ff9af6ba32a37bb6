-- Study years run from 2003 to 2016 (14 years).
SELECT city_code,
       count(*) AS n_years,
       min(year) AS first_year,
       max(year) AS last_year,
       max(year) - min(year) + 1 - count(DISTINCT year) AS n_gaps,
       count(DISTINCT year) FILTER (WHERE year BETWEEN 2003 AND 2016) = 14 AS balanced
FROM city_panel
GROUP BY city_code
