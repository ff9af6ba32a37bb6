SELECT city_code, year, row_number() OVER (ORDER BY city_code, year) AS position
FROM city_panel
