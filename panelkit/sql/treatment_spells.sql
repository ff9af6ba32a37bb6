WITH marked AS (
  SELECT city_code, year,
         coalesce(mayor_plan = 1, false) AS on_,
         coalesce(lag(mayor_plan = 1) OVER (PARTITION BY city_code ORDER BY year), false) AS prev_on
  FROM city_panel
), numbered AS (
  SELECT city_code, year, on_,
         sum(CASE WHEN on_ AND NOT prev_on THEN 1 ELSE 0 END)
           OVER (PARTITION BY city_code ORDER BY year ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
           AS spell_no
  FROM marked
)
SELECT city_code, CAST(spell_no AS INTEGER) AS spell_no, min(year) AS first_year,
       max(year) AS last_year, count(*) AS n_rows
FROM numbered
WHERE on_
GROUP BY city_code, spell_no
