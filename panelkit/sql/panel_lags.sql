SELECT city_code, year, mayor_plan,
       lag(mayor_plan, 1) OVER w AS plan_lag1,
       lag(mayor_plan, 2) OVER w AS plan_lag2,
       lag(mayor_plan, 3) OVER w AS plan_lag3,
       lag(mayor_plan, 4) OVER w AS plan_lag4
FROM city_panel
WINDOW w AS (PARTITION BY city_code ORDER BY year)
