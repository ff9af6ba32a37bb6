SELECT city_code, year, mayor_plan,
       lead(mayor_plan, 1) OVER w AS plan_lead1,
       lead(mayor_plan, 2) OVER w AS plan_lead2,
       lead(mayor_plan, 3) OVER w AS plan_lead3,
       lead(mayor_plan, 4) OVER w AS plan_lead4,
       lead(mayor_plan, 5) OVER w AS plan_lead5
FROM city_panel
WINDOW w AS (PARTITION BY city_code ORDER BY year)
