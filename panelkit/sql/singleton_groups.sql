-- Sample of the two-way fit: linked rows (fsj2 = 0) with outcome and treatment present.
WITH sample AS (
    SELECT city_code, year
    FROM city_panel
    WHERE fsj2 = 0 AND mayor_promotion3y IS NOT NULL AND mayor_plan IS NOT NULL
),
sizes AS (
    SELECT 'city_code' AS effect, count(*) AS n FROM sample GROUP BY city_code
    UNION ALL
    SELECT 'year' AS effect, count(*) AS n FROM sample GROUP BY year
)
SELECT effect,
       count(*) AS n_groups,
       count(*) FILTER (WHERE n = 1) AS n_singletons,
       coalesce(sum(n) FILTER (WHERE n = 1), 0) AS n_rows
FROM sizes
GROUP BY effect
