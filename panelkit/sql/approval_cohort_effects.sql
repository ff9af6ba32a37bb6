-- Approval effect per cohort and year against cities not yet approved.
WITH cities AS (
    SELECT city_code, year, mayor_promotion3y AS value,
           min(CASE WHEN mayor_plan = 1 THEN year END) OVER (PARTITION BY city_code) AS first
    FROM city_panel
    WHERE fsj2 = 0
),
changes AS (
    SELECT b.year + 1 AS cohort, c.year, c.first IS NOT DISTINCT FROM b.year + 1 AS treated, c.value - b.value AS change
    FROM cities c JOIN cities b USING (city_code)
    WHERE c.year <> b.year AND c.value IS NOT NULL AND b.value IS NOT NULL
      AND (c.first IS NULL OR c.first = b.year + 1 OR c.first > greatest(b.year + 1, c.year))
),
effects AS (
    SELECT cohort, year, year - cohort AS event_time,
           count(*) FILTER (treated) AS n_treated, count(*) FILTER (NOT treated) AS n_comparison,
           avg(change) FILTER (treated) - avg(change) FILTER (NOT treated) AS effect,
           sqrt(var_samp(change) FILTER (treated) / count(*) FILTER (treated)
                + var_samp(change) FILTER (NOT treated) / count(*) FILTER (NOT treated)) AS std_error
    FROM changes
    GROUP BY cohort, year
    HAVING count(*) FILTER (treated) > 0 AND count(*) FILTER (NOT treated) > 0
)
SELECT *, sum(effect * n_treated) OVER (PARTITION BY event_time) / sum(n_treated) OVER (PARTITION BY event_time) AS event_effect
FROM effects
