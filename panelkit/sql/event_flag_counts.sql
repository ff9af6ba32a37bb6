-- Event-time flags over the linked panel (rows with fsj2 = 0), offsets counted in rows
-- of each city ordered by year; a condition needing a null or missing row is false.
WITH shifted AS (
    SELECT mayor_plan AS d0,
           lead(mayor_plan, 1) OVER w AS f1,
           lead(mayor_plan, 2) OVER w AS f2,
           lead(mayor_plan, 3) OVER w AS f3,
           lead(mayor_plan, 4) OVER w AS f4,
           lead(mayor_plan, 5) OVER w AS f5,
           lag(mayor_plan, 1) OVER w AS b1,
           lag(mayor_plan, 2) OVER w AS b2,
           lag(mayor_plan, 3) OVER w AS b3,
           lag(mayor_plan, 4) OVER w AS b4,
           lag(mayor_plan, 5) OVER w AS b5
    FROM city_panel
    WHERE fsj2 = 0
    WINDOW w AS (PARTITION BY city_code ORDER BY year)
),
flagged AS (
    SELECT
           CASE WHEN coalesce(d0 = 0 AND f1 = 1, false) THEN 1 ELSE 0 END AS mpprior1,
           CASE WHEN coalesce(d0 = 0 AND f1 = 0 AND f2 = 1, false) THEN 1 ELSE 0 END AS mpprior2,
           CASE WHEN coalesce(d0 = 0 AND f1 = 0 AND f2 = 0 AND f3 = 1, false) THEN 1 ELSE 0 END AS mpprior3,
           CASE WHEN coalesce(d0 = 0 AND f1 = 0 AND f2 = 0 AND f3 = 0 AND f4 = 1, false) THEN 1 ELSE 0 END AS mpprior4,
           CASE WHEN coalesce(d0 = 0 AND f1 = 0 AND f2 = 0 AND f3 = 0 AND f4 = 0 AND f5 = 0, false) THEN 1 ELSE 0 END AS mpprior5,
           CASE WHEN coalesce(d0 = 1 AND b1 = 0, false) THEN 1 ELSE 0 END AS mpconn1,
           CASE WHEN coalesce(d0 = 1 AND b1 = 1 AND b2 = 0, false) THEN 1 ELSE 0 END AS mpconn2,
           CASE WHEN coalesce(d0 = 1 AND b1 = 1 AND b2 = 1 AND b3 = 0, false) THEN 1 ELSE 0 END AS mpconn3,
           CASE WHEN coalesce(d0 = 1 AND b1 = 1 AND b2 = 1 AND b3 = 1 AND b4 = 0, false) THEN 1 ELSE 0 END AS mpconn4,
           CASE WHEN coalesce(d0 = 1 AND NOT (coalesce(d0 = 1 AND b1 = 0, false) OR coalesce(d0 = 1 AND b1 = 1 AND b2 = 0, false) OR coalesce(d0 = 1 AND b1 = 1 AND b2 = 1 AND b3 = 0, false) OR coalesce(d0 = 1 AND b1 = 1 AND b2 = 1 AND b3 = 1 AND b4 = 0, false)), false) THEN 1 ELSE 0 END AS mpconn5,
           CASE WHEN coalesce(d0 = 0 AND b1 = 1, false) THEN 1 ELSE 0 END AS mppost1,
           CASE WHEN coalesce(d0 = 0 AND b1 = 0 AND b2 = 1, false) THEN 1 ELSE 0 END AS mppost2,
           CASE WHEN coalesce(d0 = 0 AND b1 = 0 AND b2 = 0 AND b3 = 1, false) THEN 1 ELSE 0 END AS mppost3,
           CASE WHEN coalesce(d0 = 0 AND b1 = 0 AND b2 = 0 AND b3 = 0 AND b4 = 0, false) THEN 1 ELSE 0 END AS mppost4
    FROM shifted
)
SELECT 'mpprior1' AS flag, sum(mpprior1) AS n_set, count(*) AS n_rows FROM flagged
UNION ALL
SELECT 'mpprior2' AS flag, sum(mpprior2) AS n_set, count(*) AS n_rows FROM flagged
UNION ALL
SELECT 'mpprior3' AS flag, sum(mpprior3) AS n_set, count(*) AS n_rows FROM flagged
UNION ALL
SELECT 'mpprior4' AS flag, sum(mpprior4) AS n_set, count(*) AS n_rows FROM flagged
UNION ALL
SELECT 'mpprior5' AS flag, sum(mpprior5) AS n_set, count(*) AS n_rows FROM flagged
UNION ALL
SELECT 'mpconn1' AS flag, sum(mpconn1) AS n_set, count(*) AS n_rows FROM flagged
UNION ALL
SELECT 'mpconn2' AS flag, sum(mpconn2) AS n_set, count(*) AS n_rows FROM flagged
UNION ALL
SELECT 'mpconn3' AS flag, sum(mpconn3) AS n_set, count(*) AS n_rows FROM flagged
UNION ALL
SELECT 'mpconn4' AS flag, sum(mpconn4) AS n_set, count(*) AS n_rows FROM flagged
UNION ALL
SELECT 'mpconn5' AS flag, sum(mpconn5) AS n_set, count(*) AS n_rows FROM flagged
UNION ALL
SELECT 'mppost1' AS flag, sum(mppost1) AS n_set, count(*) AS n_rows FROM flagged
UNION ALL
SELECT 'mppost2' AS flag, sum(mppost2) AS n_set, count(*) AS n_rows FROM flagged
UNION ALL
SELECT 'mppost3' AS flag, sum(mppost3) AS n_set, count(*) AS n_rows FROM flagged
UNION ALL
SELECT 'mppost4' AS flag, sum(mppost4) AS n_set, count(*) AS n_rows FROM flagged
