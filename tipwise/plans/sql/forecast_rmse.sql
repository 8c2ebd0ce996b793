-- needs: conformed
daily AS (
    SELECT CAST(CAST(order_date AS DATE) AS TIMESTAMP) AS time_period,
           100.0 * avg(CASE WHEN tip THEN 1.0 ELSE 0.0 END) AS v
    FROM labelled GROUP BY 1
),
pos AS (SELECT *, row_number() OVER (ORDER BY time_period) - 1 AS pos, count(*) OVER () AS n FROM daily),
last_train AS (SELECT v FROM pos WHERE pos = floor(0.8 * n) - 1)
SELECT count(*) AS n_test, sqrt(avg(pow(v - (SELECT v FROM last_train), 2))) AS rmse
FROM pos WHERE pos >= floor(0.8 * n)
