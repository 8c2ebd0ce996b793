-- needs: conformed
monthly AS (
    SELECT date_trunc('month', order_date) AS time_period, 100.0 * avg(CASE WHEN tip THEN 1.0 ELSE 0.0 END) AS y
    FROM labelled GROUP BY 1
),
pos AS (SELECT y, row_number() OVER (ORDER BY time_period) - 1 AS p FROM monthly),
pts AS (
    SELECT 'linear' AS trend_type, CAST(p AS DOUBLE) AS x, y FROM pos
    UNION ALL SELECT 'sqrt', sqrt(p), y FROM pos
    UNION ALL SELECT 'log', ln(p + 1), y FROM pos
),
fit AS (
    SELECT trend_type, regr_intercept(y, x) AS a, regr_slope(y, x) AS b, count(*) AS n, avg(y) AS ybar
    FROM pts GROUP BY trend_type
)
SELECT f.trend_type, f.a, f.b,
       CASE WHEN sum(pow(p.y - f.ybar, 2)) <= 1e-12 THEN 0.0
            ELSE 1 - sum(pow(p.y - f.a - f.b * p.x, 2)) / sum(pow(p.y - f.ybar, 2)) END AS r_squared,
       f.n AS n_points
FROM fit f JOIN pts p USING (trend_type)
GROUP BY f.trend_type, f.a, f.b, f.n, f.ybar
