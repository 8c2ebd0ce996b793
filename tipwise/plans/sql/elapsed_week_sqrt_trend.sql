-- needs: conformed
t0 AS (SELECT min(order_date) AS t0 FROM valid_orders),
weeks AS (
    SELECT CAST(floor((epoch_us(order_date) - epoch_us((SELECT t0 FROM t0))) / 3600000000.0 / 168.0) AS BIGINT) AS wk,
           100.0 * count(*) FILTER (WHERE tip) / count(*) AS y, count(*) AS n
    FROM labelled GROUP BY 1
),
pts AS (SELECT sqrt(wk) AS x, y FROM weeks WHERE n >= 1000),
fit AS (SELECT regr_intercept(y, x) AS a, regr_slope(y, x) AS b, count(*) AS n, avg(y) AS ybar FROM pts)
SELECT f.a, f.b,
       CASE WHEN coalesce(sum(pow(p.y - f.ybar, 2)), 0) <= 1e-12 THEN 0.0
            ELSE 1 - sum(pow(p.y - f.a - f.b * p.x, 2)) / sum(pow(p.y - f.ybar, 2)) END AS r_squared,
       f.n AS n_points
FROM fit f LEFT JOIN pts p ON true
GROUP BY f.a, f.b, f.n, f.ybar
