-- needs: conformed
pairs AS (SELECT DISTINCT order_id, department_id FROM valid_lines),
monthly AS (
    SELECT p.department_id, date_trunc('month', l.order_date) AS time_period,
           100.0 * count(*) FILTER (WHERE l.tip) / count(*) AS y
    FROM pairs p JOIN labelled l USING (order_id) GROUP BY 1, 2
),
pts AS (SELECT department_id, y, row_number() OVER (PARTITION BY department_id ORDER BY time_period) - 1 AS x FROM monthly),
fit AS (
    SELECT department_id, regr_intercept(y, x) AS a, regr_slope(y, x) AS b, count(*) AS n, avg(y) AS ybar
    FROM pts GROUP BY 1 HAVING count(*) >= 3
)
SELECT f.department_id, f.a, f.b,
       CASE WHEN sum(pow(p.y - f.ybar, 2)) <= 1e-12 THEN 0.0
            ELSE 1 - sum(pow(p.y - f.a - f.b * p.x, 2)) / sum(pow(p.y - f.ybar, 2)) END AS r_squared,
       f.n AS n_points
FROM fit f JOIN pts p USING (department_id)
GROUP BY f.department_id, f.a, f.b, f.n, f.ybar
