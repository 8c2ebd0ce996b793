-- needs: conformed
staged AS (
    SELECT *, CAST(CAST(order_date AS DATE) - (isodow(order_date) - 1) * INTERVAL 1 DAY AS TIMESTAMP) AS gp, isodow(order_date) >= 6 AS wk, CASE WHEN tip THEN 1.0 ELSE 0.0 END AS y FROM labelled
),
period_gaps AS (
    SELECT gp, avg(y) FILTER (WHERE wk) - avg(y) FILTER (WHERE NOT wk) AS gap
    FROM staged GROUP BY gp
),
adj AS (
    SELECT s.order_date, CASE WHEN s.wk AND g.gap IS NULL THEN NULL WHEN s.wk THEN least(greatest(s.y - g.gap, 0.0), 1.0) ELSE s.y END AS a
    FROM staged s LEFT JOIN period_gaps g USING (gp)
)
SELECT CAST(CAST(order_date AS DATE) AS TIMESTAMP) AS time_period, avg(a) * 100.0 AS tip_percentage
FROM adj GROUP BY 1
