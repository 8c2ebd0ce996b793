-- needs: conformed
pairs AS (SELECT DISTINCT order_id, department_id FROM valid_lines)
SELECT p.department_id, CAST(date_trunc('month', l.order_date) AS TIMESTAMP) AS time_period,
       count(*) AS n_orders, 100.0 * count(*) FILTER (WHERE l.tip) / count(*) AS tip_percentage
FROM pairs p JOIN labelled l USING (order_id)
GROUP BY 1, 2
