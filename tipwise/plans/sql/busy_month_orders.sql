-- needs: conformed
staged AS (SELECT *, CAST(date_trunc('month', order_date) AS TIMESTAMP) AS month_start FROM valid_orders),
busy AS (SELECT month_start FROM staged GROUP BY month_start HAVING count(*) >= 3500)
SELECT order_id, user_id, order_date, month_start
FROM staged WHERE month_start IN (SELECT month_start FROM busy)
