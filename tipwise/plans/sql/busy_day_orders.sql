-- needs: conformed
staged AS (SELECT *, CAST(CAST(order_date AS DATE) AS TIMESTAMP) AS day_start FROM valid_orders),
busy AS (SELECT day_start FROM staged GROUP BY day_start HAVING count(*) >= 300)
SELECT order_id, user_id, order_date, day_start
FROM staged WHERE day_start IN (SELECT day_start FROM busy)
