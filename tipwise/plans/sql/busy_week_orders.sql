-- needs: conformed
staged AS (SELECT *, CAST(CAST(order_date AS DATE) - (isodow(order_date) - 1) * INTERVAL 1 DAY AS TIMESTAMP) AS week_start FROM valid_orders),
busy AS (SELECT week_start FROM staged GROUP BY week_start HAVING count(*) >= 1200)
SELECT order_id, user_id, order_date, week_start
FROM staged WHERE week_start IN (SELECT week_start FROM busy)
