-- needs: conformed
q AS (SELECT 1)
SELECT CAST(order_date AS DATE) AS order_day, count(*) AS n_orders,
       isodow(CAST(order_date AS DATE)) >= 6 AS is_weekend
FROM valid_orders GROUP BY 1
