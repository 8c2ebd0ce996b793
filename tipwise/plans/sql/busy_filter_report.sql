-- needs: conformed
days AS (SELECT CAST(order_date AS DATE) AS d, count(*) AS n FROM valid_orders GROUP BY 1)
SELECT (SELECT count(*) FROM valid_orders) - coalesce((SELECT sum(n) FROM days WHERE n >= 300), 0) AS removed,
       coalesce((SELECT sum(n) FROM days WHERE n >= 300), 0) AS remaining
