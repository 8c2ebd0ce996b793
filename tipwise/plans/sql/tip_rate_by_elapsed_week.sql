-- needs: conformed
t0 AS (SELECT min(order_date) AS t0 FROM valid_orders),
weeks AS (
    SELECT CAST(floor((epoch_us(order_date) - epoch_us((SELECT t0 FROM t0))) / 3600000000.0 / 168.0) AS BIGINT) AS week_index,
           count(*) AS total_orders, count(*) FILTER (WHERE tip) AS tipped_orders
    FROM labelled GROUP BY 1
)
SELECT week_index, total_orders, tipped_orders, 100.0 * tipped_orders / total_orders AS tip_percentage
FROM weeks WHERE total_orders >= 1000
