-- needs: conformed
q AS (SELECT 1)
SELECT order_id,
       CAST(hour(order_date) AS INTEGER) AS order_placed_hour,
       CAST(isodow(order_date) - 1 AS INTEGER) AS order_placed_dow,
       CASE WHEN isodow(order_date) >= 6 THEN 1 ELSE 0 END AS order_is_weekend,
       sin(2 * pi() * hour(order_date) / 24) AS order_placed_hour_sin,
       cos(2 * pi() * hour(order_date) / 24) AS order_placed_hour_cos,
       sin(2 * pi() * month(order_date) / 12) AS order_placed_season_sin,
       cos(2 * pi() * month(order_date) / 12) AS order_placed_season_cos
FROM valid_orders
