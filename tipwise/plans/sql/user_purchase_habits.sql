-- needs: conformed
parts AS (SELECT user_id, hour(order_date) AS h, isodow(order_date) - 1 AS d, month(order_date) AS m FROM valid_orders),
mh AS (SELECT user_id, h FROM (SELECT user_id, h, row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, h) AS r
                               FROM parts GROUP BY user_id, h) WHERE r = 1),
md AS (SELECT user_id, d FROM (SELECT user_id, d, row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, d) AS r
                               FROM parts GROUP BY user_id, d) WHERE r = 1),
mm AS (SELECT user_id, m FROM (SELECT user_id, m, row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, m) AS r
                               FROM parts GROUP BY user_id, m) WHERE r = 1)
SELECT user_id, CAST(h AS INTEGER) AS user_frequent_purchase_hour, CAST(d AS INTEGER) AS user_frequent_purchase_dow,
       sin(2 * pi() * h / 24) AS user_frequent_hour_sin, cos(2 * pi() * h / 24) AS user_frequent_hour_cos,
       sin(2 * pi() * m / 12) AS user_frequent_season_sin, cos(2 * pi() * m / 12) AS user_frequent_season_cos
FROM mh JOIN md USING (user_id) JOIN mm USING (user_id)
