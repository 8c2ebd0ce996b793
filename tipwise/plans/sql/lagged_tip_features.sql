-- needs: conformed
ol AS (SELECT o.order_id, o.user_id, o.order_date, l.tip FROM valid_orders o LEFT JOIN valid_labels l USING (order_id))
SELECT order_id, user_id, order_date, tip,
       lag(tip, 1) OVER w AS tip_lag1, lag(tip, 2) OVER w AS tip_lag2
FROM ol WINDOW w AS (PARTITION BY user_id ORDER BY order_date, order_id)
