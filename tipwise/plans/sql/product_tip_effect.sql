-- needs: conformed
bought AS (SELECT DISTINCT order_id, product_id FROM valid_lines WHERE product_id IS NOT NULL),
compared AS (
    SELECT w.product_id, w.user_id, avg(l.tip::INT) FILTER (WHERE b.order_id IS NOT NULL)
           - avg(l.tip::INT) FILTER (WHERE b.order_id IS NULL) AS lift
    FROM (SELECT DISTINCT b.product_id, l.user_id FROM bought b JOIN labelled l USING (order_id)) w
    JOIN labelled l USING (user_id)
    LEFT JOIN bought b ON b.order_id = l.order_id AND b.product_id = w.product_id
    GROUP BY ALL
),
lifts AS (SELECT product_id, count(lift) AS n_users, 100.0 * avg(lift) AS tip_lift FROM compared GROUP BY ALL)
SELECT product_id, count(*) AS n_orders, 100.0 * avg(l.tip::INT) AS tip_percentage, n_users, tip_lift
FROM bought JOIN labelled l USING (order_id) JOIN lifts USING (product_id)
GROUP BY ALL
