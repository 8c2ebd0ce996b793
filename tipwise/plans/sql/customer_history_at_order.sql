-- needs: conformed
context AS (
    SELECT li.order_id, o.user_id, o.order_date, li.product_id, li.department
    FROM valid_lines li JOIN valid_orders o USING (order_id)
),
order_history AS (
    SELECT o.order_id, count(e.order_id) AS earlier_orders, avg(l.tip::INT) AS earlier_tip_share
    FROM valid_orders o
    LEFT JOIN valid_orders e ON e.user_id = o.user_id AND e.order_date < o.order_date
    LEFT JOIN valid_labels l ON l.order_id = e.order_id
    GROUP BY o.order_id
),
line_history AS (
    SELECT o.order_id, count(c.product_id) AS earlier_products, count(DISTINCT c.product_id) AS earlier_unique_products,
           count(*) FILTER (c.department = 'alcohol') AS earlier_alcohol_lines
    FROM valid_orders o LEFT JOIN context c ON c.user_id = o.user_id AND c.order_date < o.order_date
    GROUP BY o.order_id
),
own_products AS (
    SELECT DISTINCT order_id, user_id, order_date, product_id FROM context WHERE product_id IS NOT NULL
),
rebought AS (
    SELECT p.order_id, avg(CASE WHEN EXISTS (SELECT 1 FROM own_products e WHERE e.user_id = p.user_id
                                             AND e.product_id = p.product_id AND e.order_date < p.order_date)
                           THEN 1.0 ELSE 0.0 END) AS rebought_share
    FROM own_products p GROUP BY p.order_id
)
SELECT o.order_id, o.user_id, earlier_orders, earlier_products, earlier_unique_products, earlier_alcohol_lines,
       earlier_tip_share, rebought_share
FROM valid_orders o JOIN order_history USING (order_id) JOIN line_history USING (order_id) LEFT JOIN rebought USING (order_id)
