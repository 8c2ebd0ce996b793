WITH valid_orders AS (
    SELECT DISTINCT order_id, user_id, order_date
    FROM basket_orders
    WHERE user_id IS NOT NULL AND order_date IS NOT NULL
),
valid_labels AS (
    SELECT order_id, arg_max(tip, row_index) AS tip
    FROM tip_labels
    WHERE tip IS NOT NULL AND order_id IN (SELECT order_id FROM valid_orders)
    GROUP BY order_id
),
valid_lines AS (
    SELECT DISTINCT order_id, product_id, add_to_cart_order, product_name, aisle_id, aisle, department_id, department
    FROM basket_lines
    WHERE order_id IN (SELECT order_id FROM valid_orders)
),
labelled AS (
    SELECT o.order_id, o.user_id, o.order_date, l.tip
    FROM valid_orders o JOIN valid_labels l USING (order_id)
),
line_context AS (
    SELECT li.*, o.user_id, o.order_date,
           CASE WHEN lb.tip THEN 1.0 ELSE 0.0 END AS y
    FROM valid_lines li
    JOIN valid_orders o USING (order_id)
    LEFT JOIN valid_labels lb USING (order_id)
),
gaps AS (
    SELECT order_id, user_id, order_date,
           epoch_us(order_date) - epoch_us(lag(order_date) OVER (PARTITION BY user_id ORDER BY order_date, order_id)) AS gap_us
    FROM valid_orders
),
median_gap AS (
    SELECT coalesce(median(gap_us / 3600000000.0), 24.0) AS m, count(gap_us) AS n_gaps FROM gaps
)
