WITH lab AS (
    SELECT order_id, arg_max(tip, row_index) AS tip FROM tip_labels WHERE tip IS NOT NULL GROUP BY order_id
)
SELECT o.order_id, o.order_date AS date, o.user_id, lab.tip
FROM (SELECT DISTINCT order_id, user_id, order_date FROM basket_orders) o LEFT JOIN lab USING (order_id)
