WITH lab AS (
    SELECT order_id, arg_max(tip, row_index) AS tip FROM tip_labels WHERE tip IS NOT NULL GROUP BY order_id
),
u AS (SELECT DISTINCT user_id FROM basket_orders WHERE user_id IS NOT NULL),
o AS (SELECT o.order_id, o.user_id FROM (SELECT DISTINCT order_id, user_id, order_date FROM basket_orders) o),
d AS (SELECT DISTINCT department_id, department FROM basket_lines),
a AS (SELECT DISTINCT aisle_id, aisle, department_id FROM basket_lines),
p AS (SELECT DISTINCT product_id, product_name, aisle_id FROM basket_lines),
i AS (SELECT order_id, product_id FROM basket_lines)
SELECT 'pk_user' AS check_name, (SELECT count(*) FROM u) - (SELECT count(DISTINCT user_id) + max(CASE WHEN user_id IS NULL THEN 1 ELSE 0 END) FROM u) AS violations
UNION ALL SELECT 'pk_orders', (SELECT count(*) FROM o) - (SELECT count(*) FROM (SELECT DISTINCT order_id FROM o))
UNION ALL SELECT 'pk_department', (SELECT count(*) FROM d) - (SELECT count(*) FROM (SELECT DISTINCT department_id FROM d))
UNION ALL SELECT 'pk_aisle', (SELECT count(*) FROM a) - (SELECT count(*) FROM (SELECT DISTINCT aisle_id FROM a))
UNION ALL SELECT 'pk_product', (SELECT count(*) FROM p) - (SELECT count(*) FROM (SELECT DISTINCT product_id FROM p))
UNION ALL SELECT 'pk_invoice', (SELECT count(*) FROM i) - (SELECT count(*) FROM (SELECT DISTINCT order_id, product_id FROM i))
UNION ALL SELECT 'fk_orders_user_id', (SELECT count(*) FROM o WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM u))
UNION ALL SELECT 'fk_aisle_department_id', (SELECT count(*) FROM a WHERE department_id IS NOT NULL AND department_id NOT IN (SELECT department_id FROM d WHERE department_id IS NOT NULL))
UNION ALL SELECT 'fk_product_aisle_id', (SELECT count(*) FROM p WHERE aisle_id IS NOT NULL AND aisle_id NOT IN (SELECT aisle_id FROM a WHERE aisle_id IS NOT NULL))
UNION ALL SELECT 'fk_invoice_order_id', (SELECT count(*) FROM i WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM o WHERE order_id IS NOT NULL))
UNION ALL SELECT 'fk_invoice_product_id', (SELECT count(*) FROM i WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM p WHERE product_id IS NOT NULL))
