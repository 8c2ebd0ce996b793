SELECT 'user' AS table_name, true AS written, (SELECT count(*) FROM (SELECT DISTINCT user_id FROM basket_orders WHERE user_id IS NOT NULL)) AS row_count
UNION ALL SELECT 'orders', true, (SELECT count(*) FROM (SELECT DISTINCT order_id, user_id, order_date FROM basket_orders))
UNION ALL SELECT 'department', true, (SELECT count(*) FROM (SELECT DISTINCT department_id, department FROM basket_lines))
UNION ALL SELECT 'aisle', true, (SELECT count(*) FROM (SELECT DISTINCT aisle_id, aisle, department_id FROM basket_lines))
UNION ALL SELECT 'product', true, (SELECT count(*) FROM (SELECT DISTINCT product_id, product_name, aisle_id FROM basket_lines))
UNION ALL SELECT 'invoice', true, (SELECT count(*) FROM basket_lines)
