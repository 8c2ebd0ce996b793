SELECT 'basket_orders' AS table_name, c AS column_name, true AS present, (SELECT count(*) FROM basket_orders) AS row_count,
       CASE c WHEN 'order_id' THEN (SELECT count(*) FROM basket_orders WHERE order_id IS NULL)
              WHEN 'user_id' THEN (SELECT count(*) FROM basket_orders WHERE user_id IS NULL)
              ELSE (SELECT count(*) FROM basket_orders WHERE order_date IS NULL) END AS null_count
FROM (SELECT unnest(['order_id', 'user_id', 'order_date']) AS c)
UNION ALL
SELECT 'basket_lines', c, true, (SELECT count(*) FROM basket_lines),
       CASE c WHEN 'order_id' THEN (SELECT count(*) FROM basket_lines WHERE order_id IS NULL)
              WHEN 'product_id' THEN (SELECT count(*) FROM basket_lines WHERE product_id IS NULL)
              WHEN 'add_to_cart_order' THEN (SELECT count(*) FROM basket_lines WHERE add_to_cart_order IS NULL)
              WHEN 'product_name' THEN (SELECT count(*) FROM basket_lines WHERE product_name IS NULL)
              WHEN 'aisle_id' THEN (SELECT count(*) FROM basket_lines WHERE aisle_id IS NULL)
              WHEN 'aisle' THEN (SELECT count(*) FROM basket_lines WHERE aisle IS NULL)
              WHEN 'department_id' THEN (SELECT count(*) FROM basket_lines WHERE department_id IS NULL)
              ELSE (SELECT count(*) FROM basket_lines WHERE department IS NULL) END
FROM (SELECT unnest(['order_id', 'product_id', 'add_to_cart_order', 'product_name', 'aisle_id', 'aisle',
                     'department_id', 'department']) AS c)
UNION ALL
SELECT 'tip_labels', c, true, (SELECT count(*) FROM tip_labels),
       CASE c WHEN 'order_id' THEN (SELECT count(*) FROM tip_labels WHERE order_id IS NULL)
              ELSE (SELECT count(*) FROM tip_labels WHERE tip IS NULL) END
FROM (SELECT unnest(['order_id', 'tip']) AS c)
UNION ALL
SELECT 'predict_template', c, true, (SELECT count(*) FROM predict_template),
       CASE c WHEN 'row_index' THEN (SELECT count(*) FROM predict_template WHERE row_index IS NULL)
              ELSE (SELECT count(*) FROM predict_template WHERE order_id IS NULL) END
FROM (SELECT unnest(['row_index', 'order_id']) AS c)
