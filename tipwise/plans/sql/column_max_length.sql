SELECT 'basket_orders' AS table_name, 'order_id' AS column_name, CAST(max(length(CAST(order_id AS VARCHAR))) AS INTEGER) AS max_length FROM basket_orders
UNION ALL
SELECT 'basket_orders' AS table_name, 'user_id' AS column_name, CAST(max(length(CAST(user_id AS VARCHAR))) AS INTEGER) AS max_length FROM basket_orders
UNION ALL
SELECT 'basket_orders' AS table_name, 'order_date' AS column_name, CAST(max(length(strftime(order_date, '%Y-%m-%d %H:%M:%S'))) AS INTEGER) AS max_length FROM basket_orders
UNION ALL
SELECT 'basket_lines' AS table_name, 'order_id' AS column_name, CAST(max(length(CAST(order_id AS VARCHAR))) AS INTEGER) AS max_length FROM basket_lines
UNION ALL
SELECT 'basket_lines' AS table_name, 'product_id' AS column_name, CAST(max(length(CAST(product_id AS VARCHAR))) AS INTEGER) AS max_length FROM basket_lines
UNION ALL
SELECT 'basket_lines' AS table_name, 'add_to_cart_order' AS column_name, CAST(max(length(CAST(add_to_cart_order AS VARCHAR))) AS INTEGER) AS max_length FROM basket_lines
UNION ALL
SELECT 'basket_lines' AS table_name, 'product_name' AS column_name, CAST(max(length(CAST(product_name AS VARCHAR))) AS INTEGER) AS max_length FROM basket_lines
UNION ALL
SELECT 'basket_lines' AS table_name, 'aisle_id' AS column_name, CAST(max(length(CAST(aisle_id AS VARCHAR))) AS INTEGER) AS max_length FROM basket_lines
UNION ALL
SELECT 'basket_lines' AS table_name, 'aisle' AS column_name, CAST(max(length(CAST(aisle AS VARCHAR))) AS INTEGER) AS max_length FROM basket_lines
UNION ALL
SELECT 'basket_lines' AS table_name, 'department_id' AS column_name, CAST(max(length(CAST(department_id AS VARCHAR))) AS INTEGER) AS max_length FROM basket_lines
UNION ALL
SELECT 'basket_lines' AS table_name, 'department' AS column_name, CAST(max(length(CAST(department AS VARCHAR))) AS INTEGER) AS max_length FROM basket_lines
UNION ALL
SELECT 'tip_labels' AS table_name, 'row_index' AS column_name, CAST(max(length(CAST(row_index AS VARCHAR))) AS INTEGER) AS max_length FROM tip_labels
UNION ALL
SELECT 'tip_labels' AS table_name, 'order_id' AS column_name, CAST(max(length(CAST(order_id AS VARCHAR))) AS INTEGER) AS max_length FROM tip_labels
UNION ALL
SELECT 'tip_labels' AS table_name, 'tip' AS column_name, CAST(max(length(CAST(tip AS VARCHAR))) AS INTEGER) AS max_length FROM tip_labels
UNION ALL
SELECT 'predict_template' AS table_name, 'row_index' AS column_name, CAST(max(length(CAST(row_index AS VARCHAR))) AS INTEGER) AS max_length FROM predict_template
UNION ALL
SELECT 'predict_template' AS table_name, 'order_id' AS column_name, CAST(max(length(CAST(order_id AS VARCHAR))) AS INTEGER) AS max_length FROM predict_template
UNION ALL
SELECT 'predict_template' AS table_name, 'user_id' AS column_name, CAST(max(length(CAST(user_id AS VARCHAR))) AS INTEGER) AS max_length FROM predict_template
UNION ALL
SELECT 'predict_template' AS table_name, 'tip' AS column_name, CAST(max(length(CAST(tip AS VARCHAR))) AS INTEGER) AS max_length FROM predict_template
