-- needs: conformed
counts AS (
    SELECT 'orders_valid' AS table_name, (SELECT count(*) FROM valid_orders) AS n_rows
    UNION ALL SELECT 'orders_rejected',
        (SELECT count(*) FROM (SELECT DISTINCT order_id, user_id, order_date FROM basket_orders
                               WHERE user_id IS NULL OR order_date IS NULL))
    UNION ALL SELECT 'lines_valid', (SELECT count(*) FROM valid_lines)
    UNION ALL SELECT 'lines_rejected',
        (SELECT count(*) FROM basket_lines WHERE order_id NOT IN (SELECT order_id FROM valid_orders))
    UNION ALL SELECT 'labels_valid', (SELECT count(*) FROM valid_labels)
    UNION ALL SELECT 'labels_rejected',
        (SELECT count(*) FROM tip_labels WHERE tip IS NULL
                                           OR order_id NOT IN (SELECT order_id FROM valid_orders))
)
SELECT table_name, n_rows FROM counts
