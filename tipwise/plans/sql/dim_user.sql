SELECT DISTINCT user_id FROM basket_orders WHERE user_id IS NOT NULL
