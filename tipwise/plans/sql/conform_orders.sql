-- needs: conformed
q AS (SELECT 1)
SELECT order_id, user_id, order_date FROM valid_orders
