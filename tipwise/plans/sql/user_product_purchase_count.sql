-- needs: conformed
q AS (SELECT 1)
SELECT user_id, product_id, count(*) AS purchase_count FROM line_context WHERE product_id IS NOT NULL GROUP BY 1, 2
