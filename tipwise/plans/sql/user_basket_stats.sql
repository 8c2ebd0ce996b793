-- needs: conformed
per_user AS (
    SELECT user_id, count(*) FILTER (WHERE department = 'alcohol') AS alc, count(product_id) AS total,
           count(DISTINCT product_id) AS uniq
    FROM line_context GROUP BY user_id
)
SELECT u.user_id, coalesce(p.alc, 0) AS user_alcohol_purchase_count, p.total AS user_total_purchase_count,
       p.uniq AS user_unique_product_count,
       CASE WHEN p.total > 0 THEN p.uniq / p.total END AS user_unique_to_total_ratio,
       coalesce(p.total, 0) AS user_total_product_purchase_count
FROM (SELECT DISTINCT user_id FROM valid_orders) u LEFT JOIN per_user p USING (user_id)
