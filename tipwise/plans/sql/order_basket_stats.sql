-- needs: conformed
per_order AS (
    SELECT order_id,
           max(CASE WHEN department = 'alcohol' THEN 1 ELSE 0 END) AS alc,
           count(product_id) AS n_prod,
           count(DISTINCT department) AS n_dept,
           count(DISTINCT aisle) AS n_aisle
    FROM valid_lines GROUP BY order_id
)
SELECT o.order_id,
       CAST(coalesce(p.alc, 0) AS INTEGER) AS order_has_alcohol,
       p.n_prod AS order_product_count,
       p.n_dept AS order_unique_dept_count,
       p.n_aisle AS order_unique_aisle_count,
       CASE WHEN p.n_prod > 0 THEN p.n_dept / p.n_prod END AS order_unique_dept_ratio,
       CASE WHEN p.n_prod > 0 THEN p.n_aisle / p.n_prod END AS order_unique_aisle_ratio
FROM valid_orders o LEFT JOIN per_order p USING (order_id)
