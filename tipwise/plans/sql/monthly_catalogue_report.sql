-- needs: conformed
context AS (
    SELECT date_trunc('month', o.order_date)::TIMESTAMP AS month_start, li.department_id, li.aisle_id, li.order_id, o.user_id, lb.tip
    FROM valid_lines li JOIN valid_orders o USING (order_id) LEFT JOIN valid_labels lb USING (order_id)
)
SELECT month_start, department_id, aisle_id, count(*) AS n_lines, count(DISTINCT order_id) AS n_orders,
       count(DISTINCT user_id) AS n_users,
       100.0 * count(DISTINCT order_id) FILTER (tip) / nullif(count(DISTINCT order_id) FILTER (tip IS NOT NULL), 0) AS tip_percentage
FROM context
GROUP BY GROUPING SETS ((month_start, department_id, aisle_id), (month_start, department_id), (month_start))
