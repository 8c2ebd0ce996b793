-- needs: conformed
months AS (
    SELECT o.order_id, o.user_id, date_trunc('month', o.order_date)::TIMESTAMP AS order_month,
           min(date_trunc('month', o.order_date)::TIMESTAMP) OVER (PARTITION BY o.user_id) AS cohort_month, l.tip
    FROM valid_orders o LEFT JOIN valid_labels l USING (order_id)
),
cohorts AS (SELECT cohort_month, count(DISTINCT user_id) AS cohort_users FROM months GROUP BY ALL),
grid AS (
    SELECT cohort_month, cohort_users,
           unnest(generate_series(cohort_month, (SELECT max(order_month) FROM months), INTERVAL 1 MONTH)) AS order_month
    FROM cohorts
)
SELECT g.cohort_month, g.order_month, g.cohort_users, count(DISTINCT m.user_id) AS active_users, count(m.order_id) AS n_orders,
       100.0 * count(*) FILTER (WHERE m.tip) / nullif(count(m.tip), 0) AS tip_percentage
FROM grid g LEFT JOIN months m USING (cohort_month, order_month)
GROUP BY ALL
