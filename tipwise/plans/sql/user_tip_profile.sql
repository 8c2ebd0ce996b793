-- needs: conformed
j AS (SELECT o.user_id, CASE WHEN l.tip THEN 1.0 WHEN NOT l.tip THEN 0.0 END AS y
      FROM valid_orders o LEFT JOIN valid_labels l USING (order_id))
SELECT user_id, count(*) AS n_orders, CAST(sum(y) AS BIGINT) AS n_tips, avg(y) AS mean_tip, stddev_samp(y) AS std_tip,
       CAST(min(y) AS INTEGER) AS min_tip, CAST(max(y) AS INTEGER) AS max_tip
FROM j GROUP BY user_id
