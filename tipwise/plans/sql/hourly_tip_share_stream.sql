-- needs: conformed
ot AS (SELECT o.order_date, coalesce(l.tip, false) AS tip FROM valid_orders o LEFT JOIN valid_labels l USING (order_id))
SELECT date_trunc('hour', order_date) AS hour_start, count(*) AS num_orders,
       count(*) FILTER (WHERE tip) / count(*) AS tip_share
FROM ot GROUP BY 1
