-- needs: conformed
ot AS (SELECT o.order_date, coalesce(l.tip, false) AS tip FROM valid_orders o LEFT JOIN valid_labels l USING (order_id)),
h AS (SELECT date_trunc('hour', order_date) AS ts, count(*) AS n, count(*) FILTER (WHERE tip) AS t FROM ot GROUP BY 1),
grid AS (SELECT unnest(generate_series((SELECT min(ts) FROM h), (SELECT max(ts) FROM h), INTERVAL 1 HOUR)) AS ts)
SELECT g.ts, CASE WHEN coalesce(h.n, 0) > 0 THEN h.t / h.n END AS tip_share, coalesce(h.n, 0) AS num_orders
FROM grid g LEFT JOIN h USING (ts)
