-- needs: conformed
h AS (SELECT date_trunc('hour', order_date) AS ts, count(*) AS n, count(*) FILTER (WHERE tip) AS t FROM labelled GROUP BY 1),
grid AS (SELECT unnest(generate_series((SELECT min(ts) FROM h), (SELECT max(ts) FROM h), INTERVAL 1 HOUR)) AS ts)
SELECT g.ts, coalesce(100.0 * h.t / h.n, 0.0) AS tip_percentage
FROM grid g LEFT JOIN h USING (ts)
