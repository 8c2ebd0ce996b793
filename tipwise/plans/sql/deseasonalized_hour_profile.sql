-- needs: conformed
h AS (SELECT date_trunc('hour', order_date) AS ts, count(*) AS n, count(*) FILTER (WHERE tip) AS t FROM labelled GROUP BY 1),
grid AS (SELECT unnest(generate_series((SELECT min(ts) FROM h), (SELECT max(ts) FROM h), INTERVAL 1 HOUR)) AS ts),
filled AS (SELECT g.ts, coalesce(100.0 * h.t / h.n, 0.0) AS v FROM grid g LEFT JOIN h USING (ts)),
pos AS (SELECT *, row_number() OVER (ORDER BY ts) - 1 AS pos, count(*) OVER () AS n FROM filled),
tr AS (
    SELECT *, CASE WHEN pos >= 12 AND pos <= n - 13 THEN
              (sum(v) OVER (ORDER BY ts ROWS BETWEEN 12 PRECEDING AND 12 FOLLOWING)
               - 0.5 * lag(v, 12) OVER (ORDER BY ts) - 0.5 * lead(v, 12) OVER (ORDER BY ts)) / 24 END AS trend
    FROM pos
),
phase AS (SELECT pos % 24 AS ph, avg(v - trend) AS s FROM tr GROUP BY 1),
seas AS (SELECT ph, s - avg(s) OVER () AS seasonal FROM phase)
SELECT CAST(hour(tr.ts) AS INTEGER) AS hour, avg(tr.v) AS mean_observed, avg(tr.v - seas.seasonal) AS mean_deseasonalized
FROM tr JOIN seas ON tr.pos % 24 = seas.ph
GROUP BY 1
