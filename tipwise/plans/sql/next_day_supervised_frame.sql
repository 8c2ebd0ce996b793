-- needs: conformed
daily AS (
    SELECT CAST(CAST(order_date AS DATE) AS TIMESTAMP) AS time_period,
           100.0 * avg(CASE WHEN tip THEN 1.0 ELSE 0.0 END) AS observed
    FROM labelled GROUP BY 1
),
pos AS (SELECT *, row_number() OVER (ORDER BY time_period) - 1 AS pos, count(*) OVER () AS n FROM daily),
tr AS (
    SELECT *, CASE WHEN pos >= 3 AND pos <= n - 4 THEN
              avg(observed) OVER (ORDER BY time_period ROWS BETWEEN 3 PRECEDING AND 3 FOLLOWING) END AS trend
    FROM pos
),
phase AS (SELECT pos % 7 AS ph, avg(observed - trend) AS s FROM tr GROUP BY 1),
seas AS (SELECT ph, s - avg(s) OVER () AS seasonal FROM phase),
dec AS (
    SELECT tr.time_period, tr.observed, tr.trend, seas.seasonal, tr.observed - tr.trend - seas.seasonal AS resid, tr.pos
    FROM tr JOIN seas ON tr.pos % 7 = seas.ph
),
res AS (SELECT time_period, observed AS raw, resid FROM dec WHERE trend IS NOT NULL),
lagged AS (
    SELECT time_period, lag(resid, 1) OVER w AS lag_1, lag(resid, 2) OVER w AS lag_2, lag(resid, 3) OVER w AS lag_3,
           lead(raw, 1) OVER w AS nxt
    FROM res WINDOW w AS (ORDER BY time_period)
)
SELECT time_period, lag_1, lag_2, lag_3, CAST(CASE WHEN nxt > (SELECT avg(raw) FROM res) THEN 1 ELSE 0 END AS INTEGER) AS target
FROM lagged WHERE lag_3 IS NOT NULL AND nxt IS NOT NULL
