-- needs: conformed
r AS (
    SELECT avg(CASE WHEN tip THEN 1.0 ELSE 0.0 END) FILTER (WHERE isodow(order_date) < 6) AS wd,
           avg(CASE WHEN tip THEN 1.0 ELSE 0.0 END) FILTER (WHERE isodow(order_date) >= 6) AS we
    FROM labelled
)
SELECT coalesce(wd, 0) * 100.0 AS weekday_rate, coalesce(we, 0) * 100.0 AS weekend_rate,
       coalesce(we, 0) * 100.0 - coalesce(wd, 0) * 100.0 AS gap
FROM r
