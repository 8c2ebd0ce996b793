-- needs: conformed
p AS (
    SELECT CAST(CAST(order_date AS DATE) - (isodow(order_date) - 1) * INTERVAL 1 DAY AS TIMESTAMP) AS week_start,
           100.0 * avg(CASE WHEN tip THEN 1.0 ELSE 0.0 END) FILTER (WHERE isodow(order_date) < 6) AS weekday_rate,
           100.0 * avg(CASE WHEN tip THEN 1.0 ELSE 0.0 END) FILTER (WHERE isodow(order_date) >= 6) AS weekend_rate
    FROM labelled GROUP BY 1
)
SELECT week_start, weekday_rate, weekend_rate,
       weekend_rate - weekday_rate AS gap
FROM p
