-- needs: conformed
p AS (
    SELECT CAST(date_trunc('month', order_date) AS TIMESTAMP) AS month_start,
           100.0 * avg(CASE WHEN tip THEN 1.0 ELSE 0.0 END) FILTER (WHERE isodow(order_date) < 6) AS weekday_rate,
           100.0 * avg(CASE WHEN tip THEN 1.0 ELSE 0.0 END) FILTER (WHERE isodow(order_date) >= 6) AS weekend_rate
    FROM labelled GROUP BY 1
)
SELECT month_start, weekday_rate, weekend_rate,
       weekend_rate - weekday_rate AS gap
FROM p
