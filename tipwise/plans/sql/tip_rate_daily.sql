-- needs: conformed
q AS (SELECT 1)
SELECT CAST(CAST(order_date AS DATE) AS TIMESTAMP) AS time_period,
       100.0 * avg(CASE WHEN tip THEN 1.0 ELSE 0.0 END) AS tip_percentage
FROM labelled GROUP BY 1
