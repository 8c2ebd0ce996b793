-- needs: conformed
q AS (SELECT 1)
SELECT CAST(hour(order_date) AS INTEGER) AS hour,
       round_even(count(*) FILTER (WHERE tip) * 100.0 / count(*), 2) AS tip_percentage
FROM labelled GROUP BY 1
