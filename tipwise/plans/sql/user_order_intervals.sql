-- needs: conformed
q AS (SELECT 1)
SELECT user_id, coalesce(avg(gap_us / 3600000000.0), (SELECT m FROM median_gap)) AS user_avg_order_interval_hours
FROM gaps GROUP BY user_id
