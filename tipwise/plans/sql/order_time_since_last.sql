-- needs: conformed
q AS (SELECT 1)
SELECT g.order_id,
       coalesce(g.gap_us / 3600000000.0, (SELECT m FROM median_gap)) AS order_time_since_last_hours
FROM gaps g
