-- needs: conformed
q AS (SELECT 1)
SELECT user_id, count(*) AS n_orders FROM valid_orders GROUP BY user_id
