-- needs: conformed
per_user AS (SELECT user_id, count(*) AS n FROM valid_orders GROUP BY user_id),
t AS (SELECT unnest([1, 4, 5, 10, 20, 40, 100]) AS k)
SELECT CAST(t.k AS INTEGER) AS min_orders, (SELECT count(*) FROM per_user WHERE n >= t.k) AS n_users FROM t
