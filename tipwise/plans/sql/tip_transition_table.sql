-- needs: conformed
l AS (
    SELECT tip, lag(tip, 1) OVER w AS t1, lag(tip, 2) OVER w AS t2
    FROM labelled WINDOW w AS (PARTITION BY user_id ORDER BY order_date, order_id)
)
SELECT coalesce(CAST(t1 AS INTEGER), 0) AS tip_1, coalesce(CAST(t2 AS INTEGER), 0) AS tip_2,
       count(*) AS n_orders, count(*) FILTER (WHERE tip) AS n_tips, count(*) FILTER (WHERE tip) / count(*) AS tip_rate
FROM l GROUP BY 1, 2
